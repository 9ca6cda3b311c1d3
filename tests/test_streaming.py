"""The account extract stream: valid files upsert, invalid files change nothing,
a restart resumes with the files not yet applied, and a replayed batch is a no-op."""

from __future__ import annotations

import os

from ledgerflow.operators.writes import Warehouse
from ledgerflow.schemas import ACCOUNTS
from ledgerflow.streaming.account_feed import ACCOUNT_FEED_SCHEMA, AccountFeedStream
from tests.builders import D, OPEN_END, account, accounts

# made-up extract files: (file name, [(account_rk, start date, account number)])
FIRST_WAVE = [
    ("acc_20180101.csv", [(1, "2017-01-01", "NEW1"), (5, "2018-01-05", "FIVE")]),
    # the second line lacks its account number, so the whole file is rejected
    ("acc_20180102.csv", [(2, "2017-01-01", "BAD"), (6, "2018-01-06", None)]),
]
SECOND_WAVE = [
    ("acc_20180103.csv", [(5, "2018-01-05", "FIVE-B"), (1, "2017-01-01", "NEW1-B"),
                          (1, "2017-01-01", "NEW1-C")]),
]


def _lines(name, rows):
    return [(i + 1, name, start, OPEN_END.isoformat(), str(rk), number, "А", "1", "810")
            for i, (rk, start, number) in enumerate(rows)]


def _write_files(spark, folder, files, clock):
    for name, rows in files:
        local = folder.removeprefix("file:")
        before = set(os.listdir(local)) if os.path.isdir(local) else set()
        (spark.createDataFrame(_lines(name, rows), ACCOUNT_FEED_SCHEMA)
         .coalesce(1).write.mode("append").parquet(folder))
        clock[0] += 10
        for new in set(os.listdir(local)) - before:
            os.utime(os.path.join(local, new), (clock[0], clock[0]))


def _expected(base, waves):
    rows = {(r["account_rk"], r["data_actual_date"]): tuple(r[c] for c in ACCOUNTS.columns)
            for r in base}
    for files in waves:
        for name, lines in sorted(files):
            if any(number is None for _, _, number in lines):
                continue
            for rk, start, number in lines:
                day = D.fromisoformat(start)
                rows[(rk, day)] = (day, OPEN_END, rk, number, "А", 1, "810")
    return sorted(rows.values())


def _stored(stream):
    return sorted(tuple(r) for r in stream.accounts().select(ACCOUNTS.columns).collect())


def test_stream_applies_valid_files_resumes_and_ignores_replays(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    base = [account(1, "A1", "А", 1, "810"), account(2, "A2", "П", 1, "810")]
    wh.full_refresh(ACCOUNTS, accounts(spark, base))
    incoming = f"{scratch}/incoming"
    stream = AccountFeedStream(spark, wh, f"{scratch}/checkpoint")
    clock = [1_600_000_000.0]

    _write_files(spark, incoming, FIRST_WAVE, clock)
    stream.run(incoming)
    assert _stored(stream) == _expected(base, [FIRST_WAVE])

    _write_files(spark, incoming, SECOND_WAVE, clock)
    stream.run(incoming)
    after = _stored(stream)
    assert after == _expected(base, [FIRST_WAVE, SECOND_WAVE])
    assert ("NEW1-C" in {r[3] for r in after}) and ("BAD" not in {r[3] for r in after})

    # a batch replayed after its marker was written changes nothing
    replay = spark.createDataFrame(_lines("acc_20180104.csv", [(9, "2018-01-09", "NINE")]),
                                   ACCOUNT_FEED_SCHEMA)
    stream.apply_batch(replay, 0)
    assert _stored(stream) == after
