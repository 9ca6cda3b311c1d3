"""Gaps, overlaps and clean histories of versioned tables, day by day on made-up versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerflow.operators.temporal import END, START
from ledgerflow.plans.versions import account_history, version_conflicts
from ledgerflow.schemas import ACCOUNTS
from tests.builders import D, account, accounts

FIRST = D(2018, 1, 1)


def _day(n):
    return FIRST + dt.timedelta(days=n)


def _versions(seed, n=60):
    """Versions of a few accounts within 40 days, some of them ending before they start."""
    rng = random.Random(seed)
    made = {}
    for _ in range(n):
        rk, start = rng.randrange(6), rng.randrange(40)
        made[rk, start] = account(rk, rng.choice(["A", "B"]), rng.choice(["А", "П"]), 1, "810",
                                  _day(start), _day(start + rng.randrange(-2, 15)))
    return [*made.values()]


def test_conflicts_equal_a_count_per_day(spark):
    rows = _versions(1) + _versions(1)[:9]  # some versions are stored twice
    got = {}
    for r in version_conflicts(accounts(spark, rows), "account_rk", START, END).collect():
        for n in range((r["to_date"] - r["from_date"]).days + 1):
            got[r["key_rk"], r["from_date"] + dt.timedelta(days=n)] = r["n_versions"]
    want = {}
    for rk in range(6):
        own = [(r[START], r[END]) for r in rows if r["account_rk"] == rk and r[START] <= r[END]]
        for n in range(60):
            if own and min(s for s, _ in own) <= _day(n) <= max(e for _, e in own):
                want[rk, _day(n)] = sum(s <= _day(n) <= e for s, e in own)
    assert got == {k: n for k, n in want.items() if n != 1}


def test_open_and_unusable_versions(spark):
    rows = [(1, _day(0), None), (1, _day(5), None), (1, _day(8), _day(9)), (2, None, _day(3)), (None, _day(1), None),
            (3, _day(2), _day(1)), (4, _day(1), _day(2)), (4, _day(5), None)]
    table = spark.createDataFrame(rows, "k int, s date, e date")
    assert {tuple(r) for r in version_conflicts(table, "k", "s", "e").collect()} == {
        (1, _day(5), _day(7), 2), (1, _day(8), _day(9), 3), (1, _day(10), None, 2), (4, _day(3), _day(4), 0)}
    assert version_conflicts(table.limit(0), "k", "s", "e").collect() == []


def test_history_keeps_what_every_day_shows(spark):
    def shown(rows):
        """Description of every account and day, by the latest-starting version."""
        found = {}
        for r in sorted(rows, key=lambda r: r[START]):
            for n in range((r[END] - r[START]).days + 1):
                found[r["account_rk"], r[START] + dt.timedelta(days=n)] = (r["account_number"], r["char_type"])
        return found

    rows = _versions(2)
    history = account_history(accounts(spark, rows))
    clean = [r.asDict() for r in history.collect()]
    assert history.columns == ACCOUNTS.columns
    assert shown(clean) == shown(rows)
    assert sum((r[END] - r[START]).days + 1 for r in clean) == len(shown(rows))  # no day twice
    by_start = sorted(clean, key=lambda r: (r["account_rk"], r[START]))
    for a, b in zip(by_start, by_start[1:], strict=False):
        joined = a["account_rk"] == b["account_rk"] and a[END] + dt.timedelta(days=1) == b[START]
        assert not joined or (a["account_number"], a["char_type"]) != (b["account_number"], b["char_type"])
    assert version_conflicts(history, "account_rk", START, END).where(F.col("n_versions") > 1).count() == 0
    assert {tuple(r) for r in account_history(history).collect()} == {tuple(r) for r in history.collect()}
