"""Edge cases of parsing, writes, marts, deduplication and the loan mart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerflow.functions.codes import truncate_code
from ledgerflow.functions.dates import parse_day
from ledgerflow.operators.audit import FAILED, SUCCESS, RunLog
from ledgerflow.operators.feeds import conform
from ledgerflow.operators.writes import Warehouse
from ledgerflow.plans import clients as C
from ledgerflow.plans import ledger as L
from ledgerflow.plans import loans as LN
from ledgerflow.schemas import (ACCOUNT_TURNOVER, ACCOUNTS, CLIENT, DEAL_INFO, LEDGER_ACCOUNTS,
                                LEDGER_DEFAULTS)
from tests.builders import D, account, accounts, posting, postings, rates, snapshot

FIRST, LAST = D(2018, 1, 1), D(2018, 1, 31)


def test_day_layouts(spark):
    cases = {"09-01-2018": D(2018, 1, 9), "2018-01-09": D(2018, 1, 9), "09.01.2018": D(2018, 1, 9),
             "  09.01.2018\t": D(2018, 1, 9), "\t2018-01-09 ": D(2018, 1, 9), "": None, "   ": None,
             "31.02.2018": None, "9.1.2018": None, "2018/01/09": None, "2018-01-09 10:00": None,
             None: None}
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r["raw"]: r["day"] for r in df.select("raw", parse_day("raw").alias("day")).collect()}
    assert got == cases


def test_code_truncation_keeps_text_as_is(spark):
    cases = {"008": "008", "8400": "840", "398 ": "398", "BYN ": "BYN", None: None}
    df = spark.createDataFrame([(k,) for k in cases], "code string")
    got = {r["code"]: r["cut"] for r in df.select("code", truncate_code("code").alias("cut")).collect()}
    assert got == cases


def test_conform_binds_by_name_and_applies_defaults(spark):
    # headers in another order and case; is_loan absent, is_overdue present but blank
    lines = spark.createDataFrame([("10101", " 2018-01-01", "", "А")],
                                  "LEDGER_ACCOUNT string, Start_Date string, is_overdue string, chapter string")
    row = conform(lines, LEDGER_ACCOUNTS, defaults=LEDGER_DEFAULTS).collect()[0]
    assert row["ledger_account"] == 10101 and row["start_date"] == D(2018, 1, 1)
    assert row["chapter"] == "А" and row["is_loan"] == 0 and row["is_overdue"] is None
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([("x",)], "mystery string"), LEDGER_ACCOUNTS)


def _accounts_rows(df):
    return sorted(tuple(r) for r in df.select(ACCOUNTS.columns).collect())


def test_upsert_last_line_wins_and_null_overwrites(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.full_refresh(ACCOUNTS, accounts(spark, [account(1, "A1", "А", 1, "810"),
                                               account(2, "A2", "П", 1, "810")]))
    incoming = spark.createDataFrame(
        [(D(2017, 1, 1), D(2050, 12, 31), 1, "first", "А", 1, "810", "f1", 1),
         (D(2017, 1, 1), D(2050, 12, 31), 1, "O'Brien", "П", 2, None, "f1", 2),
         (D(2018, 1, 1), D(2050, 12, 31), 3, "new", "А", 1, "643", "f0", 9)],
        StructType(ACCOUNTS.schema.fields + [StructField("file_name", StringType()),
                                             StructField("line_no", LongType())]))
    wh.upsert(ACCOUNTS, incoming, ["file_name", "line_no"])
    got = {(r["account_rk"], r["data_actual_date"]): r for r in wh.read(ACCOUNTS).collect()}
    assert got[(1, D(2017, 1, 1))]["account_number"] == "O'Brien"
    assert got[(1, D(2017, 1, 1))]["currency_code"] is None
    assert got[(2, D(2017, 1, 1))]["account_number"] == "A2"
    assert got[(3, D(2018, 1, 1))]["account_number"] == "new"
    assert len(got) == 3


def _bucket_files(root):
    import os
    out = {}
    for name in os.listdir(root):
        if name.startswith("key_bucket="):
            out[name] = sorted(f for f in os.listdir(os.path.join(root, name))
                               if f.endswith(".parquet"))
    return out


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    wh = Warehouse(spark, scratch)
    base = [account(rk, f"N{rk}", "А", 1, "810") for rk in range(1, 301)]
    wh.full_refresh(ACCOUNTS, accounts(spark, base))
    before = _bucket_files(f"{scratch}/ds/accounts")
    assert len(before) == ACCOUNTS.buckets
    fields = StructType(ACCOUNTS.schema.fields + [StructField("file_name", StringType()),
                                                  StructField("line_no", LongType())])
    # two existing keys (one twice, the later line wins) and one new key
    incoming = spark.createDataFrame(
        [(D(2017, 1, 1), D(2050, 12, 31), 7, "old", "П", 1, "810", "f", 1),
         (D(2017, 1, 1), D(2050, 12, 31), 7, "seven", "П", 1, "810", "f", 2),
         (D(2017, 1, 1), D(2050, 12, 31), 200, "two hundred", "А", 2, None, "f", 3),
         (D(2018, 1, 1), D(2050, 12, 31), 999, "new", "А", 1, "643", "f", 4)], fields)
    wh.upsert(ACCOUNTS, incoming, ["file_name", "line_no"])
    after = _bucket_files(f"{scratch}/ds/accounts")
    changed = {b for b in set(before) | set(after) if before.get(b) != after.get(b)}
    assert 1 <= len(changed) <= 3
    expected = {(r[2], r[0]): r for r in accounts(spark, base).select(ACCOUNTS.columns).collect()}
    for r in incoming.orderBy("line_no").collect():
        expected[(r["account_rk"], r["data_actual_date"])] = tuple(r)[:len(ACCOUNTS.columns)]
    assert _accounts_rows(wh.read(ACCOUNTS)) == sorted(tuple(v) for v in expected.values())


def _turnover_row(day, rk):
    return (day, rk, Decimal("1"), Decimal("1"), None, None)


def test_replace_slice_empties_a_day_and_keeps_others(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([_turnover_row(D(2018, 1, 20), 1), _turnover_row(D(2018, 1, 21), 1),
                                  _turnover_row(D(2018, 1, 22), 1)], ACCOUNT_TURNOVER.schema)
    wh.replace_partitions(ACCOUNT_TURNOVER, rows, [{"on_date": d} for d in
                                                   (D(2018, 1, 20), D(2018, 1, 21), D(2018, 1, 22))])
    wh.replace_partitions(ACCOUNT_TURNOVER, rows.limit(0), [{"on_date": D(2018, 1, 21)}])
    wh.replace_partitions(ACCOUNT_TURNOVER, rows.where("on_date = DATE'2018-01-20'"),
                          [{"on_date": D(2018, 1, 20)}])
    days = sorted(r["on_date"] for r in wh.read(ACCOUNT_TURNOVER).collect())
    assert days == [D(2018, 1, 20), D(2018, 1, 22)]


def test_replace_slice_rejects_rows_outside_and_changes_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([_turnover_row(D(2018, 1, 20), 1)], ACCOUNT_TURNOVER.schema)
    wh.replace_partitions(ACCOUNT_TURNOVER, rows, [{"on_date": D(2018, 1, 20)}])
    stray = spark.createDataFrame([_turnover_row(D(2018, 1, 20), 2), _turnover_row(D(2018, 1, 25), 2)],
                                  ACCOUNT_TURNOVER.schema)
    with pytest.raises(Exception):
        wh.replace_partitions(ACCOUNT_TURNOVER, stray, [{"on_date": D(2018, 1, 20)}])
    assert [r["account_rk"] for r in wh.read(ACCOUNT_TURNOVER).collect()] == [1]


def _deal(rk, day):
    return (rk, "n", "name", Decimal("1.5"), None, None, None, None, None, None, None, day, None)


def test_replace_values_keeps_dates_outside_the_batch(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.full_refresh(DEAL_INFO, spark.createDataFrame([_deal(1, D(2023, 1, 1)), _deal(2, D(2023, 3, 15))],
                                                     DEAL_INFO.schema))
    batch = spark.createDataFrame([_deal(3, D(2023, 3, 15)), _deal(3, D(2023, 3, 15))], DEAL_INFO.schema)
    for _ in range(2):
        wh.replace_values(DEAL_INFO, batch, "effective_from_date")
    got = sorted((r["deal_rk"], r["effective_from_date"]) for r in wh.read(DEAL_INFO).collect())
    assert got == [(1, D(2023, 1, 1)), (3, D(2023, 3, 15)), (3, D(2023, 3, 15))]


def test_run_log_records_failure_and_survives_log_errors(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    log = RunLog(wh)
    with pytest.raises(RuntimeError):
        with log.step("failing_step", "dm.something"):
            raise RuntimeError("boom")
    with log.step("good_step", "dm.something") as info:
        info["rows"] = 3
    rows = {r["task_name"]: r for r in log.read().collect()}
    assert rows["failing_step"]["status"] == FAILED and "boom" in rows["failing_step"]["error_message"]
    assert rows["good_step"]["status"] == SUCCESS and rows["good_step"]["rows_processed"] == 3
    assert rows["good_step"]["duration_seconds"] >= 0

    def broken(*args, **kwargs):
        raise OSError("log storage is down")

    monkeypatch.setattr(wh, "append", broken)
    with pytest.warns(RuntimeWarning):
        with log.step("still_fine"):
            pass


def test_balance_restarts_after_gap_and_unknown_characteristic(spark):
    acc = accounts(spark, [account(1, "1", "А", 1, "810", D(2017, 1, 1), D(2018, 1, 10)),
                           account(1, "1", "А", 1, "810", D(2018, 1, 12), D(2050, 12, 31)),
                           account(2, "2", "A", 1, "810")])  # Latin A: unknown
    snap = snapshot(spark, [{"on_date": D(2017, 12, 31), "account_rk": 1, "balance_out": 100.0},
                            {"on_date": D(2017, 12, 31), "account_rk": 2, "balance_out": 7.0}])
    posts = postings(spark, [posting(D(2018, 1, 12), 5, 1, 3.0, 3.0)])
    rts = rates(spark, [])
    seed = L.opening_balance(snap, acc, rts, D(2017, 12, 31))
    bal = {(r["account_rk"], r["on_date"]): r["balance_out"]
           for r in L.account_balance(posts, acc, rts, seed, FIRST, LAST).collect()}
    assert bal[(1, D(2018, 1, 10))] == Decimal("100.00000000")
    assert (1, D(2018, 1, 11)) not in bal
    assert bal[(1, D(2018, 1, 12))] == Decimal("3.00000000")
    assert bal[(2, D(2018, 1, 1))] is None


CLIENT_ROWS = [  # made-up client versions: ties, an open end and NULL keys
    (1, D(2020, 1, 1), D(2020, 6, 1), 10), (1, D(2020, 1, 1), D(2020, 6, 1), 11),
    (1, D(2020, 1, 1), None, 12), (2, D(2020, 1, 1), D(2020, 2, 1), 20),
    (None, D(2020, 1, 1), D(2020, 2, 1), 30), (None, D(2020, 1, 1), D(2020, 3, 1), 31)]


def _clients(spark):
    rows = [(c, f, t, None, None, None, None, None, None, None, None, None, r)
            for c, f, t, r in CLIENT_ROWS]
    return spark.createDataFrame(rows, CLIENT.schema)


def test_dedupe_and_duplicate_listing(spark):
    df = _clients(spark)
    assert sorted(r["row_id"] for r in C.dedupe_keep_first(df).collect()) == [10, 20, 30]
    assert sorted(r["row_id"] for r in C.dedupe_keep_latest(df).collect()) == [12, 20, 31]
    listed = [(r["row_id"], r["dup_num"]) for r in C.find_duplicates(df).collect()]
    assert listed == [(12, 1), (10, 2), (11, 3)]
    assert sorted(r["row_id"] for r in C.rows_dropped_by_keep_latest(df).collect()) == [10, 11, 30]


def test_loan_mart_matches_on_the_same_date(spark):
    deals = spark.createDataFrame([_deal(1, D(2023, 1, 1)), _deal(2, D(2023, 1, 1))], DEAL_INFO.schema)
    deals = deals.withColumn("product_rk", F.lit(7).cast("long"))
    holidays = spark.createDataFrame(
        [(1, "T", None, None, None, None, None, D(2023, 1, 1), D(2023, 3, 14)),
         (2, "T", None, None, None, None, None, D(2023, 3, 15), D(2023, 6, 30))],
        "deal_rk long, loan_holiday_type_cd string, loan_holiday_start_date date, "
        "loan_holiday_finish_date date, loan_holiday_fact_finish_date date, "
        "loan_holiday_finish_flg boolean, loan_holiday_last_possible_date date, "
        "effective_from_date date, effective_to_date date")
    products = spark.createDataFrame([(7, "Loan", D(2023, 1, 1), None), (7, "Loan ", D(2023, 1, 1), None),
                                      (7, "Later", D(2023, 3, 15), None)],
                                     "product_rk long, product_name string, effective_from_date date, "
                                     "effective_to_date date")
    rows = LN.loan_holiday_info(deals, holidays, products).collect()
    by_deal = {}
    for r in rows:
        by_deal.setdefault(r["deal_rk"], []).append(r)
    assert len(by_deal[1]) == 2 and {r["product_name"] for r in by_deal[1]} == {"Loan", "Loan "}
    assert all(r["effective_from_date"] is None and r["effective_to_date"] is None for r in by_deal[2])
    assert by_deal[1][0]["effective_to_date"] == dt.date(2023, 3, 14)
