"""Balances as spans of unchanged days, and closed months corrected for late postings."""

from __future__ import annotations

from collections import Counter
from ledgerflow.jobs.ledger import LedgerClose
from ledgerflow.operators.spans import days_as_spans, merge_spans
from ledgerflow.operators.writes import Warehouse
from ledgerflow.schemas import ACCOUNT_BALANCE, ACCOUNT_TURNOVER
from ledgerflow.session import new_run_dir
from tests.builders import D

VALUES = ["balance_out", "balance_out_rub"]


def _rows(df):
    return Counter(tuple(r) for r in df.select(sorted(df.columns)).collect())


def _closed(spark, data_dir, postings=None):
    close = LedgerClose(spark, data_dir, Warehouse(spark, new_run_dir(spark, "test-balances")))
    if postings is not None:
        close.src = close.src.replacing(postings=postings)
    close.seed()
    close.turnover()
    close.balances()
    return close


def test_spans_of_new_balances_need_no_shuffle(spark, small_dir):
    close = LedgerClose(spark, small_dir, Warehouse(spark, new_run_dir(spark, "test-balances")))
    close.seed()
    close.turnover()
    plans = []

    def look(daily, tasks):
        spans = merge_spans(days_as_spans(daily), ["account_rk"], VALUES)
        assert spans.count() > 0
        plans.append(spans._jdf.queryExecution().executedPlan().toString().partition("InMemoryRelation")[0])

    close.balances(also=look)
    assert "Window" in plans[0] and "Exchange" not in plans[0]


def test_daily_marts_are_written_where_they_are_computed(spark, small_dir):
    wh = _closed(spark, small_dir).wh
    for spec in (ACCOUNT_TURNOVER, ACCOUNT_BALANCE):
        files = wh.read(spec).inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_merged_spans_end_at_gaps_and_changes(spark):
    days = [(1, 1, 5), (1, 2, 5), (1, 4, 5), (1, 5, None), (1, 6, None), (1, 7, 6), (2, 7, 6)]
    rows = spark.createDataFrame([(k, D(2018, 1, d), v) for k, d, v in days], "k int, on_date date, v int")
    assert {tuple(r) for r in merge_spans(days_as_spans(rows), ["k"], ["v"]).collect()} == {
        (k, D(2018, 1, a), D(2018, 1, b), v)
        for k, a, b, v in [(1, 1, 2, 5), (1, 4, 4, 5), (1, 5, 6, None), (1, 7, 7, 6), (2, 7, 7, 6)]}
