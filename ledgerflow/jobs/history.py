"""Marts beyond one month: balances for any range of days, Form 101 per month, restated months,
and the reconciliation of posted amounts with the report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY, to_money
from ledgerflow.jobs.calendar import MONTH_FIRST, MONTH_LAST, REPORT_DATE, month_days
from ledgerflow.jobs.ledger import LedgerClose
from ledgerflow.operators.temporal import END, START
from ledgerflow.operators.writes import Warehouse
from ledgerflow.plans import ledger as L
from ledgerflow.schemas import ACCOUNT_BALANCE, ACCOUNT_TURNOVER, F101_REPORT
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import SourceTables

RANGE_FIRST, RANGE_LAST = dt.date(2018, 2, 1), dt.date(2018, 3, 31)


def _all_postings(src: SourceTables) -> DataFrame:
    return src.postings.unionByName(src.later_postings)


def _january(spark: SparkSession, data_dir: str, label: str) -> LedgerClose:
    return LedgerClose(spark, data_dir, Warehouse(spark, new_run_dir(spark, label)))


def extend_balances(spark: SparkSession, data_dir: str, warehouse: Warehouse, start: dt.date,
                    end: dt.date, also: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Turnover and balances of ``start`` to ``end``, carried on from the stored day before.

    Reads the postings delivered so far, late ones included.  Stored days outside the range stay
    as they are, so consecutive ranges add up to one long one.  Returns the range's balances.
    ``also`` is that of :meth:`LedgerClose.balances`.
    """
    run = LedgerClose(spark, data_dir, warehouse, first=start, last=end)
    run.src = run.src.replacing(postings=_all_postings(run.src))
    run.turnover()
    run.balances(also=also)
    return warehouse.read(ACCOUNT_BALANCE).where(F.col("on_date").between(F.lit(start), F.lit(end)))


def account_balance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances of February and March 2018, carried on from the January close."""
    close = _january(spark, data_dir, "balance-range")
    close.seed()
    close.turnover()
    close.balances()
    return extend_balances(spark, data_dir, close.wh, RANGE_FIRST, RANGE_LAST)


def complete_months(days: set[dt.date]) -> list[dt.date]:
    """First days of the calendar months that ``days`` covers whole."""
    def next_month(first: dt.date) -> dt.date:
        return (first + dt.timedelta(days=31)).replace(day=1)

    firsts = sorted(d for d in days if d.day == 1)
    return [f for f in firsts if days.issuperset(month_days(f, next_month(f) - dt.timedelta(days=1)))]


def report_stored_months(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Form 101 of every month whose days are all in the turnover and balance marts.

    Each month replaces its own period of the report table and is logged.
    """
    days = (warehouse.stored_days(ACCOUNT_BALANCE) & warehouse.stored_days(ACCOUNT_TURNOVER))
    for first in complete_months(days):
        following = (first + dt.timedelta(days=31)).replace(day=1)
        LedgerClose(spark, data_dir, warehouse, first=first, last=following - dt.timedelta(days=1),
                    report_date=following).report()
    return warehouse.read(F101_REPORT)


def f101_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form 101 for January, February and March 2018 from the stored marts."""
    close = _january(spark, data_dir, "f101-history")
    close.run()
    extend_balances(spark, data_dir, close.wh, RANGE_FIRST, RANGE_LAST)
    return report_stored_months(spark, data_dir, close.wh)


def restate(close: LedgerClose, late: DataFrame) -> DataFrame:
    """Corrects a closed month for ``late`` postings; returns the reported figures that changed.

    Only the days with late postings get new turnover, and only balances from the first such day
    on are run again.  Late postings outside the month have no effect.  One row per report line
    and measure, with ``value_before`` and ``value_after``.
    """
    before = close.wh.stage(close.wh.read(F101_REPORT), F101_REPORT)
    days = sorted(r[0] for r in late.where(F.col("oper_date").between(
        F.lit(close.first), F.lit(close.last))).select("oper_date").distinct().collect())
    if days:
        close.src = close.src.replacing(postings=close.src.postings.unionByName(late))
        close.turnover(days)
        close.balances(days[0])
        close.report()
    return changed_figures(before, close.wh.read(F101_REPORT))


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report lines and measures whose value differs between two states of Form 101."""
    measures = [f"{m}_{c}" for m in L.F101_MEASURES for c in L.F101_CLASSES]

    def figures(report: DataFrame, known: str, other: str) -> DataFrame:
        return report.unpivot(L.F101_KEY, measures, "measure", known).withColumn(
            other, F.lit(None).cast(MONEY))

    both = figures(before, "value_before", "value_after").unionByName(
        figures(after, "value_after", "value_before"))
    # grouping, unlike a join, also matches lines without a chapter
    return (both.groupBy(*L.F101_KEY, "measure")
            .agg(F.max("value_before").alias("value_before"), F.max("value_after").alias("value_after"))
            .where(~F.col("value_before").eqNullSafe(F.col("value_after"))))


def f101_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the postings delivered after the January close change in its Form 101."""
    close = _january(spark, data_dir, "f101-restatement")
    close.run()
    return restate(close, close.src.later_postings)


def coverage(postings: DataFrame, accounts: DataFrame, ledger: DataFrame, first: dt.date,
             last: dt.date, report_date: dt.date) -> DataFrame:
    """Per day, side and outcome: how many posting sides reach Form 101, and their amounts.

    A side's outcome is ``unknown account``, ``not valid`` (no version that day), ``no ledger
    account`` or ``reported``.  Sides are added up per account and day before the join, so a very
    active account arrives as one row a day.
    """
    month = postings.where(F.col("oper_date").between(F.lit(first), F.lit(last)))
    sides = reduce(DataFrame.unionByName, [month.select(
        "oper_date", F.lit(side).alias("side"), F.col(f"{column}_account_rk").alias("account_rk"),
        to_money(f"{column}_amount").alias("amount"))
        for side, column in (("credit", "credit"), ("debit", "debet"))])
    totals = sides.groupBy("oper_date", "side", "account_rk").agg(
        F.count("*").alias("n_rows"), F.sum("amount").alias("amount"))
    reported = L.reported_accounts(accounts, ledger, *L.period_of(report_date)).select(
        "account_rk", F.lit(True).alias("reported"))
    versions = accounts.select("account_rk", START, END).join(reported, "account_rk", "left")
    valid = F.col("oper_date").between(F.col(START), F.col(END))
    placed = totals.join(versions, "account_rk", "left").groupBy("oper_date", "side", "account_rk").agg(
        F.first("n_rows").alias("n_rows"), F.first("amount").alias("amount"),
        F.count(START).alias("versions"), F.coalesce(F.bool_or(valid), F.lit(False)).alias("valid"),
        F.bool_or("reported").alias("reported"))
    outcome = (F.when(F.col("versions") == 0, "unknown account").when(~F.col("valid"), "not valid")
               .when(F.col("reported").isNull(), "no ledger account").otherwise("reported"))
    return placed.groupBy("oper_date", "side", outcome.alias("outcome")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("amount").cast(MONEY).alias("amount"))


def posting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of January's posted amounts reaches Form 101, and why the rest does not."""
    src = SourceTables(spark, data_dir)
    return coverage(src.postings, src.accounts, src.ledger_accounts, MONTH_FIRST, MONTH_LAST, REPORT_DATE)
