"""Ledger marts and the month-end close.

Each job reads the detail tables from ``data_dir``.  Mart jobs write their
slices to a fresh warehouse (see :mod:`ledgerflow.operators.writes`) and
return the stored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.jobs.calendar import MONTH_FIRST, MONTH_LAST, REPORT_DATE, SEED_DAY, month_days
from ledgerflow.operators.audit import RunLog
from ledgerflow.operators.writes import Warehouse
from ledgerflow.plans import ledger as L
from ledgerflow.plans import ledger_as_written as W
from ledgerflow.schemas import ACCOUNT_BALANCE, ACCOUNT_TURNOVER, F101_REPORT, TableSpec
from ledgerflow.session import enough_tasks, new_run_dir
from ledgerflow.sources.tables import SourceTables


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


def _day_slices(first: dt.date, last: dt.date) -> list[dict]:
    return [{"on_date": d} for d in month_days(first, last)]


# -- marts, documented meaning -------------------------------------------------

def opening_balance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2017-12-31 balance seed, computed without writing it."""
    src = SourceTables(spark, data_dir)
    return L.opening_balance(src.balance_snapshot, src.accounts, src.exchange_rates, SEED_DAY)


def opening_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds the balance mart on 2017-12-31 and returns the stored slice."""
    wh = _warehouse(spark, "opening-balance")
    wh.replace_partitions(ACCOUNT_BALANCE, opening_balance_rows(spark, data_dir),
                          [{"on_date": SEED_DAY}])
    return wh.read(ACCOUNT_BALANCE)


def account_turnover_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """January turnover, computed without writing it."""
    src = SourceTables(spark, data_dir)
    return L.account_turnover(src.postings, src.accounts, src.exchange_rates,
                              MONTH_FIRST, MONTH_LAST)


def account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """January turnover, each day's slice of the turnover mart replaced."""
    wh = _warehouse(spark, "account-turnover")
    wh.replace_partitions(ACCOUNT_TURNOVER, account_turnover_rows(spark, data_dir),
                          _day_slices(MONTH_FIRST, MONTH_LAST))
    return wh.read(ACCOUNT_TURNOVER)


def account_balance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """January balances from the computed seed, without writing them."""
    src = SourceTables(spark, data_dir)
    seed = L.opening_balance(src.balance_snapshot, src.accounts, src.exchange_rates, SEED_DAY)
    return L.account_balance(src.postings, src.accounts, src.exchange_rates, seed,
                             MONTH_FIRST, MONTH_LAST)


def account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """January balances written after the seed slice; returns the January rows."""
    src = SourceTables(spark, data_dir)
    wh = _warehouse(spark, "account-balance")
    seed = L.opening_balance(src.balance_snapshot, src.accounts, src.exchange_rates, SEED_DAY)
    wh.replace_partitions(ACCOUNT_BALANCE, seed, [{"on_date": SEED_DAY}])
    stored_seed = wh.read(ACCOUNT_BALANCE)
    rows = L.account_balance(src.postings, src.accounts, src.exchange_rates, stored_seed,
                             MONTH_FIRST, MONTH_LAST)
    wh.replace_partitions(ACCOUNT_BALANCE, rows, _day_slices(MONTH_FIRST, MONTH_LAST))
    return wh.read(ACCOUNT_BALANCE).where(F.col("on_date") >= F.lit(MONTH_FIRST))


def f101_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form 101 for January 2018 straight from postings, without writing it."""
    src = SourceTables(spark, data_dir)
    seed = L.opening_balance(src.balance_snapshot, src.accounts, src.exchange_rates, SEED_DAY)
    return L.f101_from_postings(src.postings, src.accounts, src.exchange_rates,
                                src.ledger_accounts, seed, REPORT_DATE)


def f101_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form 101 for January 2018, its period replaced in the report table."""
    wh = _warehouse(spark, "f101-report")
    from_date, to_date = MONTH_FIRST, MONTH_LAST
    wh.replace_partitions(F101_REPORT, f101_report_rows(spark, data_dir),
                          [{"from_date": from_date, "to_date": to_date}])
    return wh.read(F101_REPORT)


def f101_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotals of January's Form 101 by first-order account, section and chapter."""
    return L.f101_subtotals(f101_report(spark, data_dir), SourceTables(spark, data_dir).ledger_accounts,
                            REPORT_DATE)


# -- marts as the legacy warehouse SQL computed them ---------------------------

def opening_balance_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance seed as the legacy query built it: one row per snapshot row and version."""
    src = SourceTables(spark, data_dir)
    return W.opening_balance_as_written(src.balance_snapshot, src.accounts, src.exchange_rates,
                                        SEED_DAY)


def account_turnover_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """January turnover as the legacy query computed it, multiplied postings and rates included."""
    src = SourceTables(spark, data_dir)
    return W.account_turnover_as_written(src.postings, src.accounts, src.exchange_rates,
                                         MONTH_FIRST, MONTH_LAST)


def account_balance_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """January balances as the legacy daily query produced them, with every repeated row."""
    src = SourceTables(spark, data_dir)
    seed = W.opening_balance_as_written(src.balance_snapshot, src.accounts, src.exchange_rates,
                                        SEED_DAY)
    turnover = W.account_turnover_as_written(src.postings, src.accounts, src.exchange_rates,
                                             MONTH_FIRST, MONTH_LAST, wide=True)
    return W.account_balance_as_written(src.accounts, turnover, seed, MONTH_FIRST, MONTH_LAST)


def f101_report_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form 101 over the legacy marts; the turnover and seed are stored once and reused."""
    src = SourceTables(spark, data_dir)
    wh = _warehouse(spark, "f101-as-written")
    seed = wh.stage(W.opening_balance_as_written(src.balance_snapshot, src.accounts,
                                                 src.exchange_rates, SEED_DAY), ACCOUNT_BALANCE)
    turnover = W.account_turnover_as_written(src.postings, src.accounts, src.exchange_rates,
                                             MONTH_FIRST, MONTH_LAST, wide=True)
    turnover = wh.stage(turnover, TableSpec("dm", "turnover_as_written", turnover.schema))
    balances = W.balance_copies_as_written(src.accounts, turnover, seed, MONTH_FIRST, MONTH_LAST)
    return W.f101_report_as_written(src.accounts, src.ledger_accounts, balances.unionByName(
        seed.withColumn("copies", F.lit(1).cast("bigint"))), turnover, REPORT_DATE)


# -- the month-end close and restartable balance runs --------------------------

class LedgerClose:
    """Writes the marts of one month in order, each step logged.

    Every step reads what the earlier steps stored; each slice written
    replaces what the slice held, so a rerun leaves identical tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: Warehouse,
                 seed_day: dt.date = SEED_DAY, first: dt.date = MONTH_FIRST,
                 last: dt.date = MONTH_LAST, report_date: dt.date = REPORT_DATE):
        self.src = SourceTables(spark, data_dir)
        self.wh = warehouse
        self.log = RunLog(warehouse)
        self.seed_day, self.first, self.last, self.report_date = seed_day, first, last, report_date

    @contextmanager
    def _step(self, task_name: str, table: TableSpec) -> Iterator[dict]:
        """A logged step, with enough tasks for both sides of every posting and all account versions."""
        rows = 2 * self.src.postings.count() + self.src.accounts.count()
        with self.log.step(task_name, table.qualified) as info, enough_tasks(self.wh.spark, rows):
            yield info

    def seed(self) -> None:
        with self._step("opening_balance", ACCOUNT_BALANCE) as info:
            rows = L.opening_balance(self.src.balance_snapshot, self.src.accounts,
                                     self.src.exchange_rates, self.seed_day)
            info["rows"] = self.wh.replace_partitions(ACCOUNT_BALANCE, rows,
                                                      [{"on_date": self.seed_day}])

    def turnover(self, days: list[dt.date] | None = None) -> None:
        """Turnover of the whole range, or of ``days`` alone."""
        days = days or month_days(self.first, self.last)
        with self._step("account_turnover", ACCOUNT_TURNOVER) as info:
            postings = self.src.postings.where(F.col("oper_date").isin(days))
            rows = L.account_turnover(postings, self.src.accounts, self.src.exchange_rates,
                                      days[0], days[-1])
            info["rows"] = self.wh.replace_partitions(ACCOUNT_TURNOVER, rows,
                                                      [{"on_date": d} for d in days], in_place=True)

    def balances(self, start: dt.date | None = None, also: Callable[[DataFrame, int], None] | None = None) -> None:
        """Balances from ``start`` (default: the month's first day) to the month end.

        The day before ``start`` is read from the stored mart; days from
        ``start`` on are replaced, earlier days are kept.  ``also`` gets the new
        rows once they are stored, still dealt by account, and to how many
        tasks, so that it needn't shuffle the mart.
        """
        start = start or self.first
        with self._step("account_balance", ACCOUNT_BALANCE) as info:
            prev = start - dt.timedelta(days=1)
            # only this day is read from the mart that changes
            stored = self.wh.stage(self.wh.read(ACCOUNT_BALANCE).where(F.col("on_date") == F.lit(prev)), ACCOUNT_BALANCE)
            own = self.wh.last_stage
            tasks = L.balance_tasks(self.src.accounts, start, self.last)
            rows = L.balance_from_turnover(self.src.accounts, self.wh.read(ACCOUNT_TURNOVER),
                                           stored, start, self.last, tasks)
            if also:
                rows = rows.persist(StorageLevel.DISK_ONLY)
            info["rows"] = self.wh.replace_partitions(ACCOUNT_BALANCE, rows,
                                                      _day_slices(start, self.last), in_place=True)
            if also:
                also(rows, tasks)
                rows.unpersist()
            self.wh._drop_own_stage(own)

    def last_stored_balance_day(self) -> dt.date | None:
        """The latest day of the month already in the balance mart."""
        row = (self.wh.read(ACCOUNT_BALANCE)
               .where(F.col("on_date").between(F.lit(self.first), F.lit(self.last)))
               .agg(F.max("on_date")).first())
        return row[0] if row else None

    def resume_balances(self) -> None:
        """Continues the balance run after the last stored day."""
        done = self.last_stored_balance_day()
        start = self.first if done is None else done + dt.timedelta(days=1)
        if start <= self.last:
            self.balances(start)

    def report(self) -> None:
        with self._step("f101_report", F101_REPORT) as info:
            rows = L.f101_report(self.src.accounts, self.src.ledger_accounts,
                                 self.wh.read(ACCOUNT_BALANCE), self.wh.read(ACCOUNT_TURNOVER),
                                 self.report_date)
            from_date, to_date = self.first, self.last
            info["rows"] = self.wh.replace_partitions(
                F101_REPORT, rows, [{"from_date": from_date, "to_date": to_date}])

    def run(self) -> DataFrame:
        self.seed()
        self.turnover()
        self.balances()
        self.report()
        return self.wh.read(F101_REPORT)


def close_month(spark: SparkSession, data_dir: str, warehouse: Warehouse, report_date: dt.date) -> DataFrame:
    """Closes the month before ``report_date`` in a lasting warehouse; returns its Form 101.

    Balances carry on from the stored ones of the day before the month.  If there are none, they start
    from that day's balance snapshot.
    """
    first, last = L.period_of(report_date)
    before = first - dt.timedelta(days=1)
    close = LedgerClose(spark, data_dir, warehouse, before, first, last, report_date)
    if not warehouse.exists(ACCOUNT_BALANCE) or before not in warehouse.stored_days(ACCOUNT_BALANCE):
        close.seed()
    close.turnover()
    close.balances()
    close.report()
    return warehouse.read(F101_REPORT).where(F.col("from_date") == F.lit(first))


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed, daily turnover, daily balances and Form 101 for January 2018."""
    close = LedgerClose(spark, data_dir, _warehouse(spark, "month-end-close"))
    return close.run()


def account_balance_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A balance run stopped after 15 January, resumed, then rerun from a back-dated day.

    Returns the whole balance mart; it equals one uninterrupted run.
    """
    close = LedgerClose(spark, data_dir, _warehouse(spark, "balance-restart"),
                        last=dt.date(2018, 1, 15))
    close.seed()
    close.turnover()
    close.balances()
    close.last = MONTH_LAST
    close.turnover()
    close.resume_balances()
    close.balances(dt.date(2018, 1, 20))
    return close.wh.read(ACCOUNT_BALANCE)


# -- reads and writes of the stored marts ----------------------------------------

def join_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """January balances with the same account's balance of the previous calendar day."""
    src = SourceTables(spark, data_dir)
    seed = L.opening_balance(src.balance_snapshot, src.accounts, src.exchange_rates, SEED_DAY)
    mart = seed.unionByName(L.account_balance(src.postings, src.accounts, src.exchange_rates,
                                              seed, MONTH_FIRST, MONTH_LAST))
    return previous_day_values(mart).where(F.col("on_date") >= F.lit(MONTH_FIRST))


def previous_day_values(mart: DataFrame) -> DataFrame:
    """Adds ``prev_balance_out``: the balance of the calendar day before, else NULL.

    One window per account instead of a self-join: the previous row counts
    only when it is exactly the day before.
    """
    w = Window.partitionBy("account_rk").orderBy("on_date")
    prev_day = F.lag("on_date").over(w)
    return mart.select("account_rk", "on_date", "balance_out",
                       F.when(prev_day == F.date_sub("on_date", 1), F.lag("balance_out").over(w))
                       .alias("prev_balance_out"))


def write_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover of 1-15 January, then 16-31 January and 15 January appended again."""
    wh = _warehouse(spark, "write-append")
    rows = wh.stage(account_turnover_rows(spark, data_dir), ACCOUNT_TURNOVER)
    mid, after = dt.date(2018, 1, 15), dt.date(2018, 1, 16)
    wh.full_refresh(ACCOUNT_TURNOVER, rows.where(F.col("on_date") <= F.lit(mid)))
    wh.append(ACCOUNT_TURNOVER, rows.where(F.col("on_date") >= F.lit(after)))
    wh.append(ACCOUNT_TURNOVER, rows.where(F.col("on_date") == F.lit(mid)))
    return wh.read(ACCOUNT_TURNOVER)


def write_replace_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The January turnover mart with 20 January replaced twice and 21 January emptied."""
    wh = _warehouse(spark, "write-replace-slice")
    rows = wh.stage(account_turnover_rows(spark, data_dir), ACCOUNT_TURNOVER)
    wh.replace_partitions(ACCOUNT_TURNOVER, rows, _day_slices(MONTH_FIRST, MONTH_LAST))
    day20, day21 = dt.date(2018, 1, 20), dt.date(2018, 1, 21)
    for _ in range(2):
        wh.replace_partitions(ACCOUNT_TURNOVER, rows.where(F.col("on_date") == F.lit(day20)),
                              [{"on_date": day20}])
    wh.replace_partitions(ACCOUNT_TURNOVER, rows.limit(0), [{"on_date": day21}])
    return wh.read(ACCOUNT_TURNOVER)
