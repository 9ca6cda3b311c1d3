"""Stored marts of a closed month corrected for late postings, by differences.

Only accounts with late postings are read again.  Their turnover is added to what is stored, and
the balance moves by the running total of the differences, from the late posting's day until the
balance next restarts from 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY
from ledgerflow.operators.postings import daily_posting_totals
from ledgerflow.operators.running import running_with_restarts
from ledgerflow.operators.spans import days_as_spans, merge_spans
from ledgerflow.plans import ledger as L

_SIDES = ("credit_amount", "debet_amount")


def turnover_changes(late: DataFrame, accounts: DataFrame, rates: DataFrame, turnover: DataFrame,
                     first: dt.date, last: dt.date) -> DataFrame:
    """The turnover rows that late postings add or change, with the balance difference of their day.

    Columns: those of the turnover mart with the new amounts, ``delta`` and ``delta_rub``.  Late
    postings of other days, and of days on which their account isn't valid, change nothing.
    Roubles are converted again from the new sum, as rounding doesn't add up.
    """
    totals = daily_posting_totals(late, first, last)
    days = L.active_days(totals, accounts)
    before = turnover.select("on_date", "account_rk", *[F.col(c).alias(f"{c}_before") for c in (
        *_SIDES, *[f"{s}_rub" for s in _SIDES])])
    both = days.join(before, ["on_date", "account_rk"], "left")

    def added(total: str, stored: str) -> F.Column:
        """NULL only if neither side has an amount."""
        return F.coalesce(F.col(total) + F.col(stored), total, stored).cast(MONEY)

    changed = L.turnover_amounts(L.with_rates(both.withColumns({
        "credit_sum": added("credit_sum", "credit_amount_before"),
        "debet_sum": added("debet_sum", "debet_amount_before")}), rates, first, last))

    def moved(suffix: str) -> F.Column:
        def change(side: str) -> F.Column:
            zero = F.lit(0).cast(MONEY)
            return F.coalesce(f"{side}{suffix}", zero) - F.coalesce(f"{side}{suffix}_before", zero)

        return (F.col("sign") * (change("debet_amount") - change("credit_amount"))).cast(MONEY)

    return changed.select(*L.TURNOVER_COLUMNS, moved("").alias("delta"), moved("_rub").alias("delta_rub"))


def balance_changes(balances: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored balances of the accounts in ``changes``, with the difference that each day gets.

    ``balances`` holds the closed days.  A day's difference is NULL where the balance is.
    """
    touched = balances.join(changes.select("account_rk").distinct(), "account_rk", "left_semi")
    rows = touched.join(changes.select("on_date", "account_rk", "delta", "delta_rub"), ["on_date", "account_rk"], "left")
    moved = {name: F.when(F.col(balance).isNotNull(), F.coalesce(name, F.lit(0))).cast(MONEY)
             for name, balance in (("delta", "balance_out"), ("delta_rub", "balance_out_rub"))}
    return running_with_restarts(rows.withColumns(moved), "account_rk", "on_date", {
        "delta": "difference", "delta_rub": "difference_rub"}).select(
        *L.BALANCE_COLUMNS, F.col("difference").cast(MONEY), F.col("difference_rub").cast(MONEY))


def with_differences(balances: DataFrame, differences: DataFrame) -> DataFrame:
    """``balances`` with the differences of :func:`balance_changes` added."""
    moved = differences.select("account_rk", "on_date", "difference", "difference_rub")
    both = balances.join(moved, ["account_rk", "on_date"], "left")
    return both.select("account_rk", *[
        (F.col(balance) + F.coalesce(change, F.lit(0))).cast(MONEY).alias(balance)
        for balance, change in (("balance_out", "difference"), ("balance_out_rub", "difference_rub"))], "on_date")


def correction_spans(differences: DataFrame) -> DataFrame:
    """Per account, the spans of days with the same difference, where there is one."""
    corrected = differences.where("difference != 0 OR difference_rub != 0").dropna(
        subset=["difference", "difference_rub"])
    return merge_spans(days_as_spans(corrected.select("account_rk", "on_date", "difference", "difference_rub")),
                       ["account_rk"], ["difference", "difference_rub"])
