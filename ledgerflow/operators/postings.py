"""Double-entry postings seen from the accounts' side.

A posting names a debit account and a credit account.  Splitting it into
two legs in one scan relates each account to postings in both roles without
joining the fact table twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY, to_money

ACTIVITY_COLUMNS = ["on_date", "account_rk", "n_debit", "n_credit", "debet_sum", "credit_sum"]


def posting_legs(postings: DataFrame, first: dt.date | None = None,
                 last: dt.date | None = None) -> DataFrame:
    """One debit leg and one credit leg per posting row.

    Legs have the columns of daily totals (``ACTIVITY_COLUMNS``): a leg
    counts 1 on its side and carries its amount as money, so legs and stored
    totals can be summed together.  With a range, postings outside it are
    filtered at the scan.
    """
    p = postings
    if first is not None:
        p = p.where(F.col("oper_date").between(F.lit(first), F.lit(last)))
    none = F.lit(None).cast(MONEY)
    legs = F.array(
        F.struct(F.col("debet_account_rk").alias("account_rk"),
                 F.lit(1).cast("long").alias("n_debit"), F.lit(0).cast("long").alias("n_credit"),
                 to_money("debet_amount").alias("debet_sum"), none.alias("credit_sum")),
        F.struct(F.col("credit_account_rk").alias("account_rk"),
                 F.lit(0).cast("long").alias("n_debit"), F.lit(1).cast("long").alias("n_credit"),
                 none.alias("debet_sum"), to_money("credit_amount").alias("credit_sum")),
    )
    return p.select(F.col("oper_date").alias("on_date"), F.inline(legs))


def leg_totals() -> list:
    """Aggregates adding legs or partial totals into per account-day totals."""
    return [
        F.sum("n_debit").alias("n_debit"),
        F.sum("n_credit").alias("n_credit"),
        F.sum("debet_sum").cast(MONEY).alias("debet_sum"),
        F.sum("credit_sum").cast(MONEY).alias("credit_sum"),
    ]


def daily_posting_totals(postings: DataFrame, first: dt.date | None = None,
                         last: dt.date | None = None) -> DataFrame:
    """Per (on_date, account_rk): debit and credit counts and money sums.

    The aggregate combines map-side, so an account on one side of a large
    share of postings reaches the shuffle as one row per task and day.
    """
    return (posting_legs(postings, first, last)
            .groupBy("on_date", "account_rk").agg(*leg_totals()))
