"""Reconciliation checks over the ledger marts.

* :func:`reconcile_turnover` lists the account-days where two turnover
  marts disagree (typically the current marts against the legacy ones
  during a migration), side by side.
* :func:`balance_identity` verifies, per account valid on every day of a
  period, that the closing balance equals the opening balance plus the
  signed turnover of the period, in account currency and in roubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codes import char_sign
from ledgerflow.functions.money import MONEY
from ledgerflow.operators.temporal import END, START, expand_days

AMOUNTS = ["credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]


def reconcile_turnover(left: DataFrame, right: DataFrame, left_name: str = "documented",
                       right_name: str = "legacy") -> DataFrame:
    """Account-days present in only one mart, or whose amounts differ (NULL-safe).

    Both marts are keyed by ``(on_date, account_rk)``; the join shuffles both
    on that key once.
    """
    l = left.select("on_date", "account_rk", F.lit(True).alias("_in_left"),
                    *[F.col(c).alias(f"{left_name}_{c}") for c in AMOUNTS])
    r = right.select("on_date", "account_rk", F.lit(True).alias("_in_right"),
                     *[F.col(c).alias(f"{right_name}_{c}") for c in AMOUNTS])
    joined = l.join(r, ["on_date", "account_rk"], "full_outer")
    same = F.lit(True)
    for c in AMOUNTS:
        same = same & F.col(f"{left_name}_{c}").eqNullSafe(F.col(f"{right_name}_{c}"))
    kind = (F.when(F.col("_in_right").isNull(), F.lit(f"only_{left_name}"))
            .when(F.col("_in_left").isNull(), F.lit(f"only_{right_name}"))
            .when(~same, F.lit("amounts_differ")))
    return (joined.withColumn("difference", kind).where(F.col("difference").isNotNull())
            .select("on_date", "account_rk", "difference",
                    *[f"{left_name}_{c}" for c in AMOUNTS], *[f"{right_name}_{c}" for c in AMOUNTS]))


def balance_identity(accounts: DataFrame, seed: DataFrame, turnover: DataFrame,
                     balances: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per account valid on every day of ``[first, last]`` with one characteristic.

    Columns: opening (the seed), signed turnover of the period, closing on
    ``last``, the closing the identity expects, and whether it holds, in
    account currency and in roubles.  An account whose characteristic is
    neither asset nor liability on some day is left out, since its balance
    restarts.
    """
    days = (last - first).days + 1
    valid = (expand_days(accounts.select("account_rk", START, END, "char_type"), first, last)
             .groupBy("account_rk")
             .agg(F.countDistinct("on_date").alias("valid_days"),
                  F.min(char_sign("char_type")).alias("sign"),
                  F.max(char_sign("char_type")).alias("max_sign"),
                  F.count_if(char_sign("char_type").isNull()).alias("unknown"))
             .where((F.col("valid_days") == days) & (F.col("unknown") == 0)
                    & (F.col("sign") == F.col("max_sign")))
             .select("account_rk", "sign"))
    money = "decimal(23,8)"
    none = F.lit(None).cast(money)
    opening = seed.where(F.col("on_date") == F.lit(first - dt.timedelta(days=1))).select(
        "account_rk", F.col("balance_out").alias("open"), F.col("balance_out_rub").alias("open_rub"),
        *[none.alias(c) for c in ("net", "net_rub", "close", "close_rub")])
    moves = turnover.where(F.col("on_date").between(F.lit(first), F.lit(last))).select(
        "account_rk", none.alias("open"), none.alias("open_rub"),
        (F.coalesce("debet_amount", F.lit(0)) - F.coalesce("credit_amount", F.lit(0))).cast(money)
        .alias("net"),
        (F.coalesce("debet_amount_rub", F.lit(0)) - F.coalesce("credit_amount_rub", F.lit(0)))
        .cast(money).alias("net_rub"), none.alias("close"), none.alias("close_rub"))
    closing = balances.where(F.col("on_date") == F.lit(last)).select(
        "account_rk", none.alias("open"), none.alias("open_rub"), none.alias("net"),
        none.alias("net_rub"), F.col("balance_out").alias("close"),
        F.col("balance_out_rub").alias("close_rub"))
    sums = (opening.unionByName(moves).unionByName(closing).groupBy("account_rk")
            .agg(*[F.sum(c).cast("decimal(30,8)").alias(c)
                   for c in ("open", "open_rub", "net", "net_rub", "close", "close_rub")]))
    rows = valid.join(sums, "account_rk", "left")

    def expected(open_col: str, net_col: str) -> F.Column:
        # narrow types keep every fractional digit within Spark's 38-digit limit
        opening = F.coalesce(F.col(open_col), F.lit(0)).cast("decimal(25,8)")
        net = F.coalesce(F.col(net_col), F.lit(0)).cast("decimal(25,8)")
        return (opening + F.col("sign").cast("decimal(2,0)") * net).cast(MONEY)

    return rows.select(
        "account_rk",
        F.coalesce("open", F.lit(0)).cast(MONEY).alias("opening"),
        F.coalesce("net", F.lit(0)).cast(MONEY).alias("debit_minus_credit"),
        F.col("close").cast(MONEY).alias("closing"),
        expected("open", "net").alias("expected_closing"),
        F.coalesce("open_rub", F.lit(0)).cast(MONEY).alias("opening_rub"),
        F.coalesce("net_rub", F.lit(0)).cast(MONEY).alias("debit_minus_credit_rub"),
        F.col("close_rub").cast(MONEY).alias("closing_rub"),
        expected("open_rub", "net_rub").alias("expected_closing_rub"),
        (F.col("close").cast(MONEY).eqNullSafe(expected("open", "net"))
         & F.col("close_rub").cast(MONEY).eqNullSafe(expected("open_rub", "net_rub")))
        .alias("holds"))
