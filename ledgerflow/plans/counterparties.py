"""Who is posted against whom: ledger accounts in a matrix, and numbers of counterparties."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codes import ledger_prefix
from ledgerflow.functions.money import MONEY, convert, to_money
from ledgerflow.operators.skew import join_by_weight
from ledgerflow.operators.temporal import END, START, expand_days
from ledgerflow.plans.ledger import with_rates

#: Buckets of a sketch, as a power of 2.  Its standard error is 0.8 percent.
SKETCH_SIZE = 14


def ledger_correspondence(postings: DataFrame, accounts: DataFrame, rates: DataFrame, first: dt.date,
                          last: dt.date) -> DataFrame:
    """Postings and roubles per pair of debited and credited ledger account.

    A side's ledger account is that of its account's latest-starting version valid on the day,
    NULL without one.  Each amount is converted at the rate of that version's currency, and rounded
    before it is added up.  NULL amounts are skipped.

    Every posting meets the versions of two accounts.  The few accounts on a large share of the
    postings are looked up without moving their rows.
    """
    versions = (expand_days(accounts, first, last).groupBy("account_rk", "on_date")
                .agg(F.max_by(F.struct("account_number", "currency_rk"), START).alias("version"))
                .select("account_rk", "on_date", "version.*"))
    known = with_rates(versions, rates, first, last).select(
        "account_rk", "on_date", ledger_prefix("account_number").alias("ledger_account"), "rate")
    rows = postings.where(F.col("oper_date").between(F.lit(first), F.lit(last))).withColumnRenamed("oper_date", "on_date")
    for side in ("debet", "credit"):
        of_side = known.withColumnsRenamed({"account_rk": f"{side}_account_rk", "rate": f"{side}_rate",
                                            "ledger_account": f"{side}_ledger_account"})
        rows = join_by_weight(rows, of_side, f"{side}_account_rk", ("on_date",))
    roubles = [F.sum(convert(to_money(f"{side}_amount"), F.coalesce(f"{side}_rate", F.lit(1.0))))
               .cast(MONEY).alias(f"{side}_amount_rub") for side in ("debet", "credit")]
    return rows.groupBy("debet_ledger_account", "credit_ledger_account").agg(
        F.count("*").alias("n_postings"), *roubles)


def correspondence_matrix(pairs: DataFrame) -> DataFrame:
    """Debited roubles with a row per debited and a column per credited ledger account.

    The columns are known ledger accounts, so the chart of accounts bounds their number; postings
    credited to an unknown one are in column ``unknown``.
    """
    named = pairs.withColumn("credit_ledger_account", F.coalesce("credit_ledger_account", F.lit("unknown")))
    columns = sorted(r[0] for r in named.select("credit_ledger_account").distinct().collect())
    return named.groupBy("debet_ledger_account").pivot("credit_ledger_account", columns).agg(F.sum("debet_amount_rub"))


def daily_counterparties(postings: DataFrame) -> DataFrame:
    """Per day and account, a sketch of the accounts on the other side of its postings."""
    sides = F.array(*[F.struct(F.col(f"{own}_account_rk").alias("account_rk"),
                               F.col(f"{other}_account_rk").alias("other"))
                      for own, other in (("credit", "debet"), ("debet", "credit"))])
    return (postings.select(F.col("oper_date").alias("on_date"), F.inline(sides))
            .groupBy("on_date", "account_rk").agg(F.hll_sketch_agg("other", SKETCH_SIZE).alias("counterparties")))


def counterparty_counts(daily: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """About how many different counterparties each account had in each range of days.

    ``daily`` holds the sketches of :func:`daily_counterparties`.  Sketches of several days merge
    without counting anyone twice.
    """
    asked = F.array(*[F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date")) for a, b in ranges])
    inside = F.filter(asked, lambda r: F.col("on_date").between(r["from_date"], r["to_date"]))
    any_range = reduce(lambda a, b: a | b, [F.col("on_date").between(F.lit(a), F.lit(b)) for a, b in ranges])
    return (daily.where(any_range).select("account_rk", "counterparties", F.inline(inside))
            .groupBy("from_date", "to_date", "account_rk")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("counterparties")).alias("n_counterparties")))
