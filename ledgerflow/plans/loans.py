"""The loan-holiday mart and the period checks around the loan sources.

Deal versions are matched to repayment holidays and products on the same
effectivity start date (not as-of).  The product dictionary has a fixed
size, so Spark may broadcast it; holidays grow with the deals and
are shuffle-joined, with adaptive execution splitting a skewed deal key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MART_COLUMNS = [
    "deal_rk", "effective_from_date", "effective_to_date", "agreement_rk", "client_rk",
    "account_rk", "department_rk", "product_rk", "product_name", "deal_type_cd",
    "deal_start_date", "deal_name", "deal_number", "deal_sum", "loan_holiday_type_cd",
    "loan_holiday_start_date", "loan_holiday_finish_date", "loan_holiday_fact_finish_date",
    "loan_holiday_finish_flg", "loan_holiday_last_possible_date",
]
HOLIDAY_FIELDS = ["loan_holiday_type_cd", "loan_holiday_start_date", "loan_holiday_finish_date",
                  "loan_holiday_fact_finish_date", "loan_holiday_finish_flg",
                  "loan_holiday_last_possible_date"]
PERIOD = ["effective_from_date", "effective_to_date"]


def loan_holiday_info(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """Every deal row with its same-date holidays and product name.

    Each match multiplies rows, no match leaves NULLs, and the effectivity
    dates come from the holiday side.
    """
    d = deals.alias("d")
    h = holidays.select("deal_rk", *HOLIDAY_FIELDS,
                        F.col("effective_from_date").alias("h_from"),
                        F.col("effective_to_date").alias("h_to")).alias("h")
    p = products.select(F.col("product_rk").alias("p_rk"), "product_name",
                        F.col("effective_from_date").alias("p_from")).alias("p")
    joined = (d.join(h, (F.col("d.deal_rk") == F.col("h.deal_rk"))
                     & (F.col("d.effective_from_date") == F.col("h.h_from")), "left")
              .join(p, (F.col("p.p_rk") == F.col("d.product_rk"))
                    & (F.col("p.p_from") == F.col("d.effective_from_date")), "left"))
    return joined.select(
        F.col("d.deal_rk").alias("deal_rk"), F.col("h_from").alias("effective_from_date"),
        F.col("h_to").alias("effective_to_date"), "d.agreement_rk", "d.client_rk", "d.account_rk",
        "d.department_rk", "d.product_rk", "product_name", "d.deal_type_cd", "d.deal_start_date",
        "d.deal_name", F.col("d.deal_num").alias("deal_number"), "d.deal_sum", *HOLIDAY_FIELDS)


def same_version_holidays(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Deal rows with holidays of the same deal and effectivity start date."""
    h = holidays.select("deal_rk", "effective_from_date", "loan_holiday_type_cd",
                        "loan_holiday_start_date",
                        F.col("effective_to_date").alias("holiday_to_date"))
    return (deals.select("deal_rk", "effective_from_date", "deal_num")
            .join(h, ["deal_rk", "effective_from_date"], "left"))


def period_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows per (source, effectivity period), NULL dates as values, sorted."""
    parts = [df.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("cnt_rows"))
             .select(F.lit(name).alias("source"), *PERIOD, "cnt_rows")
             for name, df in sources.items()]
    profile = reduce(DataFrame.unionByName, parts)
    return profile.orderBy(F.col("source").asc(), F.col("effective_from_date").asc_nulls_last(),
                           F.col("effective_to_date").asc_nulls_last())


def missing_periods(sources: dict[str, DataFrame]) -> DataFrame:
    """(source, period) pairs where a period seen in some source is absent.

    Periods are complete (both dates set) pairs.  Per period the set of
    sources holding it is collected (at most one entry per source) and the
    others are listed, so no sources-times-periods product is built.
    """
    names = list(sources)
    present = reduce(DataFrame.unionByName, [
        df.where(F.col("effective_from_date").isNotNull() & F.col("effective_to_date").isNotNull())
        .select(*PERIOD).distinct().withColumn("source", F.lit(name))
        for name, df in sources.items()])
    per_period = present.groupBy(*PERIOD).agg(F.collect_set("source").alias("present"))
    everyone = F.array(*[F.lit(n) for n in names])
    return (per_period.select(*PERIOD, F.explode(F.array_except(everyone, F.col("present")))
                              .alias("source"))
            .select("source", *PERIOD))


def duplicate_key_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys (key_rk, effective_from_date) that occur more than once per source."""
    parts = [df.groupBy(F.col(key).alias("key_rk"), "effective_from_date")
             .agg(F.count(F.lit(1)).alias("cnt_rows"))
             .where(F.col("cnt_rows") > 1)
             .select(F.lit(name).alias("source"), "key_rk", "effective_from_date", "cnt_rows")
             for name, (df, key) in tables.items()]
    return reduce(DataFrame.unionByName, parts)
