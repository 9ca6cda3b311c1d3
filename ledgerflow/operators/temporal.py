"""Validity intervals: versions valid on a day, day expansion and rate lookups.

Versioned tables carry a start and an end date, both inclusive.  Lookups
stay equi-joins on a (key, day) pair: versions and rates are expanded into
the days of the requested range first, so no join needs a range condition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import RATE

START = "data_actual_date"
END = "data_actual_end_date"


def _day(value: dt.date | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def valid_on(df: DataFrame, day: dt.date, start: str = START, end: str = END,
             open_end: bool = False) -> DataFrame:
    """Rows with ``start <= day <= end``; a NULL end is open when ``open_end``."""
    d = _day(day)
    upper = (F.col(end).isNull() | (d <= F.col(end))) if open_end else (d <= F.col(end))
    return df.where((F.col(start) <= d) & upper)


def valid_strictly_on(df: DataFrame, day: dt.date, start: str = START,
                      end: str = END) -> DataFrame:
    """Rows with ``start < day < end``; a NULL end never qualifies."""
    d = _day(day)
    return df.where((F.col(start) < d) & (d < F.col(end)))


def expand_days(df: DataFrame, first: dt.date, last: dt.date, start: str = START,
                end: str = END, open_end: bool = False, strict: bool = False,
                day_col: str = "on_date") -> DataFrame:
    """Each row repeated for every day of ``[first, last]`` it is valid on.

    ``strict`` excludes the interval's own start and end days.  Rows are
    filtered to the range before expanding, so a row outside it gives none.
    """
    lo_src = F.date_add(F.col(start), 1) if strict else F.col(start)
    hi_src = F.col(end)
    if strict:
        hi_src = F.date_sub(hi_src, 1)
    if open_end:
        hi_src = F.coalesce(hi_src, F.lit(last))
    lo = F.greatest(lo_src, F.lit(first))
    hi = F.least(hi_src, F.lit(last))
    # sequence() counts down when lo > hi, so empty intervals must go first
    overlapping = df.where((lo_src <= F.lit(last)) & (hi_src >= F.lit(first)) & (lo <= hi))
    return overlapping.withColumn(day_col, F.explode(F.sequence(lo, hi)))


def daily_rates(rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One rate per (currency_rk, on_date) of the range.

    The rate of a currency on a day is that of its latest-starting row valid
    that day (a NULL end is open).  A NULL rate counts as 1.  Days without a
    valid row are absent; callers default them to 1.  The result is bounded
    by currencies times days.
    """
    days = expand_days(rates.select("currency_rk", START, END, "reduced_cource"),
                       first, last, open_end=True)
    return (days.groupBy("currency_rk", "on_date")
            .agg(F.max_by("reduced_cource", START).alias("reduced_cource"))
            .select("currency_rk", "on_date",
                    F.coalesce(F.col("reduced_cource"), F.lit(1.0)).alias("rate")))


def interval_rates(rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every rate row valid on each day of the range (NULL end open)."""
    days = expand_days(rates.select("currency_rk", START, END, "reduced_cource"),
                       first, last, open_end=True)
    return days.select("on_date", "currency_rk", F.col(START).alias("rate_start"),
                       F.coalesce(F.col("reduced_cource"), F.lit(1.0)).alias("rate"))


def strict_rate_counts(rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per (currency_rk, on_date): rows holding the day strictly inside.

    ``n_rates`` counts them and ``rate_sum`` adds their rates, a NULL rate
    counting 1.  A NULL end never matches.
    """
    days = expand_days(rates.select("currency_rk", START, END, "reduced_cource"),
                       first, last, strict=True)
    return (days.groupBy("currency_rk", "on_date")
            .agg(F.count(F.lit(1)).alias("n_rates"),
                 F.sum(F.coalesce(F.col("reduced_cource"), F.lit(1.0)).cast(RATE))
                 .alias("rate_sum")))


def latest_version(df: DataFrame, keys: list[str], order: str, value_cols: list[str],
                   alias: str = "version") -> DataFrame:
    """Per key, the listed columns of the row with the greatest ``order``.

    Built as an aggregate (``max_by``), so it combines map-side before the
    shuffle and a hot key does not land in one task whole.  A single
    fixed-width column is aggregated as itself, which lets Spark hash-aggregate.
    """
    if len(value_cols) == 1:
        c = value_cols[0]
        return df.groupBy(*keys).agg(F.max_by(c, order).alias(c))
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(order)).alias(alias))
            .select(*keys, f"{alias}.*"))
