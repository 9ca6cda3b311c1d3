"""Spans of days on which something stays the same.

A span has a first and a last day, both included.  A single day is a span too, so daily rows and
stored spans can be merged together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.temporal import expand_days

FROM, TO = "from_date", "to_date"


def merge_spans(spans: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The longest spans with the same ``values``: those that follow each other without a gap are joined.

    The spans of a key may not overlap.  NULL equals NULL.  Columns: ``key``, ``from_date``,
    ``to_date`` and ``values``.
    """
    in_order = Window.partitionBy(*key).orderBy(FROM)
    same = F.lag(TO).over(in_order) == F.date_sub(FROM, 1)
    for c in values:
        same = same & F.lag(c).over(in_order).eqNullSafe(F.col(c))
    starts = spans.withColumn("_starts", F.when(same, 0).otherwise(1))
    return (starts.withColumn("_run", F.sum("_starts").over(in_order))
            .groupBy(*key, "_run", *values).agg(F.min(FROM).alias(FROM), F.max(TO).alias(TO))
            .select(*key, FROM, TO, *values))


def days_as_spans(daily: DataFrame, day: str = "on_date") -> DataFrame:
    """Daily rows as spans of one day."""
    return daily.withColumns({FROM: F.col(day), TO: F.col(day)}).drop(day)


def days_of_spans(spans: DataFrame, first: dt.date, last: dt.date, day: str = "on_date") -> DataFrame:
    """One row for every day of the range that a span covers."""
    return expand_days(spans, first, last, FROM, TO, day_col=day).drop(FROM, TO)
