"""Running totals that restart after a gap or a missing value.

For rows ``x(d)`` ordered by day within a key, the total obeys
``t(d) = coalesce(t(d-1), 0) + x(d)``, where ``t(d-1)`` is the total of the
previous calendar day (missing when that day has no row) and a NULL ``x``
gives a NULL total.  Instead of a day-by-day loop, every row that does not
continue a run (first row, a day skipped, or a NULL before it) starts a run,
and the total is the cumulative sum minus the cumulative sum before the run
started.  Two window passes over one partitioning and ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_with_restarts(df: DataFrame, key: str, day: str, values: dict[str, str],
                          dtype: str = "decimal(30,8)") -> DataFrame:
    """Adds, for each ``value -> output`` pair, the restarting running total.

    Sums are kept in ``dtype`` so that decimal arithmetic never has to drop
    fractional digits to fit Spark's 38-digit limit.
    """
    w = Window.partitionBy(key).orderBy(day)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_day = F.lag(F.col(day)).over(w)
    breaks_day = prev_day.isNull() | (prev_day != F.date_sub(F.col(day), 1))
    # all values at once, so that the rows go through each window pass once
    passes = {}
    for value, out in values.items():
        x = F.coalesce(F.col(value), F.lit(0)).cast(dtype)
        passes[f"_{out}_start"] = breaks_day | F.lag(F.col(value)).over(w).isNull()
        passes[f"_{out}_cum"] = F.sum(x).over(upto).cast(dtype)
    staged = df.withColumns(passes)
    exprs = {}
    for value, out in values.items():
        x = F.coalesce(F.col(value), F.lit(0)).cast(dtype)
        before_run = (F.col(f"_{out}_cum") - x).cast(dtype)
        base = F.last(F.when(F.col(f"_{out}_start"), before_run), ignorenulls=True).over(upto)
        exprs[out] = F.when(F.col(value).isNotNull(), (F.col(f"_{out}_cum") - base).cast(dtype))
    result = staged.withColumns(exprs)
    helpers = [c for out in values.values() for c in (f"_{out}_start", f"_{out}_cum")]
    return result.drop(*helpers)
