"""Joins on keys of which a few may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in this many rows is heavy.  So there are never more heavy keys than this.
HEAVY_SHARE = 500


def heavy_keys(rows: DataFrame, key: str, share: int = HEAVY_SHARE) -> list:
    """The values of ``key`` that hold more than one in ``share`` of the rows; at most ``share``."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    largest = counts.orderBy(F.desc("n")).limit(share).collect()
    total = rows.count() if largest else 0
    return [value for value, n in largest if n * share > total]


def join_by_weight(rows: DataFrame, lookup: DataFrame, key: str, others: tuple[str, ...] = (),
                   heavy: list | None = None) -> DataFrame:
    """``rows`` left-joined with ``lookup`` on ``key`` and ``others``.

    Rows of heavy keys stay where they are: their part of the lookup is small, since there are at
    most ``HEAVY_SHARE`` such keys, and goes to every task.  All other rows are shuffled.  The lookup
    may hold a bounded number of rows for one key.
    """
    on = [key, *others]
    if heavy is None:
        heavy = heavy_keys(rows, key)
    if not heavy:
        return rows.join(lookup, on, "left")
    is_heavy = F.coalesce(F.col(key).isin(heavy), F.lit(False))
    columns = [*rows.columns, *[c for c in lookup.columns if c not in on]]
    few = rows.where(is_heavy).join(F.broadcast(lookup.where(is_heavy)), on, "left")
    return few.select(columns).unionByName(rows.where(~is_heavy).join(lookup, on, "left").select(columns))
