"""Versioned tables: days without a valid version or with several, and histories without overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.spans import FROM, TO, merge_spans
from ledgerflow.operators.temporal import END, START
from ledgerflow.schemas import ACCOUNTS


def version_conflicts(table: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Spans of days on which a key has no valid version (a gap) or several (an overlap).

    Columns: ``key_rk``, ``from_date``, ``to_date`` and ``n_versions``, how many versions hold on
    each of these days.  ``to_date`` is NULL for an overlap that never ends.  Days before a key's first
    start and after its last end are no gaps.  Versions without a key or a start, or that end before
    they start, are ignored; a NULL end is open.

    A version adds one to the count on its first day and takes it off after its last.  These
    changes are added up per key and day before anything is ordered, so a key with very many
    versions comes down to its distinct days.
    """
    first, last = F.col(start), F.col(end)
    change = F.array(F.struct(first.alias("day"), F.lit(1).cast("bigint").alias("change")),
                     F.struct(F.date_add(last, 1).alias("day"), F.lit(-1).cast("bigint").alias("change")))
    changes = (table.where(F.col(key).isNotNull() & first.isNotNull() & (last.isNull() | (last >= first)))
               .select(F.col(key).cast("bigint").alias("key_rk"), F.inline(change)).where("day IS NOT NULL")
               .groupBy("key_rk", "day").agg(F.sum("change").alias("change")).where("change != 0"))
    in_order = Window.partitionBy("key_rk").orderBy("day")
    until_now = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = changes.select("key_rk", F.col("day").alias(FROM),
                             F.date_sub(F.lead("day").over(in_order), 1).alias(TO),
                             F.sum("change").over(until_now).alias("n_versions"))
    return counted.where((F.col("n_versions") > 1) | ((F.col("n_versions") == 0) & F.col(TO).isNotNull()))


def account_history(accounts: DataFrame) -> DataFrame:
    """The accounts table with at most one version of an account on any day.

    A day belongs to the latest-starting version that holds on it, so a newer version hides an
    older one, which comes back if it lasts longer.  Versions that follow each other without a
    change become one.  Every lookup of a version by day gives the same before and after.

    Each version is cut where another one of its account starts or ends, and of the pieces that
    cover the same days the latest-starting version's stays.
    """
    described = [c for c in ACCOUNTS.columns if c not in (START, END, "account_rk")]
    versions = accounts.select(ACCOUNTS.columns).where(F.col(START) <= F.col(END))
    cuts = versions.groupBy("account_rk").agg(F.array_sort(F.array_union(
        F.collect_set(START), F.collect_set(F.date_add(END, 1)))).alias("cuts"))
    inside = F.filter("cuts", lambda day: (day >= F.col(START)) & (day <= F.col(END)))
    ends = F.filter("cuts", lambda day: (day > F.col(START)) & (day <= F.date_add(END, 1)))
    pieces = (versions.join(cuts, "account_rk")
              .select("account_rk", START, *described, F.inline(F.arrays_zip(inside.alias(FROM), ends.alias("next"))))
              .groupBy("account_rk", FROM, "next").agg(F.max_by(F.struct(*described), START).alias("version"))
              .select("account_rk", FROM, F.date_sub("next", 1).alias(TO), "version.*"))
    return merge_spans(pieces, ["account_rk"], described).select(
        F.col(FROM).alias(START), F.col(TO).alias(END), "account_rk", *described)
