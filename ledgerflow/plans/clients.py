"""Duplicate client versions: find them, number them, remove them.

A client version's intended key is ``(client_rk, effective_from_date)``.
``row_id`` records storage order (lower was stored first) and is unique.

Survivor selection is an aggregate per key (``min`` or ``max_by``), which
combines map-side, followed by a semi- or anti-join on the unique
``row_id``; a key holding a large share of rows therefore never has to sit
in one task.  Numbering rows within a key (``dup_num``, ``rn``) does not use
a window per key either: rows get their position in one global order (key,
then latest end date, then row_id) from a range-partitioned sort, which
spreads even a single key over many tasks, and the position of the key's
first row (a ``min`` per key) is subtracted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.components import connected_groups, linked_by_value
from ledgerflow.operators.skew import join_by_weight
from ledgerflow.session import new_run_dir

KEY = ["client_rk", "effective_from_date"]


def _latest_first() -> list[Column]:
    """End date descending with NULL (open) first, then storage order."""
    return [F.col("effective_to_date").desc_nulls_first(), F.col("row_id").asc()]


def key_counts(clients: DataFrame) -> DataFrame:
    """Rows per key; a NULL key part groups as one value."""
    return clients.groupBy(*KEY).agg(F.count(F.lit(1)).alias("cnt_rows"))


def duplicated_keys(clients: DataFrame) -> DataFrame:
    """Keys (NULL parts included) that occur in more than one row."""
    return key_counts(clients).where(F.col("cnt_rows") > 1)


def first_row_ids(clients: DataFrame) -> DataFrame:
    """Per key, the smallest row_id."""
    return clients.groupBy(*KEY).agg(F.min("row_id").alias("min_row_id"))


def latest_row_ids(clients: DataFrame) -> DataFrame:
    """Per key, the row_id of the latest end date (NULL latest), ties by row_id."""
    order = F.struct(F.col("effective_to_date").isNull(), F.col("effective_to_date"),
                     -F.col("row_id"))
    return clients.groupBy(*KEY).agg(F.max_by("row_id", order).alias("keep_row_id"))


def dedupe_keep_first(clients: DataFrame) -> DataFrame:
    """One row per key: the one stored first."""
    keep = first_row_ids(clients).select(F.col("min_row_id").alias("row_id"))
    return clients.join(keep, "row_id", "left_semi")


def dedupe_keep_latest(clients: DataFrame) -> DataFrame:
    """One row per key: the latest end date, NULL counting as latest; ties to the first stored."""
    keep = latest_row_ids(clients).select(F.col("keep_row_id").alias("row_id"))
    return clients.join(keep, "row_id", "left_semi")


def rows_dropped_by_keep_first(clients: DataFrame) -> DataFrame:
    """The rows keep-first deletes: every row that is not its key's first."""
    keep = first_row_ids(clients).select(F.col("min_row_id").alias("row_id"))
    return clients.join(keep, "row_id", "left_anti")


def rows_dropped_by_keep_latest(clients: DataFrame) -> DataFrame:
    """The rows keep-latest deletes: the drop-set of every key."""
    keep = latest_row_ids(clients).select(F.col("keep_row_id").alias("row_id"))
    return clients.join(keep, "row_id", "left_anti")


def number_in_key(clients: DataFrame, name: str = "rn") -> DataFrame:
    """Adds the row's position within its key, latest end date first, from 1.

    NULL key parts group as one value.
    """
    order = [F.col("client_rk").asc_nulls_last(), F.col("effective_from_date").asc_nulls_last(),
             *_latest_first()]
    placed = global_positions(clients, order, "_pos")
    firsts = placed.groupBy(*KEY).agg(F.min("_pos").alias("_first"))
    same_key = ((placed["client_rk"].eqNullSafe(firsts["client_rk"]))
                & (placed["effective_from_date"].eqNullSafe(firsts["effective_from_date"])))
    joined = placed.join(firsts, same_key).drop(firsts["client_rk"]).drop(firsts["effective_from_date"])
    return (joined.withColumn(name, (F.col("_pos") - F.col("_first") + 1).cast("int"))
            .drop("_pos", "_first"))


def surplus_rows(clients: DataFrame) -> DataFrame:
    """row_id and rn of every row after the first of its key."""
    return number_in_key(clients).where(F.col("rn") > 1).select("row_id", "rn")


def rows_with_duplicated_key(clients: DataFrame) -> DataFrame:
    """Rows whose key has both parts set and occurs more than once."""
    complete = clients.where(F.col("client_rk").isNotNull()
                             & F.col("effective_from_date").isNotNull())
    dup = duplicated_keys(complete).select(*KEY)
    return complete.join(dup, KEY, "left_semi")


def find_duplicates(clients: DataFrame) -> DataFrame:
    """Every row of each duplicated complete key with ``dup_num``, sorted."""
    rows = number_in_key(rows_with_duplicated_key(clients), "dup_num")
    return rows.orderBy(F.col("client_rk").asc(), F.col("effective_from_date").asc(),
                        *_latest_first())


def sort_positions(clients: DataFrame) -> DataFrame:
    """row_id with its 1-based position in the multi-key order.

    The order is client_rk and effective_from_date ascending with NULL last,
    effective_to_date descending with NULL first, then row_id.  Positions
    come from a range-partitioned sort and per-partition offsets, so no
    single task ranks all rows.
    """
    order = [F.col("client_rk").asc_nulls_last(), F.col("effective_from_date").asc_nulls_last(),
             F.col("effective_to_date").desc_nulls_first(), F.col("row_id").asc()]
    return global_positions(clients.select("row_id", "client_rk", "effective_from_date",
                                           "effective_to_date"), order).select("row_id", "position")


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds a 1-based position in a total order, computed in parallel.

    Rows are range-partitioned and sorted by the order, numbered within their
    partition, and shifted by the row counts of all earlier partitions (one
    small aggregate of per-partition counts).  The numbered rows are written to
    the run's shared folder once: sorting them again for the counts could cut
    the ranges elsewhere, and the two would not fit together.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local = sorted_df.withColumns({"_part": F.spark_partition_id(),
                                   "_mono": F.monotonically_increasing_id()})
    # monotonically_increasing_id puts the partition in the upper 31 bits and
    # the row's place within the partition in the lower 33 bits.
    local = local.withColumn("_local", F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    path = new_run_dir(df.sparkSession, "positions")
    local.write.parquet(path)
    local = df.sparkSession.read.schema(local.schema).parquet(path)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_mono", "_local", "_offset"))


def linked_clients(*sources: DataFrame) -> DataFrame:
    """Groups of clients connected through a shared account, address or client id.

    Each source has ``client_rk`` and any of ``account_rk``, ``address_rk`` and ``client_id``.  One row
    per client: ``group_rk``, the least client of its group, and ``n_clients``, the group's size.
    NULLs and blank client ids link nobody.
    """
    links = []
    for rows in sources:
        for c in ("account_rk", "address_rk", "client_id"):
            if c in rows.columns:
                value = F.col(c).cast("string")
                links.append(rows.where(value.rlike(r"(?U)\S")).select(
                    F.col("client_rk").alias("member"), F.concat(F.lit(f"{c}:"), value).alias("value")))
    groups = connected_groups(linked_by_value(reduce(DataFrame.unionByName, links)))
    clients = reduce(DataFrame.unionByName, [rows.select("client_rk") for rows in sources]).dropna().distinct()
    grouped = clients.join(groups.withColumnRenamed("member", "client_rk"), "client_rk", "left").select(
        "client_rk", F.coalesce("group", "client_rk").alias("group_rk"))
    sizes = grouped.groupBy("group_rk").agg(F.count("*").alias("n_clients"))
    return join_by_weight(grouped, sizes, "group_rk").select("client_rk", "group_rk", "n_clients")
