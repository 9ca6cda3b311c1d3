"""Table writes on a Parquet warehouse folder.

Each table lives in ``<root>/<layer>/<name>``, partitioned as its spec says.
Every write first stages the new rows under ``<root>/_staging`` and only
then touches the target, so a failure while computing the rows leaves the
target as it was, and a table can be rewritten from its own contents.

* ``append``              adds rows, never changes or removes existing ones
* ``full_refresh``        replaces all rows
* ``replace_partitions``  replaces named partitions (days, periods), also
                          when the new result has no rows for them
* ``replace_values``      replaces every row whose column holds a value of
                          the batch and keeps all others
* ``upsert``              inserts new keys, overwrites existing keys, the
                          last incoming row per key winning

A table whose spec sets ``buckets`` is also stored in hash buckets of its
key (``key_bucket=N`` folders).  An upsert then reads and rewrites only the
buckets its incoming keys fall into, so a small batch costs a fraction of
the table instead of all of it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerflow.schemas import ALL_TABLES, TableSpec

BUCKET = "key_bucket"
#: Amounts take about a third less room than with Spark's default.
COMPRESSION = "zstd"


def key_bucket(spec: TableSpec) -> Column:
    """The storage bucket of a row: a hash of the whole key, so one hot key
    value alone cannot fill a bucket."""
    return F.pmod(F.xxhash64(*spec.key), F.lit(spec.buckets)).cast("int")


def _storage_parts(spec: TableSpec) -> list[str]:
    return list(spec.partition_by) + ([BUCKET] if spec.buckets else [])


class Warehouse:
    """Parquet tables of the warehouse layers below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.last_rows = 0
        self.last_stage: str | None = None

    # -- locations and reads -------------------------------------------------
    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def _make_folder(self, path: str) -> None:
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)

    def exists(self, spec: TableSpec) -> bool:
        return self._exists(self.path(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """The table's rows with its declared column order and types."""
        df = self.spark.read.schema(spec.schema).parquet(self.path(spec))
        return df.select(spec.columns)

    def stored_days(self, spec: TableSpec) -> set[dt.date]:
        """The days written to a table partitioned by day, those that ended empty included."""
        (column,) = spec.partition_by
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(spec))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return {dt.date.fromisoformat(n.partition("=")[2]) for n in names
                if n.startswith(f"{column}=") and "__HIVE" not in n}

    @staticmethod
    def _stored_schema(spec: TableSpec) -> StructType:
        if not spec.buckets:
            return spec.schema
        return StructType(spec.schema.fields + [StructField(BUCKET, IntegerType(), True)])

    def declare(self, spec: TableSpec) -> None:
        """Creates the table empty if it does not exist yet; repeatable."""
        if not self.exists(spec):
            empty = self.spark.createDataFrame([], spec.schema)
            self._write(empty, spec, "overwrite")

    def declare_all(self, specs: Iterable[TableSpec] = ALL_TABLES) -> None:
        for spec in specs:
            self.declare(spec)

    def register(self, specs: Iterable[TableSpec] = ALL_TABLES, prefix: str = "") -> None:
        """Registers the tables in the session catalog as ``<prefix><layer>.<name>``.

        A bucketed table is registered as ``<name>_stored`` with its bucket
        column, and ``<name>`` is a view of the declared columns over it.
        """
        for spec in specs:
            db = f"{prefix}{spec.layer}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                             for f in self._stored_schema(spec).fields)
            stored_parts = _storage_parts(spec)
            parts = f" PARTITIONED BY ({', '.join(stored_parts)})" if stored_parts else ""
            table = f"`{db}`.`{spec.name}_stored`" if spec.buckets else f"`{db}`.`{spec.name}`"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet"
                           f"{parts} LOCATION '{self.path(spec)}'")
            if stored_parts:
                self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            if spec.buckets:
                shown = ", ".join(f"`{c}`" for c in spec.columns)
                self.spark.sql(f"CREATE VIEW IF NOT EXISTS `{db}`.`{spec.name}` AS "
                               f"SELECT {shown} FROM {table}")

    # -- staging -------------------------------------------------------------
    def stage(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Writes ``df`` in table layout to a fresh staging folder and reads it back.

        The number of rows written is kept in ``last_rows`` (counted while
        writing, not by another job), the folder in ``last_stage``.
        """
        path = f"{self.root}/_staging/{spec.layer}.{spec.name}-{uuid.uuid4().hex[:12]}"
        self.last_stage = path
        conformed = df.select([F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        counted = Observation(f"staged-{uuid.uuid4().hex[:8]}")
        conformed.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode(
            "errorifexists").parquet(path, compression=COMPRESSION)
        self.last_rows = int(counted.get["rows"])
        return self.spark.read.schema(spec.schema).parquet(path)

    def stage_lines(self, lines: DataFrame, name: str) -> DataFrame:
        """Extract lines written once to a fresh staging folder and read back, columns as they are."""
        return self.stage(lines, TableSpec("lines", name, lines.schema))

    def _drop_own_stage(self, path: str | None) -> None:
        """Deletes a staging folder this writer created in this call, once it is used up."""
        if not path or "/_staging/" not in path:
            return
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)

    def _write(self, df: DataFrame, spec: TableSpec, mode: str, dynamic: bool = False, in_place: bool = False) -> None:
        out = df.select(spec.columns)
        parts = _storage_parts(spec)
        if spec.buckets:
            out = out.withColumn(BUCKET, key_bucket(spec))
        if parts and not in_place:
            # one well-sized set of files per partition; adaptive execution
            # splits a large partition and merges small ones
            out = out.hint("rebalance", *parts)
        w = out.write.mode(mode)
        if parts:
            w = w.partitionBy(*parts)
            if dynamic:
                w = w.option("partitionOverwriteMode", "dynamic")
        w.parquet(self.path(spec), compression=COMPRESSION)

    # -- writes --------------------------------------------------------------
    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Adds the rows, matched to the table's columns by name.

        Files become visible only when the write commits, so a failed append
        adds nothing.
        """
        self.declare(spec)
        conformed = df.select([F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        self._write(conformed, spec, "append")

    def full_refresh(self, spec: TableSpec, df: DataFrame) -> int:
        """Replaces every row of the table with ``df``.

        The rows are staged first: an overwrite clears the target before
        writing, so a failure while computing ``df`` (or ``df`` reading the
        target itself) must not reach it.  If the overwrite itself is cut off, the
        staged rows are still below ``_staging``, and the same call repairs the table.
        """
        staged = self.stage(df, spec)
        own = self.last_stage
        rows = self.last_rows
        self._write(staged, spec, "overwrite")
        self._drop_own_stage(own)
        return rows

    def replace_partitions(self, spec: TableSpec, df: DataFrame, slices: Iterable[dict],
                           reads_target: bool = False, in_place: bool = False) -> int:
        """Replaces each named partition with the rows of ``df`` for it.

        ``slices`` lists partition values, e.g. ``[{"on_date": day}]``.  A row
        of ``df`` outside them fails the write before anything changes; a
        slice without rows ends empty.  The dynamic overwrite replaces
        partitions only when the write commits.  Set ``reads_target`` when
        ``df`` reads this table, so its rows are staged first.  With ``in_place``
        no shuffle brings a partition's rows together: every task writes a file
        to each partition it has rows for, which suits few and large tasks.
        """
        self.declare(spec)
        slices = [dict(s) for s in slices]
        if not slices:
            return 0
        cols = list(spec.partition_by)
        wanted = F.struct(*cols).isin([F.struct(*[F.lit(s[c]).cast(spec.schema[c].dataType).alias(c)
                                                 for c in cols]) for s in slices])
        rows = self.stage(df, spec) if reads_target else df.select(spec.columns)
        own = self.last_stage if reads_target else None
        guarded = rows.withColumn(cols[0], F.when(wanted, F.col(cols[0])).otherwise(
            F.raise_error(F.lit(f"row outside the slices being replaced in {spec.qualified}"))
            .cast(spec.schema[cols[0]].dataType)))
        seen = Observation(f"slices-{uuid.uuid4().hex[:8]}")
        observed = guarded.observe(seen, F.collect_set(F.struct(*cols)).alias("slices"),
                                   F.count(F.lit(1)).alias("rows"))
        self._write(observed, spec, "overwrite", dynamic=True, in_place=in_place)
        metrics = seen.get
        present = {tuple(r) for r in metrics["slices"]}
        empty = self.spark.createDataFrame([], spec.schema).drop(*cols)
        for s in slices:
            if tuple(s[c] for c in cols) in present:
                continue
            sub = "/".join(f"{c}={_partition_text(s[c])}" for c in cols)
            path = f"{self.path(spec)}/{sub}"
            if self._exists(path):
                empty.write.mode("overwrite").parquet(path)
            else:  # nothing to clear, so no Spark job
                self._make_folder(path)
        self._drop_own_stage(own)
        return int(metrics["rows"])

    def replace_present(self, spec: TableSpec, df: DataFrame) -> None:
        """Replaces the partitions that ``df`` has rows for; ``df`` may not read this table."""
        self.declare(spec)
        self._write(df, spec, "overwrite", dynamic=True)

    def replace_values(self, spec: TableSpec, df: DataFrame, column: str) -> int:
        """Replaces every row whose ``column`` value occurs in ``df``; keeps the rest.

        When the table is partitioned by ``column`` only the partitions of
        the batch's values are rewritten; otherwise the table is rewritten.
        """
        self.declare(spec)
        staged = self.stage(df, spec)
        own = self.last_stage
        if tuple(spec.partition_by) == (column,):
            # a dynamic overwrite replaces just the partitions that it writes to
            rows = self.last_rows
            self._write(staged, spec, "overwrite", dynamic=True)
        else:
            values = staged.select(column).distinct()
            kept = self.read(spec).join(values, [column], "left_anti")
            rows = self.full_refresh(spec, kept.unionByName(staged))
        self._drop_own_stage(own)
        return rows

    def upsert(self, spec: TableSpec, df: DataFrame, order: list[str]) -> None:
        """Inserts new keys and overwrites existing ones; per key the last row by ``order`` wins.

        ``df`` holds the table's columns plus the ``order`` columns.  Every
        column of an existing key takes the incoming value, NULL included.
        """
        self.declare(spec)
        key = list(spec.key)
        extra = [c for c in order if c not in spec.columns]
        incoming = last_per_key(df.select(spec.columns + extra), key, order).select(spec.columns)
        staged = self.stage(incoming, spec)
        own = self.last_stage
        if spec.buckets:
            self._merge_buckets(spec, staged)
        else:
            keys = staged.select(*key)
            kept = self.read(spec).join(keys, key, "left_anti")
            self.full_refresh(spec, kept.unionByName(staged))
        self._drop_own_stage(own)

    def merge(self, spec: TableSpec, df: DataFrame, order: list[str], delivered: str,
              defaults: dict | None = None) -> None:
        """Upserts by key, changing only the columns that each row delivers.

        ``delivered`` names an array column with the names of the row's own columns.  Per key and
        column the last row by ``order`` that delivers it wins, NULL included.  What no row
        delivers keeps its stored value; a new key takes the one in ``defaults``, else NULL.
        """
        self.declare(spec)
        key = list(spec.key)
        others = [c for c in spec.columns if c not in key]
        place = F.struct(*order)
        latest = df.groupBy(*key).agg(*[
            F.max_by(F.struct(F.col(c).alias("value")), F.when(F.array_contains(delivered, c), place))
            .alias(f"new_{c}") for c in others])
        both = self.read(spec).withColumn("stored", F.lit(True)).join(latest, key, "full_outer")
        defaults = defaults or {}
        self.full_refresh(spec, both.select(*key, *[
            F.when(F.col(f"new_{c}").isNotNull(), F.col(f"new_{c}.value")).when(F.col("stored"), F.col(c))
            .otherwise(F.lit(defaults.get(c)).cast(spec.schema[c].dataType)).alias(c) for c in others]))

    def _merge_buckets(self, spec: TableSpec, staged: DataFrame) -> None:
        """Rewrites the buckets holding incoming keys: their stored rows
        without those keys, plus the incoming rows.  Other buckets stay as
        they are; the dynamic overwrite swaps the buckets in when it commits."""
        key = list(spec.key)
        keys = staged.select(*key).withColumn(BUCKET, key_bucket(spec))
        # at most spec.buckets small ints, so the scan below prunes folders statically
        touched = sorted(r[0] for r in keys.select(BUCKET).distinct().collect())
        if not touched:
            return
        stored = (self.spark.read.schema(self._stored_schema(spec)).parquet(self.path(spec))
                  .where(F.col(BUCKET).isin(touched)))
        kept = stored.join(keys, key + [BUCKET], "left_anti")
        # staged first: the overwrite replaces the very folders ``kept`` reads
        merged = self.stage(kept.select(spec.columns).unionByName(staged), spec)
        own = self.last_stage
        self._write(merged, spec, "overwrite", dynamic=True)
        self._drop_own_stage(own)


def last_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Per key, the row that comes last by ``order`` (an aggregate, so skew-safe)."""
    payload = [c for c in df.columns if c not in key]
    agg = F.max_by(F.struct(*[F.col(c) for c in payload]),
                   F.struct(*[F.col(c) for c in order])).alias("_row")
    return df.groupBy(*key).agg(agg).select(*key, "_row.*")


def _partition_text(value) -> str:
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)
