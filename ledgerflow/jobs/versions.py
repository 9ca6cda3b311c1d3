"""Checks and repairs of the versioned source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs.loads import load_detail_layer
from ledgerflow.plans import versions as V
from ledgerflow.sources.tables import SourceTables

#: Key, first and last day of a version, by table.
VERSIONED = {
    "accounts": ("account_rk", "data_actual_date", "data_actual_end_date"),
    "exchange_rates": ("currency_rk", "data_actual_date", "data_actual_end_date"),
    "currencies": ("currency_rk", "data_actual_date", "data_actual_end_date"),
    "ledger_accounts": ("ledger_account", "start_date", "end_date"),
    "client_versions": ("client_rk", "effective_from_date", "effective_to_date"),
}


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps and overlaps between the versions of every key of the versioned tables."""
    src = SourceTables(spark, data_dir)
    return reduce(DataFrame.unionByName, [
        V.version_conflicts(getattr(src, name), *columns).select(F.lit(name).alias("source"), "*")
        for name, columns in VERSIONED.items()])


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean history per account, from the accounts table as the extract load leaves it."""
    return V.account_history(load_detail_layer(spark, data_dir))


_VERSIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS source, {key} AS key_rk, {start} AS s, coalesce({end}, DATE '9999-12-30') AS e FROM {name}"
    for name, (key, start, end) in VERSIONED.items())

#: Counts the versions that hold on each day on which one starts or has just ended.
VERSION_CONFLICTS_SQL = f"""
WITH versions AS (
    SELECT * FROM ({_VERSIONS}) WHERE key_rk IS NOT NULL AND s IS NOT NULL AND e >= s),
turns AS (SELECT source, key_rk, s AS day FROM versions UNION SELECT source, key_rk, e + 1 FROM versions),
counted AS (
    SELECT t.source, t.key_rk, t.day, count(v.s) AS n
    FROM turns t LEFT JOIN versions v
      ON v.source = t.source AND v.key_rk = t.key_rk AND t.day BETWEEN v.s AND v.e
    GROUP BY ALL),
changed AS (
    SELECT * FROM counted
    QUALIFY lag(n) OVER (PARTITION BY source, key_rk ORDER BY day) IS DISTINCT FROM n),
spans AS (
    SELECT *, lead(day) OVER (PARTITION BY source, key_rk ORDER BY day) - 1 AS last_day FROM changed)
SELECT source, key_rk, day AS from_date,
       CASE WHEN last_day < DATE '9999-12-30' THEN last_day END AS to_date, n AS n_versions
FROM spans WHERE n > 1 OR (n = 0 AND last_day IS NOT NULL)
"""
