"""Client duplicate checks and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.writes import Warehouse
from ledgerflow.plans import clients as C
from ledgerflow.schemas import CLIENT
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import SourceTables


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of duplicated complete client keys, numbered and sorted."""
    return C.find_duplicates(SourceTables(spark, data_dir).client_versions)


FIND_DUPLICATES_SQL = """
SELECT * EXCLUDE (in_key) FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (one_key ORDER BY effective_to_date DESC NULLS FIRST, row_id) AS INTEGER)
              AS dup_num,
         COUNT(*) OVER one_key AS in_key
  FROM client_versions WINDOW one_key AS (PARTITION BY client_rk, effective_from_date))
WHERE in_key >= 2 AND NOT (client_rk IS NULL OR effective_from_date IS NULL)
"""


def _dedupe(spark: SparkSession, data_dir: str, keep, label: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, label))
    wh.full_refresh(CLIENT, SourceTables(spark, data_dir).client_versions)
    wh.full_refresh(CLIENT, keep(wh.read(CLIENT)))
    return wh.read(CLIENT)


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client table with only the first stored row per key."""
    return _dedupe(spark, data_dir, C.dedupe_keep_first, "dedupe-keep-first")


DEDUPE_KEEP_FIRST_SQL = """
SELECT * FROM client_versions WHERE row_id IN (
  SELECT MIN(row_id) FROM client_versions GROUP BY client_rk, effective_from_date)
"""


def dedupe_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client table with only the latest-ending row per key."""
    return _dedupe(spark, data_dir, C.dedupe_keep_latest, "dedupe-keep-latest")


DEDUPE_KEEP_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY client_rk, effective_from_date
         ORDER BY effective_to_date DESC NULLS FIRST, row_id) AS rn FROM client_versions)
WHERE rn = 1
"""


def linked_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients grouped by shared accounts, addresses and client ids, directly or through others."""
    src = SourceTables(spark, data_dir)
    return C.linked_clients(src.client_versions, src.deal_info)


#: Every client's least reachable client, by following links until nothing new is met.
LINKED_CLIENTS_SQL = """
WITH RECURSIVE shared AS (
    SELECT client_rk, 'account' || account_rk AS value FROM client_versions
    UNION SELECT client_rk, 'account' || account_rk FROM deal_info
    UNION SELECT client_rk, 'address' || address_rk FROM client_versions
    UNION SELECT client_rk, 'id' || client_id FROM client_versions WHERE regexp_matches(client_id, '[^\\s]')),
clients AS (SELECT client_rk FROM client_versions UNION SELECT client_rk FROM deal_info),
links AS (
    SELECT DISTINCT a.client_rk AS a, b.client_rk AS b FROM shared a JOIN shared b USING (value)
    WHERE a.client_rk <> b.client_rk),
reached AS (
    SELECT client_rk, client_rk AS other FROM clients WHERE client_rk IS NOT NULL
    UNION SELECT r.client_rk, l.b FROM reached r JOIN links l ON l.a = r.other),
grouped AS (SELECT client_rk, min(other) AS group_rk FROM reached GROUP BY client_rk)
SELECT client_rk, group_rk, count(*) OVER (PARTITION BY group_rk) AS n_clients FROM grouped
"""
