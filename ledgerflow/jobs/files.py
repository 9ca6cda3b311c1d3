"""Form 101 export to CSV, import from CSV, and table declaration."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs.ledger import f101_report_rows
from ledgerflow.jobs.ledger_sql import F101_REPORT_SQL
from ledgerflow.operators.audit import RunLog
from ledgerflow.operators.writes import Warehouse
from ledgerflow.schemas import (ACCOUNTS, ALL_TABLES, BALANCE_SNAPSHOT, CLIENT, CURRENCIES,
                                DEAL_INFO, EXCHANGE_RATES, F101_REPORT, F101_REPORT_COPY,
                                LEDGER_ACCOUNTS, LOAN_HOLIDAYS, POSTINGS, PRODUCTS)
from ledgerflow.session import new_run_dir
from ledgerflow.sources.csv_files import read_csv_fields, read_typed_csv, write_csv


# Source tables loaded into the declared warehouse tables, by source name.
SOURCE_TABLES = ((POSTINGS, "postings"), (ACCOUNTS, "accounts"),
                 (BALANCE_SNAPSHOT, "balance_snapshot"), (EXCHANGE_RATES, "exchange_rates"),
                 (CURRENCIES, "currencies"), (LEDGER_ACCOUNTS, "ledger_accounts"),
                 (CLIENT, "client_versions"), (DEAL_INFO, "deal_info"),
                 (LOAN_HOLIDAYS, "loan_holidays"), (PRODUCTS, "products"))


def export_f101(warehouse: Warehouse, folder: str) -> str:
    """Writes every row of the stored Form 101 table to one CSV file with a BOM."""
    with RunLog(warehouse).step("export_f101_to_csv", F101_REPORT.qualified) as info:
        path, info["rows"] = write_csv(warehouse.read(F101_REPORT), folder, bom=True,
                                       single_file=True)
    return path


def import_f101(warehouse: Warehouse, path: str) -> None:
    """Imports a Form 101 CSV into the copy table, replacing each period it holds."""
    spark = warehouse.spark
    with RunLog(warehouse).step("import_f101_from_csv", F101_REPORT_COPY.qualified) as info:
        rows = warehouse.stage(read_typed_csv(spark, path, F101_REPORT_COPY.schema),
                               F101_REPORT_COPY)
        periods = [{"from_date": r[0], "to_date": r[1]}
                   for r in rows.select("from_date", "to_date").distinct().collect()]
        info["rows"] = warehouse.last_rows
        if periods:
            warehouse.replace_partitions(F101_REPORT_COPY, rows, periods)


def _report_warehouse(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    wh = Warehouse(spark, new_run_dir(spark, label))
    rows = f101_report_rows(spark, data_dir)
    wh.full_refresh(F101_REPORT, rows)
    return wh


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported Form 101 file's data lines, split into text fields."""
    wh = _report_warehouse(spark, data_dir, "csv-export")
    path = export_f101(wh, f"{wh.root}/export/f101_report")
    return read_csv_fields(spark, path, F101_REPORT.columns)


def csv_scan_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported Form 101 file read back into typed columns."""
    wh = _report_warehouse(spark, data_dir, "csv-scan-bom")
    path = export_f101(wh, f"{wh.root}/export/f101_report")
    return read_typed_csv(spark, path, F101_REPORT.schema)


def f101_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export then import into an empty copy, twice; the copy equals the report."""
    wh = _report_warehouse(spark, data_dir, "f101-roundtrip")
    path = export_f101(wh, f"{wh.root}/export/f101_report")
    wh.declare(F101_REPORT_COPY)
    import_f101(wh, path)
    import_f101(wh, path)
    return wh.read(F101_REPORT_COPY)


def declare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declares every layer and table, loads the source tables into them, lists them.

    Declaring is repeatable: it is run twice, and an existing table is kept.
    The listing gives each table's layer, load mode, key, partitioning,
    columns and row count.
    """
    from ledgerflow.sources.tables import SourceTables

    run_dir = new_run_dir(spark, "declare-tables")
    wh = Warehouse(spark, run_dir)
    wh.declare_all()
    src = SourceTables(spark, data_dir)
    for spec, name in SOURCE_TABLES:
        wh.full_refresh(spec, getattr(src, name))
    wh.declare_all()
    # catalog entries: CREATE DATABASE / TABLE IF NOT EXISTS over the stored folders,
    # under a prefix of this run so repeated runs in one session do not collide
    prefix = "run_" + run_dir.rsplit("-", 1)[-1] + "_"
    wh.register(prefix=prefix)
    wh.register(prefix=prefix)
    counts = reduce(DataFrame.unionByName, [
        spark.table(f"`{prefix}{s.layer}`.`{s.name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(s.layer).alias("layer"), F.lit(s.name).alias("table_name"), "row_count")
        for s in ALL_TABLES])
    specs = spark.createDataFrame(
        [(s.layer, s.name, s.load_mode, ",".join(s.key), ",".join(s.partition_by),
          s.schema.simpleString()) for s in ALL_TABLES],
        "layer string, table_name string, load_mode string, key string, "
        "partitioned_by string, columns string")
    return specs.join(counts, ["layer", "table_name"])


def _rendered(column: str, kind: str) -> str:
    if kind == "date":
        return f"COALESCE(strftime({column}, '%Y-%m-%d'), '') AS {column}"
    return f"COALESCE(CAST({column} AS VARCHAR), '') AS {column}"


CSV_EXPORT_SQL = "SELECT " + ", ".join(
    _rendered(f.name, "date" if f.dataType.typeName() == "date" else "text")
    for f in F101_REPORT.schema.fields) + " FROM (" + F101_REPORT_SQL + ")"
