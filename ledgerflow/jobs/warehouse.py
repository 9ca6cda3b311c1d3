"""The whole way from delivered extract files to the reported month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerflow.jobs.ledger import LedgerClose
from ledgerflow.jobs.loads import DETAIL_TABLES, load_table_files
from ledgerflow.operators.writes import Warehouse
from ledgerflow.sources.tables import SourceTables


@dataclass(frozen=True)
class Delivery:
    """Where the extract files of one table lie, and their form."""

    paths: list[str]
    sep: str = ";"
    charset: str | None = None


def build_warehouse(warehouse: Warehouse, tables: SourceTables, files: dict[str, Delivery]) -> DataFrame:
    """Loads the detail tables from their files, closes January 2018 and returns its Form 101.

    A table that the warehouse lacks starts as ``tables`` gives it.  A file that its load rejects
    is logged and leaves no trace.  Running it again with the same files changes nothing.
    """
    for spec in DETAIL_TABLES:
        if not warehouse.exists(spec):
            warehouse.full_refresh(spec, getattr(tables, spec.name))
        if spec.name in files:
            delivery = files[spec.name]
            load_table_files(warehouse, spec, delivery.paths, delivery.sep, delivery.charset)
    close = LedgerClose(warehouse.spark, tables.data_dir, warehouse)
    close.src = tables.replacing(**{spec.name: warehouse.read(spec) for spec in DETAIL_TABLES})
    return close.run()
