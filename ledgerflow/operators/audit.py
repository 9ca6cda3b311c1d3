"""The run log: one row per load or job step.

Rows record task and table, source file, start and end time, status
(``SUCCESS`` or ``FAILED``), rows processed, the error and whole seconds.
Writing the log never fails the work it records: a failed log write is
reported as a warning.
"""

from __future__ import annotations

import datetime as dt
import uuid
import warnings
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.writes import Warehouse
from ledgerflow.schemas import LOAD_LOG

SUCCESS = "SUCCESS"
FAILED = "FAILED"


def now() -> dt.datetime:
    """The time in UTC, whatever the zones of the machine and the session."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def duration_seconds(start: dt.datetime | None, end: dt.datetime | None) -> int | None:
    """Whole seconds from start to end, truncated toward zero."""
    if start is None or end is None:
        return None
    return int((end - start).total_seconds())


class RunLog:
    """Appends run-log rows to the warehouse's log table."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def write_rows(self, rows: DataFrame) -> None:
        """Appends log rows computed by Spark (e.g. one per source file)."""
        try:
            self.warehouse.append(LOAD_LOG, rows.select(LOAD_LOG.columns))
        except Exception as exc:  # a log failure must not fail the load
            warnings.warn(f"run log not written: {exc}", RuntimeWarning, stacklevel=2)

    def record(self, task_name: str, table_name: str | None, start: dt.datetime,
               end: dt.datetime, status: str, rows_processed: int | None = None,
               error: str | None = None, source_file: str | None = None) -> None:
        row = (str(uuid.uuid4()), task_name, table_name, source_file, start, end, status,
               rows_processed, error, duration_seconds(start, end))
        try:
            df = self.warehouse.spark.createDataFrame([row], LOAD_LOG.schema)
        except Exception as exc:
            warnings.warn(f"run log not written: {exc}", RuntimeWarning, stacklevel=2)
            return
        self.write_rows(df)

    @contextmanager
    def step(self, task_name: str, table_name: str | None = None):
        """Logs the enclosed step as SUCCESS or FAILED; re-raises its error.

        The body may set ``info["rows"]`` to record a row count.
        """
        info: dict = {"rows": None}
        start = now()
        try:
            yield info
        except Exception as exc:
            self.record(task_name, table_name, start, now(), FAILED, info["rows"], str(exc))
            raise
        self.record(task_name, table_name, start, now(), SUCCESS, info["rows"])

    @contextmanager
    def files(self, task_name: str, table_name: str, status: DataFrame, start: dt.datetime):
        """Logs one row per file of the enclosed load, with the outcome that ``status`` gives.

        ``start`` is when the files' checks began.  If the load itself fails, every file is logged
        as FAILED and the error is raised again.
        """
        try:
            yield
        except Exception as exc:
            failed = status.withColumns({"status": F.lit(FAILED), "error_message": F.coalesce(
                "error_message", F.lit(str(exc)))})
            self.write_rows(log_rows(failed, task_name, table_name, start, now()))
            raise
        self.write_rows(log_rows(status, task_name, table_name, start, now()))

    def read(self) -> DataFrame:
        return self.warehouse.read(LOAD_LOG)


def log_rows(per_file: DataFrame, task_name: str, table_name: str, start: dt.datetime,
             end: dt.datetime) -> DataFrame:
    """Log rows from a per-file frame with ``source_file, status, rows_processed, error_message``."""
    return per_file.select(
        F.expr("uuid()").alias("id"), F.lit(task_name).alias("task_name"),
        F.lit(table_name).alias("table_name"), "source_file",
        F.lit(start.isoformat(" ")).cast("timestamp_ntz").alias("start_time"),
        F.lit(end.isoformat(" ")).cast("timestamp_ntz").alias("end_time"),
        "status", F.col("rows_processed").cast("long").alias("rows_processed"),
        "error_message", F.lit(duration_seconds(start, end)).cast("int").alias("duration_seconds"))
