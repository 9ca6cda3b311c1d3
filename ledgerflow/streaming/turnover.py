"""Keep the turnover mart current while postings arrive as a stream.

Postings may arrive in any order and long after their operation day.  Each
micro-batch

1. stores its own totals per account and day of the reporting range, and
2. recomputes the turnover mart slices of the days it touched from the
   totals of all batches, valid account versions and rates.

A batch replayed after a failure replaces its own totals: a restart from the
checkpoint neither loses nor double counts a posting.  What is known so far
lies in that table alone, so no task keeps it in memory between batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType

from ledgerflow.operators.postings import ACTIVITY_COLUMNS, daily_posting_totals, leg_totals
from ledgerflow.operators.writes import Warehouse
from ledgerflow.plans.ledger import turnover_from_totals
from ledgerflow.schemas import ACCOUNT_TURNOVER, POSTINGS, TableSpec

POSTING_DAY_TOTALS = TableSpec(
    "dm", "posting_day_totals",
    StructType([StructField("on_date", DateType()), StructField("account_rk", LongType()),
                StructField("n_debit", LongType()), StructField("n_credit", LongType()),
                StructField("debet_sum", DecimalType(23, 8)),
                StructField("credit_sum", DecimalType(23, 8)), StructField("batch_id", LongType())]),
    key=("on_date", "account_rk", "batch_id"), partition_by=("on_date", "batch_id"), load_mode="replace")


class TurnoverStream:
    """Streams postings from a folder of Parquet files into the turnover mart."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, accounts: DataFrame,
                 rates: DataFrame, first: dt.date, last: dt.date, checkpoint: str):
        self.spark = spark
        self.wh = warehouse
        self.accounts = accounts
        self.rates = rates
        self.first, self.last = first, last
        self.checkpoint = checkpoint

    def postings_stream(self, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(POSTINGS.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source_dir)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Stores the batch's totals and recomputes the touched days of the mart; returns the totals."""
        own = daily_posting_totals(batch, self.first, self.last).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self.wh.replace_present(POSTING_DAY_TOTALS, own)
        changed = self.wh.read(POSTING_DAY_TOTALS).where(F.col("batch_id") == batch_id)
        days = [r[0] for r in changed.select("on_date").distinct().collect()]  # at most those of the range
        if not days:
            return None
        totals = (self.wh.read(POSTING_DAY_TOTALS).where(F.col("on_date").isin(days))
                  .groupBy("on_date", "account_rk").agg(*leg_totals()).select(ACTIVITY_COLUMNS))
        rows = turnover_from_totals(totals, self.accounts, self.rates, self.first, self.last)
        self.wh.replace_partitions(ACCOUNT_TURNOVER, rows, [{"on_date": d} for d in days])
        return changed

    def run(self, source_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Processes every file available now, then stops; resumes from the checkpoint."""
        self.wh.declare(ACCOUNT_TURNOVER)
        query = (self.postings_stream(source_dir, max_files_per_trigger).writeStream
                 .option("checkpointLocation", self.checkpoint)
                 .foreachBatch(self.apply_batch)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
        return query

    def mart(self) -> DataFrame:
        return self.wh.read(ACCOUNT_TURNOVER)
