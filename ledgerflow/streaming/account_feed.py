"""Apply account extract files to the accounts table as they arrive.

Each micro-batch holds whole files (one Parquet file per extract file).
Files are validated as the batch load does: a file with an invalid line
changes nothing and is logged FAILED; the lines of valid files upsert the
accounts table in (file_name, line_no) order.  A marker written after each
applied batch makes a replayed batch a no-op, so no file is applied twice,
and the stream's checkpoint resumes with the first file not yet applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerflow.operators.audit import RunLog, log_rows, now
from ledgerflow.operators.writes import Warehouse
from ledgerflow.plans import loads as LD
from ledgerflow.schemas import ACCOUNTS, FILE_STATUS

ACCOUNT_FEED_SCHEMA = StructType(
    [StructField("line_no", LongType()), StructField("file_name", StringType())]
    + [StructField(c, StringType()) for c in ACCOUNTS.columns])


class AccountFeedStream:
    """Streams account extract files into the stored accounts table."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, checkpoint: str):
        self.spark = spark
        self.wh = warehouse
        self.checkpoint = checkpoint.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.checkpoint}/applied/batch-{batch_id}"

    def apply_batch(self, lines: DataFrame, batch_id: int) -> None:
        if self.wh._exists(self._marker(batch_id)):
            return
        start = now()
        accepted, status = LD.checked_account_files(lines)
        status = self.wh.stage(status, FILE_STATUS)
        if status.limit(1).count():
            self.wh.upsert(ACCOUNTS, accepted, LD.ORDER)
            RunLog(self.wh).write_rows(log_rows(status, "load_table", ACCOUNTS.name, start, now()))
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.parquet(
            self._marker(batch_id))

    def run(self, source_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Applies every file available now, then stops; resumes from the checkpoint.

        Each micro-batch rewrites the account buckets its lines touch once;
        within a batch files apply in file_name order.
        ``max_files_per_trigger`` bounds a batch (default: all available).
        """
        self.wh.declare(ACCOUNTS)
        reader = self.spark.readStream.schema(ACCOUNT_FEED_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (reader.parquet(source_dir)
                 .writeStream.option("checkpointLocation", f"{self.checkpoint}/stream")
                 .foreachBatch(self.apply_batch)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
        return query

    def accounts(self) -> DataFrame:
        return self.wh.read(ACCOUNTS)
