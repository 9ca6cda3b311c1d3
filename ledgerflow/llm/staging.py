"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import new_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh shared folder and read back.

    It cuts the lineage: whatever is lost later, no step before this one runs
    again.  The files stay below ``spark.checkpoint.dir``, because the result
    that is returned to the caller may still read them.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Staged tables that only the steps of one run read, and that it removes after the last of them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def staged(self, df: DataFrame, label: str) -> DataFrame:
        """As the function :func:`staged`; the result can be read until :meth:`clear`."""
        path = new_run_dir(self._spark, label)
        self._made.append(path)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Removes the tables staged here; nothing that is still to run may read them."""
        context = self._spark.sparkContext
        while self._made:
            path = context._jvm.org.apache.hadoop.fs.Path(self._made.pop())
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
