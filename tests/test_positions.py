"""Numbering within keys when the rows span many partitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.plans import clients as C


@pytest.fixture()
def many_partitions(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield spark
    spark.conf.set(name, before)


def test_duplicates_are_complete_and_numbered_over_many_partitions(many_partitions):
    spark = many_partitions
    day = F.lit(dt.date(2020, 1, 1))
    rows = spark.range(6000).select(
        F.col("id").alias("row_id"), (F.col("id") % 700).alias("client_rk"),
        F.date_add(day, (F.col("id") % 2).cast("int")).alias("effective_from_date"),
        F.when(F.col("id") % 11 > 0, F.date_add(day, (F.col("id") * 7 % 90).cast("int")))
        .alias("effective_to_date"), F.lit("x").alias("client_id"))
    in_key = Window.partitionBy("client_rk", "effective_from_date").orderBy(
        F.col("effective_to_date").desc_nulls_first(), "row_id")
    expected = {(r["row_id"], r["n"]) for r in rows.withColumn("n", F.row_number().over(in_key)).collect()}
    found = {(r["row_id"], r["dup_num"]) for r in C.find_duplicates(rows).collect()}
    assert found == expected
