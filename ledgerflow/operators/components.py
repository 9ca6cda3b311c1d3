"""Connected groups in a graph of links that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.skew import join_by_weight
from ledgerflow.session import new_run_dir


def linked_by_value(members: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all members sharing a value, given ``member`` and ``value``.

    Each member is linked with the least member of the value, never with every other one, so a
    value with a million members gives a million links.
    """
    distinct = members.dropna(subset=["member", "value"]).distinct()
    least = distinct.groupBy("value").agg(F.min("member").alias("b"))
    return join_by_weight(distinct, least, "value").where("member > b").select(
        F.col("member").alias("a"), "b").distinct()


def _stored(edges: DataFrame) -> DataFrame:
    spark = edges.sparkSession
    path = new_run_dir(spark, "links")
    edges.write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path)


def connected_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``group``, its least reachable member, for all members but the least ones.

    Every link points to the smaller member.  In each round, members first pass their least
    neighbour on to their larger neighbours, then to their smaller ones.  Links so come to point at
    the group's least member, after a number of rounds that grows with the logarithm of the longest
    chain.  Rounds are written out: a lost executor costs one of them.
    """
    edges = _stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("group"))
        seen = state
        # a member with very many larger neighbours hands them its least one without moving them
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("n")).select("a", F.least("a", "n").alias("least"))
        passed_up = (join_by_weight(both.where("b > a"), least, "a")
                     .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = passed_up.groupBy("a").agg(F.min("b").alias("least"))
        passed_down = passed_up.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _stored(passed_down.unionByName(least.withColumnRenamed("least", "b")).distinct())
