"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged


def _tied_to_least(edges: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours to the least node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _tied_below(edges: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the least of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    lower = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), "least")
    return lower.unionByName(least).withColumnRenamed("least", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its least reachable id, for every node but the least ones.

    ``links`` holds pairs ``a``, ``b``.  Both steps alternate until every node hangs on its
    component's least one, which takes a number of rounds that grows with the logarithm of the
    largest component.  Every round is written out, so a lost executor costs one round.
    """
    edges = staged(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        edges = staged(_tied_below(_tied_to_least(edges)), "links")
