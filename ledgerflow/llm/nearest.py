"""Exact top-k search by inner product with a ball tree in every shard.

Vectors are spread over shards, and each shard gets a ball tree: every node knows the centre
and the radius of its vectors.  No vector of a node can score more than ``query . centre +
|query| * radius`` against a query.  The search visits nodes in the order of this bound and stops
once it is under the query's current kth score.

Queries come in blocks.  A first pass searches one shard for each block; the kth scores found
there go along to all other shards, which so prune from the start.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged

_LEAF = 256
_EXACT = 2.0 ** 52  # sums of products under this are exact in doubles
_NONE = -(2 ** 63)

_FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component as a long; NULL if any is NULL or not finite."""
    usable = vector.isNotNull() & ~F.exists(vector, lambda x: F.coalesce(
        F.isnan(x) | (F.abs(x.cast("double")) == float("inf")), F.lit(True)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class BallTree:
    """Nodes as rows: centre, radius, and the range of the ordered vectors that they hold."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.nodes: list[tuple[np.ndarray, float, int, int, int, int]] = []
        self._split(vectors, 0, len(vectors))
        self.vectors = vectors[self.order]

    def _split(self, vectors: np.ndarray, start: int, end: int) -> int:
        own = vectors[self.order[start:end]]
        centre = own.mean(axis=0)
        radius = float(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
        at = len(self.nodes)
        self.nodes.append((centre, radius, start, end, -1, -1))
        if end - start > _LEAF and radius > 0:
            # between the vector farthest from the centre and the one farthest from that
            a = own[((own - centre) ** 2).sum(axis=1).argmax()]
            b = own[((own - a) ** 2).sum(axis=1).argmax()]
            middle = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(own @ (b - a), middle)]
            halves = (self._split(vectors, start, start + middle), self._split(vectors, start + middle, end))
            self.nodes[at] = (centre, radius, start, end, *halves)
        return at

    def search(self, query: np.ndarray, k: int, ids: np.ndarray, own_id: int, least: float
               ) -> list[tuple[int, int]]:
        """The k best ``(score, -id)`` of at least ``least``; ``ids`` are those of the ordered vectors."""
        norm = float(np.sqrt(query @ query))
        best: list[tuple[int, int]] = []

        def bound(node: int) -> float:
            centre, radius, *_ = self.nodes[node]
            top = float(query @ centre) + norm * radius
            return top + 1e-9 * abs(top) + 1e-3  # rounding may not hide a vector

        agenda = [(-bound(0), 0)]
        while agenda:
            top, node = heapq.heappop(agenda)
            if -top < least:
                break
            _, _, start, end, left, right = self.nodes[node]
            if left >= 0:
                for child in (left, right):
                    heapq.heappush(agenda, (-bound(child), child))
                continue
            scores = self.vectors[start:end] @ query
            for i in np.flatnonzero(scores >= least):
                if ids[start + i] != own_id:
                    best.append((int(scores[i]), -int(ids[start + i])))
            if len(best) >= k:
                best = heapq.nlargest(k, best)
                least = max(least, best[-1][0])
        return heapq.nlargest(k, best)


def _search_shard(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        if len(queries) and len(shard):
            sizes = shard["vector"].map(len)
            for size, same in shard.groupby(sizes):
                vectors = np.array([*same["vector"]], np.float64).reshape(len(same), size)
                asked = queries[queries["wanted"].map(len) == size]
                if not len(asked):
                    continue
                wanted = np.array([*asked["wanted"]], np.float64).reshape(len(asked), size)
                if np.abs(vectors).max(initial=0) * np.abs(wanted).max(initial=0) * size >= _EXACT:
                    raise OverflowError("components are too large for exact scores")
                tree = BallTree(vectors)
                ids = same["vec_id"].to_numpy()[tree.order]
                for query_id, least, query in zip(asked["query_id"], asked["least"], wanted, strict=True):
                    found += [(query_id, -i, score) for score, i in tree.search(
                        query, k, ids, query_id, float(least))]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def _kept(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 16_384,
          block_rows: int = 4_096) -> DataFrame:
    """The k rows with the largest inner product for every row that ``is_query`` selects.

    ``vectors`` holds ``vec_id`` and ``vector``, whole numbers as longs.  The result has
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a
    row is never its own result.  Rows with a NULL id or vector take no part; vectors are
    compared with those of their own length.  A repeated row counts as one.  Components so large
    that a score could pass 2**52 end the job with an OverflowError, as it would not be exact.

    ``shard_rows`` and ``block_rows`` bound what one task holds.  Every block meets every shard,
    and only results leave a task.
    """
    rows = staged(vectors.select("vec_id", "vector", is_query.alias("is_query"))
                  .where("vec_id IS NOT NULL AND vector IS NOT NULL").distinct(), "top-k-vectors")
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards = max(1, -(-counts[0] // shard_rows))
    blocks = max(1, -(-counts[1] // block_rows))
    place = F.xxhash64("vec_id")
    stored = rows.select("vec_id", "vector", F.pmod(place, F.lit(shards)).cast("int").alias("shard"))
    queries = rows.where("is_query").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("wanted"),
        F.pmod(F.shiftright(place, 20), F.lit(blocks)).cast("int").alias("block"))
    first = F.pmod(F.col("block"), F.lit(shards))

    def searched(asked: DataFrame, in_first: bool) -> DataFrame:
        """Every query in its block's first shard, or in all the others."""
        every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
        every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        meets = (F.col("shard") == first) == F.lit(in_first)
        left = asked.withColumn("shard", every_shard).where(meets).groupBy("block", "shard")
        right = stored.withColumn("block", every_block).where(meets).groupBy("block", "shard")
        return left.cogroup(right).applyInPandas(_search_shard(k), _FOUND)

    early = staged(_kept(searched(queries.withColumn("least", F.lit(_NONE)), True), k).drop("rank"),
                   "top-k-first")
    if shards == 1:
        return _kept(early, k).select("query_id", "rank", "vec_id", "score")
    least = early.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    asked = queries.join(least, "query_id", "left").withColumn(
        "least", F.coalesce("least", F.lit(_NONE)))
    found = early.unionByName(searched(asked, False))
    return _kept(found, k).select("query_id", "rank", "vec_id", "score")
