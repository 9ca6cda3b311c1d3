"""Approximate nearest neighbours by inner product, from balanced posting lists.

Vectors lie in lists around centroids.  The centroids come from a bounded sample that is halved
again and again, so all lists get about the same share.  A vector near the boundary between lists
goes into several of them.  A graph over the centroids, small enough for every task, leads to the
lists of a query: all whose centroid is not much farther than the nearest one.

Every vector is indexed; only the centroids depend on the sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged

_BLOCK = 256  # vectors that walk the graph together
_PART = 4_096  # rows of a list, and queries of a list, that meet in one task


def halved(vectors: np.ndarray, lists: int) -> np.ndarray:
    """Centroids of about ``lists`` groups of equal size, each cut between two far ends."""
    centroids, agenda = [], [(vectors, lists)]
    while agenda:
        own, share = agenda.pop()
        a = own[((own - own.mean(0)) ** 2).sum(1).argmax()]
        b = own[((own - a) ** 2).sum(1).argmax()]
        if share < 2 or not (a != b).any():
            centroids.append(own.mean(0))
            continue
        left = len(own) * (share // 2) // share
        for _ in range(6):
            order = np.argsort(own @ (b - a), kind="stable")
            a, b = own[order[:left]].mean(0), own[order[left:]].mean(0)
        agenda += [(own[order[:left]], share // 2), (own[order[left:]], share - share // 2)]
    return np.stack(centroids)


class CentroidGraph:
    """Centroids, each linked with its nearest ones and with one far away."""

    def __init__(self, centroids: np.ndarray, links: int = 16):
        self.centroids = centroids
        self.sizes = (centroids ** 2).sum(1)
        n = len(centroids)
        near = [np.argpartition(self.sizes - 2 * centroids[at:at + _BLOCK] @ centroids.T,
                                min(links, n - 1), axis=1)[:, :links + 1] for at in range(0, n, _BLOCK)]
        far = np.random.default_rng(0).permutation(n)[:, None]
        self.links = np.concatenate([*near]) if n == 1 else np.hstack([np.concatenate(near), far])

    def distances(self, vectors: np.ndarray, slack: float) -> np.ndarray:
        """Distance to each centroid that the walk met, else infinite.

        A walk goes on from every centroid that is at most ``slack`` times as far as the nearest
        one so far, so it ends when it knows all links of all those.
        """
        met = np.full((len(vectors), len(self.centroids)), np.inf)
        done = np.zeros(met.shape, bool)
        own = (vectors ** 2).sum(1)
        rows, columns = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        while len(rows):
            products = np.einsum("ij,ij->i", vectors[rows], self.centroids[columns])
            met[rows, columns] = np.sqrt(np.maximum(0, own[rows] + self.sizes[columns] - 2 * products))
            here = (met <= met.min(1, keepdims=True) * slack) & ~done
            done |= here
            new = np.zeros(met.shape, bool)
            rows, columns = np.nonzero(here)
            new[np.repeat(rows, self.links.shape[1]), self.links[columns].ravel()] = True
            rows, columns = np.nonzero(new & np.isinf(met))
        return met


def _lists(graph: CentroidGraph, vectors: np.ndarray, slack: float, least: int, most: int | None
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and lists that belong together: the nearest ``least``, and up to ``most`` within ``slack``.

    The third array tells the nearest ``least`` from the others.
    """
    rows, lists, first = [], [], []
    for at in range(0, len(vectors), _BLOCK):
        distances = graph.distances(vectors[at:at + _BLOCK], max(slack, 1.1))
        order = np.argsort(distances, axis=1, kind="stable")[:, :most]
        distances = np.take_along_axis(distances, order, 1)
        close = (distances <= distances[:, :1] * slack) | (np.arange(order.shape[1]) < least)
        row, place = np.nonzero(close & np.isfinite(distances))
        rows.append(row + at)
        lists.append(order[row, place])
        first.append(place < least)
    return np.concatenate(rows), np.concatenate(lists), np.concatenate(first)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, short ones filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        rows[i, :len(vector)] = vector
    return rows


def _on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component gives all vectors the same length: the nearest then have the largest product."""
    return np.hstack([vectors, np.sqrt(np.maximum(0, longest ** 2 - (vectors ** 2).sum(1)))[:, None]])


def _as_queries(vectors: np.ndarray, longest: float) -> np.ndarray:
    lengths = np.sqrt((vectors ** 2).sum(1))[:, None]
    return np.hstack([vectors * (longest / lengths), np.zeros((len(vectors), 1))])


def _search(k: int, width: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The k best vectors of a part of a list for each query, if they reach its ``least`` score."""
    def search(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(stored):
            return pd.DataFrame({"asked": [], "found": [], "score": []}).astype({"asked": "int64", "found": "int64"})
        asked, vectors = _matrix(queries["vector"], width), _matrix(stored["vector"], width)
        products = asked @ vectors.T
        best = np.argpartition(-products, min(k, len(stored)) - 1, axis=1)[:, :k]
        # the same sum wherever a vector lies, so that its copies in other lists score the same
        scores = np.stack([(vectors[own] * query).sum(1) for own, query in zip(best, asked, strict=True)])
        row, place = np.nonzero(scores >= queries["least"].to_numpy()[:, None])
        return pd.DataFrame({"asked": queries["name"].to_numpy()[row],
                             "found": stored["name"].to_numpy()[best[row, place]], "score": scores[row, place]})

    return search


def usable(vector: Column) -> Column:
    """Whether a vector can be searched: no missing or infinite component, and not all zero."""
    odd = F.exists(vector, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, list_rows: int = 512, sample_rows: int = 200_000,
            slack: float = 1.1, boundary: float = 1.02, copies: int = 4, least_lists: int = 4) -> DataFrame:
    """About the k rows with the largest inner product for every row that ``is_query`` selects.

    ``vectors`` holds ``vec_id`` and ``vector``; other columns are ignored but by ``is_query``.
    The result has ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the product in double
    precision; ties go to the smaller id, and a row is never its own result.  Rows with a NULL id
    or a vector that is not :func:`usable` take no part.  A shorter vector counts as filled up
    with zeros.  Equal vectors are searched once, however many rows hold them.

    A list holds about ``list_rows`` vectors, as long as the sample of ``sample_rows`` vectors
    leaves 16 for each centroid; beyond that the lists grow, and long ones are split over tasks.
    A vector lies in up to ``copies`` lists no farther than ``boundary`` times the nearest.  A query
    reads all lists within ``slack`` times the nearest, and at least ``least_lists``.
    """
    rows = staged(vectors.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<double>"),
                                 is_query.alias("is_query"))
                  .where(F.col("vec_id").isNotNull() & usable(F.col("vector"))), "vectors")
    # equal vectors score the same: k + 1 of their ids are enough for any query, itself among them
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    distinct = staged(rows.dropDuplicates(["vec_id", "vector"])
                      .withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
                      .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                      .select(F.col("ids")[0].alias("name"), "ids", "vector"), "distinct-vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    n, width, longest = distinct.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first()
    if not n:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                           F.lit(0.0).alias("score")).limit(0)
    share = min(1.0, sample_rows / n)
    sample = distinct.where(F.pmod(F.xxhash64("name"), F.lit(1_000_000)) < share * 1_000_000).select("vector")
    drawn = _on_sphere(_matrix(sample.toPandas()["vector"], width), longest) if n > list_rows else np.zeros((1, width + 1))
    graph = distinct.sparkSession.sparkContext.broadcast(
        CentroidGraph(halved(drawn, max(1, min(n // list_rows, len(drawn) // 16)))))

    def placed(on_sphere: Callable, within: float, least: int, most: int | None) -> Callable:
        def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    row, lists, first = _lists(graph.value, on_sphere(_matrix(batch["vector"], width), longest), within, least, most)
                    yield batch.iloc[row].assign(list=lists, first=first)
        return place

    schema = "name bigint, vector array<double>, list bigint, first boolean"
    asked = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "vector").distinct().join(
        distinct.select("name", "vector"), "vector")
    names = asked.select("name").distinct().join(distinct, "name").select("name", "vector")
    stored = staged(distinct.select("name", "vector").mapInPandas(placed(_on_sphere, boundary, 1, copies), schema).drop("first"), "lists")
    queries = staged(names.mapInPandas(placed(_as_queries, slack, least_lists, None), schema), "list-queries")
    # long lists, and lists that many queries read, are split over tasks
    parts = stored.groupBy("list").agg(F.ceil(F.count("*") / _PART).alias("parts")).join(
        queries.groupBy("list").agg(F.ceil(F.count("*") / _PART).alias("blocks")), "list")
    place = F.xxhash64("name")

    def spread(side: DataFrame, own: str, other: str, of_own: str, of_other: str) -> DataFrame:
        return (side.join(parts, "list").withColumns({
            own: F.pmod(place, F.col(of_own)),
            other: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(of_other) - 1))}).drop("parts", "blocks"))

    keys = ["list", "part", "block"]

    def searched(some: DataFrame) -> DataFrame:
        return spread(some, "block", "part", "blocks", "parts").groupBy(*keys).cogroup(
            spread(stored, "part", "block", "parts", "blocks").groupBy(*keys)).applyInPandas(
            _search(k + 1, width), "asked bigint, found bigint, score double")

    # the nearest lists show which score the others have to reach
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "found")
    early = staged(searched(queries.where("first").withColumn("least", F.lit(float("-inf")))).distinct()
                   .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1), "early-neighbours")
    reached = early.where(F.col("place") == k + 1).select(F.col("asked").alias("name"), F.col("score").alias("least"))
    late = searched(queries.where("NOT first").join(reached, "name", "left").fillna({"least": float("-inf")}))
    found = early.drop("place").unionByName(late)
    vectors_found = (found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
                     .join(distinct.select(F.col("name").alias("found"), "ids"), "found"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select("query_id", F.col("name").alias("asked")).join(vectors_found, "asked")
            .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
