"""Approximate neighbours against all products, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.posting_lists import CentroidGraph, halved, nearest

SCHEMA = "vec_id long, vector array<double>, name string, list string"


def _compare(spark, rows, every, k):
    """Share of the true neighbours found; scores and order must be exact."""
    got = {}
    frame = spark.createDataFrame([(*r, "n", "l") for r in rows], SCHEMA)
    for query, rank, found, score in nearest(frame, F.col("vec_id") % every == 0, k, list_rows=64).collect():
        got.setdefault(query, []).append((rank, found, score))
    whole = {i: np.array(v) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    hits = total = 0
    for query in (i for i in whole if i % every == 0):
        products = {i: float((v * whole[query]).sum()) for i, v in whole.items() if i != query}
        best = sorted(products, key=lambda i: (-products[i], i))[:k]
        own = sorted(got.get(query, []))
        assert [rank for rank, _, _ in own] == [*range(1, len(best) + 1)]
        assert all(abs(products[i] - score) < 1e-9 for _, i, score in own)
        assert [i for _, i, _ in own] == [i for _, i, _ in sorted(own, key=lambda r: (-r[2], r[1]))]
        hits += len({i for _, i, _ in own} & {*best})
        total += len(best)
    assert {*got} <= {*whole}
    return hits / total if total else 1


def test_recall_with_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    common = rng.normal(size=16).tolist()
    rows = [(i, common if i % 3 == 0 else (rng.normal(size=16) * rng.uniform(0.2, 3)).tolist()) for i in range(2400)]
    odd = [(5000, None), (5005, []), (5010, [0.0] * 16), (5015, [float("nan")] * 16), (5020, [None] * 16), (None, common)]
    assert _compare(spark, rows + odd + rows[:5], 5, 10) >= 0.9


def test_few_vectors(spark):
    assert _compare(spark, [(i, [float(i), 1.0]) for i in range(6)], 2, 20) == 1
    assert _compare(spark, [], 2, 20) == 1


def test_walk_meets_the_nearest_centroid():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 8))
    centroids = halved(vectors, 200)
    assert len(centroids) == 200
    walked = CentroidGraph(centroids).distances(vectors[:500], 1.2).argmin(1)
    true = ((vectors[:500, None] - centroids) ** 2).sum(2).argmin(1)
    assert (walked == true).mean() > 0.98
