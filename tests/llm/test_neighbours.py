"""Neighbour search against brute force, with copies and unusable vectors."""

from __future__ import annotations

import numpy as np

from revsight.llm.neighbours import nearest_vectors


def test_recall_and_exact_distances(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(900, 12))
    points[100:160] = points[100]  # a crowd of copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] + [1.0] * 11),
           (2004, [float("inf")] * 12), (2005, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = nearest_vectors(vectors, vectors.where("id % 20 = 0"), k=10, shard_rows=300).collect()
    hits = 0
    for query in range(0, 900, 20):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(900), far)) if i != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], far[[r.id for r in own]], rtol=0, atol=1e-12)
        hits += len(set(best) & {r.id for r in own})
    assert hits / 450 >= 0.95
    assert not [r for r in found if r.query_id >= 2000]


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [2.0])], "id long, vector array<double>")
    assert [(r.query_id, r["rank"], r.id) for r in nearest_vectors(few, few.where("id = 1")).orderBy("rank").collect()] == [
        (1, 1, 2), (1, 2, 3)]
    assert nearest_vectors(few.limit(0), few.limit(0)).count() == 0
