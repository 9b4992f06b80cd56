"""Exact clustering against plain k-means over all distances."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm.centroid_clusters import cluster_vectors, whole_numbers

SIZE = 6


def _plain(points, clusters, rounds):
    """Every distance of every round; points are (key, components), in any order."""
    order = sorted(points, key=lambda p: (p[0] is None, hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p for _, p in order[:clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, p in points:
            members[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(own) for x in zip(*own)] if own else c for own, c in zip(members, centroids)]
    return sorted((-1 if key is None else key, nearest(p)[1], nearest(p)[0]) for key, p in points), centroids


def test_equals_plain_clustering(spark):
    rng = np.random.default_rng(3)
    spread = rng.normal(size=(300, SIZE)) * [3, 2, 1, 1, 0.1, 0.1] + rng.integers(0, 3, (300, 1))
    vectors = [(i, [float(x) for x in row]) for i, row in enumerate(spread)]
    vectors += vectors[:40] + [(1000 + i, [0.5, -0.5] * 3) for i in range(30)]  # repeated rows and equal vectors
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0, None, 1.0, 1.0, 1.0, 1.0]),
           (2004, [float("nan")] * SIZE), (2005, [float("inf")] + [0.0] * 5), (None, [0.25] * SIZE)]
    rows = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors + odd],
                                 "vec_id long, embedding array<double>, cluster string, distance int").repartition(5)
    assigned, centroids = cluster_vectors(whole_numbers(rows, "vec_id", "embedding", SIZE), clusters=12, rounds=4)
    points = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in [*vectors, odd[-1]]]
    want, want_centroids = _plain(points, 12, 4)
    assert sorted((-1 if r.key is None else r.key, r.cluster, r.distance) for r in assigned.collect()) == want
    final = centroids.orderBy("cluster").collect()
    assert [r.centroid for r in final] == want_centroids
    assert [r.inertia for r in final] == [sum(d for _, c, d in want if c == i) for i in range(12)]


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")
    assigned, centroids = cluster_vectors(whole_numbers(rows, "vec_id", "embedding", 2))
    assert assigned.agg(F.sum("distance")).first()[0] == 0 and centroids.count() == 2
    assigned, centroids = cluster_vectors(whole_numbers(rows, "vec_id", "embedding", 3))
    assert assigned.count() == centroids.count() == 0
