"""Clustering with bounds against plain k-means, on made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from tillwatch.llm import clusters, queries


def plain_clusters(rows, rounds=10, count=8):
    """Assigns every vector to the nearest centroid anew in every round, in Python's whole numbers."""
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    order = sorted(points, key=lambda p: hashlib.sha256(f"3:{p[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:count]]

    def nearest(v):
        apart = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
        return apart.index(min(apart)), min(apart)

    for _ in range(rounds):
        held = [nearest(v)[0] for _, v in points]
        for k in range(len(centroids)):
            own = [v for (_, v), c in zip(points, held) if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((i, *nearest(v)) for i, v in points), centroids


def made_up_vectors(n=400):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 64))
    rows = [(i, (centres[i % 5] + 0.8 * rng.normal(size=64)).tolist()) for i in range(n)]
    return rows + [(n + i, rows[3][1]) for i in range(30)] + [(n + 40, [0.0] * 64), (n + 41, [-0.0] * 64)]


def test_clusters_equal_plain_k_means(spark):
    rows = made_up_vectors()
    odd = [(9001, None), (9002, [1.0] * 63), (9003, [1.0] * 63 + [None]), (9004, [float("nan")] * 64), (9005, [float("inf")] * 64), (9006, [])]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int")
    found = clusters.cluster_vectors(table.repartition(5))
    want, centroids = plain_clusters(rows)
    assert sorted(tuple(r) for r in found.assigned.collect()) == want
    assert found.centroids.tolist() == centroids


def test_few_repeated_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (2, [0.5] * 64)], "vec_id long, embedding array<float>")
    assert sorted(tuple(r) for r in clusters.cluster_vectors(table).assigned.collect()) == [(1, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert clusters.cluster_vectors(table.limit(0)).assigned.count() == 0


def test_cluster_query_sums_and_digests(spark, tmp_path):
    rows = made_up_vectors(60)
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    want, centroids = plain_clusters(rows)
    got = sorted(tuple(r) for r in queries.vector_clusters(spark, str(tmp_path)).collect())
    inertia = [sum(d for _, c, d in want if c == k) for k in range(8)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert got == [(i, c, d, inertia[c], sum(inertia), digests[c]) for i, c, d in want]


def test_bounds_spare_distances():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(0, 50, (500, 4)) + 1000 * k for k in range(3)])
    first = np.array([[25, 25, 25, 25], [1025] * 4, [2025] * 4])
    distances = np.sqrt(np.stack([clusters.squared_distances(points, c) for c in first], axis=1))
    rounds = np.zeros(distances.shape, np.int64)
    cluster = clusters.assign(points, np.stack([first, first + 3]), distances, rounds, distances.argmin(axis=1))
    assert cluster.tolist() == [0] * 500 + [1] * 500 + [2] * 500
    assert not rounds.any()  # no distance was computed again
