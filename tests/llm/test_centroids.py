"""Clustering against a plain version that computes every distance, on small made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from tickertide.llm.centroids import _nearest, centroid_digests, cluster_vectors


def _plain(points, starts, rounds):
    centroids = points[starts].astype(object)
    for step in range(rounds + 1):
        apart = ((points[:, None].astype(object) - centroids[None]) ** 2).sum(axis=2)
        cluster = np.array([int(np.argmin(row)) for row in apart])
        if step == rounds:
            return cluster, apart.min(axis=1), centroids
        for c in set(cluster):
            own = points[cluster == c].astype(object)
            centroids[c] = [int(total) // len(own) for total in own.sum(axis=0)]


def test_clusters_match_brute_force(spark):
    random = np.random.default_rng(6)
    values = (random.normal(0, 3, (9, 4))[random.integers(0, 9, 600)] + random.normal(0, 1, (600, 4))).round(1).astype(np.float32)
    values[50:250] = values[50]  # a hot vector; some centroids start on it and stay empty
    values[300] = 2e6
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(values)]
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [float("nan")] * 4), (905, [float("-inf")] * 4)]
    vectors = spark.createDataFrame([(*row, 0) for row in rows + odd], "id long, vector array<float>, cluster int").repartition(5, "id")
    found, centroids = cluster_vectors(vectors, (F.col("id") * 7) % 601, count=7, rounds=4, dimensions=4)
    starts = sorted(range(600), key=lambda i: i * 7 % 601)[:7]
    cluster, distance, want = _plain(np.floor(values.astype(np.float64) * 64).astype(np.int64), starts, 4)
    assert sorted(map(tuple, found.collect())) == [(i, cluster[i], distance[i]) for i in range(600)]
    assert centroids.tolist() == want.tolist()
    assert centroid_digests(np.array([[1, -2]])) == ["36696405e97b33e6d59e446b45f5c8fab1b813f5f4eeb324a864cd67ea6fcf79"]


def test_fewer_vectors_than_centroids_and_none(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.0]), (1, [0.5, 0.0]), (None, [9.0, 9.0])], "id long, vector array<double>")
    found, centroids = cluster_vectors(vectors, F.col("id"), dimensions=2)
    assert len(centroids) == 2 and sorted(row.cluster for row in found.collect()) == [0, 1, 1]
    found, centroids = cluster_vectors(vectors.limit(0), F.col("id"), dimensions=2)
    assert found.count() == 0 and len(centroids) == 0


def test_bounds_spare_most_distances():
    """A centroid that comes back to its old place needs no new distance, though it moved every round."""
    points = np.concatenate([np.full((50, 2), 10 * c) + np.arange(50)[:, None] % 3 for c in range(6)])
    home = np.array([[10 * c, 10 * c] for c in range(6)])
    history = np.array([home, home + 1, home])
    cluster, seen = np.zeros(300, np.int32), np.full((300, 6), -1, np.int16)
    measured = np.zeros((300, 6))
    for step in range(3):
        best = _nearest(points, history[: step + 1], cluster, measured, seen)
        assert best.tolist() == ((points[:, None] - history[step][None]) ** 2).sum(axis=2).min(axis=1).tolist()
    assert (seen == 2).sum() == 300
