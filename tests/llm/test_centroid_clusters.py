"""Clusters against plain Python with whole numbers, and the bounds against sampled points."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import centroid_clusters, queries
from tables import read


def plain_clusters(rows, order, clusters, rounds, size, scale=256):
    kept = [
        (i, tuple(math.floor(scale * x) for x in v)) for i, v in rows
        if v is not None and len(v) == size and None not in v and all(map(math.isfinite, v)) and max(map(abs, v)) < 1e5
    ]
    starts = sorted(kept, key=lambda r: (order(r[0]), r[1]))[:clusters]
    centroids = [v for _, v in starts]

    def distance(v, c):
        return sum((a - b) ** 2 for a, b in zip(v, c))

    for step in range(rounds + 1):
        nearest = [min(range(len(centroids)), key=lambda k: (distance(v, centroids[k]), k)) for _, v in kept]
        if step < rounds:
            for k in range(len(centroids)):
                members = [v for (_, v), n in zip(kept, nearest) if n == k]
                if members:
                    centroids[k] = tuple(sum(column) // len(members) for column in zip(*members))
    found = [(i, k, distance(v, centroids[k])) for (i, v), k in zip(kept, nearest)]
    per = {k: sum(d for _, n, d in found if n == k) for k in range(len(centroids))}
    return [
        (i, k, d, per[k], sum(per.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for i, k, d in found
    ]


def by_hash(i):
    return hashlib.sha256(f"2:{i}".encode()).hexdigest()


def test_query_equals_plain_clustering(spark):
    table = read(spark, "sf0.01", "embeddings")
    found = queries.vector_clusters(spark, table.inputFiles()[0].rsplit("/", 1)[0])
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    expected = plain_clusters([(r.vec_id, r.embedding) for r in table.collect()], by_hash, 40, 5, 64)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(-3, 4, 4) / 256).tolist()) for i in range(300)] + [(i, [0.5, 0.0, 1e4, 0.0]) for i in range(300, 500)]
    rows += [(600, None), (601, []), (602, [1.0]), (603, [1.0, None, 0.0, 0.0]), (604, [float("nan")] * 4),
             (605, [float("inf"), 0.0, 0.0, 0.0]), (606, [1e300, 0.0, 0.0, 0.0]), (1, rows[1][1])]
    table = spark.createDataFrame([(i, v, "own", 1) for i, v in rows], "vec_id long, embedding array<double>, cluster string, vector int")
    found = centroid_clusters.cluster_vectors(table.repartition(4), F.col("vec_id"), clusters=12, rounds=4, size=4)
    assert sorted(map(tuple, found.collect())) == sorted(plain_clusters(rows, lambda i: i, 12, 4, 4))
    few = centroid_clusters.cluster_vectors(table.where("vec_id < 2"), F.col("vec_id"), clusters=5, size=4)
    assert few.count() == 3
    assert centroid_clusters.cluster_vectors(table.limit(0), F.col("vec_id"), size=4).count() == 0


def test_gain_bounds_every_point_of_the_sphere_and_stays_below_the_drift():
    rng = np.random.default_rng(5)
    below = 0
    for _ in range(300):
        center, old = rng.normal(size=(2, 5)) * 4
        new, radius = old + rng.normal(size=5), rng.uniform(0, 4)
        points = rng.normal(size=(200, 5))
        points = center + radius * points / np.linalg.norm(points, axis=1, keepdims=True)
        gained = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        bound = centroid_clusters.gain(center, radius, old, new)
        assert gained.max() <= bound + 1e-9
        assert bound <= np.linalg.norm(new - old) + 1e-12
        below += bound < 0.9 * np.linalg.norm(new - old)
    assert below > 100


def test_bounds_spare_comparisons():
    rng = np.random.default_rng(6)
    centers = rng.integers(-500, 500, (8, 6))
    vectors = np.concatenate([c + rng.integers(-40, 40, (200, 6)) for c in centers])
    clusters, upper, lower = np.zeros(1600, np.int32), np.full(1600, np.inf), np.full(1600, -np.inf)
    assert centroid_clusters.tighten(vectors, clusters, upper, lower, centers) == 1600
    shifted = centers + rng.integers(-5, 5, centers.shape)
    radii = np.array([upper[clusters == k].max() for k in range(8)])
    upper += np.linalg.norm(shifted - centers, axis=1)[clusters]
    lower -= centroid_clusters.loosening(centers.astype(float), shifted.astype(float), radii)[clusters]
    assert centroid_clusters.tighten(vectors, clusters, upper, lower, shifted) < 100
    assert (clusters == centroid_clusters.squared_distances(vectors, shifted).argmin(1)).all()


@pytest.mark.parametrize("largest", [100, 1 << 26])
def test_distances_are_exact(largest):
    rng = np.random.default_rng(7)
    a, b = rng.integers(-largest, largest, (20, 64)), rng.integers(-largest, largest, (5, 64))
    expected = [[sum((int(x) - int(y)) ** 2 for x, y in zip(v, c)) for c in b] for v in a]
    assert centroid_clusters.squared_distances(a, b).tolist() == expected
