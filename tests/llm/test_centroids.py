"""Clustering by pivots against plain integer arithmetic over all distances; all vectors are made up here."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from saleshouse.llm import centroids


def brute_force(rows, clusters, rounds, dimensions, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    points = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p, strict=True)), n) for n, p in enumerate(points))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        groups = [[v for (_, v), o in zip(kept, own, strict=True) if o == n] for n in range(len(points))]
        points = [[sum(c) // len(g) for c in zip(*g, strict=True)] if g else p for g, p in zip(groups, points, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0], points[nearest(v)[1]]) for i, v in kept)


@pytest.mark.parametrize("count", [1, 3, 200])
def test_equals_all_distances(spark, count):
    rng = np.random.default_rng(count)
    rows = [(i, [float(x) for x in rng.normal(size=4).round(1)]) for i in range(count)]
    rows += rows[:5] + [(900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, [math.nan, 0.0, 0.0, 0.0]),
                        (904, [math.inf, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    got = centroids.cluster_vectors(table, clusters=7, rounds=3, dimensions=4, scale=256)
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in got.collect()) == brute_force(rows, 7, 3, 4, 256)


def test_equal_vectors_and_empty_table(spark):
    same = spark.createDataFrame([(i, [0.5, 0.5]) for i in range(9)], "vec_id long, embedding array<float>")
    got = centroids.cluster_vectors(same, clusters=3, dimensions=2).collect()
    assert len(got) == 9 and {(r.cluster, r.distance) for r in got} == {(0, 0)}
    assert centroids.cluster_vectors(same.limit(0), dimensions=2).count() == 0


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(1)
    vectors, points = (rng.integers(-2 ** 24, 2 ** 24, (n, 64)) for n in (500, 40))
    vectors[:40] = points + rng.integers(-1, 2, points.shape)
    pivots = centroids.choose_pivots(points)
    low = centroids.Centroids(points, pivots).lower_bounds(centroids.pivot_distances(vectors, pivots))
    exact = np.stack([centroids.squared_distances(vectors, p) for p in points], axis=1)
    assert (low <= exact).all() and (low > 0).mean() > 0.9
