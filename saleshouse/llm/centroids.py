"""Clustering of vectors around centroids, with lower bounds from pivots instead of most distances.

Each vector's distances to a few fixed vectors, the pivots, are computed once and stored beside it. For points
x and c and pivots p and q, Ptolemy's inequality says

    |x c| >= ||x p| |c q| - |x q| |c p|| / |p q|

so cached distances rule out most centroids of every round without touching the vector's components. What
the bounds leave is compared exactly, in whole numbers. Bounds are rounded down by more than floating-point
arithmetic can err, so the result is the same as with all distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from saleshouse.llm.storage import stored

#: Scaled components stay below this, so that squared distances fit 64 bits.
LARGEST = 2 ** 25
#: Pivots, and the pairs of them that give bounds.
PIVOTS, PAIRS = 6, 9
#: Vectors whose bounds a task holds at once.
CHUNK = 4096


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    gaps = vectors - points
    return np.einsum("ij,ij->i", gaps, gaps)


def choose_pivots(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` different vectors, each as far as possible from those before it."""
    chosen = [0]
    gaps = squared_distances(vectors, vectors[:1])
    while len(chosen) < count and gaps.max() > 0:
        chosen.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, squared_distances(vectors, vectors[chosen[-1:]]))
    return vectors[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1).astype(np.float64))


@dataclass(frozen=True)
class Centroids:
    """The centroids of a round (k x dimensions, whole numbers) and the pivots that stay the same in all rounds."""

    points: np.ndarray
    pivots: np.ndarray

    def lower_bounds(self, near: np.ndarray) -> np.ndarray:
        """For vectors with the pivot distances ``near``: at most their squared distances to each centroid."""
        own, between = pivot_distances(self.points, self.pivots), pivot_distances(self.pivots, self.pivots)
        low = np.zeros((len(near), len(self.points)))
        pairs = sorted(combinations(range(len(self.pivots)), 2), key=lambda pair: -between[pair])[:PAIRS]
        for p, q in pairs:
            one, two = np.outer(near[:, p], own[:, q]), np.outer(near[:, q], own[:, p])
            np.maximum(low, (np.abs(one - two) - 1e-14 * (one + two)) / between[p, q], out=low)
        return low * low * (1 - 1e-12)

    def nearest(self, vectors: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to each vector's nearest centroid; the smaller number wins a tie."""
        low = self.lower_bounds(near)
        cluster = low.argmin(axis=1)
        distance = squared_distances(vectors, self.points[cluster])
        first = cluster.copy()
        for number, point in enumerate(self.points):
            left = np.flatnonzero((low[:, number] <= distance) & (first != number))
            exact = squared_distances(vectors[left], point)
            closer = (exact < distance[left]) | ((exact == distance[left]) & (number < cluster[left]))
            cluster[left[closer]], distance[left[closer]] = number, exact[closer]
        return cluster, distance


def _chunks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut to ``CHUNK`` rows, with the vectors of their column ``point`` as a matrix."""
    for batch in batches:
        for at in range(0, len(batch), CHUNK):
            some = batch.slice(at, CHUNK)
            yield some, some.column("point").flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and point, the components times ``scale`` rounded down, of all vectors that can be compared."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(F.lit(float(scale)) * x))
    usable = F.forall(F.col("embedding").cast("array<double>"), lambda x: F.coalesce(F.abs(x) < LARGEST / scale, F.lit(False)))
    return (vectors.where((F.size("embedding") == dimensions) & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), scaled.cast("array<int>").alias("point")))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
                    seed: str = "2:") -> DataFrame:
    """Assign the vectors (vec_id, embedding) to ``clusters`` centroids that follow their means for ``rounds`` rounds.

    Components are multiplied by ``scale`` and rounded down; all later arithmetic is exact. The vectors whose
    SHA-256 of ``seed`` and vec_id is smallest are the first centroids. A round assigns every vector to the
    nearest centroid (the smaller number wins a tie) and moves each centroid to its vectors' mean, rounded
    down; one without vectors stays. Returns vec_id, cluster, distance (squared) and centroid (its components).

    Left out are vectors that are null or have another length, null, NaN or infinite components, or scaled ones of
    2**25 and more. Repeated rows count and come out as often as given. With fewer vectors than clusters each
    is a first centroid; an empty table gives none. A vector without vec_id is a first centroid only if
    others don't suffice.
    """
    spark = vectors.sparkSession
    points = whole_vectors(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    starts = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()
    schema = "vec_id long, cluster int, distance long, centroid array<long>"
    if not starts:
        return spark.createDataFrame([], schema)
    centroids = np.array([row.point for row in starts], np.int64)
    pivots = choose_pivots(centroids)

    def cache(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _chunks(batches, dimensions):
            near = pa.array(list(pivot_distances(matrix, pivots)), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("vec_id"), batch.column("point"), near], names=["vec_id", "point", "near"])

    cached = stored(points.mapInArrow(cache, "vec_id long, point array<int>, near array<double>"), "pivot-distances")

    def assigned(batches: Iterator[pa.RecordBatch], model: Centroids) -> Iterator[tuple]:
        for batch, matrix in _chunks(batches, dimensions):
            near = batch.column("near").flatten().to_numpy().reshape(len(matrix), -1)
            yield batch, matrix, *model.nearest(matrix, near)

    def sums(batches: Iterator[pa.RecordBatch], model: Centroids) -> Iterator[pa.RecordBatch]:
        """One row per centroid and task: how many vectors it has there, and the sum of each component."""
        count, total = np.zeros(len(model.points), np.int64), np.zeros(model.points.shape, np.int64)
        for _, matrix, cluster, _ in assigned(batches, model):
            for number in np.unique(cluster):
                own = matrix[cluster == number]
                count[number] += len(own)
                total[number] += own.sum(axis=0)
        yield pa.record_batch([pa.array(np.arange(len(count), dtype=np.int32)), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))],
                              names=["cluster", "vectors", "total"])

    def place(batches: Iterator[pa.RecordBatch], model: Centroids) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in assigned(batches, model):
            yield pa.record_batch([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                  names=["vec_id", "cluster", "distance"])

    for _ in range(rounds):
        model = Centroids(centroids, pivots)
        totals = (cached.mapInArrow(lambda b, m=model: sums(b, m), "cluster int, vectors long, total array<long>")
                  .groupBy("cluster").agg(F.sum("vectors").alias("vectors"),
                                          F.array(*[F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(dimensions)]).alias("total"))
                  .where("vectors > 0").collect())
        centroids = centroids.copy()
        for row in totals:
            centroids[row.cluster] = [int(x) // row.vectors for x in row.total]
    last = Centroids(centroids, pivots)
    named = spark.createDataFrame([(i, point.tolist()) for i, point in enumerate(centroids)], "cluster int, centroid array<long>")
    return (cached.mapInArrow(lambda b: place(b, last), "vec_id long, cluster int, distance long")
            .join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "centroid"))
