"""Exact k-means over whole-number vectors that works out only few of the distances.

Vectors are turned to their principal axes, and each is stored with its leading
coordinates there, those that hold most of the variance, and the length of what
is left. The squared
distance of these short forms - between the projections, plus the squared
difference of the left-over lengths - never exceeds the true one. So a centroid
whose bound lies over the distance to the likeliest one can't be nearest; the
others are compared in whole numbers. The axes only decide how much is saved,
never the result, which doesn't depend on how the table is split either.

Each round is one pass over the stored vectors. Tasks hand on a sum per cluster
and component, so what meets at the driver depends on the number of clusters
alone.

Vectors that aren't of the given size, or hold a null, NaN or infinite
component, are left out. Repeated rows count each by themselves; null keys are
kept, but start no cluster as long as there are others. With fewer vectors than
clusters each starts one; an empty table gives empty results. Of equally near
centroids the one with the smaller number wins, and a centroid without vectors
stays where it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.corpus import slices
from vitrine.session import materialize

#: With components up to this, distances fit a 64-bit integer.
LARGEST = 1 << 27


def whole_numbers(vectors: DataFrame, key: str, column: str, size: int = 64, scale: int = 256) -> DataFrame:
    """(key, point): floor(scale * component) of the vectors with ``size`` finite components."""
    def usable(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    scaled = F.transform(F.col(column).cast("array<double>"), lambda x: F.floor(x * scale).cast("int"))
    whole = (F.size(column) == size) & F.forall(F.col(column), usable)
    return vectors.where(whole).select(F.col(key).alias("key"), scaled.alias("point"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class ShortForm:
    """Coordinates on the first principal axes, with the length of the rest as one more."""

    mean: np.ndarray
    axes: np.ndarray
    leading: int

    @classmethod
    def fit(cls, points: DataFrame, variance: float) -> ShortForm | None:
        """Axes of all vectors, from sums of their products, the leading ones with that share of the variance.

        None for an empty table.
        """
        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in slices(batches, 5000):
                rows = _matrix(batch.column(0)).astype(np.float64)
                rows = np.hstack([np.ones((len(rows), 1)), rows])
                total = total + rows.T @ rows
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                                 names=["place", "total"])

        sums = (points.select("point").mapInArrow(products, "place long, total double")
                .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect())
        if not sums:
            return None
        moments = np.array([row.total for row in sums]).reshape(int(len(sums) ** 0.5), -1)
        moments /= moments[0, 0]
        mean = moments[0, 1:]
        spread, axes = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
        held = np.cumsum(spread[::-1])
        return cls(mean, axes[:, ::-1], int(np.searchsorted(held, variance * held[-1])) + 1)

    def of(self, points: np.ndarray) -> np.ndarray:
        turned = (points - self.mean) @ self.axes
        rest = np.sqrt((turned[:, self.leading:] ** 2).sum(axis=1, keepdims=True))
        return np.hstack([turned[:, :self.leading], rest]).astype(np.float32)


class Centroids:
    def __init__(self, points: np.ndarray, form: ShortForm):
        self.points, self.short = points, form.of(points)
        self.squares = (self.short.astype(np.float64) ** 2).sum(axis=1)

    def _distances(self, rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        apart = rows - self.points[numbers]
        return np.einsum("ij,ij->i", apart, apart)

    def nearest(self, points: np.ndarray, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and its squared distance, for each row."""
        rows, points = np.arange(len(points)), points.astype(np.int64)
        squares = (short.astype(np.float64) ** 2).sum(axis=1)
        bound = squares[:, None] + self.squares - 2 * (short @ self.short.T)
        likely = bound.argmin(axis=1)
        found = np.full(bound.shape, np.iinfo(np.int64).max)
        found[rows, likely] = self._distances(points, likely)
        rounding = 1e-5 * (squares[:, None] + self.squares) + 1e-3  # well over that of 32-bit coordinates
        possible = bound <= found[rows, likely][:, None] + rounding
        possible[rows, likely] = False
        left, numbers = np.nonzero(possible)
        found[left, numbers] = self._distances(points[left], numbers)
        best = found.argmin(axis=1)  # the first of equals
        return best, found[rows, best]


def _first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    rows = points.orderBy(drawn.asc_nulls_last(), "point").select("point").limit(clusters).collect()
    return np.array([row.point for row in rows], np.int64)


def _moved(stored: DataFrame, centroids: Centroids) -> np.ndarray:
    """The centroids after one round: floor of the mean of their vectors."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = centroids.points.shape
        totals = np.zeros((number, size + 1), np.int64)
        for batch in slices(batches, 2000):
            points = _matrix(batch.column(0))
            nearest, _ = centroids.nearest(points, _matrix(batch.column(1)))
            for cluster in np.unique(nearest):
                members = points[nearest == cluster]
                totals[cluster, 0] += len(members)
                totals[cluster, 1:] += members.sum(axis=0, dtype=np.int64)
        cluster, place = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(totals[cluster, place])],
                                         names=["cluster", "place", "total"])

    sums = (stored.select("point", "short").mapInArrow(add_up, "cluster long, place long, total long")
            .groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect())
    totals = np.zeros((len(centroids.points), centroids.points.shape[1] + 1), np.int64)
    for row in sums:
        totals[row.cluster, row.place] = row.total
    return np.where(totals[:, :1] > 0, totals[:, 1:] // np.maximum(totals[:, :1], 1), centroids.points)


def cluster_vectors(points: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2,
                    variance: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """Cluster the (key, point) rows of ``whole_numbers``.

    Returns (key, cluster, distance) with the squared distance of each vector to
    its final centroid, and (cluster, centroid, inertia) with the distances of
    each cluster added up (0 for one without vectors). The clusters start from
    the vectors whose keys, after ``seed`` and a colon, have the smallest SHA-256.
    """
    spark = points.sparkSession
    key = points.schema["key"].dataType.simpleString()
    form = ShortForm.fit(points, variance)
    if form is None:
        return (spark.createDataFrame([], f"key {key}, cluster int, distance long"),
                spark.createDataFrame([], "cluster int, centroid array<int>, inertia long"))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 5000):
            rows = _matrix(batch.column(1))
            if np.abs(rows.astype(np.int64)).max(initial=0) > LARGEST:
                raise ValueError(f"components over {LARGEST} have distances that don't fit 64 bits")
            short = form.of(rows)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * short.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(short.ravel()))],
                                             names=["key", "point", "short"])

    stored = materialize(points.mapInArrow(shorten, f"key {key}, point array<int>, short array<float>"), "vectors")
    centroids = Centroids(_first_centroids(stored, clusters, seed), form)
    for _ in range(rounds):
        centroids = Centroids(_moved(stored, centroids), form)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            nearest, distance = centroids.nearest(_matrix(batch.column(1)), _matrix(batch.column(2)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                             names=["key", "cluster", "distance"])

    assigned = materialize(stored.mapInArrow(assign, f"key {key}, cluster int, distance long"), "clusters")
    inertia = {row.cluster: row.inertia for row in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    return assigned, spark.createDataFrame(
        [(number, point, inertia.get(number, 0)) for number, point in enumerate(centroids.points.tolist())],
        "cluster int, centroid array<int>, inertia long")
