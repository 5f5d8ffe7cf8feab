"""Clusters of vectors around centroids, in exact integer arithmetic.

Vectors are turned so that their first coordinates hold most of what tells them
apart.  Of each vector these leading coordinates and the length of the rest are
kept.  The distance between two vectors is at least that of their leading
coordinates and of the lengths of their rests together, so most centroids are
ruled out by a few numbers, and only the others are compared in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.storage import store

LARGEST = 2**27  # squared distances of up to 128 such components fit a 64-bit integer
RESULT = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"


def whole_components(vector: str | Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: str, dimensions: int, scale: int) -> Column:
    """Whether a vector has all its components, each of them finite and not too large for exact distances."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.coalesce((F.size(vector) == dimensions) & fits, F.lit(False))


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """A column of lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


@dataclass
class Rotation:
    """Leading coordinates of vectors, most telling first, and the length of what they leave out."""

    axes: np.ndarray  # one column for each leading coordinate

    def parts(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = points.astype(np.float64)
        leading = points @ self.axes
        return leading, np.sqrt(np.maximum((points**2).sum(axis=1) - (leading**2).sum(axis=1), 0))


def nearest_centroid(points: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """The number of each point's nearest centroid, the smaller one of equals, and the squared distance."""
    near, far = rotation.parts(centroids)
    lengths = [(x**2).sum(axis=1) + y**2 for x, y in ((leading, rest), (near, far))]
    bounds = (leading**2).sum(axis=1)[:, None] - 2 * leading @ near.T + (near**2).sum(axis=1) + (rest[:, None] - far) ** 2
    bounds -= 1e-9 * (lengths[0][:, None] + lengths[1]) + 1e-6  # more than floating point can be wrong by
    first = bounds.argmin(axis=1)
    best = first.copy()
    distance = ((points - centroids[first]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (first != number))
        exact = ((points[rows] - centroid) ** 2).sum(axis=1)
        better = (exact < distance[rows]) | ((exact == distance[rows]) & (number < best[rows]))
        best[rows[better]], distance[rows[better]] = number, exact[better]
    return best, distance


def _rotation(points: DataFrame, dimensions: int, leading: int) -> Rotation:
    """The main axes of all points, from sums that every task makes of its own rows."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            rows = np.column_stack([_matrix(batch.column("point"), np.float64), np.ones(len(batch))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "total": total.ravel()})

    cells = points.select("point").mapInArrow(sums, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((dimensions + 1) ** 2)
    total[[r["place"] for r in cells]] = [r["total"] for r in cells]
    total = total.reshape(dimensions + 1, -1)
    mean = total[-1, :-1] / max(total[-1, -1], 1)
    _, axes = np.linalg.eigh(total[:-1, :-1] / max(total[-1, -1], 1) - np.outer(mean, mean))
    return Rotation(np.ascontiguousarray(axes[:, ::-1][:, :leading]))


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = _matrix(batch.column("point"), np.int64)
    rest = batch.column("rest").to_numpy(zero_copy_only=False)
    return points, *nearest_centroid(points, _matrix(batch.column("leading"), np.float64), rest, centroids, rotation)


def _moved(rotated: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """Each centroid in the middle of its vectors, rounded down; one without vectors stays."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            points, cluster, _ = _assigned(batch, centroids, rotation)
            n += np.bincount(cluster, minlength=k)
            for number in np.unique(cluster):
                total[number] += points[cluster == number].sum(axis=0)
        cluster, place = np.divmod(np.arange(total.size, dtype=np.int32), dimensions)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "place": place, "total": total.ravel(), "n": np.repeat(n, dimensions)})

    found = (rotated.mapInArrow(sums, "cluster int, place int, total bigint, n bigint").filter("n > 0").groupBy("cluster", "place")
             .agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n")).collect())
    moved = centroids.copy()
    for r in found:
        moved[r["cluster"], r["place"]] = int(r["total"]) // r["n"]
    return moved


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1, leading: int = 16) -> DataFrame:
    """Every vector of ``vectors`` (vec_id, embedding) with its cluster after ``rounds`` rounds.

    Components are multiplied by ``scale`` and rounded down, and everything
    after that is exact, so the result doesn't depend on how rows are dealt.
    The first centroids are the vectors whose ids have the smallest hashes with
    ``seed``.  Returns ``vec_id``, ``cluster``, the squared ``distance`` to its
    centroid, their sums over the cluster and over all vectors
    (``cluster_inertia``, ``inertia``; null beyond 64 bits), and the ``centroid``.

    Vectors that are null, of another length than ``dimensions``, or have a
    component that is null, not finite or beyond 2**27 after scaling take no
    part.  Repeated rows count each; a row without a ``vec_id`` takes part
    but never begins a cluster.  Fewer vectors than ``clusters`` make fewer clusters.
    """
    spark = vectors.sparkSession
    points = store(vectors.filter(usable("embedding", dimensions, scale)).select(F.col("vec_id").cast("bigint"), whole_components("embedding", scale).alias("point")), "whole_vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = points.filter("vec_id IS NOT NULL").orderBy(draw, "point").limit(clusters).collect()
    if not starts:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r["point"] for r in starts], np.int64)
    rotation = _rotation(points, dimensions, leading)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, rest = rotation.parts(_matrix(batch.column("point"), np.int64))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * near.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, near.ravel()), pa.array(rest)], ["vec_id", "point", "leading", "rest"])

    rotated = store(points.mapInArrow(rotate, "vec_id bigint, point array<bigint>, leading array<double>, rest double"), "rotated_vectors")
    for _ in range(rounds):
        centroids = _moved(rotated, centroids, rotation)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, number, distance = _assigned(batch, centroids, rotation)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = store(rotated.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "clustered_vectors")
    sums = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    fitting = lambda x: x if x < 2**63 else None
    about = [(number, fitting(total), fitting(sum(sums.values())), centroids[number].tolist()) for number, total in sums.items()]
    # One row for each cluster, so its size is bounded by the parameter.
    about = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
