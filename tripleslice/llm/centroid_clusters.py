"""Centroid clustering in exact integers, with a table of distances to fixed pivots.

Distances from every vector to a few fixed pivots are stored once.  In each round the
triangle inequality turns them into lower bounds: a centroid that is much nearer to a pivot
than the vector is, or much farther, can't be near the vector.  Only centroids that no pivot
rules out are measured, exactly.

Vectors and distances are integers, so results do not depend on how rows are dealt into tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import staged

#: Integer components are below this in size, so that squared distances fit in 64 bits.
LARGEST = 1 << 26
#: Vectors that are compared at a time.
BLOCK = 1 << 14
_ASSIGNED = "id bigint, cluster int, distance bigint"


def measurable(vector: Column | str, dimension: int, scale: int) -> Column:
    """True for a vector of ``dimension`` components that all are finite and not too large to be measured exactly."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.coalesce((F.size(vector) == dimension) & fits, F.lit(False))


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices, row by row."""
    return ((x - y) ** 2).sum(axis=1)


def to_each(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances from every row to every point, rounded."""
    return np.column_stack([np.sqrt(squared_distances(x, p)) for p in points])


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row, ties to the smaller number, and the squared distance to it."""
    gaps = to_each(centroids, pivots)
    bounds = np.max(np.abs(to_pivots[:, None, :] - gaps), axis=2)
    # Rounded roots may exceed the true bound by a trifle.
    bounds = np.maximum(bounds * (1 - 1e-9) - 1e-6, 0) ** 2
    best = np.argmin(bounds, axis=1)
    distance = squared_distances(x, centroids[best])
    for c in range(len(centroids)):
        open_ = np.flatnonzero((bounds[:, c] <= distance) & (best != c))
        found = squared_distances(x[open_], centroids[c])
        better = (found < distance[open_]) | ((found == distance[open_]) & (c < best[open_]))
        best[open_[better]], distance[open_[better]] = c, found[better]
    return best, distance


def rows_of(lists: pa.Array) -> np.ndarray:
    """Lists of equal length, without nulls, as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), BLOCK):
            part = batch.slice(first, BLOCK)
            yield part["id"], rows_of(part["vector"]), rows_of(part["to_pivots"])


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimension: int = 64, scale: int = 1024, seed: str = "3",
                    vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """``(vec_id, cluster, distance)`` per vector, and the final centroids.

    Components are multiplied by ``scale`` and rounded down.  The first centroids are the vectors
    whose ids hash lowest with ``seed``.  A round assigns every vector to the nearest centroid and
    moves each centroid to the mean of its vectors, rounded down; one without vectors stays.
    ``distance`` is squared.

    Left out are vectors that are null, have another length, or hold a component that is null, not
    finite, or at least 2^26 after scaling.  Repeated rows count each.  With fewer vectors than
    clusters every vector starts one; an empty table gives no rows and no centroids.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    kept = vectors.where(measurable(vector, dimension, scale)).select(F.col(vec_id).cast("bigint").alias("id"), whole.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    pivots = np.array([r.vector for r in kept.orderBy(order, "vector").limit(clusters).collect()], dtype=np.int64)
    if not len(pivots):
        return spark.createDataFrame([], _ASSIGNED).withColumnRenamed("id", "vec_id"), []

    def with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            far = pa.FixedSizeListArray.from_arrays(pa.array(to_each(rows_of(batch["vector"]), pivots).ravel()), len(pivots))
            yield pa.RecordBatch.from_arrays([*batch.columns, far.cast(pa.list_(pa.float64()))], [*batch.schema.names, "to_pivots"])

    table = staged(kept.mapInArrow(with_pivots, "id bigint, vector array<bigint>, to_pivots array<double>"), "pivot-distances")
    centroids = pivots
    for _ in range(rounds):
        centroids = _moved(table, centroids, pivots)
    final = centroids

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x, to_pivots in _blocks(batches):
            best, distance = nearest(x, to_pivots, final, pivots)
            yield pa.RecordBatch.from_arrays([ids, pa.array(best, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return table.mapInArrow(assigned, _ASSIGNED).withColumnRenamed("id", "vec_id"), final.tolist()


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids after one round: the mean of each cluster, rounded down."""
    k, dimension = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimension + 1), dtype=np.int64)
        for _, x, to_pivots in _blocks(batches):
            best, _ = nearest(x, to_pivots, centroids, pivots)
            for c in range(k):
                total[c] += np.append(x[best == c].sum(axis=0), (best == c).sum())
        cluster, place = np.indices(total.shape, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (cluster, place, total)], ["cluster", "place", "total"])

    found = table.mapInArrow(sums, "cluster int, place int, total bigint").groupBy("cluster", "place").agg(F.sum("total").alias("total"))
    # The result has one number per centroid and component, whatever the size of the table.
    totals = np.zeros((k, dimension + 1), dtype=np.int64)
    for row in found.collect():
        totals[row.cluster, row.place] = row.total
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_report(assigned: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Assigned vectors with ``cluster_inertia`` and ``inertia``, the summed distances of their cluster and of all, and a
    digest of their centroid's components."""
    assigned = staged(assigned, "clusters")
    digests = [(c, sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(centroids)]
    digests = assigned.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    # One row per cluster.
    return assigned.join(F.broadcast(sums.join(digests, "cluster").join(F.broadcast(whole))), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
