"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by the reference directions nearest to it, in order.  Inverted
lists hold the vectors of each reference; two vectors that share enough references are
candidates, and their exact cosine decides.

References are fixed random directions, so nothing is fitted and recall does not depend
on the data: at a cosine of exactly 0.93 about one pair in ten thousand shares too few
references, and closer pairs almost never do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.components import component_roots
from .blocks import block_pairs, forest
from .tables import staged
from .vectors import matrix, usable

PIVOTS, NEAREST, SHARED = 512, 12, 2
COSINE = 0.93
BLOCK = 2048
_FOUND = "class_id bigint, links bigint, other bigint"


def pivot_permutations(x: np.ndarray) -> np.ndarray:
    """The nearest references of each row, nearest first."""
    pivots = np.random.default_rng(x.shape[1]).normal(size=(x.shape[1], PIVOTS))
    near = x @ (pivots / np.linalg.norm(pivots, axis=0))
    best = np.argpartition(-near, NEAREST, axis=1)[:, :NEAREST]
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, axis=1), axis=1, kind="stable"), axis=1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors, sizes = batch.column("vector"), batch.column("vector").value_lengths().to_numpy()
        out = np.empty((len(batch), NEAREST), dtype=np.int32)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            x = matrix(vectors.take(pa.array(rows)))
            out[rows] = pivot_permutations(x / np.linalg.norm(x, axis=1)[:, None])
        offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * NEAREST)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(out.ravel()))],
                                         [*batch.schema.names, "pivots"])


def _linked(members: pa.StructArray, pivot: int, left: int, right: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the members of one inverted list, and which of them this list has to count."""
    x = matrix(members.field("vector"))
    x /= np.linalg.norm(x, axis=1)[:, None]
    pivots = members.field("pivots").flatten().to_numpy().reshape(len(x), -1)
    present, column = np.unique(pivots, return_inverse=True)
    holds = np.zeros((len(x), len(present)), dtype=np.float32)
    holds[np.arange(len(x))[:, None], column.reshape(pivots.shape)] = 1
    links = holds @ holds.T >= SHARED
    links &= x @ x.T >= COSINE
    np.fill_diagonal(links, False)
    # A pair meets in every list that both are in; the one of their first common reference counts it.
    lower = holds[:, present < pivot]
    counted = links & (lower @ lower.T == 0)
    if left != right:
        # Each block meets all others, and counts its own pairs when it meets the first of them.
        own = members.field("own").to_numpy()
        mine = np.isin(own, [b for b in (left, right) if left + right - b == (1 if b == 0 else 0)])
        counted &= (own[:, None] != own) | mine[:, None]
    return links, counted


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            members = batch.column("members")[i].values
            pivot, left, right = (batch.column(c)[i].as_py() for c in ("pivot", "left", "right"))
            links, counted = _linked(members, pivot, left, right)
            if not links.any():
                continue
            ids, copies = (members.field(c).to_numpy() for c in ("class_id", "copies"))
            degree = counted @ copies
            some = np.flatnonzero(degree)
            edges = np.array(list(forest(len(ids), lambda a, rest: links[a, rest])), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([ids[some], ids[edges[:, 0]]])),
                pa.array(np.concatenate([degree[some], np.zeros(len(edges), dtype=np.int64)])),
                pa.array(np.concatenate([ids[some], ids[edges[:, 1]]]))], ["class_id", "links", "other"])


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                           label: str = "label") -> DataFrame:
    """One row per input row: ``vec_id, n_links, component_id, kept``.

    Vectors with equal labels and a cosine of at least 0.93 are linked; ``n_links`` counts
    the other rows linked directly and ``component_id`` is the smallest id reachable.
    Rows without an id or label, and vectors that are null, zero or not finite, are linked
    with nothing and kept.  Equal vectors are compared once, as one class.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    fit = usable("vector") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    keys = [F.when(fit, F.xxhash64(F.lit(seed), "label", "vector")).alias(f"key_{seed}") for seed in (1, 2)]
    names = ["key_1", "key_2"]
    keyed = rows.select("vec_id", "label", "vector", *keys)
    classes = keyed.where("key_1 is not null").groupBy(*names).agg(
        F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("vector").alias("vector"))
    described = classes.select(*names, "class_id", "copies", "label", "vector")
    kind = dict(described.dtypes)
    schema = ", ".join(f"{c} {kind[c]}" for c in described.columns) + ", pivots array<int>"
    described = staged(described.mapInArrow(_describe, schema), "pivot-permutations")
    # Two sets that share two references also share one outside the last of each, in order of number.
    posted = F.slice(F.array_sort("pivots"), 1, NEAREST - SHARED + 1)
    listed = described.select("class_id", "copies", "vector", "pivots", "label", F.size("vector").alias("size"),
                              F.explode(posted).alias("pivot")) \
        .withColumn("list", F.struct("label", "size", "pivot"))
    sizes = described.select("label", F.size("vector").alias("size"), F.explode(posted).alias("pivot")) \
        .groupBy(F.struct("label", "size", "pivot").alias("list")).agg(F.count(F.lit(1)).alias("weight")).where("weight > 1")
    member = F.struct("class_id", "copies", "vector", "pivots", F.col("_own").cast("int").alias("own"))
    found = staged(
        block_pairs(listed.drop("label", "size", "pivot"), "list", sizes, BLOCK, member, "class_id")
        .select("list.pivot", F.col("left").cast("int"), F.col("right").cast("int"), "members")
        .mapInArrow(_compare, _FOUND), "vector-links")
    degrees = found.where("links > 0").groupBy("class_id").agg(F.sum("links").alias("links"))
    roots = component_roots(found.where("links = 0"), "class_id", "other").withColumnRenamed("entity", "class_id")
    settled = described.select(*names, "class_id", "copies").join(degrees, "class_id", "left").join(roots, "class_id", "left") \
        .select(*names, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "class_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", *names).join(settled, names, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
