"""Nearest neighbours by inner product, with an adaptive scan over dimensions.

Rows and queries are dealt into blocks, and every pair of blocks is one task.  A task
puts its rows into lists around centroids and scans the lists nearest to each query; the
nearest one says how near a row must be to enter the result.
Vectors are rotated at random, so a few columns tell how far two of them are apart: after
each block of columns a hypothesis test gives up candidates that are too far away to
enter the result.  What remains is scored exactly on the original vectors.

Blocks are dealt by a hash of the id, so no list or hot value makes a task large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import staged
from .vectors import matrix, usable

ROW_BLOCK, QUERY_BLOCK = 4096, 4096
LISTS, PROBES = 32, 26
COLUMNS = 16
#: Queries that are compared with a block of rows at a time.
AT_A_TIME = 512
#: Share of pairs below which they are compared one by one.
FEW = 0.1
#: Error of a squared distance in single precision; distances are at most 4.
ROUNDING = 1e-5
#: Strictness of the test: a larger value gives up fewer candidates.
DOUBT = 2.1
_FOUND = "query_id bigint, vec_id bigint, score double"


def rotated(x: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and queries on one scale and rotated at random, so that large inner products become small distances.

    Rows get a column that makes their lengths equal.  Single precision will do for tests that may err.
    """
    x, q = x / np.linalg.norm(x, axis=1).max(), q / np.linalg.norm(q, axis=1)[:, None]
    x = np.column_stack([x, np.sqrt(np.maximum(1 - (x**2).sum(axis=1), 0))])
    q = np.column_stack([q, np.zeros(len(q))])
    turn, _ = np.linalg.qr(np.random.default_rng(x.shape[1]).normal(size=(x.shape[1],) * 2))
    return (x @ turn).astype(np.float32), (q @ turn).astype(np.float32)


def centroid_lists(x: np.ndarray, rounds: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of the rows by a few rounds of k-means, and the list of each row."""
    centroids = x[np.linspace(0, len(x) - 1, min(LISTS, len(x))).astype(int)]
    for _ in range(rounds):
        of = np.argmax(x @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
        members = (of == np.arange(len(centroids))[:, None]).astype(x.dtype)
        counts = members.sum(axis=1, keepdims=True)
        centroids = np.where(counts > 0, members @ x / np.maximum(counts, 1), centroids)
    return centroids, np.argmax(x @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def first_limits(x: np.ndarray, q: np.ndarray, of: np.ndarray, home: np.ndarray, k: int) -> np.ndarray:
    """A squared distance within which each query has ``k`` rows besides itself, from the list nearest to it."""
    limit = np.full(len(q), np.inf, dtype=np.float32)
    for c in np.unique(home):
        members, asking = x[of == c], np.flatnonzero(home == c)
        if len(members) > k:
            limit[asking] = np.partition(_squares(q[asking], members), k, axis=1)[:, k]
    return limit


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two matrices, by one matrix product."""
    one = lambda m: np.ones((len(m), 1), dtype=m.dtype)
    size = lambda m: (m**2).sum(axis=1, keepdims=True)
    return np.hstack([a, size(a), one(a)]) @ np.hstack([-2 * b, one(b), size(b)]).T


def _survivors(x: np.ndarray, q: np.ndarray, limit: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs of those ``open_`` that no test gives up, as queries, rows and squared distances.

    ``limit`` is the squared distance that each query has to beat.
    Whole blocks of columns are compared by matrix products while many pairs are left, and pair by pair
    once few are.
    """
    size = x.shape[1]
    # With all columns seen the distance is exact, up to rounding.
    bound = lambda seen: limit * np.float32(seen / size * (1 + DOUBT / np.sqrt(seen)) ** 2 if seen < size else 1) + np.float32(ROUNDING)
    far, seen = np.zeros(open_.shape, dtype=np.float32), 0
    while seen < size and np.count_nonzero(open_) > FEW * open_.size:
        last = min(seen + COLUMNS, size)
        far += _squares(q[:, seen:last], x[:, seen:last])
        open_, seen = open_ & (far <= bound(last)[:, None]), last
    i, j = np.nonzero(open_)
    far = far[i, j]
    while seen < size:
        last = min(seen + COLUMNS, size)
        far = far + ((q[i, seen:last] - x[j, seen:last]) ** 2).sum(axis=1)
        near = far <= bound(last)[i]
        i, j, far, seen = i[near], j[near], far[near], last
    return i, j, far


def _nearest_pairs(i: np.ndarray, j: np.ndarray, far: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k + 1`` nearest rows of each query, which may be one of them, and all that rounding can't tell from the last."""
    order = np.lexsort((far, i))
    i, j, far = i[order], j[order], far[order]
    first, end = np.searchsorted(i, i), np.searchsorted(i, i, side="right")
    near = far <= far[np.minimum(first + k, end - 1)] + 2 * ROUNDING
    return i[near], j[near]


def _best(i: np.ndarray, j: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best pairs of each query, ties to the smaller id."""
    order = np.lexsort((ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    place = np.arange(len(i)) - np.searchsorted(i, i)
    return i[place < k], j[place < k], score[place < k]


def search_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """``(query, row, score)`` of the ``k`` nearest rows found for each query; a query never finds its own id."""
    rows, queries = rotated(x, q)
    centroids, of = centroid_lists(rows)
    order = np.argsort((centroids**2).sum(axis=1) / 2 - queries @ centroids.T, axis=1)
    limit = first_limits(rows, queries, of, order[:, 0], k)
    probed = np.zeros(order.shape, dtype=bool)
    np.put_along_axis(probed, order[:, :PROBES], True, axis=1)
    found = []
    for first in range(0, len(q), AT_A_TIME):
        part = slice(first, first + AT_A_TIME)
        i, j = _nearest_pairs(*_survivors(rows, queries[part], limit[part], probed[part][:, of]), k)
        i = i + first
        other = query_ids[i] != ids[j]
        i, j = i[other], j[other]
        found.append(_best(i, j, np.einsum("ij,ij->i", q[i], x[j]), ids, k))
    return tuple(map(np.concatenate, zip(*found)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product for each query row.

    Ranks start at 1 and ties go to the smaller id.  Vectors that are null, empty, zero or
    not finite, and rows without an id, take no part; vectors of different lengths are not
    compared.  Repeated rows are one vector; of different vectors with one id, the smallest counts.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")) \
        .where(F.col("id").isNotNull() & usable("vector"))
    rows = staged(rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), "search-vectors")
    total, asking = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1))).first()
    row_blocks, query_blocks = -(-total // ROW_BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1
    deal = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    size = F.size("vector").alias("size")
    sides = rows.select(size, deal(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"),
                        "id", "vector", F.lit(False).alias("asks")) \
        .unionByName(rows.where("asks").select(size, every(row_blocks).alias("row_block"), deal(query_blocks).alias("query_block"),
                                               "id", "vector", F.lit(True).alias("asks")))

    def search(block: pa.Table) -> pa.Table:
        block = block.sort_by("id").combine_chunks()
        asks = block["asks"].to_numpy()
        ids, x = block["id"].to_numpy(), matrix(block["vector"].combine_chunks())
        i, j, score = search_block(ids[~asks], x[~asks], ids[asks], x[asks], k) if 0 < asks.sum() < len(asks) else ([], [], [])
        return pa.table({"query_id": pa.array(ids[asks][i] if len(i) else [], pa.int64()),
                         "vec_id": pa.array(ids[~asks][j] if len(j) else [], pa.int64()),
                         "score": pa.array(score, pa.float64())})

    found = sides.groupBy("size", "row_block", "query_block").applyInArrow(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
