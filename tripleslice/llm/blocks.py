"""Compare the members of a group with each other when the group may be too large for one task.

A group is dealt into blocks of bounded weight, and each pair of blocks becomes one
row holding the members of both.  Comparisons inside a row build a spanning forest:
a member found to be linked is not compared again from the other side, so a group
of n alike members gives n - 1 edges, not n * n.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, group: str, weights: DataFrame, limit: int, member: Column, by: str) -> DataFrame:
    """One row per pair of blocks of a group: ``(group, left, right, members)``.

    ``weights`` has ``(group, weight)``; a group of at most ``limit`` is a single block.
    ``by`` is the column that deals members into blocks.
    """
    blocks = weights.select(group, F.ceil(F.col("weight") / limit).cast("int").alias("_blocks"))
    dealt = members.join(blocks, group).withColumn("_own", F.pmod(F.xxhash64(by), F.col("_blocks")))
    others = F.when(F.col("_blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), F.col("_blocks") - 1), F.array(F.col("_own").cast("int"))))
    dealt = dealt.withColumn("_other", F.explode(others))
    return dealt.groupBy(group, F.least("_own", "_other").alias("left"), F.greatest("_own", "_other").alias("right")) \
        .agg(F.collect_list(member).alias("members"))


def forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges of a spanning forest of a graph on ``range(n)``.

    ``linked(x, rest)`` says which of the nodes ``rest`` are linked with ``x``.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            found = linked(x, rest)
            for y in rest[found].tolist():
                yield x, y
                reached.append(y)
            rest = rest[~found]


def edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(edges, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["src", "dst"])
