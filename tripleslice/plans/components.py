"""Connected components and redirect chains, as iterative DataFrame jobs.

Components use the alternating large-star / small-star algorithm (Kiveris et
al., "Connected Components in MapReduce and Beyond", SoCC 2014): each round is
a grouped minimum plus a join, the number of rounds grows with the logarithm of
the component size, and no node's neighbour list is ever collected.  Redirects
use pointer jumping, so a chain of length n resolves in about log2(n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..model import ENTITY, fresh_path
from . import frontier as fr


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among its neighbours and itself."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; ``pairs`` has the larger node in ``u``."""
    low = pairs.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = pairs.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return neighbours.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def _write_pairs(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """Write a round's pairs as a table; return it with a fingerprint of its rows, observed during the write."""
    seen = Observation()
    row = F.xxhash64("u", "v")
    path = fresh_path(pairs.sparkSession, "components")
    pairs.observe(seen, F.count(F.lit(1)).alias("rows"), F.bit_xor(row).alias("xor"),
                  F.sum(F.shiftright(row, 32)).alias("sum")).write.parquet(path)
    found = seen.get
    return pairs.sparkSession.read.schema(pairs.schema).parquet(path), (found["rows"], found["xor"], found["sum"])


def component_roots(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(entity, component)`` for every node that is not the smallest of its component.

    Rounds go on until one changes nothing.  A round is one job: its pairs are
    written to the shared work folder, so a lost executor costs that round.
    """
    a, b = F.col(src), F.col(dst)
    pairs = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    pairs, before = _write_pairs(pairs)
    while before[0]:
        pairs, after = _write_pairs(_small_star(_large_star(pairs)))
        if after == before:
            break
        before = after
    return pairs.select(F.col("u").alias(ENTITY), F.col("v").alias("component"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(entity, component)`` for every node of an undirected edge list; the component is its smallest node."""
    nodes = edges.select(F.col(src).alias(ENTITY)).unionByName(edges.select(F.col(dst).alias(ENTITY)))
    nodes = nodes.where(F.col(ENTITY).isNotNull()).distinct()
    root = component_roots(edges, src, dst)
    return nodes.join(root, ENTITY, "left").select(ENTITY, F.coalesce(F.col("component"), F.col(ENTITY)).alias("component"))


def resolve_chains(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Follow unique successor links from every edge subject to the first node without one.

    Returns ``(entity, target, hops)``.  A walk that meets a node with two or more
    distinct successors, or that revisits a node, gives null target and hops.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u").isNotNull() & F.col("v").isNotNull())
    e = e.distinct()
    out = e.groupBy("u").agg(F.count(F.lit(1)).alias("deg"), F.min("v").alias("v"))
    # state: u, ptr (node reached), hops, status: 0 walking, 1 resolved, 2 broken.
    state = out.select(
        "u",
        F.when(F.col("deg") == 1, F.col("v")).alias("ptr"),
        F.lit(1).alias("hops"),
        F.when(F.col("deg") == 1, F.lit(0)).otherwise(F.lit(2)).alias("status"),
    )
    state = fr.checkpoint(state)
    n = state.count()
    rounds = max(1, n).bit_length() + 2
    for _ in range(rounds):
        nxt = state.alias("a").join(state.alias("b"), F.col("a.ptr") == F.col("b.u"), "left")
        walking = F.col("a.status") == 0
        state = fr.checkpoint(
            nxt.select(
                F.col("a.u").alias("u"),
                F.when(walking & F.col("b.u").isNotNull(), F.col("b.ptr")).otherwise(F.col("a.ptr")).alias("ptr"),
                F.when(walking & F.col("b.u").isNotNull(), F.col("a.hops") + F.col("b.hops")).otherwise(F.col("a.hops")).alias("hops"),
                F.when(~walking, F.col("a.status"))
                .when(F.col("b.u").isNull(), F.lit(1))
                .when(F.col("b.status") == 2, F.lit(2))
                .when(F.col("b.status") == 1, F.lit(1))
                .otherwise(F.lit(0))
                .alias("status"),
            )
        )
        if state.where(F.col("status") == 0).limit(1).count() == 0:
            break
    # Anything still walking after more steps than there are nodes is on or leads into a cycle.
    return state.select(
        F.col("u").alias(ENTITY),
        F.when(F.col("status") == 1, F.col("ptr")).alias("target"),
        F.when(F.col("status") == 1, F.col("hops")).cast("int").alias("hops"),
    )
