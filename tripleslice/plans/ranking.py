"""PageRank: how central every node of a graph is.

Rank is passed on along links in rounds, and each round handles only what arrived in the one
before, so the parts of a graph without cycles drop out early.  Nodes without links share theirs with
all nodes; that changes every rank by the same factor, which is applied once at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from .frontier import materialize

#: Rounds after which the parts of the ranks are summed up.
SUM_EVERY = 10


def page_rank(links: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """``(item, rank)`` for every node of the distinct links ``(src, dst)``; ranks are positive and sum to 1.

    ``tolerance`` bounds the error of all ranks together.  Links with a null end don't count.
    """
    links = links.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src is not null and dst is not null").distinct()
    links, _, _ = materialize(links, "links")
    leaving = links.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    links, _, _ = materialize(links.join(leaving, "src"), "weighted-links")
    items = links.select(F.explode(F.array("src", "dst")).alias("item")).distinct()
    arrived, n, _ = materialize(items.withColumn("rank", F.lit(1.0)), "rank")
    parts, left = [arrived], float(n)
    while left * damping / (1 - damping) > tolerance * n:
        seen = Observation()
        passed = links.join(arrived, F.col("src") == F.col("item")).groupBy(F.col("dst").alias("item")).agg(F.sum(F.col("rank") * F.col("share")).alias("rank"))
        arrived, _, _ = materialize(passed.observe(seen, F.sum("rank").alias("rank")), "rank")
        left = seen.get["rank"] or 0.0
        parts.append(arrived)
        if len(parts) > SUM_EVERY:
            parts = [materialize(_summed(parts), "rank")[0]]
    ranks, _, _ = materialize(_summed(parts), "rank")
    whole = ranks.agg(F.sum("rank")).first()[0] or 1.0
    return ranks.select("item", (F.col("rank") / whole).alias("rank"))


def _summed(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).groupBy("item").agg(F.sum("rank").alias("rank"))
