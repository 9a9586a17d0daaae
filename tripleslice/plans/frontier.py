"""The breadth-first frontier loop shared by every traversal.

Spark has no recursive query that ends on cyclic graphs, so traversals run as a
short driver loop over DataFrames.  The driver only decides when to stop; every
node set stays distributed:

* the edge list is deduplicated once and written as a table under the
  session's checkpoint directory, its size measured during that write; a large
  edge table is written in hash buckets of the source node, so a round with a
  small frontier reads only the buckets it touches (dynamic partition pruning);
* each round joins the frontier to the edges, removes already-visited nodes with
  an anti-join and writes the new level as a table too, which cuts the lineage
  so plans do not grow with the depth and a lost executor only costs the
  current round; the level's size is observed during that same write;
* every join broadcasts a side only when its measured size is under the
  session's broadcast threshold: the edge set when the hierarchy is small, else
  the frontier when it is small, else neither (a shuffle join, where adaptive
  execution splits skewed keys such as popular classes);
* the visited set is the union of the written levels, compacted into one table
  every few rounds.

A *key* (for example a request id or a seed) makes the loop run many
independent traversals at once; nodes are visited once per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..model import broadcast_limit, fresh_path, measured_size, work_root
from ..operators.skew import hot_keys

COMPACT_EVERY = 8


_SIZE_ATTR = "_tripleslice_measured_bytes"


def remember_size(df: DataFrame, size: int) -> DataFrame:
    """Record the measured byte size on a materialised DataFrame for later join choices."""
    setattr(df, _SIZE_ATTR, size)
    return df


def known_size(df: DataFrame) -> int | None:
    """The byte size recorded by :func:`remember_size`, or ``None`` when never measured."""
    return getattr(df, _SIZE_ATTR, None)


def small(df: DataFrame, limit: int) -> bool:
    size = known_size(df)
    return size is not None and 0 <= size <= limit


_BUCKETS_ATTR = "_tripleslice_src_buckets"


def bucket_of(column: str, buckets: int):
    """Hash bucket of a node, shared by the edge table's folders and the frontier."""
    return F.pmod(F.hash(column), F.lit(buckets))


#: Measured bytes of one bucket, and of what one task holds while an edge table is written.
BUCKET_BYTES = 64 << 20


def prepare_edges(edges: DataFrame, src: str = "src", dst: str = "dst", extra: Sequence[str] = (),
                  bucketed: bool = False) -> DataFrame:
    """Distinct non-null edges ``(src, dst, *extra)``, written once and re-read by every round.

    With ``bucketed`` the table is written in one folder per hash bucket of
    ``src``, about 64 MB of measured terms per bucket.  A round whose frontier is
    broadcast then reads only the buckets its nodes fall in: Spark's dynamic
    partition pruning turns the frontier's bucket values into a partition filter
    on the edge scan.  Use it for edge tables too large to broadcast.  One task
    writes one bucket, except that nodes with more edges than half a bucket holds
    are spread over several tasks, an eighth of a bucket to each.
    """
    cols = [F.col(src).alias("src"), F.col(dst).alias("dst"), *[F.col(c) for c in extra]]
    out = edges.select(*cols).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    if not bucketed:
        table, _, _ = materialize(out.distinct(), "edges")
        return table
    rows, size = measured_size(out)
    buckets = size // BUCKET_BYTES + 1
    out = out.withColumn("b", bucket_of("src", buckets))
    task = F.col("b")
    # The sketch takes no share below 1 in 10,000.
    hubs = hot_keys(out, "src", max(0.5 / buckets, 1e-4)) if buckets > 1 else []
    if hubs:
        tasks = F.least(F.ceil(F.count(F.lit(1)) * (8 * buckets / rows)), F.lit(buckets)).cast("int")
        wide = out.where(F.col("src").isin(hubs)).groupBy("src").agg(tasks.alias("tasks"))
        out = out.join(F.broadcast(wide), "src", "left")
        task = F.pmod(task + F.pmod(F.hash("dst"), F.coalesce("tasks", F.lit(1))), F.lit(buckets))
    # Equal edges share a task, so removing repeated ones needs no further exchange.
    out = out.select("src", "dst", *extra, "b", task.alias("task")).repartitionById(buckets, "task").distinct().drop("task")
    table, _, _ = materialize(out, "edges", partition_by="b")
    setattr(table, _BUCKETS_ATTR, buckets)
    return table


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable (not local) eager checkpoint into the session's checkpoint directory."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str = "level", partition_by: str | None = None) -> tuple[DataFrame, int, int]:
    """Write ``df`` as a Parquet table under the work root and read it back, cutting its lineage.

    The row count and byte size are observed during the same write, so a round
    costs one job.  Returns the re-read DataFrame, its rows and its bytes.
    """
    spark = df.sparkSession
    path = fresh_path(spark, f"frontier-{name}")
    size = F.lit(0)
    for c in df.columns:
        size = size + F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)) + F.lit(8)
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(size), F.lit(0)).alias("b")) \
        .write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    metrics = obs.get
    size = int(metrics.get("b", 0) or 0)
    # Read back with the known schema: an empty partitioned write leaves no file to infer it from.
    return remember_size(spark.read.schema(df.schema).parquet(path), size), int(metrics.get("n", 0) or 0), size


def expand(frontier: DataFrame, edges: DataFrame, keys: Sequence[str], broadcast_frontier: bool,
           broadcast_edges: bool = False) -> DataFrame:
    """One step: nodes reached from the frontier ``(*keys, node)`` over ``edges (src, dst)``."""
    f = frontier.select(*keys, F.col("node").alias("__from"))
    buckets = getattr(edges, _BUCKETS_ATTR, None)
    if broadcast_edges:
        e = edges.select("src", "dst")
        step = f.join(F.broadcast(e), f["__from"] == e["src"], "inner")
    elif buckets:
        # Joining on the bucket too lets dynamic partition pruning skip untouched buckets.
        e = edges.select("src", "dst", "b")
        f = f.withColumn("__b", bucket_of("__from", buckets)).where(F.col("__b") >= 0)
        if broadcast_frontier:
            f = F.broadcast(f)
        step = e.join(f, (e["src"] == f["__from"]) & (e["b"] == f["__b"]), "inner")
    else:
        e = edges.select("src", "dst")
        if broadcast_frontier:
            f = F.broadcast(f)
        step = e.join(f, e["src"] == f["__from"], "inner")
    return step.select(*[f[k] for k in keys], e["dst"].alias("node")).distinct()


def bfs(edges: DataFrame, seeds: DataFrame, keys: Sequence[str] = (), max_depth: int | None = None,
        start_depth: int = 0, prune: Callable[[DataFrame, int], DataFrame] | None = None,
        on_level: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Breadth-first search from ``seeds (*keys, node)`` over prepared ``edges (src, dst)``.

    Returns ``(*keys, node, depth)``: every node reached per key, with the fewest
    steps from that key's seeds (seeds have ``start_depth``).  ``prune`` may drop
    frontier rows that must not be expanded (for example, keys whose target was
    found); ``on_level`` sees every written level, so a caller can persist
    its progress.
    """
    keys = list(keys)
    spark = seeds.sparkSession
    limit = broadcast_limit(spark)
    level, rows, size = materialize(seeds.select(*keys, "node").where(F.col("node").isNotNull()).distinct())
    levels = [level.withColumn("depth", F.lit(start_depth))]
    visited = level
    pending: list[DataFrame] = []
    depth = start_depth
    if on_level is not None:
        on_level(level, depth)
    edges_small = small(edges, limit)
    seen_bytes = size
    while rows > 0 and (max_depth is None or depth < max_depth):
        frontier = prune(level, depth) if prune is not None else level
        candidates = expand(frontier, edges, keys, broadcast_frontier=0 < size <= limit, broadcast_edges=edges_small)
        seen = visited
        for p in pending:
            seen = seen.unionByName(p)
        if seen_bytes <= limit:
            seen = F.broadcast(seen)
        nxt, rows, size = materialize(candidates.join(seen, [*keys, "node"], "left_anti"))
        seen_bytes += size
        if rows == 0:
            break
        depth += 1
        if on_level is not None:
            on_level(nxt, depth)
        levels.append(nxt.withColumn("depth", F.lit(depth)))
        pending.append(nxt)
        if len(pending) >= COMPACT_EVERY:
            merged = visited
            for p in pending:
                merged = merged.unionByName(p)
            visited, _, _ = materialize(merged, "visited")
            pending = []
        level = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def strict_reach(edges: DataFrame, seeds: DataFrame, keys: Sequence[str] = (), max_depth: int | None = None) -> DataFrame:
    """Nodes reached from the seeds by **one or more** edges, with their distance.

    A seed appears only when it lies on a cycle.  ``seeds`` is ``(*keys, node)``.
    """
    keys = list(keys)
    s = seeds.select(*keys, F.col("node").alias("__from")).where(F.col("__from").isNotNull()).distinct()
    first = edges.join(s, edges["src"] == s["__from"], "inner").select(*[s[k] for k in keys], edges["dst"].alias("node"))
    return bfs(edges, first, keys, max_depth=max_depth, start_depth=1)


def reverse(edges: DataFrame) -> DataFrame:
    """The prepared edge list with every edge turned around (same size as the input)."""
    out = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    size = known_size(edges)
    return remember_size(out, size) if size is not None else out
