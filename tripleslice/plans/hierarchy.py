"""Class-hierarchy traversals: subclass closures, instances and class subsets.

Edges are the rows of one predicate (subclass-of), read once from the dump,
deduplicated and written as a table; each traversal then runs the frontier loop
of :mod:`tripleslice.plans.frontier`.  The dump itself is scanned twice at most:
once for the hierarchy edges and once for the instance edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import ENTITY, O, P, S, broadcast_limit, entity_frame, semi_join, small_enough_to_broadcast
from ..operators.skew import split_hot_join
from . import frontier as fr


def predicate_edges(df: DataFrame, predicate: str) -> DataFrame:
    """Prepared ``(src, dst)`` edges, subject to object, of the rows with ``predicate``."""
    return fr.prepare_edges(df.where(F.col(P) == predicate), S, O)


def _seeds(df: DataFrame, seeds) -> DataFrame:
    return entity_frame(df.sparkSession, seeds).select(F.col(ENTITY).alias("node"))


def transitive_subjects(df: DataFrame, predicate: str, seeds, include_seeds: bool = False) -> DataFrame:
    """Nodes that reach a seed through one or more ``predicate`` edges, subject to object.

    The seeds themselves are left out unless ``include_seeds`` (even when one lies
    on a cycle or below another seed).  Cycles and self-loops end.
    """
    up = predicate_edges(df, predicate)
    down = fr.reverse(up)
    seed_nodes = _seeds(df, seeds)
    reached = fr.bfs(down, seed_nodes).select(F.col("node").alias(ENTITY))
    if include_seeds:
        return reached.distinct()
    return reached.join(seed_nodes.select(F.col("node").alias(ENTITY)), ENTITY, "left_anti").distinct()


def instances_of(df: DataFrame, instance_predicate: str, classes: DataFrame) -> DataFrame:
    """Distinct non-null subjects with an ``instance_predicate`` edge to one of ``classes``.

    ``classes`` is an entity DataFrame.  The instance edges are skewed (a few
    classes hold most instances); the class set is broadcast when it measures
    small; otherwise the rows of heavy classes are joined against a broadcast slice
    of the class set and only the remaining rows are shuffled.
    """
    spark = df.sparkSession
    edges = df.where((F.col(P) == instance_predicate) & F.col(S).isNotNull() & F.col(O).isNotNull())
    measured = fr.known_size(classes)
    if measured is not None:
        tiny = measured <= broadcast_limit(spark)
    else:
        tiny = small_enough_to_broadcast(spark, classes)
    if tiny:
        hits = semi_join(edges, classes, O, ENTITY, broadcast_keys=True)
    else:
        hits = split_hot_join(edges, classes.select(ENTITY), O, ENTITY, "left_semi")
    return hits.select(F.col(S).alias(ENTITY)).distinct()


def instances_of_subclasses(df: DataFrame, subclass_predicate: str, instance_predicate: str, seeds,
                            include_seeds: bool = False) -> DataFrame:
    """Distinct instances of every (strict, unless ``include_seeds``) subclass of the seeds."""
    classes, _, _ = fr.materialize(transitive_subjects(df, subclass_predicate, seeds, include_seeds=include_seeds),
                                   "classes")
    return instances_of(df, instance_predicate, classes)


def ancestors(df: DataFrame, predicate: str, seeds) -> DataFrame:
    """``(seed, ancestor)`` for every node reached from a seed by one or more edges."""
    up = predicate_edges(df, predicate)
    seed_nodes = _seeds(df, seeds).withColumn("seed", F.col("node"))
    reached = fr.strict_reach(up, seed_nodes, keys=["seed"])
    return reached.select("seed", F.col("node").alias("ancestor")).distinct()


def ancestor_pairs(df: DataFrame, predicate: str) -> DataFrame:
    """The transitive closure: ``(entity, ancestor)`` for every path of one or more edges.

    All sources run in one keyed frontier loop, so the number of rounds is the
    longest shortest path in the hierarchy, not the number of classes.
    """
    up = predicate_edges(df, predicate)
    sources = up.select(F.col("src").alias("node")).distinct().withColumn("entity", F.col("node"))
    reached = fr.strict_reach(up, sources, keys=["entity"])
    return reached.select("entity", F.col("node").alias("ancestor")).distinct()


def cycle_members(df: DataFrame, predicate: str) -> DataFrame:
    """Nodes that reach themselves through one or more edges; self-loops count.

    Only nodes with both an incoming and an outgoing edge can lie on a cycle, so
    the closure is computed over that core, trimmed repeatedly, instead of over
    the whole hierarchy.
    """
    up = predicate_edges(df, predicate)
    core = up
    while True:
        has_in = core.select(F.col("dst").alias("n")).distinct()
        has_out = core.select(F.col("src").alias("n")).distinct()
        trimmed = core.join(has_in, core["src"] == has_in["n"], "left_semi")
        trimmed = trimmed.join(has_out, trimmed["dst"] == has_out["n"], "left_semi")
        trimmed, after, _ = fr.materialize(trimmed, "cycle-core")
        before = core.count()
        core = trimmed
        if before == after:
            break
    sources = core.select(F.col("src").alias("node")).distinct().withColumn("entity", F.col("node"))
    reached = fr.strict_reach(core, sources, keys=["entity"])
    return reached.where(F.col("node") == F.col("entity")).select("entity").distinct()


def depth_levels(df: DataFrame, predicate: str, root: str) -> DataFrame:
    """Fewest ``predicate`` steps from each node up to ``root``; the root has depth 0."""
    down = fr.reverse(predicate_edges(df, predicate))
    reached = fr.bfs(down, _seeds(df, [root]))
    return reached.select(F.col("node").alias(ENTITY), F.col("depth").cast("int").alias("depth"))


def transitive_instance_counts(df: DataFrame, subclass_predicate: str, instance_predicate: str) -> DataFrame:
    """For every class, the number of distinct entities that are instances of it or of a subclass.

    Each instance edge ``(x, d)`` is paired with ``d`` itself and every ancestor
    of ``d``; the pairs are then counted per class with a two-level distinct
    aggregation, which pre-aggregates ``(class, x)`` before shuffling by class, so
    a class with most of the instances is not counted in a single task.  The
    closure pairs are broadcast when they measure small; otherwise heavy classes
    are joined against a broadcast slice of the pairs and the rest is shuffled.
    """
    pairs = ancestor_pairs(df, subclass_predicate).select(F.col("entity").alias("cls"), F.col("ancestor").alias("up"))
    pairs, _, pair_bytes = fr.materialize(pairs, "ancestor-pairs")
    inst = (
        df.where((F.col(P) == instance_predicate) & F.col(S).isNotNull() & F.col(O).isNotNull())
        .select(F.col(S).alias("x"), F.col(O).alias("cls"))
        .distinct()
    )
    direct = inst.select("x", F.col("cls").alias("class"))
    if pair_bytes <= broadcast_limit(df.sparkSession):
        inherited = inst.join(F.broadcast(pairs), "cls", "inner")
    else:
        inherited = split_hot_join(inst, pairs, "cls", "cls", "inner")
    inherited = inherited.select("x", F.col("up").alias("class"))
    both = direct.unionByName(inherited).distinct()
    return both.groupBy("class").agg(F.count(F.lit(1)).alias("instances"))


def class_instances(df: DataFrame, subclass_predicate: str, instance_predicate: str, seeds) -> DataFrame:
    """Entities that are instances of a seed class or of any of its subclasses (seeds included)."""
    return instances_of_subclasses(df, subclass_predicate, instance_predicate, seeds, include_seeds=True)
