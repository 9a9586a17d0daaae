"""A stored item graph that change feeds keep current.

The graph is a folder of layers.  The first layer holds the whole graph.  An update adds a
layer with the subjects it had to redo, marked by a row without predicate and object, and
the rows these subjects have now.  A subject's rows come from the newest layer that
has the subject, so what no change affects is never written again, and a layer that was not
finished is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import ENTITY, O, P, S, TRIPLES, broadcast_limit, iri_prefix, semi_join
from ..plans.frontier import materialize
from ..tables import complete_versions, write_version
from .changes import KEY, complete_triples, snapshot_diff
from .joins import item_graph, node_table


def stored_item_graph(spark: SparkSession, root: str) -> DataFrame:
    """The graph stored under ``root``, each triple once."""
    graph, redone = None, None
    for number in reversed(complete_versions(spark, root)):
        layer = spark.read.schema(TRIPLES).parquet(f"{root.rstrip('/')}/v={number}")
        rows, marks = layer.where(F.col(P).isNotNull()), layer.where(F.col(P).isNull()).select(S)
        rows = rows if redone is None else semi_join(rows, redone, S, how="left_anti")
        graph = rows if graph is None else graph.unionByName(rows)
        redone = marks if redone is None else redone.unionByName(marks)
    if graph is None:
        raise FileNotFoundError(f"no item graph under {root}")
    return graph


def store_item_graph(dump: DataFrame, root: str, statement_prefix: str, item_prefix: str, reference_prefix: str) -> DataFrame:
    """Store the item graph of a whole dump as the first layer under the new folder ``root``."""
    if complete_versions(dump.sparkSession, root):
        raise FileExistsError(f"{root} holds an item graph already")
    return write_version(item_graph(complete_triples(dump), statement_prefix, item_prefix, reference_prefix), root)


def fold_layers(spark: SparkSession, root: str, new_root: str) -> DataFrame:
    """Store the graph as a single layer under the new folder ``new_root``, for when many updates slow reading down."""
    return write_version(stored_item_graph(spark, root), new_root)


def update_item_graph(dump: DataFrame, changes: DataFrame, root: str, statement_prefix: str, item_prefix: str,
                      reference_prefix: str) -> DataFrame:
    """Bring the graph stored under ``root`` up to date with a change feed and return it.

    ``dump`` is the dump before the changes.  Redone are the subjects of triples that the feed adds
    or removes, and the statements that cite a reference which gained its first item or lost its
    last one.  Running an update again gives the same graph.

    The dump is scanned for the rows of affected subjects only; it is never shuffled as a whole.
    """
    spark = dump.sparkSession
    limit = broadcast_limit(spark)
    statement, item, reference = map(iri_prefix, (statement_prefix, item_prefix, reference_prefix))
    stored = stored_item_graph(spark, root)
    whole = dump.where(F.col(S).isNotNull() & F.col(P).isNotNull() & F.col(O).isNotNull()).select(*KEY)
    diff, n_changed, _ = materialize(snapshot_diff(dump, changes), "changed-triples")
    if not n_changed:
        return stored

    touched, few = node_table(diff.select(F.col(S).alias(ENTITY)))
    before = semi_join(whole, touched, S, ENTITY, broadcast_keys=few).distinct()
    now, _, _ = materialize(
        before.join(diff.where("change = 'removed'"), KEY, "left_anti").unionByName(diff.where("change = 'added'").select(*KEY)),
        "touched-rows")

    cites_item = F.col(S).startswith(reference) & F.col(O).startswith(item)
    kept_before = semi_join(stored.where(cites_item), touched, S, ENTITY, broadcast_keys=few).select(S).distinct()
    turned = now.where(cites_item).select(S).distinct().unionByName(kept_before).groupBy(S).count().where("count = 1")
    turned, some = node_table(turned.select(F.col(S).alias(ENTITY)))
    citing = semi_join(whole.where(F.col(S).startswith(statement)), turned, O, ENTITY, broadcast_keys=some)
    citing = semi_join(citing, touched, S, ENTITY, how="left_anti", broadcast_keys=few).select(F.col(S).alias(ENTITY))
    citing, some = node_table(citing)
    rows = now.unionByName(semi_join(whole, citing, S, ENTITY, broadcast_keys=some).distinct())
    rows, _, size = materialize(rows, "affected-rows")

    # References that no change touches count as before: the stored graph has their edges to items.
    cited = rows.where(F.col(S).startswith(statement) & F.col(O).startswith(reference)).select(F.col(O).alias(ENTITY)).distinct()
    known = semi_join(stored.where(cites_item), cited, S, ENTITY, broadcast_keys=size <= limit or None)
    known = semi_join(known, touched, S, ENTITY, how="left_anti", broadcast_keys=few)
    redone = touched.unionByName(citing)
    graph = item_graph(rows.unionByName(known), statement_prefix, item_prefix, reference_prefix)
    graph = semi_join(graph, redone, S, ENTITY)
    nothing = F.lit(None).cast("string")
    write_version(graph.unionByName(redone.select(F.col(ENTITY).alias(S), nothing.alias(P), nothing.alias(O))), root)
    return stored_item_graph(spark, root)
