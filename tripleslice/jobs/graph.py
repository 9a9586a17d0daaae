"""Graph jobs over the whole dump: shortest paths, reachability, components, redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import entity_set_from_table
from ..operators import filters as flt
from ..plans import components as C
from ..plans import paths as Pa
from ..plans.ranking import page_rank
from . import table, triples
from . import vocabulary as V


def shortest_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shortest directed path of each request in ``path_requests``."""
    return Pa.shortest_paths(triples(spark, tables_dir), table(spark, tables_dir, "path_requests"))


def shortest_path_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of the shortest directed path of each request that has one."""
    return Pa.shortest_path_lengths(triples(spark, tables_dir), table(spark, tables_dir, "path_requests"))


def reachable_from_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node reachable from the 'countries' seeds, with the fewest hops."""
    seeds = entity_set_from_table(table(spark, tables_dir, "entity_sets"), "countries")
    return Pa.reachable(triples(spark, tables_dir), seeds)


def pairwise_seed_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest hops between ordered pairs of different 'countries' seeds."""
    seeds = entity_set_from_table(table(spark, tables_dir, "entity_sets"), "countries")
    return Pa.pairwise_distances(triples(spark, tables_dir), seeds)


def item_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components of the item-to-item direct-fact graph."""
    edges = flt.extract_item_edges(triples(spark, tables_dir), V.FACT, V.ITEM)
    return C.connected_components(edges.select("subject", "object").distinct(), "subject", "object")


def resolve_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final item of every sameAs redirect chain between items (null on forks and cycles)."""
    df = triples(spark, tables_dir)
    edges = df.where(
        (F.col("predicate") == V.SAME_AS) & F.col("subject").startswith("<" + V.ITEM) & F.col("object").startswith("<" + V.ITEM)
    )
    return C.resolve_chains(edges, "subject", "object")


def item_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every item over the item-to-item facts."""
    return page_rank(flt.extract_item_edges(triples(spark, tables_dir), V.FACT, V.ITEM), "subject", "object")
