"""Subsets as stored outputs: each job reads a dump from its path, cuts it and writes a folder.

The folder replaces the one that an earlier run of the job left for the same dump.  Jobs return the
written rows, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import LABEL_PREDICATES
from ..model import ENTITY
from ..operators import filters, joins, statements
from ..plans import hierarchy, paths
from ..sources.readers import read_csv_triples, read_triples
from ..sources.writers import write_subset
from ..state import state_folder
from . import table
from . import vocabulary as V


def _stored(spark: SparkSession, tables_dir: str, job: str, cut: Callable[[DataFrame], DataFrame], dump: str = "kg_triples") -> str:
    """Write what ``cut`` makes of a dump and return the path of the output."""
    output = f"{state_folder(spark, job, tables_dir)}/{job}"
    write_subset(read_triples(spark, f"{tables_dir.rstrip('/')}/{dump}.parquet", format="parquet"), cut, output)
    return output


def _triples(spark: SparkSession, tables_dir: str, job: str, cut: Callable[[DataFrame], DataFrame], dump: str = "kg_triples") -> DataFrame:
    return read_csv_triples(spark, _stored(spark, tables_dir, job, cut, dump))


def simple_triple_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose predicate is neither instance-of nor subclass-of."""
    return _triples(spark, tables_dir, "simple-filter", lambda d: filters.match_triples(d, exclude_predicates=[V.INSTANCE_OF, V.SUBCLASS_OF]))


def remove_literals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose object is an IRI."""
    return _triples(spark, tables_dir, "without-literals", filters.remove_literals)


def remove_externals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose object is an IRI of the internal namespace."""
    return _triples(spark, tables_dir, "internal-objects", lambda d: filters.remove_externals(d, V.INTERNAL))


def extract_externals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose object is an IRI outside the internal namespace."""
    return _triples(spark, tables_dir, "external-objects", lambda d: filters.extract_externals(d, V.INTERNAL))


def extract_labelings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelling rows, whatever their object."""
    return _triples(spark, tables_dir, "labels", lambda d: filters.extract_labels(d, LABEL_PREDICATES))


def extract_literals_no_labelings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal- and blank-valued rows whose predicate is not a label predicate."""
    return _triples(spark, tables_dir, "other-literals", lambda d: filters.extract_non_label_literals(d, LABEL_PREDICATES))


def extract_fact_to_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct facts that point to an item."""
    return _triples(spark, tables_dir, "item-facts", lambda d: filters.extract_item_facts(d, V.FACT, V.ITEM))


def extract_contextual_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item -> statement/reference edges and the IRI edges leaving those nodes."""
    return _triples(spark, tables_dir, "contextual-facts",
                    lambda d: filters.extract_contextual_facts(d, V.ITEM, [V.STATEMENT, V.REFERENCE]))


def remove_non_item_contextuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item graph: IRI-object rows minus outgoing edges of context nodes that reach no item."""
    return _triples(spark, tables_dir, "item-graph", lambda d: joins.item_graph(d, V.STATEMENT, V.ITEM, V.REFERENCE))


def statement_rank_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements of preferred or normal rank with their references and values; deprecated claims go."""
    keep = lambda d: statements.keep_ranks(d, V.RANK, [V.PREFERRED, V.NORMAL], V.STATEMENT, [V.REFERENCE, V.VALUE])
    return _triples(spark, tables_dir, "ranked-statements", keep, dump="ranked_triples")


def instance_of_subclass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct instances of the strict subclasses of the seed class, written one term per line."""
    cut = lambda d: hierarchy.instances_of_subclasses(d, V.SUBCLASS_OF, V.INSTANCE_OF, [V.PERSON_CLASS])
    return spark.read.text(_stored(spark, tables_dir, "subclass-instances", cut)).select(F.col("value").alias(ENTITY))


def shortest_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shortest path of each request."""
    requests = table(spark, tables_dir, "path_requests")
    path = _stored(spark, tables_dir, "shortest-paths", lambda d: paths.shortest_paths(d, requests))
    return spark.read.schema("request_id bigint, source string, target string, hops int, path string") \
        .csv(path, quote='"', escape='"', multiLine=True, maxCharsPerColumn=-1)
