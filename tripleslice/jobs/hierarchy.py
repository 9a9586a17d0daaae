"""Class-hierarchy jobs: closures, instances, depths, cycles and topical subsets.

The SQL beside a job uses ``WITH RECURSIVE ... UNION`` (set semantics, so it
ends on cycles) and states the same result for an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import RDFS_LABEL
from ..model import ENTITY, entity_set_from_table, fresh_path
from ..operators import joins
from ..plans import frontier as fr
from ..plans import hierarchy as H
from ..sources.readers import read_triples
from ..sources.writers import write_entities, write_triples
from ..state import file_versions, state_folder
from . import table, triples
from . import vocabulary as V


def instance_of_subclass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct instances of every strict subclass of the person class (direct instances left out)."""
    return H.instances_of_subclasses(triples(spark, tables_dir), V.SUBCLASS_OF, V.INSTANCE_OF, [V.PERSON_CLASS])


def _below_sql(seed_sql: str) -> str:
    return f"""
WITH RECURSIVE below(node) AS (
  SELECT subject FROM kg_triples WHERE predicate = '{V.SUBCLASS_OF}' AND subject IS NOT NULL
    AND object IN ({seed_sql})
  UNION
  SELECT k.subject FROM kg_triples k JOIN below b ON k.object = b.node
  WHERE k.predicate = '{V.SUBCLASS_OF}' AND k.subject IS NOT NULL)
"""


INSTANCE_OF_SUBCLASS_SQL = _below_sql(f"SELECT '{V.PERSON_CLASS}'") + f"""
SELECT DISTINCT subject AS entity FROM kg_triples
WHERE predicate = '{V.INSTANCE_OF}' AND subject IS NOT NULL
  AND object IN (SELECT node FROM below WHERE node <> '{V.PERSON_CLASS}')
"""


def transitive_subclasses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every class below the place class through one or more subclass-of edges, seed excluded."""
    return H.transitive_subjects(triples(spark, tables_dir), V.SUBCLASS_OF, [V.PLACE_CLASS])


TRANSITIVE_SUBCLASSES_SQL = _below_sql(f"SELECT '{V.PLACE_CLASS}'") + f"""
SELECT DISTINCT node AS entity FROM below WHERE node <> '{V.PLACE_CLASS}'
"""


def write_entity_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the instances of :func:`instance_of_subclass` one term per line and read the lines back."""
    entities = instance_of_subclass(spark, tables_dir)
    out = fresh_path(spark, "entity-list")
    write_entities(entities, out)
    return spark.read.text(out).select(F.col("value").alias("line"))


WRITE_ENTITY_LIST_SQL = INSTANCE_OF_SUBCLASS_SQL.replace("subject AS entity", "subject AS line")


def instances_of_seed_classes_inclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instances of the 'seed_classes' set or any of their subclasses, seeds included."""
    seeds = entity_set_from_table(table(spark, tables_dir, "entity_sets"), "seed_classes")
    return H.class_instances(triples(spark, tables_dir), V.SUBCLASS_OF, V.INSTANCE_OF, seeds)


_SEED_CLASSES = "SELECT entity FROM entity_sets WHERE set_name = 'seed_classes' AND entity IS NOT NULL"

INSTANCES_OF_SEED_CLASSES_INCLUSIVE_SQL = _below_sql(_SEED_CLASSES) + f"""
SELECT DISTINCT subject AS entity FROM kg_triples
WHERE predicate = '{V.INSTANCE_OF}' AND subject IS NOT NULL
  AND (object IN (SELECT node FROM below) OR object IN ({_SEED_CLASSES}))
"""


def class_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All superclasses of each of the 'seed_classes'."""
    seeds = entity_set_from_table(table(spark, tables_dir, "entity_sets"), "seed_classes")
    return H.ancestors(triples(spark, tables_dir), V.SUBCLASS_OF, seeds)


_UP_EDGES = f"SELECT DISTINCT subject AS s, object AS o FROM kg_triples WHERE predicate = '{V.SUBCLASS_OF}' AND subject IS NOT NULL AND object IS NOT NULL"

CLASS_ANCESTORS_SQL = f"""
WITH RECURSIVE e AS ({_UP_EDGES}),
up(seed, ancestor) AS (
  SELECT e.s, e.o FROM e WHERE e.s IN ({_SEED_CLASSES})
  UNION
  SELECT u.seed, e.o FROM up u JOIN e ON e.s = u.ancestor)
SELECT seed, ancestor FROM up
"""


def class_ancestor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transitive closure of subclass-of: every class with every ancestor."""
    return H.ancestor_pairs(triples(spark, tables_dir), V.SUBCLASS_OF)


CLASS_ANCESTOR_PAIRS_SQL = f"""
WITH RECURSIVE e AS ({_UP_EDGES}),
up(entity, ancestor) AS (
  SELECT s, o FROM e
  UNION
  SELECT u.entity, e.o FROM up u JOIN e ON e.s = u.ancestor)
SELECT entity, ancestor FROM up
"""


def subclass_cycle_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes that reach themselves through subclass-of edges."""
    return H.cycle_members(triples(spark, tables_dir), V.SUBCLASS_OF)


SUBCLASS_CYCLE_MEMBERS_SQL = CLASS_ANCESTOR_PAIRS_SQL.replace(
    "SELECT entity, ancestor FROM up", "SELECT DISTINCT entity FROM up WHERE entity = ancestor"
)


def subclass_depth_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest subclass-of steps from each class up to the root class."""
    return H.depth_levels(triples(spark, tables_dir), V.SUBCLASS_OF, V.ROOT_CLASS)


SUBCLASS_DEPTH_LEVELS_SQL = f"""
WITH RECURSIVE e AS ({_UP_EDGES}),
d(entity, depth) AS (
  SELECT '{V.ROOT_CLASS}', 0
  UNION
  SELECT e.s, d.depth + 1 FROM d JOIN e ON e.o = d.entity WHERE d.depth < (SELECT count(*) FROM e))
SELECT entity, CAST(min(depth) AS INTEGER) AS depth FROM d GROUP BY entity
"""


def transitive_instance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every class, the distinct entities that are instances of it or of a subclass."""
    return H.transitive_instance_counts(triples(spark, tables_dir), V.SUBCLASS_OF, V.INSTANCE_OF)


TRANSITIVE_INSTANCE_COUNTS_SQL = f"""
WITH RECURSIVE e AS ({_UP_EDGES}),
up(entity, ancestor) AS (
  SELECT s, o FROM e
  UNION
  SELECT u.entity, e.o FROM up u JOIN e ON e.s = u.ancestor),
inst AS (SELECT DISTINCT subject AS x, object AS c FROM kg_triples
         WHERE predicate = '{V.INSTANCE_OF}' AND subject IS NOT NULL AND object IS NOT NULL),
pairs AS (SELECT x, c AS class FROM inst
          UNION SELECT i.x, u.ancestor FROM inst i JOIN up u ON u.entity = i.c)
SELECT class, count(DISTINCT x) AS instances FROM pairs GROUP BY class
"""


def _place_instances(df: DataFrame) -> DataFrame:
    return H.class_instances(df, V.SUBCLASS_OF, V.INSTANCE_OF, [V.PLACE_CLASS])


def class_subset_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row about an instance of the place class or of its subclasses, written as a CSV folder and read back."""
    df = triples(spark, tables_dir)
    items = fr.checkpoint(_place_instances(df))
    out = f"{fresh_path(spark, 'class-subset')}/subset.csv"
    write_triples(joins.triples_about(df, items), out)
    return read_triples(spark, out)


_PLACE_INSTANCES_SQL = _below_sql(f"SELECT '{V.PLACE_CLASS}'") + f""",
inst AS (SELECT DISTINCT subject AS entity FROM kg_triples
         WHERE predicate = '{V.INSTANCE_OF}' AND subject IS NOT NULL
           AND (object IN (SELECT node FROM below) OR object = '{V.PLACE_CLASS}'))
"""

CLASS_SUBSET_TRIPLES_SQL = _PLACE_INSTANCES_SQL + """
SELECT subject, predicate, object FROM kg_triples WHERE subject IN (SELECT entity FROM inst)
"""


def class_subset_with_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class subset plus the rows of its statement nodes and their reference and value nodes."""
    df = triples(spark, tables_dir)
    items = fr.checkpoint(_place_instances(df))
    return joins.context_subset(df, items, [V.STATEMENT], [V.REFERENCE, V.VALUE])


CLASS_SUBSET_WITH_CONTEXT_SQL = _PLACE_INSTANCES_SQL + f""",
a AS (SELECT * FROM kg_triples WHERE subject IN (SELECT entity FROM inst)),
b AS (SELECT * FROM kg_triples WHERE starts_with(subject, '<{V.STATEMENT}') AND subject IN (SELECT object FROM a)),
c AS (SELECT * FROM kg_triples WHERE (starts_with(subject, '<{V.REFERENCE}') OR starts_with(subject, '<{V.VALUE}'))
       AND subject IN (SELECT object FROM b))
SELECT subject, predicate, object FROM kg_triples
WHERE subject IN (SELECT entity FROM inst)
   OR subject IN (SELECT subject FROM b) OR subject IN (SELECT subject FROM c)
"""


def labels_of_class_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English labels of the instances of the person class or its subclasses."""
    df = triples(spark, tables_dir)
    items = fr.checkpoint(H.class_instances(df, V.SUBCLASS_OF, V.INSTANCE_OF, [V.PERSON_CLASS]))
    labels = df.where((F.col("predicate") == RDFS_LABEL) & F.col("object").endswith('"@en'))
    rows = joins.triples_about(labels, items)
    return rows.select(F.col("subject").alias(ENTITY), F.col("object").alias("label")).distinct()


LABELS_OF_CLASS_INSTANCES_SQL = _below_sql(f"SELECT '{V.PERSON_CLASS}'") + f""",
inst AS (SELECT DISTINCT subject AS entity FROM kg_triples
         WHERE predicate = '{V.INSTANCE_OF}' AND subject IS NOT NULL
           AND (object IN (SELECT node FROM below) OR object = '{V.PERSON_CLASS}'))
SELECT DISTINCT subject AS entity, object AS label FROM kg_triples
WHERE predicate = '{RDFS_LABEL}' AND ends_with(object, '"@en') AND subject IN (SELECT entity FROM inst)
"""


def resume_subclass_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`transitive_subclasses` as a job that a later session can resume; a changed dump starts it anew."""
    from ..plans.resumable import resumable_subclasses

    dump = file_versions(spark, f"{tables_dir.rstrip('/')}/kg_triples.parquet")
    state = state_folder(spark, "subclass-closure", dump, V.SUBCLASS_OF, V.PLACE_CLASS)
    return resumable_subclasses(triples(spark, tables_dir), V.SUBCLASS_OF, V.PLACE_CLASS, state)


RESUME_SUBCLASS_CLOSURE_SQL = TRANSITIVE_SUBCLASSES_SQL


def class_subset_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place-class subset with its statement context, keeping only English and German labels and texts."""
    from ..operators.filters import keep_languages

    return keep_languages(class_subset_with_context(spark, tables_dir), ["en", "de"])


CLASS_SUBSET_LANGUAGES_SQL = r"""
SELECT subject, predicate, object FROM (
  SELECT *, lower(regexp_extract(object, '^"(?:[^"\\]|\\.)*"@([A-Za-z0-9-]+)$', 1)) AS tag,
         regexp_full_match(object, '(?s)^"(?:[^"\\]|\\.)*"@[A-Za-z0-9-]+$') AS tagged
  FROM (""" + CLASS_SUBSET_WITH_CONTEXT_SQL + r""") subset)
WHERE object IS NULL OR NOT tagged
   OR tag IN ('en', 'de') OR starts_with(tag, 'en-') OR starts_with(tag, 'de-')
"""
