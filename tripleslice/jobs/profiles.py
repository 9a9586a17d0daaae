"""Profiling and quality jobs: counts, heavy nodes, term kinds, invalid and dangling terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..functions.terms import LABEL_PREDICATES, RDFS_LABEL
from ..model import fresh_path
from ..operators import profile as pr
from ..operators import quality as q
from ..plans.constraints import Constraint
from ..plans.constraints import constraint_violations as violations
from . import triples
from . import vocabulary as V

_LABELS_SQL = ", ".join(f"'{x}'" for x in LABEL_PREDICATES)


def distinct_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct triple once."""
    return pr.distinct_triples(triples(spark, tables_dir))


DISTINCT_TRIPLES_SQL = "SELECT DISTINCT subject, predicate, object FROM kg_triples"


def duplicate_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples occurring more than once, with their copies."""
    return pr.duplicate_triples(triples(spark, tables_dir))


DUPLICATE_TRIPLES_SQL = """
SELECT subject, predicate, object, count(*) AS copies FROM kg_triples
GROUP BY subject, predicate, object HAVING count(*) >= 2
"""


def predicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct subjects and distinct objects per predicate."""
    return pr.predicate_counts(triples(spark, tables_dir))


PREDICATE_COUNTS_SQL = """
SELECT predicate, count(*) AS triples, count(DISTINCT subject) AS subjects, count(DISTINCT object) AS objects
FROM kg_triples GROUP BY predicate
"""


def approx_distinct_subjects_per_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct subjects per predicate (within a few percent)."""
    return pr.approx_subjects_per_predicate(triples(spark, tables_dir))


def approx_object_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99 and 1.0 of the rows per object."""
    return pr.object_degree_quantiles(triples(spark, tables_dir))


def term_kind_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of each kind in each position."""
    return pr.term_kind_profile(triples(spark, tables_dir), V.INTERNAL)


def _kind_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN starts_with({c}, '<{V.INTERNAL}') THEN 'internal_iri' "
            f"WHEN starts_with({c}, '<') THEN 'external_iri' WHEN starts_with({c}, '_:') THEN 'blank' "
            f"WHEN starts_with({c}, '\"') THEN 'literal' ELSE 'other' END")


TERM_KIND_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{pos}' AS position, {_kind_sql(c)} AS kind, count(*) AS terms FROM kg_triples GROUP BY 2"
    for pos, c in (("subject", "subject"), ("predicate", "predicate"), ("object", "object"))
)


def label_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelling rows per label predicate and language tag."""
    return pr.label_language_counts(triples(spark, tables_dir))


LABEL_LANGUAGE_COUNTS_SQL = f"""
SELECT predicate, regexp_extract(object, '(?s)^"(?:[^"\\\\]|\\\\.)*"@([A-Za-z0-9-]+)$', 1) AS lang, count(*) AS triples
FROM kg_triples
WHERE predicate IN ({_LABELS_SQL}) AND regexp_full_match(object, '(?s)"(?:[^"\\\\]|\\\\.)*"@[A-Za-z0-9-]+')
GROUP BY 1, 2
"""


def literal_datatype_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed literal objects per datatype."""
    return pr.literal_datatype_counts(triples(spark, tables_dir))


LITERAL_DATATYPE_COUNTS_SQL = """
SELECT regexp_extract(object, '(?s)^"(?:[^"\\\\]|\\\\.)*"\\^\\^(<[^<>\\s]*>)$', 1) AS datatype,
       count(*) AS triples, count(DISTINCT predicate) AS predicates
FROM kg_triples WHERE regexp_full_match(object, '(?s)"(?:[^"\\\\]|\\\\.)*"\\^\\^<[^<>\\s]*>')
GROUP BY 1
"""


def top_subjects_by_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 subjects with the most rows."""
    return pr.top_subjects_by_degree(triples(spark, tables_dir), 20)


TOP_SUBJECTS_BY_DEGREE_SQL = """
SELECT subject, triples, CAST(row_number() OVER (ORDER BY triples DESC, subject ASC) AS INTEGER) AS rank
FROM (SELECT subject, count(*) AS triples FROM kg_triples WHERE subject IS NOT NULL GROUP BY subject)
ORDER BY triples DESC, subject ASC LIMIT 20
"""


def top_item_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 items pointed at by the most distinct subjects."""
    return pr.top_item_objects(triples(spark, tables_dir), V.ITEM, 20)


TOP_ITEM_OBJECTS_SQL = f"""
SELECT object, subjects, CAST(row_number() OVER (ORDER BY subjects DESC, object ASC) AS INTEGER) AS rank
FROM (SELECT object, count(DISTINCT subject) AS subjects FROM kg_triples
      WHERE starts_with(object, '<{V.ITEM}') AND subject IS NOT NULL GROUP BY object)
ORDER BY subjects DESC, object ASC LIMIT 20
"""


def external_link_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External-link rows and linking subjects per host."""
    return pr.external_link_hosts(triples(spark, tables_dir), V.INTERNAL)


EXTERNAL_LINK_HOSTS_SQL = f"""
SELECT CASE WHEN strpos(object, '://') > 0 THEN regexp_extract(object, '^.*?://([^/>]*)', 1) END AS host,
       count(*) AS triples, count(DISTINCT subject) AS subjects
FROM kg_triples WHERE starts_with(object, '<') AND NOT starts_with(object, '<{V.INTERNAL}')
GROUP BY 1
"""


def term_variant_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised terms shared by several distinct raw terms."""
    return pr.term_variant_collisions(triples(spark, tables_dir))


def validate_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row occurrence with a problem, once per problem, written to a quarantine table."""
    out = fresh_path(spark, "invalid-triples")
    q.validate_triples(triples(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def dangling_item_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item objects that never occur as a subject."""
    return q.dangling_item_objects(triples(spark, tables_dir), V.ITEM)


DANGLING_ITEM_OBJECTS_SQL = f"""
SELECT DISTINCT object AS entity FROM kg_triples
WHERE starts_with(object, '<{V.ITEM}')
  AND object NOT IN (SELECT subject FROM kg_triples WHERE subject IS NOT NULL)
"""


def items_without_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item subjects without any rdfs:label row."""
    return q.items_without_labels(triples(spark, tables_dir), V.ITEM, RDFS_LABEL)


ITEMS_WITHOUT_LABELS_SQL = f"""
SELECT DISTINCT subject AS entity FROM kg_triples
WHERE starts_with(subject, '<{V.ITEM}')
  AND subject NOT IN (SELECT subject FROM kg_triples
                      WHERE predicate = '{RDFS_LABEL}' AND object IS NOT NULL AND subject IS NOT NULL)
"""


def item_label_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item labels as (item, lang, decoded text)."""
    return q.label_table(triples(spark, tables_dir), V.ITEM, RDFS_LABEL)


def layer_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each layer filter would keep, from one scan of the dump."""
    return pr.layer_sizes(triples(spark, tables_dir), V.INTERNAL, V.ITEM, V.FACT, [V.STATEMENT, V.REFERENCE])


LAYER_SIZES_SQL = f"""
SELECT 'all' AS layer, count(*) AS triples FROM kg_triples
UNION ALL SELECT 'iri_objects', count(*) FROM kg_triples WHERE starts_with(object, '<')
UNION ALL SELECT 'internal_objects', count(*) FROM kg_triples WHERE starts_with(object, '<{V.INTERNAL}')
UNION ALL SELECT 'external_links', count(*) FROM kg_triples
  WHERE starts_with(object, '<') AND NOT starts_with(object, '<{V.INTERNAL}')
UNION ALL SELECT 'labels', count(*) FROM kg_triples WHERE predicate IN ({_LABELS_SQL})
UNION ALL SELECT 'non_label_literals', count(*) FROM kg_triples
  WHERE object IS NOT NULL AND NOT starts_with(object, '<') AND predicate IS NOT NULL AND predicate NOT IN ({_LABELS_SQL})
UNION ALL SELECT 'item_facts', count(*) FROM kg_triples
  WHERE starts_with(predicate, '<{V.FACT}') AND starts_with(object, '<{V.ITEM}')
UNION ALL SELECT 'contextual_facts', count(*) FROM kg_triples
  WHERE (starts_with(subject, '<{V.ITEM}') AND (starts_with(object, '<{V.STATEMENT}') OR starts_with(object, '<{V.REFERENCE}')))
     OR ((starts_with(subject, '<{V.STATEMENT}') OR starts_with(subject, '<{V.REFERENCE}')) AND starts_with(object, '<'))
"""


def class_property_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which properties the instances of each class have, and how many have several values."""
    return pr.class_property_profile(triples(spark, tables_dir), V.FACT, V.INSTANCE_OF)


CLASS_PROPERTY_PROFILE_SQL = f"""
WITH t AS (SELECT DISTINCT subject AS s, predicate AS p, object AS o FROM kg_triples
           WHERE subject IS NOT NULL AND object IS NOT NULL AND starts_with(predicate, '<{V.FACT}')),
n AS (SELECT s, p, count(*) AS n FROM t GROUP BY s, p),
c AS (SELECT s, o AS class, count(*) OVER (PARTITION BY o) AS instances FROM t WHERE p = '{V.INSTANCE_OF}')
SELECT class, p AS property, instances, count(*) AS with_property, count(*) FILTER (n > 1) AS multi_valued, count(*) / instances AS coverage
FROM c JOIN n USING (s) GROUP BY class, p, instances
"""


#: What the facts of the knowledge base have to keep to.
CONSTRAINTS = (
    Constraint("single", V.REGISTRY_ID),
    Constraint("unique", V.REGISTRY_ID),
    Constraint("value_type", V.BIRTHPLACE, V.PLACE_CLASS),
    Constraint("value_type", V.AUTHOR, V.PERSON_CLASS),
    Constraint("requires", V.BIRTH_DATE, V.SEX),
)


def constraint_violations(spark: SparkSession, tables_dir: str, constraints: Sequence[Constraint] = CONSTRAINTS) -> DataFrame:
    """Every triple that breaks a constraint of its property, with the kind of constraint."""
    return violations(triples(spark, tables_dir), constraints, V.SUBCLASS_OF, V.INSTANCE_OF)


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH RECURSIVE t AS (SELECT DISTINCT subject AS s, predicate AS p, object AS o FROM kg_triples
                     WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL),
classes(root, class) AS (
  SELECT * FROM (VALUES ('{V.PLACE_CLASS}', '{V.PLACE_CLASS}'), ('{V.PERSON_CLASS}', '{V.PERSON_CLASS}'))
  UNION SELECT root, s FROM classes JOIN t ON o = class AND p = '{V.SUBCLASS_OF}'),
instances AS (SELECT DISTINCT root, s AS entity FROM t JOIN classes ON o = class WHERE p = '{V.INSTANCE_OF}'),
ids AS (SELECT *, count(*) OVER (PARTITION BY s) AS ids_of, count(*) OVER (PARTITION BY o) AS holders FROM t WHERE p = '{V.REGISTRY_ID}')
SELECT 'single' AS "constraint", s AS subject, p AS predicate, o AS object FROM ids WHERE ids_of > 1
UNION ALL SELECT 'unique', s, p, o FROM ids WHERE holders > 1
UNION ALL SELECT 'value_type', s, p, o FROM t WHERE p = '{V.BIRTHPLACE}'
  AND o NOT IN (SELECT entity FROM instances WHERE root = '{V.PLACE_CLASS}')
UNION ALL SELECT 'value_type', s, p, o FROM t WHERE p = '{V.AUTHOR}'
  AND o NOT IN (SELECT entity FROM instances WHERE root = '{V.PERSON_CLASS}')
UNION ALL SELECT 'requires', s, p, o FROM t WHERE p = '{V.BIRTH_DATE}' AND s NOT IN (SELECT s FROM t WHERE p = '{V.SEX}')
"""
