"""Layer and pattern subsets of the dump: one filter or semi-join each.

Each job returns the kept rows unchanged, duplicates included.  The SQL beside
a job states the same result for an independent engine and is used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import LABEL_PREDICATES
from ..model import entity_set_from_table
from ..operators import filters as flt
from ..operators import joins
from ..operators.skew import split_hot_join
from ..plans.frontier import materialize
from . import table, triples
from . import vocabulary as V

_LABELS_SQL = ", ".join(f"'{x}'" for x in LABEL_PREDICATES)


def simple_triple_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose predicate is neither instance-of nor subclass-of."""
    return flt.match_triples(triples(spark, tables_dir), exclude_predicates=[V.INSTANCE_OF, V.SUBCLASS_OF])


SIMPLE_TRIPLE_FILTER_SQL = f"""
SELECT subject, predicate, object FROM kg_triples
WHERE predicate IS NOT NULL AND predicate NOT IN ('{V.INSTANCE_OF}', '{V.SUBCLASS_OF}')
"""


def remove_literals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose object is an IRI."""
    return flt.remove_literals(triples(spark, tables_dir))


REMOVE_LITERALS_SQL = "SELECT subject, predicate, object FROM kg_triples WHERE starts_with(object, '<')"


def remove_externals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose object is an IRI of the internal namespace."""
    return flt.remove_externals(triples(spark, tables_dir), V.INTERNAL)


REMOVE_EXTERNALS_SQL = f"SELECT subject, predicate, object FROM kg_triples WHERE starts_with(object, '<{V.INTERNAL}')"


def extract_externals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose object is an IRI outside the internal namespace."""
    return flt.extract_externals(triples(spark, tables_dir), V.INTERNAL)


EXTRACT_EXTERNALS_SQL = f"""
SELECT subject, predicate, object FROM kg_triples
WHERE starts_with(object, '<') AND NOT starts_with(object, '<{V.INTERNAL}')
"""


def extract_labelings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelling rows, whatever their object."""
    return flt.extract_labels(triples(spark, tables_dir), LABEL_PREDICATES)


EXTRACT_LABELINGS_SQL = f"SELECT subject, predicate, object FROM kg_triples WHERE predicate IN ({_LABELS_SQL})"


def extract_literals_no_labelings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal- and blank-valued rows whose predicate is not a label predicate."""
    return flt.extract_non_label_literals(triples(spark, tables_dir), LABEL_PREDICATES)


EXTRACT_LITERALS_NO_LABELINGS_SQL = f"""
SELECT subject, predicate, object FROM kg_triples
WHERE object IS NOT NULL AND NOT starts_with(object, '<')
  AND predicate IS NOT NULL AND predicate NOT IN ({_LABELS_SQL})
"""


def extract_fact_to_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct facts that point to an item."""
    return flt.extract_item_facts(triples(spark, tables_dir), V.FACT, V.ITEM)


EXTRACT_FACT_TO_ITEMS_SQL = f"""
SELECT subject, predicate, object FROM kg_triples
WHERE starts_with(predicate, '<{V.FACT}') AND starts_with(object, '<{V.ITEM}')
"""


def distinct_item_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct item-to-item direct-fact edges."""
    return flt.extract_item_edges(triples(spark, tables_dir), V.FACT, V.ITEM).distinct()


DISTINCT_ITEM_EDGES_SQL = f"""
SELECT DISTINCT subject, predicate, object FROM kg_triples
WHERE starts_with(subject, '<{V.ITEM}') AND starts_with(predicate, '<{V.FACT}') AND starts_with(object, '<{V.ITEM}')
"""


def extract_contextual_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item -> statement/reference edges and the IRI edges leaving those nodes."""
    return flt.extract_contextual_facts(triples(spark, tables_dir), V.ITEM, [V.STATEMENT, V.REFERENCE])


def _contextual_sql(prefixes) -> str:
    into = " OR ".join(f"starts_with(object, '<{p}')" for p in prefixes)
    outof = " OR ".join(f"starts_with(subject, '<{p}')" for p in prefixes)
    return f"""
SELECT subject, predicate, object FROM kg_triples
WHERE (starts_with(subject, '<{V.ITEM}') AND ({into}))
   OR (({outof}) AND starts_with(object, '<'))
"""


EXTRACT_CONTEXTUAL_FACTS_SQL = _contextual_sql([V.STATEMENT, V.REFERENCE])


def extract_contextual_facts_with_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contextual facts over statement, reference and value nodes."""
    return flt.extract_contextual_facts(triples(spark, tables_dir), V.ITEM, [V.STATEMENT, V.REFERENCE, V.VALUE])


EXTRACT_CONTEXTUAL_FACTS_WITH_VALUES_SQL = _contextual_sql([V.STATEMENT, V.REFERENCE, V.VALUE])


def remove_non_item_contextuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item graph: IRI-object rows minus outgoing edges of context nodes that reach no item."""
    return joins.item_graph(triples(spark, tables_dir), V.STATEMENT, V.ITEM, V.REFERENCE)


_ITEM_GRAPH_CTES = f"""
WITH b AS (SELECT * FROM kg_triples WHERE starts_with(object, '<') AND subject IS NOT NULL),
r AS (SELECT DISTINCT subject AS node FROM b
      WHERE starts_with(subject, '<{V.REFERENCE}') AND starts_with(object, '<{V.ITEM}')),
s AS (SELECT DISTINCT subject AS node FROM b
      WHERE starts_with(subject, '<{V.STATEMENT}')
        AND (starts_with(object, '<{V.ITEM}') OR object IN (SELECT node FROM r)))
"""

REMOVE_NON_ITEM_CONTEXTUALS_SQL = _ITEM_GRAPH_CTES + f"""
SELECT subject, predicate, object FROM b
WHERE NOT (starts_with(subject, '<{V.STATEMENT}') OR starts_with(subject, '<{V.REFERENCE}'))
   OR subject IN (SELECT node FROM s) OR subject IN (SELECT node FROM r)
"""


def statements_without_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement and reference nodes that the item graph prunes."""
    return joins.pruned_context_nodes(triples(spark, tables_dir), V.STATEMENT, V.ITEM, V.REFERENCE)


STATEMENTS_WITHOUT_ITEMS_SQL = _ITEM_GRAPH_CTES + f"""
SELECT DISTINCT subject AS node, 'statement' AS kind FROM b
WHERE starts_with(subject, '<{V.STATEMENT}') AND subject NOT IN (SELECT node FROM s)
UNION ALL
SELECT DISTINCT subject AS node, 'reference' AS kind FROM b
WHERE starts_with(subject, '<{V.REFERENCE}') AND subject NOT IN (SELECT node FROM r)
"""


def match_triples_negated_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject not Q100, predicate the image property; each position negated on its own."""
    return flt.match_triples(triples(spark, tables_dir), exclude_subjects=[V.ENTITY_Q100], predicates=[V.IMAGE])


MATCH_TRIPLES_NEGATED_SUBJECT_SQL = f"""
SELECT subject, predicate, object FROM kg_triples
WHERE subject IS NOT NULL AND subject <> '{V.ENTITY_Q100}' AND predicate = '{V.IMAGE}'
"""


def match_triples_subject_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject Q100 or Q101 and object not Q102."""
    return flt.match_triples(triples(spark, tables_dir), subjects=[V.ENTITY_Q100, V.ENTITY_Q101],
                             exclude_objects=[V.ENTITY_Q102])


MATCH_TRIPLES_SUBJECT_SET_SQL = f"""
SELECT subject, predicate, object FROM kg_triples
WHERE subject IN ('{V.ENTITY_Q100}', '{V.ENTITY_Q101}') AND object IS NOT NULL AND object <> '{V.ENTITY_Q102}'
"""


def match_triples_object_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose object is one of the 'sources' entity set, given as a table."""
    sources = entity_set_from_table(table(spark, tables_dir, "entity_sets"), "sources")
    return flt.match_triples(triples(spark, tables_dir), objects=sources)


MATCH_TRIPLES_OBJECT_SET_SQL = """
SELECT subject, predicate, object FROM kg_triples
WHERE object IN (SELECT entity FROM entity_sets WHERE set_name = 'sources' AND entity IS NOT NULL)
"""


def triples_of_entity_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row about one of the 'sources' entities."""
    sources = entity_set_from_table(table(spark, tables_dir, "entity_sets"), "sources")
    return joins.triples_about(triples(spark, tables_dir), sources)


TRIPLES_OF_ENTITY_SET_SQL = """
SELECT subject, predicate, object FROM kg_triples
WHERE subject IN (SELECT entity FROM entity_sets WHERE set_name = 'sources' AND entity IS NOT NULL)
"""


def subjects_of_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subjects with a country edge to one of the 'countries' entities."""
    countries = entity_set_from_table(table(spark, tables_dir, "entity_sets"), "countries")
    return joins.subjects_of(triples(spark, tables_dir), V.COUNTRY, countries)


SUBJECTS_OF_OBJECTS_SQL = f"""
SELECT DISTINCT subject AS entity FROM kg_triples
WHERE subject IS NOT NULL AND predicate = '{V.COUNTRY}'
  AND object IN (SELECT entity FROM entity_sets WHERE set_name = 'countries' AND entity IS NOT NULL)
"""


def k_hop_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the 'countries' seeds and of the nodes they point to."""
    countries = entity_set_from_table(table(spark, tables_dir, "entity_sets"), "countries")
    return joins.neighbourhood(triples(spark, tables_dir), countries)


K_HOP_NEIGHBOURHOOD_SQL = """
WITH seeds AS (SELECT entity FROM entity_sets WHERE set_name = 'countries' AND entity IS NOT NULL),
n1 AS (SELECT DISTINCT object AS entity FROM kg_triples
       WHERE subject IN (SELECT entity FROM seeds) AND (starts_with(object, '<') OR starts_with(object, '_:')))
SELECT subject, predicate, object FROM kg_triples
WHERE subject IN (SELECT entity FROM seeds) OR subject IN (SELECT entity FROM n1)
"""


def keep_languages_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop language-tagged literals other than English and German (and their regional tags)."""
    return flt.keep_languages(triples(spark, tables_dir), ["en", "de"])


KEEP_LANGUAGES_SUBSET_SQL = r"""
WITH t AS (
  SELECT *, lower(regexp_extract(object, '^"(?:[^"\\]|\\.)*"@([A-Za-z0-9-]+)$', 1)) AS tag,
         regexp_full_match(object, '(?s)^"(?:[^"\\]|\\.)*"@[A-Za-z0-9-]+$') AS tagged
  FROM kg_triples)
SELECT subject, predicate, object FROM t
WHERE object IS NULL OR NOT tagged
   OR tag IN ('en', 'de') OR starts_with(tag, 'en-') OR starts_with(tag, 'de-')
"""


def sample_triples_per_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of the row occurrences; which rows are kept is random."""
    from ..operators.profile import sample_per_predicate

    return sample_per_predicate(triples(spark, tables_dir), 0.01)


def facts_with_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement values of items together with the source items their references cite."""
    dump = triples(spark, tables_dir)
    # One scan keeps the four kinds of rows a sourced fact is made of; the joins read that table.
    wanted = (
        F.col("predicate").startswith(V.CLAIM_PREFIX) | F.col("predicate").startswith(V.STATEMENT_VALUE_PREFIX)
        | (F.col("predicate") == V.DERIVED_FROM) | (F.col("predicate") == V.STATED_IN)
    )
    df, _, _ = materialize(dump.where(wanted), "sourced-fact-rows")
    digits = r"(\d+)>$"
    claims = df.where(F.col("predicate").startswith(V.CLAIM_PREFIX) & F.col("subject").startswith("<" + V.ITEM)
                      & F.col("object").startswith("<" + V.STATEMENT))
    claims = claims.select(
        F.col("subject").alias("item"), F.col("object").alias("st"),
        F.regexp_extract("predicate", "^" + _re(V.CLAIM_PREFIX) + digits, 1).alias("n"),
    ).where(F.col("n") != "")
    values = df.where(F.col("predicate").startswith(V.STATEMENT_VALUE_PREFIX) & F.col("object").isNotNull()).select(
        F.col("subject").alias("st"), F.col("object").alias("value"),
        F.regexp_extract("predicate", "^" + _re(V.STATEMENT_VALUE_PREFIX) + digits, 1).alias("n"),
    ).where(F.col("n") != "")
    derived = df.where((F.col("predicate") == V.DERIVED_FROM) & F.col("object").startswith("<" + V.REFERENCE)).select(
        F.col("subject").alias("st"), F.col("object").alias("ref")
    ).distinct()
    cited = df.where((F.col("predicate") == V.STATED_IN) & F.col("object").isNotNull()).select(
        F.col("subject").alias("ref"), F.col("object").alias("source")
    ).distinct()
    # Shared reference nodes are heavy keys: their rows join a broadcast slice of the citations.
    sourced = split_hot_join(derived, cited, "ref", "ref", "inner").select("st", "source").distinct()
    facts = claims.distinct().join(values.distinct(), ["st", "n"])
    out = facts.join(sourced, "st").select(
        "item", F.concat(F.lit("P"), F.col("n")).alias("property"), "value", "source"
    )
    return out.distinct()


def _re(text: str) -> str:
    import re

    return re.escape(text)


FACTS_WITH_SOURCES_SQL = f"""
WITH claims AS (
  SELECT DISTINCT subject AS item, object AS st, regexp_extract(predicate, '^<http://kb\\.example\\.org/prop/P(\\d+)>$', 1) AS n
  FROM kg_triples
  WHERE starts_with(predicate, '{V.CLAIM_PREFIX}') AND starts_with(subject, '<{V.ITEM}')
    AND starts_with(object, '<{V.STATEMENT}')),
vals AS (
  SELECT DISTINCT subject AS st, object AS value,
         regexp_extract(predicate, '^<http://kb\\.example\\.org/prop/statement/P(\\d+)>$', 1) AS n
  FROM kg_triples WHERE starts_with(predicate, '{V.STATEMENT_VALUE_PREFIX}') AND object IS NOT NULL),
der AS (SELECT DISTINCT subject AS st, object AS ref FROM kg_triples
        WHERE predicate = '{V.DERIVED_FROM}' AND starts_with(object, '<{V.REFERENCE}')),
cit AS (SELECT DISTINCT subject AS ref, object AS source FROM kg_triples
        WHERE predicate = '{V.STATED_IN}' AND object IS NOT NULL)
SELECT DISTINCT c.item, 'P' || c.n AS property, v.value, t.source
FROM claims c JOIN vals v ON c.st = v.st AND c.n = v.n
JOIN der d ON d.st = c.st JOIN cit t ON t.ref = d.ref
WHERE c.n <> '' AND v.n <> ''
"""
