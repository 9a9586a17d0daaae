"""The dump in other forms: numeric ids, nested documents, and the matches of graph patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.terms import RDFS_LABEL
from ..model import fresh_path
from ..operators import documents, numbering, patterns
from ..operators.documents import Layout
from . import triples
from . import vocabulary as V

AUTHOR_ORIGINS = [("?work", V.AUTHOR, "?author"), ("?author", V.BIRTHPLACE, "?birthplace"), ("?birthplace", V.COUNTRY, "?country")]
LAYOUT = Layout(item=V.ITEM, claim=V.CLAIM, value=V.STATEMENT_VALUE, qualifier=V.QUALIFIER, label=RDFS_LABEL,
                description=V.DESCRIPTION, alias=V.ALIAS, rank=V.RANK, source=V.DERIVED_FROM)


def encode_numeric_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump written with numeric ids for terms, beside the dictionary of all terms; returns its rows with their ids."""
    return numbering.write_numeric_dump(triples(spark, tables_dir), fresh_path(spark, "numeric-dump"))


def graph_pattern_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works with their author, the author's birthplace and its country."""
    return patterns.match_patterns(triples(spark, tables_dir), AUTHOR_ORIGINS)


GRAPH_PATTERN_MATCHES_SQL = f"""
SELECT DISTINCT w.subject AS work, w.object AS author, b.object AS birthplace, c.object AS country
FROM kg_triples w JOIN kg_triples b ON b.subject = w.object JOIN kg_triples c ON c.subject = b.object
WHERE w.predicate = '{V.AUTHOR}' AND b.predicate = '{V.BIRTHPLACE}' AND c.predicate = '{V.COUNTRY}'
  AND w.subject IS NOT NULL AND c.object IS NOT NULL
"""


def entity_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested document per item, as search indexes and document stores load it."""
    return documents.entity_documents(triples(spark, tables_dir), LAYOUT)


ENTITY_DOCUMENTS_SQL = f"""
WITH t AS (SELECT DISTINCT subject AS s, predicate AS p, object AS o FROM kg_triples
           WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL),
details AS (
  SELECT s, coalesce(list_sort(list(DISTINCT o) FILTER (p = '{V.RANK}')), []) AS ranks,
         coalesce(list_sort(list(DISTINCT {{'property': 'P' || regexp_extract(p, '/P([0-9]+)>$', 1), 'value': o}})
                            FILTER (regexp_full_match(p, '<{V.QUALIFIER}[0-9]+>'))), []) AS qualifiers,
         coalesce(list_sort(list(DISTINCT o) FILTER (p = '{V.DERIVED_FROM}')), []) AS refs
  FROM t GROUP BY s),
claims AS (
  SELECT c.s, list_sort(list({{'property': 'P' || regexp_extract(c.p, '/P([0-9]+)>$', 1), 'statement': c.o, 'value': v.o,
                               'ranks': d.ranks, 'qualifiers': d.qualifiers, 'references': d.refs}})) AS claims
  FROM t c JOIN t v ON v.s = c.o AND v.p = replace(c.p, '/prop/', '/prop/statement/') JOIN details d ON d.s = c.o
  WHERE regexp_full_match(c.p, '<{V.CLAIM}[0-9]+>') GROUP BY c.s)
SELECT t.s AS entity, coalesce(list_sort(list(DISTINCT o) FILTER (p = '{RDFS_LABEL}')), []) AS labels,
       coalesce(list_sort(list(DISTINCT o) FILTER (p = '{V.DESCRIPTION}')), []) AS descriptions,
       coalesce(list_sort(list(DISTINCT o) FILTER (p = '{V.ALIAS}')), []) AS aliases, coalesce(any_value(claims), []) AS claims
FROM t LEFT JOIN claims ON claims.s = t.s WHERE starts_with(t.s, '<{V.ITEM}') GROUP BY t.s
"""
