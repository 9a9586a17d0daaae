"""Jobs on the dump with ranked statements and on its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..model import fresh_path
from ..operators import changes as ch
from ..operators import statements as st
from ..operators.stored_graph import store_item_graph, update_item_graph
from . import table
from . import vocabulary as V
from .changes import APPLY_TRIPLE_CHANGES_SQL
from .subsets import REMOVE_NON_ITEM_CONTEXTUALS_SQL


def _dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "ranked_triples").select("subject", "predicate", "object")


def incremental_item_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored item graph brought up to date with the change feed by redoing only the subjects it affects."""
    root = fresh_path(spark, "item-graph")
    dump, prefixes = _dump(spark, tables_dir), (V.STATEMENT, V.ITEM, V.REFERENCE)
    store_item_graph(dump, root, *prefixes)
    return update_item_graph(dump, table(spark, tables_dir, "ranked_changes"), root, *prefixes)


_MERGED_SQL = APPLY_TRIPLE_CHANGES_SQL.replace("triple_changes", "ranked_changes").replace("kg_triples", "ranked_triples")
#: The whole graph of the merged dump, computed anew.
INCREMENTAL_ITEM_GRAPH_SQL = REMOVE_NON_ITEM_CONTEXTUALS_SQL.replace("kg_triples", f"({_MERGED_SQL})")


def statement_rank_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements of preferred or normal rank with their references and values; deprecated claims go."""
    return st.keep_ranks(_dump(spark, tables_dir), V.RANK, [V.PREFERRED, V.NORMAL], V.STATEMENT, [V.REFERENCE, V.VALUE])


STATEMENT_RANK_FILTER_SQL = f"""
WITH k AS (SELECT DISTINCT subject AS node FROM ranked_triples WHERE starts_with(subject, '<{V.STATEMENT}')
             AND predicate = '{V.RANK}' AND object IN ('{V.PREFERRED}', '{V.NORMAL}')),
d AS (SELECT DISTINCT object AS node FROM ranked_triples WHERE subject IN (FROM k)
        AND (starts_with(object, '<{V.REFERENCE}') OR starts_with(object, '<{V.VALUE}')))
SELECT subject, predicate, object FROM ranked_triples
WHERE coalesce(subject IN (FROM k), false) OR coalesce(object IN (FROM k), false) OR coalesce(subject IN (FROM d), false)
"""


def direct_facts_from_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-property-value facts from each property's best-ranked statements."""
    return st.direct_facts(_dump(spark, tables_dir), V.CLAIM, V.STATEMENT_VALUE, V.FACT, V.ITEM, V.STATEMENT,
                           V.RANK, V.PREFERRED, V.NORMAL)


DIRECT_FACTS_FROM_STATEMENTS_SQL = f"""
WITH t AS (SELECT DISTINCT subject AS s, predicate AS p, object AS o FROM ranked_triples
           WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL),
c AS (SELECT x.s AS item, regexp_extract(x.p, '/P([0-9]+)>$', 1) AS n, v.o AS value, r.o = '{V.PREFERRED}' AS preferred
      FROM t x JOIN t v ON v.s = x.o JOIN t r ON r.s = x.o
      WHERE starts_with(x.s, '<{V.ITEM}') AND starts_with(x.o, '<{V.STATEMENT}')
        AND regexp_full_match(x.p, '<{V.CLAIM}[0-9]+>') AND v.p = replace(x.p, '/prop/', '/prop/statement/')
        AND r.p = '{V.RANK}' AND r.o IN ('{V.PREFERRED}', '{V.NORMAL}'))
SELECT DISTINCT item AS subject, '<{V.FACT}' || n || '>' AS predicate, value AS object FROM c
WHERE preferred OR NOT EXISTS (SELECT 1 FROM c b WHERE b.item = c.item AND b.n = c.n AND b.preferred)
"""


def triple_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From which version of the dump to which each triple was present."""
    return ch.version_history(_dump(spark, tables_dir), table(spark, tables_dir, "ranked_changes"))


#: Every changed triple in every version, then the runs of versions that have it.
TRIPLE_VERSION_HISTORY_SQL = """
WITH valid AS (
  SELECT *, lower(trim(op, E' \\t\\n\\r\\x0b\\x0c')) AS what FROM ranked_changes
  WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL
    AND lower(trim(op, E' \\t\\n\\r\\x0b\\x0c')) IN ('add', 'delete')),
base AS (SELECT DISTINCT subject, predicate, object FROM ranked_triples
         WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL),
versions AS (SELECT NULL::DATE AS day, 0 AS n UNION ALL
             SELECT day, row_number() OVER (ORDER BY day) FROM (SELECT DISTINCT snapshot_date AS day FROM ranked_changes)),
changed AS (
  SELECT v.n, t.subject, t.predicate, t.object,
         coalesce(arg_max(c.what, (c.changed_at, c.change_id)) = 'add', bool_or(b.subject IS NOT NULL)) AS present
  FROM versions v CROSS JOIN (SELECT DISTINCT subject, predicate, object FROM valid) t
  LEFT JOIN valid c ON c.subject = t.subject AND c.predicate = t.predicate AND c.object = t.object AND c.snapshot_date <= v.day
  LEFT JOIN base b ON b.subject = t.subject AND b.predicate = t.predicate AND b.object = t.object
  GROUP BY ALL),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY subject, predicate, object ORDER BY n) AS run FROM changed WHERE present),
spans AS (SELECT subject, predicate, object, min(n) AS first, max(n) + 1 AS after FROM runs GROUP BY subject, predicate, object, run)
SELECT subject, predicate, object, a.day AS valid_from, z.day AS valid_to
FROM spans JOIN versions a ON a.n = first LEFT JOIN versions z ON z.n = after
UNION ALL
SELECT subject, predicate, object, NULL, NULL FROM base ANTI JOIN valid USING (subject, predicate, object)
"""
