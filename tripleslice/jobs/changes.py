"""Change-feed jobs: merge the feed into the dump, diff, daily volume, refreshed subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import changes as ch
from ..operators import joins
from ..plans import frontier as fr
from ..plans import hierarchy as H
from ..state import state_folder
from ..tables import write_version
from . import table, triples
from . import vocabulary as V


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.apply_changes(triples(spark, tables_dir), table(spark, tables_dir, "triple_changes"))


def apply_triple_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump with the change feed merged, written as a new version of the merged table."""
    return write_version(_merged(spark, tables_dir), state_folder(spark, "merged-dump", tables_dir))


_VALID_CHANGES_SQL = """
valid AS (
  SELECT DISTINCT ON (change_id) change_id, changed_at, lower(regexp_replace(op, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS op, subject, predicate, object
  FROM triple_changes
  WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL
    AND lower(regexp_replace(op, '^[[:space:]]+|[[:space:]]+$', '', 'g')) IN ('add', 'delete')),
wins AS (
  SELECT subject, predicate, object, arg_max(op, (changed_at, change_id)) AS op
  FROM valid GROUP BY subject, predicate, object),
base AS (SELECT DISTINCT subject, predicate, object FROM kg_triples
         WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL)
"""

APPLY_TRIPLE_CHANGES_SQL = "WITH " + _VALID_CHANGES_SQL + """,
merged AS (
  SELECT * FROM base b WHERE NOT EXISTS (
    SELECT 1 FROM wins w WHERE w.subject = b.subject AND w.predicate = b.predicate AND w.object = b.object)
  UNION ALL
  SELECT subject, predicate, object FROM wins WHERE op = 'add')
SELECT subject, predicate, object FROM merged
"""


def dump_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples added and removed by merging the change feed."""
    return ch.snapshot_diff(triples(spark, tables_dir), table(spark, tables_dir, "triple_changes"))


DUMP_SNAPSHOT_DIFF_SQL = "WITH " + _VALID_CHANGES_SQL + """
SELECT w.subject, w.predicate, w.object, 'added' AS change FROM wins w
WHERE w.op = 'add' AND NOT EXISTS (SELECT 1 FROM base b
  WHERE b.subject = w.subject AND b.predicate = w.predicate AND b.object = w.object)
UNION ALL
SELECT w.subject, w.predicate, w.object, 'removed' FROM wins w
WHERE w.op = 'delete' AND EXISTS (SELECT 1 FROM base b
  WHERE b.subject = w.subject AND b.predicate = w.predicate AND b.object = w.object)
"""


def change_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid changes per UTC day and operation."""
    return ch.change_counts_by_day(table(spark, tables_dir, "triple_changes"))


CHANGE_COUNTS_BY_DAY_SQL = "WITH " + _VALID_CHANGES_SQL + """
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, op, count(DISTINCT change_id) AS changes
FROM valid GROUP BY 1, 2
"""


def refresh_class_subset_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place-class subset recomputed on the merged dump, replacing the previous subset."""
    merged = fr.checkpoint(_merged(spark, tables_dir))
    items = fr.checkpoint(H.class_instances(merged, V.SUBCLASS_OF, V.INSTANCE_OF, [V.PLACE_CLASS]))
    subset = joins.triples_about(merged, items)
    return write_version(subset, state_folder(spark, "place-subset", tables_dir))


REFRESH_CLASS_SUBSET_AFTER_CHANGES_SQL = "WITH RECURSIVE " + _VALID_CHANGES_SQL + f""",
merged AS (
  SELECT * FROM base b WHERE NOT EXISTS (
    SELECT 1 FROM wins w WHERE w.subject = b.subject AND w.predicate = b.predicate AND w.object = b.object)
  UNION ALL
  SELECT subject, predicate, object FROM wins WHERE op = 'add'),
below(node) AS (
  SELECT subject FROM merged WHERE predicate = '{V.SUBCLASS_OF}' AND object = '{V.PLACE_CLASS}'
  UNION
  SELECT m.subject FROM merged m JOIN below b ON m.object = b.node WHERE m.predicate = '{V.SUBCLASS_OF}'),
inst AS (SELECT DISTINCT subject AS entity FROM merged
         WHERE predicate = '{V.INSTANCE_OF}' AND (object IN (SELECT node FROM below) OR object = '{V.PLACE_CLASS}'))
SELECT subject, predicate, object FROM merged WHERE subject IN (SELECT entity FROM inst)
"""
