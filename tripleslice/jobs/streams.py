"""Streaming jobs over a table folder: each reads a table as a file stream and runs until caught up.

State (checkpoints, sinks) lives in a folder that outlives the session and is named after
the table, so a later session resumes from the saved offsets instead of starting over.
Files added to a table's folder are new input; a table that is one file is a new stream
once that file is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..state import file_versions, is_single_file, state_folder
from ..streaming import jobs as sj
from . import table, triples
from .changes import APPLY_TRIPLE_CHANGES_SQL


#: Compressed bytes of the files that one micro-batch takes, one file at least.
BATCH_BYTES = 256 << 20


def _root(spark: SparkSession, tables_dir: str, job: str, name: str) -> str:
    source = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return state_folder(spark, job, source, file_versions(spark, source) if is_single_file(spark, source) else None)


def _stream(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    schema = table(spark, tables_dir, name).schema
    # A file stream lists a folder; a one-character glob class selects exactly this table's file(s)
    # whether the table is a single Parquet file or a folder of part files.
    pattern = f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


def streaming_ntriples_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelling triples of the ``nt_lines`` stream, each line exactly once across restarts."""
    root = _root(spark, tables_dir, "label-lines", "nt_lines")
    q = sj.label_line_stream(_stream(spark, tables_dir, "nt_lines"), f"{root}/sink", f"{root}/quarantine",
                             f"{root}/checkpoint")
    q.awaitTermination()
    return sj.read_batches(spark, f"{root}/sink", "line_id long, subject string, predicate string, object string")


def streaming_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump kept current by logging the winning changes of the ``triple_changes`` stream."""
    root = _root(spark, tables_dir, "live-dump", "triple_changes")
    state = f"{root}/state"
    q = sj.live_dump_stream(_stream(spark, tables_dir, "triple_changes"), state, f"{root}/checkpoint")
    q.awaitTermination()
    return sj.live_dump(triples(spark, tables_dir), state)


def streaming_change_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly distinct valid changes per op, computed on the ``triple_changes`` stream."""
    root = _root(spark, tables_dir, "hourly-changes", "triple_changes")
    q = sj.hourly_counts_stream(_stream(spark, tables_dir, "triple_changes"), f"{root}/sink", f"{root}/checkpoint")
    q.awaitTermination()
    return sj.hourly_counts(spark, f"{root}/sink")


def _label_lines_sql() -> str:
    from ..functions.terms import LABEL_PREDICATES
    from .dumps import READ_NTRIPLES_LINES_SQL

    labels = ", ".join(f"'{x}'" for x in LABEL_PREDICATES)
    return f"SELECT * FROM ({READ_NTRIPLES_LINES_SQL}) WHERE predicate IN ({labels})"


STREAMING_NTRIPLES_FILTER_SQL = _label_lines_sql()

STREAMING_CHANGE_COUNTS_HOURLY_SQL = """
WITH valid AS (
  SELECT DISTINCT ON (change_id) change_id, changed_at, lower(regexp_replace(op, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS op
  FROM triple_changes
  WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL
    AND lower(regexp_replace(op, '^[[:space:]]+|[[:space:]]+$', '', 'g')) IN ('add', 'delete'))
SELECT timezone('UTC', time_bucket(INTERVAL 1 HOUR, changed_at)) AS window_start, op, count(DISTINCT change_id) AS changes
FROM valid GROUP BY 1, 2
"""

STREAMING_APPLY_CHANGES_SQL = APPLY_TRIPLE_CHANGES_SQL
