"""Structured Streaming jobs: parse-and-filter a line stream, keep a live merged dump, hourly counts.

All three are restartable: progress lives in the query's checkpoint location,
and every sink write is idempotent per micro-batch: a replayed batch writes a
new attempt folder and readers take exactly one complete attempt per batch, so
a stop at any point followed by a restart neither loses nor repeats rows, and
nothing written earlier is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.terms import LABEL_PREDICATES
from ..operators.changes import KEY, complete_triples, valid_changes
from ..sources.readers import classify_lines


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def attempt_path(path: str, batch_id: int) -> str:
    """A fresh folder for one attempt at writing one micro-batch.

    A replayed batch writes a new attempt instead of replacing an earlier one;
    readers take exactly one complete attempt per batch, so nothing is deleted
    and nothing is counted twice.
    """
    return f"{path}/batch={batch_id}/attempt={uuid.uuid4().hex}"


def complete_attempts(spark: SparkSession, path: str) -> dict[int, str]:
    """For each batch under ``path``, one attempt folder that finished writing (the first by name)."""
    if not _exists(spark, path):
        return {}
    fs, jroot = _fs(spark, path)
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    chosen: dict[int, str] = {}
    for batch in fs.listStatus(jroot):
        name = batch.getPath().getName()
        if not (name.startswith("batch=") and name[6:].isdigit()):
            continue
        done = sorted(
            a.getPath().toString() for a in fs.listStatus(batch.getPath())
            if a.getPath().getName().startswith("attempt=") and fs.exists(Path(a.getPath(), "_SUCCESS"))
        )
        if done:
            chosen[int(name[6:])] = done[0]
    return chosen


def read_batches(spark: SparkSession, path: str, schema: str, after: int = -1) -> DataFrame:
    """One complete attempt of every batch written under ``path`` (batches above ``after``)."""
    paths = [p for b, p in sorted(complete_attempts(spark, path).items()) if b > after]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def label_line_stream(lines: DataFrame, sink: str, quarantine: str, checkpoint: str,
                      label_predicates=LABEL_PREDICATES, trigger_once: bool = True) -> StreamingQuery:
    """Parse a stream of ``(line_id, line)`` rows; write labelling triples to ``sink``.

    Malformed lines go to ``quarantine`` in the same micro-batch.  Each batch
    writes a fresh attempt folder in each sink (see :func:`attempt_path`).
    """
    classified = classify_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where((F.col("kind") == "triple") & F.col("predicate").isin(list(label_predicates))).select(
            "line_id", "subject", "predicate", "object"
        ).write.mode("errorifexists").parquet(attempt_path(sink, batch_id))
        batch.where(F.col("kind") == "malformed").select("line_id", "line").write.mode("errorifexists").parquet(
            attempt_path(quarantine, batch_id)
        )
        batch.unpersist()

    writer = classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


# --- live merged dump ---------------------------------------------------------------------------

WINNER_SCHEMA = "subject string, predicate string, object string, changed_at timestamp, change_id long, present boolean"


def _winners(changes: DataFrame) -> DataFrame:
    """Per triple, the change with the largest ``(changed_at, change_id)``, as ``present`` true/false."""
    best = F.max(F.struct("changed_at", "change_id", "present")).alias("w")
    return changes.groupBy(*KEY).agg(best).select(*KEY, "w.changed_at", "w.change_id", "w.present")


def log_batch(batch: DataFrame, state: str, batch_id: int) -> None:
    """Append one micro-batch's winning change per triple to the change log under ``state``.

    The log keeps the winning change of each triple, deletes included, so an
    older change that arrives late can never override a newer one when the log
    is merged.  The merge is a maximum: order-free and idempotent, so a replayed
    or reordered batch gives the same state.
    """
    valid = valid_changes(batch).select(*KEY, "changed_at", "change_id", (F.col("op") == "add").alias("present"))
    _winners(valid).write.mode("errorifexists").parquet(attempt_path(f"{state}/log", batch_id))


def live_dump_stream(changes: DataFrame, state: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Start the stream that upserts a change-feed stream into the change log at ``state``."""
    writer = changes.writeStream.foreachBatch(lambda b, i: log_batch(b, state, i)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def _latest_snapshot(spark: SparkSession, state: str) -> tuple[int, str | None]:
    done = complete_attempts(spark, f"{state}/snapshot")
    if not done:
        return -1, None
    last = max(done)
    return last, done[last]


def state_winners(spark: SparkSession, state: str) -> DataFrame:
    """The winning change of every changed triple: latest snapshot plus the log batches after it."""
    upto, snap = _latest_snapshot(spark, state)
    rows = read_batches(spark, f"{state}/log", WINNER_SCHEMA, after=upto)
    if snap is not None:
        rows = rows.unionByName(spark.read.schema(WINNER_SCHEMA).parquet(snap))
    return _winners(rows)


def compact(spark: SparkSession, state: str) -> None:
    """Fold every logged batch into a new snapshot folder, so later reads touch one table.

    Older snapshots and log folders are left in place; readers skip them.
    """
    done = complete_attempts(spark, f"{state}/log")
    if not done:
        return
    upto = max(done)
    state_winners(spark, state).write.mode("errorifexists").parquet(attempt_path(f"{state}/snapshot", upto))


def live_dump(base: DataFrame, state: str) -> DataFrame:
    """The merged dump: the base's complete distinct triples with the winning changes applied."""
    spark = base.sparkSession
    wins = state_winners(spark, state)
    untouched = complete_triples(base).join(wins.select(*KEY), KEY, "left_anti")
    return untouched.unionByName(wins.where(F.col("present")).select(*KEY))


# --- hourly counts --------------------------------------------------------------------------------

def hourly_counts_stream(changes: DataFrame, sink: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Log the valid changes of each micro-batch with the UTC hour of their ``changed_at``.

    The log is narrow and needs no watermark, so a change counts in its own hour
    however late it arrives.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("changed_at") / 3600) * 3600)

    def write(batch: DataFrame, batch_id: int) -> None:
        valid_changes(batch).select("change_id", hour.alias("window_start"), "op") \
            .write.mode("errorifexists").parquet(attempt_path(sink, batch_id))

    writer = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Distinct changes per (window_start, op) over all logged batches; a redelivered change counts once."""
    rows = read_batches(spark, sink, "change_id long, window_start timestamp, op string")
    return rows.groupBy("window_start", "op").agg(F.count_distinct("change_id").alias("changes"))
