"""Change feeds: merging added and deleted triples into a dump.

A change row is ``(change_id, changed_at, op, subject, predicate, object)``.
Redelivered changes repeat the whole row, and changes arrive late, so every
function here is order-free: the winning change of a triple is the one with the
largest ``(changed_at, change_id)``, a maximum that is computed with map-side
partial aggregation and does not depend on delivery order or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..model import O, P, S, broadcast_limit
from ..plans.frontier import materialize

KEY = [S, P, O]


def complete_triples(df: DataFrame) -> DataFrame:
    """Distinct rows with no null term: the state a change feed is merged into."""
    return df.where(F.col(S).isNotNull() & F.col(P).isNotNull() & F.col(O).isNotNull()).select(S, P, O).distinct()


def valid_changes(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Changes with three terms and an op of add/delete (any case, white space around it ignored), each change_id once.

    ``keep`` names further columns to keep.
    """
    return (
        changes.where(F.col(S).isNotNull() & F.col(P).isNotNull() & F.col(O).isNotNull())
        .withColumn("op", F.lower(F.trim("op", F.lit(" \t\n\r\x0b\x0c"))))
        .where(F.col("op").isin("add", "delete"))
        .select("change_id", "changed_at", "op", S, P, O, *keep)
        .dropDuplicates(["change_id"])
    )


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per triple, the latest valid change (ties to the larger change_id): ``(s, p, o, changed_at, change_id, op)``."""
    best = F.max(F.struct("changed_at", "change_id", "op")).alias("w")
    return (
        valid_changes(changes)
        .groupBy(*KEY)
        .agg(best)
        .select(*KEY, F.col("w.changed_at").alias("changed_at"), F.col("w.change_id").alias("change_id"),
                F.col("w.op").alias("op"))
    )


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The dump after the change feed: a triple's latest change decides; others keep their state."""
    state = complete_triples(base)
    wins = winning_changes(changes)
    untouched = state.join(wins.select(*KEY), KEY, "left_anti")
    added = wins.where(F.col("op") == "add").select(*KEY)
    return untouched.unionByName(added)


def snapshot_diff(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Triples added or removed by the change feed (``change`` is 'added' or 'removed').

    Computed from the winning changes alone: an add is new when the triple was
    absent, a delete removes when it was present.  The dump is never
    deduplicated or shuffled as a whole: when the winning changes measure under
    the broadcast threshold, one scan of the dump semi-joins them as a broadcast
    to find which changed triples it holds; otherwise a shuffle join does, in
    which every task holds its changes in a hash table and never sorts the dump.
    """
    spark = base.sparkSession
    wins = winning_changes(changes).select(*KEY, "op")
    wins, _, size = materialize(wins, "winning-changes")
    keys = wins.select(*KEY)
    full = base.where(F.col(S).isNotNull() & F.col(P).isNotNull() & F.col(O).isNotNull()).select(*KEY)
    held = full.join(keys.hint("broadcast" if size <= broadcast_limit(spark) else "shuffle_hash"), KEY, "left_semi").distinct()
    change = F.when((F.col("op") == "add") & F.col("held").isNull(), "added").when((F.col("op") == "delete") & F.col("held"), "removed")
    return wins.join(held.withColumn("held", F.lit(True)), KEY, "left").select(*KEY, change.alias("change")).where(F.col("change").isNotNull())


def version_history(base: DataFrame, changes: DataFrame, version: str = "snapshot_date") -> DataFrame:
    """From which dump version to which every triple was present: ``(subject, predicate, object, valid_from, valid_to)``.

    ``version`` is the column with the date of the first version that includes a change.  A version is
    the base merged with all changes up to its date, so a change that arrives in a later version
    never overrides one that was made after it.  ``valid_from`` is null for triples of the base and
    ``valid_to`` null for triples still present; a triple that leaves and returns has several rows.

    A triple has at most one row per version in the window below, and triples that no change
    names are not part of it.
    """
    newest = F.max(F.struct("changed_at", "change_id", "op")).alias("newest")
    steps = valid_changes(changes, keep=(version,)).groupBy(*KEY, version).agg(newest)
    steps, _, size = materialize(steps, "version-steps")
    changed = steps.select(*KEY).distinct()
    changed = F.broadcast(changed) if size <= broadcast_limit(base.sparkSession) else changed
    state = complete_triples(base)
    lasting = state.join(changed, KEY, "left_anti").select(*KEY, F.lit(None).cast("date").alias("valid_from"),
                                                           F.lit(None).cast("date").alias("valid_to"))
    held = state.join(changed, KEY, "left_semi").select(*KEY, F.lit(None).cast("date").alias("at"), F.lit(True).alias("present"))

    in_order = Window.partitionBy(*KEY).orderBy("at")
    so_far = F.max("newest").over(Window.partitionBy(*KEY).orderBy(version))
    states = held.unionByName(steps.select(*KEY, F.col(version).alias("at"), (so_far["op"] == "add").alias("present")))
    turns = states.withColumn("before", F.coalesce(F.lag("present").over(in_order), F.lit(False))) \
        .where(F.col("present") != F.col("before")).withColumn("valid_to", F.lead("at").over(in_order))
    return lasting.unionByName(turns.where("present").select(*KEY, F.col("at").alias("valid_from"), "valid_to"))


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def change_counts_by_day(changes: DataFrame) -> DataFrame:
    """Distinct valid changes per UTC day and operation."""
    valid = valid_changes(changes)
    return valid.groupBy(utc_day(F.col("changed_at")).alias("day"), "op").agg(
        F.count_distinct("change_id").alias("changes")
    )
