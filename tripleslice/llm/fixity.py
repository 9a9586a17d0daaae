"""Fixity audit of web archives: find damaged records by comparing hash trees of two replicas.

Every record is hashed where it is read.  The hashes of an archive's records form a tree
over ranges of byte offsets: a leaf covers one range, and each further level joins sixteen
neighbouring ranges, up to one root per archive.  Replicas with equal roots are equal.
Otherwise only branches whose hashes differ are followed down, to the records themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import staged

RANGE_BYTES = 1 << 18
FAN_OUT = 16
NODE = ["archive", "level", "place"]


def record_digest(record: Column) -> Column:
    """SHA-256 of a record's bytes; a null record has a digest that no bytes have."""
    return F.coalesce(F.sha2(record.cast("binary"), 256), F.lit("missing"))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the trees over ``(archive, offset, digest)`` rows, records first and roots last.

    Each level has ``(archive, place, digest)``.  Repeated rows count, so a record that is
    stored twice differs from one stored once; null archives and offsets are places of their own.
    """
    # Records without an offset are spread over ranges below zero.
    place = F.coalesce(F.col("offset").cast("bigint"), -RANGE_BYTES * (1 + F.pmod(F.xxhash64("digest"), F.lit(1 << 14))))
    level = staged(records.groupBy(F.coalesce("archive", F.lit("")).alias("archive"), place.alias("place"), "digest")
                   .agg(F.count(F.lit(1)).alias("copies")), "fixity-records")
    levels, width = [level], RANGE_BYTES
    last = level.agg(F.max("place")).first()[0]
    child = F.concat_ws(":", "place", "digest", "copies")
    while True:
        up = level.groupBy("archive", F.floor(F.col("place") / width).alias("place")) \
            .agg(F.sha2(F.array_join(F.array_sort(F.collect_list(child)), "\n"), 256).alias("digest"))
        level = staged(up.withColumn("copies", F.lit(1).cast("bigint")), "fixity-ranges")
        levels.append(level)
        last, width = (last or 0) // width, FAN_OUT
        if last == 0:
            # Places below zero hold records without an offset; the root joins both sides.
            root = level.groupBy("archive").agg(F.sha2(F.array_join(F.array_sort(F.collect_list(child)), "\n"), 256).alias("digest"))
            return [*levels, root.select("archive", F.lit(0).cast("bigint").alias("place"), "digest", F.lit(1).cast("bigint").alias("copies"))]


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Places whose digests differ or that one side lacks."""
    key = ["archive", "place"]
    one = lambda side, name: side.groupBy(*key).agg(
        F.array_join(F.array_sort(F.collect_list(F.concat_ws("*", "digest", F.when(F.col("copies") > 1, F.col("copies"))))), ",").alias(name))
    return one(left, "expected").join(one(right, "found"), key, "full").where(~F.col("expected").eqNullSafe(F.col("found")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """``archive, offset, status, expected, found`` for each place where the replica differs.

    ``status`` is ``changed``, ``missing`` or ``extra``.  Equal replicas, and two empty
    ones, give no rows.  Both sides have ``(archive, offset, digest)`` rows.
    """
    left, right = hash_tree(original), hash_tree(replica)
    # Trees of replicas that end at different offsets differ in height; the roots stand for all.
    height = min(len(left), len(right)) - 1
    differing = staged(_differing(left[-1], right[-1]).select("archive").distinct(), "fixity-archives")
    within, keys = differing, ["archive"]
    for depth in range(height - 1, -1, -1):
        a, b = (side[depth] for side in (left, right))
        if keys != ["archive"]:
            width = RANGE_BYTES if depth == 0 else FAN_OUT
            a, b = (side.withColumn("range", F.floor(F.col("place") / width)) for side in (a, b))
            within = within.select("archive", F.col("place").alias("range"))
            keys = ["archive", "range"]
        a, b = (side.join(within, keys, "left_semi") for side in (a, b))
        within, keys = staged(_differing(a, b), "fixity-branches"), ["archive", "place"]
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return within.select("archive", F.when(F.col("place") >= 0, F.col("place")).alias("offset"), status.alias("status"), "expected", "found")
