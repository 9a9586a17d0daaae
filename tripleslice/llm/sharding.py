"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring; a document belongs to the shard of the next
point clockwise.  No shard may hold more than its even share of the rows: what a full
shard cannot take goes on to the next shard with room by shard number, not by place on
the ring.  So counts differ by at most one, while most rows stay on the shard that the ring names and
keep their place when a shard is added.

The ring is cut into a fixed number of cells.  Rows are counted per cell first; the
overflow is then settled on tables of cells and shards, whose size does not depend on
the data, and each row finds its shard from its rank within its cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import packed, staged, unpacked

CELLS = 1 << 15
POINTS_PER_SHARD = 256


def ring_cells(spark, shards: int) -> DataFrame:
    """``(cell, home)``: the shard that owns each cell, by the next virtual node clockwise."""
    home, copy = (F.col("id") % shards).cast("int"), F.floor(F.col("id") / shards)
    points = spark.range(shards * POINTS_PER_SHARD).select(
        F.pmod(F.xxhash64(F.lit("node"), home, copy), F.lit(CELLS)).alias("cell"), home.alias("home"))
    points = points.groupBy("cell").agg(F.min_by("home", F.xxhash64("home", "cell")).alias("home"))
    cells = spark.range(CELLS).select(F.col("id").alias("cell")).join(points, "cell", "left")
    clockwise = Window.orderBy(F.desc("cell"))
    first = F.min_by("home", F.when(F.col("home").isNotNull(), F.col("cell"))).over(Window.partitionBy())
    return cells.select("cell", F.coalesce(F.last("home", ignorenulls=True).over(clockwise), first).alias("home"))


def _placement(loads: DataFrame, shards: int) -> DataFrame:
    """Where a shard's rows go: ``(home, from_rank, to_rank, shard, slot_base)``, from ``(home, load)``.

    Rows ranked within the capacity stay.  The others are numbered over all shards,
    by shard number, as are the free slots, starting where no overflow is carried in; equal numbers meet.
    """
    whole, ring = Window.partitionBy(), Window.orderBy("home")
    total = F.sum("load").over(whole)
    cap = F.floor(total / shards) + (F.col("home") < total % shards).cast("long")
    state = loads.withColumn("cap", cap).withColumn("carried", F.sum(F.col("load") - F.col("cap")).over(ring))
    state = state.withColumn("start", F.min_by("home", F.struct("carried", "home")).over(whole))
    turn = Window.orderBy(F.pmod(F.col("home") - F.col("start") - 1, F.lit(shards)))
    over, free = F.greatest(F.col("load") - F.col("cap"), F.lit(0)), F.greatest(F.col("cap") - F.col("load"), F.lit(0))
    state = state.withColumns({"over": over, "free": free}).withColumns({
        "over_from": F.sum("over").over(turn) - F.col("over"), "free_from": F.sum("free").over(turn) - F.col("free")})
    stay = state.select("home", F.lit(0).cast("long").alias("from_rank"), F.least("load", "cap").alias("to_rank"),
                        F.col("home").alias("shard"), F.lit(0).cast("long").alias("slot_base"))
    # Every place where the sender or the receiver changes starts a piece.
    sender = F.struct("home", "cap", F.col("over_from").alias("at"))
    taker = F.struct("home", "load", F.col("free_from").alias("at"))
    none = F.lit(None)
    cuts = state.where("over > 0").select(F.col("over_from").alias("at"), sender.alias("sender"), none.alias("taker")) \
        .unionByName(state.where("free > 0").select(F.col("free_from").alias("at"), none.alias("sender"), taker.alias("taker"))) \
        .groupBy("at").agg(F.max("sender").alias("sender"), F.max("taker").alias("taker"))
    order = Window.orderBy("at")
    moved = cuts.select("at", F.lead("at").over(order).alias("next"), F.last("sender", True).over(order).alias("s"),
                        F.last("taker", True).over(order).alias("t"))
    rank = lambda at: F.col("s.cap") + at - F.col("s.at")
    return stay.unionByName(moved.select(
        F.col("s.home").alias("home"), rank(F.col("at")).alias("from_rank"),
        F.coalesce(rank(F.col("next")), F.lit(2**62)).alias("to_rank"), F.col("t.home").alias("shard"),
        (F.col("t.load") + F.col("at") - F.col("t.at")).alias("slot_base")))


def assign_shards(docs: DataFrame, shards: int, key: Column | str = "doc_id") -> DataFrame:
    """The input rows with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Shard counts differ by at most one.  Rows with equal or null keys share a place on the
    ring and fill neighbouring slots.  A column named ``shard`` or ``slot`` is replaced.  Only ``docs``' own columns are shuffled, so select
    narrow ones first.
    """
    spark = docs.sparkSession
    at = F.xxhash64(key)
    placed = staged(docs.select(packed(docs), at.alias("at"), F.pmod(at, F.lit(CELLS)).alias("cell")), "ring-places")
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"))
    cells = staged(ring_cells(spark, shards).join(cells, "cell", "left").fillna(0, ["rows"]), "ring-cells")
    within = Window.partitionBy("home").orderBy("cell")
    cells = cells.withColumn("before", F.sum("rows").over(within) - F.col("rows"))
    loads = spark.range(shards).select(F.col("id").cast("int").alias("home")) \
        .join(cells.groupBy("home").agg(F.sum("rows").alias("load")), "home", "left").fillna(0, ["load"])
    pieces = staged(_placement(loads, shards), "ring-pieces")
    # Both tables have a fixed bound: one row per cell, and fewer than three per shard.
    in_cell = F.row_number().over(Window.partitionBy("cell").orderBy("at", *_tie_break(docs)))
    ranked = placed.withColumn("in_cell", in_cell).join(F.broadcast(cells.select("cell", "home", "before")), "cell") \
        .withColumn("rank", F.col("before") + F.col("in_cell") - 1)
    found = ranked.join(F.broadcast(pieces), "home").where((F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
    return found.select(*unpacked(docs, shard=F.col("shard").cast("int"), slot=F.col("slot_base") + F.col("rank") - F.col("from_rank")))


def _tie_break(docs: DataFrame) -> list[Column]:
    """Columns that order rows with one place on the ring, so that reruns give the same slots."""
    return [F.col("row").getField(name) for name, kind in docs.dtypes if not kind.startswith(("map", "variant"))]
