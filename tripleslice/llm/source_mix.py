"""Mix a corpus to target weights: bounded proportional fitting, then calibrated sampling.

Tokens are summed per cell of source, language and topic.  Each round scales the cells'
sampling rates so that one attribute after another meets its target shares; no rate
exceeds 1, and the other cells of a group make up for a cell that is kept whole.

How much stays is settled first, since a group can't have more than all its tokens: as
much as the targets allow.  Groups that are too small for their targets may miss them by
half the tolerance together, so a few rare rows don't decide how much of the rest stays.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..model import fresh_path
from .tables import counted, join_narrow, packed, staged, unpacked

#: Share of all kept tokens that may be in other groups than the targets ask, for each attribute.
TOLERANCE = 0.001
ROUNDS_PER_JOB = 3
#: Up to so many cells, one task sums them faster than a shuffle for each sum.
FEW_CELLS = 1 << 15


def token_estimate(text: Column) -> Column:
    """Tokens of a text by size: about four bytes each, at least one for a text that isn't empty."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("double")


def tempered_targets(cells: DataFrame, attribute: str, power: float) -> DataFrame:
    """``(attribute, present, target)``: token shares, and these raised to ``power`` and rescaled; below 1 this lifts small groups."""
    sums = cells.groupBy(attribute).agg(F.sum("tokens").alias("present"), F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
    present, target = sums.agg(F.sum("present"), F.sum("target")).first()
    return sums.withColumns({"present": F.col("present") / F.lit(present or 1.0), "target": F.col("target") / F.lit(target or 1.0)})


def kept_share(groups: DataFrame) -> float:
    """The largest share of all tokens that can stay, from ``(attribute, present, target)`` of every group.

    Groups that are kept whole and still fall short of their targets may lack half the
    tolerance together.
    """
    kept, slack = 1.0, TOLERANCE / 2
    while True:
        short = groups.where(F.col("present") < F.col("target") * kept).groupBy("attribute") \
            .agg(F.sum("present").alias("present"), F.sum("target").alias("target")).collect()
        least = min((r.present / (r.target - slack) for r in short if r.target > slack), default=kept)
        if least > kept * (1 - 1e-6):
            return kept
        kept = least


def rake(cells: DataFrame, attributes: Sequence[str], kept: float, few: bool = False) -> tuple[DataFrame, float]:
    """Fit ``rate`` on ``(attributes, part, target_<attribute>)`` cells so that ``kept`` of all tokens stay.

    Also returns which share of the kept tokens is off target at most.  Rounds end when
    that is within the tolerance or a batch of rounds brings no progress.  ``few`` cells are
    fitted in one task.
    """
    spark, last = cells.sparkSession, float("inf")
    cells = cells.withColumn("rate", F.lit(1.0))
    while True:
        cells = cells.coalesce(1) if few else cells
        share = lambda a: F.sum(F.col("part") * F.col("rate")).over(Window.partitionBy(a)) / kept
        for _ in range(ROUNDS_PER_JOB):
            for a in attributes:
                scaled = F.col("rate") * F.col(f"target_{a}") / share(a)
                cells = cells.withColumn("rate", F.when(share(a) > 0, F.least(F.lit(1.0), scaled)).otherwise(1.0))
        # Every cell of a group carries an equal part of the group's deviation.
        off = {f"off_{a}": F.abs(share(a) - F.col(f"target_{a}")) / F.count(F.lit(1)).over(Window.partitionBy(a)) for a in attributes}
        seen, path = Observation(), fresh_path(spark, "raked")
        cells.withColumns(off).observe(seen, *[F.sum(name).alias(name) for name in off]).drop(*off).write.parquet(path)
        cells, worst = spark.read.schema(cells.schema).parquet(path), max(v or 0.0 for v in seen.get.values())
        if worst <= TOLERANCE or worst > 0.9 * last:
            return cells, worst
        last = worst


def fit_rates(cells: DataFrame, attributes: Sequence[str], kept: float, few: bool = False) -> DataFrame:
    """:func:`rake` with ``kept``, or with less where cells kept whole stand in the way of the targets.

    Where keeping less brings no progress either, the targets contradict each other, as
    happens when cells are empty; then the first fit stays.
    """
    found, off = rake(cells, attributes, kept, few)
    while off > TOLERANCE:
        kept *= 0.8
        lower, less = rake(cells, attributes, kept, few)
        if less > 0.9 * off:
            break
        found, off = lower, less
    return found


def mix_sources(docs: DataFrame, topic: Column, power: float = 0.8, seed: int = 0,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The input rows with ``mix_topic``, ``mix_tokens``, ``mix_probability`` and ``mix_sampled``.

    Targets are tempered shares of ``source``, ``lang`` and ``topic``; nulls are a group of
    their own.  Whether a row is sampled depends on its id, its text and the seed only, so
    reruns agree.  Columns with the names of the new ones are replaced.  Empty texts weigh nothing and have the probability of their cell.
    :func:`mix_report` tells how much stays and how far the shares are from the targets.
    """
    attributes = ["source", "lang", "topic"]
    groups_of = dict(zip(attributes, (F.col("source"), F.col("lang"), topic.cast("string"))))
    draw = F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(1 << 40)) / F.lit(float(1 << 40))
    named = docs.select(packed(docs), *[F.coalesce(c, F.lit("\0")).alias(a) for a, c in groups_of.items()],
                        token_estimate(F.col(text)).alias("tokens"), draw.alias("draw"))
    cells = staged(named.groupBy(*attributes).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    groups = [tempered_targets(cells, a, power).select(F.lit(a).alias("attribute"), F.col(a).alias("value"), "present", "target")
              for a in attributes]
    groups = staged(reduce(DataFrame.unionByName, groups), "mix-groups")
    whole = cells.agg(F.sum("tokens")).first()[0] or 1.0
    aimed = cells.withColumn("part", F.col("tokens") / F.lit(whole))
    for a in attributes:
        aimed = aimed.join(groups.where(F.col("attribute") == a).select(F.col("value").alias(a), F.col("target").alias(f"target_{a}")), a)
    aimed, n_cells = counted(aimed, "mix-targets")
    fitted = fit_rates(aimed, attributes, kept_share(groups), n_cells <= FEW_CELLS)
    rates, n = counted(fitted.select(*attributes, F.when(F.col("tokens") > 0, F.col("rate")).otherwise(1.0).alias("rate")), "mix-rates")
    return join_narrow(named, rates, n, attributes, "left", row_bytes=96).select(*unpacked(
        docs, mix_topic=F.col("topic"), mix_tokens=F.col("tokens").cast("bigint"), mix_probability=F.col("rate"),
        mix_sampled=F.col("draw") < F.col("rate")))


def mix_report(mixed: DataFrame, power: float = 0.8) -> DataFrame:
    """What :func:`mix_sources` with the same ``power`` keeps: one row per source, language and topic, and one for all rows.

    Columns: ``attribute`` (source, lang, topic or all), ``value``, ``documents``, ``tokens``, the expected
    ``yield`` (share of the tokens that stay), ``target`` and ``deviation`` (expected share less target).
    """
    pair = lambda name, value: F.struct(F.lit(name).alias("attribute"), value.cast("string").alias("value"))
    pairs = F.array(pair("source", F.col("source")), pair("lang", F.col("lang")), pair("topic", F.col("mix_topic")), pair("all", F.lit(None)))
    sums = mixed.select(F.explode(pairs).alias("g"), "mix_tokens", (F.col("mix_tokens") * F.col("mix_probability")).alias("kept")) \
        .groupBy("g").agg(F.count(F.lit(1)).alias("documents"), F.sum("mix_tokens").alias("tokens"), F.sum("kept").alias("kept"))
    share = lambda c: F.coalesce(F.try_divide(c, F.sum(c).over(Window.partitionBy("g.attribute"))), F.lit(0.0))
    return sums.withColumns({"target": share(F.pow("tokens", F.lit(power))), "share": share(F.col("kept"))}).select(
        "g.*", "documents", "tokens", F.try_divide("kept", "tokens").alias("yield"), "target", (F.col("share") - F.col("target")).alias("deviation"))


def layout_topic(text: Column) -> Column:
    """A stand-in for a topic where none is recorded: what kind of page a text is by its length and lines."""
    size, lines = F.octet_length(text), F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return F.when(F.coalesce(size, F.lit(0)) < 600, "note").when(size > 400 * (lines + 1), "article") \
        .when(size > 12000, "long read").otherwise("list")
