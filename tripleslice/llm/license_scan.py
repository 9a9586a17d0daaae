"""Licence scan: which licences and rights notices a text names, and where.

Words are cut once per text.  A rule runs only on texts that hold its keyword, so most
texts meet no rule at all.  Overlaps are resolved by interval containment: a detection
inside another one of the same or a better rank is suppressed.  Everything runs in
built-in functions, and only detections are shuffled, never texts.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .license_rules import Rule, rules

#: Words are runs of digits, ASCII letters and characters beyond ASCII; this is what separates them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: How sure a detection of each rank makes us that the text carries a licence or notice.
CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.7, 4: 0.4}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rule_table(signatures: Sequence[Rule]) -> Column:
    """The signatures as one constant array; JSON keeps the plan to a single literal."""
    rows = [r._asdict() | {"rule": i, "pattern": f" (?:{r.pattern})(?= )"} for i, r in enumerate(signatures)]
    schema = "array<struct<rule:int,label:string,rank:int,base:boolean,keyword:string,pattern:string>>"
    return F.from_json(F.lit(json.dumps(rows)), schema)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def detect_licenses(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text",
                    signatures: Sequence[Rule] | None = None) -> DataFrame:
    """One row per input row: the ``keep`` columns, ``n_words`` and ``detections``.

    ``detections`` lists structs of first word (from 0), end (exclusive), label, rank and
    base in text order; base phrases are always listed.  A null or empty text has no
    words and an empty list.  Repeated rows and rows with a null id stay rows of their own.
    """
    signatures = rules() if signatures is None else signatures
    keywords = F.split(F.lit(",".join(sorted({r.keyword for r in signatures}))), ",")
    kept = [f"_k{i}" for i in range(len(keep))]
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    words = docs.select(F.monotonically_increasing_id().alias("_row"), *[F.col(c).alias(k) for c, k in zip(keep, kept)],
                        F.array_remove(F.split(plain, BETWEEN_WORDS), "").alias("_words"))
    row = ["_row", *kept, "n_words"]
    gated = words.select("_row", *kept, F.size("_words").cast("long").alias("n_words"), "_words",
                         F.array_intersect("_words", keywords).alias("_present"))
    line = F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" "))
    lines = gated.select(*row, "_present", F.when(F.size("_present") > 0, line).alias("_line"))
    # Text between the matches of each rule that matches at all.
    matching = lines.select(*row, "_line", F.explode_outer(F.filter(
        F.transform(
            F.filter(_rule_table(signatures), lambda r: F.array_contains(F.col("_present"), r["keyword"])),
            lambda r: F.struct(r.alias("rule"), F.split(F.col("_line"), r["pattern"], -1).alias("gaps")),
        ), lambda m: F.size(m["gaps"]) > 1)).alias("m"))
    hits = F.regexp_extract_all("_line", F.col("m.rule.pattern"), F.lit(0))
    found = matching.select(*row, "m.rule", F.posexplode_outer(F.arrays_zip(
        F.col("m.gaps").alias("gap"), hits.alias("hit"))).alias("place", "m"))
    found = found.where(F.col("m.hit").isNotNull() | F.col("rule").isNull()).select(
        *row, "rule.label", "rule.rank", "rule.base", "rule.rule", "place",
        _spaces(F.col("m.gap")).alias("gap"), _spaces(F.col("m.hit")).alias("size")).repartition("_row")
    before = Window.partitionBy("_row", "rule").orderBy("place")
    placed = found.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before)) \
        .withColumn("start", F.col("end") - F.col("size"))
    wider = Window.partitionBy("_row").orderBy("start", F.desc("end"), "rank", "rule") \
        .rowsBetween(Window.unboundedPreceding, -1)
    covered = F.lit(False)
    for rank in CONFIDENCE:
        reach = F.max(F.when(F.col("rank") <= rank, F.col("end"))).over(wider)
        covered |= (F.col("rank") == rank) & F.coalesce(reach >= F.col("end"), F.lit(False))
    detection = F.struct("start", "end", "label", "rank", "base")
    return (
        placed.withColumn("covered", covered)
        .groupBy(*row).agg(F.sort_array(F.collect_list(
            F.when(F.col("label").isNotNull() & (F.col("base") | ~F.col("covered")), detection))).alias("detections"))
        .select(*[F.col(k).alias(c) for c, k in zip(keep, kept)], "n_words", "detections")
    )


def license_report(detected: DataFrame) -> DataFrame:
    """Summarise ``detections``: places of the base phrases, all labels, and a score.

    ``score`` is the confidence of the best-ranked detection, 0 where there is none.
    """
    base = F.filter("detections", lambda d: d["base"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")
    score = F.lit(0.0)
    for rank, sure in CONFIDENCE.items():
        score = F.greatest(score, F.when(F.array_contains("detections.rank", rank), sure).otherwise(0.0))
    return detected.select(
        *[c for c in detected.columns if c != "detections"], F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["start"])).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("detections")).alias("labels"), score.alias("score"),
    )
