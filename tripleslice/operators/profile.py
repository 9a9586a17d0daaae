"""Profiles of a dump: counts per predicate, term kind, language and datatype, heavy nodes.

All of these are grouped aggregations whose partial aggregates are combined on
the map side, so a predicate or object that holds a third of the dump is summed
in every task before the shuffle and never lands whole in one task.  Distinct
counts use Spark's two-level plan (deduplicate ``(group, value)`` first).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.terms import LABEL_PREDICATES, ascii_lower, datatype_iri, iri_host, lang_tag, term_kind
from ..model import O, P, S, iri_prefix, measured_size
from .filters import extract_externals
from .skew import hot_keys

#: Measured bytes of the triples that one task groups.
GROUP_BYTES = 64 << 20


def _by_triple(df: DataFrame, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``group`` applied to rows dealt out by triple, about 64 MB to a task.

    Nearly every triple is its own group, so summing them up before the shuffle would only make each
    task hold all that it reads.  The few triples that may be repeated very often are summed up first.
    """
    tasks = measured_size(df, [S, P, O])[1] // GROUP_BYTES + 1
    if tasks == 1:
        return group(df)
    triple = F.xxhash64(S, P, O)
    common = triple.isin(hot_keys(df.select(triple.alias("triple")), "triple"))
    return group(df.where(~common).repartition(tasks, S, P, O)).unionByName(group(df.where(common)))


def distinct_triples(df: DataFrame) -> DataFrame:
    """Each distinct triple once; rows with nulls in the same positions are equal."""
    return _by_triple(df.select(S, P, O), DataFrame.distinct)


def duplicate_triples(df: DataFrame) -> DataFrame:
    """Triples that occur two or more times, with their number of copies."""
    return _by_triple(df, lambda rows: rows.groupBy(S, P, O).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def predicate_counts(df: DataFrame) -> DataFrame:
    """Rows, distinct subjects and distinct objects per predicate (null is its own group)."""
    return df.groupBy(P).agg(
        F.count(F.lit(1)).alias("triples"),
        F.count_distinct(S).alias("subjects"),
        F.count_distinct(O).alias("objects"),
    )


def approx_subjects_per_predicate(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct subjects of each non-null predicate."""
    return (
        df.where(F.col(P).isNotNull())
        .groupBy(P)
        .agg(F.approx_count_distinct(S, rsd).cast("double").alias("subjects_approx"))
    )


def object_degree_quantiles(df: DataFrame, quantiles=(0.5, 0.9, 0.99, 1.0), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the number of rows per distinct non-null object.

    The per-object degrees come from a partially aggregated group-by, and the
    quantiles from Spark's mergeable sketch (``percentile_approx``), so no task
    sees all degrees.
    """
    degrees = df.where(F.col(O).isNotNull()).groupBy(O).agg(F.count(F.lit(1)).alias("degree"))
    qs = list(quantiles)
    row = degrees.agg(F.percentile_approx("degree", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("degree"))
    return row.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("degree").cast("double"))


def sample_per_predicate(df: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample: each row occurrence is kept with probability ``fraction``.

    Independent per row, so every predicate is sampled at the same rate and the
    sample is a sub-bag of the input; no shuffle.
    """
    return df.where(F.rand(seed) < F.lit(fraction))


def term_kind_profile(df: DataFrame, internal_prefix: str) -> DataFrame:
    """Count of terms of each kind in each position (subject, predicate, object)."""
    internal = iri_prefix(internal_prefix)[1:]
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("position"), term_kind(F.col(c), internal).alias("kind"))
                    for name, c in (("subject", S), ("predicate", P), ("object", O))
                ]
            )
        )
    )
    return stacked.groupBy("position", "kind").agg(F.count(F.lit(1)).alias("terms"))


def label_language_counts(df: DataFrame, label_predicates=LABEL_PREDICATES) -> DataFrame:
    """Labelling rows per label predicate and language tag (tag as written)."""
    rows = df.where(F.col(P).isin(list(label_predicates)) & F.col(O).startswith('"'))
    tagged = rows.select(P, lang_tag(O).alias("lang")).where(F.col("lang").isNotNull())
    return tagged.groupBy(P, "lang").agg(F.count(F.lit(1)).alias("triples"))


def literal_datatype_counts(df: DataFrame) -> DataFrame:
    """Typed literal objects per datatype: rows and distinct non-null predicates."""
    typed = df.where(F.col(O).startswith('"') & F.col(O).contains("^^")).select(P, datatype_iri(O).alias("datatype"))
    typed = typed.where(F.col("datatype").isNotNull())
    return typed.groupBy("datatype").agg(F.count(F.lit(1)).alias("triples"), F.count_distinct(P).alias("predicates"))


def _top(counts: DataFrame, key: str, measure: str, n: int) -> DataFrame:
    """The ``n`` largest groups by ``measure`` then ``key``, ranked 1..n.

    ``orderBy().limit()`` plans as a top-k: each task keeps its own best ``n`` and
    only those reach the final sort.
    """
    top = counts.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_subjects_by_degree(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` subjects with the most rows."""
    counts = df.where(F.col(S).isNotNull()).groupBy(S).agg(F.count(F.lit(1)).alias("triples"))
    return _top(counts, S, "triples", n)


def top_item_objects(df: DataFrame, item_prefix: str, n: int = 20) -> DataFrame:
    """The ``n`` item objects pointed at by the most distinct subjects."""
    pairs = df.where(F.col(O).startswith(iri_prefix(item_prefix)) & F.col(S).isNotNull()).select(O, S).distinct()
    counts = pairs.groupBy(O).agg(F.count(F.lit(1)).alias("subjects"))
    return _top(counts, O, "subjects", n)


def external_link_hosts(df: DataFrame, internal_prefix: str) -> DataFrame:
    """External-link rows and distinct linking subjects per host (null host included)."""
    links = extract_externals(df, internal_prefix).select(S, iri_host(O).alias("host"))
    return links.groupBy("host").agg(F.count(F.lit(1)).alias("triples"), F.count_distinct(S).alias("subjects"))


def term_variant_collisions(df: DataFrame) -> DataFrame:
    """Normalised forms (trimmed, ASCII lower-case) shared by two or more distinct raw terms."""
    terms = df.select(F.explode(F.array(S, P, O)).alias("term")).where(F.col("term").isNotNull()).distinct()
    norm = ascii_lower(F.regexp_replace(F.col("term"), r"^\s+|\s+$", ""))
    return (
        terms.groupBy(norm.alias("norm"))
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def layer_sizes(df: DataFrame, internal_prefix: str, item_prefix: str, fact_prefix: str,
                intermediate_prefixes, label_predicates=LABEL_PREDICATES) -> DataFrame:
    """Rows each layer filter would keep, counted in one scan: a plan for which layers to cut.

    One row per layer (``all``, ``iri_objects``, ``internal_objects``, ``external_links``,
    ``labels``, ``non_label_literals``, ``item_facts``, ``contextual_facts``) with
    ``triples``.  The counts are conditional sums of a single aggregation, so the
    dump is read once however many layers are profiled.
    """
    layers = {
        "all": F.lit(True),
        "iri_objects": F.col(O).startswith("<"),
        "internal_objects": F.col(O).startswith(iri_prefix(internal_prefix)),
        "external_links": F.col(O).startswith("<") & ~F.col(O).startswith(iri_prefix(internal_prefix)),
        "labels": F.col(P).isin(list(label_predicates)),
        "non_label_literals": F.col(O).isNotNull() & ~F.col(O).startswith("<") & F.col(P).isNotNull()
        & ~F.col(P).isin(list(label_predicates)),
        "item_facts": F.col(P).startswith(iri_prefix(fact_prefix)) & F.col(O).startswith(iri_prefix(item_prefix)),
    }
    mids = [iri_prefix(x) for x in intermediate_prefixes]
    into = F.lit(False)
    out_of = F.lit(False)
    for m in mids:
        into = into | F.col(O).startswith(m)
        out_of = out_of | F.col(S).startswith(m)
    layers["contextual_facts"] = (F.col(S).startswith(iri_prefix(item_prefix)) & into) | (out_of & F.col(O).startswith("<"))
    sums = [F.sum(F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)).alias(name) for name, cond in layers.items()]
    row = df.agg(*sums)
    pairs = F.array(*[F.struct(F.lit(name).alias("layer"), F.col(name).cast("long").alias("triples")) for name in layers])
    return row.select(F.inline(pairs))


def class_property_profile(df: DataFrame, fact_prefix: str, instance_predicate: str) -> DataFrame:
    """``(class, property, instances, with_property, multi_valued, coverage)`` for the direct facts of each class's instances.

    Repeated rows and rows with a null term don't count.  Values are counted per subject before
    subjects meet their classes, so a popular class is summed up from partial counts.
    """
    facts = df.where(F.col(P).startswith(iri_prefix(fact_prefix)) & F.col(S).isNotNull() & F.col(O).isNotNull()).select(S, P, O).distinct()
    values = facts.groupBy(S, F.col(P).alias("property")).agg(F.count(O).alias("values"))
    classes = facts.where(F.col(P) == instance_predicate).select(S, F.col(O).alias("class"))
    instances = classes.groupBy("class").agg(F.count(S).alias("instances"))
    found = classes.join(values, S).groupBy("class", "property").agg(
        F.count(S).alias("with_property"), F.count_if(F.col("values") > 1).alias("multi_valued"))
    return found.join(instances, "class").select("class", "property", "instances", "with_property", "multi_valued",
                                                 (F.col("with_property") / F.col("instances")).alias("coverage"))
