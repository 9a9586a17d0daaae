"""Numeric ids for the terms of a dump: a dictionary, and the dump written with ids for terms.

Terms are numbered without gaps from 0.  Every task numbers the terms it holds; a table with one
row per task then says how many terms stand before each task's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..model import O, P, S, small_enough_to_broadcast
from ..plans.frontier import materialize
from ..sources.writers import write_tsv_triples
from .skew import hot_keys

IDS = [f"{c}_id" for c in (S, P, O)]
#: ``monotonically_increasing_id`` puts the number of the task above this many bits.
TASK_BITS = 33


def term_dictionary(df: DataFrame) -> DataFrame:
    """``(id, term, as_subject, as_predicate, as_object)``: each non-null term of a triple table once, and where it stands."""
    places = F.inline(F.array(*[F.struct(F.col(c).alias("term"), *[F.lit(c == at).alias(f"as_{at}") for at in (S, P, O)]) for c in (S, P, O)]))
    terms = df.select(places).where(F.col("term").isNotNull()).groupBy("term").agg(*[F.max(f"as_{c}").alias(f"as_{c}") for c in (S, P, O)])
    # Written with the terms, the numbers stay the same whenever a lost task is run again.
    terms, _, _ = materialize(terms.withColumn("place", F.monotonically_increasing_id()), "terms")
    task = F.shiftright("place", TASK_BITS)
    sizes = terms.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    within = F.col("place").bitwiseAND((1 << TASK_BITS) - 1)
    return terms.withColumn("task", task).join(F.broadcast(before), "task") \
        .select((F.col("before") + within).alias("id"), "term", *[f"as_{c}" for c in (S, P, O)])


def encode_terms(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The rows of ``df`` with the ids of their three terms; a null term has a null id.

    Predicates are few, so their ids travel to the rows if they measure small.  So do the ids of the
    most popular objects: in most dumps a large part of the rows then skips the shuffle by object.
    Popular subjects are left to adaptive execution, which splits their rows over several tasks.
    """
    ids = {c: dictionary.where(f"as_{c}").select(F.col("term").alias(c), F.col("id").alias(name)) for c, name in zip((S, P, O), IDS)}
    popular = F.col(O).isin(hot_keys(df, O))
    near, far = F.coalesce(popular, F.lit(True)), ~F.coalesce(popular, F.lit(True))
    df = df.where(near).join(F.broadcast(ids[O].where(popular)), O, "left") \
        .unionByName(df.where(far).join(ids[O], O, "left"))
    df = df.join(ids[S], S, "left")
    df = df.join(F.broadcast(ids[P]) if small_enough_to_broadcast(df.sparkSession, ids[P]) else ids[P], P, "left")
    return df.select(S, P, O, *IDS)


def write_numeric_dump(df: DataFrame, path: str) -> DataFrame:
    """Write ``<path>/triples.tsv``, three ids per row, and ``<path>/dictionary.parquet``, each term with its id.

    Both folders must be new.  Returns the rows of ``df`` with their ids.
    """
    spark, place = df.sparkSession, f"{path.rstrip('/')}/dictionary.parquet"
    term_dictionary(df).write.parquet(place, compression="zstd")
    encoded, _, _ = materialize(encode_terms(df, spark.read.parquet(place)), "encoded-rows")
    write_tsv_triples(encoded, f"{path.rstrip('/')}/triples.tsv", compression="gzip", columns=IDS)
    return encoded
