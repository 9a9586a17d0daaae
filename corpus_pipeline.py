"""Prepare a text corpus for training: filter, deduplicate, mix and tokenize ``documents``.

Every stage takes ``(spark, docs, tables_dir)`` and works on what its predecessor kept.
Stages are written to the shared work folder and read again, so a lost executor costs
at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleslice.llm import bpe, jobs, line_dedup, near_duplicates, quality, source_mix
from tripleslice.llm.tables import counted, join_narrow, staged

#: Similarity in a hundred from which documents count as near duplicates.
ALIKE = 80


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, jobs.table(spark, tables_dir, "labels"), jobs.GOOD_QUALITY)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; one document keeps each line."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows that share an id stay while one of their texts has no copy."""
    found = near_duplicates.near_duplicates(docs, percent=ALIKE)
    copies, n_copies = counted(found.groupBy("doc_id").agg(F.max("kept").alias("kept")).where(~F.col("kept")).select("doc_id"), "copies")
    return join_narrow(docs, copies, n_copies, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample whose source, language and topic shares meet the target weights."""
    mixed = source_mix.mix_sources(docs, source_mix.layout_topic(F.col("text")))
    return mixed.where("mix_sampled").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the text decoded from them."""
    return bpe.round_trip(docs, jobs.tokenizer_path()).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, one after another."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
