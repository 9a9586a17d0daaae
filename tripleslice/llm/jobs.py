"""The corpus operators applied to a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, reads whole tables and returns one row per
document or vector.  Texts are replaced by digests, so results can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, centroid_clusters, fill_in_middle, license_scan, line_dedup, near_duplicates, nearest, pivot_index, quality,
               sharding, source_mix, token_counts)

SHARDS = 40
GOOD_QUALITY = 0.3
#: Tokens that fit into one training sequence.
SEQUENCE_TOKENS = 4096


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file, by default the byte-level BPE, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and rights notices that each document names."""
    return license_scan.license_report(license_scan.detect_licenses(table(spark, tables_dir, "documents")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal documents, and which document of each group stays."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fifth."""
    scores = quality.quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability of every document under tempered source, language and topic shares."""
    docs = table(spark, tables_dir, "documents")
    return source_mix.mix_sources(docs, source_mix.layout_topic(F.col("text"))).drop("text", "n_chars")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document, lines dropped as boilerplate, and a digest of what stays."""
    return line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents")) \
        .select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    return bpe.round_trip(table(spark, tables_dir, "documents"), tokenizer_path()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), _sha256("text").alias("decoded_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; shard row counts differ by at most one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal vectors within each label."""
    return pivot_index.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a training sequence."""
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def middle_filling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-middle form of every document, with digests of the output and of the text restored from it."""
    moved = fill_in_middle.fill_in_middle(table(spark, tables_dir, "documents"))
    return moved.withColumns({"restored_sha256": F.sha2(fill_in_middle.restored("output", "form").cast("binary"), 256),
                              "output_sha256": _sha256("output")}) \
        .select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector, with the summed distances of its cluster and of all."""
    return centroid_clusters.cluster_report(*centroid_clusters.cluster_vectors(table(spark, tables_dir, "embeddings")))
