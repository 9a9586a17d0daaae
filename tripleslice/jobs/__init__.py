"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir/<name>.parquet`` and returns the result DataFrame without running
it.  The vocabulary of the knowledge base these jobs target is in
:mod:`tripleslice.jobs.vocabulary`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump's triple table."""
    return table(spark, tables_dir, "kg_triples").select("subject", "predicate", "object")
