"""Versioned Parquet tables: each write adds a complete new version; readers see the latest.

A version is a folder ``<root>/v=<n>`` written through Spark's commit protocol,
so it holds a ``_SUCCESS`` marker only once complete.  Readers take the highest
complete version, so a failed or interrupted write is never seen and a rerun
simply writes the next version.  Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, root: str, complete_only: bool) -> list[int]:
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not complete_only or fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the versions under ``root`` that finished writing."""
    return _versions(spark, root, complete_only=True)


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    versions = complete_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/v={versions[-1]}")


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version under ``root`` and return that version, read back."""
    spark = df.sparkSession
    versions = _versions(spark, root, complete_only=False)  # an unfinished folder keeps its number
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{root.rstrip('/')}/v={nxt}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
