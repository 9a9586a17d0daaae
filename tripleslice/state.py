"""Folders for saved progress and stored results that outlive a session.

Such a folder is found again by a later session because its name follows from what it belongs to:
the job, its parameters and, where a result must not survive a change of its input, the input's files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from .model import work_root


def lasting_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, without the part that Spark makes anew for each session."""
    return work_root(spark).rstrip("/").rsplit("/", 1)[0]


def state_folder(spark: SparkSession, job: str, *belongs_to: object) -> str:
    """The lasting folder of a job's state; equal arguments give the same folder in every session."""
    return f"{lasting_root(spark)}/state/{job}-{hashlib.sha256(repr(belongs_to).encode()).hexdigest()[:20]}"


def file_versions(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and time of change of every file under ``path``: they differ once the data was written again."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(place, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(found)


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file rather than a folder to which files can be added."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isFile()
