"""A subclass closure that survives being stopped: each round is saved as a table.

Round ``k`` writes the nodes first reached at depth ``k`` to a fresh folder
``<state>/level=<k>/attempt=<id>``; Spark's commit protocol writes the
``_SUCCESS`` marker only after the whole round is in place, so an attempt
without it is a round that did not finish and is ignored.  A rerun lists the
finished rounds, rebuilds the visited set from them and continues with the last
one as its frontier.  When a round adds nothing, the entity set is written to
``<state>/result``; partial output of a stopped run is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import ENTITY, O, P, S
from . import frontier as fr


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _attempts(spark, folder: str) -> list[str]:
    """Attempt folders under ``folder`` that finished writing, sorted by name."""
    if not _exists(spark, folder):
        return []
    fs, jpath = _fs(spark, folder)
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(
        st.getPath().toString() for st in fs.listStatus(jpath)
        if st.getPath().getName().startswith("attempt=") and fs.exists(Path(st.getPath(), "_SUCCESS"))
    )


def _write_attempt(df: DataFrame, folder: str) -> str:
    path = f"{folder}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def finished_levels(spark, state: str) -> list[str]:
    """One finished attempt folder per depth, in depth order, stopping at the first gap."""
    out = []
    k = 0
    while True:
        done = _attempts(spark, f"{state}/level={k}")
        if not done:
            return out
        out.append(done[0])
        k += 1


def resumable_subclasses(df: DataFrame, predicate: str, seed: str, state: str,
                         stop_after: int | None = None) -> DataFrame:
    """Nodes that reach ``seed`` through one or more ``predicate`` edges, seed excluded.

    Progress is kept under ``state``: each round writes its level to a fresh
    attempt folder, so a rerun never deletes what an earlier run wrote; a level
    counts once one attempt at it is complete.  ``stop_after`` ends the run after
    that many new rounds without a result (used to exercise a stop and restart).
    """
    spark = df.sparkSession
    schema = "node string"
    results = _attempts(spark, f"{state}/result")
    if results:
        return spark.read.parquet(results[0])
    edges = fr.prepare_edges(df.where(F.col(P) == predicate), O, S)  # object -> subject: walk downwards
    levels = finished_levels(spark, state)
    if not levels:
        levels = [_write_attempt(spark.createDataFrame([(seed,)], schema), f"{state}/level=0")]
    rounds = 0
    while True:
        frontier = spark.read.parquet(levels[-1])
        visited = spark.read.parquet(*levels)
        if frontier.limit(1).count() == 0:
            break
        nxt = fr.expand(frontier, edges, [], broadcast_frontier=False).join(visited, "node", "left_anti")
        levels.append(_write_attempt(nxt, f"{state}/level={len(levels)}"))
        rounds += 1
        if stop_after is not None and rounds >= stop_after:
            return spark.createDataFrame([], f"{ENTITY} string")
    reached = spark.read.parquet(*levels[1:]) if len(levels) > 1 else spark.createDataFrame([], schema)
    out = reached.where(F.col("node") != seed).select(F.col("node").alias(ENTITY)).distinct()
    return spark.read.parquet(_write_attempt(out, f"{state}/result"))
