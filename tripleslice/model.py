"""Schemas, entity sets and session-level storage helpers shared by every operator.

A knowledge graph is held as one DataFrame of three string columns, ``subject``,
``predicate`` and ``object``, with terms written as in N-Triples (IRIs in angle
brackets, literals in double quotes, blank nodes as ``_:name``).  Every operator
maps such a DataFrame to another DataFrame, so operators chain with
``DataFrame.transform`` and nothing has to fit on the driver.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, P, O = "subject", "predicate", "object"

TRIPLES = T.StructType(
    [
        T.StructField(S, T.StringType(), True),
        T.StructField(P, T.StringType(), True),
        T.StructField(O, T.StringType(), True),
    ]
)

ENTITY = "entity"
ENTITIES = T.StructType([T.StructField(ENTITY, T.StringType(), True)])


def triples_only(df: DataFrame) -> DataFrame:
    """Project a DataFrame to the three triple columns, in their standard order."""
    return df.select(S, P, O)


def iri_prefix(prefix: str) -> str:
    """Normalise a namespace prefix to the form a term starts with: ``<`` + prefix.

    Callers may pass ``http://x/`` or ``<http://x/``; both give ``<http://x/``.
    """
    return prefix if prefix.startswith("<") else "<" + prefix


def starts_with_any(column: Column | str, prefixes: Iterable[str]) -> Column:
    """OR of ``startswith`` tests; each one is pushed down to Parquet scans.

    An empty collection gives a constant false, so no row qualifies.
    """
    c = F.col(column) if isinstance(column, str) else column
    test = F.lit(False)
    for p in prefixes:
        test = test | c.startswith(p)
    return test


def entity_frame(spark: SparkSession, entities, column: str = ENTITY) -> DataFrame:
    """Turn a Python collection or a one-column DataFrame into a distinct entity set.

    Nulls are removed, because a null key never matches in a semi-join but would
    survive an anti-join.
    """
    if isinstance(entities, DataFrame):
        first = entities.columns[0]
        df = entities.select(F.col(first).cast("string").alias(column))
    else:
        if isinstance(entities, str):
            entities = [entities]
        rows = [(e,) for e in dict.fromkeys(entities) if e is not None]
        df = spark.createDataFrame(rows, T.StructType([T.StructField(column, T.StringType(), True)]))
    return df.where(F.col(column).isNotNull()).distinct()


def entity_set_from_table(entity_sets: DataFrame, set_name: str) -> DataFrame:
    """Distinct non-null members of one named set of an ``entity_sets`` table."""
    return (
        entity_sets.where(F.col("set_name") == set_name)
        .select(F.col("entity").alias(ENTITY))
        .where(F.col(ENTITY).isNotNull())
        .distinct()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder that jobs use for checkpoints and intermediate tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``).  When it
    is unset and Spark runs in local mode, a fresh folder is made for this
    session; on a cluster an unset directory is an error, because a folder on one
    machine is not visible to the executors of another.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripleslice-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def broadcast_limit(spark: SparkSession) -> int:
    """Largest side, in bytes, that operators broadcast: the session's join threshold."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760") or "10485760"
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)


def measured_size(df: DataFrame, columns: Iterable[str] | None = None) -> tuple[int, int]:
    """Row count and approximate byte size of a (materialised) DataFrame, in one pass."""
    cols = list(columns) if columns is not None else df.columns
    length = F.lit(0)
    for c in cols:
        length = length + F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)) + F.lit(8)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(length), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def small_enough_to_broadcast(spark: SparkSession, df: DataFrame, columns: Iterable[str] | None = None) -> bool:
    """Whether ``df`` measures under the broadcast threshold (one aggregation job)."""
    limit = broadcast_limit(spark)
    if limit <= 0:
        return False
    _, size = measured_size(df, columns)
    return size <= limit


def semi_join(df: DataFrame, keys: DataFrame, left_on: str | list[str], right_on: str | list[str] | None = None,
              how: str = "left_semi", broadcast_keys: bool | None = None) -> DataFrame:
    """Semi- or anti-join ``df`` to a key set, keeping ``df``'s columns and multiplicities.

    ``broadcast_keys`` is decided by the caller from a measured size; ``None``
    leaves the choice to the optimizer and adaptive execution, which splits
    skewed partitions of ``df`` at run time.
    """
    lcols = [left_on] if isinstance(left_on, str) else list(left_on)
    rcols = lcols if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    renamed = keys.select(*[F.col(r).alias(f"__k{i}") for i, r in enumerate(rcols)])
    if broadcast_keys:
        renamed = F.broadcast(renamed)
    cond = None
    for i, lc in enumerate(lcols):
        term = df[lc] == renamed[f"__k{i}"]
        cond = term if cond is None else cond & term
    return df.join(renamed, cond, how).select(*df.columns)
