"""Intermediate tables and size-checked joins shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..model import fresh_path

BROADCAST_BYTES = 8 << 20


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: later jobs reuse it and survive lost executors."""
    return counted(df, name)[0]


def counted(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Like :func:`staged`, with the row count, observed during the write."""
    path, seen = fresh_path(df.sparkSession, name), Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get["rows"]


def join_narrow(df: DataFrame, narrow: DataFrame, rows: int, on: str, how: str = "inner", row_bytes: int = 32) -> DataFrame:
    """Join a staged table of counted rows: broadcast when they fit in 8 MB, else shuffled (adaptive joins split hot keys)."""
    return df.join(F.broadcast(narrow) if rows * row_bytes <= BROADCAST_BYTES else narrow, on, how)


def packed(df: DataFrame) -> Column:
    """The whole row as a struct named ``row``, so that columns an operator adds can't overwrite the caller's."""
    return F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns]).alias("row")


def unpacked(df: DataFrame, **added: Column) -> list[Column]:
    """The columns of ``df`` out of a packed row, then the added ones; an added column replaces one of the same name."""
    names = {name.lower() for name in added}
    return [*[F.col("row").getField(c).alias(c) for c in df.columns if c.lower() not in names], *[c.alias(n) for n, c in added.items()]]
