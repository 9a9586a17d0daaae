"""Joins on skewed keys: heavy-hitter keys go through a broadcast join, the rest through a shuffle.

In a knowledge graph a few objects (a popular class, a shared reference node)
can hold a third of all rows.  A shuffle join sends every row of such a key to
one task.  :func:`split_hot_join` finds the heavy keys first with Spark's
frequent-items sketch (one pass over the key column, bounded output: at most
``1 / support`` candidates), joins the rows of those keys against a broadcast of
the matching slice of the other side, if that measures small, and joins every
other row with an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import small_enough_to_broadcast

DEFAULT_SUPPORT = 0.01


def hot_keys(df: DataFrame, column: str, support: float = DEFAULT_SUPPORT) -> list:
    """Keys of ``column`` that may hold more than ``support`` of the rows (a bounded superset)."""
    row = df.select(column).stat.freqItems([column], support).first()
    items = row[0] if row is not None else []
    return [k for k in (items or []) if k is not None]


def split_hot_join(big: DataFrame, other: DataFrame, big_col: str, other_col: str, how: str = "inner",
                   support: float = DEFAULT_SUPPORT) -> DataFrame:
    """``big.join(other, big[big_col] == other[other_col], how)`` with heavy keys of ``big`` kept off the shuffle.

    ``how`` is ``inner``, ``left_semi`` or ``left_anti``; the result has the same
    rows as the plain join.  ``other`` must have distinct column names from
    ``big`` apart from the key.
    """
    hot = hot_keys(big, big_col, support)
    if not hot:
        return _join(big, other, big_col, other_col, how, broadcast=False)
    is_hot = F.col(big_col).isin(hot)
    hot_rows = big.where(is_hot)
    cold_rows = big.where(~is_hot | F.col(big_col).isNull())
    hot_other = other.where(F.col(other_col).isin(hot))
    if how == "inner":
        small = small_enough_to_broadcast(big.sparkSession, hot_other)
    else:
        # One row per heavy key is enough here, and there are at most 1 / support of those.
        hot_other, small = hot_other.select(other_col).distinct(), True
    return _join(hot_rows, hot_other, big_col, other_col, how, broadcast=small).unionByName(
        _join(cold_rows, other.where(~F.col(other_col).isin(hot)), big_col, other_col, how, broadcast=False)
    )


def _join(left: DataFrame, right: DataFrame, lcol: str, rcol: str, how: str, broadcast: bool) -> DataFrame:
    r = right.withColumnRenamed(rcol, "__key") if rcol == lcol else right
    key = "__key" if rcol == lcol else rcol
    if broadcast:
        r = F.broadcast(r)
    joined = left.join(r, left[lcol] == r[key], how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*left.columns)
    return joined.drop(key) if rcol == lcol else joined
