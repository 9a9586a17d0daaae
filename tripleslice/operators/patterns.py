"""Matches of several connected triple patterns, as graph queries ask for them.

A pattern is ``(subject, predicate, object)``; each position is a term or a variable written
``?name``, which stands for the same term wherever it occurs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import O, P, S

Pattern = tuple[str, str, str]


def variables(pattern: Pattern) -> dict[str, str]:
    """Each variable of a pattern, with the first column where it stands."""
    return {v[1:]: c for c, v in reversed(list(zip((S, P, O), pattern))) if v.startswith("?")}


def _fits(pattern: Pattern) -> Column:
    """True for the rows that match a pattern on its own; nulls match nothing."""
    places = variables(pattern)
    tests = [F.col(c).isNotNull() & (F.col(c) == F.col(places[v[1:]])) if v.startswith("?") else F.col(c) == v
             for c, v in zip((S, P, O), pattern)]
    return F.coalesce(reduce(and_, tests), F.lit(False))


def join_order(patterns: Sequence[Pattern], counts: Sequence[int]) -> list[Pattern]:
    """The pattern with the fewest rows first, then always the smallest of those that share a variable with the ones before."""
    waiting = sorted(zip(counts, map(tuple, patterns)))
    order, known = [], set()
    while waiting:
        linked = [w for w in waiting if not order or known & variables(w[1]).keys()]
        if not linked:
            raise ValueError(f"no variable connects {[p for _, p in waiting]} with the other patterns")
        waiting.remove(linked[0])
        order.append(linked[0][1])
        known |= variables(linked[0][1]).keys()
    return order


def match_patterns(df: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """One row per distinct choice of terms for the variables that makes every pattern a row of ``df``.

    Columns are the variables, in the order in which the patterns name them.  Patterns must be connected
    through shared variables; one without variables only has to be a row.  One scan counts the rows that
    fit each pattern; the joins then start with the fewest, whatever the order given.
    """
    names = list(dict.fromkeys(v[1:] for p in patterns for v in p if v.startswith("?")))
    if not names:
        raise ValueError("the patterns have no variable")
    counts = df.agg(*[F.count_if(_fits(p)) for p in patterns]).first()
    order = join_order(*zip(*[(p, n) for p, n in zip(patterns, counts) if variables(p)]))
    found = None
    for pattern in order:
        rows = df.where(_fits(pattern)).select(*[F.col(c).alias(v) for v, c in variables(pattern).items()]).distinct()
        found = rows if found is None else found.join(rows, [v for v in found.columns if v in rows.columns])
    return (found if all(counts) else found.limit(0)).select(*names)
