"""Check facts against constraints on their properties and list the triples that break them.

Constraints are a parameter, so a data team can keep its own list.  The facts that any constraint
looks at are read from the dump once.  Popular subjects and values are joined apart from the
others, so none of them fills a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import ENTITY, O, P, S
from ..operators.skew import split_hot_join
from . import frontier as fr
from .hierarchy import class_instances

KINDS = ("single", "unique", "value_type", "requires")


class Constraint(NamedTuple):
    """A rule for the facts of one property.

    * ``single``: a subject has at most one value.
    * ``unique``: no two subjects share a value.
    * ``value_type``: every value is an instance of the class ``other`` or of a class below it.
    * ``requires``: every subject also has a value of the property ``other``.
    """

    kind: str
    predicate: str
    other: str | None = None


def _sharing(facts: DataFrame, key: str, value: str) -> DataFrame:
    """Facts whose ``key`` stands with several different terms in ``value``."""
    several = facts.groupBy(F.col(key).alias("shared")).agg(F.min(value).alias("least"), F.max(value).alias("most")) \
        .where("least <> most").select("shared")
    return split_hot_join(facts, several, key, "shared", "left_semi")


def constraint_violations(df: DataFrame, constraints: Sequence[Constraint], subclass_predicate: str,
                          instance_predicate: str) -> DataFrame:
    """``(constraint, subject, predicate, object)``: each triple that takes part in a violation, once per kind.

    Rows with a null term are left out and repeated rows count once.
    """
    for rule in constraints:
        if rule.kind not in KINDS or (rule.other is None) != (rule.kind in ("single", "unique")):
            raise ValueError(f"not a constraint: {rule}")
    if not constraints:
        raise ValueError("no constraints to check")
    properties = {c.predicate for c in constraints} | {c.other for c in constraints if c.kind == "requires"}
    facts, _, _ = fr.materialize(
        df.where(F.col(P).isin(sorted(properties))).select(S, P, O).dropna().distinct(), "constrained-facts")
    instances = {c: class_instances(df, subclass_predicate, instance_predicate, [c])
                 for c in {rule.other for rule in constraints if rule.kind == "value_type"}}

    def violations(rule: Constraint) -> DataFrame:
        of = facts.where(F.col(P) == rule.predicate)
        if rule.kind == "single":
            return _sharing(of, S, O)
        if rule.kind == "unique":
            return _sharing(of, O, S)
        if rule.kind == "value_type":
            return split_hot_join(of, instances[rule.other], O, ENTITY, "left_anti")
        holders = facts.where(F.col(P) == rule.other).select(F.col(S).alias("holder")).distinct()
        return split_hot_join(of, holders, S, "holder", "left_anti")

    found = [violations(rule).select(F.lit(rule.kind).alias("constraint"), S, P, O) for rule in dict.fromkeys(constraints)]
    # Only rules of one kind for one property can name the same triple twice.
    repeated = len({(c.kind, c.predicate) for c in constraints}) < len(found)
    every = reduce(DataFrame.unionByName, found)
    return every.distinct() if repeated else every
