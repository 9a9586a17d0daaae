"""Constraint checks on a small graph made up for the test, against the violations listed by hand."""

import pytest
from helpers import bag, triples_df

from tripleslice.plans.constraints import Constraint, constraint_violations

GRAPH = [
    ("town", "sub", "place"), ("place", "sub", "town"), ("t1", "is", "town"), ("_:t2", "is", "place"), ("x", "is", "other"),
    ("a", "born", "t1"), ("b", "born", "_:t2"), ("c", "born", "x"), ("d", "born", '"t1"'), ("d", "born", '"t1"'), ("e", "born", None),
    ("a", "id", "1"), ("a", "id", "1"), ("b", "id", "2"), ("b", "id", "3"), ("c", "id", "3"), (None, "id", "1"),
    ("a", "date", "d1"), ("a", "sex", "s"), ("b", "date", "d2"), ("b", "sex", None),
]
RULES = [Constraint("single", "id"), Constraint("unique", "id"), Constraint("value_type", "born", "place"), Constraint("requires", "date", "sex")]
BROKEN = [
    ("single", "b", "id", "2"), ("single", "b", "id", "3"), ("unique", "b", "id", "3"), ("unique", "c", "id", "3"),
    ("value_type", "c", "born", "x"), ("value_type", "d", "born", '"t1"'), ("requires", "b", "date", "d2"),
]


def test_each_kind_lists_its_violations_once(spark):
    graph = triples_df(spark, GRAPH)
    assert bag(constraint_violations(graph, RULES, "sub", "is")) == sorted(BROKEN, key=repr)
    # a second rule of one kind for one property adds no second row for the same triple
    more = [*RULES, Constraint("requires", "date", "id"), Constraint("requires", "date", "born"), Constraint("value_type", "born", "town")]
    assert bag(constraint_violations(graph, more, "sub", "is")) == sorted(BROKEN, key=repr)


def test_no_facts_and_wrong_rules(spark):
    assert constraint_violations(triples_df(spark, []), RULES, "sub", "is").count() == 0
    for rules in ([], [Constraint("several", "id")], [Constraint("requires", "id")], [Constraint("single", "id", "x")]):
        with pytest.raises(ValueError):
            constraint_violations(triples_df(spark, GRAPH), rules, "sub", "is")
