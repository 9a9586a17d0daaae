"""PageRank against a direct solution of its equations."""

import numpy as np
import pytest

from tripleslice.jobs import graph, subsets
from tripleslice.plans.ranking import page_rank


def solved(links, damping=0.85):
    links = {(a, b) for a, b in links if a is not None and b is not None}
    items = sorted({x for link in links for x in link})
    at, n = {x: i for i, x in enumerate(items)}, len(items)
    moves = np.zeros((n, n))
    for a, b in links:
        moves[at[b], at[a]] = 1
    leaving = moves.sum(axis=0)
    moves = np.where(leaving > 0, moves / np.maximum(leaving, 1), 1 / n)
    return dict(zip(items, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


def test_ranks_solve_the_equations(spark):
    #: Made-up links: a cycle, a self-link, repeated and null links, and nodes that no link leaves.
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "c"), ("a", "b"), ("d", "a"), ("d", "end"), ("e", "end"), (None, "a"), ("f", None)]
    found = {r.item: r.rank for r in page_rank(spark.createDataFrame(links, "src string, dst string")).collect()}
    assert found == pytest.approx(solved(links), abs=1e-8) and sum(found.values()) == pytest.approx(1)
    assert not page_rank(spark.createDataFrame([], "src string, dst string")).collect()


def test_item_ranks_of_the_small_dump(spark, small):
    links = [tuple(r) for r in subsets.distinct_item_edges(spark, small).select("subject", "object").collect()]
    found = {r.item: r.rank for r in graph.item_pagerank(spark, small).collect()}
    assert found == pytest.approx(solved(links), abs=1e-8)
