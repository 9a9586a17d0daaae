"""Jobs that store their subset return the rows that the plain operators give, also when they replace an earlier output."""

import os

import pytest
from helpers import bag

from tripleslice.jobs import graph, hierarchy, programs, statements, subsets

JOBS = [subsets.simple_triple_filter, subsets.remove_literals, subsets.remove_externals, subsets.extract_externals, subsets.extract_labelings,
        subsets.extract_literals_no_labelings, subsets.extract_fact_to_items, subsets.extract_contextual_facts,
        subsets.remove_non_item_contextuals, statements.statement_rank_filter, hierarchy.instance_of_subclass]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_stored_rows_are_the_subset(spark, data_dir, small, job):
    odd = f"{data_dir}/odd"  # tables with nulls and repeated rows, where there are any
    tables = odd if os.path.isdir(odd) else small
    assert bag(getattr(programs, job.__name__)(spark, tables)) == bag(job(spark, tables))


def test_stored_paths_replace_earlier_ones(spark, small):
    expected = bag(graph.shortest_path(spark, small))
    assert bag(programs.shortest_path(spark, small)) == expected == bag(programs.shortest_path(spark, small))
