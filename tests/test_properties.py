"""Properties on small random graphs: filter laws, idempotence, and traversals against plain Python."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from helpers import bag, triples_df
from tripleslice.operators import filters as flt
from tripleslice.plans import hierarchy as H

NODES = ["<kg:Q1>", "<kg:Q2>", "<kg:Q3>", "<kg:st/1>", "<kg:ref/1>", "<ext:a>", "_:b"]
OBJECTS = NODES + ['"x"@en', '"5"^^<xsd:int>', '"<b>"']
PREDICATES = ["<kg:d/p>", "<kg:d/q>", "<rdfs:label>"]

triple = st.tuples(st.sampled_from(NODES), st.sampled_from(PREDICATES), st.sampled_from(OBJECTS))
graphs = st.lists(triple, min_size=0, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def is_sub_bag(small, big):
    a, b = Counter(small), Counter(big)
    return all(b[k] >= v for k, v in a.items())


@SETTINGS
@given(graphs)
def test_layer_laws(spark, rows):
    df = triples_df(spark, rows)
    internal = flt.remove_externals(df, "kg:")
    external = flt.extract_externals(df, "kg:")
    assert bag(internal.unionByName(external)) == bag(flt.remove_literals(df))
    assert not set(bag(internal)) & set(bag(external))
    kept = flt.match_triples(df, predicates=["<kg:d/p>"])
    dropped = flt.match_triples(df, exclude_predicates=["<kg:d/p>"])
    assert bag(kept.unionByName(dropped)) == bag(df)


edges = st.lists(st.tuples(st.sampled_from("abcdefg"), st.sampled_from("abcdefg")), min_size=0, max_size=14)


@SETTINGS
@given(edges, st.sampled_from("abcdefg"))
def test_closure_agrees_with_python(spark, pairs, seed):
    df = triples_df(spark, [(s, "sub", o) for s, o in pairs])
    down = brute.adjacency((o, s) for s, o in pairs)
    reach = set()
    frontier = set(down.get(seed, ()))
    while frontier:
        reach |= frontier
        frontier = {n for f in frontier for n in down.get(f, ())} - reach
    expected = sorted(reach - {seed})
    assert sorted(r[0] for r in H.transitive_subjects(df, "sub", [seed]).collect()) == expected
