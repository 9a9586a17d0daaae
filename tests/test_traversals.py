"""Closures, instances, paths, reachability, components and redirects, against plain-Python searches."""

import duckdb
from helpers import triples_df

import brute
from tripleslice.jobs import graph as G
from tripleslice.plans import components as C
from tripleslice.plans import frontier as fr
from tripleslice.plans import hierarchy as H

TAXONOMY = [
    ("B", "sub", "A"), ("C", "sub", "A"), ("D", "sub", "B"), ("D", "sub", "C"), ("E", "sub", "D"), ("A", "sub", "E"),
    ("F", "sub", "F"), ("G", "sub", "F"), ("i0", "type", "A"), ("i1", "type", "B"), ("i2", "type", "D"),
    ("i2", "type", "E"), ("i3", "type", "G"), ("i4", "type", "A"), ("i4", "type", "C"),
]

PATHS = [("1", "a", "2"), ("1", "a", "2"), ("1", "a", "3"), ("2", "a", "4"), ("3", "a", "4"), ("4", "a", "6"),
         ("4", "b", "6"), ("2", "a", "5"), ("5", "a", "7"), ("7", "a", "6"), ("4", "a", "1"), ("8", "a", "1")]


def ents(df):
    return sorted(r[0] for r in df.collect())


def test_transitive_subjects_with_cycles(spark):
    df = triples_df(spark, TAXONOMY)
    assert ents(H.transitive_subjects(df, "sub", ["A"])) == ["B", "C", "D", "E"]
    assert ents(H.transitive_subjects(df, "sub", ["A", "B"])) == ["C", "D", "E"]
    assert ents(H.transitive_subjects(df, "sub", ["F"])) == ["G"]
    assert ents(H.transitive_subjects(df, "sub", ["Z"])) == []


def test_instances_of_subclasses(spark):
    df = triples_df(spark, TAXONOMY)
    assert ents(H.instances_of_subclasses(df, "sub", "type", ["A"])) == ["i1", "i2", "i4"]
    assert ents(H.instances_of_subclasses(df, "sub", "type", ["A"], include_seeds=True)) == ["i0", "i1", "i2", "i4"]
    classes = spark.createDataFrame([("D",), ("E",)], "entity string")
    assert ents(H.instances_of(df, "type", classes)) == ["i2"]


def test_cycles_ancestors_depths(spark):
    df = triples_df(spark, TAXONOMY)
    assert ents(H.cycle_members(df, "sub")) == ["A", "B", "C", "D", "E", "F"]
    pairs = set(tuple(r) for r in H.ancestor_pairs(df, "sub").collect())
    assert ("A", "A") in pairs and ("G", "F") in pairs and ("F", "F") in pairs and ("G", "G") not in pairs
    depth = dict(tuple(r) for r in H.depth_levels(df, "sub", "A").collect())
    assert depth == {"A": 0, "B": 1, "C": 1, "D": 2, "E": 3}
    counts = dict(tuple(r) for r in H.transitive_instance_counts(df, "sub", "type").collect())
    assert counts["A"] == 4 and counts["F"] == 1 and counts["G"] == 1


def _graph(data):
    con = duckdb.connect()
    rows = con.execute(f"SELECT subject, predicate, object FROM '{data}/kg_triples.parquet'").fetchall()
    req = con.execute(f"SELECT request_id, source, target, max_hops FROM '{data}/path_requests.parquet'").fetchall()
    sets = con.execute(f"SELECT set_name, entity FROM '{data}/entity_sets.parquet'").fetchall()
    return rows, req, sets


def test_path_jobs_match_brute_force(spark, small):
    rows, req, _ = _graph(small)
    labelled = {r for r in rows if None not in r}
    expected_paths, expected_lengths = set(), {}
    for rid, s, t, mx in req:
        d, paths = brute.all_shortest_paths(labelled, s, t, mx)
        if d is not None:
            expected_lengths[rid] = d
            expected_paths |= {(rid, s, t, d, p) for p in paths}
    assert set(tuple(r) for r in G.shortest_path(spark, small).collect()) == expected_paths
    assert dict(tuple(r) for r in G.shortest_path_lengths(spark, small).collect()) == expected_lengths


def test_reachability_jobs_match_brute_force(spark, small):
    rows, _, sets = _graph(small)
    seeds = {e for n, e in sets if n == "countries" and e is not None}
    adj = brute.adjacency((s, o) for s, p, o in rows if s is not None and o is not None
                          and (o.startswith("<") or o.startswith("_:")))
    assert dict(tuple(r) for r in G.reachable_from_seeds(spark, small).collect()) == brute.bfs_dist(adj, list(seeds))
    full = brute.adjacency((s, o) for s, p, o in rows if None not in (s, p, o))
    expected = {}
    for a in seeds:
        dist = brute.bfs_dist(full, [a])
        for b in seeds:
            if a != b and b in dist:
                expected[(a, b)] = dist[b]
    got = {(r["source"], r["target"]): r["hops"] for r in G.pairwise_seed_distances(spark, small).collect()}
    assert got == expected


def test_components_and_redirects_match_brute_force(spark, small):
    rows, _, _ = _graph(small)
    item, fact = "<http://kb.example.org/entity/Q", "<http://kb.example.org/prop/direct/P"
    edges = [(s, o) for s, p, o in rows if s and p and o and s.startswith(item) and p.startswith(fact) and o.startswith(item)]
    assert dict(tuple(r) for r in G.item_components(spark, small).collect()) == brute.components(edges)
    same = [(s, o) for s, p, o in rows if p == "<http://www.w3.org/2002/07/owl#sameAs>" and s and o
            and s.startswith(item) and o.startswith(item)]
    got = {r[0]: (r[1], r[2]) for r in G.resolve_redirects(spark, small).collect()}
    assert got == brute.resolve(set(same))


def test_redirect_chains_with_forks_and_cycles(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("x", "y"), ("x", "z"), ("w", "x"), ("p", "q"), ("q", "p"), ("r", "p")],
        "src string, dst string")
    got = {r[0]: (r[1], r[2]) for r in C.resolve_chains(edges).collect()}
    assert got == {"a": ("c", 2), "b": ("c", 1), "x": (None, None), "w": (None, None),
                   "p": (None, None), "q": (None, None), "r": (None, None)}


def test_components_on_a_long_chain(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("z1", "z2")]
    edges = spark.createDataFrame(chain, "src string, dst string")
    got = dict(tuple(r) for r in C.connected_components(edges).collect())
    assert got == brute.components(chain)


def test_resumable_closure_survives_stops(spark, tmp_out):
    from tripleslice.plans.resumable import resumable_subclasses

    df = triples_df(spark, TAXONOMY + [("H", "sub", "G"), ("I", "sub", "H")])
    state = f"{tmp_out}/closure"
    assert resumable_subclasses(df, "sub", "F", state, stop_after=1).count() == 0
    assert resumable_subclasses(df, "sub", "F", state, stop_after=1).count() == 0
    assert ents(resumable_subclasses(df, "sub", "F", state)) == ["G", "H", "I"]
    assert ents(resumable_subclasses(df, "sub", "F", state)) == ["G", "H", "I"]


CHAIN = [(f"<x:{i}>", "<x:p>", f"<x:{i + 1}>") for i in range(5)] + [("<x:0>", "<x:p>", f"<x:leaf{i}>") for i in range(300)]


def _edge_buckets(monkeypatch):
    """Make edge buckets small; the list returned gets the number of buckets of every edge table written after."""
    found, write = [], fr.materialize

    def counted(df, name="level", partition_by=None):
        table = write(df, name, partition_by)
        if partition_by:
            found.append(table[0].select(partition_by).distinct().count())
        return table

    monkeypatch.setattr(fr, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(fr, "materialize", counted)
    return found
