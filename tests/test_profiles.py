"""Profiles without exact SQL: estimates within bounds, and checks against plain Python."""

import math
import re
from collections import Counter

import duckdb

from tripleslice.jobs import profiles as J
from tripleslice.jobs import subsets
from tripleslice.operators.quality import label_table
from helpers import triples_df


def rows_of(folder):
    return duckdb.sql(f"SELECT subject, predicate, object FROM '{folder}/kg_triples.parquet'").fetchall()


def test_approx_distinct_subjects_within_five_percent(spark, small):
    exact = {}
    for s, p, o in rows_of(small):
        if p is not None and s is not None:
            exact.setdefault(p, set()).add(s)
    got = dict(tuple(r) for r in J.approx_distinct_subjects_per_predicate(spark, small).collect())
    preds = {p for _, p, _ in rows_of(small) if p is not None}
    assert set(got) == preds
    for p, est in got.items():
        n = len(exact.get(p, ()))
        assert abs(est - n) <= 0.05 * n


def test_object_degree_quantiles_within_rank_error(spark, small):
    degrees = sorted(Counter(o for _, _, o in rows_of(small) if o is not None).values())
    n = len(degrees)
    got = dict(tuple(r) for r in J.approx_object_degree_quantiles(spark, small).collect())
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    for q, d in got.items():
        rank = math.ceil(q * n)
        tol = max(1, int(0.01 * n))
        window = degrees[max(0, rank - 1 - tol): rank + tol]
        assert d in window


def test_sample_is_a_sub_bag_with_per_predicate_rate(spark, small):
    rows = rows_of(small)
    sample = [tuple(r) for r in subsets.sample_triples_per_predicate(spark, small).collect()]
    full = Counter(rows)
    for r, c in Counter(sample).items():
        assert c <= full[r]
    per_pred = Counter(p for _, p, _ in rows)
    kept = Counter(p for _, p, _ in sample)
    for p, n in per_pred.items():
        assert abs(kept[p] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_term_variant_collisions_against_python(spark, small):
    terms = {t for r in rows_of(small) for t in r if t is not None}
    groups = Counter(re.sub(r"^\s+|\s+$", "", t).translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                                           "abcdefghijklmnopqrstuvwxyz")) for t in terms)
    expected = {k: v for k, v in groups.items() if v >= 2}
    assert dict(tuple(r) for r in J.term_variant_collisions(spark, small).collect()) == expected


def test_validate_triples_on_made_up_rows(spark):
    # deliberately broken terms, made up for the test
    df = triples_df(spark, [
        ("<x:a>", "<x:p>", "<x:b>"), (None, "<x:p>", "<x:b>"), (" <x:a>", "<x:p>", '"ok"@en'),
        ('"lit"', "_:p", "bare"), ("_:b", "<x:p>", '"open'), ("<x:a>", "<x:p>", '"t"^^<x:int>'),
    ])
    from tripleslice.operators.quality import validate_triples

    got = sorted(((r["subject"], r["problem"]) for r in validate_triples(df).collect()), key=repr)
    assert got == sorted([(None, "null_term"), (" <x:a>", "space"), (" <x:a>", "bad_subject"),
                          ('"lit"', "bad_subject"), ('"lit"', "bad_predicate"), ('"lit"', "bad_object"),
                          ("_:b", "bad_object")], key=repr)


def test_label_table_decodes_escapes(spark):
    # labels with escapes, made up for the test
    df = triples_df(spark, [
        ("<kb:Q1>", "<rdfs:label>", '"a\\"b\\\\n\\tc\\u00e9\\U0001F600"@en-GB'),
        ("<kb:Q1>", "<rdfs:label>", '"plain"'),
        ("<kb:Q3>", "<rdfs:label>", '"\\uD83D\\uDE00\\u00e9"@en'),
        ("<kb:Q2>", "<rdfs:label>", '"x"@EN'),
        ("<kb:Q2>", "<rdfs:label>", '"x"@EN'),
    ])
    got = sorted(tuple(r) for r in label_table(df, "kb:Q", "<rdfs:label>").collect())
    assert got == [("<kb:Q1>", "en-GB", 'a"b\\n\tcé\U0001F600'), ("<kb:Q2>", "EN", "x"), ("<kb:Q3>", "en", "\U0001F600é")]


def test_triples_dealt_over_tasks_are_grouped_exactly(spark, monkeypatch):
    from tripleslice.operators import profile

    monkeypatch.setattr(profile, "GROUP_BYTES", 2000)
    rows = [(f"s{i}", "p", "o") for i in range(300)] + [("s1", "p", "o")] + [("hub", "p", None)] * 200
    df = spark.createDataFrame(rows, "subject string, predicate string, object string")
    assert sorted(map(tuple, profile.distinct_triples(df).collect()), key=repr) == sorted(set(rows), key=repr)
    assert {tuple(r) for r in profile.duplicate_triples(df).collect()} == {("s1", "p", "o", 2), ("hub", "p", None, 200)}
    for found in (profile.distinct_triples(df), profile.duplicate_triples(df)):
        assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
