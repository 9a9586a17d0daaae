"""Numeric dumps read back as the dump they came from; graph patterns match like nested loops over all rows."""

import itertools
import random

import pytest
from helpers import bag, triples_df
from pyspark.sql import functions as F

from tripleslice.jobs import exports
from tripleslice.operators.numbering import write_numeric_dump
from tripleslice.operators.patterns import join_order, match_patterns


def decoded(spark, path):
    """The rows of a numeric dump, from its files alone."""
    terms = {r.id: r.term for r in spark.read.parquet(f"{path}/dictionary.parquet").collect()}
    assert sorted(terms) == list(range(len(terms))) and len(set(terms.values())) == len(terms)
    lines = [r.value.split("\t") for r in spark.read.text(f"{path}/triples.tsv").collect()]
    return sorted((tuple(terms[int(i)] if i else None for i in line) for line in lines), key=repr)


def test_numeric_dump_reads_back(spark, tmp_out):
    #: Made-up rows: terms in several positions, repeated rows, nulls, the empty string, white space and near-equal terms.
    rows = [("a", "p", "b"), ("b", "p", "a"), ("p", "p", "p"), ("a", "p", "b"), ("", "p", " "), (None, "p", "x\t\n"), ("a", None, None),
            (None, None, None), ("é", "p", "é"), *[("hub", "p", f"o{i}") for i in range(50)]]
    found = write_numeric_dump(triples_df(spark, rows).repartition(5), tmp_out + "/new")
    assert bag(found.select("subject", "predicate", "object")) == decoded(spark, tmp_out + "/new") == sorted(rows, key=repr)


def test_every_term_of_the_dump_has_one_id(spark, small):
    found = exports.encode_numeric_dump(spark, small)
    assert bag(found.select("subject", "predicate", "object")) == bag(exports.triples(spark, small))
    pairs = found.select(F.inline(F.array(*[F.struct(F.col(c).alias("term"), F.col(f"{c}_id").alias("id")) for c in found.columns[:3]]))).distinct()
    n, terms, ids, unmatched = pairs.agg(F.count(F.lit(1)), F.count_distinct("term"), F.count_distinct("id"),
                                         F.count_if(F.col("term").isNull() != F.col("id").isNull())).first()
    assert terms == ids and n == terms + 1 and unmatched == 0  # one pair of nulls


def nested_loops(rows, patterns):
    names = list(dict.fromkeys(v for p in patterns for v in p if v.startswith("?")))
    found = set()
    for choice in itertools.product(sorted(set(rows), key=repr), repeat=len(patterns)):
        bound = {}
        if all(t is not None and (bound.setdefault(v, t) == t if v.startswith("?") else v == t)
               for row, pattern in zip(choice, patterns) for t, v in zip(row, pattern)):
            found.add(tuple(bound[n] for n in names))
    return sorted(found)


@pytest.mark.parametrize("patterns", [
    [("?x", "p", "?y"), ("?y", "q", "?z")],
    [("?x", "?e", "?x")],
    [("?x", "p", "?y"), ("?x", "q", "?y"), ("?y", "?e", "b")],
    [("?x", "p", "?y"), ("?y", "?x", "?z")],
    [("?x", "p", "?y"), ("a", "p", "b")],
    [("?x", "p", "?y"), ("a", "p", "absent")],
])
def test_patterns_match_like_nested_loops(spark, patterns):
    rng = random.Random(7)
    term = lambda: rng.choice(["a", "b", "c", "p", None])
    rows = [(term(), rng.choice(["p", "q", "a", None]), term()) for _ in range(40)] + [("a", "p", "b")]
    df = triples_df(spark, rows)
    expected = nested_loops(rows, patterns)
    for order in itertools.permutations(patterns):
        found = match_patterns(df, order)
        assert bag(found.select(*[v[1:] for v in dict.fromkeys(v for p in patterns for v in p if v[0] == "?")])) == expected


def test_patterns_start_small_and_stay_connected():
    a, b, c = ("?x", "p", "?y"), ("?y", "p", "?z"), ("?z", "p", "?w")
    assert join_order([a, b, c], [1, 9, 5]) == [a, b, c] and join_order([a, b, c], [9, 8, 1]) == [c, b, a]
    with pytest.raises(ValueError, match="no variable connects"):
        join_order([a, c], [1, 1])


def test_popular_objects_get_their_ids(spark, tmp_out):
    rows = [(f"s{i}", "p", "hub") for i in range(300)] + [(f"s{i}", "p", f"o{i}") for i in range(300)] + [("s", "p", None)]
    found = write_numeric_dump(triples_df(spark, rows).repartition(3), tmp_out + "/new")
    assert bag(found.select("subject", "predicate", "object")) == decoded(spark, tmp_out + "/new") == sorted(rows, key=repr)
    assert all(name.endswith(".gz") for name in spark.read.text(f"{tmp_out}/new/triples.tsv").inputFiles())
