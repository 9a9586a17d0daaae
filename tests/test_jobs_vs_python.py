"""Jobs without SQL, compared on the real tables with plain-Python implementations of the same rules."""

import os
import re

import duckdb
import pytest

from tripleslice.jobs import profiles

WS = " \t\n\x0b\f\r"  # the white-space class of Java regular expressions
IRI = f"<[^<>{WS}]*>"
BLANK = f"_:[^{WS}]+"
BLANK_OBJECT = f"_:[^{WS}#]*[^{WS}#.]"
LITERAL = r'"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^<>' + WS + r']*>)?'


def folders():
    root = os.environ["TEST_DATA_DIR"]
    return [f for f in (f"{root}/sf0.001", f"{root}/odd") if os.path.isdir(f)]


def full(pattern, text):
    return re.fullmatch(pattern, text, re.S) is not None


def problems(s, p, o):
    out = []
    if s is None or p is None or o is None:
        out.append("null_term")
    if any(t is not None and t != t.strip(WS) for t in (s, p, o)):
        out.append("space")
    if s is not None and not full(f"{IRI}|{BLANK}", s):
        out.append("bad_subject")
    if p is not None and not full(IRI, p):
        out.append("bad_predicate")
    if o is not None and not full(f"{IRI}|{BLANK_OBJECT}|{LITERAL}", o):
        out.append("bad_object")
    return out


@pytest.mark.parametrize("folder", folders(), ids=lambda f: f.rsplit("/", 1)[-1])
def test_validate_triples(spark, folder):
    rows = duckdb.sql(f"SELECT subject, predicate, object FROM '{folder}/kg_triples.parquet'").fetchall()
    expected = sorted(((s, p, o, pr) for s, p, o in rows for pr in problems(s, p, o)), key=repr)
    got = sorted((tuple(r) for r in profiles.validate_triples(spark, folder).collect()), key=repr)
    assert got == expected


SIMPLE = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def decode(body):
    out, i = [], 0
    while i < len(body):
        c = body[i]
        if c == "\\" and i + 1 < len(body):
            n = body[i + 1]
            if n in SIMPLE:
                out.append(SIMPLE[n])
                i += 2
                continue
            for letter, width in (("u", 4), ("U", 8)):
                hexa = body[i + 2:i + 2 + width]
                if n == letter and len(hexa) == width and re.fullmatch("[0-9A-Fa-f]+", hexa):
                    out.append(chr(int(hexa, 16)))
                    i += 2 + width
                    break
            else:
                out.append(c)
                i += 1
            continue
        out.append(c)
        i += 1
    return "".join(out)


@pytest.mark.parametrize("folder", folders(), ids=lambda f: f.rsplit("/", 1)[-1])
def test_item_label_table(spark, folder):
    rows = duckdb.sql(f"SELECT subject, object FROM '{folder}/kg_triples.parquet' "
                      "WHERE predicate = '<http://www.w3.org/2000/01/rdf-schema#label>'").fetchall()
    expected = set()
    for s, o in rows:
        if s is None or o is None or not s.startswith("<http://kb.example.org/entity/Q"):
            continue
        m = re.fullmatch(r'"((?:[^"\\]|\\.)*)"@([A-Za-z0-9-]+)', o, re.S)
        if m:
            expected.add((s, m.group(2), decode(m.group(1))))
    got = {tuple(r) for r in profiles.item_label_table(spark, folder).collect()}
    assert got == expected


def test_large_change_feeds_are_compared_without_sorting_the_dump(spark):
    from tripleslice.operators.changes import snapshot_diff

    terms = "subject string, predicate string, object string"
    base = spark.createDataFrame([("a", "p", "1"), ("a", "p", "1"), ("b", "p", "2"), ("c", "p", None)], terms)
    feed = spark.sql("""SELECT * FROM VALUES (1L, 'delete', 'a', 'p', '1'), (2L, 'add', 'b', 'p', '2'), (3L, 'add', 'd', 'p', '4'),
                        (4L, 'delete', 'e', 'p', '5') AS t(change_id, op, subject, predicate, object)""") \
        .selectExpr("change_id", "timestamp_seconds(change_id) AS changed_at", "op", "subject", "predicate", "object")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = snapshot_diff(base, feed)
        assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in found.collect()} == {("a", "p", "1", "removed"), ("d", "p", "4", "added")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
