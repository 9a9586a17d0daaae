"""Readers and writers: N-Triples grammar, round trips in three formats, format detection, overwrite guard."""

import os

import pytest
from helpers import bag, triples_df
from pyspark.sql import functions as F

from tripleslice.operators.filters import keep_languages
from tripleslice.sources import readers as rd
from tripleslice.sources import writers as wr

TAB = "\t"
GOOD = [
    "<x:a> <x:p> <x:b> .",
    '<x:a> <x:p> "two words" .',
    '<x:a> <x:p> "deux mots é"@fr .',
    '<x:a> <x:p> "5"^^<x:int> .',
    '<x:a> <x:p> "say \\"hi\\", then . go\\n"@en-GB .',
    '<x:a> <x:p> "<b>" .',
    '<x:a> <x:p> "" .',
    '<x:a> <x:p> "ends in \\\\" .',
    "_:b1 <x:p> _:b2.",
    "<x:a>   <x:p>   <x:b,c#d> . # note",
    f"<x:a>{TAB}<x:p>{TAB}<x:b>{TAB}.",
]
SKIPPED = ["# comment", "", "  \t "]
MALFORMED = ["<x:a> <x:p>", '<x:a> <x:p> "open .', "<x:a> <x:p> <x:b> <x:g> .", '"lit" <x:p> <x:b> .',
             "<x:a b> <x:p> <x:c> ."]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")


def test_line_kinds_and_terms(spark):
    df = lines_df(spark, GOOD + SKIPPED + MALFORMED)
    report = dict(tuple(r) for r in rd.line_report(df).collect())
    assert report == {"triple": 11, "comment": 1, "blank": 2, "malformed": 5}
    parsed = {r["line_id"]: (r["subject"], r["predicate"], r["object"]) for r in
              rd.parse_ntriples(df, keep=("line_id",)).collect()}
    assert parsed[1] == ("<x:a>", "<x:p>", '"two words"')
    assert parsed[4] == ("<x:a>", "<x:p>", '"say \\"hi\\", then . go\\n"@en-GB')
    assert parsed[8] == ("_:b1", "<x:p>", "_:b2")
    assert parsed[9] == ("<x:a>", "<x:p>", "<x:b,c#d>")
    assert parsed[10] == ("<x:a>", "<x:p>", "<x:b>")
    bad = sorted(r["line"] for r in rd.malformed_lines(df).collect())
    assert bad == sorted(MALFORMED)


def test_line_rules_hold_to_the_very_end(spark):
    # lines made up for the test: a carriage return after the dot, a form feed before a comment
    df = lines_df(spark, ["<x:a> <x:p> <x:b> .\r", "\f# note", " \r"])
    assert {r["line_id"]: r["kind"] for r in rd.classify_lines(df).collect()} == {0: "malformed", 1: "comment", 2: "blank"}
    terms = triples_df(spark, [("<x:a>", "<x:p>", '"salut"@fr\n'), ("<x:a>", "<x:p>", '"salut"@fr')])
    assert keep_languages(terms, ["en"]).count() == 1


def test_fail_on_malformed(spark):
    df = lines_df(spark, GOOD + MALFORMED)
    with pytest.raises(Exception):
        rd.parse_ntriples(df, on_malformed="fail").collect()


def test_long_literal_with_escapes(spark):
    body = ('ab\\"c\\\\d ' * 50000)[:500000]
    line = f'<x:a> <x:p> "{body}"@en .'
    got = rd.parse_ntriples(lines_df(spark, [line])).collect()
    assert len(got) == 1 and got[0]["object"] == f'"{body}"@en'


@pytest.mark.parametrize("ext", ["nt", "tsv", "csv"])
def test_round_trip(spark, tmp_out, ext):
    triples = rd.parse_ntriples(lines_df(spark, GOOD))
    path = f"{tmp_out}/out.{ext}"
    assert wr.write_triples(triples, path) == ext
    assert bag(rd.read_triples(spark, path)) == bag(triples)


def test_nulls_and_edge_spaces_round_trip_in_csv_and_tsv(spark, tmp_out):
    # odd terms made up for the test: nulls, edge spaces, commas, quotes, an empty string
    rows = [(" <x:a>", "<x:p> ", '"a, \\"b\\""'), (None, "<x:p>", None), ("<x:a>", None, '"x"'), ("<x:a>", "<x:p>", "")]
    df = triples_df(spark, rows)
    broken = df.unionByName(triples_df(spark, [("<x:a>", "<x:p>", '"first\nsecond"')]))
    wr.write_triples(broken, f"{tmp_out}/d.csv")
    assert bag(rd.read_triples(spark, f"{tmp_out}/d.csv")) == bag(broken)
    wr.write_triples(df, f"{tmp_out}/d.tsv")
    expected = sorted([tuple(None if v == "" else v for v in r) for r in rows], key=repr)
    assert bag(rd.read_triples(spark, f"{tmp_out}/d.tsv")) == expected


def test_ntriples_writer_refuses_null_rows_and_escapes_breaks(spark, tmp_out):
    df = triples_df(spark, [("<x:a>", "<x:p>", '"l1\nl2"'), ("<x:a>", None, "<x:b>")])
    wr.write_triples(df, f"{tmp_out}/d.nt")
    lines = [r[0] for r in spark.read.text(f"{tmp_out}/d.nt").collect()]
    assert lines == ['<x:a> <x:p> "l1\\nl2" .']
    assert wr.refused_rows(df).count() == 1


def test_entities_have_their_own_sink(spark, tmp_out):
    ents = spark.createDataFrame([("<x:a>",), ("_:b",)], "entity string")
    wr.write_entities(ents, f"{tmp_out}/e")
    assert sorted(r[0] for r in spark.read.text(f"{tmp_out}/e").collect()) == ["<x:a>", "_:b"]


def test_format_from_path():
    assert rd.format_from_path("/d/kb.nt") == "nt"
    assert rd.format_from_path("/d/kb.nt.gz") == "nt"
    assert rd.format_from_path("/d/kb.tsv.bz2/") == "tsv"
    for bad in ["/d/kb", "/d/kb.json", "/d/kb.gz"]:
        with pytest.raises(ValueError):
            rd.format_from_path(bad)
    assert rd.output_format("out/x") == "csv" and rd.output_format("o.nt") == "nt"


def test_refuses_to_overwrite_its_input(spark, tmp_out):
    df = triples_df(spark, [("<x:a>", "<x:p>", "<x:b>")])
    wr.write_triples(df, f"{tmp_out}/in.tsv")
    src = rd.read_triples(spark, f"{tmp_out}/in.tsv")
    with pytest.raises(ValueError):
        wr.write_triples(src, f"{tmp_out}/in.tsv")
    assert src.count() == 1


def test_refuses_its_input_however_the_path_is_written(spark, tmp_out):
    df = triples_df(spark, [("<x:a>", "<x:p>", "<x:b>")])
    folder = f"{tmp_out}/my dump.tsv"
    wr.write_triples(df, folder)
    src = rd.read_triples(spark, folder)
    for path in (folder, f"file://{folder}", f"{tmp_out}/other/../my dump.tsv", os.path.relpath(folder), tmp_out):
        with pytest.raises(ValueError, match="refusing"):
            wr.write_triples(src, path, format="tsv", mode="overwrite")
    assert src.count() == 1


def test_every_term_reads_back_from_tsv(spark, tmp_out):
    # terms made up for the test: raw tabs and breaks beside the backslash escapes that look like them
    terms = ["a\tb", "a\\tb", "a\nb\r\n", "a\\nb", "\\", "\x1b", "\x1bt", "\x1b\t", "\t", "\x1be\x1b", '"q\\"\t"@en']
    df = triples_df(spark, [(t, None, t) for t in terms])
    wr.write_triples(df, f"{tmp_out}/d.tsv")
    assert bag(rd.read_triples(spark, f"{tmp_out}/d.tsv")) == bag(df)


@pytest.mark.parametrize("name", ["d.nt", "d.tsv", "d"])
def test_outputs_are_replaced_once_complete(spark, tmp_out, name):
    path = f"{tmp_out}/{name}"
    first, second = (triples_df(spark, [(f"<x:{i}>", "<x:p>", "<x:b>")]) for i in "ab")
    read = lambda: bag(rd.read_triples(spark, path, format=rd.output_format(path)))
    wr.write_triples(first, path)
    failing = second.withColumn("object", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        wr.write_triples(failing, path)
    assert read() == bag(first) and os.listdir(tmp_out) == [name]
    with pytest.raises(FileExistsError):
        wr.write_triples(second, path, mode="errorifexists")
    wr.write_triples(second, path)
    assert read() == bag(second)
    kept = [n for n in os.listdir(tmp_out) if n != name]
    assert len(kept) == 1 and kept[0].startswith(f"_{name}.old-")


def test_malformed_lines_are_set_aside(spark, tmp_out):
    lines_df(spark, GOOD + SKIPPED + MALFORMED).select("line").write.option("compression", "gzip").text(f"{tmp_out}/d.nt.gz")
    assert rd.read_triples(spark, f"{tmp_out}/d.nt.gz", aside=f"{tmp_out}/aside").count() == len(GOOD)
    assert sorted(r.value for r in spark.read.text(f"{tmp_out}/aside").collect()) == sorted(MALFORMED)
