"""Comma-separated files with line breaks in quoted fields: several tasks read one file, with the rows of Python's reader."""

import csv
import itertools
import random

import pytest
from helpers import bag
from pyspark.sql import functions as F
from tripleslice.sources import quoted_lines
from tripleslice.sources import readers as rd

PART = "spark.sql.files.maxPartitionBytes"
#: Pieces of made-up fields, chosen to look like the ends of fields and records.
PIECES = ['"', '""', ",", "\n", '",\n"', '"\n', "\r\n", "<x:a>", "é", "word ", '"b"@en', ""]


@pytest.fixture
def small_parts(spark):
    before = spark.conf.get(PART)
    spark.conf.set(PART, "300")
    yield
    spark.conf.set(PART, before)


def write(path, rows, end="\n", quoting=csv.QUOTE_ALL):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end, quoting=quoting).writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_any_fields_come_back_from_many_parts(spark, tmp_path, small_parts, end):
    random.seed(5)
    for name in "ab":
        rows = [tuple("".join(random.choices(PIECES, k=random.randrange(6))) for _ in range(3)) for _ in range(400)]
        # one field that fills several parts on its own
        write(tmp_path / f"{name}.csv", [*rows, ("s", "p", "long\n" * 400), *rows[:50]], end)
    expected = []
    for name in "ab":
        with open(tmp_path / f"{name}.csv", newline="", encoding="utf-8") as file:
            expected += map(tuple, csv.reader(file))
    found = rd.read_csv_triples(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() > 20
    assert bag(found) == bag(spark.createDataFrame(expected, found.schema))


def test_quotes_within_unquoted_fields_open_nothing(spark, tmp_path, small_parts):
    lines = ['<x:a>,<x:p>,5" disk', '<x:a>,<x:p>,"two\nlines"', "", "<x:b>,<x:p>", '<x:b>,,""', "a,b,c,d"]
    (tmp_path / "d.csv").write_text("\n".join(lines * 40))
    rows = [("<x:a>", "<x:p>", '5" disk'), ("<x:a>", "<x:p>", "two\nlines"), ("<x:b>", "<x:p>", None), ("<x:b>", None, ""), ("a", "b", "c")]
    found = rd.read_csv_triples(spark, str(tmp_path / "d.csv"))
    assert bag(found) == bag(spark.createDataFrame(rows * 40, found.schema))


def test_a_quote_that_is_never_closed_keeps_the_rest_of_its_file(spark, tmp_path, small_parts):
    (tmp_path / "d.csv").write_text("a,b,c\n" * 30 + 'a,b,"open\n' + "a,b,c\n" * 100)
    rows = rd.read_csv_triples(spark, str(tmp_path / "d.csv")).collect()
    assert len(rows) == 31 and max(len(r.object) for r in rows) > 500


def test_files_without_breaks_and_empty_files(spark, tmp_path):
    write(tmp_path / "d.csv", [("a", "b", "c")] * 3)
    assert rd.read_csv_triples(spark, str(tmp_path / "d.csv")).count() == 3
    (tmp_path / "e.csv").write_text("")
    assert rd.read_csv_triples(spark, str(tmp_path / "e.csv")).count() == 0


def test_the_ends_of_lines_tell_what_the_expressions_tell(spark):
    lines = ["".join(line) for n in range(8) for line in itertools.product('",x\r', repeat=n)]
    line = F.col("line")
    opens, stays = quoted_lines.line_turns(line)
    found = spark.createDataFrame([(each,) for each in lines], "line string") \
        .where((opens != line.rlike(quoted_lines.OPENS_RE)) | (stays != line.rlike(quoted_lines.STAYS_RE)))
    assert found.count() == 0
