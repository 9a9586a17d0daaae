"""Readers: N-Triples, comma- and tab-separated triple dumps into the triple table.

All readers produce ``subject, predicate, object`` strings with a fixed schema
(no header, no inference).  They are ordinary Spark scans, split across tasks by
file block, so a dump of any size is read in parallel.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import BLANK_LINE_RE, COMMENT_LINE_RE, TRIPLE_LINE_RE
from ..model import O, P, S
from .quoted_lines import csv_records

FORMATS = ("nt", "csv", "tsv")
_COMPRESSION = (".gz", ".bz2")
CSV_FIELDS = f"{S} string, {P} string, {O} string"
#: How a TSV field holds characters that would end it.  The escape character itself comes first.
TSV_ESCAPES = {"\x1b": "\x1be", "\t": "\x1bt", "\n": "\x1bn", "\r": "\x1br"}


def format_from_path(path: str) -> str:
    """The dump format named by a path's extension, looking past ``.gz``/``.bz2`` and a trailing slash.

    Raises ``ValueError`` when the extension is not ``nt``, ``csv`` or ``tsv``.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1]
    for ext in _COMPRESSION:
        if name.endswith(ext):
            name = name[: -len(ext)]
            break
    if "." not in name:
        raise ValueError(f"cannot tell the dump format of {path!r}: no extension")
    ext = name.rsplit(".", 1)[-1]
    if ext not in FORMATS:
        raise ValueError(f"unknown dump format {ext!r} for {path!r}; expected one of {FORMATS}")
    return ext


def output_format(path: str) -> str:
    """Format of an output path: ``nt`` or ``tsv`` by extension, anything else CSV."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name.endswith(".nt"):
        return "nt"
    if name.endswith(".tsv"):
        return "tsv"
    return "csv"


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``kind`` (triple, comment, blank, malformed) and the three parsed terms.

    The three terms are extracted inside one generator so that the optimizer does
    not copy the regular expression into every later filter; each line is matched
    a fixed small number of times.
    """
    line = F.col(line_col)
    parts = F.inline(
        F.array(
            F.struct(
                F.regexp_extract(line, TRIPLE_LINE_RE, 1).alias("__s"),
                F.regexp_extract(line, TRIPLE_LINE_RE, 2).alias("__p"),
                F.regexp_extract(line, TRIPLE_LINE_RE, 3).alias("__o"),
            )
        )
    )
    parsed = lines.select("*", parts)
    kind = (
        F.when(F.col("__s") != "", F.lit("triple"))
        .when(line.rlike(COMMENT_LINE_RE), F.lit("comment"))
        .when(line.rlike(BLANK_LINE_RE), F.lit("blank"))
        .otherwise(F.lit("malformed"))
    )
    return parsed.select(
        *[c for c in lines.columns],
        kind.alias("kind"),
        F.when(F.col("__s") != "", F.col("__s")).alias(S),
        F.when(F.col("__s") != "", F.col("__p")).alias(P),
        F.when(F.col("__s") != "", F.col("__o")).alias(O),
    )


def parse_ntriples(lines: DataFrame, line_col: str = "line", on_malformed: str = "drop",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse N-Triples lines into triples; comments and blank lines give no row.

    ``on_malformed="drop"`` sets malformed lines aside (see :func:`malformed_lines`);
    ``"fail"`` stops the job at the first malformed line it meets.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    classified = classify_lines(lines, line_col)
    if on_malformed == "fail":
        classified = classified.withColumn(
            "kind",
            F.when(
                F.col("kind") == "malformed",
                F.raise_error(F.concat(F.lit("malformed N-Triples line: "), F.substring(F.col(line_col), 1, 200))),
            ).otherwise(F.col("kind")),
        )
    return classified.where(F.col("kind") == "triple").select(*keep, S, P, O)


def malformed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that are neither triples, comments nor blank, with all their columns."""
    return classify_lines(lines, line_col).where(F.col("kind") == "malformed").select(*lines.columns)


def line_report(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Number of lines of each kind: triple, comment, blank, malformed."""
    return classify_lines(lines, line_col).groupBy("kind").agg(F.count(F.lit(1)).alias("lines"))


def read_ntriples(spark: SparkSession, path: str, on_malformed: str = "drop", aside: str | None = None) -> DataFrame:
    """Scan an N-Triples dump (plain or compressed) into the triple table.

    ``aside`` is a new folder that receives the malformed lines as text, in a scan of its own.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    if aside:
        malformed_lines(lines).write.text(aside)
    return parse_ntriples(lines, on_malformed=on_malformed)


def read_csv_triples(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Scan a headerless comma-separated triple dump with RFC 4180 quoting.

    A quoted empty field is an empty string and an unquoted empty field a null.
    Short records give nulls; extra fields and empty lines are ignored.  Lines end with a
    line feed, with or without a carriage return before it.  Quoted fields may hold
    line breaks; finding them takes a scan of its own, which runs at once.  Pass
    ``multiline=False`` to save that scan for files known to have none.
    """
    empty_marker = "\u0000\u0001empty\u0001\u0000"
    options = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "", "emptyValue": empty_marker,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}
    records = csv_records(spark, path, multiline)
    record = F.when(F.col("record").endswith("\r"), F.regexp_replace("record", r"\r\z", "")).otherwise(F.col("record"))
    fields = F.from_csv(record, CSV_FIELDS, options)
    df = records.where(~F.col("record").isin("", "\r")).select(fields.alias("fields")).select("fields.*")
    return df.select(*[F.when(F.col(c) == empty_marker, F.lit("")).otherwise(F.col(c)).alias(c) for c in (S, P, O)])


def read_tsv_triples(spark: SparkSession, path: str) -> DataFrame:
    """Scan a headerless tab-separated dump: no quoting, empty fields are nulls.

    Each line is split at its first two tabs; quotes and backslashes carry no
    special meaning, so terms come back exactly as written.  Tabs and line breaks that the
    TSV writer escaped come back too.
    """
    line = F.col("value")
    parts = F.split(line, "\t", 3)

    def field(i: int):
        v = F.get(parts, i)
        for raw, escaped in reversed(TSV_ESCAPES.items()):
            v = F.replace(v, F.lit(escaped), F.lit(raw))
        return F.when(v != "", v)

    return spark.read.text(path).select(field(0).alias(S), field(1).alias(P), field(2).alias(O))


def read_triples(spark: SparkSession, path: str, format: str | None = None, on_malformed: str = "drop",
                 multiline: bool = True, aside: str | None = None) -> DataFrame:
    """Read a triple dump; the format defaults from the path's extension (nt, csv or tsv).

    ``format="parquet"`` reads a dump that was staged as a Parquet table.  ``aside`` is where an N-Triples
    dump's malformed lines go.
    """
    fmt = format or format_from_path(path)
    if fmt == "parquet":
        return spark.read.parquet(path).select(S, P, O)
    if fmt == "nt":
        return read_ntriples(spark, path, on_malformed, aside)
    if fmt == "csv":
        return read_csv_triples(spark, path, multiline=multiline)
    if fmt == "tsv":
        return read_tsv_triples(spark, path)
    raise ValueError(f"unknown dump format {fmt!r}")


def strip_scheme(path: str) -> str:
    return re.sub(r"^file:(//)?", "", path)
