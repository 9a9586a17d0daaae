"""Writers: triple tables and entity sets to folders of headerless part files.

Every writer writes a new folder beside its target and moves it into place once it is
complete, so a write that fails leaves an earlier output whole.  The earlier output is not
deleted: it stays beside the new one as ``_<name>.old-<id>``, which Spark's readers skip.
``mode="errorifexists"`` refuses an existing target instead.  A target that the plan itself
reads is always refused.

* N-Triples: ``subject predicate object .``; raw line feeds and carriage returns
  inside a term are written as the escapes ``\\n`` and ``\\r``; rows with a null
  term cannot be written and are refused.
* TSV: three tab-separated fields, a null is an empty field; a raw tab or line break
  inside a term becomes an escape character (U+001B) and a letter, which the TSV reader undoes.
  Backslashes mean nothing, so all other terms stand in the file as they are.
* CSV: RFC 4180 quoting (fields holding a comma, quote, line break or edge
  white space are quoted, inner quotes doubled); a null is an empty unquoted field
  and an empty string a quoted empty field.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..model import ENTITY, O, P, S
from .readers import TSV_ESCAPES, output_format

log = logging.getLogger(__name__)

#: Rows in one CSV file: quoted line breaks mean that a file is read by a single task.
CSV_FILE_ROWS = 1_000_000


def _location(spark: SparkSession, path: str, encoded: bool = False) -> str:
    """The full, decoded location of a path, as its own file system resolves it.

    ``encoded`` is for the URIs that Spark lists as input files.
    """
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path) if encoded else path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    full = system.makeQualified(place).toUri().normalize()
    return f"{full.getScheme()}://{full.getAuthority() or ''}{full.getPath()}".rstrip("/")


def refuse_input_target(df: DataFrame, path: str) -> None:
    """Raise when ``path`` is, contains or lies inside a file that ``df`` reads."""
    spark = df.sparkSession
    target = _location(spark, path)
    name = target.rsplit("/", 1)[-1]
    files = df.inputFiles()
    # Folders are compared once each, and files only where the target may be that file.
    places = {f.rsplit("/", 1)[0] for f in files} | {f for f in files if unquote(f.rsplit("/", 1)[-1]) == name}
    for place in places:
        if f"{_location(spark, place, encoded=True)}/".startswith(f"{target}/"):
            raise ValueError(f"refusing to overwrite {path!r}: the plan reads {place!r}")


def put_in_place(spark: SparkSession, path: str, mode: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder and give it the name ``path`` once it is complete.

    An earlier output keeps its rows under another name, and gets its own back if the new one can't take it.
    """
    if mode not in ("overwrite", "errorifexists"):
        raise ValueError(f"unknown mode {mode!r}: expected 'overwrite' or 'errorifexists'")
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    target = system.makeQualified(target)
    if mode == "errorifexists" and system.exists(target):
        raise FileExistsError(f"{path} exists already")
    beside = lambda what: Path(target.getParent(), f"_{target.getName()}.{what}-{uuid.uuid4().hex[:12]}")
    new, old = beside("new"), beside("old")
    try:
        write(new.toString())
    except BaseException:
        system.delete(new, True)
        raise
    replaces = system.exists(target)
    if replaces and not system.rename(target, old):
        raise OSError(f"cannot move {path} aside; the new output is in {new}")
    if not system.rename(new, target):
        if replaces:
            system.rename(old, target)
        raise OSError(f"cannot give {new} the name {path}")
    if replaces:
        log.info("replaced %s; the earlier output is in %s", path, old)


def _escape_line_breaks(c: Column) -> Column:
    return F.replace(F.replace(c, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def ntriples_lines(df: DataFrame) -> DataFrame:
    """One N-Triples line per row with no null term (``line`` column)."""
    ok = df.where(F.col(S).isNotNull() & F.col(P).isNotNull() & F.col(O).isNotNull())
    return ok.select(
        F.concat_ws(" ", *[_escape_line_breaks(F.col(c)) for c in (S, P, O)], F.lit(".")).alias("line")
    )


def tsv_lines(df: DataFrame, columns: Sequence[str] = (S, P, O)) -> DataFrame:
    """One tab-separated line per row (``line`` column); nulls become empty fields."""

    def field(c: str) -> Column:
        v = F.col(c).cast("string")
        for raw, escaped in TSV_ESCAPES.items():
            v = F.replace(v, F.lit(raw), F.lit(escaped))
        return F.coalesce(v, F.lit(""))

    return df.select(F.concat_ws("\t", *map(field, columns)).alias("line"))


def write_ntriples(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> int:
    """Write an N-Triples folder and return the number of rows refused for a null term.

    The refused rows are counted while the folder is written, in the same job.
    """
    refuse_input_target(df, path)
    obs = Observation()
    null_term = F.col(S).isNull() | F.col(P).isNull() | F.col(O).isNull()
    counted = df.observe(obs, F.sum(F.when(null_term, 1).otherwise(0)).alias("refused"))
    put_in_place(df.sparkSession, path, mode, lambda place: ntriples_lines(counted).write.text(place, compression=compression))
    refused = int(obs.get.get("refused") or 0)
    if refused:
        log.warning("refused %d rows with a null term while writing %s", refused, path)
    return refused


def refused_rows(df: DataFrame) -> DataFrame:
    """Rows that the N-Triples writer refuses because a term is null."""
    return df.where(F.col(S).isNull() | F.col(P).isNull() | F.col(O).isNull())


def write_tsv_triples(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None,
                      columns: Sequence[str] = (S, P, O)):
    refuse_input_target(df, path)
    put_in_place(df.sparkSession, path, mode, lambda place: tsv_lines(df, columns).write.text(place, compression=compression))


def write_csv_triples(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None,
                      columns: Sequence[str] = (S, P, O)):
    refuse_input_target(df, path)
    writer = (
        df.select(*columns)
        .write
        .option("header", "false")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
    )
    put_in_place(df.sparkSession, path, mode, lambda place: writer.csv(place, compression=compression))


def write_triples(df: DataFrame, path: str, format: str | None = None, mode: str = "overwrite",
                  compression: str | None = None) -> str:
    """Write triples in the format named by the path (``.nt``, ``.tsv``, anything else CSV).

    Returns the format used.
    """
    fmt = format or output_format(path)
    if fmt == "nt":
        write_ntriples(df, path, mode, compression)
    elif fmt == "tsv":
        write_tsv_triples(df, path, mode, compression)
    elif fmt == "csv":
        write_csv_triples(df, path, mode, compression)
    else:
        raise ValueError(f"unknown output format {fmt!r}")
    return fmt


def write_entities(df: DataFrame, path: str, mode: str = "overwrite", column: str | None = None,
                   compression: str | None = None) -> None:
    """Write an entity set, one term per line, with no quoting and no trailing dot."""
    refuse_input_target(df, path)
    c = column or (ENTITY if ENTITY in df.columns else df.columns[0])
    lines = df.select(_escape_line_breaks(F.col(c)).alias("value")).where(F.col("value").isNotNull())
    put_in_place(df.sparkSession, path, mode, lambda place: lines.write.text(place, compression=compression))


def write_subset(dump: DataFrame, cut: Callable[[DataFrame], DataFrame], path: str, mode: str = "overwrite",
                 compression: str | None = None) -> int:
    """Write what ``cut`` makes of a dump to the folder ``path`` and return the number of rows.

    Triples are written in the format that the path names, entity sets one term per line, and other
    rows with all their columns, tab-separated where the format is not CSV.
    """
    # Some cuts read saved tables instead of the dump, so the dump itself is compared with the output.
    refuse_input_target(dump, path)
    seen, rows = Observation(), cut(dump)
    columns = rows.columns
    rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    if columns == [S, P, O]:
        write_triples(rows, path, mode=mode, compression=compression)
    elif columns == [ENTITY]:
        write_entities(rows, path, mode=mode, compression=compression)
    else:
        write = write_csv_triples if output_format(path) == "csv" else write_tsv_triples
        write(rows, path, mode=mode, compression=compression, columns=columns)
    return int(seen.get["rows"])
