"""Records of comma-separated files whose quoted fields hold line breaks, read by several tasks a file.

A line break ends a record only outside quotes, and whether a part of a file begins inside
quotes depends on everything before it.  For each line, built-in expressions tell where it ends
if it begins outside quotes, and where if it begins inside.  A first scan combines these two
answers for each part of a file that Spark reads in one piece.  A second scan then knows how
every part begins and puts the lines of each record together.  Records that reach from one part
into the next, if there are any, are put together from their pieces in a scan of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+'
_FIELDS = r'(?:(?:' + _QUOTED + r'"[^,]*+|[^",][^,]*+|),)*+'
#: A line that begins outside quotes and ends inside them.
OPENS_RE = r"(?s)^" + _FIELDS + _QUOTED + r"\z"
#: A line that begins inside quotes and ends inside them.
STAYS_RE = r'(?s)^(?:[^"]++|"")*+(?:"[^,]*+,' + _FIELDS + _QUOTED + r")?\z"

#: After other text of a field, an odd number of quotes at the end of a line leaves no quote open.
_CLOSING = ('"', '"""', '"\r', '"""\r')

_MIN_PARTS = "spark.sql.files.minPartitionNum"
_ENDS = pa.schema([("file", pa.string()), ("part", pa.int64()), ("outside", pa.bool_()), ("inside", pa.bool_()), ("breaks", pa.bool_())])
_RECORDS = pa.schema([("record", pa.string()), ("file", pa.string()), ("part", pa.int64()), ("begins", pa.bool_())])


def line_turns(line: Column) -> tuple[Column, Column]:
    """Whether a line matches ``OPENS_RE``, and whether it matches ``STAYS_RE``.

    Comparing the ends of a line settles most lines and costs far less than the expressions do.
    """
    closed = F.lit(False)
    for end in _CLOSING:
        closed |= line.endswith(end) & ~line.endswith(f'"{end}') & ~line.endswith(f",{end}") & (line != end)
    unquoted = ~line.contains('"')
    return (F.when(closed | unquoted, False).otherwise(line.rlike(OPENS_RE)),
            F.when(closed, False).otherwise(unquoted | line.rlike(STAYS_RE)))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    opens, stays = line_turns(F.col("value"))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        opens.alias("opens"), stays.alias("stays"), "value")


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """The rows of a batch cut where another part of a file begins."""
    files, parts = batch.column("file"), batch.column("part").to_numpy()
    numbers = files.dictionary_encode().indices.to_numpy()
    changes = (np.flatnonzero((np.diff(parts) != 0) | (np.diff(numbers) != 0)) + 1).tolist() if len(parts) else []
    for a, b in zip([0, *changes], [*changes, len(parts)]):
        if a < b:
            yield (files[a].as_py(), int(parts[a])), batch.slice(a, b - a)


def _turns(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return lines.column("opens").to_numpy(zero_copy_only=False), lines.column("stays").to_numpy(zero_copy_only=False)


def _inside(opens: np.ndarray, stays: np.ndarray, inside: bool) -> np.ndarray:
    """Whether each line begins inside quotes, and at the end whether the next one would."""
    found = np.zeros(len(opens) + 1, dtype=bool)
    opening, closing, at = np.flatnonzero(opens), np.flatnonzero(~stays), 0
    while at < len(opens):
        turns = closing if inside else opening
        i = np.searchsorted(turns, at)
        end = int(turns[i]) + 1 if i < len(turns) else len(opens)
        found[at:end] = inside
        inside ^= i < len(turns)
        at = end
    found[-1] = inside
    return found


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each part of a file ends, if it begins outside quotes and if it begins inside them."""
    ends: dict[tuple[str, int], tuple[bool, bool]] = {}
    breaks = set()
    for batch in batches:
        for key, run in _runs(batch):
            opens, stays = _turns(run)
            ends[key] = tuple(bool(_inside(opens, stays, state)[-1]) for state in ends.get(key, (False, True)))
            if opens.any():
                breaks.add(key)
    rows = [(*key, outside, inside, key in breaks) for key, (outside, inside) in ends.items()]
    yield pa.RecordBatch.from_pylist([dict(zip(_ENDS.names, row)) for row in rows], _ENDS)


def _records(begins, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records, and with ``file`` set the pieces of those that reach beyond a part of a file."""
    key, inside, begun, held = None, False, True, []

    def piece() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"record": "\n".join(held), "file": key[0], "part": key[1], "begins": begun}], _RECORDS)

    for batch in batches:
        for found, run in _runs(batch):
            if found != key:
                if held:
                    yield piece()
                if found not in begins.value:
                    raise RuntimeError(f"the files are cut otherwise than in the first scan; set {_MIN_PARTS} and read them again")
                key, inside, begun, held = found, begins.value[found], not begins.value[found], []
            within = _inside(*_turns(run), inside)
            lines, inside = run.column("value"), bool(within[-1])
            alone = ~within[:-1] & ~within[1:]
            done, pieces = [], []
            for i in np.flatnonzero(~alone).tolist():
                held.append(lines[i].as_py())
                if not within[i + 1]:
                    if begun:
                        done.append("\n".join(held))
                    else:
                        pieces.append(piece())
                    begun, held = True, []
            whole = pa.concat_arrays([lines.filter(pa.array(alone)), pa.array(done, lines.type)]).cast(pa.string())
            yield pa.RecordBatch.from_arrays([whole, *(pa.nulls(len(whole), t) for t in _RECORDS.types[1:])], schema=_RECORDS)
            yield from pieces
    if held:
        yield piece()


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(record,)`` per line of comma-separated files without line breaks inside quotes."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("record"))


def csv_records(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """``(record,)`` per record of comma-separated files, whose quoted fields may hold line breaks.

    ``multiline=False`` is for files known to hold none: each of their lines is a record.  Otherwise this
    runs the first scan at once.  What that brings to the driver is one small row for each part of a
    file, of up to ``spark.sql.files.maxPartitionBytes``.  A quote that is never closed makes the
    rest of its file one record, as the format has it.
    """
    if not multiline:
        return csv_lines(spark, path)
    if spark.conf.get(_MIN_PARTS, None) is None:
        # All scans must cut the files alike, also when executors come or go between them.
        spark.conf.set(_MIN_PARTS, str(spark.sparkContext.defaultParallelism))
    parts = _lines(spark, path).drop("value").mapInArrow(
        _summaries, "file string, part bigint, outside boolean, inside boolean, breaks boolean").collect()
    if not any(part.breaks for part in parts):
        return csv_lines(spark, path)
    begins, last, inside, reaching = {}, None, False, False
    for part in sorted(parts):
        inside = inside and part.file == last
        begins[part.file, part.part] = inside
        last, inside = part.file, part.inside if inside else part.outside
        reaching |= inside
    shared = spark.sparkContext.broadcast(begins)
    found = _lines(spark, path).mapInArrow(lambda batches: _records(shared, batches),
                                           "record string, file string, part bigint, begins boolean")
    whole = found.where(F.col("file").isNull()).select("record")
    return whole.unionByName(_joined(found.where(F.col("file").isNotNull()))) if reaching else whole


def _joined(pieces: DataFrame) -> DataFrame:
    """Records put together from their pieces, of which each part of a file has at most two."""
    in_order = Window.partitionBy("file").orderBy("part", "begins")
    lines = F.array_sort(F.collect_list(F.struct("part", "begins", "record")))
    return pieces.withColumn("number", F.sum(F.col("begins").cast("int")).over(in_order)) \
        .groupBy("file", "number").agg(F.array_join(F.transform(lines, lambda piece: piece["record"]), "\n").alias("record")) \
        .select("record")
