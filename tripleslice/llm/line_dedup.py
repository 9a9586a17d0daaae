"""Repeated lines: remove boilerplate that many documents share, from all but one of them.

Line hashes live in levelled sorted runs.  Documents arrive in batches, largest ids
first.  A batch anti-joins the runs, which drops lines already known to be repeated,
and adds a run of its own; when a level has four runs they are merged into one run of
the next level.  Because later batches have smaller ids, the first holder seen of a
line is the one that keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from . import hashing as H
from .tables import counted, join_narrow, packed, staged, unpacked

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 4
FAN_IN = 4
KEY = ["key_a", "key_b"]
_BLANK = b" \t\n\r\x0b\x0c"
_LINES = "doc_id bigint, text_key bigint, key_a bigint, key_b bigint, places array<int>"


def line_key(line: bytes) -> tuple[int, int] | None:
    """128-bit hash of a lower-cased line without outer white space; None when it is shorter than 40 code points."""
    line = line.strip(_BLANK)
    if len(line) < MIN_CHARS or (len(line) < 4 * MIN_CHARS and len(line.decode("utf-8", "replace")) < MIN_CHARS):
        return None
    whole = xxhash.xxh3_128_intdigest(line)
    return (whole >> 64) - 2**63, (whole & (2**64 - 1)) - 2**63


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, ends = H.text_bytes(batch.column(2))
        for first, last in H.pieces(ends):
            rows = []
            for doc, text_key, text in zip(*(batch.column(i).slice(first, last - first) for i in range(3))):
                places: dict[tuple[int, int], list[int]] = {}
                for i, line in enumerate(text.as_buffer().to_pybytes().lower().split(b"\n")):
                    if key := line_key(line):
                        places.setdefault(key, []).append(i)
                rows += [(doc.as_py(), text_key.as_py(), *key, at) for key, at in places.items()]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64()] * 4 + [pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "text_key", *KEY, "places"])


def _merged(runs: list[DataFrame]) -> DataFrame:
    whole = runs[0]
    for run in runs[1:]:
        whole = whole.unionByName(run)
    return whole.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))


def _written(run: DataFrame) -> DataFrame:
    return staged(run.sortWithinPartitions(*KEY), "line-run")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``(key_a, key_b, n_docs, keeper)`` of lines found in at least five documents."""
    cuts = lines.approxQuantile("doc_id", [i / BATCHES for i in range(1, BATCHES)], 0.01)
    doc, levels, upper = F.col("doc_id"), [[]], None
    for cut in [*sorted({int(c) for c in cuts}, reverse=True), None]:
        batch = lines if upper is None else lines.where(doc <= upper)
        batch = batch if cut is None else batch.where(doc > cut)
        upper = cut
        runs = [run for level in levels for run in level]
        if runs:
            settled = _merged(runs).where(F.col("n_docs") >= MIN_DOCS).select(*KEY)
            batch = batch.join(settled, KEY, "left_anti")
        levels[0].append(_written(
            batch.select(*KEY, "doc_id").distinct().groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))))
        for i, level in enumerate(levels):
            if len(level) == FAN_IN:
                levels[i : i + 2] = [[], [*(levels[i + 1] if i + 1 < len(levels) else []), _written(_merged(level))]]
    return _merged([run for level in levels for run in level]).where(F.col("n_docs") >= MIN_DOCS)


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Each text without the lines at the given places; null where there are none to drop."""
    kept = []
    for text, drop in zip(texts, places):
        gone = set(drop.values.to_pylist()) if drop.is_valid else None
        kept.append(None if gone is None else "\n".join([line for i, line in enumerate(text.as_py().split("\n")) if i not in gone]))
    return pa.array(kept, pa.string())


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The input rows with repeated lines taken out of ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A line is repeated when its key has at least 40 code points and at least five
    documents hold it; the document with the largest id keeps all its copies.  A null text
    is one empty line.  Rows that share an id count as one document; rows without an id
    are not counted and keep their lines.  A column named ``n_lines`` or ``n_dropped`` is replaced.
    """
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_key"),
                         F.col(text).alias("text")).where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    lines = staged(source.mapInArrow(_line_keys, _LINES), "line-keys")
    repeated, n_repeated = counted(repeated_lines(lines.select("doc_id", *KEY)), "repeated-lines")
    drops, n_drops = counted(
        join_narrow(lines, repeated, n_repeated, KEY).where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")), "line-drops")
    rows = docs.select(packed(docs), F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    joined = join_narrow(rows, drops, n_drops, ["doc_id", "text_key"], "left", row_bytes=64)
    kept = F.coalesce(_without_lines(F.when(F.col("places").isNotNull(), F.col("text")), "places"), F.col("text"))
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    n_dropped = F.coalesce(F.size("places"), F.lit(0)).cast("bigint")
    return joined.select(*unpacked(docs, **{text: kept, "n_lines": F.coalesce(breaks + 1, F.lit(1)).cast("bigint"), "n_dropped": n_dropped})) \
        .select(*[f"`{c}`" for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
