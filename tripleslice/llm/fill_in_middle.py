"""Fill-in-middle examples: move the middle of a text behind its prefix and suffix.

Two places cut a text into prefix, middle and suffix.  The texts of a batch are taken apart
into one list of characters per text; characters are sorted into the three parts by their
ordinals, and the parts are joined again, all in Arrow arrays.  Very long texts pass in
slices, so memory does not depend on the longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = "<[PSM]>"
#: Characters that are taken apart at a time.
SLICE = 1 << 19


def characters(texts: pa.StringArray) -> pa.ListArray:
    """The code points of every text, as lists of strings."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets - offsets[0]), pa.int32()), units)


def _joined(strings: pa.Array, owners: np.ndarray, n: int) -> pa.Array:
    """Join neighbouring strings of the same owner; one string for each of ``n`` owners."""
    ends = np.cumsum(np.bincount(owners, minlength=n))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), strings), "")


def _parts(texts: pa.StringArray, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of every text, which end after ``first``, ``second`` and all characters."""
    lists = characters(texts)
    units, owners = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    ordinals = np.arange(len(units)) - lists.offsets.to_numpy()[owners]
    roles = (ordinals >= first[owners]).astype(np.int8) + (ordinals >= second[owners])
    return [_joined(units.filter(pa.array(roles == role)), owners[roles == role], len(texts)) for role in range(3)]


def split_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of every text, taken apart at most :data:`SLICE` characters at a time."""
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    slices = -(-sizes // SLICE).clip(min=1)
    if slices.max(initial=1) > 1:
        owners = np.repeat(np.arange(len(texts)), slices)
        at = (np.arange(len(owners)) - (np.cumsum(slices) - slices)[owners]) * SLICE
        pieces = pa.array([texts[i].as_py()[a : a + SLICE] for i, a in zip(owners.tolist(), at.tolist())], pa.string())
        return [_joined(part, owners, len(texts)) for part in split_texts(pieces, first[owners] - at, second[owners] - at)]
    block = np.cumsum(sizes) // SLICE
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    found = [_parts(texts[a:b], first[a:b], second[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    return [pa.concat_arrays(part) for part in zip(*found)]


@F.arrow_udf(StringType())
def _rearranged(text: pa.Array, first: pa.Array, second: pa.Array, suffix_first: pa.Array) -> pa.Array:
    """The parts of each text behind their marks; null where the text is null."""
    numbers = lambda column: column.fill_null(0).to_numpy(zero_copy_only=False)
    prefix, middle, suffix = split_texts(text.cast(pa.string()).fill_null(""), numbers(first), numbers(second))
    join = lambda *parts: pc.binary_join_element_wise(*parts, "")
    moved = pc.if_else(suffix_first, join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    return pc.if_else(text.is_valid(), moved, pa.scalar(None, pa.string()))


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: str = "1",
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` per input row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` for a text
    left as it is: a share of all texts, empty and null ones, and those that contain a mark.
    The cuts and the form follow from a hash of ``seed`` and the id, so reruns agree and
    repeated rows are treated alike; a missing id counts as an empty one.  ``n`` is the length in code points.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), digest.alias("digest"))
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint")
    n = F.length("text").cast("bigint")
    a, b = draw(0) % (n + 1), draw(1) % (n + 1)
    plain = (n == 0) | F.col("text").rlike(_MARKS) | (draw(2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", n.alias("n"), form.alias("form"), F.least(a, b).alias("first"), F.greatest(a, b).alias("second"))
    moved = F.col("form") != "plain"
    output = _rearranged(F.when(moved, F.col("text")), "first", "second", F.col("form") == "spm")
    return rows.select("doc_id", "n", "form", F.when(moved, F.col("first")).alias("prefix_chars"),
                       F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"),
                       F.coalesce(output, F.col("text")).alias("output"))


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, _MARKS, -1)
    in_order = lambda *order: F.concat(*[F.get(parts, F.lit(i)) for i in order])
    return F.when(form == "psm", in_order(1, 3, 2)).when(form == "spm", in_order(2, 3, 1)).otherwise(output)
