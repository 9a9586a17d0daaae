"""Count the tokens of texts by counting each distinct pre-token once.

A pre-token is a stretch of text that no piece of the vocabulary reaches across, so the
tokens of a text are the tokens of its pre-tokens.  Every distinct pre-token of the corpus
is encoded once.  The counts are then joined to the pre-token frequencies of each document
and summed; ids are never kept.

Most occurrences belong to few pre-tokens.  The counts of the commonest ones, a table of
fixed size, go to the tasks that cut the texts.  Only the others are shuffled, and none of
those is common enough to fill a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import staged

#: Pre-tokens whose counts every task holds.
COMMON = 1 << 17
#: Longer pre-tokens are known by their digest, so that keys stay short.
KEY_CHARS = 64
#: Distinct pre-tokens that a task gathers before it passes them on.
GATHERED = 1 << 18
#: Letters, a digit or other signs, with the spaces before them; spaces before a break; any other white space.
PRETOKEN = re.compile(r"[ ▁]*(?:[^\W\d_²]+|\d|(?:[^\w\s▁]|[_²\r])+)|[ ▁]+|\s")


def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The tokenizer of a sentencepiece model whose pieces all lie within pre-tokens."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    if pieces.normalize(" ﬁ  a ") != "▁▁ﬁ▁▁a▁":
        raise ValueError("the sentencepiece model must keep texts as they are and begin them with a space")
    for i in range(len(pieces)):
        if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or PRETOKEN.fullmatch(pieces.id_to_piece(i))):
            raise ValueError(f"the piece {pieces.id_to_piece(i)!r} reaches across pre-tokens")
    return pieces


def pretokens(text: str | None) -> Iterator[str]:
    """Pre-tokens of a text, which the tokenizer begins with a space unless it is empty."""
    return (found[0] for found in PRETOKEN.finditer(" " + text)) if text else iter(())


def key_of(pretoken: str) -> str:
    return pretoken if len(pretoken) < KEY_CHARS else sha256(pretoken.encode()).hexdigest()


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["pretoken", "n"])

    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            seen.update(pretokens(text.as_py()))
            if len(seen) > GATHERED:
                yield batch_of(seen)
                seen.clear()
    yield batch_of(seen)


def _piece_counts(model: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A line break is never part of a longer piece, so what follows one is encoded as within a text.
    tokenizer, before = load(model), "\n"
    start = len(tokenizer.encode(before))
    for batch in batches:
        words = batch.column(0).to_pylist()
        counts = [len(ids) - start for ids in tokenizer.encode([before + w for w in words], num_threads=1)]
        yield pa.RecordBatch.from_arrays([pa.array(map(key_of, words), pa.string()), batch.column(1), pa.array(counts, pa.int64())],
                                         ["key", "n", "pieces"])


def pretoken_counts(texts: DataFrame, model: bytes) -> DataFrame:
    """``(key, n, pieces)`` per distinct pre-token of a one-column table: how often it stands there, and its tokens."""
    return texts.mapInArrow(_occurrences, "pretoken string, n bigint") \
        .groupBy("pretoken").agg(F.sum("n").alias("n")) \
        .mapInArrow(lambda batches: _piece_counts(model, batches), "key string, n bigint, pieces bigint")


def _known_tokens(common, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = common.value
    for batch in batches:
        known, others = [], []
        for text in batch.column("text"):
            frequencies = Counter(pretokens(text.as_py()))
            known.append(sum(n * pieces.get(word, 0) for word, n in frequencies.items()))
            others.append([(key_of(word), n) for word, n in frequencies.items() if word not in pieces])
        kept = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(known, pa.int64()), pa.array(others, pa.map_(pa.string(), pa.int64()))],
            [*kept.schema.names, "known", "others"])


def count_tokens(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` per input row, without tokens that mark a beginning or an end.

    ``model`` is the path of a sentencepiece BPE file.  A null or empty text has no bytes and
    no tokens.  Repeated rows and rows without an id are counted like any other.
    """
    context = docs.sparkSession.sparkContext
    with open(model, "rb") as file:
        proto = file.read()
    load(proto)
    counts = staged(pretoken_counts(docs.select(F.col(text).alias("text")), proto), "pretoken-counts")
    commonest = counts.where(F.length("key") < KEY_CHARS).orderBy(F.desc("n"), "key").limit(COMMON).select("key", "pieces")
    common = context.broadcast(dict(zip(*commonest.toArrow().to_pydict().values())))

    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"),
                         F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"), F.col(text).alias("text"))
    known = source.mapInArrow(lambda batches: _known_tokens(common, batches),
                              "doc_id bigint, n_bytes bigint, known bigint, others map<string,bigint>")
    # Written with the rows, the row numbers stay the same whenever a lost task is run again.
    known = staged(known.withColumn("row", F.monotonically_increasing_id()), "known-tokens")
    others = known.select("row", F.explode("others").alias("key", "times")).join(counts, "key") \
        .groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rest"))
    return known.join(others, "row", "left") \
        .select("doc_id", "n_bytes", (F.col("known") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))
