"""Byte-level BPE encoding and decoding through tables of distinct words.

Texts are cut into words the way the tokenizer's own pattern cuts them, all texts of a
block at once.  Each distinct word of a block is encoded once, and its ids are joined
back to every place where it stands.  Decoding joins ids with the vocabulary's pieces.

A word table per block of texts needs no shuffle.  One table for a whole corpus would
encode each rare word a few times less, but every occurrence list would cross the
network twice, which costs far more than encoding a word again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import hashing as H

LETTER, NUMBER, BLANK, OTHER = range(4)
_DECODED = "doc_id bigint, ids binary, text string"
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Texts that share one word table: about this many bytes.  The arrays of a block take tens of times as much memory.
BLOCK_BYTES = 1 << 18
#: Words whose ids a worker remembers from one block to the next.
CACHED_WORDS = 1 << 16


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For every code point, whether it is a letter, a number, white space or something else."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        for m in regex.finditer(pattern, points):
            a, b = ord(m[0][0]), ord(m[0][-1])
            kinds[a : b + 1] = kind
    return kinds


def word_starts(points: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Where words begin in texts given as code points, one after another, each starting at one of ``heads``.

    A word is a contraction, or a run of letters, of numbers or of other characters with a
    single space before it; white space that is left over makes words of its own.
    """
    n = len(points)
    kind = character_kinds()[points]
    head = np.zeros(n + 1, dtype=bool)
    head[heads] = True
    head[n] = True
    start = head[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last character of white space before a word: a space joins the word, anything else stands alone.
    blank = kind == BLANK
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~head[1:n])
    start[last] = True
    start[last[points[last] == 32] + 1] = False
    # Contractions begin where an apostrophe begins a word; the letters after one begin a new word.
    quotes = np.flatnonzero(start & (points == 39))
    for ending in CONTRACTIONS:
        at = quotes[quotes + len(ending) < n]
        for i, c in enumerate(ending, 1):
            at = at[(points[at + i] == ord(c)) & ~head[at + i]]
        start[at + 1] = False
        after = at + 1 + len(ending)
        after = after[after < n]
        # What follows is cut as if the text began there.
        start[after] = True
        quotes = np.setdiff1d(quotes, at, assume_unique=True)
    return np.flatnonzero(start)


class Vocabulary:
    """A byte-level BPE tokenizer file: its merges, special tokens, and the bytes of every piece."""

    def __init__(self, file: bytes) -> None:
        spec = json.loads(file)
        model, self.special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Printable bytes stand for themselves in pieces; the others are shifted beyond 255, in order.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        # Pieces in the order in which they are merged, single bytes first.
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        order = dict.fromkeys([*shown, *("".join(m) for m in merges)])
        self.id_of_rank = np.array([model["vocab"][piece] for piece in order], dtype=np.uint32)
        ranks = {bytes(shown[c] for c in piece): rank for rank, piece in enumerate(order)}
        bpe = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.ranks_of = lru_cache(maxsize=CACHED_WORDS)(bpe.encode_ordinary)
        pieces = {i: bytes(shown[c] for c in piece) for piece, i in model["vocab"].items()}
        pieces |= {i: piece.encode() for piece, i in self.special.items()}
        self.sizes = np.array([len(pieces.get(i, b"")) for i in range(max(pieces) + 1)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(len(self.sizes))), dtype=np.uint8)
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one word after another, and how many each has; a special token is a word of its own."""
        table = [self.ranks_of(w) for w in words]
        sizes = np.fromiter(map(len, table), dtype=np.int64, count=len(table))
        ids = self.id_of_rank[np.fromiter(chain.from_iterable(table), dtype=np.int64, count=int(sizes.sum()))]
        found = [(i, self.special[w]) for i, w in enumerate(words) if w in self.special]
        if found:
            at, special = np.array(found).T
            first = np.cumsum(sizes) - sizes
            ids[first[at]] = special
            gone = ragged(first[at] + 1, sizes[at] - 1)
            ids, sizes[at] = np.delete(ids, gone), 1
        return ids, sizes

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids: the bytes of their pieces."""
        return self.bytes[ragged(self.starts[ids], self.sizes[ids])].tobytes().decode("utf-8", "replace")


#: Vocabularies that a worker has built, by the digest of their file.
_BUILT: dict[str, Vocabulary] = {}


def _vocabulary(shipped: tuple[str, Broadcast]) -> Vocabulary:
    digest, file = shipped
    if digest not in _BUILT:
        _BUILT[digest] = Vocabulary(file.value)
    return _BUILT[digest]


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of the runs ``starts[i] : starts[i] + sizes[i]``, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def _cut(texts: list[str], split) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of the texts, the word numbers of all texts, and how many each text has."""
    parts, owner = [], []
    for i, text in enumerate(texts):
        found = [p for p in split.split(text) if p] if split and split.search(text) else [text] if text else []
        parts += found
        owner += [i] * len(found)
    if not parts:
        return [], np.zeros(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
    whole = "".join(parts)
    points = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    heads = np.cumsum(sizes) - sizes
    starts = word_starts(points, heads)
    if split and any(map(split.fullmatch, parts)):
        # A special token is one word, whatever characters it has.
        special = np.array([split.fullmatch(p) is not None for p in parts])
        starts = np.setdiff1d(starts, ragged(heads[special] + 1, sizes[special] - 1), assume_unique=True)
    hashes = H.run_hashes(H.mix(points.astype(np.uint64) + np.uint64(1)), starts)
    _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    ends = np.append(starts[1:], len(points))
    words = [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    of = np.asarray(owner)[np.searchsorted(heads, starts, side="right") - 1]
    return words, number.astype(np.int32), np.bincount(of, minlength=len(texts))


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, one text after another, and how many each has."""
    words, numbers, counts = _cut(texts, vocabulary.split)
    flat, sizes = vocabulary.encode_words(words)
    places = ragged((np.cumsum(sizes) - sizes)[numbers], sizes[numbers])
    before = np.concatenate([[0], np.cumsum(sizes[numbers])])
    return flat[places], np.diff(before[np.concatenate([[0], np.cumsum(counts)])])


def _encode(shipped: tuple[str, Broadcast], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(shipped)
    for batch in batches:
        _, ends = H.text_bytes(batch.column(1))
        for first, last in H.pieces(ends, BLOCK_BYTES):
            part = batch.slice(first, last - first)
            ids, counts = encode_texts([t or "" for t in part.column(1).to_pylist()], vocabulary)
            edges = np.concatenate([[0], np.cumsum(counts)]).tolist()
            packed = pa.array([ids[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), packed], ["doc_id", "ids"])


def _decode(shipped: tuple[str, Broadcast], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(shipped)
    for batch in batches:
        texts = [vocabulary.decode(np.frombuffer(i.as_buffer(), dtype=np.uint32) if i.is_valid else np.zeros(0, np.uint32))
                 for i in batch.column(1)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def _shipped(df: DataFrame, tokenizer: str) -> tuple[str, Broadcast]:
    """The digest of a tokenizer file, and the file sent to every executor."""
    with open(tokenizer, "rb") as file:
        content = file.read()
    return sha256(content).hexdigest(), df.sparkSession.sparkContext.broadcast(content)


def encode(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids)`` per input row: token ids packed as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE file.  Special tokens written out in a text
    become their ids; none are added.  A null or empty text has no ids.
    """
    shipped = _shipped(docs, tokenizer)
    return _source(docs, doc_id, text).mapInArrow(lambda batches: _encode(shipped, batches), "doc_id bigint, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids, text)`` for rows of ``(doc_id, ids)`` as :func:`encode` returns them."""
    shipped = _shipped(encoded, tokenizer)
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decode(shipped, batches), _DECODED)


def round_trip(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """:func:`encode` followed by :func:`decode`, in one pass through the Python workers."""
    shipped = _shipped(docs, tokenizer)
    return _source(docs, doc_id, text).mapInArrow(lambda batches: _decode(shipped, _encode(shipped, batches)), _DECODED)


def _source(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
