"""Word and shingle hashes of whole texts, computed over Arrow batches with NumPy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Its 64-bit hash is a polynomial over the bytes, so one pass of array operations
hashes every word of a batch and no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text worked on at once.  Array operations need tens of bytes for each byte of text, and a
#: worker keeps the memory of its largest piece, so larger pieces cost every later job memory.
PIECE_BYTES = 1 << 17

_RNG = np.random.default_rng(20_240_607)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _RNG.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACE] = 0


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown to the longest array seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full((2, n), [[_BASE], [pow(_BASE, -1, 2**64)]], dtype=np.uint64)
            steps[:, 0] = 1
            self.up, self.down = np.multiply.accumulate(steps, axis=1)
        return self.up, self.down


POWERS = Powers()


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash for each run ``values[starts[i]:starts[i + 1]]``, the same wherever the run stands; zeros add nothing."""
    up, down = POWERS.of(len(values))
    return mix(np.add.reduceat(values * up[: len(values)], starts) * down[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts and the last one ends; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    ends = ends[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def pieces(ends: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Split texts into neighbouring groups of about ``size`` bytes; a longer text is a group of its own."""
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, side="right")) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and how many words each text has."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(ends) - 1, dtype=np.int64)
    ends = ends - ends[0]
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    heads = ends[:-1][ends[:-1] < len(data)]
    begins[heads] = word[heads]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, ends))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), counts
    # Bytes of white space count as zero, so a word's hash does not depend on what follows it.
    return run_hashes(_BYTE[data], starts), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of five words for each text, sorted within it, and how many it has.

    A text with fewer words has its whole word sequence as one shingle; a text without words has none.
    """
    full = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, (counts > 0).astype(np.int64))
    if not full.sum():
        return np.zeros(0, dtype=np.uint64), full
    owner = np.repeat(np.arange(len(counts)), full)
    first = np.cumsum(counts) - counts
    at = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full) + first[owner]
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    total = np.zeros(len(owner), dtype=np.uint64)
    short = (counts < SHINGLE_WORDS)[owner]
    for k in range(SHINGLE_WORDS):
        term = padded[at + k] * _PLACE[k]
        if short.any():
            term[short & (counts[owner] <= k)] = 0
        total += term
    total = mix(total)
    order = np.lexsort((total, owner)) if len(counts) > 1 else np.argsort(total)
    total, owner = total[order], owner[order]
    new = np.ones(len(total), dtype=bool)
    new[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    return total[new], np.bincount(owner[new], minlength=len(counts))


def shingle_batches(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, shingles, counts)`` for neighbouring groups of the texts of one batch."""
    data, ends = text_bytes(texts)
    for first, last in pieces(ends):
        part = ends[first : last + 1]
        yield first, last, *shingle_hashes(*word_hashes(data[part[0] : part[-1]], part))
