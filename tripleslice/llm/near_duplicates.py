"""Near-duplicate documents: MinHash bands propose them, odd sketches weed out, whole sets decide.

A document is the set of its distinct five-word shingles, and two documents are linked
when the sets' Jaccard similarity reaches a threshold, 0.85 unless another is given.

1. One pass over the texts writes a narrow table: set size, set fingerprint, MinHash
   bands and an odd sketch.  Documents with equal sets continue as one class.
2. Classes that share a band are compared by odd sketch: the MinHash samples toggle
   bits of a short bitmap, and the population count of two bitmaps' XOR estimates high
   similarities closely.  Pairs clearly below the threshold fall away here.
3. What stays connected is compared on full shingle sets, read again for these few.

The threshold decides how many samples make a band and how far apart sketches may be:
a pair right at it shares no band with a probability of at most 1e-5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.components import component_roots
from . import hashing as H
from .blocks import block_pairs, edge_batch, forest
from .tables import counted, join_narrow, staged

SAMPLES = 100
SKETCH_BITS = 512
PERCENT = 85
#: Most probable miss of a pair at the threshold by all bands.
MISSED = 1e-5
#: How many standard deviations of the samples an estimated similarity may lie under the threshold.
#: Four, and a little for samples that toggle the same bit.
SKETCH_MARGIN = 4.2
SKETCH_BLOCK = 2048
SHINGLE_BLOCK = 1 << 19

_SEEDS = np.random.default_rng(7).integers(1, 2**63, SAMPLES, dtype=np.uint64) | np.uint64(1)

SIGNATURE = "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, bands array<bigint>, sketch binary"


def band_rows(percent: int) -> int:
    """Samples in a band: as many as keep the chance to miss a pair at the threshold within ``MISSED``."""
    fits = [r for r in range(1, SAMPLES + 1)
            if SAMPLES % r == 0 and (1 - (percent / 100) ** r) ** (SAMPLES // r) <= MISSED]
    return max(fits, default=1)


def most_differing_bits(percent: int) -> int:
    """Bits in which the sketches of a pair at the threshold may differ."""
    similar = percent / 100
    floor = similar - SKETCH_MARGIN * (similar * (1 - similar) / SAMPLES) ** 0.5
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * SAMPLES * (1 - floor))))


def minhash(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash samples, one row for each set ``shingles[starts[i]:starts[i + 1]]``."""
    out = np.empty((len(starts), SAMPLES), dtype=np.uint64)
    for k, seed in enumerate(_SEEDS):
        out[:, k] = np.minimum.reduceat(shingles * seed, starts)
    return out


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps, eight 64-bit words a row: each sample toggles the bit it hashes to."""
    bit = H.mix(samples + _SEEDS) % np.uint64(SKETCH_BITS)
    out = np.zeros((len(samples), SKETCH_BITS // 64), dtype=np.uint64)
    rows = np.arange(len(samples))
    for k in range(samples.shape[1]):
        out[rows, bit[:, k] >> np.uint64(6)] ^= np.uint64(1) << (bit[:, k] & np.uint64(63))
    return out


def _signatures(rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_bands = SAMPLES // rows
    for batch in batches:
        ids = batch.column(0)
        for first, last, shingles, counts in H.shingle_batches(batch.column(1)):
            full = np.flatnonzero(counts)
            keys = np.zeros((2, len(counts)), dtype=np.uint64)
            bands = np.zeros((len(counts), n_bands), dtype=np.uint64)
            sketch = np.zeros((len(counts), SKETCH_BITS // 64), dtype=np.uint64)
            if len(full):
                starts = (np.cumsum(counts) - counts)[full]
                keys[0, full] = np.add.reduceat(shingles, starts)
                keys[1, full] = np.bitwise_xor.reduceat(H.mix(shingles), starts)
                samples = minhash(shingles, starts)
                sketch[full] = odd_sketch(samples)
                for b in range(n_bands):
                    part = samples[:, b * rows : (b + 1) * rows] * _SEEDS[:rows]
                    bands[full, b] = H.mix(part.sum(axis=1, dtype=np.uint64) + _SEEDS[b])
            offsets = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * n_bands)
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, last - first), pa.array(counts.astype(np.int64)), *map(pa.array, keys.view(np.int64)),
                pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel())),
                pa.array([row.tobytes() for row in sketch], pa.binary()),
            ], ["doc_id", "n_shingles", "key_a", "key_b", "bands", "sketch"])


def _sketch_edges(far: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning edges of the pairs in each group whose sketches are close."""
    for batch in batches:
        edges = []
        for members in batch.column(0):
            ids = members.values.field(0).to_numpy()
            bits = np.frombuffer(b"".join(members.values.field(1).to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
            near = lambda x, rest: np.bitwise_count(bits[rest] ^ bits[x]).sum(axis=1) <= far
            edges += [(ids[x], ids[y]) for x, y in forest(len(ids), near)]
        yield edge_batch(edges)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, shingles, counts in H.shingle_batches(batch.column(2)):
            ends = np.concatenate([[0], np.cumsum(counts)])
            sets = [shingles[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, last - first), batch.column(1).slice(first, last - first),
                pa.array(sets, pa.binary())], ["grp", "doc_id", "shingles"])


def _exact_edges(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning edges of the pairs in each group whose full sets are similar enough."""
    for batch in batches:
        edges = []
        for members in batch.column(0):
            ids = members.values.field(0).to_numpy()
            sets = [np.frombuffer(s, dtype=np.uint64) for s in members.values.field(1).to_pylist()]
            sizes = np.array([len(s) for s in sets])
            _, flat = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            mark = np.zeros(len(flat), dtype=np.int64)

            def similar(x: int, rest: np.ndarray) -> np.ndarray:
                own = flat[starts[x] : starts[x] + sizes[x]]
                mark[own] = 1
                shared = np.add.reduceat(mark[flat], starts)[rest]
                mark[own] = 0
                return 100 * shared >= percent * (sizes[rest] + sizes[x] - shared)

            edges += [(ids[x], ids[y]) for x, y in forest(len(ids), similar)]
        yield edge_batch(edges)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked from a similarity of ``percent`` in a hundred (50 to 100).
    ``component_id`` is the smallest id reachable over links; ``kept`` marks the document
    with that id.  Texts without words are linked with nothing.  Rows that share an id
    are judged by their own texts, so one may stay and another go; rows without an id are linked with nothing and stay.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    rows, far = band_rows(percent), most_differing_bits(percent)
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    signed = staged(source.mapInArrow(lambda batches: _signatures(rows, batches), SIGNATURE), "signatures")
    key = ["n_shingles", "key_a", "key_b"]
    classes, n_classes = counted(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(*key)
        .agg(F.min(F.struct("doc_id", "sketch", "bands")).alias("c")).select(*key, "c.*"), "classes")
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("weight")).where("weight > 1")
    members = banded.join(shared.select("band"), "band").join(classes.select("doc_id", "sketch"), "doc_id")
    proposed = block_pairs(members, "band", shared, SKETCH_BLOCK, F.struct("doc_id", "sketch"), "doc_id") \
        .select("members").mapInArrow(lambda batches: _sketch_edges(far, batches), "src bigint, dst bigint")
    roots = staged(component_roots(proposed).select(F.col("entity").alias("doc_id"), F.col("component").alias("grp")), "near")
    active, n_active = counted(roots.union(roots.select("grp", "grp").distinct()), "near-groups")
    weights = active.join(classes.select("doc_id", "n_shingles"), "doc_id").groupBy("grp") \
        .agg(F.sum("n_shingles").alias("weight"))
    sets = join_narrow(source, active, n_active, "doc_id").select("grp", "doc_id", "text") \
        .mapInArrow(_shingle_sets, "grp bigint, doc_id bigint, shingles binary").where(F.length("shingles") > 0)
    linked = block_pairs(sets, "grp", weights, SHINGLE_BLOCK, F.struct("doc_id", "shingles"), "doc_id") \
        .select("members").mapInArrow(lambda batches: _exact_edges(percent, batches), "src bigint, dst bigint")
    found = component_roots(linked).select(F.col("entity").alias("first_id"), "component")
    classes = classes.select(*key, F.col("doc_id").alias("first_id")).join(found, "first_id", "left") \
        .select(*key, F.coalesce("component", "first_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return join_narrow(signed.select("doc_id", *key), classes, n_classes, key, "left") \
        .select("doc_id", "n_shingles", component.alias("component_id"),
                F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
