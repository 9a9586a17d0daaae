"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class has a mean and a covariance, shrunk towards the pooled covariance and a
multiple of the identity.  A text's score is the difference of the two log densities,
that is of Mahalanobis distances taken with cached Cholesky factors, as a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import hashing as H
from .tables import join_narrow, counted, staged

#: Character classes whose share of a text is a feature.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:'\"()-",
    "shout": b"!?",
    "symbol": b"#$%&*+/<=>@\\^_`{}~[]",
    "bar": b"|",
    "space": b" \t\r\x0b\x0c",
    "line": b"\n",
}
FEATURES = ["length", *CLASSES, "word_length", "distinct_words", "same_as_previous"]
#: Weights of the pooled covariance and of the identity in each class covariance.
POOLED, IDENTITY = 0.05, 0.01

_CLASS = np.zeros(256, dtype=np.uint8)
for _i, _chars in enumerate(CLASSES.values(), 1):
    _CLASS[list(_chars)] = _i


def _document_features(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text; an empty text has the values of zero counts."""
    n, sizes = len(ends) - 1, np.diff(ends).astype(float)
    owner = np.repeat(np.arange(n), np.diff(ends))
    kinds = len(CLASSES) + 1
    counts = np.bincount(owner * kinds + _CLASS[data], minlength=n * kinds).reshape(n, kinds)[:, 1:]
    words, n_words = H.word_hashes(data, ends)
    of = np.repeat(np.arange(n), n_words)
    order = np.lexsort((words, of))
    fresh = np.ones(len(words), dtype=bool)
    fresh[1:] = (words[order][1:] != words[order][:-1]) | (of[1:] != of[:-1])
    distinct = np.bincount(of[order][fresh], minlength=n)
    same = np.bincount(of[1:][(words[1:] == words[:-1]) & (of[1:] == of[:-1])], minlength=n)
    share = lambda part, whole: np.log((part + 0.5) / (whole + 1.0))
    return np.column_stack([
        np.log1p(sizes), share(counts, sizes[:, None]), share(sizes - counts[:, -2:].sum(axis=1), n_words),
        share(distinct, n_words), share(same, n_words),
    ])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = H.text_bytes(batch.column(1))
        for first, last in H.pieces(ends):
            part = ends[first : last + 1]
            rows = _document_features(data[part[0] : part[-1]], part - part[0])
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, last - first),
                pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))], ["doc_id", "features"])


def document_features(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, features)`` for every row; ``features`` follows :data:`FEATURES`."""
    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")) \
        .mapInArrow(_features, "doc_id bigint, features array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverse Cholesky factors of the covariances, and log weights, for labels 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        density = [w - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                   for m, f, w in zip(self.means, self.factors, self.weights)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(labelled: DataFrame, label: str = "label") -> Discriminant | float:
    """Fit on ``(features, label)`` rows with label 0 or 1, from sums taken over all of them.

    With fewer than two rows of either class it returns the share of label 1 (0.5 without
    labels), which is then every text's score.
    """
    d = len(FEATURES)
    x = [F.col("features")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = {r["label"]: r for r in labelled.where(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in x]).alias("x"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("xx")).collect()}
    n = np.array([sums[k]["n"] if k in sums else 0 for k in (0, 1)], dtype=float)
    if n.min() < 2:
        return float(n[1] / n.sum()) if n.sum() else 0.5
    means = np.array([sums[k]["x"] for k in (0, 1)]) / n[:, None]
    covariances = np.empty((2, d, d))
    for k in (0, 1):
        for (i, j), s in zip(pairs, sums[k]["xx"]):
            covariances[k, i, j] = covariances[k, j, i] = s / n[k] - means[k, i] * means[k, j]
    pooled = np.average(covariances, axis=0, weights=n)
    ridge = IDENTITY * max(np.trace(pooled) / d, 1e-9) * np.eye(d)
    shrunk = (1 - POOLED - IDENTITY) * covariances + POOLED * pooled + ridge
    lower = np.linalg.cholesky(shrunk)
    logs = np.log(n / n.sum()) - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(lower), logs)


def score_features(features: DataFrame, model: Discriminant | float) -> DataFrame:
    """``(doc_id, score)`` for every row of features."""
    if isinstance(model, float):
        return features.select("doc_id", F.lit(model).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))], ["doc_id", "score"])

    return features.mapInArrow(score, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, kept away from fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_rows(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features with their ``label``, outside the held-out fifth; of several labels for one id the lowest counts."""
    known, n = counted(labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
                       .agg(F.min("quality").alias("label")), "labels")
    return join_narrow(features.where(~held_out(F.col("doc_id"))), known, n, "doc_id")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score`` per row of ``docs``, learnt from ``labels`` (doc_id, quality) outside the held-out fifth.

    Only the text decides a score.  Empty and null texts are scored like any other; rows
    with a null id are scored and never used for fitting.
    """
    features = staged(document_features(docs), "features")
    return score_features(features, fit_discriminant(training_rows(features, labels))).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns.

    Each row is judged by its own text, so rows with null or repeated ids need no join.
    """
    model = fit_discriminant(training_rows(document_features(docs, text=text), labels))
    if isinstance(model, float):
        return docs if model >= threshold else docs.limit(0)
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = H.text_bytes(batch.column(at))
            for first, last in H.pieces(ends):
                part = ends[first : last + 1]
                scores = model.scores(_document_features(data[part[0] : part[-1]], part - part[0]))
                yield batch.slice(first, last - first).filter(pa.array(scores >= threshold))

    return docs.mapInArrow(keep, docs.schema)
