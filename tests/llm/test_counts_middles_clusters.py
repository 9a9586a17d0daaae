"""Token counts, fill-in-middle examples and centroid clusters against plain-Python versions."""

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripleslice.llm import centroid_clusters, fill_in_middle, jobs, token_counts

#: Made-up texts: runs of spaces, breaks, marks, special strings, several scripts, empty, null and very long ones.
TEXTS = ["", None, " ", "a  b   c ", "\n\n x\n", "<s>tab\tand\r\nbreak</s>", "▁ under ▁▁score", "日本語の文章 と café é ﬁ", "\x00﻿\U0001F600",
         "word " * 30_000, "x" * 5_000, "no middle <M> here", "The same text.", "The same text.", "https://example.org/" + "path/" * 40]
SCHEMA = "doc_id long, text string, known string, `row` int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(3, "repeated id", None, None), (None, "no id", "", 0)], SCHEMA)


@pytest.fixture(scope="module")
def model():
    return jobs.tokenizer_path("piece_bpe_32k.model")


@pytest.mark.parametrize("common", [0, 3, 1 << 17])
def test_token_counts_are_those_of_the_library(docs, model, monkeypatch, common):
    monkeypatch.setattr(token_counts, "COMMON", common)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    expected = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in docs.collect()]
    found = [tuple(r) for r in token_counts.count_tokens(docs, model).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_token_counts_of_the_small_table_are_those_of_the_library(spark, small, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    expected = {r.doc_id: len(library.encode(r.text or "")) for r in jobs.table(spark, small, "documents").collect()}
    assert {r.doc_id: r.n_tokens for r in jobs.document_token_counts(spark, small).collect()} == expected


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(" ▁\n\r\t.,<>aeE1²é日\x00"), max_size=40))
def test_pretokens_count_like_the_whole_text(model, text):
    with open(model, "rb") as file:
        tokenizer = token_counts.load(file.read())
    parts = list(token_counts.pretokens(text))
    assert "".join(parts) == (" " + text if text else "")
    assert sum(len(tokenizer.encode("\n" + p)) - 2 for p in parts) == len(tokenizer.encode(text))


def expected_middle(doc_id, text):
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("at_a_time", [7, 1 << 19])
def test_characters_are_sorted_into_parts(at_a_time, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "SLICE", at_a_time)
    texts = ["", "a", "日本語の文章 と café", "x" * 50, "", "é" * 7, "\U0001F600" * 8]
    for first, second in ((0, 0), (0, 3), (2, 2), (3, 9), (60, 60)):
        first, second = (np.minimum(n, [len(t) for t in texts]) for n in (first, second))
        found = fill_in_middle.split_texts(pa.array(["skipped", *texts])[1:], first, second)
        expected = [[t[:a] for t, a in zip(texts, first)], [t[a:b] for t, a, b in zip(texts, first, second)], [t[b:] for t, b in zip(texts, second)]]
        assert [part.to_pylist() for part in found] == expected


def test_middles_are_moved_and_restored(docs, spark, small):
    for table in (docs, jobs.table(spark, small, "documents")):
        found = fill_in_middle.fill_in_middle(table).withColumn("restored", fill_in_middle.restored("output", "form")).collect()
        expected = [expected_middle(r.doc_id, r.text) for r in table.select("doc_id", "text").collect()]
        assert sorted((tuple(r)[:-1] for r in found), key=str) == sorted(expected, key=str)
        assert sorted(r.restored for r in found) == sorted(r.text or "" for r in table.select("text").collect())
        assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_the_middle_is_cut_out_once_per_text(docs):
    moved = fill_in_middle.fill_in_middle(docs)
    shown = moved.withColumns({"restored": fill_in_middle.restored("output", "form"), "size": F.length("output")})._jdf.queryExecution().executedPlan().toString()
    assert shown.count("ArrowEvalPython") == 1 and "Exchange" not in shown


def expected_clusters(rows, k=8, rounds=10):
    kept = [(i, [int(np.floor(1024 * float(np.float32(c)))) for c in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(c is not None and np.isfinite(c) for c in v)]
    order = sorted(kept, key=lambda r: (sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    x, centroids = np.array([v for _, v in kept]), np.array([v for _, v in order[:k]])
    for turn in range(rounds + 1):
        far = ((x[:, None] - centroids) ** 2).sum(axis=2)
        of = far.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([x[of == c].sum(axis=0) // (of == c).sum() if (of == c).any() else centroids[c] for c in range(len(centroids))])
    return sorted(((i, int(c), int(d)) for (i, _), c, d in zip(kept, of, far.min(axis=1))), key=str), centroids.tolist()


def vector_rows():
    """Made-up vectors around a few points, with copies, ties and ones that can't be measured."""
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(12, 64)), 20, axis=0) + 0.3 * rng.normal(size=(240, 64))
    rows = [(i, v) for i, v in enumerate(x.astype(np.float32).tolist())]
    rows += [(1000 + i, rows[0][1]) for i in range(40)] + [(0, rows[7][1]), (None, rows[9][1]), (2000, [0.0] * 64), (2001, [0.5] * 64)]
    return rows, [(3000, None), (3001, []), (3002, [1.0] * 63), (3003, [float("nan")] * 64), (3004, [float("inf")] * 64), (3005, [None] * 64)]


@pytest.mark.parametrize("part", [slice(None), slice(5), slice(8)])
def test_clusters_match_brute_force(spark, part):
    rows, odd = vector_rows()
    rows = rows[part]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<float>, cluster string").repartition(3)
    assigned, centroids = centroid_clusters.cluster_vectors(table)
    assert (sorted((tuple(r) for r in assigned.collect()), key=str), centroids) == expected_clusters(rows)


def test_cluster_report_of_the_small_table(spark, small):
    rows = [tuple(r) for r in jobs.table(spark, small, "embeddings").select("vec_id", "embedding").collect()]
    assigned, centroids = expected_clusters(rows)
    found = jobs.embedding_clusters(spark, small).collect()
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in found), key=str) == assigned
    for r in found:
        assert r.cluster_inertia == sum(d for _, c, d in assigned if c == r.cluster) and r.inertia == sum(d for *_, d in assigned)
        assert r.centroid_sha256 == sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_empty_tables_give_empty_results(spark, docs, model):
    none = docs.limit(0)
    assert not token_counts.count_tokens(none, model).collect() and not fill_in_middle.fill_in_middle(none).collect()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert not centroid_clusters.cluster_report(*centroid_clusters.cluster_vectors(vectors)).collect()
