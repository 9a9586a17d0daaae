"""Document operators against plain-Python versions, on small made-up rows and the small tables."""

import json
import os
import re
import time
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tripleslice.llm import bpe, jobs, license_scan, line_dedup, near_duplicates, quality, sharding, source_mix

DOCS = "doc_id long, text string, lang string, source string, _row string"
PROSE = " ".join(f"w{i}" for i in range(200))
LINE = "This line is long enough to be boilerplate, and is made up."
#: Made-up texts: copies, near copies, shared lines, notices, empty, null and very long ones.
ROWS = [
    (1, PROSE, "en", "a"), (2, PROSE, "en", "a"), (3, PROSE + " more", "en", None), (4, PROSE.upper(), None, "b"),
    (5, "", "en", "b"), (6, None, None, None), (7, "one two", "de", "a"), (8, "One\ttwo ", "de", "a"),
    *[(i, f"head {i}\n {LINE} \n{LINE.upper()}\nend", "fr", "c") for i in range(10, 17)],
    (20, "CC-BY 4.0. All rights reserved; GNU General Public License v3 cc by cc by", "en", "a"),
    (21, "x " * 300_000, "en", "a"), (22, "don't  stop\r\n　<|endoftext|> café \U0001F600 12ab'll", "en", "a"),
    (20, "repeated id", "en", "a"), (None, PROSE, "en", "a"), (None, None, None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "clash") for r in ROWS], DOCS)


@pytest.fixture(scope="module")
def real(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_duplicate_groups(rows, percent=85):
    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_match_all_pairs(real):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(real).collect()}
    assert found == near_duplicate_groups([tuple(r) for r in real.collect()])


def test_near_duplicates_of_odd_rows(docs):
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    found = {r.doc_id: r.component_id for r in rows}
    assert [found[i] for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 1, 1, 1, 5, 6, 7, 7]
    assert all(r.kept for r in rows if r.doc_id is None)


def test_near_duplicates_at_a_lower_threshold(spark):
    # Made-up pairs: 80 of 100 shingles are shared, exactly the threshold; every fifth pair shares 79 of 101.
    rows = []
    for i in range(0, 1000, 2):
        words = [f"p{i}w{k}" for k in range(94)]
        shared = 83 if i % 10 == 0 else 84
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:shared] + [w + "x" for w in words[shared:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, percent=80).collect()}
    assert found == {i: i if i % 10 < 2 else i - i % 2 for i, _ in rows}
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert {r.doc_id for r in kept} == {i for i, _ in rows if i % 2 == 0 or i % 10 == 1}


def without_shared_lines(rows):
    key = lambda line: lower(line.strip(" \t\n\r\x0b\x0c"))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    drop = lambda i, line: len(holders.get(key(line), ())) >= 5 and i != max(holders[key(line)])
    return {i: "\n".join(line for line in (t or "").split("\n") if not drop(i, line)) for i, t in rows}


def test_line_dedup_matches_plain_python(real, docs):
    unique = docs.where("doc_id is not null and text != 'repeated id' or text is null and doc_id = 6").select("doc_id", "text")
    for table in (real, unique):
        expected = without_shared_lines([tuple(r) for r in table.collect()])
        assert {r.doc_id: r.text or "" for r in line_dedup.drop_repeated_lines(table).collect()} == expected
    assert line_dedup.drop_repeated_lines(docs).count() == len(ROWS)


def test_tokens_match_the_tokenizers_library(real, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    reference.no_truncation()
    reference.no_padding()
    for table in (real, docs.where("doc_id is not null and text != 'repeated id'")):
        texts = dict(table.select("doc_id", "text").collect())
        for r in bpe.round_trip(table, path).collect():
            ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
            assert np.frombuffer(r.ids, dtype="<u4").tolist() == ids
            assert r.text == reference.decode(ids, skip_special_tokens=False)


def base_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_license_base_phrases_match_plain_python(spark, real, docs):
    for table in (real, docs.where("doc_id is not null and text != 'repeated id'")):
        texts = dict(table.select("doc_id", "text").collect())
        rows = license_scan.license_report(license_scan.detect_licenses(table)).collect()
        assert len(rows) == table.count()
        for r in rows:
            if r.doc_id in texts:
                assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base_places(texts[r.doc_id]), r.doc_id
                assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_license_names_versions_and_overlaps(spark):
    # made-up notices, with the labels and the score that each must get
    notices = {
        "GNU Lesser General Public License v2.1": ("gpl,lgpl-2.1", 0.9),
        "GNU Affero General Public License v3.0": ("agpl-3,gpl", 0.9),
        "the Apache License, Version 2.0": ("apache-2.0", 0.9),
        "Mozilla Public License v. 2.0": ("mpl-2.0", 0.9),
        "Mozilla Public Licence": ("mpl", 0.7),
        "GPLv3 or GPL version 2": ("gpl-2,gpl-3", 0.9),
        "SPDX-License-Identifier: CC-BY-4.0": ("cc-by,cc-by-4.0", 1.0),
        "MIT License, and the MIT license": ("mit", 0.7),
        "Copyright 2020. All rights reserved.": ("copyright-notice,reserved", 0.4),
        "a general licence to drive": ("", 0.0),
    }
    table = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = license_scan.detect_licenses(table)
    rows = {r.doc_id: (r.labels, r.score) for r in license_scan.license_report(found).collect()}
    assert {text: rows[i] for i, text in enumerate(notices)} == notices
    # The name within a versioned name is suppressed; the base phrase stays, at its own place.
    spans = [(d.start, d.end, d.label) for d in found.where("doc_id = 0").first().detections]
    assert spans == [(0, 7, "lgpl-2.1"), (2, 5, "gpl")]


def test_shards_are_even_and_gapless(docs, real):
    for table in (docs.select("doc_id", "text"), real):
        shards = defaultdict(list)
        for r in sharding.assign_shards(table, 7).collect():
            shards[r.shard].append(r.slot)
        sizes = [len(shards[i]) for i in range(7)]
        assert sum(sizes) == table.count() and max(sizes) - min(sizes) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in shards.values())


def test_quality_separates_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = jobs.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 40 and sum(r.predicted == r.quality for r in rows) / len(rows) >= 0.9


def test_quality_without_labels_and_with_odd_rows(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.quality_scores(docs, none).collect()} == {0.5}
    assert quality.keep_good(docs, none, 0.3).count() == len(ROWS)


def test_mix_meets_its_targets(spark, data_dir):
    real = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    mixed = source_mix.mix_sources(real, source_mix.layout_topic(F.col("text"))).collect()
    before, after = defaultdict(float), defaultdict(float)
    for r in mixed:
        before[r.source] += r.mix_tokens
        after[r.source] += r.mix_tokens * r.mix_probability
    aim = {s: (n / sum(before.values())) ** 0.8 for s, n in before.items()}
    for s in before:
        assert after[s] / sum(after.values()) == pytest.approx(aim[s] / sum(aim.values()), abs=0.005)


def test_rare_rows_do_not_shrink_the_mix(spark):
    # Made-up texts: two large sources, and one short text that is the only one of its source and language.
    rows = [(i, "word " * 200, "en", "a" if i % 5 else "b") for i in range(1000)] + [(1000, "mot", "fr", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = source_mix.mix_sources(docs, F.lit("x"))
    report = {(r.attribute, r.value): r for r in source_mix.mix_report(mixed).collect()}
    # Source b has 20 % of the tokens and a target of 24.8 %, so 80 % of all can stay.
    assert report["all", None]["yield"] == pytest.approx(0.806, abs=0.01)
    assert report["source", "rare"]["yield"] == 1 and report["source", "b"]["yield"] == pytest.approx(1, abs=0.01)
    assert all(abs(r.deviation) <= 0.001 for r in report.values())


def test_empty_tables(docs):
    empty = docs.limit(0)
    path = jobs.tokenizer_path()
    for found in (near_duplicates.near_duplicates(empty), line_dedup.drop_repeated_lines(empty), bpe.round_trip(empty, path),
                  license_scan.detect_licenses(empty), sharding.assign_shards(empty.select("doc_id"), 3),
                  source_mix.mix_sources(empty, F.lit("x")), quality.document_features(empty)):
        assert found.count() == 0


def test_mix_keeps_odd_rows(docs):
    mixed = source_mix.mix_sources(docs, source_mix.layout_topic(F.col("text"))).collect()
    assert len(mixed) == len(ROWS) and all(0 <= r.mix_probability <= 1 for r in mixed)


def test_columns_of_the_caller_come_back(spark):
    # Made-up columns with the names that operators use inside, and with names that they return.
    inside = ["_id", "_key", "_at", "_cell", "_rank", "_source", "_tokens", "_places", "_home", "_rate", "row", "at", "cell", "home", "rank",
              "before", "places", "text_key", "tokens", "topic", "draw", "rate", "kept", "a.b"]
    rows = [(i, f"{LINE}\nown {i}", "en", "s", *[f"{n}{i}" for n in inside], -1, -1, -1) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *inside, "shard", "N_Lines", "mix_tokens"])
    for found in (line_dedup.drop_repeated_lines(docs), sharding.assign_shards(docs, 2), source_mix.mix_sources(docs, F.lit("x"))):
        assert len({c.lower() for c in found.columns}) == len(found.columns)
        for r in found.collect():
            assert all(r[n] == f"{n}{r.doc_id}" for n in inside)
    assert {r.n_lines for r in line_dedup.drop_repeated_lines(docs).collect()} == {2}
    assert {r.shard for r in sharding.assign_shards(docs, 2).collect()} == {0, 1}


def test_many_repeated_lines_take_time_in_proportion(spark):
    # Made-up texts of 100,000 repeated lines each: comparing every line with every place would take minutes.
    text = "\n".join(f"{LINE} {i % 1000}" for i in range(100_000))
    docs = spark.createDataFrame([(i, text) for i in range(5)], "doc_id long, text string")
    start = time.monotonic()
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {i: (100_000, 100_000, "") if i < 4 else (100_000, 0, text) for i in range(5)}
    assert time.monotonic() - start < 60


def test_tokenizers_with_one_file_name_are_kept_apart(spark, tmp_path):
    path = jobs.tokenizer_path()
    spec = json.loads(open(path, encoding="utf-8").read())
    spec["model"]["merges"] = []  # the second tokenizer knows single bytes only
    (tmp_path / os.path.basename(path)).write_text(json.dumps(spec))
    docs = spark.createDataFrame([(1, "several words")], "doc_id long, text string")
    sizes = [len(bpe.encode(docs, str(p)).first().ids) // 4 for p in (path, tmp_path / os.path.basename(path))]
    assert sizes == [len(Tokenizer.from_file(path).encode("several words").ids), len("several words")]


def test_a_text_without_copies_stays_beside_one_with_copies(spark):
    docs = spark.createDataFrame([(3, PROSE), (20, PROSE), (20, "a text of its own, made up for the test"), (21, PROSE)], "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [3, 20, 20]


def test_large_batches_need_little_working_memory():
    # Made-up texts, 8 MB in one batch.
    texts = pa.array(["\n".join(f"made-up line {i} {k}, long enough to be compared with others" for k in range(60)) for i in range(2200)])
    ids = pa.array(range(len(texts)))
    batch = pa.RecordBatch.from_arrays([ids, texts], ["doc_id", "text"])
    keyed = pa.RecordBatch.from_arrays([ids, ids, texts], ["doc_id", "text_key", "text"])
    bands = near_duplicates.band_rows(near_duplicates.PERCENT)
    for work in (quality._features(iter([batch])), near_duplicates._signatures(bands, iter([batch])), line_dedup._line_keys(iter([keyed]))):
        tracemalloc.start()
        try:
            for _ in work:
                pass
            assert tracemalloc.get_traced_memory()[1] < 16 << 20
        finally:
            tracemalloc.stop()
