"""Vector operators against brute force, and the fixity audit against damage planted by hand."""

import numpy as np
from pyspark.sql import functions as F

from tripleslice.llm import fixity, nearest, pivot_index

VECTORS = "vec_id long, embedding array<float>, label int"


def made_up_vectors():
    """Groups of near copies, exact copies, and vectors that can't be compared."""
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.normal(size=(60, 24)), 5, axis=0)
    x = (centres + 0.25 * rng.normal(size=centres.shape)).astype(np.float32)
    rows = [(i, v.tolist(), i % 2 if i < 50 else 1) for i, v in enumerate(x)]
    rows += [(1000 + i, rows[60][1], 1) for i in range(30)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]
    return rows, [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(2010, rows[60][1], None), (None, rows[60][1], 1)]


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivot_index, "BLOCK", 16)
    rows, odd = made_up_vectors()
    found = {r.vec_id: r for r in pivot_index.near_duplicate_vectors(spark.createDataFrame(rows + odd, VECTORS)).collect()}
    x, label = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    u = x / np.linalg.norm(x, axis=1)[:, None]
    links = (u @ u.T >= 0.93) & (label[:, None] == label)
    root = np.arange(len(x))
    for _ in root:
        root = np.where(links, root, len(x)).min(axis=1)
    for i, (vec_id, _, _) in enumerate(rows):
        assert (found[vec_id].n_links, found[vec_id].component_id) == (links[i].sum() - 1, rows[root[i]][0])
    assert len(found) == len(rows) + len(odd)
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in odd)


def test_neighbours_are_nearly_those_of_brute_force(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet")
    vectors = {r.vec_id: np.array(r.embedding, dtype=float) for r in table.collect()}
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for r in found:
        score = vectors[r.query_id] @ vectors[r.vec_id]
        assert abs(r.score - score) < 1e-12 and r.query_id != r.vec_id
        hits += sum(vectors[r.query_id] @ v > score + 1e-12 for i, v in vectors.items() if i != r.query_id) < 20
    assert hits >= 0.9 * 20 * sum(i % 20 == 0 for i in vectors)


def test_neighbours_of_ties_and_odd_rows(spark):
    _, odd = made_up_vectors()
    rows = [(i, [1.0, 0.0], 1) for i in range(30)] + [r for r in odd if r[0] != 2010 and r[0] is not None]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(i, i) for i in range(1, 21)]
    few = nearest.nearest_neighbours(spark.createDataFrame(rows[:3], VECTORS), F.col("vec_id") == 0)
    assert few.count() == 2


def test_empty_vector_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert pivot_index.near_duplicate_vectors(empty).count() == 0
    assert nearest.nearest_neighbours(empty, F.col("vec_id") == 0).count() == 0


def test_fixity_locates_planted_damage(spark):
    schema = "archive string, offset long, digest string"
    rows = [(a, 50_000 * i, f"{a}{i}") for a in ("x", "y", None) for i in range(400)] + [("x", None, "n")] * 3
    damaged = [r for r in rows if r[:2] != ("x", 100_000)]
    damaged[damaged.index(("y", 5_000_000, "y100"))] = ("y", 5_000_000, "other")
    damaged += [("y", 90_000_000, "late"), ("new", 0, "z")]
    table = lambda r: spark.createDataFrame(r, schema)
    found = {(r.archive, r.offset, r.status) for r in fixity.audit(table(rows), table(damaged)).collect()}
    assert found == {("x", 100_000, "missing"), ("y", 5_000_000, "changed"), ("y", 90_000_000, "extra"), ("new", 0, "extra")}
    assert fixity.audit(table(rows), table(rows[::-1])).count() == 0
    assert fixity.audit(table([]), table([])).count() == 0
