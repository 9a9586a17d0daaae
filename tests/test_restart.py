"""Saved progress is found by a later session: each session here is a process of its own."""

import json
import os
import subprocess
import sys
from pathlib import Path

import duckdb
import pytest

from tripleslice.jobs import hierarchy, streams

SESSION = """
import json, sys
from pyspark.sql import SparkSession
from tripleslice.jobs import hierarchy, streams, vocabulary as V
from tripleslice.plans import resumable

tables, work, stop_after = sys.argv[1], sys.argv[2], int(sys.argv[3])
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2") \\
    .config("spark.checkpoint.dir", work).config("spark.sql.session.timeZone", "UTC").getOrCreate()
rounds = []
write = resumable._write_attempt
resumable._write_attempt = lambda df, folder: (rounds.append(folder.rsplit("/", 1)[-1]), write(df, folder))[1]
if stop_after:
    whole = resumable.resumable_subclasses
    resumable.resumable_subclasses = lambda *args: whole(*args, stop_after=stop_after)
found = {job.__name__: sorted(map(str, job(spark, tables).collect())) for job in (
    hierarchy.resume_subclass_closure, streams.streaming_ntriples_filter, streams.streaming_apply_changes, streams.streaming_change_counts_hourly)}
print(json.dumps({"found": found, "rounds": rounds}))
"""


def session(tables, work, stop_after=0):
    place = str(Path(streams.__file__).resolve().parents[2])
    done = subprocess.run([sys.executable, "-c", SESSION, str(tables), str(work), str(stop_after)], capture_output=True, text=True,
                          env=os.environ | {"PYTHONPATH": f"{place}:{os.environ.get('PYTHONPATH', '')}"}, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    return json.loads(done.stdout.splitlines()[-1])


@pytest.fixture
def tables(tmp_path, small):
    """The small tables as folders, with only the first half of each feed."""
    for name in ("kg_triples", "nt_lines", "triple_changes"):
        (tmp_path / f"tables/{name}.parquet").mkdir(parents=True)
        add_part(tmp_path / "tables", small, name, 0 if name != "kg_triples" else None)
    return tmp_path / "tables"


def add_part(tables, small, name, half):
    order = {"nt_lines": "line_id", "triple_changes": "change_id"}.get(name)
    rows = f"SELECT * FROM '{small}/{name}.parquet'" + (f" WHERE {order} % 2 = {half}" if half is not None else "")
    duckdb.sql(f"COPY ({rows}) TO '{tables}/{name}.parquet/part-{half or 0}.parquet'")


def test_a_new_session_resumes(spark, tables, small, tmp_path):
    first = session(tables, tmp_path / "work", stop_after=2)
    assert first["rounds"] == ["level=0", "level=1", "level=2"] and not first["found"]["resume_subclass_closure"]
    for name in ("nt_lines", "triple_changes"):
        add_part(tables, small, name, 1)
    second = session(tables, tmp_path / "work")
    assert second["rounds"][0] == "level=3" and second["rounds"][-1] == "result"
    whole = {job.__name__: sorted(map(str, job(spark, small).collect())) for job in (
        hierarchy.transitive_subclasses, streams.streaming_ntriples_filter, streams.streaming_apply_changes, streams.streaming_change_counts_hourly)}
    assert list(second["found"].values()) == list(whole.values())
    # Each feed has one batch per session: the second one did not read the first part again.
    batches = {p.parent.name for p in (tmp_path / "work/state").rglob("attempt=*") if p.parent.name.startswith("batch=")}
    assert batches == {"batch=0", "batch=1"}

    # A class added to the dump is found, although the old dump has a finished closure.
    seed, below = "<http://kb.example.org/entity/Q1002>", "<http://kb.example.org/entity/Q0new>"
    duckdb.sql(f"COPY (SELECT '{below}' AS subject, '<http://kb.example.org/prop/direct/P2>' AS predicate, '{seed}' AS object) "
               f"TO '{tables}/kg_triples.parquet/part-1.parquet'")
    third = session(tables, tmp_path / "work")
    assert set(third["found"]["resume_subclass_closure"]) - set(second["found"]["resume_subclass_closure"]) == {f"Row(entity='{below}')"}
