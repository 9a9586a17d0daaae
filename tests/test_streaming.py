"""Streams survive restarts: new files are picked up once, and a replayed batch changes nothing."""

import os


from tripleslice.jobs import streams
from tripleslice.operators.changes import apply_changes
from tripleslice.streaming import jobs as sj

LABEL = "<http://www.w3.org/2000/01/rdf-schema#label>"


def _write_part(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def _replay_last_batch(checkpoint):
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


def test_label_stream_restarts_without_loss_or_duplicates(spark, tmp_out):
    schema = "line_id long, line string"
    src = f"{tmp_out}/src"
    lines = [(i, f"<x:s{i}> {LABEL} \"n{i}\"@en .") for i in range(6)] + [(6, "<x:a> <x:p> <x:b> ."), (7, "broken")]
    _write_part(spark, src, "p0", lines[:3], schema)
    _write_part(spark, src, "p1", lines[3:5], schema)
    sink, quarantine, ckpt = f"{tmp_out}/sink", f"{tmp_out}/q", f"{tmp_out}/ckpt"
    sj.label_line_stream(_stream(spark, src, schema), sink, quarantine, ckpt).awaitTermination()
    _write_part(spark, src, "p2", lines[5:], schema)
    sj.label_line_stream(_stream(spark, src, schema), sink, quarantine, ckpt).awaitTermination()
    _replay_last_batch(ckpt)
    sj.label_line_stream(_stream(spark, src, schema), sink, quarantine, ckpt).awaitTermination()
    got = sorted(r["line_id"] for r in sj.read_batches(spark, sink, "line_id long, subject string, predicate string, object string").collect())
    assert got == [0, 1, 2, 3, 4, 5]
    bad = [r["line_id"] for r in sj.read_batches(spark, quarantine, "line_id long, line string").collect()]
    assert bad == [7]


def test_live_dump_matches_batch_merge_with_late_and_repeated_changes(spark, tmp_out):
    schema = "change_id long, changed_at timestamp, op string, subject string, predicate string, object string"
    base = spark.createDataFrame([("a", "p", "1"), ("b", "p", "2"), ("b", "p", "2"), ("c", "p", None)],
                                 "subject string, predicate string, object string")
    from datetime import datetime as dt

    changes = [
        (1, dt(2026, 3, 1, 10), "add", "d", "p", "4"),
        (2, dt(2026, 3, 1, 11), " DELETE", "a", "p", "1"),
        (3, dt(2026, 3, 1, 12), "delete", "d", "p", "4"),
        (4, dt(2026, 3, 1, 9), "add", "d", "p", "4"),  # late: older than the delete, must not win
        (2, dt(2026, 3, 1, 11), " DELETE", "a", "p", "1"),  # redelivered
        (5, dt(2026, 3, 1, 13), "add", "a", "p", "1"),
        (6, dt(2026, 3, 1, 13), "delete", "a", "p", "1"),  # same time, larger id wins
        (7, dt(2026, 3, 1, 14), None, "b", "p", "2"),
    ]
    src = f"{tmp_out}/changes"
    for i in range(0, len(changes), 2):
        _write_part(spark, src, f"p{i}", changes[i:i + 2], schema)
    state, ckpt = f"{tmp_out}/state", f"{tmp_out}/ckpt"
    sj.live_dump_stream(_stream(spark, src, schema), state, ckpt).awaitTermination()
    _replay_last_batch(ckpt)
    sj.live_dump_stream(_stream(spark, src, schema), state, ckpt).awaitTermination()
    expected = sorted(tuple(r) for r in apply_changes(base, spark.createDataFrame(changes, schema)).collect())
    assert sorted(tuple(r) for r in sj.live_dump(base, state).collect()) == expected == [("b", "p", "2")]
    sj.compact(spark, state)
    _write_part(spark, src, "p9", [(9, dt(2026, 3, 2), "add", "e", "p", "5")], schema)
    sj.live_dump_stream(_stream(spark, src, schema), state, ckpt).awaitTermination()
    assert sorted(tuple(r) for r in sj.live_dump(base, state).collect()) == [("b", "p", "2"), ("e", "p", "5")]


def test_hourly_counts_count_late_rows_once(spark, tmp_out):
    schema = "change_id long, changed_at timestamp, op string, subject string, predicate string, object string"
    from datetime import datetime as dt

    changes = [
        (1, dt(2026, 3, 5, 10, 5), "add", "a", "p", "o"),
        (2, dt(2026, 3, 5, 10, 50), "delete", "a", "p", "o"),
        (3, dt(2026, 3, 6, 1, 0), "add", "a", "p", "o"),
        (4, dt(2026, 3, 1, 10, 20), "add", "a", "p", "o"),  # four days late
        (1, dt(2026, 3, 5, 10, 5), "add", "a", "p", "o"),  # redelivered
        (5, dt(2026, 3, 5, 10, 30), "ADD\t\n", "a", "p", "o"),
        (6, dt(2026, 1, 2, 8, 59), "add", "a", "p", "o"),  # two months late
    ]
    src = f"{tmp_out}/changes"
    for i in range(0, len(changes), 2):
        _write_part(spark, src, f"p{i}", changes[i:i + 2], schema)
    sink, ckpt = f"{tmp_out}/sink", f"{tmp_out}/ckpt"
    sj.hourly_counts_stream(_stream(spark, src, schema), sink, ckpt).awaitTermination()
    _replay_last_batch(ckpt)
    sj.hourly_counts_stream(_stream(spark, src, schema), sink, ckpt).awaitTermination()
    got = {(r["window_start"], r["op"]): r["changes"] for r in sj.hourly_counts(spark, sink).collect()}
    assert got == {(dt(2026, 3, 5, 10), "add"): 2, (dt(2026, 3, 5, 10), "delete"): 1,
                   (dt(2026, 3, 6, 1), "add"): 1, (dt(2026, 3, 1, 10), "add"): 1, (dt(2026, 1, 2, 8), "add"): 1}


def test_small_files_share_a_batch(spark, tmp_out):
    lines = [(i, f"<x:s{i}> {LABEL} \"n{i}\"@en .") for i in range(6)]
    for i in range(0, 6, 2):
        spark.createDataFrame(lines[i:i + 2], "line_id long, line string").coalesce(1).write.mode("append").parquet(f"{tmp_out}/nt_lines.parquet")
    found = streams.streaming_ntriples_filter(spark, tmp_out)
    assert sorted(r.line_id for r in found.collect()) == list(range(6))
    assert len({name.split("/batch=")[1].split("/")[0] for name in found.inputFiles()}) == 1
