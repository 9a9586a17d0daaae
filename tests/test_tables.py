"""Versioned tables: each write adds a complete version; unfinished folders are skipped, never reused."""

import os

from tripleslice.tables import complete_versions, latest_version, write_version


def test_versions_skip_unfinished_folders(spark, tmp_out):
    root = f"{tmp_out}/merged"
    first = write_version(spark.createDataFrame([(1,)], "x int"), root)
    assert [r.x for r in first.collect()] == [1]
    # a folder left by an interrupted write: no _SUCCESS marker
    os.makedirs(f"{root}/v=2")
    assert complete_versions(spark, root) == [1]
    third = write_version(spark.createDataFrame([(3,)], "x int"), root)
    assert [r.x for r in third.collect()] == [3]
    assert complete_versions(spark, root) == [1, 3]
    assert [r.x for r in latest_version(spark, root).collect()] == [3]
