"""Plan shape: filters push into the scan and never shuffle; no operator evaluates Python per row."""

from pyspark.sql import functions as F

from tripleslice.jobs import hierarchy, profiles, subsets


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_push_down_without_exchange(spark, small):
    for job in (subsets.remove_literals, subsets.extract_fact_to_items, subsets.extract_labelings,
                subsets.simple_triple_filter, subsets.extract_contextual_facts):
        p = plan(job(spark, small))
        assert "Exchange" not in p
        assert "PushedFilters: [" in p and "PushedFilters: []" not in p


def test_no_python_evaluation(spark, small):
    for job in (subsets.remove_non_item_contextuals, profiles.item_label_table, profiles.validate_triples,
                hierarchy.class_subset_with_context, subsets.keep_languages_subset):
        p = plan(job(spark, small))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_small_frontier_prunes_edge_buckets(spark):
    from tripleslice.plans import frontier as fr

    edges = spark.createDataFrame([(f"n{i}", f"n{i + 1}") for i in range(50)], "s string, o string")
    prepared = fr.prepare_edges(edges, "s", "o", bucketed=True)
    frontier = spark.createDataFrame([("n3",)], "node string")
    step = fr.expand(frontier, prepared, [], broadcast_frontier=True)
    assert "dynamicpruning" in plan(step).lower()
    assert [r["node"] for r in step.collect()] == ["n4"]


def test_tasks_write_edges_of_bounded_size(spark, monkeypatch):
    from tripleslice.plans import frontier as fr

    monkeypatch.setattr(fr, "BUCKET_BYTES", 2000)
    rows = [("hub", f"n{i}") for i in range(400)] * 2 + [(f"n{i}", f"n{i + 1}") for i in range(400)]
    prepared = fr.prepare_edges(spark.createDataFrame(rows, "s string, o string"), "s", "o", bucketed=True)
    assert sorted((r.src, r.dst) for r in prepared.collect()) == sorted(set(rows))
    written = [r["count"] for r in prepared.groupBy(F.input_file_name()).count().collect()]
    assert prepared.select("b").distinct().count() > 5 and max(written) < 200


def test_edges_of_middling_hubs_are_spread(spark, monkeypatch):
    from tripleslice.plans import frontier as fr

    # A bucket holds 80 edges or so: the hub has less than a hundredth of all edges, but two buckets of them.
    rows = [("hub" if i % 112 == 60 and i % 5000 < 4500 else f"n{i:05d}", f"m{i:05d}") for i in range(20000)]
    monkeypatch.setattr(fr, "BUCKET_BYTES", 2000)
    prepared = fr.prepare_edges(spark.createDataFrame(rows, "s string, o string"), "s", "o", bucketed=True)
    assert sorted((r.src, r.dst) for r in prepared.collect()) == sorted(rows)
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    assert max(r["count"] for r in prepared.groupBy(task).count().collect()) < 180
