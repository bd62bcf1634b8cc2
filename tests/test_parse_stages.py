"""Parsed stage tables of small and empty inputs."""

from __future__ import annotations

import contextlib
import io
from concurrent.futures import ThreadPoolExecutor

from lexrel.operators import classify
from lexrel.plans import jobs, queries, stages
from lexrel.session import scoped_conf
from lexrel.sources.export import checked_export


def test_header_only_vector_file_gives_no_vectors(spark, scratch):
    lines = spark.createDataFrame([(0, "0 300")], "line_no long, value string")
    for _ in range(2):
        checked = jobs.write_checked_vectors(lines, f"{scratch}/vectors")
        assert checked.filter("valid").count() == 0


def test_parsing_adds_no_exchange(spark):
    lines = spark.createDataFrame([(0, 'eid=1|n="a"|t=1|w=50')], "line_no long, value string").coalesce(1)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        checked_export(lines).explain()
    assert "Exchange" not in plan.getvalue()


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_relation_types_are_broadcast_by_their_own_size(spark, sf001):
    rt, _, edges = stages.graph_tables(spark, sf001)
    with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        plan = plan_of(edges.join(rt.select("id", "name").withColumnRenamed("id", "type"), "type"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_builds_at_once_both_return_the_whole_table(spark, scratch):
    lines = spark.createDataFrame([(i, f'eid={i}|n="a"|t=1|w=50') for i in range(50)], "line_no long, value string")
    with ThreadPoolExecutor(4) as pool:
        built = list(pool.map(lambda _: jobs.write_checked_export(lines, lines, f"{scratch}/export"), range(4)))
    assert [b.count() for b in built] == [100] * 4
    assert jobs.read_graph_tables(spark, f"{scratch}/export")[1].count() == 50


def test_stage_folders_depend_on_learner_settings(spark, sf0001, monkeypatch):
    before = stages.run_dir(spark, sf0001, "job", ["pair_dataset"])
    assert stages.run_dir(spark, sf0001, "job", ["pair_dataset"]) == before
    monkeypatch.setitem(classify.DEFAULT_PARAMS["DT"], "maxDepth", 2)
    assert stages.run_dir(spark, sf0001, "job", ["pair_dataset"]) != before


def test_components_are_fitted_once(spark, sf0001, monkeypatch):
    first = queries.fit_vector_pca(spark, sf0001).collect()
    monkeypatch.setattr(jobs, "fit_pca", None)
    assert queries.fit_vector_pca(spark, sf0001).collect() == first


def test_stopped_job_goes_on_after_its_last_stage(spark, sf0001, scratch, monkeypatch):
    tables = [spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("relation_type_lines", "dump_lines", "vector_lines")]
    small = {"RF": {"numTrees": 2, "maxDepth": 2}, "DT": {"maxDepth": 2}, "SVC": {"maxIter": 2}}
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "train_and_predict", None)
        with contextlib.suppress(TypeError):
            jobs.dump_to_predictions(*tables, f"{scratch}/run")
    for step in ("build_pair_dataset", "fit_pca", "build_pair_features"):
        monkeypatch.setattr(jobs, step, None)
    jobs.write_once(spark, f"{scratch}/run/features", lambda _: 1 / 0)
    assert jobs.dump_to_predictions(*tables, f"{scratch}/run", params=small).columns[:2] == ["source_name", "destination_name"]
