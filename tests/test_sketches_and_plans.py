"""Error bounds of the approximate reports and properties of the physical plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexrel.plans import queries


def test_hub_terms_sketch_bounds(spark, sf001):
    named = queries.named_edges(spark, sf001)
    n = named.count()
    exact = {r.destination_name: r["count"] for r in named.groupBy("destination_name").count().collect()}
    got = {r.destination_name: r.edges_estimate for r in queries.approx_hub_terms(spark, sf001).collect()}
    for term, c in exact.items():
        if c >= 0.01 * n:
            assert term in got
        if c < 0.005 * n:
            assert term not in got
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.005 * n


def test_distinct_pair_estimates_within_five_percent(spark, sf001):
    named = queries.named_edges(spark, sf001)
    exact = {r.relation_type_name: r.n for r in named.groupBy("relation_type_name").agg(F.countDistinct("source_name", "destination_name").alias("n")).collect()}
    for r in queries.approx_distinct_pairs_per_relation(spark, sf001).collect():
        assert abs(r.distinct_pairs - exact[r.relation_type_name]) <= 0.05 * exact[r.relation_type_name]


def test_quantiles_rank_error(spark, sf001):
    edges = queries.parse_edges(spark, sf001)
    weights = {}
    for r in edges.select("type", "weight").collect():
        weights.setdefault(r.type, []).append(r.weight)
    for r in queries.edge_weight_quantiles(spark, sf001).collect():
        ws = weights[r.type]
        assert r.edges == len(ws)
        for q, w in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert w in ws
            assert sum(x < w for x in ws) <= (q + 0.01) * len(ws)
            assert sum(x <= w for x in ws) >= (q - 0.01) * len(ws)


def executed_plan(df) -> str:
    """Final adaptive plan of `df`, after running it through its own query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dataset_plan_has_no_python_or_cartesian_product(spark, sf0001):
    plan = executed_plan(queries.build_pair_dataset(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_hub_skew_is_split_by_adaptive_join(spark, sf001):
    # Force shuffle joins and a tiny skew threshold, as a hub term would cause at scale.
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = queries.named_edges(spark, sf001)
        plan = executed_plan(df)
        assert "isFinalPlan=true" in plan
        assert "SortMergeJoin(skew=true)" in plan
        # both endpoint joins read one node exchange
        assert "ReusedExchange" in plan
        assert df.count() == queries.named_edges(spark, sf001).count()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_pairs_with_long_vectors_are_not_sorted(spark, sf0001):
    """The second vector is looked up by hash, so that pairs with a vector are not spilled by a sort."""
    for query in (queries.attach_pair_features, queries.relation_vector_similarity):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin [destination_name" in plan
