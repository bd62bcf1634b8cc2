"""Trees that grow one a task or in parts: cuts, reruns, and the number of Spark jobs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lexrel.operators import classify, forests


def noisy(spark, rows: int = 400):
    """Random features; the label follows the first one but for one row in five."""
    draw = random.Random(3)
    found = []
    for _ in range(rows):
        values = [draw.uniform(-1, 1) for _ in range(6)]
        found.append((int((values[0] > 0.2) != (draw.random() < 0.2)), values))
    return spark.createDataFrame(found, "r_isa_label int, f array<double>").select("r_isa_label", array_to_vector("f").alias("features"))


def test_root_takes_the_best_cut():
    draw = np.random.default_rng(4)
    bins, label = draw.integers(0, 8, (300, 3)).astype(np.uint8), draw.integers(0, 2, 300)
    weight = draw.poisson(1.0, 300)

    def mixed(feature: int, cut: int) -> float:
        sides = [bins[:, feature] <= cut, bins[:, feature] > cut]
        shares = [(weight[s].sum(), np.average(label[s], weights=weight[s])) for s in sides]
        return sum(n * p * (1 - p) for n, p in shares)

    tree = forests.grow_tree(bins, label, weight, 1, 3, draw)
    best = min(mixed(f, c) for f in range(3) for c in range(7))
    assert abs(mixed(tree.feature[0], tree.cut[0]) - best) < 1e-9
    right = bins[:, tree.feature[0]] > tree.cut[0]
    assert np.allclose(tree.shares(bins)[right], np.average(label[right], weights=weight[right]))


def test_a_deep_forest_takes_few_jobs(spark):
    train = noisy(spark).persist()
    spark.sparkContext.setJobGroup("deep-forest", "fit")
    try:
        model = classify.fit_relation(train, "r_isa", "RF")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(model.trees) == 50
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("deep-forest")) < 10


def test_equal_seeds_give_equal_trees_in_any_order_of_rows(spark):
    train = noisy(spark)
    first, second = (classify.fit_relation(t, "r_isa", "RF", {"numTrees": 5}) for t in (train.coalesce(1), train.repartition(7)))
    for a, b in zip(first.trees, second.trees):
        assert np.array_equal(a.feature, b.feature) and np.array_equal(a.cut, b.cut) and np.array_equal(a.share, b.share)


def test_larger_tables_are_left_to_mllib(spark, monkeypatch):
    """They grow in parts here instead, and the tree is the one that a single task grows."""
    whole = classify.fit_relation(noisy(spark), "r_isa", "DT")
    monkeypatch.setattr(classify, "TASK_ROWS", 100)
    monkeypatch.setattr(forests, "PART_ROWS", 50)
    model = classify.fit_relation(noisy(spark), "r_isa", "DT")
    assert isinstance(model, forests.Forest)
    for name in ("feature", "cut", "share"):
        assert np.array_equal(getattr(model.trees[0], name), getattr(whole.trees[0], name))


def test_a_forest_in_parts_learns_as_well(spark, monkeypatch):
    train = noisy(spark, 2000).withColumn("is_right", F.rand(1) < 0.5).persist()
    rows, test = train.filter("is_right"), train.filter("not is_right")

    def hits() -> int:
        model = classify.fit_relation(rows, "r_isa", "RF")
        assert len(model.trees) == 50
        return classify.predict_relation(test, model, "r_isa", "RF").filter("r_isa_label = r_isa_RF_pred").count()

    whole = hits()
    monkeypatch.setattr(classify, "TASK_ROWS", 100)
    monkeypatch.setattr(forests, "PART_ROWS", 150)
    assert hits() >= 0.95 * whole
