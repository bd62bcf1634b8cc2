"""Linear SVCs that are fitted together: as good as MLlib's, with far fewer jobs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lexrel.operators import classify
from lexrel.operators.planes import _descend

RELATIONS = ["r_isa", "r_lieu", "r_agent"]


def labelled(spark, rows: int = 2000):
    """Random features of different scales; each label follows two of them but for one row in ten."""
    draw = random.Random(5)
    found = []
    for _ in range(rows):
        values = [draw.gauss(i, 10**i) for i in range(4)]
        sides = [values[0] > 0.3, values[1] - 1 > 10 * values[0], values[2] / 100 + values[3] / 1000 > 0.5]
        found.append((*[int(s != (draw.random() < 0.1)) for s in sides], values))
    labels = [classify.label_column(r) for r in RELATIONS]
    table = spark.createDataFrame(found, ", ".join(f"{c} int" for c in labels) + ", f array<double>")
    return table.select(*labels, array_to_vector("f").alias("features"))


def hits(rows, model, relation: str) -> int:
    scored = classify.predict_relation(rows, model, relation, "SVC")
    return scored.filter(F.col(f"{relation}_SVC_pred") == F.col(classify.label_column(relation))).count()


def test_svcs_fitted_together_match_single_fits_in_few_jobs(spark):
    train = labelled(spark).persist()
    spark.sparkContext.setJobGroup("planes", "fit")
    try:
        models = classify.fit_many(train, [(r, "SVC") for r in RELATIONS], parallelism=1)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("planes"))
    found = {r: hits(train, models[r, "SVC"], r) for r in RELATIONS}
    assert min(found.values()) > 1700
    assert abs(found["r_isa"] - hits(train, classify.fit_relation(train, "r_isa", "SVC", {"maxIter": 100}), "r_isa")) <= 10
    assert 0 < jobs < 150


def test_steps_that_are_too_long_take_no_pass_of_their_own():
    draw = np.random.default_rng(2)
    rows = np.hstack([draw.normal(size=(3000, 6)), np.ones((3000, 1))])
    side = np.where(rows[:, 0] + draw.normal(size=3000) > 1, 1.0, -1.0)[:, None]
    fit, asked, losses = _descend(7, 30), np.zeros((7, 1)), []
    fit.send(None)
    while True:
        short = 1 - side * (rows @ asked)
        losses.append(np.maximum(short, 0).mean(axis=0))
        try:
            asked = fit.send((losses[-1], -(rows.T @ (side * (short > 0))).T / len(rows)))
        except StopIteration:
            break
    assert min(map(min, losses)) < 0.6 * losses[0][0]
    assert len(losses) < 45
