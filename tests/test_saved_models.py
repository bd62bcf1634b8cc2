"""Scores, saved forests and the scoring of arriving pairs, on small random vectors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lexrel.constants import MODELLED_RELATIONS
from lexrel.operators import classify
from lexrel.operators.features import build_pair_features


def test_area_under_curve_counts_ties_half(spark):
    draw = random.Random(5)
    rows = [(draw.randrange(2), draw.randrange(6) / 5) for _ in range(200)]
    wins = [(a > b) + (a == b) / 2 for la, a in rows if la for lb, b in rows if not lb]
    scored = spark.createDataFrame(rows, "label int, score double")
    assert classify.area_under_curve(scored, "label", "score") == pytest.approx(sum(wins) / len(wins))
    assert classify.area_under_curve(scored.filter("label = 1"), "label", "score") is None


@pytest.fixture(scope="module")
def network(spark):
    """Words with random vectors; r_isa holds where the first numbers of both words are positive."""
    draw = random.Random(9)
    vectors = {f"w{i}": [draw.uniform(-1, 1) for _ in range(20)] for i in range(60)}
    reduced = spark.createDataFrame(list(vectors.items()), "word string, reduced array<double>")
    rows = []
    for _ in range(600):
        a, b = draw.sample(sorted(vectors), 2)
        holds = int(vectors[a][0] > 0 and vectors[b][0] > 0)
        rows.append((a, b, *[holds if r == "r_isa" else 0 for r in MODELLED_RELATIONS], draw.choice(["train", "train", "test"])))
    columns = ", ".join(f"{r} int" for r in MODELLED_RELATIONS)
    pairs = spark.createDataFrame(rows, f"source_name string, destination_name string, {columns}, split string")
    return pairs, reduced, build_pair_features(pairs, reduced, MODELLED_RELATIONS)


def test_evaluation_on_unseen_terms(spark, network):
    rows = {r.relation: r for r in classify.unseen_term_evaluation(network[2], ["r_isa"]).collect()}
    row = rows["r_isa"]
    assert 0 < row.train_positives < row.train_rows and row.train_rows + row.test_rows < 600 and row.auc > 0.7


def test_unseen_terms_of_all_relations_take_one_fit(spark, network, monkeypatch):
    """Rows without a label are left out for that label only."""
    fits, grow = [], classify.grow_forests
    monkeypatch.setattr(classify, "grow_forests", lambda *a: fits.append(len(a[1])) or grow(*a))
    features = network[2].withColumn("r_carac", F.when(F.rand(2) < 0.7, F.col("r_isa"))).persist()
    rows = {r.relation: r for r in classify.unseen_term_evaluation(features, ["r_isa", "r_carac", "r_lieu"]).collect()}
    assert fits == [2]
    assert 0 < rows["r_carac"].train_rows < rows["r_isa"].train_rows == rows["r_lieu"].train_rows
    assert rows["r_carac"].auc > 0.7 and rows["r_isa"].auc > 0.7 and rows["r_lieu"].auc is None
