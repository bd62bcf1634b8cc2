"""PCA against NumPy, learners on a separable set, and single-class labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lexrel.operators import classify, features
from lexrel.plans import queries, stages


def test_pca_matches_numpy_up_to_sign(spark, sf0001):
    valid = stages.valid_vectors(spark, sf0001)
    x = np.array([r.vector for r in valid.orderBy("line_no").collect()])
    model = features.fit_pca(valid, 5)
    cov = np.cov(x, rowvar=False)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:5]
    spark_pc = model.pc.toArray()
    for k, idx in enumerate(order):
        assert min(np.abs(spark_pc[:, k] - vectors[:, idx]).max(), np.abs(spark_pc[:, k] + vectors[:, idx]).max()) < 1e-6
    var = {r.component: r for r in features.pca_variance(model, valid).collect()}
    for k, idx in enumerate(order, start=1):
        assert var[k].eigenvalue == pytest.approx(values[idx], rel=1e-6)
        assert var[k].explained == pytest.approx(values[idx] / np.trace(cov), rel=1e-6)
    reduced = features.reduce_vectors(valid.filter(F.col("line_no") == valid.agg(F.min("line_no")).first()[0]), model).first()
    first = x[0] @ spark_pc
    assert np.allclose(reduced.reduced, first)


def separable(spark):
    # label = id % 2, features [(id % 2) * 4 - 2 + (id % 7) / 10, id % 5] for id 0..199
    rows = [(i, i % 2, [(i % 2) * 4 - 2 + (i % 7) / 10, float(i % 5)]) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, r_isa_label int, f array<double>")
    return df.select("id", "r_isa_label", array_to_vector("f").alias("features"))


@pytest.mark.parametrize("tag", ["RF", "DT", "SVC", "GBT"])
def test_learners_solve_separable_set(spark, tag):
    df = separable(spark)
    model = classify.fit_relation(df, "r_isa", tag)
    scored = classify.predict_relation(df, model, "r_isa", tag)
    wrong = scored.filter(F.col("r_isa_label").cast("double") != F.col(f"r_isa_{tag}_pred")).count()
    assert wrong == 0
    assert {r[0] for r in scored.select(f"r_isa_{tag}_pred").distinct().collect()} <= {0.0, 1.0}


def test_single_class_label_predicts_that_class(spark):
    df = separable(spark).withColumn("r_isa_label", F.lit(0))
    for tag in ("RF", "SVC", "GBT"):
        scored = classify.predict_relation(df, classify.fit_relation(df, "r_isa", tag), "r_isa", tag)
        assert scored.filter(F.col(f"r_isa_{tag}_pred") != 0.0).count() == 0


def test_forest_beats_majority_baseline(spark, sf001):
    base = {r.relation: r.accuracy for r in queries.relation_majority_baseline(spark, sf001).collect()}
    scored = queries.classify_relations(spark, sf001)
    for rel, acc in base.items():
        got = scored.agg(F.avg((F.col(f"{rel}_label") == F.col(f"{rel}_pred")).cast("double"))).first()[0]
        assert got >= acc - 0.01, (rel, got, acc)


def test_feature_rows_keep_pair_rows_with_vectors(spark, sf0001):
    feats = queries.build_pair_features(spark, sf0001)
    attached = queries.attach_pair_features(spark, sf0001)
    assert feats.count() == attached.count()
    assert feats.filter(F.size("source_features") != 20).count() == 0
    assembled = queries.assemble_pair_features(spark, sf0001)
    assert assembled.filter(F.size("features") != 40).count() == 0
