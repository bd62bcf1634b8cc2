"""Per-relation binary classifiers over pair features (binary relevance).

Each relation gets independent models. The training table is persisted once and shared by
every fit. Trees and forests all grow together, one tree a task, or in parts if the rows are too
many for a task. Linear SVCs of several relations share every pass over the rows. The other learners
are MLlib's; they run a few at a time from driver threads, so small fits overlap on the cluster
instead of queueing. Scoring chains every model
onto one test table in a single projection, with raw scores and probabilities switched off.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexrel.constants import LEARNER_TAGS, MODELLED_RELATIONS, SPLIT_SEED
from lexrel.operators.features import FEATURE_COLUMNS
from lexrel.operators.forests import TASK_ROWS, Forest, Plan, grow_forests
from lexrel.operators.labels import PAIR_KEY, clamp_label, hash_bucket
from lexrel.operators.planes import Plane, fit_planes

MODEL_SEED = 1

# Learner settings: forest 50 trees of depth 30, one tree of depth 30, a linear SVC with
# 300 iterations and no regularisation, and boosted trees with 20 rounds of depth 5.
DEFAULT_PARAMS: dict[str, dict[str, Any]] = {
    "RF": {"numTrees": 50, "maxDepth": 30, "maxBins": 32, "impurity": "gini", "seed": MODEL_SEED},
    "DT": {"maxDepth": 30, "maxBins": 32, "impurity": "gini", "seed": MODEL_SEED},
    "SVC": {"maxIter": 300, "regParam": 0.0, "standardization": True, "aggregationDepth": 5},
    "GBT": {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "lossType": "logistic", "seed": MODEL_SEED},
}

_LEARNERS = {
    "RF": RandomForestClassifier,
    "DT": DecisionTreeClassifier,
    "SVC": LinearSVC,
    "GBT": GBTClassifier,
}


@dataclass
class ConstantModel:
    """Stands in for a learner when the training label has a single class."""

    value: float


def label_column(relation: str) -> str:
    return f"{relation}_label"


def model_frame(features: DataFrame, relations: Sequence[str] = MODELLED_RELATIONS, keep_unknown: bool = False) -> DataFrame:
    """Rows ready for MLlib: pair, split, 0/1 `<rel>_label` columns and a 40-value `features` vector.

    Rows with a null among the listed labels are left out, unless `keep_unknown` is set: trees and forests
    leave them out for the labels that they lack.
    """
    labels = [clamp_label(F.col(r)).alias(label_column(r)) for r in relations]
    vector = array_to_vector(F.concat(*[F.col(c) for c in FEATURE_COLUMNS])).alias("features")
    known = F.lit(True)
    for r in relations if not keep_unknown else ():
        known = known & F.col(r).isNotNull()
    return features.filter(known).select(*PAIR_KEY, "split", *labels, vector)


def train_label_counts(train: DataFrame, relations: Sequence[str]) -> dict[str, tuple[int, int]]:
    """(positives, rows) of each relation's label where it is known, from one aggregate."""
    aggs = [F.struct(F.count_if(F.col(label_column(r)) == 1), F.count(label_column(r))).alias(r) for r in relations]
    row = train.agg(*aggs).first()
    return {r: tuple(row[r]) for r in relations}


def _grows(tag: str, settings: Mapping[str, Any]) -> bool:
    """True for trees and forests that `grow_forests` can fit with these settings."""
    known = tag in ("RF", "DT") and settings.keys() == DEFAULT_PARAMS[tag].keys()
    return known and settings["impurity"] == "gini" and settings["maxBins"] <= 256


def _shares_passes(tag: str, settings: Mapping[str, Any]) -> bool:
    """True for linear SVCs that `fit_planes` can fit with these settings."""
    known = tag == "SVC" and settings.keys() == DEFAULT_PARAMS[tag].keys()
    return known and settings["regParam"] == 0 and settings["standardization"]


def _plan(relation: str, tag: str, settings: Mapping[str, Any]) -> Plan:
    return Plan(label_column(relation), settings.get("numTrees", 1), settings["maxDepth"], settings["seed"], tag == "DT")


def fit_relation(
    train: DataFrame,
    relation: str,
    tag: str,
    params: Mapping[str, Any] | None = None,
    counts: tuple[int, int] | None = None,
):
    """Fit learner `tag` (RF, DT, SVC or GBT) for one relation on `train` rows.

    A label with a single class on the training rows yields a constant model.
    """
    positives, rows = counts if counts is not None else train_label_counts(train, [relation])[relation]
    if positives == 0 or positives == rows:
        return ConstantModel(1.0 if rows and positives == rows else 0.0)
    settings = {**DEFAULT_PARAMS[tag], **(params or {})}
    if _grows(tag, settings):
        return grow_forests(train, [_plan(relation, tag, settings)], settings["maxBins"], rows > TASK_ROWS)[0]
    learner = _LEARNERS[tag](labelCol=label_column(relation), featuresCol="features", **settings)
    return learner.fit(train)


def prediction_column(relation: str, tag: str | None) -> str:
    return f"{relation}_{tag}_pred" if tag else f"{relation}_pred"


def predict_relation(df: DataFrame, model, relation: str, tag: str | None) -> DataFrame:
    """Append the model's 0.0/1.0 prediction as `<relation>_<tag>_pred` (or `<relation>_pred`)."""
    out = prediction_column(relation, tag)
    if isinstance(model, ConstantModel):
        return df.withColumn(out, F.lit(model.value))
    if isinstance(model, Forest):
        return df.withColumn(out, (model.support(F.col("features")) > 0.5).cast("double"))
    if isinstance(model, Plane):
        return df.withColumn(out, model.is_above(F.col("features")).cast("double"))
    model = model.copy()
    model.setPredictionCol(out)
    if model.hasParam("rawPredictionCol"):
        model.setRawPredictionCol("")
    if model.hasParam("probabilityCol"):
        model.setProbabilityCol("")
    return model.transform(df)


def support_column(relation: str) -> str:
    return f"{relation}_support"


def add_support(df: DataFrame, models: Mapping[str, Any]) -> DataFrame:
    """Append each model's support (0 to 1) for its relation as `<relation>_support`."""
    for relation, model in models.items():
        out = support_column(relation)
        if isinstance(model, ConstantModel):
            df = df.withColumn(out, F.lit(model.value))
            continue
        if isinstance(model, Forest):
            df = df.withColumn(out, model.support(F.col("features")))
            continue
        model = model.copy()
        model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol(out)
        df = model.transform(df).withColumn(out, F.get(vector_to_array(out), F.lit(1)))
    return df


def fit_many(
    train: DataFrame,
    jobs: Sequence[tuple[str, str]],
    params: Mapping[str, Mapping[str, Any]] | None = None,
    parallelism: int = 4,
) -> dict[tuple[str, str], Any]:
    """Fit every (relation, tag) of `jobs` on `train`; MLlib's learners run `parallelism` at a time.

    `train` should already be persisted; single-class checks use one shared aggregate.
    """
    counts = train_label_counts(train, sorted({r for r, _ in jobs}))
    params = params or {}
    together: dict[int, dict[tuple[str, str], Plan]] = {}
    planes: dict[int, list[tuple[str, str]]] = {}
    for relation, tag in jobs:
        settings = {**DEFAULT_PARAMS[tag], **params.get(tag, {})}
        positives, rows = counts[relation]
        if 0 < positives < rows and _grows(tag, settings):
            together.setdefault(settings["maxBins"], {})[relation, tag] = _plan(relation, tag, settings)
        elif 0 < positives < rows and _shares_passes(tag, settings):
            planes.setdefault(settings["maxIter"], []).append((relation, tag))
    grown: dict[tuple[str, str], Any] = {}
    for bins, plans in together.items():
        in_parts = max(rows for _, rows in counts.values()) > TASK_ROWS
        grown |= zip(plans, grow_forests(train, list(plans.values()), bins, in_parts))
    for steps, found in planes.items():
        grown |= zip(found, fit_planes(train, [label_column(r) for r, _ in found], steps))

    def run(job: tuple[str, str]):
        relation, tag = job
        return job, fit_relation(train, relation, tag, params.get(tag), counts[relation])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return grown | dict(pool.map(run, [job for job in jobs if job not in grown]))


def classify_relations(
    train: DataFrame,
    test: DataFrame,
    relations: Sequence[str] = MODELLED_RELATIONS,
    learners: Sequence[str] = LEARNER_TAGS,
    params: Mapping[str, Mapping[str, Any]] | None = None,
    parallelism: int = 4,
    tag_columns: bool = True,
) -> DataFrame:
    """Fit one model per relation and learner on `train`, then score all of them onto `test`.

    Output: pair key, then per relation its label followed by each learner's prediction.
    With `tag_columns=False` and one learner, prediction columns are `<relation>_pred`.
    """
    train = train.persist()
    try:
        jobs = [(r, t) for r in relations for t in learners]
        models = fit_many(train, jobs, params, parallelism)
    finally:
        train.unpersist()
    scored = test
    for relation, tag in jobs:
        scored = predict_relation(scored, models[(relation, tag)], relation, tag if tag_columns else None)
    return select_predictions(scored, relations, learners, tag_columns=tag_columns)


def select_predictions(
    scored: DataFrame,
    relations: Sequence[str],
    learners: Sequence[str],
    keep_keys: bool = True,
    tag_columns: bool = True,
) -> DataFrame:
    """Order columns by relation: label, then each learner's prediction; pair key first."""
    cols = list(PAIR_KEY) if keep_keys else []
    for r in relations:
        cols.append(label_column(r))
        cols += [prediction_column(r, t if tag_columns else None) for t in learners]
    return scored.select(*cols)


def evaluation_metrics(
    predictions: DataFrame, relations: Sequence[str] = MODELLED_RELATIONS, learners: Sequence[str] = LEARNER_TAGS
) -> DataFrame:
    """Confusion counts, precision, recall, F1 and accuracy per relation and learner.

    One aggregate over the prediction table computes all counts at once.
    """
    combos = [(r, t) for r in relations for t in learners]
    aggs = []
    for i, (r, t) in enumerate(combos):
        y, p = F.col(label_column(r)), F.col(prediction_column(r, t))
        aggs += [
            F.count_if((y == 1) & (p == 1.0)).alias(f"tp{i}"),
            F.count_if((y == 0) & (p == 1.0)).alias(f"fp{i}"),
            F.count_if((y == 1) & (p == 0.0)).alias(f"fn{i}"),
            F.count_if((y == 0) & (p == 0.0)).alias(f"tn{i}"),
        ]
    wide = predictions.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r).alias("relation"),
                    F.lit(t).alias("learner"),
                    F.col(f"tp{i}").alias("tp"),
                    F.col(f"fp{i}").alias("fp"),
                    F.col(f"fn{i}").alias("fn"),
                    F.col(f"tn{i}").alias("tn"),
                )
                for i, (r, t) in enumerate(combos)
            ]
        )
    )
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    return wide.select(rows.alias("m")).select(
        "m.relation",
        "m.learner",
        "m.tp",
        "m.fp",
        "m.fn",
        "m.tn",
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
    )


def majority_baseline(frame: DataFrame, relations: Sequence[str] = MODELLED_RELATIONS) -> DataFrame:
    """Per relation: train positives and rows, majority class, test rows and its test accuracy."""
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    aggs = [F.count_if(is_train).alias("train_rows"), F.count_if(is_test).alias("test_rows")]
    for i, r in enumerate(relations):
        y = F.col(label_column(r))
        aggs += [
            F.count_if(is_train & (y == 1)).alias(f"tp{i}"),
            F.count_if(is_test & (y == 1)).alias(f"sp{i}"),
        ]
    wide = frame.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(r).alias("relation"), F.col(f"tp{i}").alias("train_positive"), F.col(f"sp{i}").alias("test_positive"))
                for i, r in enumerate(relations)
            ]
        )
    )
    long = wide.select("train_rows", "test_rows", rows.alias("b")).select(
        "b.relation", "b.train_positive", "train_rows", "test_rows", "b.test_positive"
    )
    majority = F.when(F.col("train_positive") * 2 > F.col("train_rows"), 1).otherwise(0)
    correct = F.when(majority == 1, F.col("test_positive")).otherwise(F.col("test_rows") - F.col("test_positive"))
    return long.select(
        "relation",
        "train_positive",
        "train_rows",
        majority.alias("majority"),
        "test_rows",
        F.try_divide(correct.cast("double"), F.col("test_rows")).alias("accuracy"),
    )


def positive_rates(frame: DataFrame, relations: Sequence[str] = MODELLED_RELATIONS) -> DataFrame:
    """Per relation: positive share of the train rows and of the test rows with a known label.

    One aggregate over the model frame; the result has one row per relation.
    """
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    aggs = []
    for i, r in enumerate(relations):
        y = F.col(label_column(r))
        aggs += [
            F.count_if(is_train & (y == 1)).alias(f"trp{i}"),
            F.count_if(is_train & y.isNotNull()).alias(f"trn{i}"),
            F.count_if(is_test & (y == 1)).alias(f"tep{i}"),
            F.count_if(is_test & y.isNotNull()).alias(f"ten{i}"),
        ]
    wide = frame.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r).alias("relation"),
                    F.try_divide(F.col(f"trp{i}").cast("double"), F.col(f"trn{i}")).alias("train_positive_rate"),
                    F.try_divide(F.col(f"tep{i}").cast("double"), F.col(f"ten{i}")).alias("test_positive_rate"),
                )
                for i, r in enumerate(relations)
            ]
        )
    )
    return wide.select(rows.alias("p")).select("p.relation", "p.train_positive_rate", "p.test_positive_rate")


def learning_report(
    predictions: DataFrame,
    frame: DataFrame,
    relations: Sequence[str] = MODELLED_RELATIONS,
    learners: Sequence[str] = LEARNER_TAGS,
) -> DataFrame:
    """Test precision, recall, F1 and accuracy per relation and learner, beside the train
    and test positive rates of the relation, so a reader can tell a learner that separates
    the classes from one that only echoes the class balance.

    Both sides are aggregates with one row per (relation, learner) or per relation, so
    their join is bounded by the number of models.
    """
    metrics = evaluation_metrics(predictions, relations, learners)
    return metrics.join(positive_rates(frame, relations), "relation").select(
        "relation",
        "learner",
        "precision",
        "recall",
        "f1",
        "accuracy",
        "train_positive_rate",
        "test_positive_rate",
    )


def area_under_curve(scored: DataFrame, label: str, score: str) -> float | None:
    """The chance that a positive row scores above a negative one, ties counting half.

    Null unless both labels occur. Rows are sorted by score on the cluster, not on the driver.
    """
    if scored.agg(F.count_distinct(label)).first()[0] < 2:
        return None
    # Without bins, the curve has a point for every score that occurs.
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, numBins=0).evaluate(scored)


def unseen_term_evaluation(
    features: DataFrame, relations: Sequence[str] = MODELLED_RELATIONS, seed: int = SPLIT_SEED, parallelism: int = 4
) -> DataFrame:
    """How well forests rank pairs of words they never saw: row counts and area under the curve.

    Terms are split in halves by a seeded hash. A forest is fitted on the pairs with both terms
    in the one half and scores those with both in the other; mixed pairs are not used. Rows
    without a relation's label are left out for that relation.
    """
    known = [hash_bucket(str(seed), c) < 50 for c in PAIR_KEY]
    split = F.when(known[0] & known[1], "train").when(~known[0] & ~known[1], "test")
    rows = features.withColumn("split", split).filter("split is not null").persist()

    frame = model_frame(rows, relations, keep_unknown=True)
    train, test = frame.filter("split = 'train'").persist(), frame.filter("split = 'test'")

    def area(scored: DataFrame, relation: str) -> float | None:
        label = label_column(relation)
        return area_under_curve(scored.filter(F.col(label).isNotNull()), label, support_column(relation))

    try:
        learned, asked = (train_label_counts(side, relations) for side in (train, test))
        fitted = [r for r in relations if learned[r][1]]
        models = {r: m for (r, _), m in fit_many(train, [(r, "RF") for r in fitted], parallelism=parallelism).items()}
        columns = [c(r) for r in fitted for c in (label_column, support_column)]
        scored = add_support(test, models).select(*columns).persist()
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            areas = dict(zip(fitted, pool.map(lambda r: area(scored, r), fitted)))
        scored.unpersist()
    finally:
        train.unpersist()
        rows.unpersist()
    found = [(r, *learned[r][::-1], *asked[r][::-1], areas.get(r)) for r in relations]
    columns = "relation string, train_rows bigint, train_positives bigint, test_rows bigint, test_positives bigint, auc double"
    return features.sparkSession.createDataFrame(found, columns)
