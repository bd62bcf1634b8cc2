"""Comparison of a built pair set with a published one, and the learning report, each
checked against a brute-force computation in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lexrel.operators import classify, profile

RELS = ["r_isa", "r_lieu"]
SCHEMA = "source_name string, destination_name string, r_isa int, r_lieu int, split string"

# Made-up pair rows. Built side: one row per pair, one pair with a count above one.
BUILT = [
    ("chat", "animal", 2, 0, "train"),
    ("chien", "animal", 1, 0, "test"),
    ("maison", "ville", 0, 1, "train"),
    ("été", "saison", 0, 0, "train"),
]
# Published side: a repeated pair that sits in both splits, a repeated pair whose rows
# disagree, a null label, an all-zero row and a pair the built side lacks.
PUBLISHED = [
    ("chat", "animal", 1, 0, "train"),
    ("chat", "animal", 1, 0, "test"),
    ("chien", "animal", 0, None, "train"),
    ("maison", "ville", 0, 0, "test"),
    ("maison", "ville", 0, 1, "test"),
    ("été", "saison", None, None, "train"),
    ("lune", "astre", 0, 0, "train"),
]


def brute_force_comparison(built, published):
    def per_pair(rows):
        out = {}
        for row in rows:
            key = (row[0], row[1])
            labels = out.setdefault(key, [[] for _ in RELS])
            for i, v in enumerate(row[2 : 2 + len(RELS)]):
                if v is not None:
                    labels[i].append(1 if v > 0 else 0)
        return {k: [max(v) if v else None for v in ls] for k, ls in out.items()}

    b, p = per_pair(built), per_pair(published)
    result = {}
    for i, rel in enumerate(RELS):
        shared = set(b) & set(p)
        known = [(b[k][i], p[k][i]) for k in shared if b[k][i] is not None and p[k][i] is not None]
        result[rel] = {
            "pairs_both": len(shared),
            "pairs_built_only": len(set(b) - set(p)),
            "pairs_published_only": len(set(p) - set(b)),
            "built_positive": sum(1 for v in b.values() if v[i] == 1),
            "published_positive": sum(1 for v in p.values() if v[i] == 1),
            "both_positive": sum(1 for x, y in known if x == 1 and y == 1),
            "both_negative": sum(1 for x, y in known if x == 0 and y == 0),
            "built_positive_published_negative": sum(1 for x, y in known if x == 1 and y == 0),
            "built_negative_published_positive": sum(1 for x, y in known if x == 0 and y == 1),
            "unknown": len(shared) - len(known),
            "agreement": (sum(1 for x, y in known if x == y) / len(known)) if known else None,
        }
    return result


def test_published_vs_built_matches_brute_force(spark):
    built = spark.createDataFrame(BUILT, SCHEMA)
    published = spark.createDataFrame(PUBLISHED, SCHEMA).repartition(3)
    got = {r.relation: r.asDict() for r in profile.published_vs_built_pairs(built, published, RELS).collect()}
    want = brute_force_comparison(BUILT, PUBLISHED)
    assert set(got) == set(want)
    for rel, expected in want.items():
        for col, value in expected.items():
            if isinstance(value, float):
                assert got[rel][col] == pytest.approx(value), (rel, col)
            else:
                assert got[rel][col] == value, (rel, col)
    # Spot checks of the odd rows: the repeated pair in both splits counts once, the
    # disagreeing repeats count as positive, an all-null pair is unknown.
    assert got["r_isa"]["pairs_both"] == 4 and got["r_isa"]["pairs_published_only"] == 1
    assert got["r_lieu"]["both_positive"] == 1
    assert got["r_isa"]["unknown"] == 1 and got["r_lieu"]["unknown"] == 2


def test_published_vs_built_is_symmetric(spark):
    built = spark.createDataFrame(BUILT, SCHEMA)
    published = spark.createDataFrame(PUBLISHED, SCHEMA)
    fwd = {r.relation: r for r in profile.published_vs_built_pairs(built, published, RELS).collect()}
    back = {r.relation: r for r in profile.published_vs_built_pairs(published, built, RELS).collect()}
    for rel in RELS:
        assert fwd[rel].pairs_built_only == back[rel].pairs_published_only
        assert fwd[rel].built_positive_published_negative == back[rel].built_negative_published_positive
        assert fwd[rel].agreement == back[rel].agreement


# Made-up labels and predictions for two relations and one learner; one null label.
FRAME = [
    ("train", 1, 0),
    ("train", 0, 0),
    ("train", 0, None),
    ("train", 1, 1),
    ("test", 1, 0),
    ("test", 0, 1),
    ("test", 0, 0),
]
PREDICTIONS = [
    # r_isa_label, r_isa_RF_pred, r_lieu_label, r_lieu_RF_pred
    (1, 1.0, 0, 0.0),
    (0, 1.0, 1, 1.0),
    (0, 0.0, 0, 1.0),
]


def test_learning_report_matches_brute_force(spark):
    frame = spark.createDataFrame(FRAME, "split string, r_isa_label int, r_lieu_label int")
    preds = spark.createDataFrame(
        PREDICTIONS, "r_isa_label int, r_isa_RF_pred double, r_lieu_label int, r_lieu_RF_pred double"
    )
    got = {r.relation: r for r in classify.learning_report(preds, frame, RELS, ["RF"]).collect()}
    rates = defaultdict(dict)
    for i, rel in enumerate(RELS):
        for split in ("train", "test"):
            known = [row[1 + i] for row in FRAME if row[0] == split and row[1 + i] is not None]
            rates[rel][split] = sum(known) / len(known)
        pairs = [(row[2 * i], row[2 * i + 1]) for row in PREDICTIONS]
        tp = sum(1 for y, p in pairs if y == 1 and p == 1.0)
        fp = sum(1 for y, p in pairs if y == 0 and p == 1.0)
        fn = sum(1 for y, p in pairs if y == 1 and p == 0.0)
        row = got[rel]
        assert row.learner == "RF"
        assert row.train_positive_rate == pytest.approx(rates[rel]["train"])
        assert row.test_positive_rate == pytest.approx(rates[rel]["test"])
        assert row.precision == pytest.approx(tp / (tp + fp))
        assert row.recall == pytest.approx(tp / (tp + fn))
        assert row.accuracy == pytest.approx(sum(1 for y, p in pairs if y == p) / len(pairs))
