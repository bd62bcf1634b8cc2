"""Split invariants and label transformations on built rows with odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexrel.operators import labels, profile
from lexrel.plans import queries

# Made-up pair rows: repeats, a null label, counts above one, an all-zero row.
ROWS = [
    ("chat", "animal", 2, None, "train"),
    ("chat", "animal", 2, None, "test"),
    ("chat", "animal", 1, 0, "train"),
    (" chat", "Animal", 0, 0, "train"),
    ("été", "saison, l'été", 3, 1, "test"),
]
SCHEMA = "source_name string, destination_name string, r_isa int, r_lieu int, split string"


def test_clamp_and_cast(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = labels.binarize_labels(df, ["r_isa", "r_lieu"]).collect()
    assert [(r.r_isa, r.r_lieu) for r in out] == [(1, None), (1, None), (1, 0), (0, 0), (1, 1)]
    twice = labels.binarize_labels(labels.binarize_labels(df, ["r_isa", "r_lieu"]), ["r_isa", "r_lieu"])
    assert [tuple(r) for r in twice.collect()] == [tuple(r) for r in out]
    cast = labels.cast_labels(df, ["r_isa", "r_lieu"]).select("r_isa_label", "r_lieu_label").collect()
    assert [tuple(r) for r in cast] == [(1, None), (1, None), (1, 0), (0, 0), (1, 1)]


def test_hash_split_is_per_pair(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    split = labels.split_pairs_hash(df)
    assert split.count() == 3
    assert split.groupBy("source_name", "destination_name").count().filter("count > 1").count() == 0
    again = labels.split_pairs_hash(df.union(df).repartition(3))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_random_split_keeps_every_row(spark, sf001):
    pairs = queries._pairs(spark, sf001)
    out = queries.split_pairs_random(spark, sf001)
    assert out.count() == pairs.count()
    key = ["source_name", "destination_name"]
    diff = pairs.select(*key).exceptAll(out.select(*key)).count() + out.select(*key).exceptAll(pairs.select(*key)).count()
    assert diff == 0
    share = out.filter(F.col("new_split") == "train").count() / out.count()
    assert abs(share - 0.8) <= 0.05


def test_hash_split_of_published_pairs_never_straddles(spark, sf001):
    out = queries.split_pairs_hash(spark, sf001)
    assert out.groupBy("source_name", "destination_name").agg(F.countDistinct("split").alias("n")).filter("n > 1").count() == 0
    assert out.filter((F.col("bucket") < 0) | (F.col("bucket") > 99)).count() == 0


def test_leakage_same_labels_treats_nulls_as_equal(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    leak = {(r.source_name, r.destination_name): r for r in profile.train_test_pair_leakage(df, ["r_isa", "r_lieu"]).collect()}
    row = leak[("chat", "animal")]
    assert (row.train_rows, row.test_rows, row.same_labels) == (2, 1, False)
    same = spark.createDataFrame([ROWS[0], ROWS[1]], SCHEMA)
    assert profile.train_test_pair_leakage(same, ["r_isa", "r_lieu"]).first().same_labels is True


def test_profile_laws(spark, sf001):
    prof = queries.profile_pair_labels(spark, sf001)
    sums = prof.groupBy("split", "relation").agg(F.sum("rows").alias("r"), F.max("split_rows").alias("s"), F.sum("share").alias("sh"))
    assert sums.filter((F.col("r") != F.col("s")) | (F.abs(F.col("sh") - 1) > 1e-9)).count() == 0
    hist = queries.label_histogram(spark, sf001)
    sizes = {r.split: r.rows for r in queries.split_sizes(spark, sf001).collect()}
    per = hist.groupBy("split", "relation").agg(F.sum("rows").alias("n")).collect()
    assert all(r.n == sizes[r.split] for r in per)
