"""Round trips through CSV and JSON lines, and restartable streaming ingest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexrel.constants import PROFILED_RELATIONS
from lexrel.plans import queries
from lexrel.sources import pair_files

LABELS = PROFILED_RELATIONS


def pair_rows(spark):
    # Made-up terms with quotes, commas, apostrophes, outer spaces and an empty string.
    terms = [('say "hi"', "a, b"), (" lead", "trail "), ("l'été", ""), ("Été", "ÉTÉ")]
    rows = []
    for i, (s, d) in enumerate(terms):
        labels = [None if (i + j) % 7 == 0 else (i + j) % 3 for j in range(len(LABELS))]
        rows.append((s, d, *labels, "train" if i % 2 else "test"))
    rows.append(rows[0])
    schema = ", ".join(["source_name string", "destination_name string"] + [f"{r} int" for r in LABELS] + ["split string"])
    return spark.createDataFrame(rows, schema)


def test_pair_csv_round_trip_is_exact(spark, scratch):
    df = pair_rows(spark)
    pair_files.write_pairs_csv(df, f"{scratch}/pairs")
    back = pair_files.read_pairs_csv(spark, f"{scratch}/pairs")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    with pytest.raises(Exception):
        pair_files.write_pairs_csv(df, f"{scratch}/pairs")


def test_pair_csv_keeps_marks_and_line_breaks(spark, scratch):
    marks = [("\u2400", "\u2400\u2400a"), ("a\nb", "c\r\nd"), (None, "")]
    df = spark.createDataFrame([(s, d, *[1] * len(LABELS), "train") for s, d in marks], pair_rows(spark).schema)
    pair_files.write_pairs_csv(df, f"{scratch}/marks")
    back = pair_files.read_pairs_csv(spark, f"{scratch}/marks")
    assert {(r.source_name, r.destination_name) for r in back.collect()} == set(marks)


def test_pair_csv_is_read_by_column_name(spark, scratch):
    df = pair_rows(spark)
    pair_files.write_pairs_csv(df.select(*reversed(df.columns), F.lit("x").alias("more")), f"{scratch}/turned")
    back = pair_files.read_pairs_csv(spark, f"{scratch}/turned")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_empty_pair_csv(spark, scratch):
    pair_files.write_pairs_csv(pair_rows(spark).limit(0), f"{scratch}/none")
    back = pair_files.read_pairs_csv(spark, f"{scratch}/none")
    assert back.count() == 0 and back.columns == pair_rows(spark).columns


def test_feature_json_round_trip_is_exact(spark, scratch):
    values = [0.1 + 0.2, -1e-17, 5e-324, 1 / 3]
    rows = [("a", "b", *[i] * len(LABELS), "train", values, values[::-1]) for i in range(2)]
    df = spark.createDataFrame(rows, pair_files.feature_schema(labels_as_text=False))
    pair_files.write_features_json(df, f"{scratch}/features")
    back = pair_files.read_features_json(spark, f"{scratch}/features")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_broken_json_line_stops_the_read(spark, scratch):
    path = f"{scratch}/broken"
    spark.createDataFrame([('{"source_name": "a"',)], "value string").write.text(path)
    with pytest.raises(Exception):
        pair_files.read_features_json(spark, path, by_split=False).collect()


def split_line_files(spark, table, folder, parts):
    """Write a line table as `parts` files, in line order, for a file stream to pick up."""
    rows = table.orderBy("line_no").collect()
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, "line_no bigint, value string").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]
