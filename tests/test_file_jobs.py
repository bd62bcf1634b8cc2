"""Jobs that start from text and CSV files, on small hand-made files."""

from __future__ import annotations

import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from lexrel.constants import PROFILED_RELATIONS
from lexrel.functions.text import FLOAT_FRAGMENT
from lexrel.plans.file_jobs import published_files_to_features, text_export_to_dataset
from lexrel.sources.pair_files import DECLARED_NAMES, read_published_features, write_pairs_csv, write_published_features
from lexrel.sources.word_vectors import checked_vector_lines
from tests.test_golden_export import EXPORT, MALFORMED, VECTORS


def text_file(folder: str, name: str, lines: list[str]) -> str:
    path = Path(folder) / name
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_dataset_from_one_mixed_text_file(spark, scratch):
    lines = EXPORT + MALFORMED
    random.Random(4).shuffle(lines)
    export, vectors = text_file(scratch, "export.txt", lines), text_file(scratch, "vectors.txt", VECTORS)
    rows = text_export_to_dataset(spark, export, vectors, f"{scratch}/run").collect()
    pairs = Counter((r.source_name, r.destination_name, r.r_isa, r.r_has_part, r.r_lieu, r.r_but) for r in rows)
    assert pairs == {
        ("chat", "animal", 2, 0, 0, 0): 2,
        ("chat", "queue", 0, 1, 0, 0): 1,
        ("animal", "queue", 0, 1, 0, 0): 1,
        ("chat", "maison", 0, 0, 1, 0): 1,
    }
    written = [p for split in ("train", "test") for p in Path(scratch, "run/dataset", f"split={split}").glob("*.csv")]
    assert written and all(p.read_text().startswith('"source_name","destination_name","r_raff_sem"') for p in written)
    assert {r.split for r in rows} <= {"train", "test"}


def test_share_of_random_split(spark, scratch):
    """Made-up export with one pair of terms and 3,000 edges between them."""
    lines = ['rtid=6|name="r_isa"|nom_etendu=""|info=""', 'eid=1|n="chat"|t=1|w=1', 'eid=2|n="animal"|t=1|w=1']
    lines += [f"rid={i}|n1=1|n2=2|t=6|w=90" for i in range(3000)]
    files = text_file(scratch, "export.txt", lines), text_file(scratch, "vectors.txt", VECTORS)
    rows = text_export_to_dataset(spark, *files, f"{scratch}/run").groupBy("split", "r_isa").count().collect()
    counts = {(r.split, r.r_isa): r["count"] for r in rows}
    assert set(counts) == {("train", 3000), ("test", 3000)} and sum(counts.values()) == 3000
    assert abs(counts["train", 3000] / 3000 - 0.8) < 0.05


def pair(source, destination, split, **labels):
    return (source, destination, *[labels.get(r, 0) for r in PROFILED_RELATIONS], split)


def test_features_from_files_in_the_published_layout(spark, scratch):
    draw = random.Random(6)
    vectors = {word: [draw.uniform(-1, 1) for _ in range(300)] for word in ("chat", "été", 'a"b', *map(str, range(40)))}
    lines = ["43 300", *(" ".join([word, *(f"{x:.4e}" for x in numbers)]) for word, numbers in vectors.items())]
    rows = [
        pair("chat", "été", "train", r_isa=2, r_processus_agent=1),
        pair('a"b', "chat", "test", r_lieu=None),
        pair("chat", "no vector", "test"),
    ]
    columns = ", ".join(f"{r} int" for r in PROFILED_RELATIONS)
    pairs = spark.createDataFrame(rows, f"source_name string, destination_name string, {columns}, split string")
    write_pairs_csv(pairs, f"{scratch}/pairs")
    found = published_files_to_features(spark, f"{scratch}/pairs", text_file(scratch, "vectors.txt", lines), f"{scratch}/run")
    got = {r.source_name: r for r in found.collect()}
    assert set(got) == {"chat", 'a"b'}
    assert (got["chat"].r_isa, got["chat"].r_processus_agent, got['a"b'].r_lieu) == (2, 1, None)
    assert got["chat"].source_features == got['a"b'].destination_features and len(got["chat"].source_features) == 20
    line = next(Path(scratch, "run/features/split=train").glob("*.json")).read_text().splitlines()[0]
    record = json.loads(line)
    assert record["r_isa"] == "2" and record["r_processus>agent"] == "1"
    assert record["sourceFeatures"] == {"type": 1, "values": got["chat"].source_features}


@pytest.mark.parametrize("change", [
    {"source_name": None}, {"r_isa": "many"}, {"sourceFeatures": {"type": 1, "values": [1.0]}},
    {"destinationFeatures": None}, {"sourceFeatures": {"type": 1, "values": [None] * 20}}, None,
])
def test_a_line_that_is_no_record_stops_the_read(spark, scratch, change):
    vector = {"type": 1, "values": [0.5] * 20}
    record = {"source_name": "a", "destination_name": "b", "sourceFeatures": vector, "destinationFeatures": vector}
    record |= {DECLARED_NAMES[r]: "1" for r in PROFILED_RELATIONS[1:]}
    Path(scratch, "split=test").mkdir()
    text_file(f"{scratch}/split=test", "part.json", [json.dumps(record)])
    row = read_published_features(spark, scratch).first()
    assert (row.split, row[PROFILED_RELATIONS[0]], row.r_time) == ("test", None, 1)
    broken = json.dumps(record | change) if change else json.dumps(record)[:-30]
    text_file(f"{scratch}/split=test", "more.json", [broken])
    with pytest.raises(PySparkException, match="not a feature record"):
        read_published_features(spark, scratch).count()


def test_published_layout_round_trip(spark, scratch):
    rows = [("a\nb", "  c ", *[None] * 17, "train", [float(i) for i in range(20)], [-0.1] * 20)] * 2
    columns = ", ".join(f"{r} int" for r in PROFILED_RELATIONS)
    features = "source_features array<double>, destination_features array<double>"
    df = spark.createDataFrame(rows, f"source_name string, destination_name string, {columns}, split string, {features}")
    write_published_features(df, f"{scratch}/features")
    assert read_published_features(spark, f"{scratch}/features").collect() == df.collect()


def test_numbers_with_exponents_only_where_asked_for(spark):
    lines = spark.createDataFrame([(1, "mot 1e-05 -2.5E+1 .5"), (2, "mot 1e 2 3")], "line_no bigint, value string")
    assert [r.vector for r in checked_vector_lines(lines, 3).collect()] == [None, None]
    assert [r.vector for r in checked_vector_lines(lines, 3, FLOAT_FRAGMENT).collect()] == [[1e-05, -25.0, 0.5], None]
