"""Updated pair counts equal a full rebuild; phrases get the mean of their words' vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexrel.operators.phrases import phrase_pair_features, term_vectors
from lexrel.plans import jobs
from lexrel.sources.tables import export_lines, vector_lines


def test_updated_counts_equal_a_full_build(spark, sf0001, scratch):
    relation_types, dump = export_lines(spark, sf0001)
    vectors = vector_lines(spark, sf0001)
    old = dump.filter("line_no % 10 <> 3")
    # Some lines go, some come, some come once more, and all move.
    new = dump.filter("line_no % 10 <> 7").union(dump.filter("line_no % 10 = 5")).withColumn("line_no", F.col("line_no") + 4)
    before = jobs.store_pair_counts(relation_types, old, vectors, f"{scratch}/old")
    full = jobs.store_pair_counts(relation_types, new, vectors, f"{scratch}/full")
    updated = jobs.refresh_pair_counts(relation_types, old, new, f"{scratch}/old", f"{scratch}/new")
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in updated.collect()}
    old_rows, new_rows = ({tuple(r)[:2]: tuple(r)[2:] for r in t.collect()} for t in (before, full))
    assert len(rows) == updated.count() and set(rows) == set(old_rows) | set(new_rows)
    for pair, (*counts, change) in rows.items():
        was, now = old_rows.get(pair), new_rows.get(pair)
        assert tuple(counts) == (now or (0,) * len(counts))
        assert change == ("added" if not was else "removed" if not now else "same" if was == now else "changed")
    assert {r[-1] for r in rows.values()} >= {"added", "removed", "changed", "same"}


def test_phrase_vectors(spark):
    reduced = spark.createDataFrame(
        [("chat", [1.0, 0.0]), ("noir", [0.0, 4.0]), ("été", [3.0, 3.0]), ("le chat", [9.0, 9.0]), ("Noir", [8.0, 0.0])],
        "word string, reduced array<double>",
    )
    expected = {
        "chat": ([1.0, 0.0], False),
        "le chat": ([9.0, 9.0], False),
        "chat noir": ([0.5, 2.0], True),
        "Chat-chat d'Noir": ([10 / 3, 0.0], True),
        "e\u0301te\u0301>saison noir": ([3.0, 3.0], True),
    }
    names = [*expected, "rien", "", ">chat", "chat"]
    terms = spark.createDataFrame([(n,) for n in names], "name string")
    found = {r.word: (r.reduced, r.pooled) for r in term_vectors(terms, reduced, size=2).collect()}
    assert set(found) == set(expected)
    for word, (vector, pooled) in expected.items():
        assert found[word][0] == pytest.approx(vector) and found[word][1] == pooled

    named = spark.createDataFrame(
        [("chat", "le chat", "r_isa"), ("chat", "chat noir", "r_isa"), ("chat", "chat noir", "r_time"), ("chat", "rien", "r_isa")],
        "source_name string, destination_name string, relation_type_name string",
    )
    (row,) = phrase_pair_features(named, term_vectors(terms, reduced, size=2)).collect()
    assert (row.source_name, row.destination_name, row.r_isa, row.r_holo) == ("chat", "chat noir", 1, 0)
    assert row.source_features == [1.0, 0.0] and row.destination_features == [0.5, 2.0]
