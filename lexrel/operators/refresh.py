"""Pair counts kept up to date from the lines that changed between two releases.

Rows carry `times`: 1 for a row that came, -1 for one that went. The times of joined rows
multiply, and summed over a pair they are the change of its counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexrel.constants import column_name
from lexrel.operators.labels import PAIR_KEY


def line_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Lines that one release has more often than the other: line_no, value, times (how many more
    the new one has). `line_no` is that of the first such line, as lines may move."""
    both = old.withColumn("times", F.lit(-1)).unionByName(new.withColumn("times", F.lit(1)))
    changed = both.groupBy("value").agg(F.min("line_no").alias("line_no"), F.sum("times").alias("times"))
    return changed.filter("times <> 0").select("line_no", "value", "times")


def repeated(lines: DataFrame) -> DataFrame:
    """Each line as often as `times` says, whatever its sign."""
    return lines.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("times")))).select("line_no", "value")


def signed(came: DataFrame, went: DataFrame) -> DataFrame:
    return came.withColumn("times", F.lit(1)).unionByName(went.withColumn("times", F.lit(-1)))


def _named(edges: DataFrame, ends: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Edges with the terms of both ends; the end that is named first should match the fewest."""
    for end, nodes in ends:
        named = nodes.select(F.col("id").alias(end), F.col("name").alias(f"{end}_name"), F.col("times").alias("_times"))
        edges = edges.join(named, end).withColumn("times", F.col("times") * F.col("_times")).drop("_times")
    return edges.select(*PAIR_KEY, "relation_type_name", "times")


def named_edge_changes(edges: DataFrame, nodes: DataFrame, edge_changes: DataFrame, node_changes: DataFrame) -> DataFrame:
    """Named edges that came or went: changed edges between the new nodes, and old edges at a
    changed source or destination.

    Edges carry relation_type_name; `edges` and `nodes` are those of the old release.
    """
    edges, nodes = edges.withColumn("times", F.lit(1)), nodes.withColumn("times", F.lit(1))
    new_nodes = nodes.unionByName(node_changes)
    return (
        _named(edge_changes, [("source", new_nodes), ("destination", new_nodes)])
        .union(_named(edges, [("source", node_changes), ("destination", new_nodes)]))
        .union(_named(edges, [("destination", node_changes), ("source", nodes)]))
    )


def pair_counts(named: DataFrame, relations: Sequence[str]) -> DataFrame:
    """Sum of `times` per pair, in all (`edges`) and for each relation."""
    counts = [
        F.sum(F.when(F.col("relation_type_name") == r, F.col("times")).otherwise(0)).alias(column_name(r)) for r in relations
    ]
    return named.groupBy(*PAIR_KEY).agg(*counts, F.sum("times").alias("edges"))


def updated_counts(stored: DataFrame, changes: DataFrame, relations: Sequence[str]) -> DataFrame:
    """Stored counts plus their changes, with `change`: added, removed, changed or same.

    Both come from `pair_counts`. A removed pair stays as a row of zeros.
    """
    columns = [*map(column_name, relations), "edges"]
    old = stored.select(*PAIR_KEY, *(F.col(c).alias(f"old_{c}") for c in columns))
    both = old.join(changes, PAIR_KEY, "full")
    before = {c: F.coalesce(f"old_{c}", F.lit(0)) for c in columns}
    after = {c: before[c] + F.coalesce(c, F.lit(0)) for c in columns}
    differs = F.array_contains(F.array(*(before[c] != after[c] for c in columns[:-1])), True)
    change = (
        F.when(before["edges"] == 0, "added").when(after["edges"] == 0, "removed").when(differs, "changed").otherwise("same")
    )
    some = both.filter((before["edges"] != 0) | (after["edges"] != 0))
    return some.select(*PAIR_KEY, *(after[c].alias(c) for c in columns), change.alias("change"))
