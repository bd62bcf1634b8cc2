"""Loops in a directed graph: its strongly connected components.

Nodes that nothing leads into or out of are on no loop and are trimmed first; in a taxonomy that
leaves little. Then every node learns the least node that leads to it and, along edges between
nodes with the same one, the least node that it leads to. Where both are the same, it is on a loop
with that node. The rest of the edges, between nodes that agree in both, go through the same again.

Besides its neighbours, a node asks one node further back, at twice the distance with each step.
So news gets around long loops in few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexrel.session import materialize, new_output_dir


def _saved(df: DataFrame, label: str) -> DataFrame:
    return materialize(df, new_output_dir(df.sparkSession, label))


def _trim(edges: DataFrame) -> DataFrame:
    """Drop edges from nodes without a way in and to nodes without a way out, while many are."""
    left = edges.count()
    while left:
        sources, destinations = (edges.select(F.col(c).alias("node")).distinct() for c in ("source", "destination"))
        inner = edges.join(destinations, F.col("source") == F.col("node"), "left_semi").join(
            sources, F.col("destination") == F.col("node"), "left_semi"
        )
        edges, before = _saved(inner, "trimmed-edges"), left
        left = edges.count()
        if left > 0.7 * before:
            break
    return edges


def least_leading_to(edges: DataFrame) -> DataFrame:
    """For each node of `edges` (source, destination), the least node with a way to it, itself included."""
    ends = edges.select(F.col("destination").alias("node"), F.col("source").alias("via")).union(edges.select("source", "source"))
    labels = ends.groupBy("node").agg(F.coalesce(F.min(F.when(F.col("via") != F.col("node"), F.col("via"))), "node").alias("via"))
    labels = _saved(labels.select("node", F.least("node", "via").alias("least"), "via"), "least-nodes")
    while True:
        known = labels.select(F.col("node").alias("at"), F.col("least").alias("next"), F.col("via").alias("hop"))
        nothing = F.lit(None).cast("bigint")
        along = edges.join(known, F.col("source") == F.col("at")).select(F.col("destination").alias("node"), "next", nothing, nothing)
        beyond = labels.join(known, F.col("via") == F.col("at")).select("node", F.least("least", "next").alias("next"), "hop", "least")
        step = beyond.union(along).groupBy("node").agg(
            F.min("next").alias("least"), F.max("hop").alias("via"), (F.min("next") < F.max("least")).alias("moved")
        )
        step = _saved(step, "least-nodes")
        labels = step.drop("moved")
        if step.filter("moved").isEmpty():
            return labels.drop("via")


def _agreeing(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """The edges whose two nodes have the same label."""
    of = [labels.select(F.col("node").alias(f"{end}_node"), F.col("least").alias(f"{end}_least")) for end in ("source", "destination")]
    both = edges.join(of[0], F.col("source") == F.col("source_node")).join(of[1], F.col("destination") == F.col("destination_node"))
    return both.filter("source_least = destination_least").select("source", "destination")


def loop_groups(edges: DataFrame) -> DataFrame:
    """Nodes that can reach themselves: node_id, group_id, group_nodes.

    `edges` has source and destination; repeated edges count once, and edges with a null end
    are left out. Nodes that can reach each other form a group, named after its least node. A node
    whose only way back is an edge to itself is a group of one. Without edges there are no rows.
    """
    edges = _saved(edges.select("source", "destination").dropna().distinct(), "edges")
    alone = edges.filter("source = destination").select(F.col("source").alias("node"), F.col("source").alias("least"))
    left, found = edges.filter("source <> destination"), alone.limit(0)
    while True:
        left = _trim(left)
        if left.isEmpty():
            break
        before = least_leading_to(left)
        left = _saved(_agreeing(left, before), "edges-left")
        turned = left.select(F.col("destination").alias("source"), F.col("source").alias("destination"))
        after = least_leading_to(turned)
        done = _saved(before.join(after, ["node", "least"]), "groups")
        found = found.union(done)
        rest = left.join(done, F.col("source") == F.col("node"), "left_anti")
        left = _saved(_agreeing(rest, after), "edges-left")
    sizes = found.groupBy("least").agg(F.count("*").alias("group_nodes")).filter("group_nodes > 1")
    groups = _saved(found.join(sizes, "least").select("node", "least", "group_nodes"), "groups")
    alone = alone.join(groups, "node", "left_anti").withColumn("group_nodes", F.lit(1).cast("bigint"))
    return groups.union(alone).toDF("node_id", "group_id", "group_nodes")
