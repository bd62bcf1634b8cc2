"""Filters and joins over the parsed network: from nodes and edges to named edges and pairs.

Plan notes for large exports:

* Filters are plain predicates on the parsed columns, so Catalyst pushes them below the
  joins and next to the scan of the line table.
* The node-type dimension is a 15-row literal table and is broadcast. Every other join
  (nodes to vocabulary, edges to nodes, edges to relation types) is left to the planner:
  a side whose statically estimated size is small is broadcast, and adaptive execution
  re-plans at runtime with measured sizes. When an endpoint is a hub (one node may be the
  destination of a third of all edges), adaptive skew-join handling splits the hub's
  shuffle partition into many tasks instead of sending it to one.
* The pair matrix is one aggregation with a `count_if` per relation; Spark pre-aggregates
  it map-side, so a pair with millions of edges shuffles one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrel.constants import (
    EDGE_WEIGHT_CUT,
    HEAVY_NODE_CUT,
    KEPT_NODE_TYPES,
    KEPT_RELATION_IDS,
    MODELLED_RELATIONS,
    NODE_TYPES,
    STRONG_LABEL_CUT,
    column_name,
)

NAMED_EDGE_COLUMNS = [
    "line_no",
    "id",
    "source",
    "source_name",
    "destination",
    "destination_name",
    "type",
    "relation_type_name",
    "weight",
]


def node_type_dimension(spark: SparkSession) -> DataFrame:
    """The fixed node-type dimension: id int, name string.

    Built as an inline table, so plans that read it twice are recognised as identical
    and their exchanges are reused.
    """
    rows = ", ".join(f"({i}, '{name}')" for i, name in NODE_TYPES)
    return spark.sql(f"SELECT CAST(id AS INT) AS id, name FROM VALUES {rows} AS t(id, name)")


def filter_edges_by_weight(edges: DataFrame, above: float = EDGE_WEIGHT_CUT) -> DataFrame:
    """Edges whose weight is strictly greater than `above`."""
    return edges.filter(F.col("weight") > F.lit(above))


def filter_nodes_by_weight(nodes: DataFrame, above: float = HEAVY_NODE_CUT) -> DataFrame:
    """Nodes whose own weight is strictly greater than `above` (the small dataset variant)."""
    return nodes.filter(F.col("weight") > F.lit(above))


def filter_nodes_by_type(nodes: DataFrame, type_ids: Sequence[int] = KEPT_NODE_TYPES) -> DataFrame:
    """Nodes whose type is one of `type_ids`."""
    return nodes.filter(F.col("type").isin(list(type_ids)))


def filter_edges_by_type(edges: DataFrame, type_ids: Sequence[int] = KEPT_RELATION_IDS) -> DataFrame:
    """Edges whose relation type is one of `type_ids`."""
    return edges.filter(F.col("type").isin(list(type_ids)))


def keep_known_node_types(nodes: DataFrame, node_types: DataFrame) -> DataFrame:
    """Nodes whose type is an id of the node-type dimension; a semi-join never repeats a node."""
    known = F.broadcast(node_types.select(F.col("id").alias("known_type")))
    return nodes.join(known, nodes["type"] == known["known_type"], "left_semi")


def keep_in_vocabulary(nodes: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Nodes whose name equals some vocabulary word exactly (semi-join: a repeated word keeps
    the node once)."""
    words = vocabulary.select(F.col("word").alias("vocabulary_word"))
    return nodes.join(words, nodes["name"] == words["vocabulary_word"], "left_semi")


def usable_nodes(
    nodes: DataFrame,
    vocabulary: DataFrame | None,
    node_types: DataFrame,
    type_ids: Sequence[int] = KEPT_NODE_TYPES,
    min_weight: float | None = None,
) -> DataFrame:
    """Nodes the dataset can use: kept and known type, optionally heavy, optionally in the vocabulary."""
    out = keep_known_node_types(filter_nodes_by_type(nodes, type_ids), node_types)
    if min_weight is not None:
        out = filter_nodes_by_weight(out, min_weight)
    if vocabulary is not None:
        out = keep_in_vocabulary(out, vocabulary)
    return out


def name_endpoints(edges: DataFrame, nodes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Resolve source and destination ids to terms with two inner joins.

    An edge with a missing end gives no row; a node id declared on two lines gives two
    rows per end. Both joins read the same node projection, so Spark builds (and
    shuffles or broadcasts) it once and reuses the exchange for the second join.
    Node columns listed in `carry` come along as `source_<c>` and `destination_<c>`.
    """
    ends = nodes.select("id", "name", *carry)
    e, s, d = edges.alias("e"), ends.alias("s"), ends.alias("d")
    joined = e.join(s, F.col("e.source") == F.col("s.id")).join(d, F.col("e.destination") == F.col("d.id"))
    extra = [F.col(f"s.{c}").alias(f"source_{c}") for c in carry]
    extra += [F.col(f"d.{c}").alias(f"destination_{c}") for c in carry]
    return joined.select(
        "e.*", F.col("s.name").alias("source_name"), F.col("d.name").alias("destination_name"), *extra
    )


def name_relation_types(edges: DataFrame, relation_types: DataFrame) -> DataFrame:
    """Attach `relation_type_name`; edges of an undeclared type are dropped."""
    names = relation_types.select(F.col("id").alias("_rt_id"), F.col("name").alias("relation_type_name"))
    return edges.join(names, edges["type"] == names["_rt_id"]).drop("_rt_id")


def named_edges(
    relation_types: DataFrame,
    nodes: DataFrame,
    edges: DataFrame,
    vocabulary: DataFrame | None,
    node_types: DataFrame,
    cut: float | None = EDGE_WEIGHT_CUT,
    relation_ids: Sequence[int] = KEPT_RELATION_IDS,
    node_type_ids: Sequence[int] = KEPT_NODE_TYPES,
    min_node_weight: float | None = None,
) -> DataFrame:
    """Strong semantic edges between usable nodes, with both terms and the relation name.

    `cut=None` keeps every weight; `vocabulary=None` skips the vocabulary rule. Relation
    types are filtered to the kept ids before the join, so the dimension side stays tiny.
    """
    kept = filter_edges_by_type(edges, relation_ids)
    if cut is not None:
        kept = filter_edges_by_weight(kept, cut)
    kept_types = relation_types.filter(F.col("id").isin(list(relation_ids)))
    nodes_ok = usable_nodes(nodes, vocabulary, node_types, node_type_ids, min_node_weight)
    named = name_relation_types(kept, kept_types)
    return name_endpoints(named, nodes_ok).select(*NAMED_EDGE_COLUMNS)


def pair_relation_matrix(named: DataFrame, relations: Sequence[str]) -> DataFrame:
    """Edge count per ordered term pair and relation, 0 for none.

    `relations` are declared relation names; the output column of a name is the name with
    `>` written `_`. Giving the list fixes the schema and avoids a pivot-discovery job.
    """
    return _relation_counts(named, relations)


def _relation_counts(named: DataFrame, relations: Sequence[str], *more: Column) -> DataFrame:
    counts = [
        F.count_if(F.col("relation_type_name") == F.lit(r)).alias(column_name(r)) for r in relations
    ]
    return named.groupBy("source_name", "destination_name").agg(*counts, *more)


def label_by_weight(
    named_uncut: DataFrame,
    relations: Sequence[str] = MODELLED_RELATIONS,
    above: float = STRONG_LABEL_CUT,
) -> DataFrame:
    """Binary labels per pair: 1 when an edge of the relation is strictly above `above`.

    Input is the named edges with no weight cut. Pairs with at least one edge of the
    listed relations appear; weak edges give explicit zeros.
    """
    rel = F.col("relation_type_name")
    strong = F.col("weight") > F.lit(above)
    labels = [
        F.max(F.when((rel == F.lit(r)) & strong, 1).otherwise(0)).cast("int").alias(column_name(r))
        for r in relations
    ]
    return (
        named_uncut.filter(rel.isin(list(relations)))
        .groupBy("source_name", "destination_name")
        .agg(*labels)
    )


def expand_to_edges(named: DataFrame, relations: Sequence[str]) -> DataFrame:
    """Edge-grain copy of the pair matrix: a pair with n named edges gives n identical rows.

    The rows are repeated after the aggregation, so the named edges are computed once.
    """
    edges = F.count(F.lit(1)).alias("_edges")
    counted = _relation_counts(named, relations, edges)
    return counted.withColumn("_edge", F.explode(F.sequence(F.lit(1).cast("bigint"), "_edges"))).drop("_edge", "_edges")
