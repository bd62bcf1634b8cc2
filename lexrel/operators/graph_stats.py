"""Health checks and summaries of the parsed network and of the named graph.

Each summary aggregates before it joins: per-type and per-term statistics are reduced
with map-side partial aggregation first, and only the small aggregated side meets a
dimension table. Distinct counts per term are planned by Spark as a two-level aggregate
keyed on (term, partner) first, so a hub term's partners spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexrel.constants import EDGE_WEIGHT_CUT, KEPT_RELATION_IDS, KEPT_RELATIONS
from lexrel.operators.graph import (
    filter_edges_by_type,
    filter_edges_by_weight,
    name_endpoints,
    name_relation_types,
    usable_nodes,
)


def first_declared_names(relation_types: DataFrame) -> DataFrame:
    """One row per declared relation id with the name on its smallest line: id, relation_type_name."""
    return relation_types.groupBy("id").agg(F.min_by("name", "line_no").alias("relation_type_name"))


def relation_type_edge_stats(edges: DataFrame, relation_types: DataFrame, cut: float = EDGE_WEIGHT_CUT) -> DataFrame:
    """Per relation type: declared name (or null), edges, strong edges, weight range and mean."""
    stats = edges.groupBy("type").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(F.col("weight") > F.lit(cut)).alias("strong_edges"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
        F.avg("weight").alias("mean_weight"),
    )
    names = first_declared_names(relation_types)
    return stats.join(names, stats["type"] == names["id"], "left").select(
        "type", "relation_type_name", "edges", "strong_edges", "min_weight", "max_weight", "mean_weight"
    )


def undeclared_relation_edges(
    edges: DataFrame,
    relation_types: DataFrame,
    cut: float = EDGE_WEIGHT_CUT,
    kept_ids: Sequence[int] = KEPT_RELATION_IDS,
) -> DataFrame:
    """Per relation type with no declaration: edges, strong edges, and whether it is a kept type."""
    stats = edges.groupBy("type").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(F.col("weight") > F.lit(cut)).alias("strong_edges"),
    )
    declared = relation_types.select(F.col("id").alias("_declared"))
    return stats.join(declared, stats["type"] == declared["_declared"], "left_anti").select(
        "type", "edges", "strong_edges", F.col("type").isin(list(kept_ids)).alias("kept")
    )


def kept_relation_declarations(
    relation_types: DataFrame, expected: Sequence[tuple[int, str]] = KEPT_RELATIONS
) -> DataFrame:
    """Each kept relation id with its expected and declared name, and ok/missing/renamed."""
    spark = relation_types.sparkSession
    wanted = spark.createDataFrame(list(expected), "id int, expected_name string")
    declared = first_declared_names(relation_types).withColumnRenamed("relation_type_name", "declared_name")
    joined = wanted.join(declared, "id", "left")
    status = (
        F.when(F.col("declared_name").isNull(), "missing")
        .when(F.col("declared_name") == F.col("expected_name"), "ok")
        .otherwise("renamed")
    )
    return joined.select("id", "expected_name", "declared_name", status.alias("status"))


def node_type_counts(nodes: DataFrame, vocabulary: DataFrame, node_types: DataFrame) -> DataFrame:
    """Per node type: its name (null if unknown), nodes, nodes with a vector, multi-word nodes."""
    words = vocabulary.select(F.col("word").alias("_word")).distinct()
    flagged = nodes.join(words, nodes["name"] == words["_word"], "left")
    stats = flagged.groupBy("type").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(F.col("_word").isNotNull()).alias("in_vocabulary"),
        F.count_if(F.col("name").contains(" ")).alias("with_space"),
    )
    dim = F.broadcast(node_types.select(F.col("id").alias("_tid"), F.col("name").alias("type_name")))
    return stats.join(dim, stats["type"] == dim["_tid"], "left").select(
        "type", "type_name", "nodes", "in_vocabulary", "with_space"
    )


def shared_term_nodes(nodes: DataFrame) -> DataFrame:
    """Terms held by two or more distinct node ids, with the ids' distinct types ascending."""
    distinct_nodes = nodes.select("name", "id", "type").distinct()
    return (
        distinct_nodes.groupBy("name")
        .agg(F.count_distinct("id").alias("ids"), F.sort_array(F.collect_set("type")).alias("types"))
        .filter(F.col("ids") >= 2)
    )


def dangling_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges whose source or destination id no node line declares; `missing` says which."""
    declared = nodes.select("id").distinct()
    src = declared.select(F.col("id").alias("_src"))
    dst = declared.select(F.col("id").alias("_dst"))
    flagged = edges.join(src, edges["source"] == src["_src"], "left").join(
        dst, F.col("destination") == dst["_dst"], "left"
    )
    no_src, no_dst = F.col("_src").isNull(), F.col("_dst").isNull()
    missing = F.when(no_src & no_dst, "both").when(no_src, "source").otherwise("destination")
    return flagged.filter(no_src | no_dst).select(
        "line_no", "id", "source", "destination", "type", missing.alias("missing")
    )


def hub_terms_top_k(named: DataFrame, k: int = 100) -> DataFrame:
    """The k destination terms receiving the most named edges: rank, term, edges, distinct sources.

    Ties break by term; the top-k is taken per task before one merge of k rows per task.
    """
    per_term = named.groupBy("destination_name").agg(
        F.count(F.lit(1)).alias("edges"), F.count_distinct("source_name").alias("sources")
    )
    top = per_term.orderBy(F.col("edges").desc(), F.col("destination_name").asc()).limit(k)
    # The window sees at most k rows, after the limit.
    rank = F.row_number().over(Window.orderBy(F.col("edges").desc(), F.col("destination_name").asc()))
    return top.select(rank.cast("int").alias("rank"), "destination_name", "edges", "sources")


def term_relation_degrees(named: DataFrame) -> DataFrame:
    """Per term of the named graph: outgoing and incoming edges and distinct partners."""
    out_deg = named.groupBy(F.col("source_name").alias("term")).agg(
        F.count(F.lit(1)).alias("out_edges"), F.count_distinct("destination_name").alias("out_partners")
    )
    in_deg = named.groupBy(F.col("destination_name").alias("term")).agg(
        F.count(F.lit(1)).alias("in_edges"), F.count_distinct("source_name").alias("in_partners")
    )
    zero = F.lit(0).cast("bigint")
    return out_deg.join(in_deg, "term", "full").select(
        "term",
        F.coalesce("out_edges", zero).alias("out_edges"),
        F.coalesce("in_edges", zero).alias("in_edges"),
        F.coalesce("out_partners", zero).alias("out_partners"),
        F.coalesce("in_partners", zero).alias("in_partners"),
    )


def candidate_edges(
    relation_types: DataFrame,
    nodes: DataFrame,
    edges: DataFrame,
    vocabulary: DataFrame,
    node_types: DataFrame,
    cut: float = EDGE_WEIGHT_CUT,
) -> DataFrame:
    """Named edges without the vocabulary rule, each end flagged with whether its term has a vector.

    The vocabulary meets the (smaller) node table once; the flags then travel with the
    node rows through both endpoint joins.
    """
    words = vocabulary.select(F.col("word").alias("_word")).distinct()
    kept_nodes = usable_nodes(nodes, None, node_types)
    flagged = kept_nodes.join(words, kept_nodes["name"] == words["_word"], "left").select(
        "id", "name", F.col("_word").isNotNull().alias("in_vocabulary")
    )
    kept = filter_edges_by_weight(filter_edges_by_type(edges), cut)
    kept_types = relation_types.filter(F.col("id").isin(KEPT_RELATION_IDS))
    return name_endpoints(name_relation_types(kept, kept_types), flagged, carry=["in_vocabulary"])


def vocabulary_coverage(candidates: DataFrame) -> DataFrame:
    """Per relation name: candidate edges, those with both terms in the vocabulary, and the share."""
    both = F.col("source_in_vocabulary") & F.col("destination_in_vocabulary")
    return (
        candidates.groupBy("relation_type_name")
        .agg(F.count(F.lit(1)).alias("candidate_edges"), F.count_if(both).alias("named_edges"))
        .withColumn("share", F.col("named_edges") / F.col("candidate_edges"))
    )


def out_of_vocabulary_terms(candidates: DataFrame, nodes: DataFrame, node_types: DataFrame) -> DataFrame:
    """Terms without a vector touching candidate edges: distinct node ids of kept types, edges.

    An edge whose two ends carry the same out-of-vocabulary term counts once for it.
    """
    ends = F.array_distinct(
        F.array_compact(
            F.array(
                F.when(~F.col("source_in_vocabulary"), F.col("source_name")),
                F.when(~F.col("destination_in_vocabulary"), F.col("destination_name")),
            )
        )
    )
    touching = (
        candidates.select(F.explode(ends).alias("name"))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    kept_nodes = usable_nodes(nodes, None, node_types)
    node_ids = kept_nodes.groupBy("name").agg(F.count_distinct("id").alias("nodes"))
    return touching.join(node_ids, "name").select("name", "nodes", "edges")


def weight_cut_sensitivity(
    named_uncut: DataFrame, cuts: Sequence[int] = (0, 24, 50, 100), isa_name: str = "r_isa"
) -> DataFrame:
    """Named edges, distinct pairs and r_isa pairs when the weight cut is each of `cuts`.

    Edges are reduced to one row per pair (edge counts per cut, strongest weight overall
    and strongest r_isa weight), then one global aggregate gives every cut at once.
    """
    w = F.col("weight")
    per_pair = named_uncut.groupBy("source_name", "destination_name").agg(
        *[F.count_if(w > F.lit(c)).alias(f"e{i}") for i, c in enumerate(cuts)],
        F.max(w).alias("max_w"),
        F.max(F.when(F.col("relation_type_name") == isa_name, w)).alias("max_isa_w"),
    )
    totals = per_pair.agg(
        *[F.sum(f"e{i}").alias(f"e{i}") for i in range(len(cuts))],
        *[F.count_if(F.col("max_w") > F.lit(c)).alias(f"p{i}") for i, c in enumerate(cuts)],
        *[F.count_if(F.col("max_isa_w") > F.lit(c)).alias(f"i{i}") for i, c in enumerate(cuts)],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("cut"),
                    F.coalesce(F.col(f"e{i}"), F.lit(0)).cast("bigint").alias("named_edges"),
                    F.col(f"p{i}").alias("pairs"),
                    F.col(f"i{i}").alias("isa_pairs"),
                )
                for i, c in enumerate(cuts)
            ]
        )
    )
    return totals.select(rows.alias("r")).select("r.cut", "r.named_edges", "r.pairs", "r.isa_pairs")


def approx_distinct_pairs_per_relation(named: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per relation: exact edge count and a HyperLogLog++ estimate of distinct term pairs.

    The sketch is merged map-side, so memory per task is fixed whatever the data size.
    The estimate is capped at the edge count, which it can never truly exceed.
    """
    pair = F.struct("source_name", "destination_name")
    return (
        named.groupBy("relation_type_name")
        .agg(F.count(F.lit(1)).alias("edges"), F.approx_count_distinct(pair, relative_sd).alias("_est"))
        .select("relation_type_name", "edges", F.least(F.col("_est"), F.col("edges")).alias("distinct_pairs"))
    )


def approx_hub_terms(named: DataFrame, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Heavy-hitter destination terms (at least `share` of named edges) from one pass.

    Spark's frequent-items sketch holds at most `counters` terms per task and misses a count by
    at most 3.5 / counters of all edges. Reporting estimates of at least three quarters of
    `share` keeps every term at or above `share` and drops every term below half of it.
    """
    least = 0.75 * share
    top = F.call_function("approx_top_k", F.col("destination_name"), F.lit(int(1 / least) + 1), F.lit(counters))
    found = named.agg(top.alias("top"), F.count("*").alias("n")).select(F.explode("top").alias("t"), "n")
    return found.filter(F.col("t.item").isNotNull() & (F.col("t.count") >= F.lit(least) * F.col("n"))).select(
        F.col("t.item").alias("destination_name"), F.col("t.count").alias("edges_estimate")
    )


def edge_weight_quantiles(edges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per relation type: exact edge count and approximate weight quartiles.

    `percentile_approx` keeps a mergeable quantile summary per task; its rank error is
    1 / accuracy of the type's edge count, and each quartile is a weight that occurs.
    """
    q = F.percentile_approx("weight", [0.25, 0.5, 0.75], accuracy)
    return (
        edges.groupBy("type")
        .agg(F.count(F.lit(1)).alias("edges"), q.alias("_q"))
        .select("type", "edges", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )


def symmetric_pairs(matrix: DataFrame, relations: Sequence[str]) -> DataFrame:
    """Unordered pairs of different terms linked in both directions, with edge totals each way."""
    total = sum((F.col(r) for r in relations), F.lit(0)).cast("bigint")
    fwd = matrix.select(
        F.col("source_name").alias("term_a"), F.col("destination_name").alias("term_b"), total.alias("forward_edges")
    ).filter(F.col("term_a") < F.col("term_b"))
    bwd = matrix.select(
        F.col("destination_name").alias("term_a"), F.col("source_name").alias("term_b"), total.alias("backward_edges")
    ).filter(F.col("term_a") < F.col("term_b"))
    return fwd.join(bwd, ["term_a", "term_b"])


def inverse_relation_agreement(matrix: DataFrame, relation: str = "r_has_part", inverse: str = "r_holo") -> DataFrame:
    """How often a pair positive for `relation` has its reverse pair positive for `inverse`, and back."""
    rev = matrix.select(
        F.col("destination_name").alias("source_name"),
        F.col("source_name").alias("destination_name"),
        F.col(relation).alias("_rev_rel"),
        F.col(inverse).alias("_rev_inv"),
    ).filter((F.col("_rev_rel") > 0) | (F.col("_rev_inv") > 0))
    fwd = matrix.filter((F.col(relation) > 0) | (F.col(inverse) > 0)).select(
        "source_name", "destination_name", relation, inverse
    )
    joined = fwd.join(rev, ["source_name", "destination_name"], "left")
    totals = joined.agg(
        F.count_if(F.col(relation) > 0).alias("p1"),
        F.count_if((F.col(relation) > 0) & (F.col("_rev_inv") > 0)).alias("m1"),
        F.count_if(F.col(inverse) > 0).alias("p2"),
        F.count_if((F.col(inverse) > 0) & (F.col("_rev_rel") > 0)).alias("m2"),
    )
    rows = F.explode(
        F.array(
            F.struct(F.lit(relation).alias("relation"), F.lit(inverse).alias("inverse"), F.col("p1").alias("pairs"), F.col("m1").alias("matched")),
            F.struct(F.lit(inverse).alias("relation"), F.lit(relation).alias("inverse"), F.col("p2").alias("pairs"), F.col("m2").alias("matched")),
        )
    )
    return totals.select(rows.alias("r")).select(
        "r.relation",
        "r.inverse",
        "r.pairs",
        "r.matched",
        F.try_divide(F.col("r.matched").cast("double"), F.col("r.pairs")).alias("share"),
    )


def register_graph_views(
    spark: SparkSession, relation_types: DataFrame, nodes: DataFrame, edges: DataFrame, vocabulary: DataFrame
) -> None:
    """Expose the parsed tables to SQL as relation_types, nodes, edges and vocabulary."""
    relation_types.createOrReplaceTempView("relation_types")
    nodes.createOrReplaceTempView("nodes")
    edges.createOrReplaceTempView("edges")
    vocabulary.createOrReplaceTempView("vocabulary")


# Row count of each registered view, answered through SQL over the views only.
VIEW_ROW_COUNTS_SQL = """
SELECT 'relation_types' AS view_name, COUNT(*) AS rows FROM relation_types
UNION ALL SELECT 'nodes', COUNT(*) FROM nodes
UNION ALL SELECT 'edges', COUNT(*) FROM edges
UNION ALL SELECT 'vocabulary', COUNT(*) FROM vocabulary
"""
