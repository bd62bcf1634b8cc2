"""Class-balance and repetition profiles of the labelled pair table.

Each profile is one aggregation pass over the table (no per-relation jobs): label
columns are unpivoted inside the scan stage and aggregated with map-side partial
aggregation, so the shuffle carries a handful of partial rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexrel.constants import PROFILED_RELATIONS
from lexrel.operators.labels import PAIR_KEY, clamp_label


def unpivot_labels(pairs: DataFrame, relations: Sequence[str], keep: Sequence[str] = ("split",)) -> DataFrame:
    """Long form: the `keep` columns, `relation` (column name) and `value` (int)."""
    return pairs.select(*keep, *[F.col(r).cast("int").alias(r) for r in relations]).unpivot(
        list(keep), list(relations), "relation", "value"
    )


def split_sizes(pairs: DataFrame) -> DataFrame:
    """Rows and distinct pairs per split."""
    return pairs.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*PAIR_KEY).alias("pairs"),
    )


def label_histogram(pairs: DataFrame, relations: Sequence[str] = PROFILED_RELATIONS) -> DataFrame:
    """Rows per split, relation and raw label value (nulls included as a value)."""
    return (
        unpivot_labels(pairs, relations)
        .groupBy("split", "relation", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def label_prevalence(pairs: DataFrame, relations: Sequence[str] = PROFILED_RELATIONS) -> DataFrame:
    """Positive rows, rows with a known label, and their share, per split and relation."""
    return (
        unpivot_labels(pairs, relations)
        .groupBy("split", "relation")
        .agg(
            F.count_if(F.col("value") > 0).alias("positive"),
            F.count("value").alias("known"),
        )
        .withColumn("share", F.try_divide(F.col("positive").cast("double"), F.col("known")))
    )


def profile_pair_labels(pairs: DataFrame, relations: Sequence[str] = PROFILED_RELATIONS) -> DataFrame:
    """Clamped label counts and shares: split, relation, label, rows, split_rows, share.

    Split sizes come from the same aggregate (each relation sees every row of its split
    once), so the table is read once.
    """
    per_value = (
        pairs.select("split", *[clamp_label(F.col(r)).alias(r) for r in relations])
        .unpivot(["split"], list(relations), "relation", "label")
        .groupBy("split", "relation", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # The window runs over the aggregated rows only (at most three per split and relation).
    split_rows = F.sum("rows").over(Window.partitionBy("split", "relation"))
    return per_value.withColumn("split_rows", split_rows).select(
        "split",
        "relation",
        "label",
        "rows",
        "split_rows",
        (F.col("rows") / F.col("split_rows")).alias("share"),
    )


def label_cooccurrence(pairs: DataFrame, relations: Sequence[str] = PROFILED_RELATIONS) -> DataFrame:
    """Rows positive for both relations, for every unordered pair of relations incl. the diagonal.

    Rows are first counted by their set of positive labels, held as bits of one number; only
    those few sets are taken apart. Relation pairs that never co-occur get 0 from the fixed
    list of all pairs.
    """
    ordered = sorted(relations)
    bits = [F.when(F.col(r) > 0, F.lit(1 << i)).otherwise(0).cast("long") for i, r in enumerate(ordered)]
    sets = pairs.groupBy(sum(bits[1:], bits[0]).alias("labels")).agg(F.count("*").alias("rows"))
    positives = F.array_compact(
        F.array(*[F.when(F.col("labels").bitwiseAND(F.lit(1 << i)) > 0, F.lit(r)) for i, r in enumerate(ordered)])
    )
    counted = (
        sets.select("rows", F.explode(positives).alias("relation_a"), positives.alias("others"))
        .select("rows", "relation_a", F.explode("others").alias("relation_b"))
        .filter("relation_a <= relation_b")
        .groupBy("relation_a", "relation_b")
        .agg(F.sum("rows").alias("rows"))
    )
    every = pairs.sparkSession.createDataFrame(
        list(combinations_with_replacement(ordered, 2)), "relation_a string, relation_b string"
    )
    return every.join(counted, ["relation_a", "relation_b"], "left").select(
        "relation_a", "relation_b", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows")
    )


def multi_label_cardinality(pairs: DataFrame, relations: Sequence[str] = PROFILED_RELATIONS) -> DataFrame:
    """Rows per split and number of positive labels, with how many of them hold a null."""
    positives = sum((F.when(F.col(r) > 0, 1).otherwise(0) for r in relations), F.lit(0))
    has_null = F.greatest(*[F.col(r).isNull() for r in relations]) if len(relations) > 1 else F.col(relations[0]).isNull()
    return (
        pairs.select("split", positives.cast("int").alias("positives"), has_null.alias("has_null"))
        .groupBy("split", "positives")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("has_null").alias("with_null"))
    )


def train_test_pair_leakage(pairs: DataFrame, relations: Sequence[str] = PROFILED_RELATIONS) -> DataFrame:
    """Pairs with rows in both splits, their row counts per split, and whether all their
    rows carry the same labels (nulls equal to nulls)."""
    labels = F.struct(*[F.col(r) for r in relations])
    return (
        pairs.groupBy(*PAIR_KEY)
        .agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
            F.min(labels).alias("_lo"),
            F.max(labels).alias("_hi"),
        )
        .filter((F.col("train_rows") > 0) & (F.col("test_rows") > 0))
        .select(*PAIR_KEY, "train_rows", "test_rows", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_labels"))
    )


def duplicate_pair_rows(pairs: DataFrame) -> DataFrame:
    """Pairs on two or more rows: rows, distinct full rows, and distinct splits among them.

    Rows are first counted per full row (nulls grouped together), then per pair, so both
    steps aggregate map-side.
    """
    per_row = pairs.groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*PAIR_KEY)
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("split").cast("int").alias("splits"),
        )
        .filter(F.col("rows") >= 2)
    )


def published_vs_built_pairs(
    built: DataFrame, published: DataFrame, relations: Sequence[str] = PROFILED_RELATIONS
) -> DataFrame:
    """Per relation: how a pair set built from the export lines up with a published one.

    Each side is first reduced to one row per ordered pair (a label is positive when any
    of the pair's rows counts an edge; nulls are ignored unless every row is null), so
    repeated rows and pairs that sit in both splits count once. The two per-pair tables
    are hash-partitioned on the pair key by their own aggregation and joined full outer
    on it without a further exchange; the comparison is unpivoted inside that stage and
    aggregated with map-side partial aggregation.

    Columns: relation, pairs_both, pairs_built_only, pairs_published_only,
    built_positive, published_positive (positive pairs on each side), both_positive,
    both_negative, built_positive_published_negative, built_negative_published_positive,
    unknown (shared pairs with a null label on either side) and agreement (share of
    shared pairs with known labels on both sides whose labels are equal).
    """

    def per_pair(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(*PAIR_KEY).agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"),
            *[F.max(clamp_label(F.col(r))).alias(f"{tag}_{r}") for r in relations],
        )

    joined = per_pair(built, "b").join(per_pair(published, "p"), PAIR_KEY, "full_outer")
    labels = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r).alias("relation"),
                    F.col(f"b_{r}").alias("built"),
                    F.col(f"p_{r}").alias("published"),
                )
                for r in relations
            ]
        )
    )
    long = joined.select(
        F.col("b_rows").isNotNull().alias("in_built"),
        F.col("p_rows").isNotNull().alias("in_published"),
        labels.alias("l"),
    ).select("in_built", "in_published", "l.*")
    in_b, in_p = F.col("in_built"), F.col("in_published")
    b, p = F.col("built"), F.col("published")
    both = in_b & in_p
    return (
        long.groupBy("relation")
        .agg(
            F.count_if(both).alias("pairs_both"),
            F.count_if(in_b & ~in_p).alias("pairs_built_only"),
            F.count_if(~in_b & in_p).alias("pairs_published_only"),
            F.count_if(in_b & (b == 1)).alias("built_positive"),
            F.count_if(in_p & (p == 1)).alias("published_positive"),
            F.count_if(both & (b == 1) & (p == 1)).alias("both_positive"),
            F.count_if(both & (b == 0) & (p == 0)).alias("both_negative"),
            F.count_if(both & (b == 1) & (p == 0)).alias("built_positive_published_negative"),
            F.count_if(both & (b == 0) & (p == 1)).alias("built_negative_published_positive"),
            F.count_if(both & (b.isNull() | p.isNull())).alias("unknown"),
        )
        .withColumn(
            "agreement",
            F.try_divide(
                (F.col("both_positive") + F.col("both_negative")).cast("double"),
                F.col("pairs_both") - F.col("unknown"),
            ),
        )
    )
