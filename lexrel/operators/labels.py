"""Label columns and train/test splits of the labelled pair table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexrel.constants import MODELLED_RELATIONS, PROFILED_RELATIONS, SPLIT_SEED, TRAIN_PERCENT

PAIR_KEY = ["source_name", "destination_name"]


def clamp_label(c: Column) -> Column:
    """1 for a count above 0, 0 for any other count, null for null."""
    return F.when(c > 0, F.lit(1)).when(c.isNotNull(), F.lit(0)).cast("int")


def select_relations(pairs: DataFrame, relations: Sequence[str] = MODELLED_RELATIONS) -> DataFrame:
    """Keep the pair key, split and the listed label columns; all-zero rows stay."""
    return pairs.select(*PAIR_KEY, "split", *relations)


def binarize_labels(pairs: DataFrame, relations: Sequence[str] = PROFILED_RELATIONS) -> DataFrame:
    """Turn each listed count column into 0/1 in place; nulls stay null."""
    return pairs.withColumns({r: clamp_label(F.col(r)) for r in relations})


def cast_labels(pairs: DataFrame, relations: Sequence[str] = MODELLED_RELATIONS) -> DataFrame:
    """Add an integer `<relation>_label` (0/1, null for null) per listed relation."""
    return pairs.withColumns({f"{r}_label": clamp_label(F.col(r)) for r in relations})


def hash_bucket(seed: str, *cols: str) -> Column:
    """First 8 hex digits of md5(seed|col1|col2...) as an integer, modulo 100."""
    digest = F.md5(F.concat_ws("|", F.lit(seed), *[F.col(c) for c in cols]))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_pairs_hash(
    pairs: DataFrame, seed: str = str(SPLIT_SEED), train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """One row per distinct pair with its hash bucket and split.

    A pair's split depends only on its two terms, so repeated rows never straddle the
    split and the result does not depend on row order or partitioning.
    """
    bucket = hash_bucket(seed, *PAIR_KEY)
    return (
        pairs.select(*PAIR_KEY)
        .distinct()
        .withColumn("bucket", bucket)
        .withColumn("split", F.when(F.col("bucket") < train_percent, "train").otherwise("test"))
    )


def assign_hash_split(
    df: DataFrame, seed: str = str(SPLIT_SEED), train_percent: int = TRAIN_PERCENT, column: str = "split"
) -> DataFrame:
    """Add a `split` column from the pair hash, row by row (no shuffle)."""
    bucket = hash_bucket(seed, *PAIR_KEY)
    return df.withColumn(column, F.when(bucket < train_percent, "train").otherwise("test"))


def split_random(df: DataFrame, train_fraction: float = 0.8, seed: int = SPLIT_SEED, column: str = "new_split") -> DataFrame:
    """Assign each row to train with probability `train_fraction`, independently, seeded.

    Unstratified, like a random split; repeated rows may land in different splits.
    """
    return df.withColumn(column, F.when(F.rand(seed) < train_fraction, "train").otherwise("test"))
