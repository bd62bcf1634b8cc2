"""Vectors for terms that have none of their own: phrases and word senses."""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lexrel.constants import MODELLED_RELATIONS, PCA_COMPONENTS
from lexrel.operators.features import FEATURE_COLUMNS, build_pair_features
from lexrel.operators.graph import pair_relation_matrix
from lexrel.operators.labels import assign_hash_split, binarize_labels

# A word of a term: letters and decimal digits.
WORD = r"[\p{L}\p{Nd}]+"


@F.arrow_udf(StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Texts in Unicode form NFC, for which Spark has no function."""
    return pa.array([None if text is None else normalize("NFC", text) for text in texts.to_pylist()], pa.string())


def term_vectors(terms: DataFrame, reduced: DataFrame, size: int = PCA_COMPONENTS) -> DataFrame:
    """A vector for each distinct `name` of `terms`: word, reduced, pooled.

    A term in `reduced` (one row per word) keeps its vector. Any other gets the mean of its words'
    vectors, and `pooled` is true. A sense `word>gloss` counts as its word. A word
    without a vector is looked up in lower case and then left out; a term without any such word has no row.
    """
    names = terms.select(F.col("name").alias("word")).distinct()
    own = reduced.join(names, "word", "left_semi").select("word", "reduced", F.lit(False).alias("pooled"))
    parts = F.regexp_extract_all(composed(F.substring_index("word", ">", 1)), F.lit(WORD), F.lit(0))
    words = names.join(reduced, "word", "left_anti").select(F.col("word").alias("term"), F.explode(parts).alias("part"))
    exact = reduced.select(F.col("word").alias("part"), F.col("reduced").alias("exact"))
    lower = reduced.select(F.col("word").alias("lower_part"), F.col("reduced").alias("lower"))
    found = (
        words.join(exact, "part", "left")
        .withColumn("lower_part", F.when(F.col("exact").isNull(), F.lower("part")))
        .join(lower, "lower_part", "left")
        .select("term", F.coalesce("exact", "lower").alias("vector"))
        .filter(F.col("vector").isNotNull())
    )
    mean = F.array(*(F.avg(F.get("vector", F.lit(i))) for i in range(size)))
    pooled = found.groupBy(F.col("term").alias("word")).agg(mean.alias("reduced"))
    return own.unionByName(pooled.withColumn("pooled", F.lit(True)))


def phrase_pair_features(named: DataFrame, vectors: DataFrame) -> DataFrame:
    """Feature records of the pairs of `named` with at least one pooled vector.

    `vectors` comes from `term_vectors`. Labels are 0 or 1 for each modelled relation.
    """
    pairs = binarize_labels(pair_relation_matrix(named, MODELLED_RELATIONS), MODELLED_RELATIONS)
    both = vectors.select("word", F.struct("reduced", "pooled").alias("reduced"))
    rows = build_pair_features(assign_hash_split(pairs), both, MODELLED_RELATIONS)
    source, destination = FEATURE_COLUMNS
    rows = rows.filter(F.col(f"{source}.pooled") | F.col(f"{destination}.pooled"))
    return rows.withColumns({c: F.col(f"{c}.reduced") for c in FEATURE_COLUMNS})
