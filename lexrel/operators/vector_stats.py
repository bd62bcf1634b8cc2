"""Health checks of the word-vector file and vector-level statistics of labelled pairs.

Vector arithmetic (norms, dot products) uses Spark's higher-order array functions, so it
stays in the JVM next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexrel.constants import MODELLED_RELATIONS, VECTOR_DIM
from lexrel.operators.labels import PAIR_KEY
from lexrel.sources.word_vectors import checked_vector_lines, is_header, vector_fields


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    """Euclidean norm of a double array."""
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))


def vector_quality_report(lines: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """One-row summary: line kinds, distinct and repeated words, trailing spaces, norm range.

    Lines are first reduced per word (partial aggregation), then one global aggregate
    folds the per-word rows, so the file is scanned once.
    """
    value = F.col("value")
    header = is_header(value)
    fields = vector_fields(value, dim)
    step = lines.select(
        F.when(~header, fields["word"]).alias("word"),
        header.alias("is_header"),
        F.when(~header, fields["vector"]).alias("_vector"),
        ((~header) & value.endswith(" ")).alias("trailing"),
    )
    per_line = step.select(
        "word",
        "is_header",
        F.col("_vector").isNotNull().alias("valid"),
        "trailing",
        norm(F.col("_vector")).alias("norm"),
    )
    per_word = per_line.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_header").alias("h"),
        F.count_if("valid").alias("v"),
        F.count_if("trailing").alias("t"),
        F.min("norm").alias("min_norm"),
        F.max("norm").alias("max_norm"),
        F.sum("norm").alias("sum_norm"),
    )
    word = F.col("word").isNotNull()
    totals = per_word.agg(
        F.sum("n").alias("lines"),
        F.sum("h").alias("header_lines"),
        F.sum("v").alias("valid_lines"),
        F.count_if(word).alias("words"),
        F.count_if(word & (F.col("n") > 1)).alias("repeated_words"),
        F.sum("t").alias("trailing_space_lines"),
        F.min("min_norm").alias("min_norm"),
        F.sum("sum_norm").alias("sum_norm"),
        F.max("max_norm").alias("max_norm"),
    )
    zero = F.lit(0).cast("bigint")
    return totals.select(
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("header_lines", zero).alias("header_lines"),
        F.coalesce("valid_lines", zero).alias("valid_lines"),
        (F.coalesce("lines", zero) - F.coalesce("header_lines", zero) - F.coalesce("valid_lines", zero)).alias("malformed_lines"),
        F.col("words"),
        F.col("repeated_words"),
        F.coalesce("trailing_space_lines", zero).alias("trailing_space_lines"),
        F.col("min_norm"),
        F.try_divide(F.col("sum_norm"), F.col("valid_lines")).alias("mean_norm"),
        F.col("max_norm"),
    )


def duplicate_vocabulary_words(lines: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Words on two or more lines: line count, valid lines, whether valid vectors agree, first line."""
    checked = checked_vector_lines(lines, dim)
    valid = F.col("reason").isNull()
    per_word = checked.groupBy("word").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.min(F.when(valid, F.col("vector"))).alias("_lo"),
        F.max(F.when(valid, F.col("vector"))).alias("_hi"),
        F.min("line_no").alias("first_line"),
    )
    same = F.when(F.col("valid_lines") >= 2, F.col("_lo") == F.col("_hi"))
    return per_word.filter(F.col("lines") >= 2).select("word", "lines", "valid_lines", same.alias("same_vector"), "first_line")


def case_variant_terms(vocabulary: DataFrame) -> DataFrame:
    """Groups of distinct words equal after lower-casing: folded form, variants, sorted words."""
    words = vocabulary.select("word").distinct()
    return (
        words.groupBy(F.lower("word").alias("folded"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sort_array(F.collect_list("word")).alias("words"))
        .filter(F.col("variants") >= 2)
    )


def relation_vector_similarity(
    pairs: DataFrame, vectors: DataFrame, relations: Sequence[str] = MODELLED_RELATIONS
) -> DataFrame:
    """Per relation: number and mean cosine of positive and of negative distinct pairs.

    A pair is positive when any of its rows is above 0, negative when it has known labels
    and none above 0; pairs whose cosine is undefined (a zero norm) are skipped. Statuses
    are reduced per pair before the vector lookups. The first term's vector travels with each
    pair, so it is sent in single precision.
    """
    status = [
        F.max(F.when(F.col(r) > 0, 1).when(F.col(r).isNotNull(), 0)).alias(r) for r in relations
    ]
    per_pair = pairs.groupBy(*PAIR_KEY).agg(*status)
    length = norm(F.col("vector"))
    src = vectors.select(
        F.col("word").alias("source_name"), F.col("vector").cast("array<float>").alias("_sv"), length.alias("_sn")
    )
    dst = vectors.select(F.col("word").alias("destination_name"), F.col("vector").alias("_dv"), length.alias("_dn"))
    lengths = F.col("_sn") * F.col("_dn")
    # A join by hash: sorting the pairs once they carry a vector would write all of them to disk again.
    with_cos = (
        per_pair.join(src, "source_name")
        .join(dst.hint("shuffle_hash"), "destination_name")
        .select(*relations, F.when(lengths != 0, dot(F.col("_sv"), F.col("_dv")) / lengths).alias("cosine"))
    )
    long = with_cos.filter(F.col("cosine").isNotNull()).unpivot(["cosine"], list(relations), "relation", "status")
    pos, neg = F.col("status") == 1, F.col("status") == 0
    stats = long.filter(F.col("status").isNotNull()).groupBy("relation").agg(
        F.count_if(pos).alias("positive_pairs"),
        F.avg(F.when(pos, F.col("cosine"))).alias("positive_cosine"),
        F.count_if(neg).alias("negative_pairs"),
        F.avg(F.when(neg, F.col("cosine"))).alias("negative_cosine"),
    )
    every = pairs.sparkSession.createDataFrame([(r,) for r in relations], "relation string")
    zero = F.lit(0).cast("bigint")
    return every.join(stats, "relation", "left").select(
        "relation",
        F.coalesce("positive_pairs", zero).alias("positive_pairs"),
        "positive_cosine",
        F.coalesce("negative_pairs", zero).alias("negative_pairs"),
        "negative_cosine",
    )
