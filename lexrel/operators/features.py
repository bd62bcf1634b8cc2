"""Word-vector reduction and pair features.

PCA is fitted with MLlib: executors aggregate the 300x300 covariance with a tree
reduction and only that matrix reaches the driver, whatever the number of words.
Projection is a per-row matrix product inside the scan stage. Pair features are two
equi-joins of the pair table with the reduced-vector table (one row per word).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexrel.constants import PCA_COMPONENTS, PROFILED_RELATIONS
from lexrel.operators.labels import PAIR_KEY

FEATURE_COLUMNS = ["source_features", "destination_features"]


def fit_pca(vectors: DataFrame, k: int = PCA_COMPONENTS) -> PCAModel:
    """Fit `k` principal components on every row of `vectors` (column `vector`, array<double>).

    Fit on all valid vector lines, before any join, so the components do not depend on
    which words a dataset happens to use.
    """
    data = vectors.select(array_to_vector("vector").alias("features"))
    return PCA(k=k, inputCol="features", outputCol="reduced_vector").fit(data)


def pca_variance(model: PCAModel, vectors: DataFrame) -> DataFrame:
    """Eigenvalue, explained share and cumulative share of each fitted component.

    MLlib reports each component's share of the covariance trace; the trace itself (the
    sum of sample variances) comes from one summarizer pass, so eigenvalue = share * trace.
    """
    spark = vectors.sparkSession
    variances = vectors.select(Summarizer.variance(array_to_vector("vector")).alias("v")).first()["v"]
    trace = float(variances.toArray().sum())
    explained = [float(x) for x in model.explainedVariance.toArray()]
    rows, running = [], 0.0
    for k, share in enumerate(explained, start=1):
        running += share
        rows.append((k, share * trace, share, running))
    return spark.createDataFrame(rows, "component int, eigenvalue double, explained double, cumulative double")


def reduce_vectors(vectors: DataFrame, model: PCAModel, keys: Sequence[str] = ("word",)) -> DataFrame:
    """Project each row's raw vector (not centred) onto the components: the `keys` columns, reduced."""
    data = vectors.select(*keys, array_to_vector("vector").alias("features"))
    return model.transform(data).select(*keys, vector_to_array("reduced_vector").alias("reduced"))


def attach_vectors(
    pairs: DataFrame,
    vectors: DataFrame,
    vector_col: str,
    names: Sequence[str] = ("source_vector", "destination_vector"),
    long: bool = False,
) -> DataFrame:
    """Add both terms' vectors to each pair row; rows whose terms lack a vector are dropped.

    `vectors` must hold one row per word, so a pair row is never repeated. Set `long` for vectors
    of hundreds of numbers: pairs that carry one are not sorted then, which would write them to disk again.
    """
    src = vectors.select(F.col("word").alias("_sw"), F.col(vector_col).alias(names[0]))
    dst = vectors.select(F.col("word").alias("_dw"), F.col(vector_col).alias(names[1]))
    if long:
        dst = dst.hint("shuffle_hash")
    return (
        pairs.join(src, pairs["source_name"] == src["_sw"])
        .drop("_sw")
        .join(dst, F.col("destination_name") == dst["_dw"])
        .drop("_dw")
    )


def attach_pair_features(pairs: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Raw 300-value vectors of both terms for each pair row: pair, split and two vectors."""
    return attach_vectors(pairs.select(*PAIR_KEY, "split"), word_vectors, "vector", long=True)


def build_pair_features(
    pairs: DataFrame, reduced: DataFrame, relations: Sequence[str] = PROFILED_RELATIONS
) -> DataFrame:
    """Pair rows with labels and split, plus both terms' reduced vectors."""
    rows = pairs.select(*PAIR_KEY, *[F.col(r).cast("int").alias(r) for r in relations], "split")
    return attach_vectors(rows, reduced, "reduced", FEATURE_COLUMNS)


def assemble_features(features: DataFrame) -> DataFrame:
    """Concatenate source then destination reduced vectors into one `features` array."""
    return features.select(
        *PAIR_KEY, "split", F.concat(*[F.col(c) for c in FEATURE_COLUMNS]).alias("features")
    )
