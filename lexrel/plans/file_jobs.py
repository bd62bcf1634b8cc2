"""Jobs that start from the files people exchange: text exports, vector text files and pair CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrel.constants import VECTOR_DIM
from lexrel.functions.text import FLOAT_FRAGMENT
from lexrel.operators.features import build_pair_features
from lexrel.operators.graph import named_edges, node_type_dimension
from lexrel.plans.jobs import (
    KEPT_NAMES,
    pairs_from_named,
    read_graph_tables,
    reduced_word_vectors,
    write_mixed_export,
    write_once,
)
from lexrel.sources.pair_files import (
    read_pairs_csv,
    read_published_features,
    write_pairs_csv,
    write_published_features,
)
from lexrel.sources.tables import read_text_lines
from lexrel.sources.word_vectors import checked_vector_lines, parse_vocabulary


def text_export_to_dataset(spark: SparkSession, export_file: str, vector_file: str, run_dir: str) -> DataFrame:
    """The labelled training set at edge grain, from the text export and the word-vector file.

    `export_file` (a file or folder) holds relation types, nodes and edges in any order; it is
    read and parsed once. A pair of terms with n named edges gives n equal rows, with the number
    of its edges per relation. Each row goes to train or test at random, four to one. Written
    below `run_dir` as CSV with a header, one folder per split, and returned as read back.
    """
    write_mixed_export(read_text_lines(spark, export_file), f"{run_dir}/export")
    vocabulary = parse_vocabulary(read_text_lines(spark, vector_file))
    named = named_edges(*read_graph_tables(spark, f"{run_dir}/export"), vocabulary, node_type_dimension(spark))
    rows = pairs_from_named(named, KEPT_NAMES, grain="edge", method="random")
    write_once(spark, f"{run_dir}/dataset", lambda path: write_pairs_csv(rows, path))
    relations = [c for c in rows.columns if c.startswith("r_")]
    dataset = read_pairs_csv(spark, f"{run_dir}/dataset", relations)
    return dataset.withColumns({r: F.col(r).cast("bigint") for r in relations})


def published_files_to_features(spark: SparkSession, pair_files: str, vector_file: str, run_dir: str) -> DataFrame:
    """Feature files in the published layout, from labelled-pair CSV and the word-vector file.

    `pair_files` has a folder `split=...` for each split. The numbers of the vector file may have
    exponents. The components are fitted on all its valid lines. Feature files are written below
    `run_dir`, one folder per split, and returned as read back.
    """
    checked = checked_vector_lines(read_text_lines(spark, vector_file), VECTOR_DIM, FLOAT_FRAGMENT)
    valid = checked.filter(F.col("reason").isNull()).select("line_no", "word", "vector")
    write_once(spark, f"{run_dir}/vectors", lambda path: valid.write.parquet(path))
    _, reduced = reduced_word_vectors(spark.read.parquet(f"{run_dir}/vectors"), run_dir)
    features = build_pair_features(read_pairs_csv(spark, pair_files), reduced)
    write_once(spark, f"{run_dir}/features", lambda path: write_published_features(features, path))
    return read_published_features(spark, f"{run_dir}/features")
