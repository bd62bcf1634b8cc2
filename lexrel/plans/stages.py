"""Parse-once stages shared by every report over the same inputs.

The raw export and vector file are text lines; parsing them is the most expensive scan
of any report. Each stage parses its input once, in one pass, and writes typed Parquet
under the work root; reports then read those tables with column pruning, predicate
pushdown and partition pruning (the export is partitioned by source table and record
kind, so reading nodes never touches edge files).

A stage folder is named after a fingerprint of its input files (path, size, modification
time) and of the settings that shape its output, so reruns and other reports over unchanged
inputs reuse it, and changed inputs or settings get a new one.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml.feature import PCAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrel.constants import (
    EDGE_WEIGHT_CUT,
    LEARNER_TAGS,
    MODELLED_RELATIONS,
    PCA_COMPONENTS,
    SPLIT_SEED,
    TRAIN_PERCENT,
    VECTOR_DIM,
)
from lexrel.operators.classify import DEFAULT_PARAMS
from lexrel.plans import jobs
from lexrel.session import work_root
from lexrel.sources import tables


# Layout version of the stage tables; part of every stage folder name, so a changed
# layout never reads a folder written by an older one.
STAGE_LAYOUT = "3"


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of every file under `paths`: path, length and modification time. No file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return _digest(list(files.agg(F.count("*"), F.sum(mark).cast("string")).first()))


def _digest(settings: Any) -> str:
    return hashlib.sha256(json.dumps(settings, sort_keys=True).encode()).hexdigest()[:16]


def _stage_dir(spark: SparkSession, label: str, paths: list[str]) -> str:
    return f"{work_root(spark)}/lexrel-stage-v{STAGE_LAYOUT}-{label}-{input_fingerprint(spark, paths)}"


def run_dir(spark: SparkSession, tables_dir: str, label: str, names: Sequence[str]) -> str:
    """The folder of a job over the named input tables: the same one on every call with unchanged
    inputs and settings, so that a stopped job goes on where it was."""
    settings = _digest([DEFAULT_PARAMS, PCA_COMPONENTS, EDGE_WEIGHT_CUT, SPLIT_SEED, TRAIN_PERCENT])
    return _stage_dir(spark, f"{label}-{settings}", [_table_path(tables_dir, name) for name in names])


def stream_dir(spark: SparkSession, tables_dir: str, label: str, name: str) -> str:
    """The folder of a stream over files of the named table: the same one when files arrive, so that
    the stream goes on after those it has read."""
    settings = _digest([_table_path(tables_dir, name), DEFAULT_PARAMS, PCA_COMPONENTS])
    return f"{work_root(spark)}/lexrel-stage-v{STAGE_LAYOUT}-{label}-{settings}"


def relation_forests(spark: SparkSession, tables_dir: str, path: str) -> dict[str, Any]:
    """One forest per modelled relation, fitted on the published train pairs once and kept in `path`."""
    return jobs.saved_forests(feature_records(spark, tables_dir), path)


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _export_dir(spark: SparkSession, tables_dir: str) -> str:
    names = (tables.RELATION_TYPE_LINES, tables.DUMP_LINES)
    return _stage_dir(spark, "export", [_table_path(tables_dir, name) for name in names])


def _checked_export(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    rt_lines, dump = tables.export_lines(spark, tables_dir)
    return jobs.write_checked_export(rt_lines, dump, out)


def checked_export_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line classified and parsed, from one scan per input table.

    Columns: table_name, kind, line_no, typed fields, reason, value (kept only for
    rejected lines) and a boolean `valid`.
    """
    return _checked_export(spark, tables_dir, _export_dir(spark, tables_dir))


def graph_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(relation types, nodes, edges) as the export parsers define them, read from the stage."""
    out = _export_dir(spark, tables_dir)
    _checked_export(spark, tables_dir, out)
    return jobs.read_graph_tables(spark, out)


def checked_vector_table(spark: SparkSession, tables_dir: str, dim: int = VECTOR_DIM) -> DataFrame:
    """Every non-header vector line parsed once: line_no, word, numbers, vector, reason, value
    (value kept only for rejected lines) and a boolean `valid`; stored partitioned by
    validity, so reading valid vectors skips the rejected files."""
    paths = [_table_path(tables_dir, tables.VECTOR_LINES)]
    out = _stage_dir(spark, f"vectors{dim}", paths)
    return jobs.write_checked_vectors(tables.vector_lines(spark, tables_dir), out, dim)


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary (line_no, word): the first token of every non-header vector line."""
    return checked_vector_table(spark, tables_dir).select("line_no", "word")


def valid_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid vector lines: line_no, word, vector."""
    return checked_vector_table(spark, tables_dir).filter(F.col("valid")).select("line_no", "word", "vector")


def _components_dir(spark: SparkSession, tables_dir: str) -> str:
    return _stage_dir(spark, f"components{PCA_COMPONENTS}", [_table_path(tables_dir, tables.VECTOR_LINES)])


def vector_components(spark: SparkSession, tables_dir: str) -> PCAModel:
    """The principal components of all valid vectors, fitted once per input version."""
    return jobs.fitted_pca(valid_vectors(spark, tables_dir), _components_dir(spark, tables_dir))


def reduced_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word's first valid vector on those components: word, reduced."""
    return jobs.reduced_word_vectors(valid_vectors(spark, tables_dir), _components_dir(spark, tables_dir))[1]


def feature_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature records of the published pairs (reduced vectors of both terms), built once per
    input version and read back from JSON lines."""
    paths = [_table_path(tables_dir, tables.PAIR_DATASET), _table_path(tables_dir, tables.VECTOR_LINES)]
    out = _stage_dir(spark, f"features{PCA_COMPONENTS}", paths)
    return jobs.build_features(tables.pair_dataset(spark, tables_dir), reduced_vectors(spark, tables_dir), out)


def relation_predictions(
    spark: SparkSession,
    tables_dir: str,
    relations: Sequence[str] = MODELLED_RELATIONS,
    learners: Sequence[str] = LEARNER_TAGS,
    params: Mapping[str, Mapping[str, Any]] | None = None,
    tag_columns: bool = True,
) -> DataFrame:
    """Test predictions of every (relation, learner) model on the published pairs.

    Fits are seeded, so the stage is keyed by the inputs and the model settings; reports
    over the same inputs and settings share one training run.
    """
    paths = [_table_path(tables_dir, tables.PAIR_DATASET), _table_path(tables_dir, tables.VECTOR_LINES)]
    used = {tag: {**DEFAULT_PARAMS[tag], **(params or {}).get(tag, {})} for tag in learners}
    label = "predictions-" + _digest([list(relations), used, tag_columns, PCA_COMPONENTS])
    out = _stage_dir(spark, label, paths)
    return jobs.train_and_predict(
        feature_records(spark, tables_dir), out, relations, learners, params, tag_columns=tag_columns
    )
