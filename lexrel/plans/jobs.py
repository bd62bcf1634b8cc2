"""The batch jobs: export to pair dataset, pairs to features, features to predictions.

Each job takes DataFrames or folders and writes its output to a folder. Stage outputs
are written tables, so later stages read files instead of recomputing the lineage, and
a rerun skips every stage whose output exists. An output gets its name only when complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import PCAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from lexrel.constants import (
    EDGE_WEIGHT_CUT,
    KEPT_RELATION_IDS,
    KEPT_RELATIONS,
    LEARNER_TAGS,
    MODELLED_RELATIONS,
    PCA_COMPONENTS,
    PROFILED_RELATIONS,
    SPLIT_SEED,
    TRAIN_PERCENT,
    VECTOR_DIM,
    column_name,
)
from lexrel.operators.classify import (
    ConstantModel,
    add_support,
    classify_relations,
    fit_many,
    label_column,
    model_frame,
    prediction_column,
    support_column,
)
from lexrel.operators.features import FEATURE_COLUMNS, attach_vectors, build_pair_features, fit_pca, reduce_vectors
from lexrel.operators.forests import Forest, load_forest, save_forest
from lexrel.operators.graph import (
    expand_to_edges,
    filter_edges_by_weight,
    name_relation_types,
    named_edges,
    node_type_dimension,
    pair_relation_matrix,
    usable_nodes,
)
from lexrel.operators.labels import PAIR_KEY, assign_hash_split, split_random
from lexrel.operators.refresh import line_changes, named_edge_changes, pair_counts, repeated, signed, updated_counts
from lexrel.session import codegen_conf, scoped_conf
from lexrel.sources.export import EDGE, EDGE_COLUMNS, NODE, NODE_COLUMNS, RELATION_TYPE, checked_export
from lexrel.sources.pair_files import (
    read_features_json,
    read_pairs_csv,
    read_predictions_csv,
    write_features_json,
    write_pairs_csv,
    write_predictions_csv,
)
from lexrel.sources.tables import DUMP_LINES, RELATION_TYPE_LINES
from lexrel.sources.word_vectors import checked_vector_lines, first_vector_per_word

# Declared relation names of the 17 profiled label columns, in column order.
PROFILED_NAMES: list[str] = [
    name for col in PROFILED_RELATIONS for _, name in KEPT_RELATIONS if column_name(name) == col
]
KEPT_NAMES: list[str] = [name for _, name in KEPT_RELATIONS]

# Columns of the parsed tables.
CHECKED_EXPORT = (
    "kind string, line_no bigint, value string, id bigint, name string, extended_name string, info string, type int, "
    "source bigint, destination bigint, weight double, reason string, table_name string, status string"
)
CHECKED_VECTORS = (
    "line_no bigint, value string, word string, numbers int, vector array<double>, reason string, status string"
)


def stage_done(spark: SparkSession, path: str) -> bool:
    """True when the output at `path` exists; see `write_once`."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Unless `path` exists, let `write` fill a new folder beside it and rename that to `path`.

    Sessions that build the same output at once never touch each other's files: the first one
    to finish gives its folder the name, and the others drop theirs.
    """
    if stage_done(spark, path):
        return
    own = f"{path}-{uuid.uuid4().hex[:12]}"
    write(own)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(own), hadoop.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(source.getFileSystem(conf).getUri(), conf).rename(source, target, no_overwrite)
    except Py4JJavaError:
        if not stage_done(spark, path):
            raise
        source.getFileSystem(conf).delete(source, True)


def write_checked_export(relation_type_lines: DataFrame, dump_lines: DataFrame, out: str) -> DataFrame:
    """Parse both export tables in one pass each and write every line, classified, to `out`.

    Columns: table_name, kind, line_no, typed fields, reason, and value (kept only for
    rejected lines) and a boolean `valid`. Valid and rejected lines lie in separate folders, by
    table_name and kind. Skipped when `out` exists.
    Filtering and joining the typed columns of this written table keeps later plans
    small: filters on the parsed columns are not pushed back into the parse expressions.
    """

    def parse() -> DataFrame:
        return checked_export(relation_type_lines).withColumn("table_name", F.lit(RELATION_TYPE_LINES)).unionByName(
            checked_export(dump_lines).withColumn("table_name", F.lit(DUMP_LINES))
        )

    return _write_checked(dump_lines.sparkSession, parse, out)


def write_mixed_export(lines: DataFrame, out: str) -> DataFrame:
    """`write_checked_export` for one table with all kinds of lines, in any order."""
    table = F.when(F.col("kind") == RELATION_TYPE, RELATION_TYPE_LINES).otherwise(DUMP_LINES)
    return _write_checked(lines.sparkSession, lambda: checked_export(lines).withColumn("table_name", table), out)


def _write_checked(spark: SparkSession, parse: Callable[[], DataFrame], out: str) -> DataFrame:
    """Write what `parse` returns, unless `out` exists: building the parser's plan alone takes a second."""

    def write(path: str) -> None:
        # The parser's fused code is too large for the JIT; see lexrel.session.
        with scoped_conf(spark, codegen_conf(spark)):
            _with_status(parse()).write.partitionBy("status", "table_name", "kind").parquet(path)

    write_once(spark, out, write)
    return _read_checked(spark, out, CHECKED_EXPORT)


def _with_status(checked: DataFrame) -> DataFrame:
    """Add `status` (valid or rejected) and keep the raw line of rejected rows only."""
    return checked.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    )


def _read_checked(spark: SparkSession, out: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(out).withColumn("valid", F.col("status") == "valid").drop("status")


def read_graph_tables(spark: SparkSession, export_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(relation types, nodes, edges) from the output of `write_checked_export`.

    Each is read by its own folder, so the planner knows its size and sends a small one to
    the executors instead of shuffling the edges.
    """
    columns = StructType.fromDDL(
        "line_no bigint, id bigint, name string, extended_name string, info string, "
        "type int, source bigint, destination bigint, weight double"
    )

    def good(table_name: str, kind: str) -> DataFrame:
        folder = f"{export_dir}/status=valid/table_name={table_name}/kind={kind}"
        if not stage_done(spark, folder):
            return spark.createDataFrame([], columns)
        return spark.read.schema(columns).parquet(folder)

    rt = good(RELATION_TYPE_LINES, RELATION_TYPE).select(
        "line_no", F.col("id").cast("int").alias("id"), "name", "extended_name", "info"
    )
    nodes = good(DUMP_LINES, NODE).select(*NODE_COLUMNS)
    edges = good(DUMP_LINES, EDGE).select(*EDGE_COLUMNS)
    return rt, nodes, edges


def write_checked_vectors(vector_lines: DataFrame, out: str, dim: int = VECTOR_DIM) -> DataFrame:
    """Parse every non-header vector line once and write it to `out`, partitioned by validity.

    Returns the table with line_no, word, numbers, vector, reason, value (rejected lines
    only) and a boolean `valid`. Skipped when `out` is complete.
    """
    spark = vector_lines.sparkSession

    def write(path: str) -> None:
        _with_status(checked_vector_lines(vector_lines, dim)).write.partitionBy("status").parquet(path)

    write_once(spark, out, write)
    return _read_checked(spark, out, CHECKED_VECTORS)


def build_named_edges(
    relation_type_lines: DataFrame,
    dump_lines: DataFrame,
    vector_lines: DataFrame,
    work_dir: str,
    cut: float | None = EDGE_WEIGHT_CUT,
    use_vocabulary: bool = True,
    min_node_weight: float | None = None,
) -> DataFrame:
    """Named edges from the raw line tables, parsing through written tables under `work_dir`."""
    spark = dump_lines.sparkSession
    write_checked_export(relation_type_lines, dump_lines, f"{work_dir}/export")
    rt, nodes, edges = read_graph_tables(spark, f"{work_dir}/export")
    vocabulary = None
    if use_vocabulary:
        vocabulary = write_checked_vectors(vector_lines, f"{work_dir}/vector_lines").select("line_no", "word")
    return named_edges(
        rt, nodes, edges, vocabulary, node_type_dimension(spark), cut=cut, min_node_weight=min_node_weight
    )


def build_pair_dataset(
    relation_type_lines: DataFrame,
    dump_lines: DataFrame,
    vector_lines: DataFrame,
    work_dir: str,
    cut: float = EDGE_WEIGHT_CUT,
    relations: Sequence[str] = PROFILED_NAMES,
    grain: str = "pair",
    method: str = "hash",
    seed: int = SPLIT_SEED,
    train_percent: int = TRAIN_PERCENT,
    min_node_weight: float | None = None,
) -> DataFrame:
    """Labelled pairs with a `split` column: pair key, one edge count per relation, split.

    `grain='pair'` gives one row per pair; `'edge'` repeats a pair once per named edge.
    `method='hash'` splits by a seeded hash of the pair (a pair never straddles the
    split); `'random'` assigns rows independently at random.
    """
    named = build_named_edges(relation_type_lines, dump_lines, vector_lines, work_dir, cut, True, min_node_weight)
    return pairs_from_named(named, relations, grain, method, seed, train_percent)


def pairs_from_named(
    named: DataFrame,
    relations: Sequence[str] = PROFILED_NAMES,
    grain: str = "pair",
    method: str = "hash",
    seed: int = SPLIT_SEED,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Pair matrix of named edges (one count per relation) with a train/test `split`."""
    rows = expand_to_edges(named, relations) if grain == "edge" else pair_relation_matrix(named, relations)
    if method == "hash":
        return assign_hash_split(rows, str(seed), train_percent)
    return split_random(rows, train_percent / 100.0, seed, column="split")


def store_pair_counts(
    relation_type_lines: DataFrame, dump_lines: DataFrame, vector_lines: DataFrame, out: str
) -> DataFrame:
    """Edge counts per pair for the 20 kept relations, written to `out` with the parsed tables
    that `refresh_pair_counts` needs later."""
    spark = dump_lines.sparkSession
    named = build_named_edges(relation_type_lines, dump_lines, vector_lines, out).withColumn("times", F.lit(1))
    write_once(spark, f"{out}/counts", lambda path: pair_counts(named, KEPT_NAMES).write.parquet(path))
    return spark.read.parquet(f"{out}/counts")


def refresh_pair_counts(
    relation_type_lines: DataFrame, old_lines: DataFrame, new_lines: DataFrame, stored: str, out: str
) -> DataFrame:
    """Turn the counts that `store_pair_counts` left in `stored` into those of a new release.

    The relation types and the vocabulary are those of the stored release. Only changed lines are
    parsed, and only edges that changed or lie at a changed node are named. The counts are
    written to `out`, each pair with what happened to it (`change`).
    """
    spark = new_lines.sparkSession
    write_once(spark, f"{out}/lines", lambda path: line_changes(old_lines, new_lines).write.parquet(path))
    lines = spark.read.parquet(f"{out}/lines")
    for name, part in (("came", "times > 0"), ("went", "times < 0")):
        write_checked_export(relation_type_lines, repeated(lines.filter(part)), f"{out}/{name}")
    relation_types, nodes, edges = read_graph_tables(spark, f"{stored}/export")
    (_, new_nodes, new_edges), (_, old_nodes, old_edges) = (read_graph_tables(spark, f"{out}/{n}") for n in ("came", "went"))
    vocabulary = spark.read.parquet(f"{stored}/vector_lines").select("word")
    kept_types = relation_types.filter(F.col("id").isin(KEPT_RELATION_IDS))

    def usable(rows: DataFrame) -> DataFrame:
        return usable_nodes(rows, vocabulary, node_type_dimension(spark))

    def strong(rows: DataFrame) -> DataFrame:
        return name_relation_types(filter_edges_by_weight(rows), kept_types)

    changes = named_edge_changes(
        strong(edges), usable(nodes), strong(signed(new_edges, old_edges)), usable(signed(new_nodes, old_nodes))
    )
    counts = spark.read.parquet(f"{stored}/counts")
    updated = updated_counts(counts, pair_counts(changes, KEPT_NAMES), KEPT_NAMES)
    write_once(spark, f"{out}/counts", lambda path: updated.write.parquet(path))
    return spark.read.parquet(f"{out}/counts")


def parse_vectors_stage(vector_lines: DataFrame, work_dir: str, dim: int = VECTOR_DIM) -> DataFrame:
    """Valid vector lines (line_no, word, vector) from the parsed vector table under `work_dir`;
    rejected lines stay in that table as its quarantine."""
    checked = write_checked_vectors(vector_lines, f"{work_dir}/vector_lines", dim)
    return checked.filter(F.col("valid")).select("line_no", "word", "vector")


def reduced_word_vectors(valid: DataFrame, work_dir: str, k: int = PCA_COMPONENTS) -> tuple[PCAModel, DataFrame]:
    """Fit PCA on every valid vector line and reduce the first vector of each word.

    `valid` should be a written table (line_no, word, vector): the fit makes several
    passes over it. The fitted model (`components`) and the reduced table (`reduced`) are
    kept under `work_dir` and used again by later calls. Returns both.
    """
    spark = valid.sparkSession
    model = fitted_pca(valid, work_dir, k)
    # Lines are reduced before the first one of each word is looked up, so that only short vectors are shuffled.
    lines = reduce_vectors(valid, model, ["line_no", "word"]).withColumnRenamed("reduced", "vector")
    reduced = first_vector_per_word(lines).select("word", F.col("vector").alias("reduced"))
    write_once(spark, f"{work_dir}/reduced", lambda path: reduced.write.parquet(path))
    return model, spark.read.schema(reduced.schema).parquet(f"{work_dir}/reduced")


def fitted_pca(valid: DataFrame, work_dir: str, k: int = PCA_COMPONENTS) -> PCAModel:
    """The PCA model kept under `work_dir`, fitted on `valid` if there is none yet."""
    path = f"{work_dir}/components"
    write_once(valid.sparkSession, path, lambda own: fit_pca(valid, k).save(own))
    return PCAModel.load(path)


def build_features(
    pairs: DataFrame, reduced: DataFrame, out: str, relations: Sequence[str] = PROFILED_RELATIONS
) -> DataFrame:
    """Feature records for every pair row whose two terms have a reduced vector, written as
    JSON lines per split to `out` and read back."""
    spark = pairs.sparkSession
    write_once(spark, out, lambda path: write_features_json(build_pair_features(pairs, reduced, relations), path))
    return read_features_json(spark, out, relations)


def prediction_schema(relations: Sequence[str], learners: Sequence[str], tag_columns: bool = True) -> StructType:
    fields = [StructField("source_name", StringType()), StructField("destination_name", StringType())]
    for r in relations:
        fields.append(StructField(label_column(r), IntegerType()))
        fields += [StructField(prediction_column(r, t if tag_columns else None), DoubleType()) for t in learners]
    return StructType(fields)


def train_and_predict(
    features: DataFrame,
    out: str,
    relations: Sequence[str] = MODELLED_RELATIONS,
    learners: Sequence[str] = LEARNER_TAGS,
    params: Mapping[str, Mapping[str, Any]] | None = None,
    parallelism: int = 4,
    tag_columns: bool = True,
) -> DataFrame:
    """Fit every (relation, learner) on train rows, score test rows, write header CSV to `out`.

    Returns the predictions read back from the CSV with their declared schema.
    """
    spark = features.sparkSession

    def write(path: str) -> None:
        frame = model_frame(features, relations)
        train = frame.filter(F.col("split") == "train")
        test = frame.filter(F.col("split") == "test")
        scored = classify_relations(train, test, relations, learners, params, parallelism, tag_columns)
        write_predictions_csv(scored, path, single_file=False)

    write_once(spark, out, write)
    return read_predictions_csv(spark, out, prediction_schema(relations, learners, tag_columns))


def saved_forests(
    features: DataFrame, path: str, relations: Sequence[str] = MODELLED_RELATIONS, parallelism: int = 4
) -> dict[str, Any]:
    """One forest per relation from the folder `path`; fitted on the train rows if it is not there yet.

    A relation whose label has a single class is kept as that class.
    """
    spark = features.sparkSession

    def write(own: str) -> None:
        train = model_frame(features, relations).filter(F.col("split") == "train").persist()
        try:
            models = fit_many(train, [(r, "RF") for r in relations], parallelism=parallelism)
        finally:
            train.unpersist()
        constant = [(r, m.value) for (r, _), m in models.items() if isinstance(m, ConstantModel)]
        spark.createDataFrame(constant, "relation string, value double").write.parquet(f"{own}/constant")
        for (relation, _), model in models.items():
            if isinstance(model, Forest):
                save_forest(spark, model, f"{own}/{relation}")
            elif not isinstance(model, ConstantModel):
                model.save(f"{own}/{relation}")

    write_once(spark, path, write)
    constant = {row.relation: ConstantModel(row.value) for row in spark.read.parquet(f"{path}/constant").collect()}

    def load(relation: str) -> Any:
        folder = f"{path}/{relation}"
        return load_forest(spark, folder) if stage_done(spark, f"{folder}/edges") else RandomForestClassificationModel.load(folder)

    return {r: constant.get(r) or load(r) for r in relations}


def suggest_relations(features: DataFrame, new_pairs: DataFrame, reduced: DataFrame, models: Mapping[str, Any]) -> DataFrame:
    """Every model's support for its relation, for test pairs (with labels) and for new ones.

    One row per pair and relation: terms, relation, origin (test or new), label, score and
    prediction. New pairs with a term that has no vector are left out.
    """
    test = model_frame(features.filter(F.col("split") == "test"), list(models))
    new = attach_vectors(new_pairs, reduced, "reduced", FEATURE_COLUMNS)
    new = new.withColumns({r: F.lit(0) for r in models}).withColumn("split", F.lit("new"))
    scored = add_support(test.unionByName(model_frame(new, list(models))), models)
    label = {r: F.when(F.col("split") == "test", F.col(label_column(r))) for r in models}
    each = [F.struct(F.lit(r).alias("relation"), label[r].alias("label"), F.col(support_column(r)).alias("score")) for r in models]
    long = scored.select(*PAIR_KEY, F.col("split").alias("origin"), F.explode(F.array(*each)).alias("found"))
    prediction = (F.col("found.score") > 0.5).cast("double").alias("prediction")
    return long.select(*PAIR_KEY, "found.relation", "origin", "found.label", "found.score", prediction)


def dump_to_predictions(
    relation_type_lines: DataFrame,
    dump_lines: DataFrame,
    vector_lines: DataFrame,
    run_dir: str,
    params: Mapping[str, Mapping[str, Any]] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """End to end: dataset (CSV), features (JSON lines), 30 models and their test predictions.

    Every stage writes under `run_dir` and the next stage reads that output; calling
    again with the same `run_dir` resumes after the last completed stage.
    """
    spark = dump_lines.sparkSession

    def write_dataset(path: str) -> None:
        write_pairs_csv(build_pair_dataset(relation_type_lines, dump_lines, vector_lines, run_dir), path)

    write_once(spark, f"{run_dir}/dataset", write_dataset)
    pairs = read_pairs_csv(spark, f"{run_dir}/dataset")
    _, reduced = reduced_word_vectors(parse_vectors_stage(vector_lines, run_dir), run_dir)
    features = build_features(pairs, reduced, f"{run_dir}/features")
    return train_and_predict(features, f"{run_dir}/predictions", params=params, parallelism=parallelism)
