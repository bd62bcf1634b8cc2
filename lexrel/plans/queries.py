"""Ready-to-run reports and jobs over a folder of input tables.

Every function takes `(spark, tables_dir)`, where `tables_dir` holds the raw inputs as
Parquet line tables (`relation_type_lines`, `dump_lines`, `vector_lines`) and the
published labelled pairs (`pair_dataset`), and returns a DataFrame over the whole input.
Functions that produce files write them to a fresh folder under the session's work root
(`spark.checkpoint.dir`) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrel.constants import (
    EDGE_WEIGHT_CUT,
    IS_A,
    KEPT_NODE_TYPES,
    KEPT_RELATION_IDS,
    MODELLED_RELATIONS,
    PROFILED_RELATIONS,
    column_name,
)
from lexrel.operators import (
    classify,
    cycles,
    features,
    graph,
    graph_stats,
    labels,
    phrases,
    profile,
    vector_stats,
)
from lexrel.plans import jobs, stages
from lexrel.session import materialize, new_output_dir
from lexrel.sources import export, pair_files, tables, word_vectors

# ---------------------------------------------------------------- shared inputs


def _lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    rt_lines, dump = tables.export_lines(spark, tables_dir)
    return rt_lines, dump, tables.vector_lines(spark, tables_dir)


def _parsed(spark: SparkSession, tables_dir: str):
    """Relation types, nodes and edges from the parse-once export stage."""
    return stages.graph_tables(spark, tables_dir)


def _vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.vocabulary(spark, tables_dir)


def _word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vector per word (first valid line) from the parse-once vector stage."""
    return word_vectors.first_vector_per_word(stages.valid_vectors(spark, tables_dir))


def _named(spark: SparkSession, tables_dir: str, cut=EDGE_WEIGHT_CUT, use_vocabulary: bool = True) -> DataFrame:
    rt, nodes, edges = _parsed(spark, tables_dir)
    vocabulary = _vocabulary(spark, tables_dir) if use_vocabulary else None
    return graph.named_edges(rt, nodes, edges, vocabulary, graph.node_type_dimension(spark), cut=cut)


def _matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair matrix over the 20 kept relations (columns named with `_` for `>`)."""
    return graph.pair_relation_matrix(_named(spark, tables_dir), jobs.KEPT_NAMES)


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.pair_dataset(spark, tables_dir)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature records of the published pairs, from the shared feature stage."""
    return stages.feature_records(spark, tables_dir)


# ---------------------------------------------------------------- parsing and loading


def parse_relation_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed relation-type table of the export."""
    return _parsed(spark, tables_dir)[0]


def parse_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed node table of the export."""
    return _parsed(spark, tables_dir)[1]


def parse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edge table of the export."""
    return _parsed(spark, tables_dir)[2]


def parse_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First token of every non-header word-vector line."""
    return _vocabulary(spark, tables_dir)


def parse_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid word-vector lines as word and 300 doubles."""
    return stages.valid_vectors(spark, tables_dir)


def quarantine_vector_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-vector lines that are not one word and exactly 300 numbers."""
    checked = stages.checked_vector_table(spark, tables_dir)
    return checked.filter(~F.col("valid")).select("line_no", "word", "numbers", "value", "reason")


def quarantine_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that look like records (or are unrecognised) but do not parse."""
    checked = stages.checked_export_table(spark, tables_dir)
    return checked.filter(~F.col("valid")).select("table_name", "line_no", "kind", "value", "reason")


def dump_record_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and malformed lines per table and record kind, for the export and the vector file."""
    export_kinds = stages.checked_export_table(spark, tables_dir).select(
        "table_name", "kind", F.col("reason").isNotNull().alias("bad")
    )
    value = F.col("value")
    kind = word_vectors.vector_line_kind(value)
    rejected = word_vectors.vector_fields(value)["reason"].isNotNull()
    vec_kinds = tables.vector_lines(spark, tables_dir).select(
        F.lit(tables.VECTOR_LINES).alias("table_name"),
        kind.alias("kind"),
        ((kind == word_vectors.VECTOR) & rejected).alias("bad"),
    )
    return (
        export_kinds.unionByName(vec_kinds)
        .groupBy("table_name", "kind")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("malformed"))
    )


def load_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vector per word (first valid line); writes the table and a quarantine, never over existing output."""
    checked = stages.checked_vector_table(spark, tables_dir)
    out = new_output_dir(spark, "word-vectors")
    valid = checked.filter(F.col("valid")).select("line_no", "word", "vector")
    word_vectors.first_vector_per_word(valid).write.mode("errorifexists").parquet(f"{out}/vectors")
    checked.filter(~F.col("valid")).select("line_no", "word", "numbers", "value", "reason").write.mode(
        "errorifexists"
    ).parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/vectors").select("word", "line_no", "vector", "lines")


def load_graph_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the export once into separate stored tables of relation types, nodes, edges and
    rejected lines (never over existing output); return all valid records with a `kind` column."""
    rt, nodes, edges = stages.graph_tables(spark, tables_dir)
    return (
        _graph_record_shape(rt, export.RELATION_TYPE)
        .unionByName(_graph_record_shape(nodes, export.NODE))
        .unionByName(_graph_record_shape(edges, export.EDGE))
    )


# Columns of the combined graph-record table and their types.
GRAPH_RECORD_COLUMNS = [
    ("id", "bigint"),
    ("name", "string"),
    ("extended_name", "string"),
    ("info", "string"),
    ("type", "int"),
    ("source", "bigint"),
    ("destination", "bigint"),
    ("weight", "double"),
]


def _graph_record_shape(df: DataFrame, kind: str) -> DataFrame:
    """One parsed table in the combined shape: kind, line_no, then every typed column (null if absent)."""
    cols = [
        (F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t)).alias(c) for c, t in GRAPH_RECORD_COLUMNS
    ]
    return df.select(F.lit(kind).alias("kind"), "line_no", *cols)


def graph_sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the parsed tables as SQL views and count the rows of each through SQL."""
    rt, nodes, edges = _parsed(spark, tables_dir)
    graph_stats.register_graph_views(spark, rt, nodes, edges, _vocabulary(spark, tables_dir))
    return spark.sql(graph_stats.VIEW_ROW_COUNTS_SQL)


# ---------------------------------------------------------------- filters and joins


def strong_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges with weight strictly above 24."""
    return graph.filter_edges_by_weight(parse_edges(spark, tables_dir))


def heavy_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes with weight strictly above 50."""
    return graph.filter_nodes_by_weight(parse_nodes(spark, tables_dir))


def nodes_of_kept_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes of the eight kept, known node types."""
    nodes = graph.filter_nodes_by_type(parse_nodes(spark, tables_dir), KEPT_NODE_TYPES)
    return graph.keep_known_node_types(nodes, graph.node_type_dimension(spark))


def edges_of_semantic_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the 20 kept semantic relation types."""
    return graph.filter_edges_by_type(parse_edges(spark, tables_dir))


def known_type_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes whose type is in the node-type dimension."""
    return graph.keep_known_node_types(parse_nodes(spark, tables_dir), graph.node_type_dimension(spark))


def in_vocabulary_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes whose term is exactly a vocabulary word."""
    return graph.keep_in_vocabulary(parse_nodes(spark, tables_dir), _vocabulary(spark, tables_dir))


def name_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge with the terms of its source and destination nodes."""
    _, nodes, edges = _parsed(spark, tables_dir)
    return graph.name_endpoints(edges, nodes).select(
        "line_no", "id", "source", "source_name", "destination", "destination_name", "type", "weight"
    )


def name_relation_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge of a declared type with the declared relation name."""
    rt, _, edges = _parsed(spark, tables_dir)
    return graph.name_relation_types(edges, rt).select(
        "line_no", "id", "source", "destination", "type", "relation_type_name", "weight"
    )


def named_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strong semantic edges between usable in-vocabulary nodes, fully named."""
    return _named(spark, tables_dir)


def pair_relation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge counts per ordered term pair for each of the 20 kept relations."""
    return _matrix(spark, tables_dir)


def build_pair_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled pair dataset built from the export: 17 counts per pair and a hash split."""
    return jobs.pairs_from_named(_named(spark, tables_dir))


def label_pairs_by_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 labels per pair for the ten modelled relations: 1 when an edge is above 50."""
    return graph.label_by_weight(_named(spark, tables_dir, cut=None), MODELLED_RELATIONS)


def kept_relation_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each kept relation id is declared under its expected name."""
    return graph_stats.kept_relation_declarations(parse_relation_types(spark, tables_dir))


# ---------------------------------------------------------------- graph reports


def relation_type_edge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge counts, strong counts and weight range per relation type."""
    rt, _, edges = _parsed(spark, tables_dir)
    return graph_stats.relation_type_edge_stats(edges, rt)


def node_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes per node type, with vocabulary and multi-word counts."""
    return graph_stats.node_type_counts(
        parse_nodes(spark, tables_dir), _vocabulary(spark, tables_dir), graph.node_type_dimension(spark)
    )


def shared_term_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms carried by more than one node id."""
    return graph_stats.shared_term_nodes(parse_nodes(spark, tables_dir))


def dangling_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges pointing at node ids that no node line declares."""
    _, nodes, edges = _parsed(spark, tables_dir)
    return graph_stats.dangling_edges(edges, nodes)


def undeclared_relation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge counts of relation types without a declaration."""
    rt, _, edges = _parsed(spark, tables_dir)
    return graph_stats.undeclared_relation_edges(edges, rt)


def hub_terms_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 destination terms with the most named edges."""
    return graph_stats.hub_terms_top_k(_named(spark, tables_dir), 100)


def term_relation_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out and in degrees and partner counts of every term of the named graph."""
    return graph_stats.term_relation_degrees(_named(spark, tables_dir))


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    rt, nodes, edges = _parsed(spark, tables_dir)
    return graph_stats.candidate_edges(rt, nodes, edges, _vocabulary(spark, tables_dir), graph.node_type_dimension(spark))


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of strong semantic edges whose two terms have vectors, per relation."""
    return graph_stats.vocabulary_coverage(_candidates(spark, tables_dir))


def out_of_vocabulary_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of kept nodes without a vector, with the candidate edges they touch."""
    return graph_stats.out_of_vocabulary_terms(
        _candidates(spark, tables_dir), parse_nodes(spark, tables_dir), graph.node_type_dimension(spark)
    )


def weight_cut_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named edges and pairs at weight cuts 0, 24, 50 and 100."""
    return graph_stats.weight_cut_sensitivity(_named(spark, tables_dir, cut=None))


def approx_distinct_pairs_per_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct term pairs per relation."""
    return graph_stats.approx_distinct_pairs_per_relation(_named(spark, tables_dir))


def approx_hub_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter destination terms (at least 1% of named edges) from one summarising pass."""
    return graph_stats.approx_hub_terms(_named(spark, tables_dir))


def edge_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate weight quartiles per relation type."""
    return graph_stats.edge_weight_quantiles(parse_edges(spark, tables_dir))


def symmetric_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term pairs linked in both directions."""
    return graph_stats.symmetric_pairs(_matrix(spark, tables_dir), [column_name(n) for n in jobs.KEPT_NAMES])


def inverse_relation_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement between has-part pairs and reverse holonym pairs, both ways."""
    return graph_stats.inverse_relation_agreement(_matrix(spark, tables_dir))


def taxonomy_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes that are their own ancestors through strong is-a edges, by loop: node_id, group_id
    (its smallest node), group_nodes."""
    is_a = graph.filter_edges_by_type(strong_edges(spark, tables_dir), [IS_A])
    return cycles.loop_groups(is_a)


# ---------------------------------------------------------------- word-vector reports


def vector_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row health summary of the word-vector file."""
    return vector_stats.vector_quality_report(tables.vector_lines(spark, tables_dir))


def duplicate_vocabulary_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words on several lines and whether their vectors agree."""
    return vector_stats.duplicate_vocabulary_words(tables.vector_lines(spark, tables_dir))


def case_variant_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary words that differ only by case."""
    return vector_stats.case_variant_terms(_vocabulary(spark, tables_dir))


def relation_vector_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cosine of raw vectors for positive and negative pairs of each modelled relation."""
    return vector_stats.relation_vector_similarity(_pairs(spark, tables_dir), _word_vectors(spark, tables_dir))


# ---------------------------------------------------------------- published pair set


def select_modelled_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published pairs narrowed to the ten modelled labels."""
    return labels.select_relations(_pairs(spark, tables_dir), MODELLED_RELATIONS)


def binarize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published pairs with all 17 labels clamped to 0/1."""
    pairs = _pairs(spark, tables_dir)
    return labels.binarize_labels(pairs, PROFILED_RELATIONS).select(
        "source_name", "destination_name", *PROFILED_RELATIONS, "split"
    )


def cast_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published pairs with an integer `<relation>_label` per modelled relation."""
    out = labels.cast_labels(_pairs(spark, tables_dir), MODELLED_RELATIONS)
    return out.select("source_name", "destination_name", "split", *[f"{r}_label" for r in MODELLED_RELATIONS])


def split_pairs_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct published pairs with a seeded hash bucket and split."""
    return labels.split_pairs_hash(_pairs(spark, tables_dir))


def split_pairs_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published row assigned to train or test at random, 80/20, seed 1."""
    return labels.split_random(_pairs(spark, tables_dir).select("source_name", "destination_name"))


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct pairs per split."""
    return profile.split_sizes(_pairs(spark, tables_dir))


def label_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split, relation and raw label value."""
    return profile.label_histogram(_pairs(spark, tables_dir))


def label_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive share per split and relation."""
    return profile.label_prevalence(_pairs(spark, tables_dir))


def profile_pair_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clamped label counts and shares per split and relation."""
    return profile.profile_pair_labels(_pairs(spark, tables_dir))


def label_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows positive for both relations of each relation pair."""
    return profile.label_cooccurrence(_pairs(spark, tables_dir))


def multi_label_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many relations hold at once, per split."""
    return profile.multi_label_cardinality(_pairs(spark, tables_dir))


def train_test_pair_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs present in both splits of the published set."""
    return profile.train_test_pair_leakage(_pairs(spark, tables_dir))


def duplicate_pair_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs repeated on several rows of the published set."""
    return profile.duplicate_pair_rows(_pairs(spark, tables_dir))


def published_vs_built_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs built from the export against the published pair set: pairs on each side and in
    both, and per-relation label agreement on shared pairs."""
    return profile.published_vs_built_pairs(build_pair_dataset(spark, tables_dir), _pairs(spark, tables_dir))


def pair_dataset_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the published pairs as header CSV per split and read them back."""
    out = new_output_dir(spark, "pairs-csv")
    pairs = _pairs(spark, tables_dir).select("source_name", "destination_name", *PROFILED_RELATIONS, "split")
    pair_files.write_pairs_csv(pairs, out)
    return pair_files.read_pairs_csv(spark, out)


# ---------------------------------------------------------------- features and models


def attach_pair_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published pair rows with both terms' raw 300-value vectors."""
    return features.attach_pair_features(_pairs(spark, tables_dir), _word_vectors(spark, tables_dir))


def fit_vector_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eigenvalue and explained variance of the 20 principal components of all valid vectors."""
    model = stages.vector_components(spark, tables_dir)
    return features.pca_variance(model, stages.valid_vectors(spark, tables_dir))


def reduce_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word's first valid vector projected onto the 20 components."""
    return stages.reduced_vectors(spark, tables_dir)


def build_pair_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published pair rows with labels, split and both terms' 20-value reduced vectors."""
    return _features(spark, tables_dir)


def phrase_pair_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature records of strong pairs with a phrase or word sense, whose vector is the mean of its
    words' vectors; written as JSON lines per split."""
    named = _named(spark, tables_dir, use_vocabulary=False)
    out = new_output_dir(spark, "phrase-features")
    named = materialize(named.select(*labels.PAIR_KEY, "relation_type_name"), f"{out}/named")
    terms = named.select(F.explode(F.array(*labels.PAIR_KEY)).alias("name"))
    vectors = materialize(phrases.term_vectors(terms, stages.reduced_vectors(spark, tables_dir)), f"{out}/vectors")
    pair_files.write_features_json(phrases.phrase_pair_features(named, vectors), f"{out}/features")
    return pair_files.read_features_json(spark, f"{out}/features", MODELLED_RELATIONS)


def feature_records_json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature records written as JSON lines per split and read back."""
    return _features(spark, tables_dir)


def assemble_pair_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 40-value feature array per pair row: source then destination components."""
    return features.assemble_features(_features(spark, tables_dir))


def _single_learner(spark: SparkSession, tables_dir: str, relation: str, tag: str) -> DataFrame:
    feats = _features(spark, tables_dir)
    frame = classify.model_frame(feats, [relation])
    train = frame.filter(F.col("split") == "train").persist()
    try:
        model = classify.fit_relation(train, relation, tag)
    finally:
        train.unpersist()
    test = frame.filter(F.col("split") == "test")
    scored = classify.predict_relation(test, model, relation, tag)
    return scored.select(
        "source_name",
        "destination_name",
        F.col(classify.label_column(relation)).alias("label"),
        F.col(classify.prediction_column(relation, tag)).alias("prediction"),
    )


def fit_random_forest_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest (50 trees, depth 30) for r_isa, test predictions."""
    return _single_learner(spark, tables_dir, "r_isa", "RF")


def fit_decision_tree_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision tree (depth 30) for r_isa, test predictions."""
    return _single_learner(spark, tables_dir, "r_isa", "DT")


def fit_linear_svc_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVC (300 iterations, no regularisation) for r_isa, test predictions."""
    return _single_learner(spark, tables_dir, "r_isa", "SVC")


def fit_boosted_trees_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees (20 rounds, depth 5) for r_conseq, test predictions."""
    return _single_learner(spark, tables_dir, "r_conseq", "GBT")


def predict_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fitted r_isa forest applied to every feature row, appending `r_isa_RF_pred`."""
    feats = _features(spark, tables_dir)
    frame = classify.model_frame(feats, ["r_isa"])
    train = frame.filter(F.col("split") == "train").persist()
    try:
        model = classify.fit_relation(train, "r_isa", "RF")
    finally:
        train.unpersist()
    return classify.predict_relation(frame, model, "r_isa", "RF").select(
        "source_name", "destination_name", "split", "r_isa_label", "r_isa_RF_pred"
    )


def train_predict_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest, tree and SVC per modelled relation; test labels and predictions as header CSV."""
    return stages.relation_predictions(spark, tables_dir)


def write_predictions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test labels and every learner's predictions per relation, written as header CSV parts."""
    return train_predict_relations(spark, tables_dir)


def select_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored test rows arranged as label then each learner's prediction per relation."""
    return train_predict_relations(spark, tables_dir)


def train_predict_conseq_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees for r_conseq alone; test labels and predictions as header CSV."""
    return stages.relation_predictions(spark, tables_dir, relations=["r_conseq"], learners=["GBT"])


def classify_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forest (10 trees, depth 8) per modelled relation, all scored onto the test rows."""
    return stages.relation_predictions(
        spark, tables_dir, learners=["RF"], params={"RF": {"numTrees": 10, "maxDepth": 8}}, tag_columns=False
    )


def relation_evaluation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and accuracy per relation and learner."""
    return classify.evaluation_metrics(train_predict_relations(spark, tables_dir))


def relation_learning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test precision, recall, F1 and accuracy per relation and learner, with the relation's
    train and test positive rates."""
    feats = _features(spark, tables_dir)
    return classify.learning_report(
        train_predict_relations(spark, tables_dir), classify.model_frame(feats, MODELLED_RELATIONS)
    )


def relation_majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train majority class per modelled relation and its test accuracy."""
    feats = _features(spark, tables_dir)
    return classify.majority_baseline(classify.model_frame(feats, MODELLED_RELATIONS))


def dump_to_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end from the raw export and vector file to test predictions of 30 models; a call
    after a stop goes on after the last complete stage."""
    rt_lines, dump, vec = _lines(spark, tables_dir)
    names = (tables.RELATION_TYPE_LINES, tables.DUMP_LINES, tables.VECTOR_LINES)
    return jobs.dump_to_predictions(rt_lines, dump, vec, stages.run_dir(spark, tables_dir, "dump-to-predictions", names))


def unseen_term_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each modelled relation is predicted for pairs of words that the model never saw."""
    return classify.unseen_term_evaluation(_features(spark, tables_dir))


def suggest_new_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the modelled relations for pairs that only other relations link, and for test pairs."""
    rt, nodes, edges = _parsed(spark, tables_dir)
    vocabulary, types = _vocabulary(spark, tables_dir), graph.node_type_dimension(spark)
    others = [row.id for row in rt.select("id").distinct().collect() if row.id not in KEPT_RELATION_IDS]
    linked = graph.named_edges(rt, nodes, edges, vocabulary, types, relation_ids=others).select(*labels.PAIR_KEY).distinct()
    pairs = build_pair_dataset(spark, tables_dir)
    reduced = stages.reduced_vectors(spark, tables_dir)
    out = stages.run_dir(spark, tables_dir, "suggestions", [tables.RELATION_TYPE_LINES, tables.DUMP_LINES, tables.VECTOR_LINES])
    feats = jobs.build_features(pairs, reduced, f"{out}/features")
    models = jobs.saved_forests(feats, f"{out}/models")
    return jobs.suggest_relations(feats, linked.join(pairs, labels.PAIR_KEY, "left_anti"), reduced, models)


# ---------------------------------------------------------------- streaming ingest
