"""Ready-to-run jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrel.llm import secret_scan
from lexrel.llm.code_search import nearest_codes, sign_code
from lexrel.llm.decontaminate import find_benchmark_passages
from lexrel.llm.license_scan import find_licenses, license_report
from lexrel.llm.quality import fit_quality, score_quality
from lexrel.llm.source_mix import mix_sources
from lexrel.llm.target_sample import draw_like_target
from lexrel.llm.token_counts import count_tokens, read_vocabulary
from lexrel.llm.toxicity import learn_lexicon, score_toxicity
from lexrel.llm.url_filter import UrlRule, filter_urls
from lexrel.sources.tables import read_table

# Host, path and decision of the url filter's rules.
URL_RULES = [
    UrlRule("org", "/", True),
    UrlRule("example.org", "/es/", False),
    UrlRule("example.org", "/en/1", False),
    UrlRule("com", "/fr/", True),
    UrlRule("com", "/de/", False),
]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decision of URL_RULES on every page: page_id, host, path, rule, verdict."""
    return filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words taken of every document when sources are mixed by weights 5, 2, 1 to one and
    a half times the corpus: doc_id, size, source_size, target, taken."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: doc_id, counts by kind, positions."""
    samples = secret_scan.labelled_strings(read_table(spark, tables_dir, "benchmark"))
    ratios = secret_scan.train_ratio(samples)
    return secret_scan.scan_report(secret_scan.find_secrets(read_table(spark, tables_dir, "documents"), ratios))


def _fold(folds: int) -> Column:
    """A fixed fold of each document: the CRC-32 of its id in decimal digits, modulo `folds`."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _training_labels(spark: SparkSession, tables_dir: str, column: str, folds: int, held_out: int) -> DataFrame:
    labels = read_table(spark, tables_dir, "labels").filter(_fold(folds) != held_out)
    return labels.select("doc_id", F.col(column).alias("label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, from a model that has not seen the labels of one fold in
    five: doc_id, held_out, score, predicted (1 from a score of 0.3)."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    model = fit_quality(documents, _training_labels(spark, tables_dir, "quality", 5, 0))
    scored = score_quality(documents, model)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from a lexicon that has not seen the labels of one fold in
    three: doc_id, held_out, score, predicted (1 from a score of 0.7)."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(documents, _training_labels(spark, tables_dir, "toxic", 3, 1))
    scored = score_toxicity(documents, lexicon)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain: doc_id, item_id, distance, first_word, end_word."""
    return find_benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document: doc_id, n_tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"), read_vocabulary())


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest sign codes of every embedding whose id is divisible by 20, among all:
    query, rank, neighbour, distance."""
    rows = read_table(spark, tables_dir, "embeddings")
    codes = rows.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.filter("id % 20 = 0"), k=10)


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark: doc_id, n_features, weight, score, rank."""
    return draw_like_target(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document, in figures: doc_id, n_words, places and labels, score."""
    return license_report(find_licenses(read_table(spark, tables_dir, "documents")))
