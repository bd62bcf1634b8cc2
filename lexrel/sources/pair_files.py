"""Readers and writers for the exchange formats between jobs: pair CSV, feature JSON lines,
prediction CSV.

Writers fail when the output exists (unless told otherwise) and write in parallel;
`single_file=True` adds one shuffle into a single part file per output. Readers always
declare the schema and stop on a line that does not parse, instead of returning nulls.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from lexrel.constants import KEPT_RELATIONS, PCA_COMPONENTS, PROFILED_RELATIONS, column_name
from lexrel.functions.text import apply_on_error, first_reason
from lexrel.operators.features import FEATURE_COLUMNS
from lexrel.operators.labels import PAIR_KEY

# Field names of the published feature files: relations as declared, and both terms' vectors.
DECLARED_NAMES = {column_name(name): name for _, name in KEPT_RELATIONS}
PUBLISHED_FEATURES = dict(zip(FEATURE_COLUMNS, ["sourceFeatures", "destinationFeatures"]))

# A null is written as the single character U+2400 (SYMBOL FOR NULL), so an empty string
# and a null stay distinct through a CSV round trip. (The CSV parser reserves U+0000, and
# an empty field cannot tell the two apart.) A text that starts with this character gets
# another one in front.
NULL_MARKER = "\u2400"
# CSV options that keep text exactly: quotes doubled inside quoted fields, no trimming of
# leading or trailing spaces, and nulls written as the marker.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": NULL_MARKER,
    "mode": "FAILFAST",
    "multiLine": "true",
    "enforceSchema": "false",
    "encoding": "UTF-8",
}


def pair_schema(relations: Sequence[str] = PROFILED_RELATIONS) -> StructType:
    """Pair key and one integer label per relation."""
    fields = [StructField(c, StringType()) for c in PAIR_KEY]
    fields += [StructField(r, IntegerType()) for r in relations]
    return StructType(fields)


def _writer(df: DataFrame, single_file: bool, mode: str):
    return (df.repartition(1) if single_file else df).write.mode(mode)


def _texts(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name != "split"]


def _marked(df: DataFrame) -> DataFrame:
    """Put another null marker in front of texts that start with one."""
    return df.withColumns(
        {c: F.when(F.col(c).startswith(NULL_MARKER), F.concat(F.lit(NULL_MARKER), c)).otherwise(F.col(c)) for c in _texts(df)}
    )


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` by their names in the header, whatever their order; other
    columns are left out. All files of a folder must have the same header."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    types = {f.name: f for f in schema.fields}
    try:
        header = [c for c in reader.csv(path).columns if c != "split"]
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        header = list(types)  # a folder without files: no rows
    df = reader.schema(StructType([types.get(c, StructField(c, StringType())) for c in header])).csv(path)
    return df.withColumns(
        {c: F.when(F.col(c).startswith(NULL_MARKER), F.substr(c, F.lit(2))).otherwise(F.col(c)) for c in _texts(df)}
    )


def write_pairs_csv(
    df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists", by_split: bool = True
) -> None:
    """Write labelled pairs as header CSV; with `by_split`, one output folder per split value
    (`<path>/split=train`, `<path>/split=test`) from a single job."""
    writer = _writer(_marked(df), single_file, mode).options(**CSV_WRITE_OPTIONS)
    if by_split:
        writer = writer.partitionBy("split")
    writer.csv(path)


def read_pairs_csv(
    spark: SparkSession, path: str, relations: Sequence[str] = PROFILED_RELATIONS, by_split: bool = True
) -> DataFrame:
    """Read labelled-pair CSV by column name; `split` comes from the output folder."""
    df = _read_csv(spark, path, pair_schema(relations))
    if by_split and "split" not in df.columns:
        df = df.withColumn("split", F.lit(None).cast("string"))
    return df.select(*PAIR_KEY, *relations, *(["split"] if by_split else []))


def feature_schema(relations: Sequence[str] = PROFILED_RELATIONS, labels_as_text: bool = True) -> StructType:
    """Schema of feature JSON records: pair, labels, split and two double arrays.

    Labels are read as text so both `1` and `"1"` are accepted, then cast to int.
    """
    label_type = StringType() if labels_as_text else IntegerType()
    fields = [StructField(c, StringType()) for c in PAIR_KEY]
    fields += [StructField(r, label_type) for r in relations]
    fields += [StructField("split", StringType())]
    fields += [StructField(c, ArrayType(DoubleType())) for c in FEATURE_COLUMNS]
    return StructType(fields)


def write_features_json(
    df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists", by_split: bool = True
) -> None:
    """Write feature records as JSON lines; one output folder per split value."""
    writer = _writer(df, single_file, mode)
    if by_split:
        writer = writer.partitionBy("split")
    writer.json(path)


def read_features_json(
    spark: SparkSession, path: str, relations: Sequence[str] = PROFILED_RELATIONS, by_split: bool = True
) -> DataFrame:
    """Read feature JSON lines with a declared schema; a broken line stops the read."""
    schema = feature_schema(relations)
    if by_split:
        schema = StructType([f for f in schema.fields if f.name != "split"])
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    labels = [F.col(r).cast("int").alias(r) for r in relations]
    return df.select(*PAIR_KEY, *labels, "split", *FEATURE_COLUMNS)


def write_published_features(df: DataFrame, path: str) -> None:
    """Write feature records in the layout of the published files: JSON lines, one folder per split.

    Labels are texts under the relations' declared names, and each term's features are a vector as
    MLlib writes it, `{"type":1,"values":[...]}`. A null label is left out.
    """
    labels = [F.col(r).cast("string").alias(DECLARED_NAMES[r]) for r in PROFILED_RELATIONS]
    vectors = [array_to_vector(own).alias(published) for own, published in PUBLISHED_FEATURES.items()]
    df.select(*PAIR_KEY, *labels, *vectors, "split").write.partitionBy("split").json(path)


def read_published_features(spark: SparkSession, path: str, size: int = PCA_COMPONENTS) -> DataFrame:
    """Read feature files in the published layout by field name, as `read_features_json` does its own.

    Labels may be missing or null. Any line that is not a record with two terms, whole numbers as
    labels and two vectors of `size` numbers stops the read with an error.
    """
    vector = StructType([StructField("type", IntegerType()), StructField("values", ArrayType(DoubleType()))])
    fields = [StructField(c, StringType()) for c in (*PAIR_KEY, *(DECLARED_NAMES[r] for r in PROFILED_RELATIONS))]
    fields += [StructField(c, vector) for c in PUBLISHED_FEATURES.values()]
    lines = spark.read.schema("value string, split string").option("lineSep", "\n").text(path)
    record = F.from_json("value", StructType(fields)).alias("record")
    # The line number depends on the task, which keeps the parse from being repeated in the check below.
    parsed = lines.select(F.monotonically_increasing_id().alias("line_no"), "value", "split", record)
    label = {r: F.col("record").getField(DECLARED_NAMES[r]) for r in PROFILED_RELATIONS}
    good = [F.rtrim("value").endswith("}"), *(F.col(f"record.{c}").isNotNull() for c in PAIR_KEY)]
    good += [text.isNull() | text.try_cast("int").isNotNull() for text in label.values()]
    for name in PUBLISHED_FEATURES.values():
        values = F.col(f"record.{name}.values")
        good.append((F.col(f"record.{name}.type") == 1) & (F.size(values) == size) & F.forall(values, lambda v: v.isNotNull()))
    reason = first_reason((reduce(and_, good), "not a feature record"))
    checked = apply_on_error(parsed.withColumn("reason", reason), "fail")
    return checked.select(
        *[F.col(f"record.{c}").alias(c) for c in PAIR_KEY],
        *[text.try_cast("int").alias(r) for r, text in label.items()],
        "split",
        *[F.col(f"record.{published}.values").alias(own) for own, published in PUBLISHED_FEATURES.items()],
    )


def write_predictions_csv(df: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists") -> None:
    """Write labels and predictions as header CSV (one part file by default)."""
    _writer(_marked(df), single_file, mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_predictions_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a prediction CSV back with the schema of the table that was written."""
    return _read_csv(spark, path, schema).select(*schema.names)
