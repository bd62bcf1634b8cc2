"""Entry points for the raw inputs: line tables of the export and of the word-vector file.

The jobs work on line tables, `(line_no bigint, value string)`, one row per raw line.
They come either from Parquet tables already holding that shape, or from plain text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RELATION_TYPE_LINES = "relation_type_lines"
DUMP_LINES = "dump_lines"
VECTOR_LINES = "vector_lines"
PAIR_DATASET = "pair_dataset"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a raw text file (or folder of files) into a line table.

    Lines are split on newlines and decoded as UTF-8 with no normalisation. `line_no`
    grows with the position of the line inside its file, so "earlier line" keeps its
    meaning; numbers are not contiguous, which no job relies on.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value")
    )


def table_glob(tables_dir: str, name: str) -> str:
    """A path glob matching exactly the file or folder of table `name`.

    A file stream source watches a folder or a glob; the glob form lets a stream start
    from a table stored as one file as well as from a folder of arriving files.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def export_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The relation-type section and the node-and-edge section of the export."""
    return (
        read_table(spark, tables_dir, RELATION_TYPE_LINES),
        read_table(spark, tables_dir, DUMP_LINES),
    )


def vector_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VECTOR_LINES)


def pair_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAIR_DATASET)
