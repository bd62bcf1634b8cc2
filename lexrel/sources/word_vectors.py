"""Parse the word-vector text file: a `COUNT DIM` header, then `word f1 ... fDIM` lines.

All parsing is built-in array and string expressions (split, slice, forall, transform),
so a 2-million-word file is read in parallel splits with no Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexrel.constants import VECTOR_DIM
from lexrel.functions.text import DECIMAL_FRAGMENT, VECTOR_HEADER, apply_on_error, is_blank

HEADER = "header"
VECTOR = "vector"


def is_header(value: Column) -> Column:
    """True for the header line: exactly two unsigned integers separated by one space."""
    return value.rlike(VECTOR_HEADER)


def vector_line_kind(value: Column) -> Column:
    """Record kind of a vector-file line: blank, comment, header or vector."""
    return (
        F.when(is_blank(value), F.lit("blank"))
        .when(value.startswith("//"), F.lit("comment"))
        .when(is_header(value), F.lit(HEADER))
        .otherwise(F.lit(VECTOR))
    )


def first_token(value: Column) -> Column:
    """Text before the first space: the whole line without one, empty if it starts with one."""
    return F.substring_index(value, " ", 1)


def vector_shape(dim: int = VECTOR_DIM, number: str = DECIMAL_FRAGMENT) -> str:
    """Pattern of a valid (right-trimmed) vector line: a word, then `dim` numbers."""
    return rf"^[^ ]*+(?: {number}){{{dim}}}\z"


def vector_fields(value: Column, dim: int = VECTOR_DIM) -> dict[str, Column]:
    """Word, vector, number count and rejection reason of a non-header line.

    Trailing spaces are removed, then the line is split on single spaces; it is valid
    with exactly `dim + 1` tokens of which all but the first are decimal numbers. One
    pattern match checks the whole line.
    """
    trimmed = F.rtrim(value)
    tokens = F.split(trimmed, " ", -1)
    valid = trimmed.rlike(vector_shape(dim))
    return {
        "word": first_token(value),
        "vector": F.when(valid, F.transform(F.slice(tokens, 2, dim), lambda t: t.cast("double"))),
        "numbers": (F.size(tokens) - 1).cast("int"),
        "reason": F.when(~valid, F.when(F.size(tokens) != dim + 1, F.lit(f"expected {dim} numbers")).otherwise(
            F.lit("a value is not a decimal number"))),
    }


def checked_vector_lines(lines: DataFrame, dim: int = VECTOR_DIM, number: str = DECIMAL_FRAGMENT) -> DataFrame:
    """Every non-header line: line_no, value, word, numbers, vector and reason (null when good).

    `number` is the pattern of a number; `FLOAT_FRAGMENT` allows exponents.

    Tokens and the validity check are materialised once per line before the vector is
    built from them.
    """
    value = F.col("value")
    trimmed = F.rtrim(value)
    step = lines.filter(~is_header(value)).select(
        "line_no",
        "value",
        first_token(value).alias("word"),
        F.split(trimmed, " ", -1).alias("_tokens"),
        trimmed.rlike(vector_shape(dim, number)).alias("_valid"),
    )
    return step.select(
        "line_no",
        "value",
        "word",
        (F.size("_tokens") - 1).cast("int").alias("numbers"),
        F.when(F.col("_valid"), F.transform(F.slice("_tokens", 2, dim), lambda t: t.cast("double"))).alias("vector"),
        F.when(
            ~F.col("_valid"),
            F.when(F.size("_tokens") != dim + 1, F.lit(f"expected {dim} numbers")).otherwise(
                F.lit("a value is not a decimal number")
            ),
        ).alias("reason"),
    )


def parse_vocabulary(lines: DataFrame) -> DataFrame:
    """First token of every non-header line, numbers unread: line_no, word."""
    return lines.filter(~is_header(F.col("value"))).select("line_no", first_token(F.col("value")).alias("word"))


def parse_word_vectors(lines: DataFrame, dim: int = VECTOR_DIM, on_error: str = "drop") -> DataFrame:
    """Valid vector lines as line_no, word, vector array<double>.

    on_error='drop' skips malformed lines (see the quarantine); 'fail' raises on the first.
    """
    return apply_on_error(checked_vector_lines(lines, dim), on_error).select("line_no", "word", "vector")


def quarantine_vector_lines(lines: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Rejected non-header lines: line_no, word, numbers, value, reason."""
    return (
        checked_vector_lines(lines, dim)
        .filter(F.col("reason").isNotNull())
        .select("line_no", "word", "numbers", "value", "reason")
    )


def first_vector_per_word(parsed: DataFrame) -> DataFrame:
    """One row per distinct word: vector of its smallest line_no, and its number of lines.

    `min` over a (line_no, vector) struct is a declarative aggregate, so Spark combines it
    map-side before the shuffle; a word repeated on many lines never gathers its rows in
    one task.
    """
    first = F.min(F.struct("line_no", "vector"))
    return (
        parsed.groupBy("word")
        .agg(first.alias("first"), F.count(F.lit(1)).cast("int").alias("lines"))
        .select("word", F.col("first.line_no").alias("line_no"), F.col("first.vector").alias("vector"), "lines")
    )


def load_word_vectors(lines: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Typed one-vector-per-word table: word, line_no, vector, lines."""
    return first_vector_per_word(parse_word_vectors(lines, dim))
