"""Column expressions for reading the raw export and the word-vector file.

Everything here is a built-in Spark SQL expression, so parsing stays inside the JVM and
whole-stage code generation; no Python runs per row. Field cleaning uses plain string
functions (no regular expressions) because it runs on every field of every line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits, the whole value.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number such as 12, 12.5, .5 or 12., the whole value.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The same number, as a possessive fragment for use inside longer patterns.
DECIMAL_FRAGMENT = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)"
# The same, or such a number with an exponent, as in 1.2e-05.
FLOAT_FRAGMENT = DECIMAL_FRAGMENT + r"(?:[eE][+-]?+[0-9]++)?+"
# A header line of the word-vector file: two unsigned integers and one space.
VECTOR_HEADER = r"^[0-9]+ [0-9]+\z"
# Unicode White_Space characters, trimmed from both ends of a field.
WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def is_blank(c: Column) -> Column:
    """True for an empty line or one holding only whitespace."""
    return F.btrim(c, F.lit(WHITESPACE)) == ""


def strip_key(c: Column) -> Column:
    """Drop the text up to and including the first `=` (a `key=` prefix), if any."""
    return F.substr(c, F.instr(c, "=") + 1)


def drop_trailing_quote(c: Column) -> Column:
    """`c` without one trailing double quote, if it ends with one."""
    return F.when(c.endswith('"'), F.substr(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def drop_leading_quote(c: Column) -> Column:
    """`c` without one leading double quote, if it starts with one."""
    return F.when(c.startswith('"'), F.substr(c, F.lit(2))).otherwise(c)


def unquote_trim(c: Column) -> Column:
    """Drop one trailing quote, then one leading quote, then surrounding whitespace."""
    return F.btrim(drop_leading_quote(drop_trailing_quote(c)), F.lit(WHITESPACE))


def field_value(pieces: Column, index: int) -> Column:
    """Cleaned value of the piece at `index` (0-based) of a split record; null if absent."""
    return unquote_trim(strip_key(F.get(pieces, index)))


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_TEXT)


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_TEXT)


def to_bigint(c: Column) -> Column:
    """Integer text as bigint; null when the text is not an integer or overflows."""
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def to_int(c: Column) -> Column:
    """Integer text as int; null when the text is not an integer or overflows."""
    return F.when(is_integer_text(c), c.try_cast("int"))


def to_double(c: Column) -> Column:
    """Decimal text as the nearest double; null when the text is not a decimal number."""
    return F.when(is_decimal_text(c), c.try_cast("double"))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, or null when every check passes.

    Each check is (condition that holds for a good line, message for a bad one). A null
    condition counts as failing.
    """
    out = None
    for ok, message in reversed(checks):
        bad = ~F.coalesce(ok, F.lit(False))
        out = F.when(bad, F.lit(message)) if out is None else F.when(bad, F.lit(message)).otherwise(out)
    return out


def apply_on_error(checked, on_error: str, reason: str = "reason"):
    """Keep the good rows of a checked table; with on_error='fail', stop at the first bad one.

    The failure is a filter condition (not an unused column), so the optimiser cannot
    prune it: any bad line raises an error quoting its line number and reason.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    bad = F.col(reason).isNotNull()
    # spark_partition_id() is non-deterministic, so the optimiser keeps the filter above
    # this projection instead of inlining every parse step into the filter condition,
    # which would repeat shared sub-expressions and make planning slow.
    barrier = checked.select("*", F.spark_partition_id().alias("_task"))
    if on_error == "fail":
        message = F.concat(F.lit("malformed line "), F.col("line_no").cast("string"), F.lit(": "), F.col(reason))
        keep = F.when(bad, F.raise_error(message)).otherwise(F.col("_task") >= 0)
    else:
        keep = ~bad & (F.col("_task") >= 0)
    return barrier.filter(keep).drop("_task")
