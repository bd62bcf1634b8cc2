"""Parse the text export of the lexical network into typed tables.

The export mixes three record kinds, each a `|`-separated line:

* relation types  `rtid=6|name="r_isa"|nom_etendu="isa"|info="..."`
* nodes           `eid=1|n="chat"|t=1|w=120` (optionally followed by more fields)
* edges           `rid=1|n1=1|n2=2|t=6|w=100`

plus `//` comments and blank lines. Parsing is a chain of projections of built-in
expressions over a line table `(line_no, value)`: a narrow, code-generated stage that
scales with the number of input splits. Each step materialises its columns once (split
pieces, cleaned fields, typed values), so no regular expression runs twice on a line; the
node pattern runs once as a replace that lays out its groups for a split.

Every line gets a `kind` and a `reason` (null for a good line). The typed parsers keep
the good lines of their kind; the quarantine keeps the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexrel.functions.text import (
    WHITESPACE,
    apply_on_error,
    drop_leading_quote,
    drop_trailing_quote,
    first_reason,
    is_blank,
    is_decimal_text,
    is_integer_text,
    strip_key,
)

# A node line, anchored at its first character. The term is the longest text that still
# lets `"|t=` and `|w=` follow; anything after the weight digits is ignored.
NODE_PATTERN = r'(?s)^eid=([0-9]+)\|n="(.+)"\|t=(-?[0-9]+)\|w=(-?[0-9]+)'
# Separator used to lay out the node pattern's groups; the term goes last, so a term
# containing it is still kept whole by a split limited to four parts.
_GROUP_SEP = "\u0001"

RELATION_TYPE = "relation_type"
NODE = "node"
EDGE = "edge"
UNKNOWN = "unknown"
BLANK = "blank"
COMMENT = "comment"

RELATION_TYPE_COLUMNS = ["line_no", "id", "name", "extended_name", "info"]
NODE_COLUMNS = ["line_no", "id", "name", "type", "weight"]
EDGE_COLUMNS = ["line_no", "id", "source", "destination", "type", "weight"]
EDGE_FIELDS = ["id", "source", "destination", "type", "weight"]


def line_kind(value: Column) -> Column:
    """Record kind of an export line: blank, comment, relation_type, node, edge or unknown."""
    # Most frequent kinds first; a blank line never starts with a record prefix.
    return (
        F.when(value.startswith("rid="), F.lit(EDGE))
        .when(value.startswith("eid="), F.lit(NODE))
        .when(value.startswith("rtid="), F.lit(RELATION_TYPE))
        .when(value.startswith("//"), F.lit(COMMENT))
        .when(is_blank(value), F.lit(BLANK))
        .otherwise(F.lit(UNKNOWN))
    )


def _typed(text: str, ok: str, dtype: str) -> Column:
    """`text` column cast to `dtype` where the `ok` column says its text is a number."""
    return F.when(F.col(ok), F.col(text).try_cast(dtype))


def checked_export(lines: DataFrame) -> DataFrame:
    """Every line with its kind, the typed columns of that kind, and a rejection reason.

    Columns: kind, line_no, value, id, name, extended_name, info, type, source,
    destination, weight, reason. Blank and comment lines have a null reason; unknown
    lines are always rejected. Relation types and edges take their fields by position
    after splitting on every `|` (so a description holding `|` is cut there); nodes
    follow the anchored node pattern.
    """
    value, kind = F.col("value"), F.col("kind")
    is_rt, is_node, is_edge = kind == RELATION_TYPE, kind == NODE, kind == EDGE
    split_kind = is_rt | is_edge
    node_groups = F.split(
        F.regexp_replace(value, NODE_PATTERN + ".*", "$1" + _GROUP_SEP + "$3" + _GROUP_SEP + "$4" + _GROUP_SEP + "$2"),
        _GROUP_SEP,
        4,
    )
    # Each select materialises columns that later steps read several times; Spark keeps
    # such projections apart instead of re-inlining the expressions.
    step = lines.select("line_no", "value", line_kind(value).alias("kind"))
    step = step.select("*", F.when(split_kind, F.split(value, r"\|", -1)).alias("_pieces"))
    step = step.select(
        "*",
        F.size("_pieces").alias("_n"),
        *[strip_key(F.get("_pieces", i)).alias(f"_k{i}") for i in range(5)],
        F.when(is_node, value.rlike(NODE_PATTERN)).alias("_node_ok"),
    )
    step = step.select(
        "*",
        *[drop_trailing_quote(F.col(f"_k{i}")).alias(f"_q{i}") for i in range(5)],
        F.when(F.col("_node_ok"), node_groups).alias("_groups"),
    )
    step = step.select(
        "*",
        *[F.btrim(drop_leading_quote(F.col(f"_q{i}")), F.lit(WHITESPACE)).alias(f"_f{i}") for i in range(5)],
        *[F.get("_groups", i).alias(c) for i, c in enumerate(("_nid", "_ntype", "_nweight", "_nname"))],
    )
    # Number tests, once per field; casts below only run on text that passed them.
    step = step.select(
        "*",
        *[F.when(split_kind, is_integer_text(F.col(f"_f{i}"))).alias(f"_int{i}") for i in range(4)],
        F.when(is_edge, is_decimal_text(F.col("_f4"))).alias("_e_weight_ok"),
        *[is_integer_text(F.col(c)).alias(f"{c}_ok") for c in ("_nid", "_ntype", "_nweight")],
    )
    step4 = step.select(
        "kind",
        "line_no",
        "value",
        "_n",
        "_node_ok",
        *[F.col(f"_f{i}") for i in range(5)],
        *[F.col(f"_int{i}") for i in range(4)],
        "_e_weight_ok",
        F.when(is_rt, _typed("_f0", "_int0", "int")).alias("_rt_id"),
        F.when(is_edge, _typed("_f0", "_int0", "bigint")).alias("_e_id"),
        F.when(is_edge, _typed("_f1", "_int1", "bigint")).alias("_e_src"),
        F.when(is_edge, _typed("_f2", "_int2", "bigint")).alias("_e_dst"),
        F.when(is_edge, _typed("_f3", "_int3", "int")).alias("_e_type"),
        F.when(is_edge, _typed("_f4", "_e_weight_ok", "double")).alias("_e_weight"),
        _typed("_nid", "_nid_ok", "bigint").alias("_n_id"),
        _typed("_ntype", "_ntype_ok", "int").alias("_n_type"),
        _typed("_nweight", "_nweight_ok", "bigint").alias("_n_weight"),
        "_nname",
    )
    rt_reason = first_reason(
        (F.col("_n") >= 4, "fewer than four fields"),
        (F.col("_f0") != "", "empty id"),
        (F.col("_int0"), "id is not an integer"),
        (F.col("_rt_id").isNotNull(), "id overflows an int"),
    )
    node_reason = first_reason(
        (F.col("_node_ok"), 'not eid=ID|n="TERM"|t=TYPE|w=WEIGHT'),
        (F.col("_n_id").isNotNull(), "id overflows a bigint"),
        (F.col("_n_type").isNotNull(), "type overflows an int"),
        (F.col("_n_weight").isNotNull(), "weight overflows a bigint"),
    )
    edge_checks: list[tuple[Column, str]] = [(F.col("_n") >= 5, "fewer than five fields")]
    edge_checks += [(F.col(f"_f{i}") != "", f"empty {n}") for i, n in enumerate(EDGE_FIELDS)]
    edge_checks += [(F.col(f"_int{i}"), f"{n} is not an integer") for i, n in enumerate(EDGE_FIELDS[:4])]
    edge_checks.append((F.col("_e_weight_ok"), "weight is not a number"))
    edge_checks += [
        (F.col(c).isNotNull(), f"{n} overflows a bigint")
        for c, n in (("_e_id", "id"), ("_e_src", "source"), ("_e_dst", "destination"))
    ]
    edge_checks.append((F.col("_e_type").isNotNull(), "type overflows an int"))

    return step4.select(
        "kind",
        "line_no",
        "value",
        F.when(is_rt, F.col("_rt_id").cast("bigint")).when(is_node, F.col("_n_id")).when(is_edge, F.col("_e_id")).alias("id"),
        F.when(is_rt, F.col("_f1")).when(is_node, F.col("_nname")).alias("name"),
        F.when(is_rt, F.col("_f2")).alias("extended_name"),
        F.when(is_rt, F.col("_f3")).alias("info"),
        F.when(is_node, F.col("_n_type")).when(is_edge, F.col("_e_type")).alias("type"),
        F.col("_e_src").alias("source"),
        F.col("_e_dst").alias("destination"),
        F.when(is_node, F.col("_n_weight").cast("double")).when(is_edge, F.col("_e_weight")).alias("weight"),
        F.when(is_rt, rt_reason)
        .when(is_node, node_reason)
        .when(is_edge, first_reason(*edge_checks))
        .when(kind == UNKNOWN, F.lit("unrecognised line"))
        .alias("reason"),
    )


def checked_relation_types(lines: DataFrame) -> DataFrame:
    """Every `rtid=` line: line_no, value, typed fields and reason (null when good)."""
    return (
        checked_export(lines.filter(F.col("value").startswith("rtid=")))
        .select("line_no", "value", F.col("id").cast("int").alias("id"), "name", "extended_name", "info", "reason")
    )


def checked_nodes(lines: DataFrame) -> DataFrame:
    """Every `eid=` line: line_no, value, typed fields and reason (null when good)."""
    return checked_export(lines.filter(F.col("value").startswith("eid="))).select(
        "line_no", "value", "id", "name", "type", "weight", "reason"
    )


def checked_edges(lines: DataFrame) -> DataFrame:
    """Every `rid=` line: line_no, value, typed fields and reason (null when good)."""
    return checked_export(lines.filter(F.col("value").startswith("rid="))).select(
        "line_no", "value", "id", "source", "destination", "type", "weight", "reason"
    )


def parse_relation_types(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed relation types: line_no, id, name, extended_name, info.

    on_error='drop' skips malformed lines (see the quarantine); 'fail' raises on the first.
    """
    return apply_on_error(checked_relation_types(lines), on_error).select(*RELATION_TYPE_COLUMNS)


def parse_nodes(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed nodes: line_no, id, name, type, weight. Comments are never nodes."""
    return apply_on_error(checked_nodes(lines), on_error).select(*NODE_COLUMNS)


def parse_edges(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed edges: line_no, id, source, destination, type, weight."""
    return apply_on_error(checked_edges(lines), on_error).select(*EDGE_COLUMNS)
