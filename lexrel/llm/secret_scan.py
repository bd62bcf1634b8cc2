"""Find secrets in texts: three patterns, and random-looking strings by Markov models.

Everything runs as DataFrame expressions. Spans count characters (code points), from 0, end
exclusive. `assign` is a value given to a name such as password or token, `access` an access
key id, `hex` a long hexadecimal string, and `random` any other string of letters and digits
that a character model of random strings explains better than one of ordinary identifiers.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Strings that the models judge: 20 characters or more with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
# Mean log-likelihood ratio for each pair of characters from which a string is a secret.
MIN_RATIO = 0.5
SAMPLE_STRINGS = 5_000
REDACTED = "<secret>"


def labelled_strings(ordinary_texts: DataFrame) -> DataFrame:
    """(value, random): SAMPLE_STRINGS hashes, in hexadecimal of either case and in base 64, and
    at most as many identifiers made of neighbouring words of `ordinary_texts` (text), a table of clean texts."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    value = F.get(F.array(digest, F.upper(digest), F.base64(F.unhex(digest))), (F.col("id") % 3).cast("int"))
    random = ordinary_texts.sparkSession.range(SAMPLE_STRINGS).select(value.alias("value"), F.lit(True).alias("random"))
    words = F.regexp_extract_all("text", F.lit("([A-Za-z]+)"), 1)
    named = F.transform(words, lambda word, i: F.concat_ws("_", word, F.lower(F.get(words, i + 1)), i % 100))
    ordinary = ordinary_texts.select(F.explode(named).alias("value")).distinct()
    chosen = ordinary.orderBy(F.xxhash64("value"), "value").limit(SAMPLE_STRINGS)
    return random.union(chosen.withColumn("random", F.lit(False)))


def train_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters of ALPHABET, random over ordinary.

    Both models are first-order Markov chains. Where a character was seldom seen, the general
    frequency of the next one counts. The result has a value for each pair of characters,
    however many samples there are.
    """
    pairs = samples.select("random", F.explode(F.expr(
        "transform(sequence(1, greatest(length(value) - 1, 1)), i -> substr(value, i, 2))"
    )).alias("pair"))
    counted = pairs.groupBy("random", "pair").count().filter(F.length("pair") == 2)
    seen: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for row in counted.collect():
        if set(row.pair) <= set(ALPHABET):
            seen[row.random][row.pair] = row["count"]
    chance = {}
    for random, counts in seen.items():
        after = {b: 0.5 + sum(counts.get(a + b, 0) for a in ALPHABET) for b in ALPHABET}
        total = sum(after.values())
        for a in ALPHABET:
            known = sum(counts.get(a + b, 0) for b in ALPHABET)
            for b in ALPHABET:
                chance[random, a + b] = (counts.get(a + b, 0) + 2 * after[b] / total) / (known + 2)
    return [log(chance[True, a + b] / chance[False, a + b]) for a in ALPHABET for b in ALPHABET]


def _found(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans (start, rank, end, value) of the leftmost matches of one pattern.

    The texts between the matches give their positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    parts = F.arrays_zip(between.alias("before"), matches.alias("match"), values.alias("value"))
    kind = "array<struct<start:int,rank:int,end:int,value:string>>"
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["value"].alias("value"))
        long_enough = F.length(part["value"]) >= least
        spans = F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    spans = F.aggregate(parts, nothing, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(kind))


def _ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the pairs of characters of a string."""
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")

    def pair(i: Column) -> Column:
        a, b = (F.instr(F.lit(ALPHABET), F.substring(value, i + k, F.lit(1))) for k in (0, 1))
        return F.get(table, (a - 1) * len(ALPHABET) + b - 1)

    total = F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), lambda sum_, i: sum_ + pair(i))
    return total / (F.length(value) - 1)


def _render(spans: Column) -> Column:
    names = F.array(*(F.lit(kind) for kind in (*(p[0] for p in PATTERNS), "random")))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ","
    )


def find_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """`documents` with two more columns: `pattern_spans`, found by PATTERNS, and
    `random_spans`, strings elsewhere that the models take for random.

    Both are arrays of (start, rank, end, value), where rank is the kind's place in PATTERNS,
    or the next number for random strings. A null or empty text has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = documents.withColumn("pattern_spans", F.concat(*(
        _found(text, rank, pattern, group, least) for rank, (_, pattern, group, least) in enumerate(PATTERNS)
    )))
    free = lambda span: ~F.exists("pattern_spans", lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
    return known.withColumn(
        "random_spans",
        F.filter(
            _found(text, len(PATTERNS), CANDIDATE, 0, 20),
            lambda span: free(span) & (_ratio(span["value"], ratios) >= MIN_RATIO),
        ),
    )


def _of_rank(rank: int) -> Callable[[Column], Column]:
    return lambda span: span["rank"] == rank


def scan_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and positions of what find_secrets has found: id, n_assign, n_access, n_hex,
    base_sha256 (of the pattern spans), spans (all of them).

    A span is written kind:start:end; spans are ordered by start, then kind, joined by commas.
    """
    counts = [
        F.size(F.filter("pattern_spans", _of_rank(rank))).cast("long").alias(f"n_{kind}")
        for rank, (kind, *_) in enumerate(PATTERNS)
    ]
    return found.select(
        id_col,
        *counts,
        F.sha2(_render(F.col("pattern_spans")), 256).alias("base_sha256"),
        _render(F.concat("pattern_spans", "random_spans")).alias("spans"),
    )


def redact(found: DataFrame) -> DataFrame:
    """The documents with every secret found replaced by REDACTED; n_chars follows the text.

    Of `token = "..."` only the value goes; the name and the quotes stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def step(state: Column, span: Column) -> Column:
        start = span["end"] - F.length(span["value"])
        gap = F.substring(text, state["at"] + 1, start - state["at"])
        out = F.when(start >= state["at"], F.concat(state["out"], gap, F.lit(REDACTED))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    clean = F.aggregate(
        F.array_sort(F.concat("pattern_spans", "random_spans")),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        step,
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))),
    )
    any_span = F.size("pattern_spans") + F.size("random_spans") > 0
    cleaned = found.withColumn("text", F.when(any_span, clean).otherwise(F.col("text")))
    if "n_chars" in cleaned.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(any_span, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.drop("pattern_spans", "random_spans")
