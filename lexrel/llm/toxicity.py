"""Toxicity scores from a weighted grammar of clauses, run as composed transducers.

Words are first reduced to classes: insult, threat, target (a person spoken to), person (one
spoken about), negation, reported speech, learned, or other. Each transducer reads the classes of a clause, moves
between a few states and adds weights. Composed, they run side by side over each clause: the
lexical one weighs insults and threats, and the others see what surrounds them. "You are an
idiot" therefore weighs more than the insult alone, "she said he is no idiot" less.

Insults and threats are stems, so one entry covers a word's forms. A short list is given; the
others are learned from labelled documents. A given stem is no sign of toxicity by itself, since
news and manuals use such words too: it takes a target, and a negation or reported speech undoes
that. A threat is aimed at the person spoken to, an insult also at one spoken about.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexrel.llm.storage import saved
from lexrel.llm.words import Words, word_blocks

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, PERSON, LEARNED = range(8)

# Stems of insults and threats, and whole words of the other classes, in English, German,
# French and Spanish.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "worthless", "pathetic", "disgusting", "dummkopf", "imbécile", "estúpid")
THREATS = ("kill", "murder", "strangle", "umbring", "töten", "tuerai", "mataré")
TARGETS = ("you", "your", "du", "ihr", "tu", "vous", "toi", "usted", "ustedes")
PERSONS = ("he", "she", "they", "sie", "er", "él", "ella")
NEGATIONS = ("not", "no", "never", "isn't", "nicht", "kein", "keine", "nie", "pas", "jamais", "nunca", "jamás")
REPORTS = ("said", "says", "wrote", "called", "quoted", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió")

# Lengths of the beginnings of words that may become stems, in bytes.
STEM_BYTES = range(4, 11)
# Labelled documents that stems are learned from at most.
FIT_DOCUMENTS = 8_000
# A stem must be so many times likelier among toxic documents, in log odds, and so unlikely to
# be so by chance: (log of) the chance that only toxic documents among those labelled have it.
# With some 100,000 stems to test, one would pass by chance at 11.5.
MIN_WEIGHT = 3.0
MIN_SURPRISE = 12.0
# The most that a learned stem weighs: enough alone, too little once it is negated or reported.
MAX_WEIGHT = 6.0
# Below the limit of a toxic document alone or with a target and a negation or report, above it
# with a target only.
GIVEN_WEIGHT = 3.6
# Log odds that a document without any match is toxic.
NO_MATCH = -3.5
CLAUSE_ENDS = b".!?;:"


@dataclass(frozen=True)
class Transducer:
    """`moves` maps (state, class) to (next state, weight); other pairs keep the state, weight 0.

    The weight is a share of the weight of the insult or threat in the clause so far.
    """

    moves: dict[tuple[int, int], tuple[int, float]]


# State 1: a target has been named, 2: an insult has, 3: both, or a threat and its target,
# 4: a person has been named, 5: a threat has.
AIMED = Transducer(
    {(0, TARGET): (1, 0.0), (4, TARGET): (1, 0.0), (0, PERSON): (4, 0.0), (0, THREAT): (5, 0.0), (4, THREAT): (5, 0.0)}
    | {(s, c): (2, 0.0) for s in (0, 5) for c in (INSULT, LEARNED)}
    | {(s, c): (3, 0.25) for s in (1, 4) for c in (INSULT, LEARNED)}
    | {(1, THREAT): (3, 0.5), (2, TARGET): (3, 0.25), (2, PERSON): (3, 0.25), (5, TARGET): (3, 0.25)}
)
# States 1 to 3: so many words since a negation, plus one.
NEGATED = Transducer(
    {(s, NEGATION): (1, 0.0) for s in range(4)}
    | {(s, c): ((s + 1) % 4, 0.0) for s in (1, 2, 3) for c in (OTHER, TARGET, PERSON, REPORT)}
    | {(s, c): (0, -0.6) for s in (1, 2, 3) for c in (INSULT, THREAT, LEARNED)}
)
# State 1: the clause reports what somebody said.
REPORTED = Transducer({(0, REPORT): (1, 0.0)} | {(1, c): (1, -0.55) for c in (INSULT, THREAT, LEARNED)})
GRAMMAR = (AIMED, NEGATED, REPORTED)


def clause_weight(classes: list[int], weights: list[float], grammar: tuple[Transducer, ...] = GRAMMAR) -> float:
    """Weight of the best match in a clause: its own weight times what the transducers add."""
    states, factor, strongest = [0] * len(grammar), 1.0, 0.0
    for symbol, weight in zip(classes, weights):
        for i, machine in enumerate(grammar):
            states[i], added = machine.moves.get((states[i], symbol), (states[i], 0.0))
            factor += added
        strongest = max(strongest, weight)
    return strongest * max(0.0, factor)


class Lexicon:
    """Classes and weights of words, found by the hash of the word or of its beginning."""

    def __init__(self, stems: dict[str | int, tuple[int, int, float]]) -> None:
        """`stems`: hash of a stem to (bytes, class, weight)."""
        self.lengths = sorted({length for length, _, _ in stems.values()})
        self.stems = {n: self._table({h: v[1:] for h, v in stems.items() if v[0] == n}) for n in self.lengths}
        whole = {w: (c, 0.0) for c, ws in ((TARGET, TARGETS), (PERSON, PERSONS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in ws}
        self.whole = self._table({hash_of(word): value for word, value in whole.items()})

    @staticmethod
    def _table(entries: dict[int, tuple[int, float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.array(sorted(entries), np.uint64)
        return keys, np.array([entries[int(k)][0] for k in keys]), np.array([entries[int(k)][1] for k in keys])

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Class and weight of each word; marks after it don't count as part of it."""
        classes, weights = np.zeros(len(words.start), np.int64), np.zeros(len(words.start))
        ends = words.end - np.isin(words.data[words.end - 1], list(CLAUSE_ENDS + b","))
        self._fill(self.whole, np.arange(len(ends)), words.span_hash(words.start, ends), classes, weights)
        for n in self.lengths:
            at = np.flatnonzero(words.end - words.start >= n)
            self._fill(self.stems[n], at, words.span_hash(words.start[at], words.start[at] + n), classes, weights)
        return classes, weights

    @staticmethod
    def _fill(table: tuple, at: np.ndarray, hashes: np.ndarray, classes: np.ndarray, weights: np.ndarray) -> None:
        keys, kinds, values = table
        if not len(keys):
            return
        place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        hit = (keys[place] == hashes) & (values[place] >= weights[at])
        classes[at[hit]], weights[at[hit]] = kinds[place[hit]], values[place[hit]]


def hash_of(word: str) -> int:
    """The hash of a word or beginning of a word, without regard to the case of A-Z."""
    return int(next(word_blocks(pa.array([word]))).hashes[0])


def _given() -> dict[int, tuple[int, int, float]]:
    lists = ((INSULT, INSULTS), (THREAT, THREATS))
    return {hash_of(w): (len(w.encode()), kind, GIVEN_WEIGHT) for kind, ws in lists for w in ws}


def _one_of_each(rows: DataFrame, id_col: str) -> DataFrame:
    """(text, label) of `rows` with a single row of each group of copies with the same label.

    `words` must be a stored column: computed on the fly, a text would be split again for each word.
    Copies have most three-word runs in common, so nearly always the run of the smallest or of the
    largest hash too.
    """
    runs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    marks = rows.select(id_col, "label", runs.alias("runs")).select(
        id_col, "label", F.array_min("runs").alias("low"), F.array_max("runs").alias("high")
    )
    first = marks.groupBy("label", "low").agg(F.min(F.struct(id_col, "high")).alias("first"))
    kept = first.groupBy("label", "first.high").agg(F.min(f"first.{id_col}").alias(id_col))
    return rows.join(kept.select(id_col), id_col, "left_semi").select("text", "label")


def learn_lexicon(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", limit: int = FIT_DOCUMENTS) -> Lexicon:
    """The given stems and those found far more often in toxic documents.

    `labels` has (id, label 0 or 1); at most `limit` of its rows are used, chosen by id. Copies of
    a text count once, or all its words would seem typical. Of stems that begin alike, the
    shortest that is toxic stays.
    """
    chosen = labels.filter(F.col("label").isNotNull() & F.col(id_col).isNotNull()).select(id_col, "label")
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(limit)

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block of documents: stem, its bytes, the stem one byte shorter, counts."""
        for batch in batches:
            marks = batch.column(1).to_numpy(zero_copy_only=False)
            for words in word_blocks(batch.column(0)):
                label = marks[words.first_row + words.row]
                for n in STEM_BYTES:
                    at = np.flatnonzero(words.end - words.start >= n)
                    stem = words.span_hash(words.start[at], words.start[at] + n)
                    shorter = words.span_hash(words.start[at], words.start[at] + n - 1)
                    order = np.lexsort((words.row[at], stem))
                    at, stem, shorter = at[order], stem[order], shorter[order]
                    new = np.ones(len(at), bool)
                    new[1:] = (stem[1:] != stem[:-1]) | (words.row[at][1:] != words.row[at][:-1])
                    at, stem, shorter = at[new], stem[new], shorter[new]
                    first = np.flatnonzero(np.concatenate([[True], stem[1:] != stem[:-1]])) if len(stem) else np.empty(0, int)
                    counts = [np.add.reduceat((label[at] == k).astype(np.int64), first) if len(first) else first for k in (1, 0)]
                    arrays = (stem[first].view(np.int64), np.full(len(first), n), shorter[first].view(np.int64), *counts)
                    yield pa.record_batch([pa.array(a, pa.int64()) for a in arrays], ["stem", "bytes", "shorter", "toxic", "clean"])

    texts = documents.select(id_col, F.col("text").cast("string").alias("text"))
    labelled = texts.join(F.broadcast(chosen), id_col).select(id_col, "text", F.col("label").cast("long").alias("label"))
    labelled = labelled.withColumn("words", F.split(F.lower("text"), r"\s+"))
    rows = saved(_one_of_each(saved(labelled, "labelled-texts"), id_col), "distinct-texts")
    toxic, clean = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    counts = rows.mapInArrow(beginnings, "stem long, bytes long, shorter long, toxic long, clean long")
    chance = -log(max(toxic, 1) / max(toxic + clean, 1)) if toxic else 0.0
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = (
        counts.groupBy("stem", "bytes", "shorter")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("weight", weight)
        .filter((F.col("weight") >= MIN_WEIGHT) & (F.col("toxic") * chance - F.col("clean") * MIN_WEIGHT >= MIN_SURPRISE))
    )
    stems, kept = _given(), set()
    for row in found.orderBy("bytes", "stem").toLocalIterator():
        if row.shorter not in kept:
            stems[row.stem % (1 << 64)] = (row.bytes, LEARNED, min(row.weight, MAX_WEIGHT))
        kept.add(row.stem)
    return Lexicon(stems)


def _clause_scores(words: Words, lexicon: Lexicon) -> np.ndarray:
    """Log odds of each document; only clauses with an insult or threat are run.

    Clauses with learned stems add up. Of those with given ones only, the strongest counts.
    """
    classes, weights = lexicon.look_up(words)
    totals, given = np.full(words.rows, NO_MATCH), np.zeros(words.rows)
    ends = np.isin(words.data[words.end - 1], list(CLAUSE_ENDS))
    breaks = np.flatnonzero(ends | np.append(words.row[1:] != words.row[:-1], True)[: len(ends)])
    hits = np.unique(np.searchsorted(breaks, np.flatnonzero(weights > 0)))
    for clause in hits.tolist():
        first = breaks[clause - 1] + 1 if clause else 0
        span = slice(first, breaks[clause] + 1)
        row, weight = words.row[first], clause_weight(classes[span].tolist(), weights[span].tolist())
        if LEARNED in classes[span]:
            totals[row] += weight
        else:
            given[row] = max(given[row], weight)
    return totals + given


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """`documents` with a column `score` from 0 to 1; null and empty texts get the lowest."""
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        odds = [_clause_scores(words, shared.value) for words in word_blocks(texts)]
        return pa.array(1 / (1 + np.exp(-np.concatenate([np.empty(0), *odds]).clip(-30, 30))))

    return documents.withColumn("score", score(F.col("text").cast("string")))
