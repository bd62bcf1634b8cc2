"""Quality scores of documents from a factorisation machine.

The inputs of a document are hashed words, statistics of its structure (shares of symbols,
capitals, repeated words and the like, each in steps) and its recorded length. Every input has
a weight and a short vector; each pair of inputs adds the product of its two vectors. The sum
over all pairs equals half of (square of the sum - sum of the squares), so a score takes time
in proportion to the number of inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute  # makes pa.compute available
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexrel.llm.words import Words, word_blocks

WORD_BUCKETS = 1024
STEPS = 12
STATISTICS = (
    "symbols", "capitals", "digits", "marked_words", "bare_marks", "distinct_words", "same_as_last", "line_ends",
    "word_length", "words", "recorded_length",
)
INPUTS = WORD_BUCKETS + STEPS * len(STATISTICS)
# Labelled documents that a model is fitted on at most.
FIT_DOCUMENTS = 4_000
# Documents whose inputs a fit multiplies with their vectors at once.
BLOCK_DOCUMENTS = 250


@dataclass
class Inputs:
    """The inputs of a block of documents, one after the other: column, value, document."""

    column: np.ndarray
    value: np.ndarray
    row: np.ndarray
    rows: int


def _byte_kinds() -> np.ndarray:
    """Symbols other than a full stop and comma 1, capitals 2, digits 3, line feed 4, else 0."""
    kinds = np.zeros(256, np.int8)
    kinds[33:127] = 1
    kinds[[ord("."), ord(",")]] = 0
    kinds[ord("a") : ord("z") + 1] = 0
    kinds[ord("A") : ord("Z") + 1] = 2
    kinds[ord("0") : ord("9") + 1] = 3
    kinds[ord("\n")] = 4
    return kinds


_KINDS = _byte_kinds()


def _statistics(words: Words, recorded: np.ndarray) -> np.ndarray:
    """One row per document, one column for each of STATISTICS, as steps from 0 to STEPS - 1."""
    bounds = words.bounds()
    count = np.diff(bounds)
    some = np.maximum(count, 1)
    bytes_ = np.maximum(np.diff(words.offsets), 1)
    kinds = _KINDS[words.data]

    def per_word(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / some

    def per_byte(kind: int) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kinds == kind)])
        return (sums[words.offsets[1:]] - sums[words.offsets[:-1]]) / bytes_

    order = np.lexsort((words.hashes, words.row))
    hashes, rows = words.hashes[order], words.row[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    again = np.zeros(len(words.hashes), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.row[1:] == words.row[:-1])
    marked = kinds[words.end - 1] == 1
    bare = marked & (words.end - words.start == 1)
    shares = [
        per_byte(1), per_byte(2), per_byte(3), per_word(marked), per_word(bare), per_word(first), per_word(again), per_byte(4),
    ]
    steps = [np.log2(1 + 2046 * np.asarray(share)) for share in shares]
    steps[5] = shares[5] * (STEPS - 1)
    length = per_word(words.end - words.start)
    steps += [length, np.log2(1 + count) * 0.75, np.where(np.isnan(recorded), 0, 1 + np.log2(1 + np.abs(np.nan_to_num(recorded))) * 0.6)]
    return np.clip(np.stack(steps, axis=1), 0, STEPS - 1).astype(np.int64)


def inputs_of(words: Words, recorded: np.ndarray) -> Inputs:
    """Hashed words, each document's weighted to a length of 1, and one input per statistic."""
    bucket = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    cells, counts = np.unique(words.row * WORD_BUCKETS + bucket, return_counts=True)
    row, column = np.divmod(cells, WORD_BUCKETS)
    weight = np.log1p(counts)
    norm = np.sqrt(np.bincount(row, weight**2, words.rows))
    steps = _statistics(words, recorded)
    places = WORD_BUCKETS + np.arange(len(STATISTICS)) * STEPS + steps
    documents = np.repeat(np.arange(words.rows), len(STATISTICS))
    all_rows = np.concatenate([row, documents])
    order = np.argsort(all_rows, kind="stable")
    values = np.concatenate([weight / norm[row], np.ones(places.size)])
    return Inputs(np.concatenate([column, places.ravel()])[order], values[order], all_rows[order], words.rows)


class FactorisationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of inputs of vector products)."""

    def __init__(self, inputs: int, factors: int = 4, seed: int = 1) -> None:
        random = np.random.RandomState(seed)
        self.bias = np.zeros(1)
        self.weights = np.zeros(inputs)
        self.vectors = random.normal(0, 0.02, (inputs, factors))

    def _raw(self, x: Inputs) -> tuple[np.ndarray, np.ndarray]:
        scaled = self.vectors[x.column] * x.value[:, None]
        starts = np.searchsorted(x.row, np.arange(x.rows))
        sums = np.add.reduceat(scaled, starts, axis=0)
        squares = np.add.reduceat((scaled**2).sum(axis=1), starts)
        linear = np.add.reduceat(self.weights[x.column] * x.value, starts)
        return self.bias[0] + linear + 0.5 * ((sums**2).sum(axis=1) - squares), sums

    def score(self, x: Inputs) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._raw(x)[0], -30, 30)))

    def fit(self, x: Inputs, labels: np.ndarray, passes: int = 60, rate: float = 0.1, decay: float = 1e-4) -> None:
        """Minimise log loss over all rows with Adam steps. Only a block of rows, or one factor, is expanded at a time."""
        blocks = list(_blocks(x))
        parameters = [self.bias, self.weights, self.vectors]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        for step in range(1, passes + 1):
            raw, sums = (np.concatenate(part) for part in zip(*map(self._raw, blocks)))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / x.rows
            by_input = error[x.row] * x.value
            slopes = (by_input * (s[x.row] - v[x.column] * x.value) for s, v in zip(sums.T, self.vectors.T))
            gradients = [
                np.array([error.sum()]),
                np.bincount(x.column, by_input, len(self.weights)) + decay * self.weights,
                np.stack([np.bincount(x.column, s, len(self.weights)) for s in slopes], axis=1) + decay * self.vectors,
            ]
            for p, g, (mean, square) in zip(parameters, gradients, moments):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g**2 - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def _blocks(x: Inputs) -> Iterator[Inputs]:
    """The same inputs in blocks of BLOCK_DOCUMENTS documents."""
    for first in range(0, x.rows, BLOCK_DOCUMENTS):
        rows = min(BLOCK_DOCUMENTS, x.rows - first)
        own = slice(*np.searchsorted(x.row, [first, first + rows]))
        yield Inputs(x.column[own], x.value[own], x.row[own] - first, rows)


def _joined(parts: list[Inputs]) -> Inputs:
    starts = np.cumsum([0] + [p.rows for p in parts])
    rows = np.concatenate([p.row + s for p, s in zip(parts, starts)])
    return Inputs(np.concatenate([p.column for p in parts]), np.concatenate([p.value for p in parts]), rows, int(starts[-1]))


def _inputs(texts: pa.Array, recorded: pa.Array) -> Iterator[tuple[int, Inputs]]:
    lengths = recorded.cast(pa.float64()).to_numpy(zero_copy_only=False)
    for words in word_blocks(texts):
        yield words.first_row, inputs_of(words, lengths[words.first_row : words.first_row + words.rows])


def fit_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", limit: int = FIT_DOCUMENTS) -> FactorisationMachine:
    """Fit on at most `limit` labelled documents: `labels` has (id, label 0 or 1); rows without
    a label are left out. The choice depends on ids alone. Without labels every score is 0.5."""
    chosen = labels.filter(F.col("label").isNotNull() & F.col(id_col).isNotNull()).select(id_col, "label")
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(limit)
    text = documents.select(id_col, F.col("text"), _recorded(documents))
    rows = text.join(F.broadcast(chosen), id_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in _inputs(batch.column(0), batch.column(1)):
                bounds = pa.array(np.searchsorted(x.row, np.arange(x.rows + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(a)) for a in (x.column, x.value)]
                yield pa.record_batch([*(batch.column(i).slice(first, x.rows) for i in (2, 3)), *lists], ["id", "label", "columns", "values"])

    encoded = rows.select("text", "recorded", F.col(id_col).cast("string"), F.col("label").cast("double")).mapInArrow(
        encode, "id string, label double, columns array<long>, values array<double>"
    )
    table = encoded.orderBy("id").toArrow()
    model = FactorisationMachine(INPUTS)
    if len(table):
        columns, values = (table[c].combine_chunks() for c in ("columns", "values"))
        row = np.repeat(np.arange(len(table)), pa.compute.list_value_length(columns).to_numpy())
        model.fit(Inputs(columns.flatten().to_numpy(), values.flatten().to_numpy(), row, len(table)), table["label"].to_numpy())
    return model


def _recorded(documents: DataFrame) -> Column:
    """The length that the table records for a document, if it has such a column."""
    known = F.col("n_chars") if "n_chars" in documents.columns else F.lit(None)
    return known.cast("double").alias("recorded")


def score_quality(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """`documents` with a column `score` from 0 to 1; null and empty texts are scored too."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array, recorded: pa.Array) -> pa.Array:
        scores = [shared.value.score(x) for _, x in _inputs(texts, recorded)]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return documents.withColumn("score", score(F.col("text").cast("string"), _recorded(documents)))
