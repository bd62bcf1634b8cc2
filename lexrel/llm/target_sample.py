"""Draw documents that resemble a target collection, by importance resampling.

Every run of words falls into one of BUCKETS buckets. A bucket's gain is the log ratio of its
share in the target texts to its share in the documents, and a document's weight is the sum of
the gains of its runs. With Gumbel noise added to the weights, the highest scores are a draw
without replacement in proportion to the weights' exponentials.

The lowest score drawn is found without sorting all documents. Every partition gives the median of
its remaining scores; the median of those, weighted by how many scores remain in each partition,
has at least a quarter of all remaining scores on either side. So each round drops a quarter or
more of them, until the cutoff is exact or FEW_SCORES remain. Only the documents drawn are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexrel.llm.storage import saved
from lexrel.llm.words import PUNCTUATION, Words, word_blocks

BUCKETS = 10_000
# Fewest words of a document that can be drawn.
MIN_WORDS = 20
# Weights, gains and noise are whole thousandths.
SCALE = 1000
# So few scores are sorted at once.
FEW_SCORES = 10_000
# Words up to this many bytes are hashed together, longer ones one by one.
SHORT_WORD = 48

# The CRC-32 of each byte alone, without the inversions before and after.
_CRC_STEPS = np.array([zlib.crc32(bytes([255 ^ byte])) ^ 0xFF000000 for byte in range(256)], np.uint32)
_LOWER = np.array([byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)], np.uint8)


def _crc_on(crc: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 values carried on over one span of `data` each."""
    state = ~crc
    order = np.argsort(start - end, kind="stable")
    lengths = (end - start)[order]
    long_ones = int(np.searchsorted(-lengths, -SHORT_WORD))
    for k in range(int(lengths[long_ones]) if long_ones < len(lengths) else 0):
        at = order[long_ones : int(np.searchsorted(-lengths, -k))]
        state[at] = _CRC_STEPS[(state[at] ^ data[start[at] + k]) & 0xFF] ^ (state[at] >> 8)
    crc = ~state
    for at in order[:long_ones]:
        crc[at] = zlib.crc32(data[start[at] : end[at]].tobytes(), int(crc[at]))
    return crc


def features(words: Words, max_words: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text's index) of all runs of 1 to `max_words` words, joined by a space, in lower case."""
    data, space = np.append(_LOWER[words.data], np.uint8(32)), len(words.data)
    crc, buckets, rows = np.zeros(len(words.start), np.uint32), [], []
    for n in range(max_words):
        count = max(0, len(words.start) - n)
        at = np.flatnonzero(words.row[:count] == words.row[n:])
        if n:
            crc[at] = _crc_on(crc[at], data, np.full(len(at), space), np.full(len(at), space + 1))
        crc[at] = _crc_on(crc[at], data, words.start[at + n], words.end[at + n])
        buckets.append(crc[at] % BUCKETS)
        rows.append(words.row[at])
    return np.concatenate(buckets), np.concatenate(rows)


def bucket_counts(texts: DataFrame, max_words: int = 1) -> np.ndarray:
    """Number of features in each bucket over the column `text` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for words in word_blocks(batch.column(0), PUNCTUATION):
                total += np.bincount(features(words, max_words)[0], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "features"])

    text = texts.select(F.col("text").cast("string"))
    rows = text.mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows.collect():
        counts[row.bucket] = row.features
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents."""
    scale = (float(documents.sum()) + BUCKETS, float(target.sum()) + BUCKETS)
    ratios = [(t + 1.0) * scale[0] / ((s + 1.0) * scale[1]) for s, t in zip(documents.tolist(), target.tolist())]
    return np.array([floor(SCALE * log(ratio)) for ratio in ratios], np.int64)


def _weigh(documents: DataFrame, gains: np.ndarray, max_words: int) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""
    sent = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column(1), PUNCTUATION):
                buckets, rows = features(words, max_words)
                weights = np.zeros(words.rows, np.int64)
                np.add.at(weights, rows, sent.value[buckets])
                sizes = (np.diff(words.bounds()), np.bincount(rows, minlength=words.rows))
                columns = [batch.column(0).slice(words.first_row, words.rows), *map(pa.array, (*sizes, weights))]
                yield pa.record_batch(columns, ["doc_id", "n_words", "n_features", "weight"])

    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the seed and the document's id only."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((draw + 0.5) / 2.0**32)))


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> int:
    order = np.argsort(values)
    sums = np.cumsum(weights[order])
    return int(values[order][np.searchsorted(sums, (sums[-1] + 1) // 2)])


def kth_largest(values: DataFrame, k: int, few: int = FEW_SCORES) -> tuple[int, int]:
    """The k-th largest of a column of whole numbers, and its place among the values equal to it.

    `values` has one column without nulls and at least `k` rows, from a stored table.
    """
    values = values.toDF("value")

    def split_at(pivot: int | None):
        """Per partition and side of the pivot (1 above, 0 equal, -1 below): count and median."""

        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mine = np.concatenate([np.empty(0, np.int64), *(batch.column(0).to_numpy() for batch in batches)])
            sides = np.sign(mine - pivot) if pivot is not None else np.ones(len(mine), np.int64)
            parts = [(side, mine[sides == side]) for side in (-1, 0, 1)]
            rows = [(side, len(part), int(np.partition(part, len(part) // 2)[len(part) // 2])) for side, part in parts if len(part)]
            yield pa.RecordBatch.from_pylist([dict(zip(("side", "size", "median"), row)) for row in rows], schema)

        schema = pa.schema([("side", pa.int64()), ("size", pa.int64()), ("median", pa.int64())])
        return split

    stored = None
    pivot = None
    while True:
        sides = values.mapInArrow(split_at(pivot), "side long, size long, median long").toPandas()
        sizes = {side: int(sides["size"][sides["side"] == side].sum()) for side in (-1, 0, 1)}
        stored = stored or sum(sizes.values())
        if pivot is None or k <= sizes[1]:
            side = 1
        elif k <= sizes[1] + sizes[0]:
            return pivot, k - sizes[1]
        else:
            side, k = -1, k - sizes[1] - sizes[0]
        if pivot is not None:
            values = values.filter(F.col("value") > pivot if side == 1 else F.col("value") < pivot)
        if sizes[side] <= few:
            left = np.sort(values.toPandas()["value"].to_numpy())[::-1]
            return int(left[k - 1]), k - int(np.count_nonzero(left > left[k - 1]))
        if sizes[side] * 8 < stored:
            values, stored = saved(values, "remaining-scores"), sizes[side]
        rest = sides[sides["side"] == side]
        pivot = _weighted_median(rest["median"].to_numpy(), rest["size"].to_numpy())


def _ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add `rank` (1, 2, 3 and so on in `order`), each range of the order sorted by a task of its own."""
    parts = saved(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.join(F.broadcast(starts), "part").withColumn("rank", F.col("start") + place).drop("part", "start")


def draw_like_target(
    documents: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, max_words: int = 1
) -> DataFrame:
    """Draw `percent` of the documents with at least MIN_WORDS words, those like `target` more often.

    `documents` has doc_id and text, `target` has text; other columns are ignored. Returns a row
    for each document: doc_id, n_features, weight, score and rank. The rank is null for documents
    not drawn. Ties go to the smaller id, a null id being the largest; equal rows are ranked in any
    order. A null text or one without words has no features and weight 0. Without documents
    there are no rows; with an empty target, weights depend on the documents alone.
    """
    gains = bucket_gains(bucket_counts(documents, max_words), bucket_counts(target, max_words))
    weighed = _weigh(documents, gains, max_words).withColumn("score", F.col("weight") + _noise(seed))
    scored = saved(weighed, "scored-documents")
    can_win = F.col("n_words") >= MIN_WORDS
    size = scored.filter(can_win).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not size:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    # Ids count downwards here, so that the smallest id is the largest key.
    key = F.coalesce(-1 - F.col("doc_id"), F.lit(-(2**63)))
    score, place = kth_largest(scored.filter(can_win).select("score"), size)
    last, _ = kth_largest(scored.filter(can_win & (F.col("score") == score)).select(key), place)
    drawn = can_win & ((F.col("score") > score) | ((F.col("score") == score) & (key >= last)))
    ranked = _ranked(scored.filter(drawn), [F.desc("score"), F.asc_nulls_last("doc_id")])
    rank = F.when(F.col("rank") <= size, F.col("rank")).alias("rank")
    rest = scored.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return rest.unionByName(ranked.select(*columns, rank))
