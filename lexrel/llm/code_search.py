"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into four segments, each with an index of its own. Codes at a distance of
4r + s or less from a query have one of the first s + 1 segments within r bits of the query's,
or another one within r - 1. So the search looks up segments at growing radii, one at a time,
and ends as soon as the k-th best distance found lies within what is covered. Nothing closer
can be missing then.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = 4
SEGMENT_BITS = 16
# Codes indexed, and queries answered, in one task.
INDEXED = 50_000
ASKED = 5_000

_VALUES = np.arange(1 << SEGMENT_BITS, dtype=np.int64)
_AT_RADIUS = [_VALUES[np.bitwise_count(_VALUES) == r] for r in range(SEGMENT_BITS + 1)]


def sign_code(vector: Column) -> Column:
    """64 bits, one for the sign of each of a vector's first 64 numbers.

    Null for a null vector, a shorter one, or one with a null or NaN among its numbers.
    """
    bits = F.aggregate(
        F.slice(vector, 1, 64), F.lit(0).cast("long"), lambda code, x: F.shiftleft(code, 1).bitwiseOR(F.when(x > 0, 1).otherwise(0).cast("long"))
    )
    whole = (F.size(vector) >= 64) & ~F.exists(F.slice(vector, 1, 64), lambda x: x.isNull() | F.isnan(x))
    return F.when(whole, bits)


class SegmentIndex:
    """Distinct codes, each with its `keep` smallest ids, indexed by every segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray, keep: int) -> None:
        order = np.lexsort((ids, codes))
        self.codes, first, counts = np.unique(codes[order], return_index=True, return_counts=True)
        self.ids, self.first, self.counts = ids[order], first, np.minimum(counts, keep)
        self.segments = []
        for s in range(SEGMENTS):
            values = self._segment(self.codes, s)
            by_value = np.argsort(values, kind="stable")
            self.segments.append((by_value, np.searchsorted(values[by_value], np.arange(len(_VALUES) + 1))))

    @staticmethod
    def _segment(codes: np.ndarray, s: int) -> np.ndarray:
        return ((codes >> np.uint64(s * SEGMENT_BITS)) & np.uint64(len(_VALUES) - 1)).astype(np.int64)

    def nearest(self, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest (distance, id), smaller ids first among equals; fewer if there are fewer."""
        seen = np.zeros(len(self.codes), bool)
        found = np.zeros(65, np.int64)
        for radius, around in enumerate(_AT_RADIUS):
            for s, (by_value, starts) in enumerate(self.segments):
                values = around ^ int(self._segment(code, s))
                low, size = starts[values], starts[values + 1] - starts[values]
                low, size = low[size > 0], size[size > 0]
                at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
                new = by_value[at]
                new = new[~seen[new]]
                seen[new] = True
                found += np.bincount(np.bitwise_count(self.codes[new] ^ code), self.counts[new], 65).astype(np.int64)
                if found[: SEGMENTS * radius + s + 1].sum() >= k:
                    return self._best(np.flatnonzero(seen), code, k)
        return self._best(np.flatnonzero(seen), code, k)

    def _best(self, among: np.ndarray, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count(self.codes[among] ^ code)
        limit = np.sort(np.repeat(distances, self.counts[among]))[:k]
        among, distances = (x[distances <= (limit[-1] if len(limit) else 0)] for x in (among, distances))
        counts = self.counts[among]
        at = np.repeat(self.first[among] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        ids, distances = self.ids[at], np.repeat(distances, counts)
        order = np.lexsort((ids, distances))[:k]
        return distances[order], ids[order]


def _answer(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def answer(indexed: pa.Table, asked: pa.Table) -> pa.Table:
        rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(indexed) and len(asked):
            index = SegmentIndex(indexed["code"].to_numpy().view(np.uint64), indexed["id"].to_numpy(), k + 1)
            for query, code in zip(asked["query"].to_numpy(), asked["code"].to_numpy().view(np.uint64)):
                distances, ids = index.nearest(code, k + 1)
                other = ids != query
                rows.append((np.full(other.sum(), query), ids[other], distances[other].astype(np.int64)))
        columns = [np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*rows)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query", "neighbour", "distance"), columns)))

    return answer


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` nearest codes of each query: query, rank (from 1), neighbour, distance.

    Both tables have (id, code). Of equal distances the smaller id comes first; a query is not
    its own neighbour. Rows with a null id or code are left out, and a repeated row counts once.
    Every block of queries meets every block of codes, and each pair of blocks is a task.
    """
    codes = codes.select(F.col("id").cast("long"), "code").dropna().distinct()
    queries = queries.select(F.col("id").cast("long").alias("query"), "code").dropna().distinct()
    shards, blocks = -(-max(codes.count(), 1) // INDEXED), -(-max(queries.count(), 1) // ASKED)
    spread = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    indexed = codes.withColumn("shard", spread("id", shards)).withColumn("block", every(blocks))
    asked = queries.withColumn("block", spread("query", blocks)).withColumn("shard", every(shards))
    found = (
        indexed.groupBy("shard", "block")
        .cogroup(asked.groupBy("shard", "block"))
        .applyInArrow(_answer(k), "query long, neighbour long, distance long")
    )
    order = Window.partitionBy("query").orderBy("distance", "neighbour")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query", "rank", "neighbour", "distance")
