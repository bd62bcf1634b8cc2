"""Decision trees and forests that are grown one tree a task, or in parts when a task cannot hold the rows.

MLlib grows a forest level by level, and each level adds up a histogram for every open node. A tree
of depth 30 has more open nodes than a machine can hold at once, so the rows are read again and again.
Here the features are cut into bins once, a row takes a byte for each, and every task grows whole
trees from that. The trees are of the same kind: quantile bins, Gini impurity, rows drawn with
repeats, and at every node a new choice of features.

A larger table stays spread over the cluster. Its tasks add up histograms for the few nodes that hold
more rows than a task may take, level by level. The rows of every smaller node then go to one task,
which grows all that lies below it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Rows of a table up to which every task takes all of them; trees of larger tables grow in parts.
TASK_ROWS = 1_000_000
# Rows below a node, repeats counted, from which on one task grows the rest of a large table's tree.
PART_ROWS = 250_000
# Stands for the feature of a node without children.
LEAF = 255
# Stands for a label that is null.
UNKNOWN = 2
# A sum of weights takes the places above this, that of the positive ones those below.
UNIT = float(1 << 26)
# Tasks for each core, so that a slow tree holds up few others.
TASKS_PER_CORE = 4

TREE_COLUMNS = "job int, tree int, feature binary, cut binary, share binary"


@dataclass(frozen=True)
class Plan:
    """What to grow: a label column and the settings of its trees. A single tree sees all rows and features."""

    label: str
    trees: int
    depth: int
    seed: int
    single: bool


@dataclass
class Tree:
    """Nodes level by level. The children of the n-th node that has any are the nodes 2n + 1 and 2n + 2."""

    feature: np.ndarray
    cut: np.ndarray
    share: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The number of the node without children that each row falls into."""
        child = 2 * np.cumsum(self.feature != LEAF) - 1
        at, moving = np.zeros(len(bins), np.int64), np.arange(len(bins))
        while len(moving):
            moving = moving[self.feature[at[moving]] != LEAF]
            here = at[moving]
            at[moving] = child[here] + (bins[moving, self.feature[here]] > self.cut[here])
        return at

    def shares(self, bins: np.ndarray) -> np.ndarray:
        """The share of positive rows in the leaf that each row falls into."""
        return self.share[(np.cumsum(self.feature == LEAF) - 1)[self.leaves(bins)]]


@dataclass
class Forest:
    """Fitted trees with the upper edges of the bins of each feature."""

    edges: list[list[float]]
    trees: list[Tree]
    _sent: Any = field(default=None, repr=False)

    def support(self, features: Column) -> Column:
        """Mean share of positive rows over all trees, 0 to 1, for a vector column."""
        if self._sent is None:
            self._sent = SparkSession.active().sparkContext.broadcast((self.edges, self.trees))
        sent = self._sent

        @F.arrow_udf("double")
        def mean_share(rows: pa.Array) -> pa.Array:
            edges, trees = sent.value
            bins = _bins(rows, edges)
            return pa.array(sum(tree.shares(bins).astype(np.float64) for tree in trees) / len(trees))

        return mean_share(vector_to_array(features))


def _bins(rows: pa.Array, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """The bin of each value: the number of edges below it."""
    values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(edges))
    return np.stack([np.searchsorted(e, values[:, i]) for i, e in enumerate(edges)], axis=1).astype(np.uint8)


def _edges(train: DataFrame, bins: int) -> list[list[float]]:
    """Quantiles of every feature that cut it into `bins` parts of about equal size."""
    width = len(train.select("features").first()[0])
    values = train.select(vector_to_array("features").alias("f"))
    shares = [i / bins for i in range(1, bins)]
    found = values.agg(*[F.percentile_approx(F.get("f", F.lit(i)), shares, 10_000) for i in range(width)]).first()
    return [sorted(set(edges)) for edges in found]


def grow_tree(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, depth: int, tried: int, draw: np.random.Generator) -> Tree:
    """Grow one tree; each node takes the best cut of `tried` features drawn for it."""
    width, size = bins.shape[1], int(bins.max(initial=0)) + 1
    rows = np.flatnonzero(weight)
    bins, node, nodes = bins[rows], np.zeros(len(rows), np.int64), 1
    worth = weight[rows] * (UNIT + label[rows])
    levels = []
    for level in range(depth + 1):
        sums, hits = _apart(np.bincount(node, worth, nodes))
        feature, cut = np.full(nodes, LEAF, np.uint8), np.zeros(nodes, np.uint8)
        levels.append((feature, cut, hits / sums))
        is_open = (hits > 0) & (hits < sums) & (level < depth)
        bins, worth, node = _inside(is_open, bins, worth, node)
        sums, hits, count = sums[is_open], hits[is_open], int(is_open.sum())
        if not count:
            break
        chosen = _choose(count, width, tried, draw)
        least, best, at = _unsplit(sums, hits)
        flat, start, first = bins.ravel(), np.arange(len(bins)) * width, node * size
        for column in chosen.T:
            cell = first + (bins[:, column[0]] if tried == width else flat[start + column[node]])
            below = _apart(np.bincount(cell, worth, count * size).reshape(count, size).cumsum(axis=1))
            _take_better(least, best, at, column, *_best_cut(*below, sums, hits))
        feature[is_open], cut[is_open] = best, at
        split = best != LEAF
        bins, worth, node = _inside(split, bins, worth, node)
        best, at = best[split], at[split]
        node = 2 * node + (bins[np.arange(len(bins)), best[node]] > at[node])
        nodes = 2 * int(split.sum())
        if not nodes:
            break
    feature, cut, share = (np.concatenate(part) for part in zip(*levels))
    return Tree(feature, cut, share[feature == LEAF].astype(np.float32))


def _apart(worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and positive weights from sums that hold both: a row adds UNIT for itself and 1 if positive."""
    sums = np.floor(worth / UNIT)
    return sums, worth - sums * UNIT


def _choose(count: int, width: int, tried: int, draw: np.random.Generator) -> np.ndarray:
    """The features that each of `count` nodes tries."""
    return np.argsort(draw.random((count, width)), axis=1)[:, :tried] if tried < width else np.tile(np.arange(width), (count, 1))


def _unsplit(sums: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Impurity that a cut must beat, feature and cut of each node before any cut is tried."""
    return hits * (sums - hits) / sums - 1e-9, np.full(len(sums), LEAF, np.uint8), np.zeros(len(sums), np.uint8)


def _best_cut(left: np.ndarray, left_hits: np.ndarray, sums: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest impurity of each node and its cut, from the running sums over the bins of one feature."""
    right, right_hits = sums[:, None] - left, hits[:, None] - left_hits
    # Twice this is the Gini impurity of both sides, each times its weight. An empty side gains nothing.
    mixed = left_hits * (left - left_hits) / np.maximum(left, 1) + right_hits * (right - right_hits) / np.maximum(right, 1)
    where = mixed.argmin(axis=1)
    return mixed[np.arange(len(mixed)), where], where


def _take_better(least: np.ndarray, best: np.ndarray, at: np.ndarray, column: np.ndarray, lowest: np.ndarray, where: np.ndarray) -> None:
    better = lowest < least
    least[better], best[better], at[better] = lowest[better], column[better], where[better]


def _inside(kept: np.ndarray, bins: np.ndarray, worth: np.ndarray, node: np.ndarray) -> tuple:
    """The rows of the nodes that are kept, with these nodes numbered anew."""
    if kept.all():
        return bins, worth, node
    stay = kept[node]
    return bins[stay], worth[stay], (np.cumsum(kept) - 1)[node[stay]]


def _in_fixed_order(bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """An order of the rows that depends on their values only, so that equal seeds give equal trees."""
    return np.lexsort((*labels.T, *bins.T))


def _draw(plan: Plan, *numbers: int) -> np.random.Generator:
    return np.random.default_rng([plan.seed, *numbers, crc32(plan.label.encode())])


def _weights(plan: Plan, label: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """How often a tree sees each row: never if the label is unknown."""
    return (np.ones(len(label), np.int64) if plan.single else draw.poisson(1.0, len(label))) * (label != UNKNOWN)


def _tried(plan: Plan, width: int) -> int:
    return width if plan.single else int(np.ceil(np.sqrt(width)))


def grow_forests(train: DataFrame, plans: Sequence[Plan], max_bins: int = 32, in_parts: bool = False) -> list[Forest]:
    """Fit one forest for each plan on `train`: `features` vectors and labels 0, 1 or null.

    Set `in_parts` for more than TASK_ROWS rows, so that no task takes all of them.
    """
    spark = train.sparkSession
    labels = sorted({p.label for p in plans})
    edges = _edges(train, max_bins)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], axis=1).astype(np.uint8)
            yield pa.record_batch([pa.array([_bins(batch.column(0), edges).tobytes()]), pa.array([held.tobytes()])], ["bins", "labels"])

    known = [F.coalesce(label, F.lit(UNKNOWN)) for label in labels]
    packed = train.select(vector_to_array("features").alias("f"), *known).mapInArrow(pack, "bins binary, labels binary")
    if in_parts:
        return [Forest(edges, trees) for trees in _grow_in_parts(packed, plans, labels, len(edges), max_bins)]
    # Single trees try every feature and take longest, so they come first.
    trees = sorted(((i, t) for i, p in enumerate(plans) for t in range(p.trees)), key=lambda job: not plans[job[0]].single)
    tasks = min(len(trees), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for part, own, held in zip(*(c.to_pylist() for c in batch.columns)):
                parts.setdefault(part, []).append((own, held))
        for part, blocks in parts.items():
            bins = np.frombuffer(b"".join(b for b, _ in blocks), np.uint8).reshape(-1, len(edges))
            held = np.frombuffer(b"".join(h for _, h in blocks), np.uint8).reshape(-1, len(labels))
            order = _in_fixed_order(bins, held)
            bins, held = bins[order], held[order]
            for job, number in trees[part::tasks]:
                plan = plans[job]
                draw = _draw(plan, number)
                label = held[:, labels.index(plan.label)]
                weight = _weights(plan, label, draw)
                if not weight.any():
                    weight = (label != UNKNOWN).astype(np.int64)
                tree = grow_tree(bins, label, weight, plan.depth, _tried(plan, len(edges)), draw)
                columns = [pa.array([job], pa.int32()), pa.array([number], pa.int32())]
                columns += [pa.array([part.tobytes()]) for part in (tree.feature, tree.cut, tree.share)]
                yield pa.record_batch(columns, ["job", "tree", "feature", "cut", "share"])

    spread = spark.range(0, tasks, 1, tasks).crossJoin(F.broadcast(packed))
    return _forests(spread.mapInArrow(grow, TREE_COLUMNS), [edges] * len(plans))


@dataclass
class _Top:
    """The upper nodes of a tree that grows in parts, in the order of `Tree`."""

    plan: Plan
    number: int
    feature: list[int] = field(default_factory=lambda: [LEAF])
    cut: list[int] = field(default_factory=lambda: [0])
    # The share of positive rows of nodes that stay leaves, and the level of those that one task finishes.
    share: dict[int, float] = field(default_factory=dict)
    part: dict[int, int] = field(default_factory=dict)
    # Nodes whose histograms come next, with the features that each tries.
    asked: list[int] = field(default_factory=lambda: [0])
    chosen: np.ndarray | None = None

    def tree(self) -> Tree:
        return Tree(np.array(self.feature, np.uint8), np.array(self.cut, np.uint8), np.zeros(0, np.float32))

    def rows(self, bins: np.ndarray, labels: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Node, weight and label of each row of a block."""
        return self.tree().leaves(bins), _weights(self.plan, labels, _draw(self.plan, self.number, block)), labels

    def split(self, sums: np.ndarray, hits: np.ndarray, level: int) -> None:
        """Cut the nodes asked for by their histograms: node, feature tried, bin."""
        left, left_hits = sums.cumsum(axis=2), hits.cumsum(axis=2)
        total, positive = left[:, 0, -1], left_hits[:, 0, -1]
        least, best, at = _unsplit(np.maximum(total, 1), positive)
        chance = np.zeros(len(best), np.int64)
        for i, column in enumerate(self.chosen.T):
            before = least.copy()
            _take_better(least, best, at, column, *_best_cut(left[:, i], left_hits[:, i], total, positive))
            chance[least < before] = i
        asked, self.asked = self.asked, []
        for i, node in enumerate(asked):
            if best[i] == LEAF:
                self.share[node] = positive[i] / max(total[i], 1)
                continue
            self.feature[node], self.cut[node] = int(best[i]), int(at[i])
            low, low_hits = left[i, chance[i], at[i]], left_hits[i, chance[i], at[i]]
            for rows, found in ((low, low_hits), (total[i] - low, positive[i] - low_hits)):
                child = len(self.feature)
                self.feature.append(LEAF)
                self.cut.append(0)
                if found in (0, rows) or level + 1 == self.plan.depth:
                    self.share[child] = found / rows
                elif rows > PART_ROWS:
                    self.asked.append(child)
                else:
                    self.part[child] = level + 1

    def joined(self, parts: dict[int, Tree]) -> Tree:
        """The whole tree, with `parts` in the place of the nodes that they start from."""
        top = self.tree()
        pieces, sizes = [top, *parts.values()], [len(top.feature), *(len(p.feature) for p in parts.values())]
        starts = np.cumsum([0, *sizes])
        feature, cut = (np.concatenate([getattr(p, name) for p in pieces]) for name in ("feature", "cut"))
        child = np.concatenate([2 * np.cumsum(p.feature != LEAF) - 1 + s for p, s in zip(pieces, starts)])
        share = np.zeros(len(feature), np.float32)
        share[list(self.share)] = list(self.share.values())
        for piece, start in zip(pieces[1:], starts[1:]):
            share[start + np.flatnonzero(piece.feature == LEAF)] = piece.share
        for node, start in zip(parts, starts[1:]):
            for column in (feature, cut, child, share):
                column[node] = column[start]
        level, order = np.zeros(1, np.int64), []
        while len(level):
            order.append(level)
            inner = child[level[feature[level] != LEAF]]
            level = np.stack([inner, inner + 1], axis=1).ravel()
        found = np.concatenate(order)
        return Tree(feature[found], cut[found], share[found][feature[found] == LEAF])


def _grow_in_parts(packed: DataFrame, plans: Sequence[Plan], labels: Sequence[str], width: int, size: int) -> list[list[Tree]]:
    """The trees of each plan, for rows that stay spread over the cluster."""
    tops = [_Top(plan, number) for plan in plans for number in range(plan.trees)]
    packed = packed.persist()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        for batch in batches:
            for own, held in zip(*(c.to_pylist() for c in batch.columns)):
                yield np.frombuffer(own, np.uint8).reshape(-1, width), np.frombuffer(held, np.uint8).reshape(-1, len(labels)), crc32(own)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {i: np.zeros((2, top.chosen.size * size)) for i, top in enumerate(tops) if top.asked}
        for bins, held, block in blocks(batches):
            for i, total in sums.items():
                top = tops[i]
                node, weight, label = top.rows(bins, held[:, labels.index(top.plan.label)], block)
                place = np.full(len(top.feature), -1)
                place[top.asked] = np.arange(len(top.asked))
                rows = np.flatnonzero((place[node] >= 0) & (weight > 0))
                at, weight, label = place[node[rows]], weight[rows], label[rows]
                tried = top.chosen.shape[1]
                for k in range(tried):
                    cell = (at * tried + k) * size + bins[rows, top.chosen[at, k]]
                    total[0] += np.bincount(cell, weight, total.shape[1])
                    total[1] += np.bincount(cell, weight * label, total.shape[1])
        for i, total in sums.items():
            cells = np.flatnonzero(total[0])
            columns = np.full(len(cells), i), cells, total[0, cells], total[1, cells]
            yield pa.record_batch([pa.array(c) for c in columns], ["tree", "cell", "rows", "hits"])

    def hand_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, held, block in blocks(batches):
            for i, top in enumerate(tops):
                node, weight, label = top.rows(bins, held[:, labels.index(top.plan.label)], block)
                found = [(part, np.flatnonzero((node == part) & (weight > 0))) for part in top.part]
                found = [(part, rows) for part, rows in found if len(rows)]
                columns = [pa.array([i] * len(found), pa.int64()), pa.array([part for part, _ in found], pa.int64())]
                columns += [pa.array([bins[rows].tobytes() for _, rows in found], pa.binary())]
                columns += [pa.array([(2 * weight[rows] + label[rows]).astype(np.uint8).tobytes() for _, rows in found], pa.binary())]
                yield pa.record_batch(columns, ["tree", "node", "bins", "worth"])

    def finish(key: tuple, table: pa.Table) -> pa.Table:
        i, node = (k.as_py() for k in key)
        top = tops[i]
        bins, worth = (np.frombuffer(b"".join(table[name].to_pylist()), np.uint8) for name in ("bins", "worth"))
        bins = bins.reshape(-1, width)
        order = _in_fixed_order(bins, worth[:, None])
        bins, worth = bins[order], worth[order].astype(np.int64)
        draw = _draw(top.plan, top.number, node)
        tree = grow_tree(bins, worth % 2, worth // 2, top.plan.depth - top.part[node], _tried(top.plan, width), draw)
        parts = [pa.array([part.tobytes()]) for part in (tree.feature, tree.cut, tree.share)]
        return pa.table([pa.array([i], pa.int32()), pa.array([node], pa.int32()), *parts], ["job", "tree", "feature", "cut", "share"])

    try:
        for level in range(max(plan.depth for plan in plans)):
            open_tops = [i for i, top in enumerate(tops) if top.asked]
            if not open_tops:
                break
            for i in open_tops:
                top = tops[i]
                top.chosen = _choose(len(top.asked), width, _tried(top.plan, width), _draw(top.plan, top.number, level))
            table = packed.mapInArrow(add_up, "tree long, cell long, rows double, hits double")
            found = table.groupBy("tree", "cell").agg(F.sum("rows"), F.sum("hits")).toArrow()
            tree, cell, rows, hits = (c.to_numpy() for c in found.columns)
            for i in open_tops:
                own, sums = tree == i, np.zeros((2, tops[i].chosen.size * size))
                sums[:, cell[own]] = rows[own], hits[own]
                tops[i].split(*sums.reshape(2, *tops[i].chosen.shape, size), level)
        tasks = TASKS_PER_CORE * packed.sparkSession.sparkContext.defaultParallelism
        rest = packed.mapInArrow(hand_out, "tree long, node long, bins binary, worth binary").repartition(tasks, "tree", "node")
        parts: list[dict[int, Tree]] = [{} for _ in tops]
        for row in rest.groupBy("tree", "node").applyInArrow(finish, TREE_COLUMNS).collect():
            parts[row.job][row.tree] = _tree(row)
    finally:
        packed.unpersist()
    trees = iter([top.joined(found) for top, found in zip(tops, parts)])
    return [[next(trees) for _ in range(plan.trees)] for plan in plans]


def _tree(row: Row) -> Tree:
    return Tree(np.frombuffer(row.feature, np.uint8), np.frombuffer(row.cut, np.uint8), np.frombuffer(row.share, np.float32))


def _forests(table: DataFrame, edges: Sequence[list[list[float]]]) -> list[Forest]:
    found = [Forest(e, []) for e in edges]
    for row in sorted(table.collect(), key=lambda row: (row.job, row.tree)):
        found[row.job].trees.append(_tree(row))
    return found


def save_forest(spark: SparkSession, forest: Forest, path: str) -> None:
    """Write the trees and the edges of the bins as two tables below `path`."""
    rows = [(0, i, t.feature.tobytes(), t.cut.tobytes(), t.share.tobytes()) for i, t in enumerate(forest.trees)]
    spark.createDataFrame(rows, TREE_COLUMNS).write.parquet(f"{path}/trees")
    spark.createDataFrame([(forest.edges,)], "edges array<array<double>>").write.parquet(f"{path}/edges")


def load_forest(spark: SparkSession, path: str) -> Forest:
    edges = spark.read.parquet(f"{path}/edges").first().edges
    return _forests(spark.read.parquet(f"{path}/trees"), [edges])[0]
