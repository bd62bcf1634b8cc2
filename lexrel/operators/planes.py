"""Linear SVCs of many labels that are fitted together over the same rows.

A fit needs a pass over all rows for every step. MLlib fits one label at a time, so ten labels take
ten times as many passes, each a Spark job of a few milliseconds of work. Here a pass serves all labels:
every task adds up the hinge loss and its slope for each of them, and only these sums reach the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Rows of a block, the unit that is kept and multiplied at once.
BLOCK_ROWS = 4096
# A fit ends when this many steps together lower the loss by less than TOLERANCE of it.
WATCHED_STEPS = 10
TOLERANCE = 1e-6
# Step lengths, each half the one before, that a pass measures at once. About every second step is too long at first.
LENGTHS = 3


@dataclass
class Plane:
    """A fitted linear SVC: rows on its positive side are predicted to have the label."""

    weights: list[float]
    offset: float

    def is_above(self, features: Column) -> Column:
        parts = F.zip_with(vector_to_array(features), F.lit(self.weights), lambda value, weight: value * weight)
        return F.aggregate(parts, F.lit(self.offset), lambda total, part: total + part) > 0


def _descend(size: int, steps: int) -> Generator[np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Limited-memory BFGS. Yields the points, one a column, whose losses and slopes it needs, and returns the best one."""
    at = np.zeros(size)
    (loss,), (slope,) = yield at[:, None]
    past: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    losses = [loss]
    for _ in range(steps):
        way, used = -slope, []
        for moved, turned in reversed(past):
            share = moved @ way / (moved @ turned)
            way = way - share * turned
            used.append(share)
        if past:
            moved, turned = past[-1]
            way = way * (moved @ turned) / (turned @ turned)
        for (moved, turned), share in zip(past, reversed(used)):
            way = way + moved * (share - turned @ way / (moved @ turned))
        length = 1.0 if past else 1.0 / max(np.linalg.norm(slope), 1e-12)
        while True:
            lengths = length / 2.0 ** np.arange(LENGTHS)
            points = at + lengths[:, None] * way
            new_losses, new_slopes = yield points.T
            lower = np.flatnonzero(new_losses <= loss + 1e-4 * lengths * (slope @ way))
            if len(lower):
                point, new_loss, new_slope = points[lower[0]], new_losses[lower[0]], new_slopes[lower[0]]
                break
            length = lengths[-1] / 2
            if length < 1e-9:
                return at
        if (point - at) @ (new_slope - slope) > 1e-12:
            past.append((point - at, new_slope - slope))
        at, loss, slope = point, new_loss, new_slope
        losses.append(loss)
        if len(losses) > WATCHED_STEPS and losses[-1 - WATCHED_STEPS] - loss <= TOLERANCE * abs(loss):
            break
    return at


def fit_planes(train: DataFrame, labels: Sequence[str], steps: int = 300) -> list[Plane]:
    """Fit a linear SVC without regularisation for each 0/1 label column on the `features` vectors of `train`."""
    shape = train.select(Summarizer.metrics("mean", "std", "count").summary(F.col("features")).alias("s")).first().s
    mean, spread, rows = shape.mean.toArray(), shape.std.toArray(), shape["count"]
    scale = np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0)

    def block(found: list[Row]) -> tuple[np.ndarray, np.ndarray]:
        values = (np.array([row[0].toArray() for row in found]) - mean) * scale
        return np.hstack([values, np.ones((len(found), 1))]), np.array([row[1:] for row in found]) * 2.0 - 1.0

    def pack(part: Iterator[Row]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held: list[Row] = []
        for row in part:
            held.append(row)
            if len(held) == BLOCK_ROWS:
                yield block(held)
                held = []
        if held:
            yield block(held)

    blocks = train.select("features", *labels).rdd.mapPartitions(pack).persist(StorageLevel.MEMORY_AND_DISK)

    def measure(points: np.ndarray, asked: list[int]) -> np.ndarray:
        """Mean loss, then its slope, at each point (a column) for the label asked for there."""

        def add_up(part: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
            total = np.zeros((points.shape[0] + 1, len(asked)))
            for values, sides in part:
                side = sides[:, asked]
                short = 1.0 - side * (values @ points)
                total[0] += np.maximum(short, 0).sum(axis=0)
                total[1:] -= values.T @ (side * (short > 0))
            yield total

        return sum(blocks.mapPartitions(add_up).collect()) / rows

    fits = {i: _descend(len(mean) + 1, steps) for i in range(len(labels))}
    points, done = {i: next(fit) for i, fit in fits.items()}, {}
    try:
        while points:
            asked = [i for i, own in points.items() for _ in own.T]
            sums = measure(np.hstack(list(points.values())), asked).T
            for i in list(points):
                found = sums[np.equal(asked, i)]
                try:
                    points[i] = fits[i].send((found[:, 0], found[:, 1:]))
                except StopIteration as end:
                    done[i] = end.value
                    del points[i]
    finally:
        blocks.unpersist()
    weights = [done[i][:-1] * scale for i in range(len(labels))]
    return [Plane(w.tolist(), float(done[i][-1] - w @ mean)) for i, w in enumerate(weights)]
