"""Mix sources to target weights by balanced sampling (the cube method).

Every source gets a target number of words. A document is repeated as often as its source's
target demands: the whole part of target / size for every document, and once more for a
sample whose inclusion probability is the fraction that remains. The cube method draws that
sample: it moves the probabilities of a few documents at a time along a direction that keeps
both their sum and the expected number of words, until one of them is 0 or 1. At most two
probabilities per group stay open; they are gathered and moved on, until a source has one
group and its last two documents are rounded to the nearest total.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute  # makes pa.compute available
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexrel.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
# Documents whose probabilities are moved in one task.
GROUP_DOCUMENTS = 2_000
OPEN = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[int], share: Fraction, limit: int) -> DataFrame:
    """(source, source_size, target) from one row per document (source, size).

    Sources in code point order, null last, take `weights` in turn. The targets add up to
    `share` of all words. A target stops at `limit` times its source's size; what is cut off
    is shared again among the others by weight.
    """
    totals = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    ordered = totals.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
    ranked = saved(
        ordered.map(lambda row: (row[0][0], row[0][1], weights[row[1] % len(weights)])).toDF(
            "source string, source_size long, weight long"
        ),
        "source-weights",
    )
    total, weight = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    total, per_weight, before = (total or 0) * share, Fraction(0), None
    capped, free = 0, weight or 0
    while free and (capped, free) != before:
        before = capped, free
        per_weight = (total - capped) / free
        full = F.col("weight") * float(per_weight) > F.col("source_size") * limit
        capped, free = ranked.agg(
            F.coalesce(F.sum(F.when(full, F.col("source_size") * limit)), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)),
        ).first()
    target = F.least(F.col("weight") * float(per_weight), F.col("source_size") * float(limit))
    return saved(ranked.select("source", "source_size", target.alias("target")), "source-targets")


def balance(sizes: np.ndarray, chance: np.ndarray, seed: int) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, all but two at most, keeping sum(chance) and
    sum(chance * sizes)."""
    chance, sizes = chance.tolist(), sizes.astype(float).tolist()
    draws = np.random.RandomState(seed).random_sample(len(chance) + 1).tolist()
    held: list[int] = []
    for unit in range(len(chance)):
        if OPEN < chance[unit] < 1 - OPEN:
            held.append(unit)
        if len(held) < 3:
            continue
        a, b, c = held
        move = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min((1 - chance[u]) / m if m > 0 else chance[u] / -m for u, m in zip(held, move) if m)
        down = min(chance[u] / m if m > 0 else (1 - chance[u]) / -m for u, m in zip(held, move) if m)
        by = up if draws[unit] * (up + down) < down else -down
        for u, m in zip(held, move):
            chance[u] = min(1.0, max(0.0, chance[u] + by * m))
        held = [u for u in held if OPEN < chance[u] < 1 - OPEN]
    return np.array(chance)


def land(sizes: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Round the last open probabilities so that the total size stays nearest to expectation."""
    open_ = np.flatnonzero((chance > OPEN) & (chance < 1 - OPEN))
    expected = float(np.dot(sizes[open_], chance[open_]))
    choices = [[bool(mask >> k & 1) for k in range(len(open_))] for mask in range(1 << len(open_))]
    best = min(choices, key=lambda c: abs(float(np.dot(sizes[open_], c)) - expected))
    chance = np.round(chance)
    chance[open_] = best
    return chance


def _flight(level: int, last: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    def move(key: tuple, table: pa.Table) -> pa.Table:
        ids = table["id"].cast(pa.string()).fill_null("").combine_chunks()
        table = table.drop_columns(["group"]).take(pa.compute.sort_indices(pa.table([ids, table["size"]], ["id", "size"]), [("id", "ascending"), ("size", "ascending")]))
        words = table["size"].to_numpy()
        chance = balance(words, table["chance"].to_numpy(), level * 1_000_003 + key[1].as_py())
        if last:
            chance = land(words, chance)
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance))

    return move


def mix_sources(
    documents: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    share: Fraction = Fraction(3, 2),
    limit: int = 2,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """How often each document goes into the mix: id, source, size, source_size, target, copies.

    `size` counts the words of the text (0 for a null or empty one, which is never taken).
    No document is taken more than `limit` times. The draw depends on ids and sizes alone, so
    a second run takes the same documents.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sizes = documents.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
    )
    sizes = saved(sizes, "document-sizes")
    targets = source_targets(sizes, weights, share, limit)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (
        sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("whole", F.floor(ratio))
        .withColumn("chance", F.when(F.col("size") > 0, ratio - F.col("whole")).otherwise(0.0))
    )
    largest = sizes.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    schema = units.schema
    done, level = [], 0
    while True:
        groups = -(-largest // GROUP_DOCUMENTS)
        last = groups <= 1

        grouped = units.withColumn("group", F.pmod(F.xxhash64("id", F.lit(level)), F.lit(max(1, groups))))
        moved = saved(grouped.groupBy("source", "group").applyInArrow(_flight(level, last), schema), "moved-chances")
        is_open = (F.col("chance") > OPEN) & (F.col("chance") < 1 - OPEN)
        done.append(moved.filter(~is_open))
        if last:
            break
        units, largest, level = moved.filter(is_open), 2 * groups, level + 1
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    copies = (F.col("whole") + F.round("chance")).cast("long")
    return result.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", copies.alias("copies"))
