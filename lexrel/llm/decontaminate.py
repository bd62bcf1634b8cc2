"""Find passages of benchmark items in documents, edited ones included.

An item may have one edit for every five of its words. Cut into one piece more than it may have
edits, it keeps at least one piece word for word in every passage that counts as a match. So
the pieces are indexed, every run of words of a document is looked up among them, and the words
around each hit are compared with the item exactly. No match is missed.

Around most hits by chance, too few words occur in the item at all; those are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexrel.llm.words import Words, mix, word_blocks

# Words of an item for each edit that it may have.
WORDS_PER_EDIT = 5
# Items whose index is broadcast at once; more are taken in turn.
BLOCK_ITEMS = 20_000
# Hits whose surroundings are counted together.
BLOCK_HITS = 50_000


@dataclass
class ItemIndex:
    """Benchmark items, their words, and their pieces by number of words.

    `pieces` has sorted hashes of pieces, with the item and the place in it of each.
    """

    ids: list
    words: list[np.ndarray]
    sizes: np.ndarray
    vocabulary: np.ndarray
    own_words: np.ndarray
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _run_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of `size` words at `starts`."""
    result = np.full(len(starts), size, np.uint64)
    for k in range(size):
        result = mix(result * np.uint64(3) + words[starts + k])
    return result


def _of_item(words: np.ndarray, item: np.ndarray | int) -> np.ndarray:
    """Hashes of words as words of the item of number `item`."""
    return mix(words + mix(np.atleast_1d(item).astype(np.uint64) + np.uint64(1)))


def build_index(items: list[tuple[object, np.ndarray]]) -> ItemIndex:
    """Index (id, word hashes) pairs; no item may be empty."""
    ids, words = [i for i, _ in items], [w for _, w in items]
    found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for n, item in enumerate(words):
        pieces = len(item) // WORDS_PER_EDIT + 1
        size, places = len(item) // pieces, np.arange(pieces) * len(item) // pieces
        found.setdefault(size, []).append((_run_hashes(item, places, size), np.full(pieces, n), places))
    tables = {}
    for size, parts in found.items():
        keys, members, places = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(keys, kind="stable")
        tables[size] = keys[order], members[order], places[order]
    every = np.concatenate([np.empty(0, np.uint64), *words])
    own = np.concatenate([np.empty(0, np.uint64), *(_of_item(w, n) for n, w in enumerate(words))])
    return ItemIndex(ids, words, np.array([len(w) for w in words], np.int64), np.unique(every), np.unique(own), tables)


def passage_distance(item: list[int], text: list[int]) -> tuple[int, int, int]:
    """Least edit distance of `item` to any run of words of `text`: (distance, start, end)."""
    row = [(0, start) for start in range(len(text) + 1)]
    for i, word in enumerate(item, 1):
        above, row = row, [(i, 0)]
        for j, other in enumerate(text, 1):
            row.append(
                min(
                    (above[j - 1][0] + (word != other), above[j - 1][1]),
                    (above[j][0] + 1, above[j][1]),
                    (row[j - 1][0] + 1, row[j - 1][1]),
                )
            )
    distance, start, end = min((d, s, e) for e, (d, s) in enumerate(row))
    return distance, start, end


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _promising(hashes: np.ndarray, index: ItemIndex, item: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mark the spans with enough words of their item to hold a match."""
    lengths = end - first
    owner = np.repeat(np.arange(len(item)), lengths)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + first[owner]
    common = _among(_of_item(hashes[at], item[owner]), index.own_words)
    sizes = index.sizes[item]
    return np.bincount(owner[common], minlength=len(item)) >= sizes - sizes // WORDS_PER_EDIT


def _candidates(words: Words, hashes: np.ndarray, bounds: np.ndarray, index: ItemIndex) -> Iterator[tuple[int, int, int]]:
    """(item, first word, end) of spans that hold all matches, in order; each lies in one text."""
    inside = _among(hashes, index.vocabulary)
    spans = [np.empty((3, 0), np.int64)]
    for size, (keys, members, places) in index.pieces.items():
        runs = max(0, len(hashes) - size + 1)
        known = words.row[:runs] == words.row[len(hashes) - runs :]
        for k in range(size):
            known &= inside[k : k + runs]
        starts = np.flatnonzero(known)
        found = _run_hashes(hashes, starts, size)
        low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, side="right")
        hits = np.repeat(np.arange(len(starts)), high - low)
        entry = np.arange(len(hits)) - np.repeat(np.cumsum(high - low) - high, high - low)
        for block in range(0, len(hits), BLOCK_HITS):
            at, piece = starts[hits[block : block + BLOCK_HITS]], entry[block : block + BLOCK_HITS]
            item, row = members[piece], words.row[at]
            begin, allowed = at - places[piece], index.sizes[item] // WORDS_PER_EDIT
            first = np.maximum(bounds[row], begin - allowed)
            end = np.minimum(bounds[row + 1], begin + index.sizes[item] + allowed)
            good = _promising(hashes, index, item, first, end)
            spans.append(np.stack([item, first, end])[:, good])
    item, first, end = np.concatenate(spans, axis=1)
    order = np.lexsort((end, first, item))
    item, first, end = item[order], first[order], end[order]
    # Spans of an item that overlap become one.
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (first[1:] >= end[:-1])
    last = np.append(new[1:], True)[: len(item)]
    yield from zip(item[new].tolist(), first[new].tolist(), end[last].tolist())


def _plain_hashes(words: Words) -> np.ndarray:
    """Word hashes without a mark at the end of the word."""
    marked = np.isin(words.data[words.end - 1], list(b".,;:!?\"')")) & (words.end - words.start > 1)
    return words.span_hash(words.start, words.end - marked)


def _matches(words: Words, index: ItemIndex) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item, distance, first word, end) of the best match of each item in each text."""
    hashes, bounds = _plain_hashes(words), words.bounds()
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for n, low, high in _candidates(words, hashes, bounds, index):
        row = int(words.row[low])
        if (row, n) in best and best[row, n][0] == 0:
            continue
        distance, a, b = passage_distance(index.words[n].tolist(), hashes[low:high].tolist())
        if distance <= len(index.words[n]) // WORDS_PER_EDIT:
            found = (distance, low + a - int(bounds[row]), low + b - int(bounds[row]))
            best[row, n] = min(best.get((row, n), found), found)
    for (row, n), found in best.items():
        yield words.first_row + row, n, *found


def find_benchmark_passages(
    documents: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id"
) -> DataFrame:
    """Benchmark items found in documents: id, item id, distance (in words), first_word, end_word.

    There is one row for each document and item whose text occurs in it with at most one edit
    for every five words; case and marks at the end of words don't count. Items and documents
    that are null or empty match nothing.
    """
    item_type = items.schema[item_col].dataType
    items = items.filter(F.col("text").isNotNull()).select(F.col(item_col).cast("string").alias("item"), "text")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    docs = documents.filter(F.col("text").isNotNull()).select(F.col("text").cast("string"), F.col(id_col).alias("id"))
    results = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().toArrow()
        texts = own["text"].combine_chunks() if len(own) else pa.array([], pa.string())
        split = [_plain_hashes(w)[a:b] for w in word_blocks(texts) for a, b in zip(w.bounds()[:-1], w.bounds()[1:])]
        known = [(i, w) for i, w in zip(own["item"].to_pylist(), split) if len(w)]
        results.append(_search(docs, build_index(known)))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found.select(F.col("id").alias(id_col), F.col("item").cast(item_type).alias(item_col), "distance", "first_word", "end_word")


def _search(docs: DataFrame, index: ItemIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "item", "distance", "first_word", "end_word"]
        for batch in batches:
            rows = [m for w in word_blocks(batch.column(0)) for m in _matches(w, shared.value)] if shared.value.ids else []
            if rows:
                ids = batch.column(1).take(pa.array([r[0] for r in rows]))
                numbers = [pa.array([r[k] for r in rows], pa.int64()) for k in (2, 3, 4)]
                yield pa.record_batch([ids, pa.array([shared.value.ids[r[1]] for r in rows]), *numbers], names)

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(search, f"id {id_type}, item string, distance long, first_word long, end_word long")
