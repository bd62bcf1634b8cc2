"""Find and collapse passages in which a text repeats itself over and over.

A run is a stretch of consecutive words that repeat with a smallest period, at least MIN_REPEATS
times and over at least MIN_LENGTH words, and that no neighbouring word continues.

The word ids of a text are compressed by a grammar (Re-Pair): pairs of neighbouring symbols that
occur again are replaced by a symbol of their own, the most frequent first, until no pair repeats;
what is left is paired up regardless, until one symbol derives the whole text. Every run crosses
the boundary between the two halves of some symbol. So runs are looked for at the boundary of each
symbol once, however often it occurs, and hold at all places where the symbol was put. Runs cut off
at the end of a symbol are parts of a run that a larger symbol shows whole, and are merged into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 24
MIN_REPEATS = 3
# A window of so many words inside a run always occurs a second time, a period away.
WINDOW = MIN_LENGTH // MIN_REPEATS

Run = tuple[int, int, int]  # first word, end, period


def _numbered(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each pair of values, equal for equal pairs, and how often each number occurs."""
    pairs = first * (int(second.max(initial=0)) + 1) + second
    _, numbers, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    return numbers, counts


def _windows(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the window that starts at each word, and whether it occurs again."""
    windows, width = ids, 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        windows, counts = _numbered(windows[:-step], windows[step:])
        width += step
    return windows, counts[windows] > 1


def _same(ids: np.ndarray, at: int, other: int, step: int, limit: int) -> int:
    """How many words from `at` on equal those from `other` on, going by `step`, at most `limit`."""
    done, size = 0, 32
    while done < limit:
        size = min(2 * size, limit - done)
        ends = [place + step * (done + size) if step > 0 or place >= done + size else None for place in (at, other)]
        a, b = (ids[place + step * done : end : step] for place, end in zip((at, other), ends))
        differs = a != b
        if differs.any():
            return done + int(differs.argmax())
        done += size
    return done


def _crossing(ids: np.ndarray, windows: np.ndarray, again: np.ndarray, begin: int, middle: int, end: int) -> set[Run]:
    """Runs within words `begin` to `end` that hold the words on both sides of `middle`."""
    found: set[Run] = set()
    for anchor in (middle, middle - WINDOW):
        if anchor < begin or anchor + WINDOW > end or not again[anchor]:
            continue
        places = begin + np.flatnonzero(windows[begin : end - WINDOW + 1] == windows[anchor])
        places = places[(places != anchor) & (np.abs(places - anchor) * MIN_REPEATS <= end - begin)]
        places = places[np.argsort(np.abs(places - anchor), kind="stable")]
        while len(places):
            low, high = sorted((anchor, int(places[0])))
            period = high - low
            first = low - _same(ids, low - 1, high - 1, -1, low - begin)
            last = high + _same(ids, low, high, 1, end - high)
            places = places[1:]
            if last - first >= max(MIN_LENGTH, MIN_REPEATS * period):
                # Multiples of the period say nothing new inside the run.
                places = places[(places < first) | (places + WINDOW > last) | ((places - anchor) % period != 0)]
                if first < middle < last:
                    found.add((first, last, period))
    return found


def _chosen(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs to replace, none overlapping, and the number of each one's pair.

    A pair goes first if it is more frequent than those it overlaps with.
    """
    numbers, counts = _numbered(symbols[:-1], symbols[1:])
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(1, len(counts) + 1)
    rank[counts < 2] = 0
    ranks = np.concatenate([[0], rank[numbers], [0]])
    best = (ranks[1:-1] > 0) & (ranks[1:-1] >= ranks[:-2]) & (ranks[1:-1] >= ranks[2:])
    # Of equal pairs in a row, as in "a a a a", every second one counts.
    places = np.flatnonzero(best)
    starts = np.concatenate([[True], np.diff(places) > 1])[: len(places)]
    offset = places - places[starts][np.cumsum(starts) - 1]
    places = places[offset % 2 == 0]
    if not len(places):
        places = np.arange(0, len(symbols) - 1, 2)
        return places, np.arange(len(places))
    return places, numbers[places]


def _merged(found: list[tuple[np.ndarray, int, int]]) -> list[Run]:
    """Runs (starts, length, period) at all their places, without those inside another one."""
    runs = sorted({(period, int(start), -int(start) - length) for starts, length, period in found for start in starts})
    kept: dict[tuple[int, int], int] = {}
    last_period, reach = 0, 0
    for period, start, minus_end in runs:
        if period != last_period or -minus_end > reach:
            kept.setdefault((start, -minus_end), period)
            last_period, reach = period, -minus_end
    return sorted((start, end, period) for (start, end), period in kept.items())


def find_runs(words: list) -> list[Run]:
    """All runs of a list of words, by first word and period."""
    known: dict = {}
    ids = np.array([known.setdefault(word, len(known)) for word in words], np.int64)
    if len(ids) < MIN_LENGTH:
        return []
    windows, again = _windows(ids)
    # Runs lie where all windows occur again; most texts have no such stretch.
    breaks = np.concatenate([[-1], np.flatnonzero(~again), [len(again)]])
    if np.diff(breaks).max() <= MIN_LENGTH - WINDOW + 1:
        return []
    found: list[tuple[np.ndarray, int, int]] = []
    symbols, starts = ids, np.arange(len(ids) + 1)
    while len(symbols) > 1:
        places, pairs = _chosen(symbols)
        begins, middles, ends = starts[places], starts[places + 1], starts[places + 2]
        _, firsts, numbers = np.unique(pairs, return_index=True, return_inverse=True)
        near = again[np.minimum(middles[firsts], len(again) - 1)] | again[np.maximum(middles[firsts] - WINDOW, 0)]
        for new in np.flatnonzero((ends - begins >= MIN_LENGTH)[firsts] & near):
            begin, middle, end = (int(side[firsts[new]]) for side in (begins, middles, ends))
            for first, last, period in _crossing(ids, windows, again, begin, middle, end):
                found.append((begins[numbers == new] + (first - begin), last - first, period))
        symbols = symbols.copy()
        symbols[places] = symbols.max() + 1 + numbers
        symbols, starts = np.delete(symbols, places + 1), np.delete(starts, places + 1)
    return _merged(found)


def collapse(words: list, runs: list[Run]) -> list:
    """The words without the repeats of any run; its first period stays."""
    keep = np.ones(len(words), bool)
    for first, end, period in runs:
        keep[first + period : end] = False
    return [words[i] for i in np.flatnonzero(keep)] if runs else words


def _report(text: str | None) -> dict:
    words = (text or "").encode().split()
    runs = find_runs(words)
    first, end, period = max(runs, key=lambda r: (Fraction(r[1] - r[0], r[2]), -r[0], -r[2]), default=(None, None, None))
    listed = "".join(f"{first},{end - first},{period}\n" for first, end, period in runs)
    return {
        "n_runs": len(runs),
        "start": first,
        "length": end - first if runs else None,
        "period": period,
        "exponent_milli": 1000 * (end - first) // period if runs else None,
        "runs_sha256": sha256(listed.encode()).hexdigest(),
        "collapsed_sha256": sha256(b" ".join(collapse(words, runs))).hexdigest(),
    }


def repeated_passages(documents: DataFrame) -> DataFrame:
    """The runs in the text of each document, summed up in one row.

    Returns doc_id, n_runs; start, length, period and exponent_milli (thousandths of length by
    period, rounded down) of the run with the most repeats (the first such, then the one with the
    smallest period); runs_sha256, a hash of the lines `start,length,period` of all runs; and
    collapsed_sha256, a hash of the text's words without repeats, joined by a space. Words are
    separated by white space and numbered from 0. Without a run, the four are null; a null text is
    empty. Rows are independent: repeated ones give equal rows, and other columns are ignored.
    """
    schema = pa.schema(
        [("doc_id", pa.int64())]
        + [(name, pa.int64()) for name in ("n_runs", "start", "length", "period", "exponent_milli")]
        + [(name, pa.string()) for name in ("runs_sha256", "collapsed_sha256")]
    )

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"doc_id": i.as_py(), **_report(t.as_py())} for i, t in zip(batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_pylist(rows, schema)

    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    numbers = "n_runs long, start long, length long, period long, exponent_milli long"
    return docs.mapInArrow(report, f"doc_id long, {numbers}, runs_sha256 string, collapsed_sha256 string")
