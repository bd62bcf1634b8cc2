"""Runs of repeated words, against a search of every period."""

from __future__ import annotations

import random
from hashlib import sha256

from lexrel.llm.repetition import collapse, find_runs, repeated_passages


def by_every_period(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        first = 0
        while first + period < len(words):
            end = first
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - first >= max(24, 3 * period):
                found.setdefault((first, end + period), period)
            first = end + 1
    return sorted((first, end, period) for (first, end), period in found.items())


def some_words(draw: random.Random) -> list[int]:
    """Random words, copies of earlier passages, and cycles; one word changed at times."""
    words: list[int] = []
    kinds = draw.choice([1, 2, 3, 20])
    for _ in range(draw.randint(1, 8)):
        kind = draw.random()
        if kind < 0.3:
            words += [draw.randrange(kinds) for _ in range(draw.randint(1, 20))]
        elif kind < 0.5 and words:
            start = draw.randrange(len(words))
            words += words[start : start + draw.randint(1, 60)]
        else:
            cycle = [draw.randrange(kinds) for _ in range(draw.randint(1, draw.choice([3, 12, 30])))]
            words += (cycle * 120)[: draw.randint(1, 120)]
    if draw.random() < 0.3:
        words[draw.randrange(len(words))] = -1
    return words


def test_runs_equal_those_of_every_period():
    draw = random.Random(1)
    for _ in range(1500):
        words = some_words(draw)
        assert find_runs(words) == by_every_period(words), words


def test_limits_of_length_and_repeats():
    assert find_runs(["a"] * 23) == [] and find_runs(["a"] * 24) == [(0, 24, 1)]
    cycle = [f"w{i}" for i in range(10)]
    assert find_runs((cycle * 3)[:29]) == [] and find_runs(cycle * 3) == [(0, 30, 10)]


def test_very_long_text():
    words = [f"w{i}" for i in range(30_000)] + ["x", "y"] * 40_000
    assert find_runs(words) == [(30_000, 110_000, 2)]


def test_report_of_odd_texts(spark):
    texts = [None, "", " \t\n", "one two", "Go  on " * 20, "Go on " * 20 + "stop"]
    rows = [(i, text, "x", 0) for i, text in enumerate(texts)] + [(4, texts[4], "x", 0), (None, texts[4], "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_runs string, period long")
    found = sorted(repeated_passages(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    nothing, empty = (None,) * 4, sha256(b"").hexdigest()
    assert [tuple(r)[1:] for r in found[:3]] == [(0, *nothing, empty, empty)] * 3
    assert tuple(found[3])[1:] == (0, *nothing, empty, sha256(b"one two").hexdigest())
    go_on = (1, 0, 40, 2, 20_000, sha256(b"0,40,2\n").hexdigest())
    assert tuple(found[4])[1:] == tuple(found[5])[1:] == tuple(found[7])[1:] == (*go_on, sha256(b"Go on").hexdigest())
    assert tuple(found[6])[1:] == (*go_on, sha256(b"Go on stop").hexdigest())
    assert repeated_passages(docs.limit(0)).collect() == []


def test_collapse_keeps_the_first_period():
    words = "so it goes".split() * 9 + ["on"]
    assert collapse(words, find_runs(words)) == ["so", "it", "goes", "on"]
