"""Drawing documents that resemble a target, against a plain version in Python."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from lexrel.llm.target_sample import draw_like_target, kth_largest

SCHEMA = "doc_id long, text string, score string, rank string"


def features(text: str | None, max_words: int) -> list[int]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def by_plain_python(texts, target, percent, max_words):
    own = [features(text, max_words) for text in texts]
    s, t = ([0] * 10_000 for _ in range(2))
    for counts, side in ((s, own), (t, [features(text, max_words) for text in target])):
        for bucket in (b for text in side for b in text):
            counts[bucket] += 1
    gain = [floor(1000 * log((t[b] + 1) * (sum(s) + 10_000) / ((s[b] + 1) * (sum(t) + 10_000)))) for b in range(10_000)]
    rows = []
    for i, buckets in enumerate(own):
        draw = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        rows.append([i, len(buckets), weight, weight + floor(-1000 * log(-log((draw + 0.5) / 2**32))), None])
    can_win = sorted((r for r in rows if len(features(texts[r[0]], 1)) >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(can_win[: len(can_win) * percent // 100], 1):
        row[4] = rank
    return rows


@pytest.mark.parametrize("max_words", [1, 2])
def test_draw_equals_plain_python(spark, max_words):
    draw = random.Random(3)
    common = ["Été", "the", "OF", "naïve", "x1", "日本", "w" * 60]
    texts = [" ".join(draw.choice(common + [f"w{draw.randrange(300)}"] * 5) for _ in range(draw.randrange(15, 60))) for _ in range(200)]
    texts += [None, "", "...", "word," * 5000, "z" * 100_000, texts[0]]
    target = [" ".join(texts[:3]), None]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(7)
    found = draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), 25, max_words=max_words)
    assert sorted(map(list, found.collect())) == by_plain_python(texts, target, 25, max_words)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, "", "")] * 5 + [(None, text, "", "")] * 5
    found = draw_like_target(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], "text string"), percent=50)
    assert sorted(r.rank for r in found.collect() if r.rank) == [1, 2, 3, 4, 5]


def test_without_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert draw_like_target(empty, empty).collect() == []


@pytest.mark.parametrize("k", [1, 400, 1999, 2000])
def test_cutoff_is_exact_with_ties_and_uneven_partitions(spark, k):
    draw = random.Random(k)
    values = [draw.choice([7, draw.randrange(-50, 50), 10**12]) for _ in range(2000)]
    table = spark.createDataFrame([(v,) for v in values], "v long").repartitionByRange(6, "v")
    cutoff = sorted(values, reverse=True)[k - 1]
    assert kth_largest(table, k, few=1) == (cutoff, k - sum(v > cutoff for v in values))
