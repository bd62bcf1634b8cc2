"""Find license notices in texts by an exact set-similarity join with templates.

A notice is found wherever a block of about as many words as its template contains at least
MIN_SHARE of the template's distinct words. Names of licenses are templates too, of which a block
must have every word, in order.

Words are ordered by their frequency in all documents, the rarest first. A block that shares enough
words with a template shares one of the template's first words in that order, its prefix. So only
the surroundings of such words are looked at, if enough of the template's words lie there (length
filter) that come no earlier in the order than the word that was met (position filter). What is
left is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexrel.llm.words import PUNCTUATION, Words, word_blocks, words_of

# Share of a notice's distinct words that a block must contain.
MIN_SHARE = 0.9
# Words of a block for each word of the notice.
BLOCK_SIZE = 1.25


@dataclass(frozen=True)
class Template:
    """A text that shows a license; an `exact` one must occur word for word."""

    label: str
    text: str
    exact: bool = False


# Names of licenses, and the opening words of common notices.
TEMPLATES = [
    Template("mit", "MIT License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("gpl", "General Public License", exact=True),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
             "and associated documentation files, to deal in the software without restriction"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("cc-by", "Licensed under CC BY 4.0"),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    Template("public-domain", "This is free and unencumbered software released into the public domain"),
]


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return words_of(data, np.array([0, len(data)]), separators=PUNCTUATION).hashes


def _known(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that some template has, and their index in the sorted vocabulary."""
    index = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    places = np.flatnonzero(vocabulary[index] == words.hashes)
    return places, index[places]


def _frequencies(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the vocabulary occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for words in word_blocks(batch.column(0), PUNCTUATION):
                total += np.bincount(_known(words, vocabulary)[1], minlength=len(vocabulary))
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["word", "times"])

    rows = documents.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    frequencies = np.zeros(len(vocabulary), np.int64)
    for row in rows.collect():
        frequencies[row.word] = row.times
    return frequencies


class TemplateIndex:
    """Templates as word sets in the global order, and their prefixes."""

    def __init__(self, templates: list[Template], vocabulary: np.ndarray, frequencies: np.ndarray) -> None:
        self.templates, self.vocabulary = templates, vocabulary
        self.rank = np.empty(len(vocabulary), np.int64)
        self.rank[np.lexsort((vocabulary, frequencies))] = np.arange(len(vocabulary))
        self.sequences = [self.rank[np.searchsorted(vocabulary, _hashes(t.text))] for t in templates]
        self.sets = [np.unique(sequence) for sequence in self.sequences]
        shares = [1.0 if t.exact else MIN_SHARE for t in templates]
        self.needed = [int(np.ceil(len(own) * share - 1e-9)) for own, share in zip(self.sets, shares)]
        self.prefixes = [own[: len(own) - needed + 1] for own, needed in zip(self.sets, self.needed)]
        self.widths = [len(s) if t.exact else int(len(s) * BLOCK_SIZE) for s, t in zip(self.sequences, templates)]


def _regions(places: np.ndarray, ranks: np.ndarray, rows: np.ndarray, index: TemplateIndex, n: int) -> Iterator[slice]:
    """Stretches of known words, each in one text, that hold all blocks similar to template `n`."""
    width, needed = index.widths[n], index.needed[n]
    lows, highs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for word in index.prefixes[n]:
        met = np.flatnonzero(ranks == word)
        if not len(met):
            continue
        low = np.maximum(np.searchsorted(places, places[met] - width, side="right"), np.searchsorted(rows, rows[met]))
        high = np.minimum(np.searchsorted(places, places[met] + width), np.searchsorted(rows, rows[met], side="right"))
        # Some word of the prefix is the first that block and template share; all others come later.
        later = np.isin(ranks, index.sets[n][index.sets[n] >= word])
        sums = np.concatenate([[0], np.cumsum(later)])
        enough = sums[high] - sums[low] >= needed
        lows.append(low[enough])
        highs.append(high[enough])
    low, high = np.concatenate(lows), np.concatenate(highs)
    order = np.argsort(low, kind="stable")
    low, high = low[order], high[order]
    new = np.concatenate([[True], low[1:] >= np.maximum.accumulate(high)[:-1]])[: len(low)]
    starts = np.flatnonzero(new)
    for first, end in zip(starts, np.append(starts[1:], len(low))):
        yield slice(int(low[first]), int(high[first:end].max()))


def _exact_places(places: np.ndarray, ranks: np.ndarray, sequence: np.ndarray) -> Iterator[tuple[int, int, float]]:
    for at in range(len(places) - len(sequence) + 1):
        end = at + len(sequence)
        if places[end - 1] - places[at] == len(sequence) - 1 and (ranks[at:end] == sequence).all():
            yield int(places[at]), int(places[at]) + len(sequence), 1.0


def _best_blocks(places: np.ndarray, ranks: np.ndarray, own: np.ndarray, needed: int, width: int) -> Iterator[tuple[int, int, float]]:
    """The block with the largest share of the set `own`, of each group of overlapping ones."""
    inside = np.isin(ranks, own)
    places, ranks = places[inside].tolist(), ranks[inside].tolist()
    counts: dict[int, int] = {}
    first, best = 0, None
    for at, (place, rank) in enumerate(zip(places, ranks)):
        counts[rank] = counts.get(rank, 0) + 1
        while place - places[first] >= width or counts[ranks[first]] > 1:
            counts[ranks[first]] -= 1
            if not counts[ranks[first]]:
                del counts[ranks[first]]
            first += 1
        if len(counts) < needed:
            continue
        if best and places[first] >= best[1]:
            yield best
            best = None
        if not best or len(counts) / len(own) > best[2]:
            best = places[first], place + 1, len(counts) / len(own)
    if best:
        yield best


@dataclass
class Notice:
    """A block of a text that shows a license; `shared` is the number of words in common with the template."""

    label: str
    first_word: int
    end_word: int
    share: float
    exact: bool
    shared: int


def _notices(words: Words, index: TemplateIndex) -> list[list[Notice]]:
    """The notices in each text of a block of texts, by place."""
    places, known = _known(words, index.vocabulary)
    ranks, rows, bounds = index.rank[known], words.row[places], words.bounds()
    found: list[list[Notice]] = [[] for _ in range(words.rows)]
    for n, template in enumerate(index.templates):
        for region in _regions(places, ranks, rows, index, n):
            near = places[region] - bounds[rows[region.start]], ranks[region]
            if template.exact:
                blocks = _exact_places(*near, index.sequences[n])
            else:
                blocks = _best_blocks(*near, index.sets[n], index.needed[n], index.widths[n])
            for first, end, share in blocks:
                shared = round(share * len(index.sets[n]))
                found[rows[region.start]].append(Notice(template.label, first, end, share, template.exact, shared))
    return [_closest(notices) for notices in found]


def _closest(notices: list[Notice]) -> list[Notice]:
    """Leave out notices inside another one with more words in common, as "CC BY" in "CC BY-NC"."""
    kept, widest = [], None
    for notice in sorted(notices, key=lambda n: (n.first_word, -n.end_word, -n.shared, n.label)):
        if not notice.exact:
            if widest and notice.end_word <= widest.end_word and notice.shared < widest.shared:
                continue
            widest = notice
        kept.append(notice)
    return kept


BLOCKS_TYPE = "array<struct<label:string,first_word:long,end_word:long,share:double,exact:boolean>>"


def find_licenses(documents: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """The license notices in each document: doc_id, n_words, licenses.

    `licenses` lists label, first_word, end_word (exclusive), share (of the template's distinct
    words) and exact, by place. Words are runs of letters, digits and characters outside ASCII,
    without regard to the case of A-Z, numbered from 0. An exact template is listed at every
    place, of other blocks that overlap only the best. A null text is empty. Repeated rows give
    equal rows, other columns are ignored, and without documents there are no rows.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    vocabulary = np.unique(np.concatenate([_hashes(t.text) for t in templates]))
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates, vocabulary, _frequencies(docs, vocabulary)))
    names = ["label", "first_word", "end_word", "share", "exact"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()]
    schema = pa.list_(pa.struct(list(zip(names, types))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column(1), PUNCTUATION):
                found = [[{name: getattr(n, name) for name in names} for n in notices] for notices in _notices(words, index.value)]
                ids = batch.column(0).slice(words.first_row, words.rows)
                sizes = pa.array(np.diff(words.bounds()).astype(np.int64))
                yield pa.record_batch([ids, sizes, pa.array(found, schema)], ["doc_id", "n_words", "licenses"])

    return docs.mapInArrow(scan, f"doc_id long, n_words long, licenses {BLOCKS_TYPE}")


def _labels(blocks: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: b["label"]))), ",")


def license_report(found: DataFrame) -> DataFrame:
    """One row of figures for each row of `find_licenses`.

    n_base, first_word, last_word and base_labels tell of exact templates: the number of places,
    the first and the last place, and the labels. `labels` has those of all templates, and `score`
    is the largest share of a template that was found, 0 without any.
    """
    named = F.filter("licenses", lambda b: b["exact"])
    starts = F.transform(named, lambda b: b["first_word"])
    score = F.coalesce(F.array_max(F.transform("licenses", lambda b: b["share"])), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels(named).alias("base_labels"),
        _labels(F.col("licenses")).alias("labels"),
        score.alias("score"),
    )
