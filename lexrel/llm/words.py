"""Words and word shingles of whole batches of texts, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return, or, on request, of letters, digits and characters outside ASCII. The functions work on the UTF-8 bytes of many texts at once, so the
cost per word is a few array operations and no Python object is made per word. Words and
shingles are identified by 64-bit hashes with fixed constants: the same text gives the same
hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text whose words are handled together; the arrays take about 40 bytes per byte.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte, with A-Z sharing the values of a-z."""
    values = np.random.RandomState(20111).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
# The bytes that separate words: white space only, or all of ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown when a text needs more."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of a block of texts, in order: hash, byte span in `data`, and the text's index.

    Text i is offsets[i] to offsets[i + 1] of `data`; it is row first_row + i of its column.
    """

    data: np.ndarray
    offsets: np.ndarray
    rows: int
    first_row: int
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    prefix_sums: np.ndarray

    def bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal (ignoring the case of A-Z) spans have equal hashes."""
        _, down = _Powers.to(len(self.data) + 1)
        return mix((self.prefix_sums[end] - self.prefix_sums[start]) * down[start])


def words_of(data: np.ndarray, offsets: np.ndarray, first_row: int = 0, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split texts laid end to end in `data` (text i is offsets[i] to offsets[i + 1])."""
    n = len(data)
    up, _ = _Powers.to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:n], out=sums[1:])
    inside = ~separators[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    edge[1:] |= ~inside
    start = np.flatnonzero(inside & edge[:n])
    last = np.ones(n + 1, bool)
    last[:n] = ~inside
    last[offsets] = True
    end = np.flatnonzero(inside & last[1:]) + 1
    words = Words(data, offsets, len(offsets) - 1, first_row, start, start, end, start, sums)
    words.hashes = words.span_hash(start, end)
    words.row = np.searchsorted(offsets, start, side="right") - 1
    return words


def word_blocks(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Iterator[Words]:
    """The words of a column of texts, in blocks of about BLOCK_BYTES; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        yield words_of(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first, separators)
        first = last


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of `size` words as (hash, length in bytes, text's index), repeats included.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    bounds = words.bounds()
    counts = np.diff(bounds)
    hashes, lengths, rows = [], [], []
    spans = words.end - words.start
    for n in range(1, size + 1):
        if n < size:
            at = bounds[:-1][counts == n]
        else:
            at = np.flatnonzero(words.row[: max(0, len(words.row) - size + 1)] == words.row[size - 1 :])
        value = np.full(len(at), n, np.uint64)
        length = np.zeros(len(at), np.int64)
        for k in range(n):
            value = mix(value * np.uint64(_BASE) + words.hashes[at + k])
            length += spans[at + k]
        hashes.append(value)
        lengths.append(length)
        rows.append(words.row[at])
    return np.concatenate(hashes), np.concatenate(lengths), np.concatenate(rows)
