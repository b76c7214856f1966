"""Whole Arrow batches of text as NumPy arrays: words, their hashes and per-text sums.

Operators that scan every word of a corpus work on the UTF-8 bytes of a batch at once instead
of on Python strings. A batch is handled in blocks of a few hundred kilobytes, so memory stays bounded
by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Texts:
    """Consecutive texts of a batch; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def use_small_batches(spark: SparkSession) -> None:
    """Send fewer texts to Python at once: they can be long, and workers hold a whole batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


class Words(NamedTuple):
    """The words of a block in order: the text each belongs to and its byte range."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Words between white space: everything but the space and the controls from tab to carriage return.
SPACED_WORDS = ~byte_set((0x20, 0x20), (0x09, 0x0D))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into blocks of whole texts; a null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(column))
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(texts: Texts, is_word: np.ndarray) -> Words:
    """Maximal runs of word bytes; a run never crosses from one text into the next."""
    inside = is_word[texts.data]
    size = len(inside)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = texts.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < size)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    per_text = np.diff(np.searchsorted(start, texts.offsets))
    return Words(np.repeat(np.arange(len(texts)), per_text), start, end)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size + 1, _BASE_INVERSE, np.uint64)
    up[:1], down[0] = 1, 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that comparing them is like drawing at random."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any byte range follows (see ``range_hashes``)."""
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return sums, down


def range_hashes(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
    total, down = sums
    return mix((total[end] - total[start]) * down[start])


def hash_words(texts: Texts, words: Words, lower: bool = False) -> np.ndarray:
    data = LOWER[texts.data] if lower else texts.data
    return range_hashes(prefix_hashes(data), words.start, words.end)


def hash_strings(values: list[str]) -> np.ndarray:
    """The hashes that ``hash_words`` gives to these words."""
    out = np.zeros(len(values), np.uint64)
    for i, value in enumerate(values):
        data = np.frombuffer(value.encode(), np.uint8)
        out[i] = range_hashes(prefix_hashes(data), np.array([0]), np.array([len(data)]))[0]
    return out


def window_hashes(text: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one text, with the index of their first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = mix(total * np.uint64(_BASE) + hashes[i:i + count])
    first = np.flatnonzero(text[:count] == text[size - 1:])
    return first, total[first]


def sums_per_text(texts: Texts, flags: np.ndarray) -> np.ndarray:
    """How many flagged bytes each text has."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[texts.offsets[1:]] - total[texts.offsets[:-1]]
