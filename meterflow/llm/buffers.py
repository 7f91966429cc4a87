"""Whole batches of text as one byte array, and fingerprints computed on it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xBF58476D1CE4E5B9)
# A fixed random identifier for each byte.
BYTE_IDS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(8).integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of two fingerprints in order."""
    out = a * _GOLDEN
    out ^= b
    out ^= out >> np.uint64(29)
    out *= _ODD
    out ^= out >> np.uint64(32)
    return out


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row in them.

    Nulls count as empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def row_slabs(offsets: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Runs of rows of about ``size`` bytes; a longer row stands alone."""
    slabs, low, n = [], 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        slabs.append((low, min(high, n)))
        low = slabs[-1][1]
    return slabs


def word_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words (runs without ASCII white space) and the row of each."""
    base = int(offsets[0])
    data = data[base : int(offsets[-1])]
    letters = ~_SPACE[data]
    starts = letters.copy()
    starts[1:] &= ~letters[:-1]
    inner = offsets[:-1][np.diff(offsets) > 0] - base
    starts[inner] = letters[inner]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(len(data)) - np.repeat(np.r_[0, first], np.diff(np.r_[0, first, len(data)]))
    values = BYTE_IDS[data] * _PLACES[place & 4095]
    values[~letters] = 0
    ids = np.add.reduceat(values, first)
    return mix(ids, ids >> np.uint64(31)), np.searchsorted(offsets, first + base, "right") - 1


def shingle_ids(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``size`` words in a row; a shorter text is one shingle."""
    if not len(words):
        return words, rows
    count = np.bincount(rows)
    ends = np.cumsum(count)
    left = ends[rows] - np.arange(len(words))  # words from here to the end of the text
    at = np.flatnonzero((left >= size) | ((left == count[rows]) & (count[rows] < size)))
    out = words[at]
    for k in range(1, size):
        more = left[at] > k
        out[more] = mix(out[more], words[at[more] + k])
    return out, rows[at]


def same_text(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on document id and text fingerprint; a null id equals a null id."""
    right = right.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    on = left["doc_id"].eqNullSafe(right["_id"]) & left["text_key"].eqNullSafe(right["_key"])
    return left.join(right, on, how).drop("_id", "_key")
