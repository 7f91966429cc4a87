"""Finding stretches of words that repeat with a period inside one text.

A run is a stretch of words in which words ``period`` apart are equal, that no
neighbouring word extends, and that is long enough: ``MIN_WORDS`` words and
``MIN_EXPONENT`` periods. Seeds come from an index of word n-grams. A run of
period q overlaps itself, moved by q, in three periods or more, so n-grams of
that length occur twice, q words apart. Periods are searched by powers of two,
each with n-grams as long as its guaranteed overlap. Such an n-gram is longer
than the period, so its next occurrence is exactly one smallest period away:
only neighbouring occurrences are looked at, however often one repeats. A seed
is extended both ways along its lag, and a table of how far each lag is covered
skips the other seeds of the same run.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.buffers import mix, row_slabs, text_buffer, word_ids

MIN_WORDS, MIN_EXPONENT = 6, 4
SLAB = 1 << 19
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _seeds(words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags of equal n-grams that a run may hold, by growing lag.

    ``words`` are the fingerprints of all words of some texts, and ``rows``
    tells which text each belongs to.
    """
    left = np.cumsum(np.bincount(rows))[rows] - np.arange(len(rows))  # words from here to the end of the text
    half, size = words, 1  # half: fingerprints of the ``size`` words from each place
    while True:
        # periods from size to 2 * size - 1 overlap in 3 * size words or more, a period of 1 in 5
        overlap = max(3 * size, MIN_WORDS - 1)
        at = np.flatnonzero(left >= overlap)
        if not len(at) or left.max() < overlap + size:
            return
        double = np.zeros(len(words), np.uint64)
        pair = np.flatnonzero(left >= 2 * size)
        double[pair] = mix(half[pair], half[pair + size])
        gram = mix(double[at], double[at + 2]) if size == 1 else double[at]
        gram = mix(gram, half[at + overlap - size])
        gram = mix(gram, rows[at].astype(np.uint64))
        order = np.argsort(gram, kind="stable")
        same = gram[order[1:]] == gram[order[:-1]]
        place, lag = at[order[:-1]][same], (at[order[1:]] - at[order[:-1]])[same]
        near = (lag >= size) & (lag < 2 * size)
        yield place[near], lag[near]
        half, size = double, 2 * size


def _equal_stretch(words: np.ndarray, a: int, b: int, limit: int, step: int) -> int:
    """How many words from ``a`` and from ``b`` on are equal, going by ``step``; ``limit`` at most."""
    done, block = 0, 16
    while done < limit:
        n = min(block, limit - done)
        if step > 0:
            differ = np.flatnonzero(words[a + done : a + done + n] != words[b + done : b + done + n])
        else:
            differ = np.flatnonzero((words[a - done - n + 1 : a - done + 1] != words[b - done - n + 1 : b - done + 1])[::-1])
        if len(differ):
            return done + int(differ[0])
        done, block = done + n, 2 * block
    return limit


def word_runs(words: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, int, int]]:
    """All runs of some texts as (row, start, length, period), by row, start and period.

    ``start`` counts from the first word of all texts.
    """
    runs = []
    if not len(words):
        return runs
    ends = np.cumsum(np.bincount(rows))
    begins = ends - np.bincount(rows)
    for places, lags in _seeds(words, rows):
        covered: dict[int, int] = {}  # per lag, the first place that no extension has reached
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        # a seed right after another of its lag lies in the same run
        fresh = np.r_[True, (places[1:] != places[:-1] + 1) | (lags[1:] != lags[:-1])][: len(places)]
        for place, lag in zip(places[fresh].tolist(), lags[fresh].tolist(), strict=True):
            if place < covered.get(lag, 0):
                continue
            row = int(rows[place])
            ahead = _equal_stretch(words, place, place + lag, int(ends[row]) - place - lag, 1)
            back = _equal_stretch(words, place - 1, place + lag - 1, place - int(begins[row]), -1)
            covered[lag] = place + ahead
            start, length = place - back, back + ahead + lag
            if length >= max(MIN_WORDS, MIN_EXPONENT * lag):
                runs.append((row, start, length, lag))
    return sorted(runs, key=lambda r: (r[0], r[1], r[3]))


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """The run with the most periods; ties go to the smallest start, then period."""
    return max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))


def _collapse(text: bytes, runs: list[tuple[int, int, int]]) -> str:
    """The words of a text, joined by one space, with only the first period of each run."""
    words = text.split()
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(w for w, k in zip(words, keep, strict=True) if k).decode()


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for low, high in row_slabs(offsets, SLAB):
            part = batch.slice(low, high - low)
            words, rows = word_ids(data, offsets[low : high + 1])
            begins = np.r_[0, np.cumsum(np.bincount(rows, minlength=high - low))]
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(high - low)]
            for row, start, length, period in word_runs(words, rows):
                found[row].append((start - int(begins[row]), length, period))
            texts = [data[offsets[i] : offsets[i + 1]].tobytes() for i in range(low, high)]
            collapsed = [_collapse(t, r) if r else b" ".join(t.split()).decode() for t, r in zip(texts, found, strict=True)]
            named = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs] for runs in found]
            best = [dict(zip(("start", "length", "period"), strongest(r), strict=True)) if r else None for r in found]
            yield pa.RecordBatch.from_arrays(
                [*part.drop_columns(["text"]).columns, pa.array(named, pa.list_(_RUN)), pa.array(best, _RUN), pa.array(collapsed, pa.string())],
                [*part.drop_columns(["text"]).schema.names, "runs", "strongest", "collapsed"],
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every whole text, and the text without their repeats.

    ``docs`` has doc_id and text. Words are what ASCII white space parts,
    numbered from 0. Returns, one row per input row: doc_id; runs (start,
    length and period in words, by start, then period); strongest, the run with
    the greatest length by period (ties: smallest start, then period), null
    without runs; and collapsed, the words joined by one space, without those
    that follow the first period of a run holding them. Null, empty and blank
    texts have no runs and collapse to an empty text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = "struct<start:bigint,length:bigint,period:bigint>"
    return docs.select("doc_id", "text").mapInArrow(
        _find, f"doc_id {kind}, runs array<{run}>, strongest {run}, collapsed string"
    )
