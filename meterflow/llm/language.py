"""Recognising a text's language by how well known text explains it.

A suffix automaton of labelled text per language reads a document and always
takes the longest piece that occurs in that text, then starts the next piece.
A language that explains the document needs few pieces. Piece counts are
weighted by the bits it takes to point into the language's text, which makes
them a cross entropy and languages with less text comparable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from meterflow.llm.buffers import row_slabs, text_buffer
from meterflow.llm.storage import documents
from meterflow.llm.workers import kept_model
from meterflow.operators.ranking import top_n_per_group

# The sample of labelled text behind each automaton: excerpts and their length.
EXCERPTS, EXCERPT_CHARS = 24, 800
# Texts are read in stretches of so many bytes, all stretches side by side.
STRETCH = 256
SLAB = 1 << 18
UNKNOWN = "und"


def _letters_only(data: np.ndarray) -> np.ndarray:
    """Bytes of lower-case letters; everything else in ASCII becomes a space."""
    keep = (data >= 128) | ((data >= 97) & (data <= 122))
    return np.where(keep, data, 32).astype(np.uint8)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of a text."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = new
            at = link[at]
        if at >= 0:
            to = steps[at][byte]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(steps)
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = twin
                while at >= 0 and steps[at].get(byte) == to:
                    steps[at][byte] = twin
                    at = link[at]
        last = new
    return steps


class PhraseReader:
    """Counts the longest-match pieces of texts for all languages at once."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        texts = [_letters_only(np.frombuffer(samples[k], np.uint8)).tobytes() for k in self.languages]
        used = sorted(set(b"".join(texts)))
        # class 0 ends a stretch, class 1 is a byte no language has
        self.classes = np.ones(256, np.int64)
        self.classes[used] = np.arange(len(used)) + 2
        width = len(used) + 2
        tables, self.roots, base = [], [], 0
        for text in texts:
            steps = suffix_automaton(text)
            table = np.full((len(steps), width), -1, np.int32)
            for state, to in enumerate(steps):
                table[state, self.classes[list(to)]] = list(to.values())
            # no way on: a piece ends, and the byte starts the next one
            ends = table < 0
            table = np.where(ends, np.maximum(table[0], 0), table)
            ends[:, 0] = False
            # 32 bits hold every entry of the bounded samples, in half the memory
            tables.append((((table + base) * width << 1) | ends).astype(np.int32))
            self.roots.append(base * width)
            base += len(steps)
        self.table = np.concatenate(tables).reshape(-1) if tables else np.zeros(0, np.int32)
        self.bits = np.array([np.log2(len(t) + 2) for t in texts])

    def entropies(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits per byte of each text under each language; texts can't be empty."""
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        size = np.diff(offsets)
        stretches = -(-size // STRETCH)
        row = np.repeat(np.arange(len(size)), stretches)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        begin = offsets[row] + nth * STRETCH
        length = np.minimum(STRETCH, offsets[row + 1] - begin)
        order = np.argsort(-length, kind="stable")
        row, begin, length = row[order], begin[order], length[order]
        data = self.classes[_letters_only(data)]
        state = np.repeat(np.array(self.roots)[:, None], len(row), 1)
        pieces = np.ones(state.shape, np.int64)
        for k in range(int(length[0])):
            live = int(np.searchsorted(-length, -k, "left"))
            step = self.table[state[:, :live] + data[begin[:live] + k]]
            pieces[:, :live] += step & 1
            state[:, :live] = step >> 1
        counts = np.array([np.bincount(row, p, len(size)) for p in pieces])
        return counts.T * self.bits / size[:, None]


def labelled_samples(labelled: DataFrame) -> dict[str, bytes]:
    """A bounded sample of text per language: excerpts of ``EXCERPTS`` different texts.

    ``labelled`` has text and lang. Which texts, and where in them the excerpt
    lies, follows from a hash of the text, so it doesn't depend on how rows are
    spread, and copies of a text count once.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").withColumn("place", F.xxhash64("text"))
    chosen = top_n_per_group(rows.select("lang", "place").distinct(), ["lang"], [F.col("place")], EXCERPTS).collect()
    begin = F.pmod("place", F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1).cast("int") + 1
    excerpt = F.lower(F.substr("text", begin, F.lit(EXCERPT_CHARS)))
    rows = rows.where(F.col("place").isin([r.place for r in chosen])).groupBy("lang", "place").agg(F.min(excerpt).alias("excerpt"))
    samples: dict[str, bytes] = {}
    for r in sorted(rows.collect(), key=lambda r: (r.lang, r.place)):
        samples[r.lang] = samples.get(r.lang, b"") + r.excerpt.encode() + b" "
    return samples


def recognise_language(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """The language of every whole text, from texts alone.

    ``docs`` has text and any other columns. Returns doc (the row as it was),
    lang_pred and score: how much fewer bits the best language needs than the
    next one, from 0 to 1. Texts that are null or have no letter, and all texts
    when no language was learned, give ``und`` and 0.
    """
    key = str(hash(tuple(sorted(samples.items()))))
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = kept_model("languages", key, lambda: PhraseReader(shared.value))
        for letters in texts:
            data, offsets = text_buffer(letters)
            best, score = np.full(len(letters), -1), np.zeros(len(letters))
            for low, high in row_slabs(offsets, SLAB) if reader.languages else ():
                some = low + np.flatnonzero(np.diff(offsets[low : high + 1]))
                if len(some):
                    bits = reader.entropies(data, offsets[np.r_[some, high]])
                    order = np.sort(bits, 1)
                    best[some] = bits.argmin(1)
                    score[some] = 1 - order[:, 0] / order[:, 1] if bits.shape[1] > 1 else 1.0
            names = pa.array([*reader.languages, UNKNOWN]).take(pa.array(best % (len(reader.languages) + 1)))
            yield pa.StructArray.from_arrays([names, pa.array(score)], ["lang_pred", "score"])

    # Only the letters go to Python. A deterministic function would run again in every filter on its result.
    read = arrow_udf(run, "lang_pred string, score double").asNondeterministic()
    letters = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), read(letters).alias("found"))
    return rows.select("doc", "found.lang_pred", "found.score")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold by the CRC-32 of its id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, root)
    samples = labelled_samples(docs.where(fold(docs["doc_id"], 5) != 0))
    return recognise_language(docs, samples).select(
        "doc.doc_id", (fold(F.col("doc.doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score"
    )
