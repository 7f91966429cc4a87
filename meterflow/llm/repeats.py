"""Removal of long passages that occur more than once in a corpus.

Every byte covered by a ``length``-byte string that starts anywhere else, in
the same text or another, is found exactly, over all documents, by refining
suffix buckets instead of sorting every suffix:

1. Each suffix gets the identifier of its first bytes, and longer identifiers
   come from pairs of shorter ones: the bucket of ``2h`` bytes at ``p`` is the
   bucket of ``h`` bytes at ``p`` refined by the bucket at ``p + h``. Refined
   identifiers are reused for the next doubling, up to ``length`` bytes.
   Identifiers are fingerprints of content, so any task computes the
   identifier at a later offset without a lookup.
2. Only one suffix per stretch enters the shuffle. Of the q-gram buckets
   inside a window the smallest (leftmost on ties) is its anchor, and equal
   windows have equal anchors. Consecutive windows with one anchor form a
   segment, about one per 60 bytes.
3. A segment whose anchor bucket has one member holds no repeated window. If
   all members of the bucket are equal segments, all their windows repeat.
   Only the other buckets, at the edges of repeated passages, are refined
   down to single windows, with one representative for equal segments.

Fingerprints have 64 bits. Texts shorter than ``length`` bytes keep everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.buffers import BYTE_IDS, mix, same_text, text_buffer
from meterflow.llm.storage import documents, scratch, stored
from meterflow.llm.workers import in_parts

LENGTH = 200
Q = 64
SLAB = 1 << 16
_POSITION = np.uint64((1 << 20) - 1)


def _deepen(ids: np.ndarray, depth: int, to: int) -> np.ndarray:
    """Refine buckets of ``depth`` bytes to ``to`` bytes by doubling."""
    while depth < to and len(ids):
        step = min(depth, to - depth)
        ids = mix(ids[:-step], ids[step:]) if len(ids) > step else ids[:0]
        depth += step
    return ids


def _window_anchors(ids: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest identifier among ``width`` ones, leftmost on ties."""
    best = (ids & ~_POSITION) | np.arange(len(ids), dtype=np.uint64)
    seen = 1
    while seen < width:
        step = min(seen, width - seen)
        best = np.minimum(best[:-step], best[step:])
        seen += step
    return (best & _POSITION).astype(np.int64)


def _segments(length: int, q: int):
    """Map texts to their segments: anchor bucket, content fingerprint, extent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            data, offsets = text_buffer(batch.column("text"))
            sizes = np.diff(offsets)
            for low in range(int(offsets[0]), int(offsets[-1]) - length + 1, SLAB):
                slab = data[low : min(low + SLAB + length - 1, int(offsets[-1]))]
                grams = _deepen(BYTE_IDS[slab], 1, q)
                windows = _deepen(grams, q, length)
                anchors = _window_anchors(grams, length - q + 1)
                first_row = np.searchsorted(offsets, low, "right") - 1
                last_row = np.searchsorted(offsets, low + len(slab), "left")
                # a window that crosses the end of its text is none
                inside = np.zeros(len(windows) + 1, np.int32)
                begin = np.clip(offsets[first_row:last_row] - low, 0, len(windows))
                end = np.clip(offsets[first_row:last_row] + sizes[first_row:last_row] - length + 1 - low, 0, len(windows))
                some = end > begin
                np.add.at(inside, begin[some], 1)
                np.add.at(inside, end[some], -1)
                at = np.flatnonzero(np.cumsum(inside[:-1]))
                if not len(at):
                    continue
                own = anchors[at]
                first = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)])
                start, stop = at[first], at[np.r_[first[1:], len(at)] - 1]
                count = stop - start + 1
                content = mix(mix(windows[start], windows[stop]), count.astype(np.uint64))
                row = np.searchsorted(offsets, low + start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row)),
                        batch.column("text_key").take(pa.array(row)),
                        pa.array(low + start - offsets[row]),
                        pa.array(count.astype(np.int32)),
                        pa.array(grams[own[first]].view(np.int64)),
                        pa.array(content.view(np.int64)),
                    ],
                    ["doc_id", "text_key", "start", "count", "bucket", "content"],
                )

    return run


def _window_ids(length: int):
    """Map the bytes of segments to the identifiers of their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("bytes"))
            for low in range(0, len(batch), 256):
                part = offsets[low : low + 257]
                ids = _deepen(BYTE_IDS[data[part[0] : part[-1]]], 1, length)
                # each segment of c windows has c + length - 1 bytes
                counts = np.diff(part) - length + 1
                ends = np.cumsum(counts)
                at = np.arange(ends[-1]) + np.repeat(part[:-1] - part[0] - (ends - counts), counts)
                values = pa.array(ids[at].view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), values)
                keys = [batch.column(c).slice(low, 256) for c in ("doc_id", "text_key", "start", "single")]
                yield pa.RecordBatch.from_arrays([*keys, lists], ["doc_id", "text_key", "start", "single", "windows"])

    return run


def _cut(length: int, whole_characters: bool):
    """Map rows with their repeated windows to the bytes kept and the runs removed."""
    spans_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            data, offsets = text_buffer(batch.column("doc").field("text"))
            found = batch.column("found")
            start, count = (found.flatten().field(f).to_numpy() for f in ("start", "count"))
            edges = np.r_[0, np.cumsum(found.value_lengths().fill_null(0).to_numpy())]
            kept, spans = [], []
            for i in range(len(batch)):
                text = data[offsets[i] : offsets[i + 1]]
                own = slice(edges[i], edges[i + 1])
                runs = _runs(start[own], start[own] + count[own] - 1 + length)
                if whole_characters:
                    runs = [r for r in (_inside_characters(text, *r) for r in runs) if r[0] < r[1]]
                pieces, at = [], 0
                for begin, end in runs:
                    pieces.append(text[at:begin])
                    at = end
                kept.append(np.concatenate([*pieces, text[at:]]).tobytes() if pieces else text.tobytes())
                spans.append([{"begin": int(b), "end": int(e)} for b, e in runs])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(kept, pa.binary()), pa.array(spans, spans_type)], ["doc", "kept", "spans"]
            )

    return run


def _runs(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge byte ranges into disjoint, ordered ones."""
    if not len(begin):
        return np.zeros((0, 2), np.int64)
    order = np.argsort(begin)
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.r_[True, begin[1:] > reach[:-1]])
    return np.c_[begin[first], reach[np.r_[first[1:], len(begin)] - 1]]


def _inside_characters(text: np.ndarray, begin: int, end: int) -> tuple[int, int]:
    """Shrink a byte range to the whole UTF-8 characters in it."""
    while begin < end and text[begin] & 0xC0 == 0x80:
        begin += 1
    while begin < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return begin, end


def repeated_windows(docs: DataFrame, length: int = LENGTH, q: int = Q) -> DataFrame:
    """Where ``length``-byte strings start that also start elsewhere.

    ``docs`` has doc_id and text. Returns doc_id, text_key (a fingerprint of
    the text, so repeated ids stay apart), start and count: the windows from
    ``start`` to ``start + count - 1`` occur at least twice.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).where(F.octet_length("text") >= length)
    where = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key bigint, start bigint"
    spark = docs.sparkSession
    with scratch(spark) as keep:
        with scratch(spark) as keep_briefly:
            segments = keep_briefly(
                texts.mapInArrow(_segments(length, q), f"{where}, count int, bucket bigint, content bigint")
            )
            # stored, so that the join below can split a bucket with many members
            shared = keep_briefly(
                segments.groupBy("bucket")
                .agg(F.count("*").alias("n"), F.min("content").alias("least"), F.max("content").alias("most"))
                .where("n > 1")
                .select("bucket", (F.col("least") != F.col("most")).alias("mixed"))
            )
            members = keep(segments.join(shared, "bucket").drop("bucket"))
        whole = members.where("NOT mixed").select("doc_id", "text_key", "start", "count")

        mixed = members.where("mixed")
        classes = keep(
            mixed.groupBy("content").agg(
                F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "start", "count")).alias("one")
            )
        )
        equal = mixed.join(classes.where("n > 1").select("content"), "content").select(*whole.columns)

        wanted = (
            classes.select("one.*", (F.col("n") == 1).alias("single"))
            .groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct("start", "count", "single")).alias("wanted"))
        )
        pieces = (
            same_text(texts, wanted, "inner")
            .select("doc_id", "text_key", F.col("text").cast("binary").alias("bytes"), F.explode("wanted").alias("w"))
            .select(
                "doc_id",
                "text_key",
                "w.start",
                "w.single",
                F.expr(f"substring(bytes, int(w.start) + 1, w.count + {length} - 1)").alias("bytes"),
            )
        )
        edges = keep(pieces.mapInArrow(_window_ids(length), f"{where}, single boolean, windows array<bigint>"))
        again = keep(
            edges.select(F.explode("windows").alias("window"))
            .groupBy("window")
            .agg(F.count("*").alias("n"))
            .where("n > 1")
            .select("window")
        )
        single = (
            edges.where("single")
            .select("doc_id", "text_key", "start", F.posexplode("windows").alias("at", "window"))
            .join(again, "window")
            .select("doc_id", "text_key", (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("count"))
        )
        return stored(whole.unionByName(equal).unionByName(single), "repeated-windows")


def cut_repeats(docs: DataFrame, length: int = LENGTH, q: int = Q, whole_characters: bool = False) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that occurs elsewhere.

    ``docs`` has doc_id, text and any other columns. One row comes back per
    input row: doc (the row as it was), kept (the remaining bytes) and spans
    (the maximal removed byte runs). A null text counts as empty. Repeated
    rows repeat each other's text, so both lose what is long enough. With
    ``whole_characters`` runs shrink to whole characters and kept is UTF-8.
    """
    found = (
        repeated_windows(docs, length, q)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "count")).alias("found"))
    )
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "doc_id", F.xxhash64("text").alias("text_key"))
    doc = docs.schema.simpleString()
    return (
        same_text(rows, found, "left")
        .select("doc", "found")
        .mapInArrow(
            _cut(length, whole_characters), f"doc {doc}, kept binary, spans array<struct<begin:bigint,end:bigint>>"
        )
    )


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and passages that repeats of 200 bytes or more take from each document."""
    cut = cut_repeats(documents(spark, root))
    return cut.select(
        "doc.doc_id",
        F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.begin)").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
