"""Document quality voted by the most similar labelled documents.

A text becomes counts of hashed byte triples, weighted by how rare each is,
and then a vector of latent meaning: its part along the main directions of a
labelled sample. The labelled vectors are broadcast, every document is
compared with all of them by blocked matrix products, and the labels of its
nearest neighbours are averaged by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.buffers import row_slabs, text_buffer
from meterflow.llm.language import fold
from meterflow.llm.storage import documents
from meterflow.session import read_table

# Labelled documents that vote; chosen by a hash of their id.
LABELLED = 3000
FEATURES = 2048
DIRECTIONS = 64
NEIGHBOURS = 15
GOOD = 0.7
SLAB = 1 << 18


def triple_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped counts of hashed byte triples per text, scaled to length 1."""
    base, n = int(offsets[0]), len(offsets) - 1
    text = data[base : int(offsets[-1])].astype(np.uint32)
    out = np.zeros((n, FEATURES), np.float32)
    if len(text) >= 3:
        code = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(2654435761) >> np.uint32(21)
        row = np.repeat(np.arange(n), np.diff(offsets))
        own = row[:-2] == row[2:]
        out += np.bincount(row[:-2][own] * FEATURES + code[own], minlength=n * FEATURES).reshape(n, FEATURES)
    np.log1p(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class Voters:
    """Labelled documents in the space of their main directions."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> Voters:
        """Weigh features by rarity and find the main directions by subspace iteration."""
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        weighted = counts * weights
        basis = np.random.default_rng(11).normal(size=(FEATURES, DIRECTIONS)).astype(np.float32)
        for _ in range(6):
            basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
        voters = cls(weights, basis, np.zeros((0, DIRECTIONS), np.float32), labels.astype(np.float32))
        voters.vectors = voters.project(counts)
        return voters

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Latent vectors of length 1."""
        out = (counts * self.weights) @ self.directions
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The labels of the nearest voters, averaged by similarity above the farthest."""
        cosine = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, cosine.shape[1])
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(cosine, near, 1)
        weight = np.maximum(weight, 0) ** 8 + 1e-6
        return (weight * self.labels[near]).sum(1) / weight.sum(1)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for low, high in row_slabs(offsets, SLAB):
            counts = triple_counts(data, offsets[low : high + 1]).astype(np.float16)
            part = batch.slice(low, high - low)
            packed = pa.array([c.tobytes() for c in counts], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("label"), packed], ["label", "counts"])


def fit_voters(docs: DataFrame, labels: DataFrame) -> Voters | None:
    """Voters from at most ``LABELLED`` labelled documents; None without any.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label (0 or 1).
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", F.col("label").cast("int"))
    chosen = chosen.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(LABELLED)
    texts = docs.where("text != ''").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("label", "text").mapInArrow(_counts, "label int, counts binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (bytes(r.counts), r.label))
    counts = np.frombuffer(b"".join(bytes(r.counts) for r in rows), np.float16).reshape(len(rows), -1)
    return Voters.fit(counts.astype(np.float32), np.array([r.label for r in rows]))


def vote_quality(docs: DataFrame, voters: Voters | None) -> DataFrame:
    """Score every whole text between 0 and 1; higher is likelier label 1.

    ``docs`` has text and any other columns. Returns doc (the row as it was)
    and score. Null and empty texts score 0, and so does everything without
    voters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("doc").field("text"))
            scores = np.zeros(len(batch))
            for low, high in row_slabs(offsets, SLAB) if shared.value else ():
                for at in range(low, high, 256):
                    part = offsets[at : min(at + 256, high) + 1]
                    scores[at : at + len(part) - 1] = shared.value.score(triple_counts(data, part))
            scores[np.diff(offsets) == 0] = 0
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(scores.clip(0, 1))], ["doc", "score"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    return rows.mapInArrow(run, f"doc {docs.schema.simpleString()}, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels."""
    docs = documents(spark, root)
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    voters = fit_voters(docs, labels.where(fold(labels["doc_id"], 4) != 2))
    return vote_quality(docs, voters).select(
        "doc.doc_id",
        (fold(F.col("doc.doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
