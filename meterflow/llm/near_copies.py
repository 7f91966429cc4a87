"""Near copies of texts by weighted dart signatures.

Each shingle of five words owns a region as wide as the number of times it
occurs in the text. Hashed darts land in every region at random times, the
same for all texts that hold the region, and each dart hits one of K
coordinates. The earliest dart per coordinate is the signature: two texts
agree in a coordinate with a probability equal to their weighted Jaccard
similarity. All darts of a text come from one pass over its shingles, however
long the signature is.

Texts that agree in all coordinates of a band share a bucket. The first pass
looks at a few bands and compares each member with three others of its bucket,
first of all the one with most company over all buckets: the original of many
edited copies, which may be similar to it only. This joins most of a large
group into one class. The second pass looks at all bands and leaves out no two
texts that share a bucket and are still in different classes. Small buckets are
expanded into pairs. Texts in larger ones are paired by their rarest shingles,
which finds all similar texts but doesn't pair a family that has only a
template in common. A comparison first uses whole signatures; only where these
leave a doubt about the threshold are the shingles compared. Exact copies enter
once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.buffers import mix, row_slabs, same_text, shingle_ids, text_buffer, word_ids
from meterflow.llm.links import connected_components
from meterflow.llm.storage import documents, scratch, stored
from meterflow.llm.workers import in_parts

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
# Bands of the first pass. Similar texts rarely differ in all of them, and what
# they miss is left to the second pass.
FIRST_BANDS = 4
# Members of a bucket that is expanded into all pairs.
SMALL_BUCKET = 8
SLAB = 1 << 18
# Signatures settle a comparison that is this far from the threshold: over
# four standard deviations of the share of equal coordinates.
DOUBT = 0.15


def dart_signatures(shingles: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """The earliest dart in each of ``size`` coordinates for every row's shingles.

    A value holds the time of the dart in its upper half and the dart's hash in
    the lower one. Rows without a shingle get the largest value everywhere.
    """
    order = np.argsort(mix(shingles, rows.astype(np.uint64)), kind="stable")
    shingles, rows = shingles[order], rows[order]
    fresh = np.r_[True, (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])]
    first = np.flatnonzero(fresh)
    nth = np.arange(len(rows)) - np.repeat(first, np.diff(np.r_[first, len(rows)]))
    regions = mix(shingles, nth.astype(np.uint64))  # one unit of width each
    weight = np.bincount(rows, minlength=n_rows)
    signatures = np.full((n_rows, size), np.iinfo(np.uint64).max, np.uint64)
    open_rows = weight > 0
    # enough darts that all coordinates are hit in most rows; the others go on
    until = size * (np.log(size) + 2) / np.maximum(weight, 1)
    while open_rows.any():
        use = open_rows[rows]
        region, row, time = regions[use], rows[use], np.zeros(int(use.sum()))
        flat = signatures.reshape(-1)
        nth_dart = 0
        while len(region):
            nth_dart += 1
            dart = mix(region, np.full(len(region), nth_dart, np.uint64))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
            early = time <= until[row]
            region, row, time, dart = region[early], row[early], time[early], dart[early]
            aim = mix(dart, region)
            value = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            value |= aim >> np.uint64(32)
            at = row * size + ((aim & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(flat, at, value)
        open_rows &= (signatures == np.iinfo(np.uint64).max).any(1)
        until *= 2
    return signatures


def _sketch(words: int, bands: int, band_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            data, offsets = text_buffer(batch.column("text"))
            for low, high in row_slabs(offsets, SLAB):
                part = batch.slice(low, high - low)
                ids, rows = shingle_ids(*word_ids(data, offsets[low : high + 1]), words)
                some = np.unique(rows)
                if not len(some):
                    continue
                signatures = dart_signatures(ids, np.searchsorted(some, rows), len(some), bands * band_rows)
                keys = np.tile(np.arange(bands, dtype=np.uint64), (len(some), 1))
                for k in range(band_rows):
                    keys = mix(keys, signatures[:, k::band_rows])
                short = (signatures & np.uint64(0xFFFF)).astype(np.uint16)
                take = pa.array(some)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(take),
                        part.column("text_key").take(take),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(some) + 1, dtype=np.int32) * bands),
                            pa.array(keys.reshape(-1).view(np.int64)),
                        ),
                        pa.array([s.tobytes() for s in short], pa.binary()),
                    ],
                    ["doc_id", "text_key", "bands", "signature"],
                )

    return run


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map pairs of signatures to the share of equal coordinates."""
    for batch in batches:
        if len(batch):
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(len(batch), -1)
                for c in ("signature_a", "signature_b")
            )
            share = pa.array((left == right).mean(1))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), share], ["a", "b", "share"])


def weighted_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of minima over sum of maxima of the counts of two sets of shingles."""
    _, left, right = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(a[1][left], b[1][right]).sum())
    return common / max(1, int(a[1].sum() + b[1].sum()) - common)


def _shingle_lists(words: int):
    """Map texts to the sorted fingerprints of their shingles, repeats included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            data, offsets = text_buffer(batch.column("text"))
            for low, high in row_slabs(offsets, SLAB):
                ids, rows = shingle_ids(*word_ids(data, offsets[low : high + 1]), words)
                ids = ids[np.lexsort((ids, rows))]
                ends = np.cumsum(np.bincount(rows, minlength=high - low))
                lists = pa.array([part.tobytes() for part in np.split(ids, ends[:-1])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key").slice(low, high - low), lists], ["text_key", "shingles"]
                )

    return run


def _similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map pairs of shingle lists to their weighted similarity."""
    for batch in in_parts(batches):
        left, right = (
            [np.unique(np.frombuffer(v.as_buffer(), np.uint64), return_counts=True) for v in batch.column(c)]
            for c in ("shingles_a", "shingles_b")
        )
        share = pa.array([weighted_similarity(a, b) for a, b in zip(left, right, strict=True)], pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), share], ["a", "b", "share"])


def _bucket_members(distinct: DataFrame, keep) -> DataFrame:
    """Members of all buckets that hold several different texts.

    Returns node, band, bucket, size (of the bucket) and company (the sizes of
    all buckets of the node together).
    """
    members = distinct.select(F.col("text_key").alias("node"), F.posexplode("bands").alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    # what is joined by bucket is stored first, so that joins can split large buckets
    members = keep(members.join(keep(shared), "bucket"))
    return keep(members.join(keep(members.groupBy("node").agg(F.sum("size").alias("company"))), "node"))


def _small_bucket_pairs(members: DataFrame) -> DataFrame:
    """All pairs of texts of different classes that share a small bucket: a < b."""
    small = members.where(F.col("size") <= SMALL_BUCKET)
    left = small.select("bucket", F.col("node").alias("a"), F.col("root").alias("root_a"))
    right = small.select("bucket", F.col("node").alias("b"), F.col("root").alias("root_b"))
    return left.join(right, "bucket").where("a < b and root_a != root_b").select("a", "b").distinct()


def _first_pairs(members: DataFrame, keep) -> DataFrame:
    """Each text with three others of its bucket: a < b, both text fingerprints.

    ``members`` has node, bucket and company.
    """
    own = F.struct("company", "node")
    partners = members.groupBy("bucket").agg(
        F.min(own).alias("low"), F.max(own).alias("high"), F.min_by(own, F.xxhash64("node", "bucket")).alias("any")
    )
    return (
        members.join(keep(partners), "bucket")
        .select("node", F.explode(F.array("low.node", "high.node", "any.node")).alias("partner"))
        .where("node != partner")
        .select(F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b"))
        .distinct()
    )


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of a text; the nth repeat of a shingle is an element of its own."""
    for batch in in_parts(batches):
        lists = [np.frombuffer(v.as_buffer(), np.uint64) for v in batch.column("shingles")]
        size = np.array([len(v) for v in lists], np.int64)
        row, at = np.repeat(np.arange(len(size)), size), np.arange(size.sum())
        ids = np.concatenate([np.zeros(0, np.uint64), *lists])
        fresh = np.r_[True, (ids[1:] != ids[:-1]) | (row[1:] != row[:-1])][: len(ids)]
        nth = at - np.maximum.accumulate(np.where(fresh, at, 0))
        for low in range(0, len(ids), SLAB):
            part = slice(low, low + SLAB)
            take = pa.array(row[part])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node").take(take),
                    batch.column("root").take(take),
                    pa.array(size[row[part]]),
                    pa.array(mix(ids[part], nth[part].astype(np.uint64)).view(np.int64)),
                ],
                ["node", "root", "size", "element"],
            )


def _large_bucket_pairs(members: DataFrame, lists: DataFrame, similarity: float, keep) -> DataFrame:
    """All pairs of similar texts of different classes among those in large buckets: a < b.

    Elements are put in one order for all texts: first those that only one
    class has, then the rarer ones. Two texts have no more in common than what
    follows the first common element in either, and the smaller one needs a
    larger part of its own elements than the other. So only the elements that
    enough follows in the smaller text make pairs. What a whole family shares
    comes last and makes none between its texts of one size that aren't similar.
    """
    large = members.where(F.col("size") > SMALL_BUCKET)
    mixed = keep(large.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high"))
    nodes = keep(large.join(mixed.select("bucket"), "bucket").select("node", "root").distinct())
    rows = nodes.join(lists, nodes["node"] == lists["text_key"]).select("node", "root", "shingles")
    elements = keep(rows.mapInArrow(_elements, "node bigint, root bigint, size bigint, element bigint"))
    common = elements.groupBy("element").agg(
        F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    common = keep(common.where("low != high").select("element", "n"))
    # elements from this one to the end of the order
    rest = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "element"))
    # similarity = common / (sizes - common), so this much of both sizes must be common
    part = similarity / (1 + similarity)
    size = F.col("size")
    early = elements.join(common, "element").withColumn("rest", rest).where(F.col("rest") >= size * similarity - 1e-6)
    early = keep(early.select("element", "node", "root", "size", "rest"))
    # with a text of its own size or more, a text needs more in common than with a smaller one
    smaller = early.where(F.col("rest") >= 2 * part * size - 1e-6)
    left, right = (
        rows.select("element", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "root", "size", "rest")])
        for side, rows in (("a", smaller), ("b", early))
    )
    enough = F.least("rest_a", "rest_b") >= (F.col("size_a") + F.col("size_b")) * part - 1e-6
    ordered = F.struct("size_a", "node_a") < F.struct("size_b", "node_b")
    pairs = left.join(right, "element").where(ordered & (F.col("root_a") != F.col("root_b"))).where(enough)
    pairs = pairs.select(F.least("node_a", "node_b").alias("node_a"), F.greatest("node_a", "node_b").alias("node_b"))
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _with_side(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of both texts of each pair as column_a and column_b."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("text_key").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _text_links(texts: DataFrame, distinct: DataFrame, similarity: float, words: int, keep) -> DataFrame:
    """Links between similar texts (a, b), enough to join each class."""
    members = _bucket_members(distinct, keep)
    nodes = keep(members.select(F.col("node").alias("text_key")).distinct().join(distinct, "text_key"))
    shared = same_text(texts, nodes.select("doc_id", "text_key"), "left_semi").dropDuplicates(["text_key"])
    lists = keep(shared.select("text_key", "text").mapInArrow(_shingle_lists(words), "text_key bigint, shingles binary"))

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = _with_side(pairs, nodes, "signature").mapInArrow(_agreement, "a bigint, b bigint, share double")
        pairs = keep(pairs.where(F.col("share") >= similarity - DOUBT))
        doubtful = _with_side(pairs.where(F.col("share") < similarity + DOUBT), lists, "shingles")
        settled = doubtful.mapInArrow(_similarity, "a bigint, b bigint, share double")
        clear = pairs.where(F.col("share") >= similarity + DOUBT)
        return keep(clear.union(settled.where(F.col("share") >= similarity)).select("a", "b"))

    links = similar(_first_pairs(members.where(F.col("band") < FIRST_BANDS), keep))
    roots = connected_components(links)
    classes = keep(members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    rest = _small_bucket_pairs(classes).union(_large_bucket_pairs(classes, lists, similarity, keep))
    return links.union(similar(rest.distinct()))


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """The class of near copies that each document belongs to.

    ``docs`` has doc_id and text. Returns doc_id, text_key (a fingerprint of
    the text), class_id (the smallest doc_id of the class) and class_key (the
    fingerprint of that document's text), one row per input row. A document
    without a near copy is its own class. Texts without a word are near copies
    only of equal texts; null equals null. A null id is a document like others,
    and the smallest id of a class is that of its other documents if it has any.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketches = texts.mapInArrow(
        _sketch(words, BANDS, ROWS), f"doc_id {kind}, text_key bigint, bands array<bigint>, signature binary"
    )
    with scratch(docs.sparkSession) as keep:
        distinct = keep(
            sketches.groupBy("text_key").agg(
                F.min("doc_id").alias("doc_id"),
                F.first("bands").alias("bands"),
                F.first("signature").alias("signature"),
            )
        )
        roots = connected_components(_text_links(texts, distinct, similarity, words, keep))

    keys = texts.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    keys = keys.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
    keys = stored(keys.withColumn("root", F.coalesce("root", "text_key")), "text-classes")
    heads = keys.groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("head"))
    classes = keys.join(heads, "root").select(
        "text_key", F.col("head.doc_id").alias("class_id"), F.col("head.text_key").alias("class_key")
    )
    return texts.select("doc_id", "text_key").join(classes, "text_key").select(
        "doc_id", "text_key", "class_id", "class_key"
    )


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """One document of each class of near copies: the one with the smallest doc_id.

    All columns stay. Of rows that repeat both id and text, one stays.
    """
    classes = near_copy_classes(docs, similarity, words)
    heads = (
        classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_key")))
        .groupBy("doc_id", "text_key")
        .agg(F.count("*").alias("copies"))
    )
    heads = stored(heads, "class-heads")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "doc_id", F.xxhash64("text").alias("text_key"))
    once = same_text(rows, heads.where("copies = 1"), "left_semi").select("doc")
    repeated = same_text(rows, heads.where("copies > 1"), "left_semi")
    return once.union(repeated.dropDuplicates(["doc_id", "text_key"]).select("doc")).select("doc.*")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_copy_classes(documents(spark, root)).select("doc_id", "class_id")
