"""Keyed item documents: parse, flatten, load by key, and version history.

A document is a JSON object ``label -> attribute -> {type tag: value}``.
Parsing uses ``from_json`` into nested maps, so it runs in the JVM on every
executor; a null or unparsable document parses to null and is quarantined.
Items are written by their ``ID`` attribute: a later write replaces the
whole item. Writes apply in order of ``loaded_at``, ``doc_id`` and the
number in the label (Item2 before Item10).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from meterflow.operators.sequences import chunked_lag, chunked_lead, chunked_row_number, order_struct

DOCUMENT_TYPE = MapType(StringType(), MapType(StringType(), MapType(StringType(), StringType())))
KEY_ATTRIBUTE = "ID"


def parse_documents(docs: DataFrame, column: str = "doc") -> DataFrame:
    """Add ``parsed`` (null when the text is null or not one JSON object of items).

    The text is read as the only element of an array, so anything after the
    object makes it unparsable.
    """
    text = F.concat(F.lit("["), F.col(column), F.lit("]"))
    parsed = F.from_json(text, ArrayType(DOCUMENT_TYPE), {"mode": "PERMISSIVE"})
    return docs.withColumn("parsed", F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0))))


def unwrap_tags(tagged: Column) -> Column:
    """attribute -> {tag: value} becomes attribute -> value (the tag is dropped)."""
    return F.transform_values(tagged, lambda _, v: F.try_element_at(F.map_values(v), F.lit(1)))


def flatten_items(docs: DataFrame, column: str = "doc") -> DataFrame:
    """One row per item of every parsable document.

    Columns: the document's other columns, label, label_no (the number in the
    label), item_id (the ID value, null when absent), attributes and
    attribute_count.
    """
    keep = [c for c in docs.columns if c != column]
    parsed = parse_documents(docs, column).where(F.col("parsed").isNotNull())
    items = parsed.select(*keep, F.explode("parsed").alias("label", "_tagged"))
    attrs = unwrap_tags(F.col("_tagged"))
    return items.select(
        *keep,
        "label",
        F.regexp_extract("label", r"(\d+)$", 1).try_cast("long").alias("label_no"),
        attrs.alias("attributes"),
    ).withColumns(
        {
            "item_id": F.col("attributes").getItem(KEY_ATTRIBUTE),
            "attribute_count": F.size("attributes").cast("int"),
        }
    )


def write_order() -> Column:
    return order_struct("loaded_at", "doc_id", F.coalesce("label_no", F.lit(-1)), "label")


def rejected_documents(docs: DataFrame, column: str = "doc") -> DataFrame:
    """Documents that are null or do not parse, with a reason."""
    parsed = parse_documents(docs, column)
    return parsed.where(F.col("parsed").isNull()).drop("parsed").withColumn(
        "reason", F.when(F.col(column).isNull(), "null_document").otherwise("unparsable_document")
    )


def latest_items(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The last write of every ID: item_id, attributes, doc_id, loaded_at.

    With ``by``, the last write within each value of those columns, which come
    first. ``max_by`` is a partial aggregate, so an ID written millions of
    times is reduced on every task before the shuffle.
    """
    last = items.where(F.col("item_id").isNotNull()).groupBy(*by, "item_id").agg(
        F.max_by(F.struct("attributes", "doc_id", "loaded_at"), write_order()).alias("_w")
    )
    return last.select(*by, "item_id", "_w.attributes", "_w.doc_id", "_w.loaded_at")


def item_history(items: DataFrame) -> DataFrame:
    """One row per version of each ID with its validity interval.

    A write whose attributes equal the previous write's for the same ID is
    not a new version. Ordered scans run per (ID, day of loaded_at) chunk so
    a very frequent ID is spread over many tasks.
    """
    writes = items.where(F.col("item_id").isNotNull()).select(
        "item_id",
        "attributes",
        "doc_id",
        "loaded_at",
        write_order().alias("_ord"),
        F.to_date("loaded_at").alias("_chunk"),
        F.array_sort(F.map_entries("attributes")).alias("_canon"),
    )
    with_prev = chunked_lag(writes, "item_id", "_ord", "_chunk", "_canon", "_prev")
    versions = with_prev.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_canon")))
    numbered = chunked_row_number(versions, "item_id", "_ord", "_chunk", "version")
    with_next = chunked_lead(numbered, "item_id", "_ord", "_chunk", "loaded_at", "valid_to")
    with_next = chunked_lead(with_next, "item_id", "_ord", "_chunk", "_ord", "_next")
    return with_next.select(
        "item_id",
        "version",
        "attributes",
        F.col("loaded_at").alias("valid_from"),
        "valid_to",
        F.col("_next").isNull().alias("is_current"),
        "doc_id",
    )
