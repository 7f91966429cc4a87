"""Keyed item jobs: flatten documents, bulk-load items by ID, version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from meterflow.operators import items as I
from meterflow.session import fresh_dir, materialize, read_table
from meterflow.sources.item_table import ItemTable, with_repeat_changes
from meterflow.sources.lake import Lake

ITEM_QUARANTINE = ("items", "quarantine")
QUARANTINE_SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("label", StringType()),
        StructField("reason", StringType()),
    ]
)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "item_documents").select("doc_id", "loaded_at", "source", "doc")


def keyed_item_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of every parsable document, type tags unwrapped."""
    flat = I.flatten_items(_documents(spark, root))
    return flat.select("doc_id", "label", "item_id", "attributes", "attribute_count")


def quarantine_items(lake: Lake, docs: DataFrame) -> None:
    """Store rejected documents and items without an ID under the name in ``load``.

    Quarantining the same load again replaces its rows.
    """
    bad_docs = I.rejected_documents(docs).withColumn("label", F.lit(None).cast("string"))
    no_id = I.flatten_items(docs).where(F.col("item_id").isNull()).withColumn("reason", F.lit("missing_id"))
    columns = [*QUARANTINE_SCHEMA.fieldNames(), "load"]
    lake.put(bad_docs.select(*columns).unionByName(no_id.select(*columns)), ITEM_QUARANTINE, "load")


def load_items(lake: Lake, docs: DataFrame, name: str = "all") -> DataFrame:
    """Upsert the documents' items as one load and return the item table.

    Only buckets of written IDs get new files. Documents and items that
    can't load go to the quarantine table. A load that completed under the
    same name isn't applied again.
    """
    table = ItemTable(lake)
    if name not in table.loads:
        quarantine_items(lake, docs.withColumn("load", F.lit(name)))
        table.apply(I.latest_items(I.flatten_items(docs)), name)
    return table.read()


def load_items_daily(lake: Lake, docs: DataFrame) -> DataFrame:
    """Apply each waiting day's documents as a load of its own, in date order.

    A day is the calendar date of ``loaded_at``; documents without one load
    first. Days that the table already holds are skipped. The waiting items are
    written into one folder per day, each with what it changes of the day before
    that wrote it last; only its first write is compared with the stored table.
    One row per day applied: what it inserted, replaced and wrote without a
    change, and the items held after it.
    """
    table = ItemTable(lake)
    day = F.to_date("loaded_at")
    name = F.coalesce(day.cast("string"), F.lit("0-undated"))
    waiting = docs.withColumns({"load_date": day, "load": name}).where(~F.col("load").isin(table.loads))
    quarantine_items(lake, waiting)

    parsed = fresh_dir(lake.spark, "item-writes")
    latest = with_repeat_changes(I.latest_items(I.flatten_items(waiting), by=["load"]))
    latest.write.partitionBy("load").parquet(parsed)
    writes = lake.spark.read.schema(latest.schema).parquet(parsed)
    bucket = table.bucket_of("item_id")
    touched: dict[str, dict[int, int]] = {}
    for r in writes.groupBy("load", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("items")).collect():
        touched.setdefault(r.load, {})[r.bucket] = r["items"]

    per_day = waiting.groupBy("load", "load_date").agg(F.count(F.lit(1)).alias("documents"))
    days = sorted(per_day.collect(), key=lambda r: r.load)  # one row per day
    per_day = lake.spark.createDataFrame(days, per_day.schema)
    changes = ("inserted", "replaced", "unchanged")
    if not days:
        return per_day.select("load_date", "documents", *[F.lit(0).cast("long").alias(c) for c in (*changes, "items_after")])

    before = table.parts()
    held = table.read().count() if before else 0
    for load in (r.load for r in days):
        # one folder per day: a load reads its own writes only
        own = lake.spark.read.schema(latest.drop("load").schema).parquet(f"{parsed}/load={load}") if load in touched else (
            latest.drop("load").limit(0)
        )
        table.apply(own, load, touched.get(load, {}), before)

    report = per_day.join(table.changes([r.load for r in days]), "load", "left").fillna(0, list(changes))
    so_far = F.sum("inserted").over(Window.orderBy("load").rowsBetween(Window.unboundedPreceding, 0))
    return report.select("load_date", "documents", *changes, (F.lit(held) + so_far).cast("long").alias("items_after"))


def keyed_item_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    """Apply all documents to an empty item table, one day at a time, and report each day's changes."""
    return load_items_daily(Lake(spark, fresh_dir(spark, "items")), _documents(spark, root))


def keyed_item_load(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load every document into an empty item table keyed by ID."""
    lake = Lake(spark, fresh_dir(spark, "items"))
    return load_items(lake, _documents(spark, root))


def keyed_item_history(spark: SparkSession, root: str) -> DataFrame:
    """Slowly changing history: one row per version of each ID with validity.

    The ordered steps read the writes several times, so these are parsed once and stored.
    """
    return I.item_history(materialize(I.flatten_items(_documents(spark, root)), "item-writes"))


def keyed_item_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Documents and items the keyed load rejects: null, unparsable or without an ID."""
    lake = Lake(spark, fresh_dir(spark, "items"))
    load_items(lake, _documents(spark, root))
    return lake.read(ITEM_QUARANTINE, QUARANTINE_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the view item_documents.

KEYED_ITEM_DAILY_LOADS_SQL = """
WITH docs AS (
    SELECT doc_id, loaded_at, CAST(loaded_at AS DATE) AS load_date,
           CASE WHEN json_valid(doc) THEN CAST(doc AS JSON) END AS doc
    FROM item_documents
),
labels AS (SELECT doc_id, loaded_at, load_date, doc, unnest(json_keys(doc)) AS label FROM docs WHERE doc IS NOT NULL),
tagged AS (SELECT *, json_extract(doc, '$."' || label || '"') AS item FROM labels),
attributes AS (
    SELECT doc_id, loaded_at, load_date, label, item, unnest(json_keys(item)) AS name FROM tagged
),
valued AS (
    SELECT doc_id, loaded_at, load_date, label, name,
           json_extract_string(json_extract(item, '$."' || name || '"'), '$.*')[1] AS value
    FROM attributes
),
items AS (
    SELECT doc_id, loaded_at, load_date, label, max(value) FILTER (WHERE name = 'ID') AS item_id,
           list({'name': name, 'value': value} ORDER BY name) AS attributes
    FROM valued GROUP BY ALL
),
daily AS (
    SELECT load_date, item_id, arg_max(attributes, (loaded_at, doc_id,
           coalesce(TRY_CAST(regexp_extract(label, '(\\d+)$', 1) AS BIGINT), -1), label)) AS attributes
    FROM items WHERE item_id IS NOT NULL GROUP BY load_date, item_id
),
compared AS (
    SELECT load_date, attributes, lag(attributes) OVER (PARTITION BY item_id ORDER BY load_date) AS held FROM daily
),
changes AS (
    SELECT load_date, count(*) FILTER (WHERE held IS NULL) AS inserted,
           count(*) FILTER (WHERE held IS NOT NULL AND held IS DISTINCT FROM attributes) AS replaced,
           count(*) FILTER (WHERE held IS NOT DISTINCT FROM attributes) AS unchanged
    FROM compared GROUP BY load_date
),
loads AS (SELECT load_date, count(*) AS documents FROM docs GROUP BY load_date)
SELECT load_date, documents, coalesce(inserted, 0) AS inserted, coalesce(replaced, 0) AS replaced,
       coalesce(unchanged, 0) AS unchanged,
       CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY load_date) AS BIGINT) AS items_after
FROM loads LEFT JOIN changes USING (load_date)"""
