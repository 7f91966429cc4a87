"""The month in progress: streamed trips as gold rows until the month's file is loaded.

Provisional months are partitions of a gold table of their own. Reports read
them beside the loaded months through ``reporting_trips``, which leaves a
provisional month out from the moment its file is in bronze, so no trip counts
twice while the handover is under way.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meterflow import contract as C
from meterflow.operators import transforms as T
from meterflow.sources.lake import Lake
from meterflow.streaming.trips import TRIP_FIELDS, TripLake, stored_trips

PUBLISHED = ("gold", "provisional_batches")
PUBLISHED_SCHEMA = StructType([StructField("stream_batch", LongType()), StructField("batch_month", StringType())])
_MESSAGE_FIELDS = [StructField(n, t) for n, t in TRIP_FIELDS]
PROVISIONAL_SCHEMA = StructType(
    _MESSAGE_FIELDS
    + [StructField(C.PARTITION_COLUMN, StringType())]
    + [T.GOLD_BI_SCHEMA[c] for c in C.GOLD_BI_EXTRA_COLUMNS]
)


def provisional_rows(trips: DataFrame) -> DataFrame:
    """Streamed trips that pass silver's rules on the columns messages carry, as gold rows."""
    month = F.format_string("%04d_%02d", F.year("pickup_datetime"), F.month("pickup_datetime"))
    zones = [F.col(c).between(C.ZONE_MIN, C.ZONE_MAX) for c in ("pickup_locationid", "dropoff_locationid")]
    amounts = [
        (F.col(c) >= 0) & ~F.isnan(c) for c in ("trip_distance", "fare_amount", "tip_amount", "total_amount")
    ]
    rules = [*zones, F.col("passenger_count") > 0, F.col("payment_type") != C.SENTINEL, *amounts]
    valid = trips.where(reduce(lambda a, b: a & b, rules)).withColumn(C.PARTITION_COLUMN, month)
    return T.with_trip_figures(valid)


def loaded_months(lake: Lake, among: Iterable[str] | None = None) -> DataFrame:
    """The months that have rows in bronze, each once; with ``among`` only the partitions of those months are read."""
    months = lake.read(C.BRONZE, T.BRONZE_SCHEMA).select(C.PARTITION_COLUMN)
    if among is not None:
        months = months.where(F.col(C.PARTITION_COLUMN).isin(list(among)))
    return months.distinct()


def publish_provisional(lake: Lake, stream: TripLake) -> DataFrame:
    """Bring the provisional months up to date and return them.

    A month is written again only if the stream brought trips for it since it
    was last published, however late they are. Months whose file is loaded by
    now are emptied.
    """
    rows = provisional_rows(stored_trips(stream))
    published = {r.batch_month: r.stream_batch for r in lake.read(PUBLISHED, PUBLISHED_SCHEMA).collect()}
    newest = rows.groupBy(C.PARTITION_COLUMN).agg(F.max("batch_id").alias("stream_batch")).collect()  # one row per month
    newest = {r.batch_month: r.stream_batch for r in newest}
    loaded = {r[0] for r in loaded_months(lake, newest.keys() | published.keys()).collect()}
    changed = [m for m, batch in newest.items() if m not in loaded and published.get(m, -1) < batch]
    handed_over = [m for m, batch in published.items() if m in loaded and batch >= 0]
    own = rows.where(F.col(C.PARTITION_COLUMN).isin(changed)).select(*PROVISIONAL_SCHEMA.fieldNames())
    lake.replace_months(own, C.GOLD_PROVISIONAL, changed + handed_over)
    # a month handed over counts as never published: it comes back if its file is rolled back
    if marks := [(newest[m], m) for m in changed] + [(-1, m) for m in handed_over]:
        lake.put(lake.spark.createDataFrame(marks, PUBLISHED_SCHEMA), PUBLISHED, C.PARTITION_COLUMN)
    return lake.read(C.GOLD_PROVISIONAL, PROVISIONAL_SCHEMA)


def reporting_trips(lake: Lake) -> DataFrame:
    """Gold rows of all loaded months and, marked ``provisional``, of the months in progress.

    Columns that messages don't carry are null in provisional rows.
    """
    gold = lake.read(C.GOLD_BI, T.GOLD_BI_SCHEMA).withColumn("provisional", F.lit(False))
    current = lake.read(C.GOLD_PROVISIONAL, PROVISIONAL_SCHEMA).join(loaded_months(lake), C.PARTITION_COLUMN, "left_anti")
    return gold.unionByName(current.withColumn("provisional", F.lit(True)), allowMissingColumns=True)
