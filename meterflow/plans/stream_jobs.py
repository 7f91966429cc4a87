"""Stream jobs over the trip topic, each run to completion on the data present.

Every job consumes ``trip_messages`` as a stream into a fresh warehouse
folder (``trigger(availableNow=True)``), then runs its own streaming query
over the stored trips and returns the resolved result table. Rerunning a job
against the same folder and checkpoints processes only new records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType, TimestampNTZType

from meterflow import contract as C
from meterflow.plans.pipeline import LAYER_SQL_CTES, TripPipeline
from meterflow.plans.provisional import publish_provisional
from meterflow.session import fresh_dir
from meterflow.sources.lake import Lake
from meterflow.streaming import trips as S


def _ingest(spark: SparkSession, root: str, warehouse: str | None = None) -> S.TripLake:
    lake = S.TripLake(spark, warehouse or fresh_dir(spark, "stream"))
    S.trips_to_lake(S.message_stream(spark, root, "trip_messages.parquet"), lake)
    return lake


def stream_trips_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Decoded, deduplicated trips appended to the lake by a checkpointed stream."""
    return S.stored_trips(_ingest(spark, root)).drop("batch_id")


_WINDOW_SCHEMA = [StructField("window_start", TimestampNTZType()), StructField("window_end", TimestampNTZType())]


def stream_zone_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup zone in 15-minute windows, updated as late trips arrive."""
    lake = _ingest(spark, root)
    S.run_update_aggregate(lake, S.zone_window_counts(S.trip_stream(lake)), "zone_windows", ["window_start", "pickup_locationid"])
    schema = StructType(
        _WINDOW_SCHEMA
        + [StructField("pickup_locationid", LongType()), StructField("trips", LongType()), StructField("revenue", DoubleType())]
    )
    return S.latest_rows(lake, "zone_windows", schema, ["window_start", "pickup_locationid"]).select(
        "window_start", "window_end", "pickup_locationid", "trips", "revenue"
    )


def stream_sliding_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Hourly revenue per vendor in windows sliding every 15 minutes."""
    lake = _ingest(spark, root)
    S.run_update_aggregate(lake, S.sliding_vendor_revenue(S.trip_stream(lake)), "vendor_windows", ["window_start", "vendorid"])
    schema = StructType(
        _WINDOW_SCHEMA
        + [StructField("vendorid", LongType()), StructField("trips", LongType()), StructField("revenue", DoubleType())]
    )
    return S.latest_rows(lake, "vendor_windows", schema, ["window_start", "vendorid"]).select(
        "window_start", "window_end", "vendorid", "trips", "revenue"
    )


def stream_daily_vendor_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running daily trips, revenue and tips per vendor by pickup date."""
    lake = _ingest(spark, root)
    S.run_update_aggregate(lake, S.daily_vendor_totals(S.trip_stream(lake)), "daily_vendor", ["pickup_date", "vendorid"])
    schema = StructType(
        [
            StructField("pickup_date", DateType()),
            StructField("vendorid", LongType()),
            StructField("trips", LongType()),
            StructField("revenue", DoubleType()),
            StructField("tips", DoubleType()),
        ]
    )
    return S.latest_rows(lake, "daily_vendor", schema, ["pickup_date", "vendorid"])


def stream_late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Trips that reached the broker more than ten minutes after their dropoff."""
    return S.run_late_messages(_ingest(spark, root))


def stream_zone_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Pickup activity sessions per zone (gaps under 30 minutes join a session)."""
    return S.zone_sessions(S.stored_trips(_ingest(spark, root)))


def stream_trip_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score each streamed trip with the stored tip-rate model, once per trip."""
    from pyspark.ml import PipelineModel

    from meterflow.plans.models import split_months, train_tip_rate_model, trip_features

    lake = _ingest(spark, root)
    gold = TripPipeline.read(spark, root).stored().gold_bi()
    train_months, _ = split_months(gold)
    schema = StructType([StructField("trip_key", S.StringType()), StructField("predicted_tip_rate", DoubleType())])
    if not train_months:
        return spark.createDataFrame([], schema)
    path = f"{lake.warehouse}/models/tip_rate"
    train_tip_rate_model(gold, train_months).write().overwrite().save(path)
    model = PipelineModel.load(path)
    trips = S.trip_stream(lake).where(F.col("total_amount").isNotNull())
    scored = model.transform(trip_features(trips)).select(
        "trip_key", F.col("prediction").alias("predicted_tip_rate")
    )
    S.run_append(lake, scored, "trip_scores")
    return lake.read("trip_scores", schema).drop("batch_id")


def provisional_gold_month(spark: SparkSession, root: str) -> DataFrame:
    """Streamed trips as gold rows of months whose file has not been loaded yet."""
    lake = Lake(spark, fresh_dir(spark, "lake"))
    pipeline = TripPipeline.read(spark, root)
    lake.replace_months(pipeline.bronze(), C.BRONZE, [month for _, month in pipeline.accepted_list()])
    return publish_provisional(lake, _ingest(spark, root, lake.warehouse))


def trip_message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Broker records the trip stream could not decode, with partition, offset and reason.

    Tombstones (null payloads) and payloads that are not a JSON trip with a
    key and parseable pickup and dropoff times are kept here instead of being
    dropped, so they can be inspected and replayed.
    """
    lake = _ingest(spark, root)
    return lake.read("trip_quarantine", S.QUARANTINE_SCHEMA).drop("batch_id")


def stream_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Undecodable broker records per partition and reason, with the offsets to inspect."""
    return trip_message_quarantine(spark, root).groupBy("kafka_partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the view trip_messages.


def _text(field: str) -> str:
    return f"json_extract_string(msg_value, '$.{field}')"


def _wall_clock(field: str) -> str:
    return f"TRY_CAST(regexp_replace(trim({_text(field)}), 'Z$', '') AS TIMESTAMP)"


def _long(field: str) -> str:
    d = f"TRY_CAST(trim({_text(field)}) AS DOUBLE)"
    return f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END"


def _double(field: str) -> str:
    return f"TRY_CAST(trim({_text(field)}) AS DOUBLE)"


STREAM_TRIPS_SQL_CTES = f"""
objects AS (
    SELECT * FROM trip_messages
    WHERE msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
),
typed AS (
    SELECT {_text('trip_key')} AS trip_key,
           {_long('vendorid')} AS vendorid,
           {_wall_clock('pickup_datetime')} AS pickup_datetime,
           {_wall_clock('dropoff_datetime')} AS dropoff_datetime,
           {_long('pickup_locationid')} AS pickup_locationid,
           {_long('dropoff_locationid')} AS dropoff_locationid,
           {_long('passenger_count')} AS passenger_count,
           {_double('trip_distance')} AS trip_distance,
           {_double('fare_amount')} AS fare_amount,
           {_double('tip_amount')} AS tip_amount,
           {_double('total_amount')} AS total_amount,
           {_long('payment_type')} AS payment_type,
           broker_time, kafka_partition, msg_offset
    FROM objects
),
trips AS (
    SELECT * EXCLUDE (kafka_partition, msg_offset, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_key ORDER BY broker_time, kafka_partition, msg_offset) AS rn
        FROM typed
        WHERE trip_key IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL)
    WHERE rn = 1
)"""

STREAM_TRIPS_TO_LAKE_SQL = "WITH " + STREAM_TRIPS_SQL_CTES + "\nSELECT * FROM trips"
STREAM_ZONE_WINDOW_COUNTS_SQL = (
    "WITH "
    + STREAM_TRIPS_SQL_CTES
    + """
SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, pickup_datetime) + INTERVAL 15 MINUTE AS window_end,
       pickup_locationid, count(*) AS trips, sum(total_amount) AS revenue
FROM trips GROUP BY ALL"""
)
STREAM_SLIDING_REVENUE_SQL = (
    "WITH "
    + STREAM_TRIPS_SQL_CTES
    + """,
windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - INTERVAL 15 MINUTE * k AS window_start, vendorid, total_amount
    FROM trips, range(4) AS r(k)
)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, vendorid, count(*) AS trips,
       sum(total_amount) AS revenue
FROM windows GROUP BY ALL"""
)
STREAM_LATE_MESSAGES_SQL = (
    "WITH "
    + STREAM_TRIPS_SQL_CTES
    + """
SELECT * FROM (
    SELECT trip_key, pickup_locationid, dropoff_datetime, broker_time,
           date_sub('second', dropoff_datetime, broker_time) AS lateness_seconds
    FROM trips)
WHERE lateness_seconds > 600"""
)
STREAM_DAILY_VENDOR_TOTALS_SQL = (
    "WITH "
    + STREAM_TRIPS_SQL_CTES
    + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, vendorid, count(*) AS trips,
       sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM trips GROUP BY ALL"""
)
STREAM_ZONE_SESSIONS_SQL = (
    "WITH "
    + STREAM_TRIPS_SQL_CTES
    + """,
gaps AS (
    SELECT pickup_locationid, pickup_datetime,
           CASE WHEN lag(pickup_datetime) OVER w IS NULL
                  OR pickup_datetime - lag(pickup_datetime) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
    FROM trips
    WINDOW w AS (PARTITION BY pickup_locationid ORDER BY pickup_datetime)
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY pickup_locationid ORDER BY pickup_datetime
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM gaps
)
SELECT pickup_locationid, min(pickup_datetime) AS session_start,
       max(pickup_datetime) + INTERVAL 30 MINUTE AS session_end, count(*) AS trips
FROM numbered GROUP BY pickup_locationid, session"""
)
PROVISIONAL_GOLD_MONTH_SQL = (
    "WITH "
    + LAYER_SQL_CTES
    + ","
    + STREAM_TRIPS_SQL_CTES
    + """,
kept AS (
    SELECT * EXCLUDE (broker_time), strftime(pickup_datetime, '%Y_%m') AS batch_month,
           CAST(date_sub('second', dropoff_datetime, pickup_datetime) AS BIGINT) AS trip_duration
    FROM trips
    WHERE strftime(pickup_datetime, '%Y_%m') NOT IN (SELECT batch_month FROM bronze)
      AND pickup_locationid BETWEEN 1 AND 263 AND dropoff_locationid BETWEEN 1 AND 263
      AND passenger_count > 0 AND payment_type <> -999
      AND trip_distance >= 0 AND fare_amount >= 0 AND tip_amount >= 0 AND total_amount >= 0
      AND NOT isnan(trip_distance) AND NOT isnan(fare_amount) AND NOT isnan(tip_amount) AND NOT isnan(total_amount)
)
SELECT * EXCLUDE (trip_duration),
       year(dropoff_datetime) AS dropoff_year, month(dropoff_datetime) AS dropoff_month, day(dropoff_datetime) AS dropoff_day,
       year(pickup_datetime) AS pickup_year, month(pickup_datetime) AS pickup_month, day(pickup_datetime) AS pickup_day,
       trip_duration,
       CASE WHEN trip_duration <> 0 THEN trip_distance * 3600.0 / trip_duration
            WHEN trip_distance = 0 THEN 'nan'::DOUBLE ELSE 'inf'::DOUBLE END AS avg_speed,
       CASE WHEN total_amount = 0 THEN 0.0 ELSE round(tip_amount * 100.0 / total_amount * 100.0) / 100.0 END AS tip_rate
FROM kept"""
)
