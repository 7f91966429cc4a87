"""Audits of the layers: reloads, drops, duplicates, anomalies, mismatches.

All of them are aggregations or filters over bronze, silver or gold. Bags
stay bags: equal rows are legal trips, so nothing here removes rows from a
layer; grouping on all columns treats null as equal to null and NaN as
equal to NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow import contract as C
from meterflow.functions.columns import month_start, seconds_between
from meterflow.operators import transforms as T
from meterflow.plans.pipeline import LAYER_SQL_CTES, TripPipeline
from meterflow.session import even_tasks
from meterflow.sources.landing import Landing

# ---------------------------------------------------------------------------
# re-issued months


def reload_diff(landing: Landing, month: str) -> DataFrame:
    """Bag difference between a month's latest file and the file landed before it.

    One row per distinct row whose copy count differs: 'added' when the newer
    file has more copies, 'removed' when fewer, with the absolute difference.
    """
    # The manifest rows of one month are a handful, so a global window is fine.
    age = F.row_number().over(Window.orderBy(F.col("landed_at").desc(), F.col("file_id").desc()))
    files = (
        landing.manifest.where(F.col("file_month") == month)
        .select("file_id", age.alias("_age"))
        .where(F.col("_age") <= 2)
    )
    labelled = landing.trips.join(landing.small(files), "file_id")
    if files.where(F.col("_age") == 2).isEmpty():
        labelled = labelled.limit(0)
    diff = labelled.groupBy(*C.TRIP_COLUMNS).agg(
        (F.count_if(F.col("_age") == 1) - F.count_if(F.col("_age") == 2)).alias("_d")
    )
    return diff.where(F.col("_d") != 0).select(
        *C.TRIP_COLUMNS,
        F.when(F.col("_d") > 0, "added").otherwise("removed").alias("change"),
        F.abs("_d").cast("long").alias("copies"),
    )


def month_reload_diff(spark: SparkSession, root: str, month: str = "2022-05") -> DataFrame:
    """Rows a re-issued month's newer file added or removed versus the one it replaced."""
    return reload_diff(Landing.read(spark, root), month)


# ---------------------------------------------------------------------------
# silver drops


def drop_reason_counts(bronze: DataFrame) -> DataFrame:
    keep = T.silver_predicate()
    out = bronze.groupBy("batch_month").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(keep).alias("silver_rows"),
        *[F.count_if(T.fails(r)).alias(f"{r}_rows") for r in T.SILVER_REASONS],
    )
    return out.select(
        "batch_month",
        "bronze_rows",
        "silver_rows",
        (F.col("bronze_rows") - F.col("silver_rows")).alias("dropped_rows"),
        *[f"{r}_rows" for r in T.SILVER_REASONS],
    )


def silver_drop_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Per month, bronze rows kept and dropped by silver and how many fail each rule."""
    return drop_reason_counts(TripPipeline.read(spark, root).bronze())


def vendor_drop_share(bronze: DataFrame) -> DataFrame:
    out = bronze.groupBy("batch_month", "vendorid").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if(T.silver_predicate()).alias("silver_rows")
    )
    return out.withColumn("drop_share", 1 - F.col("silver_rows") / F.col("bronze_rows"))


def vendor_quality_score(spark: SparkSession, root: str) -> DataFrame:
    """Per month and vendor, the share of bronze trips silver drops."""
    return vendor_drop_share(TripPipeline.read(spark, root).bronze())


# ---------------------------------------------------------------------------
# duplicates, times and amounts


def duplicate_groups(bronze: DataFrame) -> DataFrame:
    cols = T.BRONZE_SCHEMA.fieldNames()
    return bronze.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def duplicate_trip_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal bronze rows with more than one member, with their size."""
    return duplicate_groups(even_tasks(TripPipeline.read(spark, root).bronze()))


LONG_DURATION_SECONDS = 43_200


def time_anomalies(silver: DataFrame) -> DataFrame:
    d = seconds_between("pickup_datetime", "dropoff_datetime")
    start = month_start("batch_month")
    pickup_day = F.to_date("pickup_datetime")
    outside = (pickup_day < start) | (pickup_day >= F.add_months(start, 1))
    return silver.groupBy("batch_month").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(outside).alias("outside_month_rows"),
        F.count_if(d == 0).alias("zero_duration_rows"),
        F.count_if(d < 0).alias("negative_duration_rows"),
        F.count_if(d > LONG_DURATION_SECONDS).alias("long_duration_rows"),
    )


def trip_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per month, silver trips outside the month or with zero, negative or long durations."""
    return time_anomalies(TripPipeline.read(spark, root).silver())


FARE_COMPONENTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
]


def fare_mismatches(silver: DataFrame, tolerance: float = 0.005) -> DataFrame:
    expected = F.col(FARE_COMPONENTS[0])
    for c in FARE_COMPONENTS[1:]:
        expected = expected + F.col(c)
    expected = expected + F.coalesce(F.col("ehail_fee").cast("double"), F.lit(0.0))
    out = silver.withColumn("expected_total", expected).withColumn(
        "difference", F.col("total_amount") - F.col("expected_total")
    )
    return out.where(F.abs("difference") > tolerance)


def fare_component_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Silver trips whose total differs from the sum of its components by over half a cent."""
    return fare_mismatches(TripPipeline.read(spark, root).silver())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views trip_records and landing_files.

_TRIP_COLUMN_LIST = ", ".join(C.TRIP_COLUMNS)
_BRONZE_COLUMN_LIST = ", ".join(T.BRONZE_SCHEMA.fieldNames())

SILVER_DROP_REASONS_SQL = (
    "WITH "
    + LAYER_SQL_CTES
    + """
SELECT batch_month, count(*) AS bronze_rows,
       count(*) FILTER (WHERE ok_sentinel AND ok_zone AND ok_passengers AND ok_amounts) AS silver_rows,
       count(*) FILTER (WHERE NOT (ok_sentinel AND ok_zone AND ok_passengers AND ok_amounts)) AS dropped_rows,
       count(*) FILTER (WHERE NOT ok_sentinel) AS sentinel_rows,
       count(*) FILTER (WHERE NOT ok_zone) AS zone_range_rows,
       count(*) FILTER (WHERE NOT ok_passengers) AS passenger_count_rows,
       count(*) FILTER (WHERE NOT ok_amounts) AS negative_amount_rows
FROM silver_flags GROUP BY batch_month"""
)
VENDOR_QUALITY_SCORE_SQL = (
    "WITH "
    + LAYER_SQL_CTES
    + """
SELECT batch_month, vendorid, count(*) AS bronze_rows,
       count(*) FILTER (WHERE ok_sentinel AND ok_zone AND ok_passengers AND ok_amounts) AS silver_rows,
       1 - count(*) FILTER (WHERE ok_sentinel AND ok_zone AND ok_passengers AND ok_amounts) / count(*) AS drop_share
FROM silver_flags GROUP BY batch_month, vendorid"""
)
DUPLICATE_TRIP_GROUPS_SQL = (
    "WITH "
    + LAYER_SQL_CTES
    + f"""
SELECT {_BRONZE_COLUMN_LIST}, count(*) AS copies FROM bronze GROUP BY ALL HAVING count(*) > 1"""
)
TRIP_TIME_ANOMALIES_SQL = (
    "WITH "
    + LAYER_SQL_CTES
    + """
SELECT batch_month, count(*) AS silver_rows,
       count(*) FILTER (WHERE strftime(pickup_datetime, '%Y_%m') <> batch_month) AS outside_month_rows,
       count(*) FILTER (WHERE date_sub('second', pickup_datetime, dropoff_datetime) = 0) AS zero_duration_rows,
       count(*) FILTER (WHERE date_sub('second', pickup_datetime, dropoff_datetime) < 0) AS negative_duration_rows,
       count(*) FILTER (WHERE date_sub('second', pickup_datetime, dropoff_datetime) > 43200) AS long_duration_rows
FROM silver GROUP BY batch_month"""
)
FARE_COMPONENT_MISMATCH_SQL = (
    "WITH "
    + LAYER_SQL_CTES
    + """,
expected AS (
    SELECT *, fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
              + congestion_surcharge + coalesce(CAST(ehail_fee AS DOUBLE), 0.0) AS expected_total
    FROM silver
)
SELECT *, total_amount - expected_total AS difference FROM expected
WHERE abs(total_amount - expected_total) > 0.005"""
)
MONTH_RELOAD_DIFF_SQL = f"""
WITH files AS (
    SELECT file_id, row_number() OVER (ORDER BY landed_at DESC, file_id DESC) AS age
    FROM landing_files WHERE file_month = '2022-05'
),
diff AS (
    SELECT {_TRIP_COLUMN_LIST},
           count(*) FILTER (WHERE f.age = 1) - count(*) FILTER (WHERE f.age = 2) AS d
    FROM trip_records t JOIN files f USING (file_id)
    WHERE f.age <= 2 AND (SELECT count(*) FROM files) >= 2
    GROUP BY ALL
)
SELECT {_TRIP_COLUMN_LIST}, CASE WHEN d > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(d) AS BIGINT) AS copies
FROM diff WHERE d <> 0"""
