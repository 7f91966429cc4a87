"""Layer jobs: staging, bronze, silver, gold, monthly loads, backfills, SQL.

Jobs that build layers write them into a fresh warehouse folder under the
shared folder (``spark.checkpoint.dir``) and return the table read back, so
each call starts from empty layers and the result is what a reader of the
lake sees.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from meterflow import contract as C
from meterflow.operators import transforms as T
from meterflow.plans.loads import latest_landed_month, layer_counts, load_months, write_layers
from meterflow.plans.pipeline import LAYER_SQL_CTES, TripPipeline, _fill_sql
from meterflow.session import fresh_dir
from meterflow.sources import staging as S
from meterflow.sources.lake import Lake
from meterflow.sources.landing import Landing
from meterflow.sources.landing import month_availability as _availability

FIRST_MONTH = "2022-01"
LAST_MONTH = "2023-06"


def _fresh_lake(spark: SparkSession) -> Lake:
    return Lake(spark, fresh_dir(spark, "lake"))


def _build(spark: SparkSession, root: str) -> tuple[TripPipeline, Lake, list[str]]:
    """Write every accepted month into a fresh lake."""
    pipeline = TripPipeline.read(spark, root)
    lake = _fresh_lake(spark)
    months = [month for _, month in pipeline.accepted_list()]
    write_layers(pipeline, lake, months)
    return pipeline, lake, months


def _written(
    spark: SparkSession, root: str, table: tuple[str, str], rows: Callable[[TripPipeline], DataFrame], schema: StructType
) -> DataFrame:
    """One layer table of every accepted month, written alone and read back."""
    pipeline = TripPipeline.read(spark, root)
    lake = _fresh_lake(spark)
    lake.replace_months(rows(pipeline), table, [month for _, month in pipeline.accepted_list()])
    return lake.read(table, schema)


def bronze_accumulate(spark: SparkSession, root: str) -> DataFrame:
    """Bronze: every accepted month's rows, filled, renamed, typed and labelled."""
    return _written(spark, root, C.BRONZE, TripPipeline.bronze, T.BRONZE_SCHEMA)


def silver_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Silver: bronze rows passing every validity rule."""
    return _written(spark, root, C.SILVER, TripPipeline.silver, T.BRONZE_SCHEMA)


def gold_ai_source(spark: SparkSession, root: str) -> DataFrame:
    """Gold modelling table: silver rows unchanged."""
    return _written(spark, root, C.GOLD_AI, TripPipeline.gold_ai, T.BRONZE_SCHEMA)


def gold_bi_source(spark: SparkSession, root: str) -> DataFrame:
    """Gold reporting table: silver plus calendar parts, duration, speed, tip rate."""
    return _written(spark, root, C.GOLD_BI, TripPipeline.gold_bi, T.GOLD_BI_SCHEMA)


def gold_bi_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Reporting rows with positive durations and speeds and no infinities."""
    return TripPipeline.read(spark, root).gold_bi(corrected=True)


def silver_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows silver drops, with reasons, written to their own table."""
    pipeline = TripPipeline.read(spark, root)
    lake = _fresh_lake(spark)
    months = [month for _, month in pipeline.accepted_list()]
    lake.replace_months(T.quarantine_rows(pipeline.bronze(months)), C.SILVER_QUARANTINE, months)
    schema = StructType(T.BRONZE_SCHEMA.fields + [StructField("reasons", ArrayType(StringType()))])
    cols = [f.name for f in schema.fields]
    return lake.read(C.SILVER_QUARANTINE, schema).select(*cols)


def monthly_load(spark: SparkSession, root: str, month: str | None = None, staging_url: str | None = None) -> DataFrame:
    """Load one month end to end into empty layers; defaults to the newest landed month."""
    pipeline = TripPipeline.read(spark, root)
    month = month or latest_landed_month(pipeline)
    pipeline = pipeline.of_month(month)
    lake = _fresh_lake(spark)
    return load_months(pipeline, lake, month, month, S.staging_url(spark, staging_url))


def backfill_months(
    spark: SparkSession, root: str, first: str = FIRST_MONTH, last: str = LAST_MONTH, staging_url: str | None = None
) -> DataFrame:
    """Load every month of a range in one job, each month validated on its own."""
    pipeline = TripPipeline.read(spark, root)
    lake = _fresh_lake(spark)
    return load_months(pipeline, lake, first, last, staging_url)


def month_availability(spark: SparkSession, root: str, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Per requested month: files landed, current file, raw rows and status."""
    return _availability(spark, Landing.read(spark, root), first, last)


def batch_preview(spark: SparkSession, root: str, month: str | None = None, n: int = 5) -> DataFrame:
    """First ``n`` rows of a month's current batch in a fixed order (schema only for 0)."""
    pipeline = TripPipeline.read(spark, root)
    month = month or latest_landed_month(pipeline)
    # at most one file per month, pushed into the scan
    current = pipeline.landing.current_files().where(F.col("file_month") == month).select("file_id").collect()
    rows = pipeline.landing.trips.where(F.col("file_id").isin([r.file_id for r in current]))
    cols = ["file_id"] + C.TRIP_COLUMNS
    order = [F.col("lpep_pickup_datetime").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in cols if c != "lpep_pickup_datetime"
    ]
    return rows.select(*cols).orderBy(*order).limit(n)


def stage_month(spark: SparkSession, root: str, month: str | None = None, staging_url: str | None = None) -> DataFrame:
    """Write one accepted month to its staging table and return the staged rows."""
    pipeline = TripPipeline.read(spark, root)
    month = month or latest_landed_month(pipeline)
    pipeline = pipeline.of_month(month)
    if not pipeline.accepted_list():
        return pipeline.staged(month)  # no rows; what an earlier run staged stays as it is
    url = S.staging_url(spark, staging_url)
    table = C.staging_table_name(month)
    S.stage_replace(pipeline.staged(month), url, table)
    return S.scan_staged(spark, url, table)


def _stage_all(spark: SparkSession, root: str, url: str) -> TripPipeline:
    pipeline = TripPipeline.read(spark, root)
    for _, month in pipeline.accepted_list():
        file_month = month.replace("_", "-")
        S.stage_replace(pipeline.staged(file_month), url, C.staging_table_name(file_month))
    return pipeline


def staged_month_read(spark: SparkSession, root: str, month: str | None = None, staging_url: str | None = None) -> DataFrame:
    """Stage every accepted month, then read one month back with a split read."""
    url = S.staging_url(spark, staging_url)
    pipeline = _stage_all(spark, root, url)
    month = month or latest_landed_month(pipeline)
    return S.scan_staged(spark, url, C.staging_table_name(month))


def staged_months_union(spark: SparkSession, root: str, staging_url: str | None = None) -> DataFrame:
    """Stage every accepted month, then discover and read all staging tables as one."""
    url = S.staging_url(spark, staging_url)
    _stage_all(spark, root, url)
    return S.scan_all_staged(spark, url)


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded month: raw, bronze, silver and gold row counts and whether they agree."""
    pipeline, lake, months = _build(spark, root)
    raw = pipeline.batches().where(F.col("status") == "accepted").select("batch_month", "raw_rows")
    counts = layer_counts(lake, months)
    out = raw.join(counts, "batch_month", "left").fillna(0)
    consistent = (
        (F.col("raw_rows") == F.col("bronze_rows"))
        & (F.col("silver_rows") <= F.col("bronze_rows"))
        & (F.col("gold_ai_rows") == F.col("silver_rows"))
        & (F.col("gold_rows") == F.col("silver_rows"))
    )
    return out.select(
        "batch_month",
        F.col("raw_rows").cast("long"),
        F.col("bronze_rows").cast("long"),
        F.col("silver_rows").cast("long"),
        F.col("gold_ai_rows").cast("long"),
        F.col("gold_rows").cast("long").alias("gold_bi_rows"),
        consistent.alias("consistent"),
    )


def register_layers(lake: Lake) -> dict[str, str]:
    """Expose the lake's layer tables to SQL as temporary views ``layer_table``.

    Views belong to the session only: tables of the session catalog, whatever
    their names, are neither read nor changed. Returns view name -> location.
    """
    out = {}
    for table, schema in [
        (C.BRONZE, T.BRONZE_SCHEMA),
        (C.SILVER, T.BRONZE_SCHEMA),
        (C.GOLD_AI, T.BRONZE_SCHEMA),
        (C.GOLD_BI, T.GOLD_BI_SCHEMA),
    ]:
        view = "_".join(table)
        lake.read(table, schema).createOrReplaceTempView(view)
        out[view] = lake.path(table)
    return out


# Example ad hoc query: trips and revenue of one month in a chosen layer table.
LAYER_SQL_EXAMPLE = (
    "SELECT batch_month, count(*) AS trips, sum(total_amount) AS revenue "
    "FROM IDENTIFIER(:table) WHERE batch_month >= :since GROUP BY batch_month"
)


def layer_sql(
    spark: SparkSession,
    root: str,
    text: str = LAYER_SQL_EXAMPLE,
    args: dict | None = None,
) -> DataFrame:
    """Build the layers, register them, and run parameterised SQL against them."""
    _, lake, _ = _build(spark, root)
    register_layers(lake)
    return spark.sql(text, args=args or {"table": "gold_bi_source", "since": "2022_01"})


def incremental_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Pick up landed files as a stream, gate and load each; report per file."""
    from meterflow.streaming.files import ingest_files, ingest_log

    lake = _fresh_lake(spark)
    ingest_files(spark, root, lake.warehouse)
    return ingest_log(lake)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views trip_records and landing_files.

BRONZE_ACCUMULATE_SQL = "WITH " + LAYER_SQL_CTES + "\nSELECT * FROM bronze"
SILVER_CLEANED_SQL = "WITH " + LAYER_SQL_CTES + "\nSELECT * FROM silver"
GOLD_AI_SOURCE_SQL = SILVER_CLEANED_SQL
GOLD_BI_SOURCE_SQL = "WITH " + LAYER_SQL_CTES + "\nSELECT * FROM gold_bi"
GOLD_BI_CORRECTED_SQL = (
    "WITH "
    + LAYER_SQL_CTES
    + """
SELECT * EXCLUDE (trip_duration, avg_speed, tip_rate),
       -trip_duration AS trip_duration,
       CASE WHEN trip_duration <> 0 THEN trip_distance * 3600.0 / -trip_duration END AS avg_speed,
       tip_rate
FROM gold_bi"""
)
SILVER_QUARANTINE_SQL = (
    "WITH "
    + LAYER_SQL_CTES
    + """
SELECT * EXCLUDE (ok_sentinel, ok_zone, ok_passengers, ok_amounts),
       list_sort(list_concat(
           CASE WHEN ok_sentinel THEN CAST([] AS VARCHAR[]) ELSE ['sentinel'] END,
           CASE WHEN ok_zone THEN CAST([] AS VARCHAR[]) ELSE ['zone_range'] END,
           CASE WHEN ok_passengers THEN CAST([] AS VARCHAR[]) ELSE ['passenger_count'] END,
           CASE WHEN ok_amounts THEN CAST([] AS VARCHAR[]) ELSE ['negative_amount'] END)) AS reasons
FROM silver_flags WHERE NOT (ok_sentinel AND ok_zone AND ok_passengers AND ok_amounts)"""
)
MONTH_AVAILABILITY_SQL = (
    "WITH "
    + LAYER_SQL_CTES
    + """,
months AS (
    SELECT strftime(m, '%Y-%m') AS file_month
    FROM generate_series(DATE '2022-01-01', DATE '2023-06-01', INTERVAL 1 MONTH) AS g(m)
)
SELECT replace(m.file_month, '-', '_') AS batch_month,
       CAST(coalesce(c.files_landed, 0) AS BIGINT) AS files_landed,
       c.file_id,
       CAST(coalesce(f.raw_rows, 0) AS BIGINT) AS raw_rows,
       CASE WHEN c.file_id IS NULL THEN 'missing' ELSE 'available' END AS status
FROM months m LEFT JOIN current_files c USING (file_month) LEFT JOIN file_counts f USING (file_id)"""
)
BACKFILL_MONTHS_SQL = (
    "WITH "
    + LAYER_SQL_CTES
    + """,
months AS (
    SELECT strftime(m, '%Y-%m') AS file_month
    FROM generate_series(DATE '2022-01-01', DATE '2023-06-01', INTERVAL 1 MONTH) AS g(m)
),
counts AS (
    SELECT b.batch_month, count(*) AS bronze_rows,
           count(*) FILTER (WHERE ok_sentinel AND ok_zone AND ok_passengers AND ok_amounts) AS silver_rows
    FROM silver_flags b GROUP BY b.batch_month
)
SELECT replace(m.file_month, '-', '_') AS batch_month, c.file_id,
       CASE WHEN c.file_id IS NULL THEN 'missing' WHEN v.status = 'accepted' THEN 'loaded' ELSE 'rejected' END AS status,
       CAST(coalesce(f.raw_rows, 0) AS BIGINT) AS raw_rows,
       CAST(coalesce(k.bronze_rows, 0) AS BIGINT) AS bronze_rows,
       CAST(coalesce(k.silver_rows, 0) AS BIGINT) AS silver_rows,
       CAST(coalesce(k.silver_rows, 0) AS BIGINT) AS gold_rows
FROM months m LEFT JOIN current_files c USING (file_month) LEFT JOIN verdicts v USING (file_id)
     LEFT JOIN file_counts f USING (file_id) LEFT JOIN counts k ON k.batch_month = replace(m.file_month, '-', '_')"""
)
LAYER_RECONCILIATION_SQL = (
    "WITH "
    + LAYER_SQL_CTES
    + """,
counts AS (
    SELECT batch_month, count(*) AS bronze_rows,
           count(*) FILTER (WHERE ok_sentinel AND ok_zone AND ok_passengers AND ok_amounts) AS silver_rows
    FROM silver_flags GROUP BY batch_month
)
SELECT a.batch_month, CAST(f.raw_rows AS BIGINT) AS raw_rows, CAST(coalesce(k.bronze_rows, 0) AS BIGINT) AS bronze_rows,
       CAST(coalesce(k.silver_rows, 0) AS BIGINT) AS silver_rows, CAST(coalesce(k.silver_rows, 0) AS BIGINT) AS gold_ai_rows,
       CAST(coalesce(k.silver_rows, 0) AS BIGINT) AS gold_bi_rows,
       f.raw_rows = coalesce(k.bronze_rows, 0) AS consistent
FROM accepted_batches a JOIN file_counts f USING (file_id) LEFT JOIN counts k USING (batch_month)"""
)

_LATEST_MONTH_SQL = "(SELECT file_month FROM landing_files ORDER BY landed_at DESC, file_id DESC LIMIT 1)"

BATCH_PREVIEW_SQL = f"""
WITH current_file AS (
    SELECT file_id FROM (
        SELECT file_id, file_month,
               row_number() OVER (PARTITION BY file_month ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM landing_files)
    WHERE rn = 1 AND file_month = {_LATEST_MONTH_SQL}
)
SELECT file_id, {", ".join(C.TRIP_COLUMNS)} FROM trip_records WHERE file_id IN (SELECT file_id FROM current_file)
ORDER BY lpep_pickup_datetime NULLS FIRST, file_id NULLS FIRST,
         {", ".join(f"{c} NULLS FIRST" for c in C.TRIP_COLUMNS if c != "lpep_pickup_datetime")}
LIMIT 5"""

STAGE_MONTH_SQL = (
    "WITH "
    + LAYER_SQL_CTES
    + f"""
SELECT CAST(VendorID AS BIGINT) AS VendorID,
       strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
       coalesce(store_and_fwd_flag, '-999') AS store_and_fwd_flag,
       CAST({_fill_sql('RatecodeID')} AS DOUBLE) AS RatecodeID,
       CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
       CAST({_fill_sql('passenger_count')} AS DOUBLE) AS passenger_count,
       trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount,
       CAST({_fill_sql('payment_type')} AS DOUBLE) AS payment_type,
       CAST({_fill_sql('trip_type')} AS DOUBLE) AS trip_type,
       CAST({_fill_sql('congestion_surcharge')} AS DOUBLE) AS congestion_surcharge
FROM trip_records JOIN accepted_batches a USING (file_id)
WHERE a.batch_month = replace({_LATEST_MONTH_SQL}, '-', '_')"""
)

MONTHLY_LOAD_SQL = BACKFILL_MONTHS_SQL.replace(
    "SELECT strftime(m, '%Y-%m') AS file_month\n    FROM generate_series(DATE '2022-01-01', DATE '2023-06-01', INTERVAL 1 MONTH) AS g(m)",
    f"SELECT {_LATEST_MONTH_SQL} AS file_month",
)
