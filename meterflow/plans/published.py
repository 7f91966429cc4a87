"""What readers see after each load: layer tables by name and the daily zone dashboard.

Both follow the ingest of landed files. They are brought up to date right after
a load has replaced its months and before it is logged, so a load that is
repeated after a crash repeats them too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, LongType, StringType, StructField, StructType

from meterflow import contract as C
from meterflow.operators import transforms as T
from meterflow.plans.pipeline import LAYER_SQL_CTES, _sql_list
from meterflow.session import fresh_dir, materialize
from meterflow.sources.catalog import LAYER_SCHEMAS, publish_layers, published_warehouse
from meterflow.sources.lake import Lake
from meterflow.streaming.files import ingest_files

MONTH_FIGURES = ("dashboard", "month_figures")
ZONE_DAYS = ("dashboard", "zone_days")
_KEY = [StructField("pickup_date", DateType()), StructField("zone_id", LongType())]
_FIGURES = [StructField("trips", LongType()), StructField("revenue", DoubleType()), StructField("tips", DoubleType())]
_PICKUP_MONTH = StructField("pickup_month", StringType())
FIGURES_SCHEMA = StructType(
    [*_KEY, *_FIGURES, StructField("file_id", LongType()), _PICKUP_MONTH, StructField("batch_month", StringType())]
)
ZONE_DAYS_SCHEMA = StructType([*_KEY, *_FIGURES, StructField("file_ids", ArrayType(LongType())), _PICKUP_MONTH])


# -- layer tables by name -----------------------------------------------------


def describe_layers(spark: SparkSession) -> DataFrame:
    """Per layer table, read by its name: sorted columns, months that have rows, and rows."""

    def describe(layer: str, table: str) -> DataFrame:
        rows = spark.table(f"{layer}.{table}")
        months = rows.groupBy(C.PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n"))
        return months.agg(
            F.array_sort(F.collect_list(C.PARTITION_COLUMN)).alias("months"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        ).select(
            F.lit(layer).alias("schema_name"),
            F.lit(table).alias("table_name"),
            F.array(*[F.lit(c) for c in sorted(rows.columns)]).alias("column_names"),
            "months",
            "row_count",
        )

    return reduce(DataFrame.unionByName, [describe(*table) for table in LAYER_SCHEMAS])


def layer_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Load landed files into layer tables that SQL reads by name, and list what each holds.

    A second run over the same folder goes on with the same tables and loads
    only new files.
    """
    lake = Lake(spark, published_warehouse(spark, root) or fresh_dir(spark, "lake"))
    ingest_files(spark, root, lake.warehouse, on_load=lambda loaded, months: publish_layers(loaded, root))
    publish_layers(lake, root)  # also when no file was accepted
    return describe_layers(spark)


# -- dashboard ----------------------------------------------------------------


def refresh_zone_days(lake: Lake, loaded: dict[str, int]) -> None:
    """Bring the dashboard up to date after months were replaced.

    ``loaded`` maps each replaced batch month to its new file. Only those
    months are read from gold. What every month gives each day is stored, so
    days that several files feed are summed from small stored figures; only
    calendar months that the old or the new rows touch are written again.
    """
    if not loaded:
        return
    months = sorted(loaded)
    files = F.create_map(*[F.lit(v) for pair in loaded.items() for v in pair])
    gold = lake.read(C.GOLD_BI, T.GOLD_BI_SCHEMA).where(F.col("batch_month").isin(months))
    new = materialize(
        gold.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), F.col("pickup_locationid").alias("zone_id"), "batch_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum("tip_amount").alias("tips"),
        )
        .withColumn("file_id", F.element_at(files, F.col("batch_month")).cast("long"))
        .withColumn("pickup_month", F.date_format("pickup_date", "yyyy_MM"))
        .select(*FIGURES_SCHEMA.fieldNames()),
        "zone-days",
    )
    stored = lake.read(MONTH_FIGURES, FIGURES_SCHEMA)
    replaced = F.col("batch_month").isin(months)
    touched = stored.where(replaced).select("pickup_month").union(new.select("pickup_month")).distinct()
    touched = [r.pickup_month for r in touched.collect()]  # calendar months
    days = (
        stored.where(~replaced)
        .unionByName(new)
        .where(F.col("pickup_month").isin(touched))
        .groupBy("pickup_date", "zone_id", "pickup_month")
        .agg(
            *[F.sum(c).alias(c) for c in ("trips", "revenue", "tips")],
            F.array_sort(F.collect_set("file_id")).alias("file_ids"),
        )
    )
    # The days go first: a refresh that breaks off in between still finds what the old rows touched.
    lake.replace_months(days, ZONE_DAYS, touched, by="pickup_month")
    lake.replace_months(new, MONTH_FIGURES, months)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips, revenue and tips per pickup zone, kept current while files land."""
    lake = Lake(spark, fresh_dir(spark, "lake"))
    ingest_files(spark, root, lake.warehouse, on_load=refresh_zone_days)
    return lake.read(ZONE_DAYS, ZONE_DAYS_SCHEMA).drop("pickup_month")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect). A month holds its latest accepted file.

_LOADED_SQL_CTES = LAYER_SQL_CTES.replace(
    "SELECT c.file_id, v.batch_month FROM current_files c JOIN verdicts v USING (file_id) WHERE v.status = 'accepted'",
    "SELECT arg_max(file_id, (landed_at, file_id)) AS file_id, batch_month "
    "FROM landing_files JOIN verdicts USING (file_id) WHERE status = 'accepted' GROUP BY batch_month",
)
LAYER_CATALOG_SQL = f"WITH {_LOADED_SQL_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{layer}' AS schema_name, '{table}' AS table_name, [{_sql_list(sorted(schema.fieldNames()))}] AS column_names, "
    f"coalesce(list(DISTINCT batch_month ORDER BY batch_month), CAST([] AS VARCHAR[])) AS months, count(*) AS row_count "
    f"FROM {'bronze' if layer == 'bronze' else 'silver'}"
    for (layer, table), schema in LAYER_SCHEMAS.items()
)
DASHBOARD_REFRESH_SQL = (
    f"WITH {_LOADED_SQL_CTES}"
    + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, pickup_locationid AS zone_id, count(*) AS trips,
       sum(total_amount) AS revenue, sum(tip_amount) AS tips, list(DISTINCT file_id ORDER BY file_id) AS file_ids
FROM gold_bi JOIN accepted_batches USING (batch_month) GROUP BY 1, 2"""
)
