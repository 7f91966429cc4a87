"""Column profiles stored per landed file, merged for any range of months.

A file is profiled once, in one pass over its rows. Its profile holds counts,
extremes and a quantile sketch per numeric column; sketches merge without
losing accuracy, so any range of months is answered from the stored profiles
and never from the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from meterflow import contract as C
from meterflow.session import fresh_dir
from meterflow.sources.lake import Lake
from meterflow.sources.landing import Landing

PROFILES = ("validation", "column_profiles")
PROFILE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_month", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("column_name", StringType()),
        StructField("row_count", LongType()),
        StructField("missing_count", LongType()),
        StructField("min_value", DoubleType()),
        StructField("max_value", DoubleType()),
        StructField("sketch", BinaryType()),
    ]
)
# Values kept per sketch level. The rank error shrinks with it: about 0.3 % at 1,000.
SKETCH_SIZE = 1000
QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}


def file_profiles(files: DataFrame, trips: DataFrame) -> DataFrame:
    """One profile per file and numeric column; files without rows have counts of 0.

    Nulls and NaN are counted as missing and left out of everything else.
    """
    aggregates = [F.count(F.lit(1)).alias("rows")]
    for c in C.NUMERIC_COLUMNS:
        value = F.nullif(F.col(c).cast("double"), F.lit(float("nan")))
        aggregates += [
            F.count(value).alias(f"{c}_n"),
            F.min(value).alias(f"{c}_min"),
            F.max(value).alias(f"{c}_max"),
            F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias(f"{c}_sketch"),
        ]
    profiles = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce("rows", F.lit(0)).alias("row_count"),
            F.coalesce(F.col("rows") - F.col(f"{c}_n"), F.lit(0)).alias("missing_count"),
            F.col(f"{c}_min").alias("min_value"),
            F.col(f"{c}_max").alias("max_value"),
            F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_sketch")).alias("sketch"),
        )
        for c in C.NUMERIC_COLUMNS
    ]
    measured = trips.groupBy("file_id").agg(*aggregates)
    return files.join(measured, "file_id", "left").select(
        "file_id", "file_month", "landed_at", F.inline(F.array(*profiles))
    )


def profile_new_files(lake: Lake, landing: Landing) -> list[int]:
    """Profile the landed files that have no stored profile yet; returns their ids."""
    known = lake.read(PROFILES, PROFILE_SCHEMA).select("file_id").distinct()
    new = [r.file_id for r in landing.manifest.select("file_id").join(known, "file_id", "left_anti").collect()]
    if new:
        own = F.col("file_id").isin(new)  # reaches the scan of the trips
        lake.put(file_profiles(landing.manifest.where(own), landing.trips.where(own)), PROFILES, "file_id")
    return new


def profile_range(lake: Lake, first: str, last: str) -> DataFrame:
    """Profile of every numeric column over the months ``first`` to ``last`` ('YYYY-MM').

    Each month counts with its latest-landed file. Quantiles are values that
    occur, within 1 % of the stated rank. Without values they are null.
    """
    stored = lake.read(PROFILES, PROFILE_SCHEMA).where(F.col("file_month").between(first, last))
    latest = stored.groupBy("file_month").agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
    merged = (
        stored.join(latest, ["file_month", "file_id"], "left_semi")
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("missing_count").alias("missing_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"),
        )
    )
    columns = lake.spark.range(1).select(F.explode(F.array(*map(F.lit, C.NUMERIC_COLUMNS))).alias("column_name"))
    has_values = F.col("min_value").isNotNull()
    return columns.join(merged, "column_name", "left").select(
        "column_name",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("missing_count", F.lit(0)).alias("missing_count"),
        "min_value",
        "max_value",
        *[
            F.when(has_values, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(name)
            for name, p in QUANTILES.items()
        ],
    )


def column_profile_range(spark: SparkSession, root: str, first: str = "2022-01", last: str = "2023-06") -> DataFrame:
    """Profile every landed file once, then answer a range of months from the stored profiles."""
    lake = Lake(spark, fresh_dir(spark, "lake"))
    profile_new_files(lake, Landing.read(spark, root))
    return profile_range(lake, first, last)
