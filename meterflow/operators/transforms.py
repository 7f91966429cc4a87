"""Layer transforms: staging, bronze, silver and gold.

Each is a single projection or filter over its input, so the chain from a
landed file to gold compiles to one scan, one filter and one project with no
exchange, inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from meterflow import contract as C
from meterflow.functions import columns as X

_TYPES = {"long": LongType(), "double": DoubleType(), "string": StringType(), "timestamp_ntz": TimestampNTZType()}

BRONZE_SCHEMA = StructType(
    [StructField(n, _TYPES[t]) for n, _, t in C.BRONZE_LAYOUT] + [StructField(C.PARTITION_COLUMN, StringType())]
)
GOLD_BI_SCHEMA = StructType(
    BRONZE_SCHEMA.fields
    + [StructField(n, LongType()) for n in C.GOLD_BI_EXTRA_COLUMNS[:7]]
    + [StructField("avg_speed", DoubleType()), StructField("tip_rate", DoubleType())]
)
STAGED_SCHEMA = StructType(
    [
        StructField(
            c,
            StringType()
            if c in C.TIMESTAMP_COLUMNS + C.TEXT_COLUMNS
            else (LongType() if c in C.STAGED_BIGINT_COLUMNS else DoubleType()),
        )
        for c in C.TRIP_COLUMNS
    ]
)


def stage_rows(batch: DataFrame) -> DataFrame:
    """Staging form of a batch: timestamps as text, null sentinels filled.

    Null or NaN becomes -999 in the five sentinel columns and '-999' in
    store_and_fwd_flag; ehail_fee keeps its nulls. VendorID and both
    location ids are bigint, the other numeric columns double.
    """
    fills = X.fill_sentinels()
    out = []
    for c in C.TRIP_COLUMNS:
        if c in C.TIMESTAMP_COLUMNS:
            out.append(X.timestamp_text(c).alias(c))
        elif c in fills:
            out.append(fills[c].alias(c))
        elif c in C.STAGED_BIGINT_COLUMNS:
            out.append(X.round_to_long(c).alias(c))
        elif c in C.TEXT_COLUMNS:
            out.append(F.col(c).cast("string").alias(c))
        else:
            out.append(F.col(c).cast("double").alias(c))
    return batch.select(*out, *[c for c in batch.columns if c not in C.TRIP_COLUMNS])


def _bronze_column(name: str, source: str, kind: str, timestamps: Column | None = None) -> Column:
    if kind == "long":
        return X.round_to_long(source).alias(name)
    if kind == "timestamp_ntz":
        return (timestamps if timestamps is not None else F.col(source)).alias(name)
    if kind == "double":
        return F.col(source).cast("double").alias(name)
    return F.col(source).cast("string").alias(name)


def bronze_rows(batch: DataFrame, batch_month: Column | str) -> DataFrame:
    """Bronze form of raw batch rows: sentinels filled, renamed, typed, labelled.

    Integer columns are rounded half away from zero before the cast, so 2.5
    passengers become 3. Timestamps pass through unchanged.
    """
    fills = X.fill_sentinels()
    filled = batch.withColumns(fills)
    cols = [_bronze_column(n, s, k) for n, s, k in C.BRONZE_LAYOUT]
    label = F.col(batch_month) if isinstance(batch_month, str) else batch_month
    return filled.select(*cols, label.alias(C.PARTITION_COLUMN))


def bronze_from_staged(staged: DataFrame, batch_month: Column | str) -> DataFrame:
    """Bronze form of rows read back from a staging table (timestamps as text)."""
    cols = []
    for n, s, k in C.BRONZE_LAYOUT:
        ts = X.parse_timestamp_text(s) if k == "timestamp_ntz" else None
        cols.append(_bronze_column(n, s, k, ts))
    label = F.col(batch_month) if isinstance(batch_month, str) else batch_month
    return staged.select(*cols, label.alias(C.PARTITION_COLUMN))


# ---------------------------------------------------------------------------
# Silver validity rules. Each reason is a predicate that is true when a row
# FAILS it; a null or NaN in a tested column fails the rule too.

_SENTINEL_TESTED = ["ratecodeid", "passenger_count", "payment_type", "trip_type", "congestion_surcharge"]
_NON_NEGATIVE = ["trip_distance", "fare_amount", "total_amount", "mta_tax", "tip_amount", "tolls_amount"]


def _all(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds)


SILVER_REASONS = ["sentinel", "zone_range", "passenger_count", "negative_amount"]


def silver_rules() -> dict[str, Column]:
    """The "ok" predicate of each rule; null (a null or NaN tested value) counts as failing."""
    return {
        "sentinel": _all(
            [F.col(c) != C.SENTINEL for c in _SENTINEL_TESTED] + [F.col("store_and_fwd_flag") != C.SENTINEL_TEXT]
        ),
        "zone_range": F.col("pickup_locationid").between(C.ZONE_MIN, C.ZONE_MAX)
        & F.col("dropoff_locationid").between(C.ZONE_MIN, C.ZONE_MAX),
        "passenger_count": F.col("passenger_count") > 0,
        "negative_amount": _all([(F.col(c) >= 0) & ~F.isnan(F.col(c)) for c in _NON_NEGATIVE]),
    }


def fails(rule: str) -> Column:
    """True when a row fails the named silver rule (null counts as failing)."""
    return F.coalesce(~silver_rules()[rule], F.lit(True))


def silver_predicate() -> Column:
    """True for a bronze row silver keeps; null or NaN in a tested column drops it."""
    return F.coalesce(_all(list(silver_rules().values())), F.lit(False))


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Silver: bronze rows passing every validity rule, unchanged, repeats kept."""
    return bronze.where(silver_predicate())


def drop_reasons() -> Column:
    """Sorted names of the silver rules a row fails."""
    reasons = F.array(*[F.when(fails(name), F.lit(name)) for name in SILVER_REASONS])
    return F.array_sort(F.filter(reasons, lambda r: r.isNotNull()))


def quarantine_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows silver drops, each with its reasons."""
    return bronze.where(~silver_predicate()).withColumn("reasons", drop_reasons())


def with_trip_figures(trips: DataFrame, corrected: bool = False) -> DataFrame:
    """Add calendar parts, duration, speed and tip rate to trips.

    By default trip_duration is pickup minus dropoff (negative for a normal
    trip) and a zero duration gives an infinite or NaN speed, as the
    published reporting table does. ``corrected=True`` gives dropoff minus
    pickup and a null speed for a zero duration.
    """
    if corrected:
        duration = X.seconds_between("pickup_datetime", "dropoff_datetime")
    else:
        duration = X.seconds_between("dropoff_datetime", "pickup_datetime")
    parts = {
        "dropoff_year": F.year("dropoff_datetime").cast("long"),
        "dropoff_month": F.month("dropoff_datetime").cast("long"),
        "dropoff_day": F.dayofmonth("dropoff_datetime").cast("long"),
        "pickup_year": F.year("pickup_datetime").cast("long"),
        "pickup_month": F.month("pickup_datetime").cast("long"),
        "pickup_day": F.dayofmonth("pickup_datetime").cast("long"),
        "trip_duration": duration,
    }
    out = trips.withColumns(parts)
    speed = X.avg_speed_or_null if corrected else X.avg_speed
    return out.withColumns(
        {
            "avg_speed": speed("trip_distance", "trip_duration"),
            "tip_rate": X.tip_rate("tip_amount", "total_amount"),
        }
    )


def gold_bi_rows(silver: DataFrame, corrected: bool = False) -> DataFrame:
    """Gold reporting rows: silver plus the figures of ``with_trip_figures``."""
    return with_trip_figures(silver, corrected).select(*GOLD_BI_SCHEMA.fieldNames())


def gold_ai_rows(silver: DataFrame) -> DataFrame:
    """Gold modelling rows: silver unchanged."""
    return silver.select(*BRONZE_SCHEMA.fieldNames())
