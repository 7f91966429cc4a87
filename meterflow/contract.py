"""The trip file contract and the column layout of every lake layer.

A landed monthly file must hold exactly the 20 contract columns (names are
case-sensitive, order is free). The values below are the contract itself,
so they are spelled out in full.
"""

from __future__ import annotations

# The 20 contract columns of a landed monthly trip file, in file order.
TRIP_COLUMNS = [
    "VendorID",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "store_and_fwd_flag",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "trip_type",
    "congestion_surcharge",
]

# Contract columns that may hold nulls.
NULLABLE_COLUMNS = [
    "store_and_fwd_flag",
    "RatecodeID",
    "passenger_count",
    "ehail_fee",
    "payment_type",
    "trip_type",
    "congestion_surcharge",
]

# The 13 contract columns that must never hold null or NaN.
REQUIRED_COLUMNS = [c for c in TRIP_COLUMNS if c not in NULLABLE_COLUMNS]

TIMESTAMP_COLUMNS = ["lpep_pickup_datetime", "lpep_dropoff_datetime"]
TEXT_COLUMNS = ["store_and_fwd_flag"]

# The 17 numeric contract columns: every value must convert to double.
NUMERIC_COLUMNS = [c for c in TRIP_COLUMNS if c not in TIMESTAMP_COLUMNS + TEXT_COLUMNS]

# Numeric columns stored as bigint in staging; the rest stay double.
STAGED_BIGINT_COLUMNS = ["VendorID", "PULocationID", "DOLocationID"]

# Null sentinels written while staging: -999 in these numeric columns and the
# text '-999' in store_and_fwd_flag. ehail_fee keeps its nulls.
SENTINEL = -999
SENTINEL_TEXT = "-999"
SENTINEL_NUMERIC_COLUMNS = [
    "RatecodeID",
    "passenger_count",
    "payment_type",
    "trip_type",
    "congestion_surcharge",
]

# Physical column types (as listed in the landing manifest) that convert to double.
NUMERIC_PHYSICAL_TYPES = [
    "int8",
    "int16",
    "int32",
    "int64",
    "uint8",
    "uint16",
    "uint32",
    "uint64",
    "halffloat",
    "float",
    "float16",
    "float32",
    "double",
    "float64",
    "string",
    "large_string",
]
TIMESTAMP_PHYSICAL_TYPE = "timestamp[us]"
TEXT_PHYSICAL_TYPES = ["string"]
NULL_PHYSICAL_TYPE = "null"

# Bronze layout: (layer column, contract column, layer type). "long" columns
# are rounded half away from zero before the cast.
BRONZE_LAYOUT = [
    ("vendorid", "VendorID", "long"),
    ("ratecodeid", "RatecodeID", "long"),
    ("pickup_locationid", "PULocationID", "long"),
    ("dropoff_locationid", "DOLocationID", "long"),
    ("pickup_datetime", "lpep_pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "lpep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "store_and_fwd_flag", "string"),
    ("passenger_count", "passenger_count", "long"),
    ("trip_distance", "trip_distance", "double"),
    ("trip_type", "trip_type", "long"),
    ("fare_amount", "fare_amount", "double"),
    ("extra", "extra", "double"),
    ("mta_tax", "mta_tax", "double"),
    ("tip_amount", "tip_amount", "double"),
    ("tolls_amount", "tolls_amount", "double"),
    ("ehail_fee", "ehail_fee", "long"),
    ("improvement_surcharge", "improvement_surcharge", "double"),
    ("total_amount", "total_amount", "double"),
    ("payment_type", "payment_type", "long"),
    ("congestion_surcharge", "congestion_surcharge", "double"),
]
LAYER_COLUMNS = [name for name, _, _ in BRONZE_LAYOUT]
PARTITION_COLUMN = "batch_month"

# Columns gold bi_source adds to silver, in order.
GOLD_BI_EXTRA_COLUMNS = [
    "dropoff_year",
    "dropoff_month",
    "dropoff_day",
    "pickup_year",
    "pickup_month",
    "pickup_day",
    "trip_duration",
    "avg_speed",
    "tip_rate",
]

# Lake tables: (layer, table).
BRONZE = ("bronze", "accumulate")
SILVER = ("silver", "cleaned_tlc")
SILVER_QUARANTINE = ("silver", "quarantine")
GOLD_AI = ("gold", "ai_source")
GOLD_BI = ("gold", "bi_source")
GOLD_PROVISIONAL = ("gold", "provisional")
LAYER_TABLES = [BRONZE, SILVER, GOLD_AI, GOLD_BI]

# Valid zone ids for silver (inclusive).
ZONE_MIN = 1
ZONE_MAX = 263


def staging_table_name(month: str) -> str:
    """Staging table for month 'YYYY-MM': green_taxi_YYYY_MM."""
    return "green_taxi_" + month.replace("-", "_")


def batch_month_label(month: str) -> str:
    """'YYYY-MM' -> 'YYYY_MM', the partition label of a month."""
    return month.replace("-", "_")
