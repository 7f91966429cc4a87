"""Build tiny landed-file folders (trip_records + landing_files) for tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from meterflow import contract as C

TYPES = {c: "double" for c in C.NUMERIC_COLUMNS}
TYPES.update({"VendorID": "int64", "PULocationID": "int64", "DOLocationID": "int64"})
TYPES.update({c: "timestamp[us]" for c in C.TIMESTAMP_COLUMNS})
TYPES["store_and_fwd_flag"] = "string"


def trip(**changes) -> dict:
    """One valid trip: 2023-02-01 08:00 for 30 minutes, 5 miles, tip 3, total 20."""
    row = {
        "VendorID": 2,
        "lpep_pickup_datetime": dt.datetime(2023, 2, 1, 8, 0, 0),
        "lpep_dropoff_datetime": dt.datetime(2023, 2, 1, 8, 30, 0),
        "store_and_fwd_flag": "N",
        "RatecodeID": 1.0,
        "PULocationID": 74,
        "DOLocationID": 42,
        "passenger_count": 1.0,
        "trip_distance": 5.0,
        "fare_amount": 15.5,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 3.0,
        "tolls_amount": 0.0,
        "ehail_fee": None,
        "improvement_surcharge": 0.5,
        "total_amount": 20.0,
        "payment_type": 1.0,
        "trip_type": 1.0,
        "congestion_surcharge": 0.0,
    }
    row.update(changes)
    return row


def landed_file(file_id: int, month: str, landed_at: dt.datetime, names=None, types=None) -> dict:
    names = list(names or C.TRIP_COLUMNS)
    types = list(types or [TYPES.get(n, "double") for n in names])
    return {
        "file_id": file_id,
        "file_name": f"green_tripdata_{month}.parquet",
        "file_month": month,
        "landed_at": landed_at,
        "column_names": names,
        "column_types": types,
    }


def _trip_schema() -> pa.Schema:
    fields = [pa.field("file_id", pa.int64())]
    for c in C.TRIP_COLUMNS:
        if c in C.TIMESTAMP_COLUMNS:
            fields.append(pa.field(c, pa.timestamp("us")))
        elif c == "store_and_fwd_flag":
            fields.append(pa.field(c, pa.string()))
        elif c in ("VendorID", "PULocationID", "DOLocationID"):
            fields.append(pa.field(c, pa.int64()))
        else:
            fields.append(pa.field(c, pa.float64()))
    return pa.schema(fields)


def write_root(folder: str, files: list[dict], trips: list[tuple[int, dict]]) -> str:
    """Write landing_files and trip_records (file_id, trip) into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    manifest = pa.Table.from_pylist(
        files,
        schema=pa.schema(
            [
                ("file_id", pa.int64()),
                ("file_name", pa.string()),
                ("file_month", pa.string()),
                ("landed_at", pa.timestamp("us")),
                ("column_names", pa.list_(pa.string())),
                ("column_types", pa.list_(pa.string())),
            ]
        ),
    )
    pq.write_table(manifest, os.path.join(folder, "landing_files.parquet"))
    rows = [{"file_id": fid, **t} for fid, t in trips]
    pq.write_table(pa.Table.from_pylist(rows, schema=_trip_schema()), os.path.join(folder, "trip_records.parquet"))
    return folder
