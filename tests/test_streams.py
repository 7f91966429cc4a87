"""Trip topic streams: decoding, redeliveries, restarts and windowed results.

Broker records below are made up for the tests, including broken payloads.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from builder import landed_file, trip, write_root

from meterflow.plans import stream_jobs

SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        ("kafka_partition", pa.int64()),
        ("msg_offset", pa.int64()),
        ("broker_time", pa.timestamp("us")),
        ("msg_key", pa.string()),
        ("msg_value", pa.string()),
    ]
)
T0 = dt.datetime(2023, 7, 1, 8, 0)


def message(key, offset, pickup, minutes=10, delay_s=5, partition=0, **extra):
    body = {
        "trip_key": key,
        "vendorid": 2,
        "pickup_datetime": pickup.strftime("%Y-%m-%d %H:%M:%S"),
        "dropoff_datetime": (pickup + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S"),
        "pickup_locationid": 74,
        "dropoff_locationid": 42,
        "passenger_count": 1,
        "trip_distance": 1.5,
        "fare_amount": 8.0,
        "tip_amount": 1.0,
        "total_amount": 10.0,
        "payment_type": 1,
    }
    body.update(extra)
    broker = pickup + dt.timedelta(minutes=minutes, seconds=delay_s)
    return {
        "topic": "green-trips",
        "kafka_partition": partition,
        "msg_offset": offset,
        "broker_time": broker,
        "msg_key": key,
        "msg_value": json.dumps(body),
    }


def land(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMA), os.path.join(folder, name))


def folder_topic(scratch):
    """The topic's table as a folder of two part files; trip "a" comes twice."""
    table = scratch + "/trip_messages.parquet"
    land(table, "part-0.parquet", [message("a", 0, T0), message("b", 1, T0 + dt.timedelta(minutes=20))])
    land(table, "part-1.parquet", [message("a", 2, T0, delay_s=900), message("c", 3, T0, delay_s=900)])
    return scratch


def test_daily_totals_of_a_topic_in_part_files(spark, scratch):
    rows = stream_jobs.stream_daily_vendor_totals(spark, folder_topic(scratch)).collect()
    assert [tuple(r) for r in rows] == [(T0.date(), 2, 3, 30.0, 3.0)]


def test_late_messages_of_a_topic_in_part_files(spark, scratch):
    assert [r.trip_key for r in stream_jobs.stream_late_messages(spark, folder_topic(scratch)).collect()] == ["c"]


def test_sliding_revenue_of_a_topic_in_part_files(spark, scratch):
    rows = stream_jobs.stream_sliding_revenue(spark, folder_topic(scratch)).collect()
    quarter = dt.timedelta(minutes=15)
    assert {r.window_start: r.trips for r in rows} == {
        T0 - 3 * quarter: 2, T0 - 2 * quarter: 3, T0 - quarter: 3, T0: 3, T0 + quarter: 1
    }


def test_zone_windows_of_a_topic_in_part_files(spark, scratch):
    rows = stream_jobs.stream_zone_window_counts(spark, folder_topic(scratch)).collect()
    assert {r.window_start: r.trips for r in rows} == {T0: 2, T0 + dt.timedelta(minutes=15): 1}


def test_each_trip_of_a_topic_in_part_files_is_scored_once(spark, scratch):
    landed = [landed_file(k, f"2023-0{k}", dt.datetime(2023, k + 1, 2)) for k in (1, 2, 3)]
    root = write_root(folder_topic(scratch), landed, [(k, trip(tip_amount=t)) for k in (1, 2, 3) for t in (1.0, 3.0)])
    rows = stream_jobs.stream_trip_scoring(spark, root).collect()
    assert sorted(r.trip_key for r in rows) == ["a", "b", "c"]
    assert all(0 <= r.predicted_tip_rate <= 100 for r in rows)
