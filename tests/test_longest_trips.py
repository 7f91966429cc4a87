"""The longest trips of a month, with repeats, ties and months of few distances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterflow.plans.reports import longest_trips


def test_ties_repeats_and_few_distances(spark):
    at = dt.datetime(2023, 1, 1)
    rows = [("2023_01", float(k % 7), k) for k in range(60)] + [("2023_02", 4.0, 1), ("2023_02", 4.0, 1), ("2023_02", None, 2)]
    trips = spark.createDataFrame(rows, "batch_month string, trip_distance double, pickup_locationid int")
    times = {c: F.lit(at) for c in ("pickup_datetime", "dropoff_datetime")}
    same = {c: F.lit(1) for c in ("dropoff_locationid", "fare_amount", "total_amount")}
    found = longest_trips(trips.withColumns(times | same), 3).orderBy("batch_month", "position").collect()
    assert [(r.batch_month, r.trip_distance, r.pickup_locationid) for r in found] == [
        ("2023_01", 6.0, 6), ("2023_01", 6.0, 13), ("2023_01", 6.0, 20),
        ("2023_02", 4.0, 1), ("2023_02", 4.0, 1), ("2023_02", None, 2),
    ]
