"""Per-row rules of the layers on hand-built trips."""

from __future__ import annotations

import datetime as dt
import math

from builder import landed_file, trip, write_root

from meterflow.plans.pipeline import TripPipeline

LANDED = dt.datetime(2023, 3, 2, 7, 0)


def gold_of(spark, folder, trips, corrected=False):
    root = write_root(folder, [landed_file(1, "2023-02", LANDED)], [(1, t) for t in trips])
    return TripPipeline.read(spark, root).gold_bi(corrected=corrected).collect()


def test_reporting_signs_and_corrected_mode(spark, scratch):
    (row,) = gold_of(spark, scratch + "/a", [trip()])
    assert (row.trip_duration, row.avg_speed, row.tip_rate) == (-1800, -10.0, 15.0)
    assert (row.pickup_year, row.pickup_month, row.pickup_day) == (2023, 2, 1)
    (fixed,) = gold_of(spark, scratch + "/b", [trip()], corrected=True)
    assert (fixed.trip_duration, fixed.avg_speed) == (1800, 10.0)


def test_zero_duration_gives_infinity_or_nan(spark, scratch):
    same = dt.datetime(2023, 2, 1, 8, 0, 0)
    rows = gold_of(
        spark,
        scratch,
        [trip(lpep_dropoff_datetime=same), trip(lpep_dropoff_datetime=same, trip_distance=0.0)],
    )
    speeds = sorted((r.trip_distance, r.avg_speed) for r in rows)
    assert math.isnan(speeds[0][1]) and speeds[1][1] == float("inf")
    fixed = gold_of(spark, scratch + "/c", [trip(lpep_dropoff_datetime=same)], corrected=True)
    assert fixed[0].avg_speed is None


def test_durations_ignore_session_time_zone(spark, scratch):
    t = trip(
        lpep_pickup_datetime=dt.datetime(2023, 3, 12, 2, 30),
        lpep_dropoff_datetime=dt.datetime(2023, 3, 12, 3, 1),
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        (row,) = gold_of(spark, scratch, [t])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.trip_duration == -1860


def test_zero_total_gives_zero_tip_rate(spark, scratch):
    (row,) = gold_of(spark, scratch, [trip(total_amount=0.0, tip_amount=0.0)])
    assert row.tip_rate == 0.0


def test_bronze_rounds_and_fills(spark, scratch):
    root = write_root(
        scratch,
        [landed_file(1, "2023-02", LANDED)],
        [(1, trip(passenger_count=2.5)), (1, trip(passenger_count=None, store_and_fwd_flag=None))],
    )
    rows = sorted(TripPipeline.read(spark, root).bronze().collect(), key=lambda r: r.passenger_count)
    assert [r.passenger_count for r in rows] == [-999, 3]
    assert rows[0].store_and_fwd_flag == "-999"
    assert {r.batch_month for r in rows} == {"2023_02"}


def test_silver_filter_rules(spark, scratch):
    keep = [trip(PULocationID=1), trip(DOLocationID=263), trip(extra=-0.5), trip(ehail_fee=None)]
    drop = [
        trip(PULocationID=0),
        trip(DOLocationID=264),
        trip(passenger_count=0.0),
        trip(passenger_count=None),
        trip(tolls_amount=-1.0),
        trip(payment_type=float("nan")),
    ]
    root = write_root(scratch, [landed_file(1, "2023-02", LANDED)], [(1, t) for t in keep + drop])
    pipeline = TripPipeline.read(spark, root)
    assert pipeline.silver().count() == len(keep)
    assert pipeline.bronze().count() == len(keep) + len(drop)


def test_pickup_outside_file_month_keeps_batch_label(spark, scratch):
    t = trip(
        lpep_pickup_datetime=dt.datetime(2023, 1, 30, 8, 0),
        lpep_dropoff_datetime=dt.datetime(2023, 1, 30, 8, 30),
    )
    (row,) = gold_of(spark, scratch, [t])
    assert row.batch_month == "2023_02"
