"""History features of trips against a direct search, and the plan behind them."""

from __future__ import annotations

import datetime as dt
import random

from meterflow.operators.sequences import totals_before
from meterflow.operators.transforms import BRONZE_SCHEMA
from meterflow.plans.trip_history import HISTORY_FEATURES, with_trip_history

DAY = dt.datetime(2023, 2, 1)


def trips_frame(spark, trips):
    rows = []
    for pickup, dropoff, start, end, tip in trips:
        row = dict.fromkeys(BRONZE_SCHEMA.fieldNames())
        row |= {"pickup_datetime": pickup, "dropoff_datetime": dropoff, "pickup_locationid": start,
                "dropoff_locationid": end, "tip_amount": tip, "total_amount": 20.0, "batch_month": "2023_02"}
        rows.append(tuple(row[c] for c in BRONZE_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def searched(trips):
    """The features of every trip by looking at all others."""
    out = []
    for pickup, _, start, end, _ in trips:
        recent = sum(o[2] == start and pickup - dt.timedelta(hours=1) <= o[0] < pickup for o in trips)
        past = [o for o in trips if o[2] == start and o[0] < pickup and o[1] < pickup]
        route = [(o[1] - o[0]).total_seconds() for o in past if o[3] == end]
        rates = [o[4] * 5 for o in past]
        out.append((recent, len(route), sum(route) / len(route) if route else None, sum(rates) / len(rates) if rates else None))
    return out


def values(rows):
    return sorted(str([x if x is None else round(float(x), 6) for x in r]) for r in rows)


def test_features_equal_a_search_over_all_trips(spark):
    rng = random.Random(5)
    trips = []
    for _ in range(300):
        # three days around midnight, many equal times, some trips that end before they start
        pickup = DAY + dt.timedelta(minutes=rng.choice([1, 7, 30]) * rng.randrange(140))
        dropoff = pickup + dt.timedelta(minutes=rng.choice([-20, 0, 10, 60, 1500]))
        trips.append((pickup, dropoff, rng.choice([74, 74, 74, 41]), rng.choice([42, 43]), float(rng.randrange(4))))
    trips += trips[:20]
    got = with_trip_history(trips_frame(spark, trips)).select(*HISTORY_FEATURES).collect()
    assert values(got) == values(searched(trips))


def test_a_copy_or_a_later_trip_changes_nothing(spark):
    first = (DAY, DAY + dt.timedelta(minutes=10), 74, 42, 1.0)
    probe = (DAY + dt.timedelta(hours=1), DAY + dt.timedelta(hours=2), 74, 42, 2.0)
    later = (DAY + dt.timedelta(hours=1), DAY + dt.timedelta(hours=1), 74, 42, 9.0)
    got = with_trip_history(trips_frame(spark, [first, probe, probe, later])).where("tip_amount = 2").collect()
    assert [tuple(r)[-4:] for r in got] == [(1, 1, 600.0, 5.0)] * 2


def test_repeated_instants_ask_once_and_count_in_full(spark):
    at = [DAY, DAY, DAY + dt.timedelta(hours=5), DAY + dt.timedelta(days=2), DAY + dt.timedelta(days=2)]
    events = spark.createDataFrame(
        [("a", at[0], 1, True), ("a", at[1], 2, False), ("a", at[2], None, False), ("a", at[3], 4, True), ("a", at[4], 8, True)],
        "key string, time timestamp_ntz, n long, asks boolean",
    )
    asked = totals_before(events, "key", "time", ["n"], "asks").collect()
    assert sorted((r.time, r.n) for r in asked) == [(at[0], 0), (at[3], 3)]
    every = totals_before(events, "key", "time", ["n"]).collect()
    assert sorted((r.time, r.n) for r in every) == [(at[0], 0), (at[2], 3), (at[3], 3)]


def test_rows_without_a_time_or_zone_have_no_history(spark):
    rows = [(None, None, 74, 42, 1.0), (DAY, DAY, None, None, 1.0)]
    got = with_trip_history(trips_frame(spark, rows)).select(*HISTORY_FEATURES).collect()
    assert [tuple(r) for r in got] == [(0, 0, None, None)] * 2
    assert with_trip_history(trips_frame(spark, [])).count() == 0


def test_plan_joins_only_on_equal_keys(spark):
    plan = with_trip_history(trips_frame(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and not any("<" in line or "Cross" in line for line in joins)


def test_trips_are_read_once_for_each_history(spark, scratch):
    trips_frame(spark, [(DAY, DAY, 74, 42, 1.0)]).write.parquet(f"{scratch}/trips")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows shared exchanges before it runs
    try:
        plan = with_trip_history(spark.read.parquet(f"{scratch}/trips"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # zones, routes and the trips that get the features
    assert plan.count("FileScan") == 3
