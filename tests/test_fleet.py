"""Trips running at once, against a count at every second."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from meterflow.plans.fleet import fleet_in_use, running_trips
from meterflow.plans.pipeline import TripPipeline

T0 = dt.datetime(2023, 2, 1)


def at(second: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=second)


def by_counting(trips):
    running = defaultdict(int)
    for start, end in trips:
        for s in range(start, end):
            running[s] += 1
    hours = defaultdict(dict)
    for s, n in running.items():
        hours[s // 3600][s] = n
    out = {}
    for h, counts in hours.items():
        peak = max(counts.values())
        out[at(h * 3600)] = (peak, at(min(s for s, n in counts.items() if n == peak)), sum(counts.values()))
    return out


def test_hours_match_a_count_at_every_second(spark):
    r = random.Random(3)
    trips = [(s := r.randrange(12 * 3600), s + r.randrange(-60, 2400)) for _ in range(60)]
    # whole hours, one trip after another, a repeat, a long trip over quiet hours, one of no length
    trips += [(3600, 7200), (7200, 10800), (7200, 10800), (20 * 3600 + 5, 26 * 3600 + 9), (50, 50)]
    rows = [(at(a), at(b)) for a, b in trips] + [(None, at(5)), (at(5), None)]
    df = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = {x.hour_start: (x.peak_trips, x.peak_at, x.trip_seconds) for x in running_trips(df).collect()}
    assert found == by_counting(trips)
    assert running_trips(df.limit(0)).count() == 0


def test_hours_add_up_to_all_trips(spark, small_root):
    hours = fleet_in_use(spark, small_root).collect()
    gold = TripPipeline.read(spark, small_root).gold_bi().where("dropoff_datetime > pickup_datetime")
    total = gold.selectExpr("sum(CAST(dropoff_datetime - pickup_datetime AS BIGINT))").first()[0]
    assert hours and sum(h.trip_seconds for h in hours) == total
    assert all(h.trip_seconds <= 3600 * h.peak_trips for h in hours)
