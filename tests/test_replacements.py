"""Replayed loads and rollbacks on small landed files."""

from __future__ import annotations

import datetime as dt
import os

from builder import landed_file, trip, write_root

from meterflow import contract as C
from meterflow.operators.transforms import BRONZE_SCHEMA
from meterflow.plans.pipeline import TripPipeline
from meterflow.plans.replacements import replay_files, rollback_month
from meterflow.session import read_table
from meterflow.sources.lake import Lake
from meterflow.streaming.files import ingest_files, ingest_log

DAY = dt.datetime(2023, 3, 1)
FILES = [
    landed_file(20230201, "2023-02", DAY),
    landed_file(20230101, "2023-01", DAY + dt.timedelta(days=1)),
    landed_file(20230202, "2023-02", DAY + dt.timedelta(days=2)),
    landed_file(20230203, "2023-02", DAY + dt.timedelta(days=3)),
]
TRIPS = [
    *[(20230201, trip(trip_distance=float(i))) for i in range(3)],
    (20230201, trip(passenger_count=0.0)),
    (20230101, trip()),
    *[(20230202, trip(trip_distance=9.0))] * 2,
    (20230203, trip(trip_distance=-1.0)),  # breaks the suite: rejected
]


def months_files(lake):
    """The stored files of every month of every layer."""
    found = {}
    for table in C.LAYER_TABLES:
        for folder, _, names in os.walk(lake.path(table)):
            found[folder] = sorted(n for n in names if n.endswith(".parquet"))
    return found


def test_replay_counts_before_and_after_every_run(spark, scratch):
    root, lake = write_root(f"{scratch}/in", FILES[:2], TRIPS), Lake(spark, f"{scratch}/lake")
    assert replay_files(TripPipeline.read(spark, root), lake).count() == 2
    root = write_root(f"{scratch}/more", FILES, TRIPS)
    runs = {r.run_number: r for r in replay_files(TripPipeline.read(spark, root), lake).collect()}
    assert [runs[n].file_id for n in (1, 2, 3, 4)] == [f["file_id"] for f in FILES]
    counts = {n: (r.status, r.bronze_before, r.bronze_after, r.gold_bi_before, r.gold_bi_after) for n, r in runs.items()}
    assert counts == {
        1: ("loaded", 0, 4, 0, 3), 2: ("loaded", 0, 1, 0, 1), 3: ("loaded", 4, 2, 3, 2), 4: ("rejected", 2, 2, 2, 2)
    }
    files = months_files(lake)
    assert replay_files(TripPipeline.read(spark, root), lake).count() == 4
    assert months_files(lake) == files


def test_rollback_restores_the_previous_file_and_then_empties_the_month(spark, scratch):
    root, lake = write_root(f"{scratch}/in", FILES, TRIPS), Lake(spark, f"{scratch}/lake")
    ingest_files(spark, root, lake.warehouse)
    trips, others = read_table(spark, root, "trip_records"), "batch_month=2023_01"
    untouched = {k: v for k, v in months_files(lake).items() if others in k}
    assert len(untouched) == 4

    first = {r.layer: tuple(r)[1:] for r in rollback_month(lake, trips, "2023-02").collect()}
    assert first["bronze"] == (20230202, 20230201, 2, 4)
    assert first["silver"] == first["gold_ai"] == first["gold_bi"] == (20230202, 20230201, 2, 3)
    bronze = lake.read(C.BRONZE, BRONZE_SCHEMA).where("batch_month = '2023_02'")
    assert sorted(r.trip_distance for r in bronze.collect()) == [0.0, 1.0, 2.0, 5.0]
    assert {r.file_id for r in ingest_log(lake).where("current").collect()} == {20230101, 20230201}

    second = {r.layer: tuple(r)[1:] for r in rollback_month(lake, trips, "2023-02").collect()}
    assert second["bronze"] == (20230201, None, 4, 0) and second["gold_bi"] == (20230201, None, 3, 0)
    assert rollback_month(lake, trips, "2023-02").count() == 0
    assert rollback_month(lake, trips, "2021-01").count() == 0
    assert {k: v for k, v in months_files(lake).items() if others in k} == untouched
