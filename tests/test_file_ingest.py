"""Incremental ingest of landed files: order, re-issues, rejections and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from builder import landed_file, trip, write_root

from meterflow import contract as C
from meterflow.operators import transforms as T
from meterflow.sources.lake import Lake
from meterflow.streaming.files import ingest_files, ingest_log

FEB = dt.datetime(2023, 3, 2, 7, 0)


def test_restarts_and_reissues(spark, scratch):
    files = [
        landed_file(1, "2023-02", FEB),
        landed_file(2, "2023-03", FEB + dt.timedelta(days=30)),
        landed_file(3, "2023-02", FEB + dt.timedelta(days=40)),
        landed_file(4, "2023-02", FEB + dt.timedelta(days=50)),
    ]
    trips = [(1, trip()), (2, trip()), (3, trip()), (3, trip()), (4, trip(trip_distance=-1.0))]
    root = write_root(scratch + "/data", files, trips)
    manifests = scratch + "/manifests"
    os.makedirs(manifests)
    table = pq.read_table(os.path.join(root, "landing_files.parquet"))
    pq.write_table(table.slice(0, 2), os.path.join(manifests, "landing_files-1.parquet"))
    warehouse = scratch + "/lake"

    ingest_files(spark, root, warehouse, manifest_folder=manifests)
    lake = Lake(spark, warehouse)
    first = {r.file_id: (r.status, r.current) for r in ingest_log(lake).collect()}
    assert first == {1: ("loaded", True), 2: ("loaded", True)}

    ingest_files(spark, root, warehouse, manifest_folder=manifests)
    assert ingest_log(lake).count() == 2

    pq.write_table(table.slice(2, 2), os.path.join(manifests, "landing_files-2.parquet"))
    ingest_files(spark, root, warehouse, manifest_folder=manifests)
    final = {r.file_id: (r.status, r.current) for r in ingest_log(lake).collect()}
    assert final == {1: ("loaded", False), 2: ("loaded", True), 3: ("loaded", True), 4: ("rejected", False)}
    bronze = lake.read(C.BRONZE, T.BRONZE_SCHEMA)
    assert {r.batch_month: r["count"] for r in bronze.groupBy("batch_month").count().collect()} == {"2023_02": 2, "2023_03": 1}
