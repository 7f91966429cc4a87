"""Layer tables by name and the zone dashboard follow every load."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from builder import landed_file, trip, write_root
from oracle import assert_same

from meterflow.plans import published as P
from meterflow.sources.catalog import LAYER_SCHEMAS, publish_layers
from meterflow.sources.lake import Lake
from meterflow.streaming.files import ingest_files

LANDED = dt.datetime(2023, 4, 2)
NAMES = [".".join(table) for table in LAYER_SCHEMAS]


def day(month: int, d: int, **changes) -> dict:
    start = dt.datetime(2023, month, d, 8)
    return trip(lpep_pickup_datetime=start, lpep_dropoff_datetime=start + dt.timedelta(minutes=30), **changes)


@pytest.fixture()
def landing(spark, scratch):
    """February and March, then a February re-issue and a rejected March file.

    One March trip was picked up on the last day of February.
    """
    trips = [
        (1, day(2, 28)), (1, day(2, 10)), (1, day(2, 10)),
        (2, day(2, 28)), (2, day(3, 5)),
        (3, day(2, 28, total_amount=30.0)),
        (4, day(3, 9, trip_distance=-1.0)),
    ]
    months = {1: "2023-02", 2: "2023-03", 3: "2023-02", 4: "2023-03"}
    files = [landed_file(i, m, LANDED + dt.timedelta(days=i)) for i, m in months.items()]
    root = write_root(scratch + "/landed", files, trips)
    os.makedirs(scratch + "/manifests")

    def land(ids):
        part = write_root(f"{scratch}/part-{ids[0]}", [f for f in files if f["file_id"] in ids], [])
        shutil.copy(part + "/landing_files.parquet", f"{scratch}/manifests/landing_files-{ids[0]}.parquet")

    def load(on_load):
        ingest_files(spark, root, scratch + "/lake", scratch + "/manifests", on_load)

    return land, load


@pytest.fixture()
def own_names(spark):
    yield
    for name in NAMES:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_dashboard_recomputes_what_a_replaced_month_touches(spark, scratch, landing):
    land, load = landing
    lake = Lake(spark, scratch + "/lake")

    def shown():
        rows = lake.read(P.ZONE_DAYS, P.ZONE_DAYS_SCHEMA).collect()
        return {(r.pickup_date.month, r.pickup_date.day): (r.trips, r.revenue, r.file_ids) for r in rows}

    land([1, 2])
    load(P.refresh_zone_days)
    assert shown() == {(2, 10): (2, 40.0, [1]), (2, 28): (2, 40.0, [1, 2]), (3, 5): (1, 20.0, [2])}
    march = lake.folder_names(lake.month_path(P.ZONE_DAYS, "2023_03", "pickup_month"))
    land([3, 4])
    load(P.refresh_zone_days)
    expected = {(2, 28): (2, 50.0, [2, 3]), (3, 5): (1, 20.0, [2])}
    assert shown() == expected
    assert lake.folder_names(lake.month_path(P.ZONE_DAYS, "2023_03", "pickup_month")) == march
    load(P.refresh_zone_days)  # no new file
    P.refresh_zone_days(lake, {"2023_02": 3})  # a load repeated after a crash
    assert shown() == expected


def test_readers_by_name_see_replaced_months(spark, scratch, landing, own_names):
    land, load = landing
    land([1, 2])
    load(lambda lake, months: publish_layers(lake, "test"))
    assert spark.table("bronze.accumulate").count() == 5
    assert spark.sql("SELECT count(*) FROM gold.bi_source WHERE batch_month = '2023_02'").first()[0] == 3
    land([3, 4])
    load(lambda lake, months: publish_layers(lake, "test"))
    assert spark.sql("SELECT count(*) FROM gold.bi_source WHERE batch_month = '2023_02'").first()[0] == 1
    described = [(r.months, r.row_count) for r in P.describe_layers(spark).collect()]
    assert described == [(["2023_02", "2023_03"], 3)] * 4


def test_tables_of_others_stop_the_job_and_stay(spark, scratch, own_names):
    spark.sql("CREATE SCHEMA IF NOT EXISTS gold")
    spark.sql(f"CREATE TABLE gold.bi_source USING parquet LOCATION '{scratch}/own' AS SELECT 7 AS kept")
    with pytest.raises(ValueError, match="gold.bi_source"):
        publish_layers(Lake(spark, scratch + "/lake"), "test")
    assert spark.table("gold.bi_source").collect()[0].kept == 7
    assert not spark.catalog.tableExists("bronze.accumulate")


def test_reports_match_reference_sql(spark, small_root, own_names):
    for _ in range(2):  # the second run finds no new file
        assert_same(P.layer_catalog(spark, small_root), small_root, P.LAYER_CATALOG_SQL)
    assert_same(P.dashboard_refresh(spark, small_root), small_root, P.DASHBOARD_REFRESH_SQL)
