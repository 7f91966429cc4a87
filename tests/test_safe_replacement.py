"""Loads and SQL leave other data alone, and odd input stays out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow.functions.columns import timestamp_text
from meterflow.operators.graph import pagerank
from meterflow.plans.layers import register_layers
from meterflow.sources.lake import Lake

TABLE = ("gold", "demo")


def test_layer_views_leave_tables_of_the_same_name(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS gold LOCATION '{scratch}/own'")
    spark.sql("CREATE TABLE gold.bi_source USING parquet AS SELECT 7 AS kept")
    try:
        register_layers(Lake(spark, f"{scratch}/lake"))
        assert spark.table("gold.bi_source").collect()[0].kept == 7
        assert spark.table("gold_bi_source").count() == 0
    finally:
        spark.sql("DROP TABLE gold.bi_source")


def test_failed_replacement_keeps_old_rows_and_empty_months_empty(spark, scratch):
    lake = Lake(spark, scratch)
    rows = spark.createDataFrame([(1, "2023_01"), (2, "2023_02")], "v int, batch_month string")
    lake.replace_months(rows, TABLE, ["2023_01", "2023_02"])
    bad = rows.withColumn("v", F.when(F.col("v") == 2, F.raise_error(F.lit("stop"))).otherwise(9).cast("int"))
    with pytest.raises(Exception, match="stop"):
        lake.replace_months(bad, TABLE, ["2023_01", "2023_02"])
    assert sorted(r.v for r in lake.read(TABLE, rows.schema).collect()) == [1, 2]
    lake.replace_months(rows.where("v = 1"), TABLE, ["2023_01", "2023_02"])
    assert [r.v for r in lake.read(TABLE, rows.schema).collect()] == [1]


def test_unsettled_ranks_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 3), ("a", "c", 1)], "src string, dst string, weight int")
    with pytest.raises(RuntimeError, match="still change"):
        pagerank(edges, tolerance=1e-15, max_iterations=10)


def test_timestamp_text_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(dt.datetime(2023, 3, 12, 2, 30, 5, 250000),)], "t timestamp_ntz")
        assert rows.select(timestamp_text("t")).first()[0] == "2023-03-12 02:30:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
