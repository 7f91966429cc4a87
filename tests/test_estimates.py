"""Queries without an exact SQL twin: bounds, held-out accuracy, round trips."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from meterflow.operators import transforms as T
from meterflow.plans import reports
from meterflow.plans.pipeline import TripPipeline


def gold_pandas(spark, root) -> pd.DataFrame:
    gold = TripPipeline.read(spark, root).gold_bi()
    return gold.select(
        "batch_month",
        "pickup_locationid",
        "dropoff_locationid",
        "pickup_datetime",
        (-F.col("trip_duration")).alias("duration"),
    ).toPandas()


def test_approximate_quantiles_and_routes_within_stated_error(spark, mid_root):
    g = gold_pandas(spark, mid_root)
    quant = {r.batch_month: r for r in reports.approx_duration_quantiles(spark, mid_root).collect()}
    routes = {r.batch_month: r for r in reports.approx_route_distinct(spark, mid_root).collect()}
    for month, part in g.groupby("batch_month"):
        d = part["duration"].to_numpy()
        n = len(d)
        q = quant[month]
        assert q.trips == n and q.q50 <= q.q90 <= q.q99
        for p, v in [(0.5, q.q50), (0.9, q.q90), (0.99, q.q99)]:
            assert v in set(d)
            assert (d <= v).sum() >= (p - 0.01) * n and (d < v).sum() <= (p + 0.01) * n
        exact = part.groupby(["pickup_locationid", "dropoff_locationid"]).ngroups
        assert abs(routes[month].routes_estimate - exact) <= 0.05 * exact


def test_stratified_sample_bounds_and_reproducibility(spark, mid_root):
    silver = TripPipeline.read(spark, mid_root).silver()
    f = 0.1
    sample = reports.stratified_trip_sample(spark, mid_root, f, seed=11)
    counts = {(r.batch_month, r.vendorid): r["count"] for r in silver.groupBy("batch_month", "vendorid").count().collect()}
    got = {(r.batch_month, r.vendorid): r["count"] for r in sample.groupBy("batch_month", "vendorid").count().collect()}
    for key, n in counts.items():
        assert abs(got.get(key, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    rows = sorted(map(str, sample.collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        again = reports.stratified_trip_sample(spark, mid_root, f, seed=11)
        assert rows == sorted(map(str, again.collect())) and again.exceptAll(silver).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
