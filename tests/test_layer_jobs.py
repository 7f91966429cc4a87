"""Layer jobs on the sample tables: SQL access, drift, and stream versus batch loads."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from meterflow.operators import transforms as T
from meterflow.plans import layers, reports
from meterflow.plans.pipeline import TripPipeline


def test_layer_sql_reads_the_written_layers(spark, small_root):
    out = {r.batch_month: (r.trips, r.revenue) for r in layers.layer_sql(spark, small_root).collect()}
    gold = TripPipeline.read(spark, small_root).gold_bi()
    want = {
        r.batch_month: (r.trips, r.revenue)
        for r in gold.groupBy("batch_month").agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")).collect()
    }
    assert out.keys() == want.keys()
    for k in want:
        assert out[k][0] == want[k][0] and abs(out[k][1] - want[k][1]) < 1e-6


def _bins(values, edges):
    return np.searchsorted(np.array(edges[1:]), values, side="right")


def test_feature_drift_matches_pandas(spark, mid_root):
    gold = TripPipeline.read(spark, mid_root).gold_bi()
    g = gold.select(
        "batch_month", "trip_distance", "fare_amount", (-F.col("trip_duration")).alias("duration"), F.hour("pickup_datetime").alias("hour")
    ).toPandas()
    got = {(r.batch_month, r.feature): (r.previous_month, r.psi) for r in reports.feature_drift(gold).collect()}
    columns = {"trip_distance": "trip_distance", "fare_amount": "fare_amount", "duration": "duration", "pickup_hour": "hour"}
    months = sorted(g["batch_month"].unique())
    for prev, cur in zip(months, months[1:]):
        for feature, edges in reports.DRIFT_BINS.items():
            def shares(m):
                b = _bins(g.loc[g["batch_month"] == m, columns[feature]].to_numpy(), edges)
                return pd.Series(b).value_counts(normalize=True).reindex(range(len(edges)), fill_value=0.0).to_numpy()

            p, q = np.maximum(shares(cur), 1e-4), np.maximum(shares(prev), 1e-4)
            psi = float(((p - q) * np.log(p / q)).sum())
            assert got[(cur, feature)][0] == prev
            assert abs(got[(cur, feature)][1] - psi) < 1e-9
