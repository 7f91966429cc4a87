"""Landed files against the accepted files before them."""

from __future__ import annotations

import datetime as dt

from oracle import assert_same

from meterflow.plans.file_anomalies import LANDED_FILE_ANOMALIES_SQL, landed_file_anomalies, unusual_measures


def test_only_earlier_accepted_files_count(spark):
    values = [(10.0, True), (500.0, False), (12.0, True), (None, True), (14.0, True), (19.0, True), (5.0, False), (None, True)]
    rows = [(i, dt.datetime(2023, 1, 1 + i), ok, "median:x", v) for i, (v, ok) in enumerate(values)]
    df = spark.createDataFrame(rows, "file_id long, landed_at timestamp_ntz, accepted boolean, measure string, value double")
    found = {r.file_id: tuple(r)[2:] for r in unusual_measures(df).collect()}
    assert found == {4: (14.0, 10.0, 12.0, False), 5: (19.0, 10.0, 14.0, True), 6: (5.0, 10.0, 19.0, False)}


def test_matches_reference_sql(spark, small_root):
    assert_same(landed_file_anomalies(spark, small_root), small_root, LANDED_FILE_ANOMALIES_SQL)
