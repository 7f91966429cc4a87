"""Steps that hold rows in memory get tasks of a bounded number of rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterflow.session import even_tasks


def test_a_scan_in_one_task_is_dealt_out_evenly(spark):
    rows = spark.range(0, 20_000, 1, 1).select((F.col("id") % 2).alias("v"))
    dealt = even_tasks(rows, 1_000)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 1_300
    assert dealt.where("v = 1").count() == 10_000


def test_a_small_frame_stays_as_it_is(spark):
    rows = spark.range(0, 100, 1, 1)
    assert even_tasks(rows, 100) is rows
