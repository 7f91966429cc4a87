"""Months are written side by side, without sorting a task's rows by month."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from meterflow.sources.lake import OPEN_FILES, Lake


def test_months_are_written_at_once_and_the_setting_returns(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(1, "2023_01"), (2, "2023_02"), (3, "2023_01")], "v int, batch_month string")
    before, seen, write = spark.conf.get(OPEN_FILES), [], DataFrameWriter.parquet

    def parquet(self, *args, **kwargs):
        seen.append(spark.conf.get(OPEN_FILES))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    lake = Lake(spark, scratch)
    lake.replace_months(rows, ("gold", "demo"), ["2023_01", "2023_02"])
    assert seen == ["2"] and spark.conf.get(OPEN_FILES) == before
    assert sorted(lake.read(("gold", "demo"), rows.schema).collect()) == sorted(rows.collect())
