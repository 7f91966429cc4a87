"""Landed monthly trip files: the manifest, current files and their rows.

``landing_files`` is the manifest (one row per landed file) and
``trip_records`` holds the rows of every landed file keyed by ``file_id``.
A month's batch is the rows of its latest-landed file; a re-issue of a
month supersedes the earlier file.

The manifest is control data: one row per landed file, a few per month.
Joins against it broadcast it only after its row count is checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import contract as C
from meterflow.session import bounded_broadcast, read_table


@dataclass
class Landing:
    """The landed files of one data root."""

    manifest: DataFrame
    trips: DataFrame
    manifest_rows: int

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Landing":
        manifest = read_table(spark, root, "landing_files")
        trips = read_table(spark, root, "trip_records")
        return cls(manifest, trips, manifest.count())

    def small(self, df: DataFrame) -> DataFrame:
        """Broadcast a frame derived from the manifest (at most one row per file)."""
        return bounded_broadcast(df, self.manifest_rows)

    def current_files(self) -> DataFrame:
        """Per file_month: files_landed and the current (latest-landed) file_id.

        Ties on landed_at go to the larger file_id.
        """
        return self.manifest.groupBy("file_month").agg(
            F.count(F.lit(1)).alias("files_landed"),
            F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"),
        ).withColumn("batch_month", F.regexp_replace("file_month", "-", "_"))

    def rows_of(self, files: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Trip rows of the listed files (semi-join on file_id, size-checked broadcast)."""
        keep = keep or ["file_id"]
        return self.trips.join(self.small(files.select(*keep).distinct()), "file_id", "inner" if len(keep) > 1 else "left_semi")

    def file_rows(self) -> DataFrame:
        """Raw row count per file_id (repeats included), one partial aggregation."""
        return self.trips.groupBy("file_id").agg(F.count(F.lit(1)).alias("raw_rows"))


def month_range(first: str, last: str) -> Column:
    """Array of 'YYYY-MM' labels from ``first`` to ``last`` inclusive."""
    days = F.sequence(
        F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")), F.expr("INTERVAL 1 MONTH")
    )
    return F.transform(days, lambda d: F.date_format(d, "yyyy-MM"))


def months_frame(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per calendar month in the range: file_month and batch_month."""
    return (
        spark.range(1)
        .select(F.explode(month_range(first, last)).alias("file_month"))
        .withColumn("batch_month", F.regexp_replace("file_month", "-", "_"))
    )


def month_availability(spark: SparkSession, landing: Landing, first: str, last: str) -> DataFrame:
    """For each requested month: files landed, the current file, its raw rows, status."""
    months = months_frame(spark, first, last)
    current = landing.current_files().drop("batch_month")
    rows = landing.file_rows()
    return (
        months.join(current, "file_month", "left")
        .join(rows, "file_id", "left")
        .select(
            "batch_month",
            F.coalesce("files_landed", F.lit(0)).cast("long").alias("files_landed"),
            F.col("file_id").cast("long"),
            F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
            F.when(F.col("file_id").isNotNull(), "available").otherwise("missing").alias("status"),
        )
    )


def contract_frame(trips: DataFrame) -> DataFrame:
    """The 20 contract columns of trip rows, in contract order."""
    return trips.select(*C.TRIP_COLUMNS)
