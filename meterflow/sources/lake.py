"""Lake tables: month-partitioned Parquet tables under one warehouse folder.

Each layer table lives at ``{warehouse}/{layer}/{table}`` and is partitioned
by ``batch_month``. Loading a month replaces that month's partition
directory with the writer's ``overwrite`` mode, so a rerun never duplicates
rows and an emptied month really becomes empty. Other months are untouched.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow import contract as C


# Month files that one task writes at the same time.
MOST_OPEN_FILES = 64
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _open_files(spark: SparkSession, files: int) -> Iterator[None]:
    """Let a task write so many partitions at once; only rows of further ones are sorted first."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(files))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


class Lake:
    """The tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.warehouse = warehouse.rstrip("/")

    def path(self, table: tuple[str, str]) -> str:
        layer, name = table
        return f"{self.warehouse}/{layer}/{name}"

    def month_path(self, table: tuple[str, str], month: str, by: str = C.PARTITION_COLUMN) -> str:
        return f"{self.path(table)}/{by}={month}"

    def exists(self, table: tuple[str, str]) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(table))
        return p.getFileSystem(conf).exists(p)

    def read(self, table: tuple[str, str], schema: StructType | None = None) -> DataFrame:
        """Read a layer table; an absent table reads as empty with ``schema``."""
        if not self.exists(table):
            if schema is None:
                raise FileNotFoundError(self.path(table))
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", self.path(table))
        if schema is None:
            return reader.parquet(self.path(table))
        # The partition column comes back last; restore the table's column order.
        return reader.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())

    def folder_names(self, path: str) -> set[str]:
        """Names of the files and folders directly in a folder; none if it doesn't exist."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        return {f.getPath().getName() for f in fs.listStatus(p)} if fs.exists(p) else set()

    def replace_months(
        self, df: DataFrame, table: tuple[str, str], months: Iterable[str], by: str = C.PARTITION_COLUMN
    ) -> None:
        """Replace each listed month's partition with the matching rows of ``df``.

        ``by`` is the column that holds the month and partitions the table.

        All months are written in ONE job with dynamic partition overwrite,
        which swaps a partition only once its new files are complete; if the
        write fails, the old rows stay. A month that existed and got no new
        rows still has its old files afterwards and is then overwritten with
        no rows. Months not listed are never touched.
        """
        months = sorted(set(months))
        if not months:
            return
        before = {m: self.folder_names(self.month_path(table, m, by)) for m in months}
        with _open_files(self.spark, min(len(months), MOST_OPEN_FILES)):
            (
                df.where(F.col(by).isin(months))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(by)
                .parquet(self.path(table))
            )
        for m in months:
            if before[m] and before[m] == self.folder_names(self.month_path(table, m, by)):
                df.limit(0).drop(by).write.mode("overwrite").parquet(self.month_path(table, m, by))

    def put(self, df: DataFrame, table: tuple[str, str], key: str) -> None:
        """Write rows, replacing those already stored under the same values of ``key``."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(key)
            .parquet(self.path(table))
        )

    def append(self, df: DataFrame, table: tuple[str, str], partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def month_counts(self, table: tuple[str, str], schema: StructType, months: list[str] | None = None) -> DataFrame:
        """Row count per batch_month of a layer table (partition-pruned)."""
        df = self.read(table, schema)
        if months is not None:
            df = df.where(F.col(C.PARTITION_COLUMN).isin(months))
        return df.groupBy(C.PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
