"""Storing intermediate results of the text operators.

A stored step is written once to the folder shared by the cluster and read
back, so losing an executor costs no more than the step that is running, and
the shuffle files of a finished step can go as soon as it is written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterflow.session import fresh_dir, materialize, read_table

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _tidy_shuffles(spark: SparkSession) -> Iterator[None]:
    """Drop the shuffle files of each query as soon as it ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder, drop its shuffle files, read it back."""
    with _tidy_shuffles(df.sparkSession):
        return materialize(df, purpose)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``stored``, for steps that only this block needs.

    Gives a function that writes a frame to a new folder and reads it back.
    The folder goes when the block ends, so nothing returned may read from it.
    """
    folder, steps = fresh_dir(spark, "steps"), []

    def keep(df: DataFrame) -> DataFrame:
        steps.append(f"{folder}/{len(steps)}")
        with _tidy_shuffles(spark):
            df.write.parquet(steps[-1])
        return spark.read.schema(df.schema).parquet(steps[-1])

    try:
        yield keep
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return read_table(spark, root, "documents")
