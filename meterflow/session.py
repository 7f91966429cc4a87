"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count we broadcast for control tables (files, months, zones).
BROADCAST_ROW_LIMIT = 1_000_000
# Rows of one task for steps that hold their rows unpacked in memory.
TASK_ROWS = 500_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts, lake tables of ad hoc runs and stream checkpoints live
    there, so every executor sees them. When the setting is absent (a local
    session, as in tests) a fresh folder is created and registered.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="meterflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/meterflow/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def bounded_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its known row count is within ``limit``.

    ``rows`` must be an upper bound the caller has measured (for example the
    row count of the manifest a control table was derived from). Above the
    limit the frame is returned as is and Spark plans a shuffle join.
    """
    return F.broadcast(df) if rows <= limit else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table ``{root}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def even_tasks(df: DataFrame, rows: int = TASK_ROWS) -> DataFrame:
    """The same rows dealt to tasks of about ``rows`` rows each; a frame that fits one task stays as it is.

    A scan cuts its tasks by compressed bytes, and a task's share of a trip
    table can be many millions of rows. Rows are dealt at random, so copies of
    one row spread over all tasks.
    """
    tasks = ceil(df.count() / rows)
    if tasks < 2:
        return df
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), F.rand(7))


def matching(folder: str, glob: str) -> str:
    """The path of a stream source: whatever in ``folder`` matches ``glob``, files and folders of part files.

    The braces make a plain name a pattern too; Spark streams no single file by its name.
    """
    return f"{folder.rstrip('/')}/{{{glob}}}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once into a table in the shared folder and read it back.

    One job writes the rows; the returned frame scans those files, so its
    lineage is cut and it survives the loss of the executors that computed
    it. (``Dataset.checkpoint`` would evaluate its input twice unless it
    were persisted first.)
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
