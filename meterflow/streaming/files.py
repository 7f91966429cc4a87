"""Incremental ingest of landed monthly files with Structured Streaming.

The landing manifest is read as a file stream: every new manifest row is a
newly landed file. Each micro-batch is handled by ``foreachBatch``:

1. the gate runs on the batch's files (one aggregation over their rows);
2. every check is appended to the validation history;
3. per month, the batch's latest accepted file (by landed_at, file_id)
   replaces that month in bronze, silver and both gold tables;
4. whatever follows the layers, such as a dashboard, is told which months changed;
5. one log row per file (status, batch id) is written under the batch id.

The stream checkpoint records which manifest files were processed, so a
restart never handles a file twice, and a batch replayed after a crash
rewrites its own log folder and the same months. A month whose newest file
is rejected keeps the content of its last loaded file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType

from meterflow import contract as C
from meterflow.operators import quality as Q
from meterflow.operators import transforms as T
from meterflow.plans.loads import record_validation, replace_layers
from meterflow.session import bounded_broadcast, matching, materialize, read_table
from meterflow.sources.lake import Lake

# Called with the lake and the replaced months, each with its new file. A batch
# replayed after a crash calls it again.
OnLoad = Callable[[Lake, dict[str, int]], None]

MANIFEST_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("file_month", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("column_names", ArrayType(StringType())),
        StructField("column_types", ArrayType(StringType())),
    ]
)
INGEST_LOG = ("ingest", "files")
ROLLBACKS = ("ingest", "rollbacks")
ROLLBACK_SCHEMA = StructType([StructField("batch_month", StringType()), StructField("file_id", LongType())])
LOG_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("batch_month", StringType()),
        StructField("status", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("batch_id", LongType()),
    ]
)


def manifest_stream(spark: SparkSession, folder: str, file_glob: str = "landing_files*.parquet") -> DataFrame:
    return spark.readStream.schema(MANIFEST_SCHEMA).parquet(matching(folder, file_glob))


def ingest_batch(lake: Lake, trips: DataFrame, files: DataFrame, batch_id: int, on_load: OnLoad | None = None) -> None:
    """Gate and load one micro-batch of newly landed files."""
    files = files.select(*MANIFEST_SCHEMA.fieldNames())
    n_files = files.count()
    if n_files == 0:
        return
    small = bounded_broadcast(files.select("file_id"), n_files)
    ids = [r.file_id for r in files.select("file_id").collect()]
    rows = trips.where(F.col("file_id").isin(ids)).join(small, "file_id", "left_semi")
    checks = materialize(Q.gate_checks(files, rows))
    record_validation(lake, checks, run_id=f"landing-{batch_id}")
    verdicts = Q.gate_verdicts(checks).select("file_id", "status")
    judged = files.join(verdicts, "file_id").withColumn("batch_month", F.regexp_replace("file_month", "-", "_"))
    current = (
        judged.where(F.col("status") == "accepted")
        .groupBy("batch_month")
        .agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
    )
    loaded = current.collect()
    months = [r.batch_month for r in loaded]
    batch_rows = trips.where(F.col("file_id").isin([r.file_id for r in loaded])).join(bounded_broadcast(current, n_files), "file_id")
    replace_layers(lake, T.bronze_rows(batch_rows, "batch_month"), months)
    if on_load and loaded:
        on_load(lake, {r.batch_month: r.file_id for r in loaded})
    log = judged.select(
        "file_id",
        "batch_month",
        F.when(F.col("status") == "accepted", "loaded").otherwise("rejected").alias("status"),
        "landed_at",
    )
    log.write.mode("overwrite").parquet(f"{lake.path(INGEST_LOG)}/batch_id={batch_id}")


def ingest_files(
    spark: SparkSession, root: str, warehouse: str, manifest_folder: str | None = None, on_load: OnLoad | None = None
) -> None:
    """Process every manifest row not yet seen by the checkpoint, then stop."""
    lake = Lake(spark, warehouse)
    trips = read_table(spark, root, "trip_records")
    stream = manifest_stream(spark, manifest_folder or root)
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: ingest_batch(lake, trips, batch, batch_id, on_load))
        .option("checkpointLocation", f"{lake.warehouse}/checkpoints/landing")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def record_rollback(lake: Lake, file_id: int, batch_month: str) -> None:
    """Note that a file's load was undone."""
    lake.put(lake.spark.createDataFrame([(batch_month, file_id)], ROLLBACK_SCHEMA), ROLLBACKS, "file_id")


def loaded_files(lake: Lake) -> DataFrame:
    """Accepted files whose load was not undone: file_id, batch_month and load_order."""
    loaded = lake.read(INGEST_LOG, LOG_SCHEMA).where(F.col("status") == "loaded")
    return loaded.join(lake.read(ROLLBACKS, ROLLBACK_SCHEMA), "file_id", "left_anti").select(
        "file_id", "batch_month", F.struct("batch_id", "landed_at", "file_id").alias("load_order")
    )


def ingest_log(lake: Lake) -> DataFrame:
    """One row per processed file with ``current``: the file whose rows the month holds."""
    log = lake.read(INGEST_LOG, LOG_SCHEMA)
    last = loaded_files(lake).groupBy("batch_month").agg(F.max_by("file_id", "load_order").alias("_current"))
    return log.join(last, "batch_month", "left").select(
        "file_id",
        "batch_month",
        "status",
        F.coalesce(F.col("file_id") == F.col("_current"), F.lit(False)).alias("current"),
    )


def layer_tables(lake: Lake) -> dict[str, DataFrame]:
    return {
        "bronze": lake.read(C.BRONZE, T.BRONZE_SCHEMA),
        "silver": lake.read(C.SILVER, T.BRONZE_SCHEMA),
        "gold_ai": lake.read(C.GOLD_AI, T.BRONZE_SCHEMA),
        "gold_bi": lake.read(C.GOLD_BI, T.GOLD_BI_SCHEMA),
    }
