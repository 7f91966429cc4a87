"""Months replaced on record: replaying landed files and undoing a load.

A load run replaces its month in every layer. What each layer held before is
written down before anything changes, so a run that broke off and starts again
still reports the rows that were there at first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meterflow import contract as C
from meterflow.operators import transforms as T
from meterflow.plans.loads import layer_counts, replace_layers
from meterflow.plans.pipeline import LAYER_SQL_CTES, TripPipeline
from meterflow.session import fresh_dir, read_table
from meterflow.sources.lake import Lake
from meterflow.streaming.files import ingest_files, loaded_files, record_rollback

LAYERS = {"bronze": "bronze_rows", "silver": "silver_rows", "gold_ai": "gold_ai_rows", "gold_bi": "gold_rows"}
RUNS_BEFORE, RUNS = ("loads", "rows_before"), ("loads", "runs")
ROLLBACKS_BEFORE = ("rollbacks", "rows_before")


def _schema(*fields: tuple[str, object], times: tuple[str, ...]) -> StructType:
    counts = [StructField(f"{layer}_{time}", LongType()) for layer in LAYERS for time in times]
    return StructType([StructField(n, t) for n, t in fields] + counts)


BEFORE_SCHEMA = _schema(("batch_month", StringType()), ("file_id", LongType()), times=("before",))
RUN_SCHEMA = _schema(
    ("run_number", LongType()), ("file_id", LongType()), ("batch_month", StringType()), ("status", StringType()),
    times=("before", "after"),
)


def _month_rows(lake: Lake, months: list[str], time: str) -> DataFrame:
    """The rows of each month in every layer, named for ``time``."""
    counts = layer_counts(lake, months)
    return counts.select("batch_month", *[F.col(c).cast("long").alias(f"{layer}_{time}") for layer, c in LAYERS.items()])


def _rows_before(lake: Lake, table: tuple[str, str], files: list[tuple[int, str]]) -> DataFrame:
    """What the layers held before these files' runs first started.

    ``files`` are (file_id, batch_month) pairs of different months. Counts that
    an earlier attempt wrote down are kept.
    """
    ids = [f for f, _ in files]
    noted = {r.file_id for r in lake.read(table, BEFORE_SCHEMA).where(F.col("file_id").isin(ids)).collect()}
    if new := [(f, m) for f, m in files if f not in noted]:
        rows = lake.spark.createDataFrame(new, "file_id long, batch_month string")
        lake.put(rows.join(_month_rows(lake, [m for _, m in new], "before"), "batch_month"), table, "file_id")
    return lake.read(table, BEFORE_SCHEMA).where(F.col("file_id").isin(ids))


def replay_files(pipeline: TripPipeline, lake: Lake) -> DataFrame:
    """Load every landed file in landing order and return the stored run history.

    An accepted file replaces its month in every layer; a rejected one changes
    nothing. Runs of different months don't touch each other, so the nth files
    of all months load together. Runs that the history already holds are not
    repeated, and a replay without new files adds no row.
    """
    landed = Window.orderBy("landed_at", "file_id")  # one row per landed file
    verdicts = pipeline.verdicts().select("file_id", "status")
    runs = pipeline.landing.manifest.select(
        "file_id",
        F.regexp_replace("file_month", "-", "_").alias("batch_month"),
        F.row_number().over(landed).cast("long").alias("run_number"),
        F.row_number().over(Window.partitionBy("file_month").orderBy("landed_at", "file_id")).alias("nth"),
    ).join(verdicts, "file_id")
    done = lake.read(RUNS, RUN_SCHEMA).select("file_id")
    waiting = runs.join(done, "file_id", "left_anti").collect()
    for nth in sorted({r.nth for r in waiting}):
        wave = [r for r in waiting if r.nth == nth]
        before = _rows_before(lake, RUNS_BEFORE, [(r.file_id, r.batch_month) for r in wave])
        accepted = [(r.file_id, r.batch_month) for r in wave if r.status == "accepted"]
        replace_layers(lake, T.bronze_rows(pipeline.batch_rows(accepted), "batch_month"), [m for _, m in accepted])
        status = F.when(F.col("status") == "accepted", "loaded").otherwise("rejected")
        plan = lake.spark.createDataFrame(
            [(r.run_number, r.file_id, r.status) for r in wave], "run_number long, file_id long, status string"
        ).withColumn("status", status)
        after = _month_rows(lake, [r.batch_month for r in wave], "after")
        lake.put(plan.join(before, "file_id").join(after, "batch_month").select(*RUN_SCHEMA.fieldNames()), RUNS, "file_id")
    return lake.read(RUNS, RUN_SCHEMA)


def month_replace_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each layer held before and after every load run, rejected runs included."""
    return replay_files(TripPipeline.read(spark, root), Lake(spark, fresh_dir(spark, "lake")))


def rollback_month(lake: Lake, trips: DataFrame, month: str) -> DataFrame:
    """Undo the latest load of a month ('YYYY-MM') and report the rows per layer.

    The month's previous accepted file, by the ingest log, takes its place in
    every layer; without one the month becomes empty. ``trips`` holds the rows
    of landed files. Other months are not touched, and a month that was never
    loaded gives no rows. Undoing again goes back one more load.
    """
    label = C.batch_month_label(month)
    loads = loaded_files(lake).where(F.col("batch_month") == label).orderBy(F.desc("load_order")).limit(2).collect()
    columns = "layer string, removed_file_id bigint, restored_file_id bigint, rows_before bigint, rows_after bigint"
    if not loads:
        return lake.spark.createDataFrame([], columns)
    removed, restored = loads[0].file_id, loads[1].file_id if len(loads) > 1 else None
    before = _rows_before(lake, ROLLBACKS_BEFORE, [(removed, label)])
    rows = trips.where(F.col("file_id") == restored if restored is not None else F.lit(False))
    replace_layers(lake, T.bronze_rows(rows, F.lit(label)), [label])
    record_rollback(lake, removed, label)
    both = before.join(_month_rows(lake, [label], "after"), "batch_month")
    layers = [
        F.struct(
            F.lit(layer).alias("layer"),
            F.lit(removed).cast("long").alias("removed_file_id"),
            F.lit(restored).cast("long").alias("restored_file_id"),
            F.col(f"{layer}_before").alias("rows_before"),
            F.col(f"{layer}_after").alias("rows_after"),
        )
        for layer in LAYERS
    ]
    return both.select(F.inline(F.array(*layers)))


def month_rollback(spark: SparkSession, root: str, month: str = "2022-05") -> DataFrame:
    """Load every landed file, then undo the latest load of one month."""
    lake = Lake(spark, fresh_dir(spark, "lake"))
    ingest_files(spark, root, lake.warehouse)
    return rollback_month(lake, read_table(spark, root, "trip_records"), month)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the rows each file gives every layer.

_FILE_ROWS_SQL = (
    "WITH "
    # the layers of every accepted file, not only of the current one
    + LAYER_SQL_CTES.replace(
        "SELECT c.file_id, v.batch_month FROM current_files c JOIN verdicts v USING (file_id) WHERE v.status = 'accepted'",
        "SELECT file_id, CAST(file_id AS VARCHAR) AS batch_month FROM verdicts WHERE status = 'accepted'",
    )
    + """,
file_rows AS (
    SELECT CAST(batch_month AS BIGINT) AS file_id, count(*) AS bronze,
           count(*) FILTER (WHERE ok_sentinel AND ok_zone AND ok_passengers AND ok_amounts) AS silver
    FROM silver_flags GROUP BY batch_month
),
runs AS (
    SELECT row_number() OVER (ORDER BY landed_at, file_id) AS run_number, file_id, v.batch_month,
           CASE WHEN v.status = 'accepted' THEN 'loaded' ELSE 'rejected' END AS status,
           CASE WHEN v.status = 'accepted' THEN coalesce(f.bronze, 0) END AS bronze,
           CASE WHEN v.status = 'accepted' THEN coalesce(f.silver, 0) END AS silver
    FROM landing_files JOIN verdicts v USING (file_id) LEFT JOIN file_rows f USING (file_id)
)"""
)
MONTH_REPLACE_HISTORY_SQL = (
    _FILE_ROWS_SQL
    + """,
held AS (
    SELECT *,
           coalesce(last_value(bronze IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS bronze_before,
           coalesce(last_value(bronze IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING), 0) AS bronze_after,
           coalesce(last_value(silver IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS silver_before,
           coalesce(last_value(silver IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING), 0) AS silver_after
    FROM runs WINDOW w AS (PARTITION BY batch_month ORDER BY run_number)
)
SELECT run_number, file_id, batch_month, status, bronze_before, bronze_after, silver_before, silver_after,
       silver_before AS gold_ai_before, silver_after AS gold_ai_after,
       silver_before AS gold_bi_before, silver_after AS gold_bi_after
FROM held"""
)
MONTH_ROLLBACK_SQL = (
    _FILE_ROWS_SQL
    + """,
loads AS (
    SELECT *, row_number() OVER (ORDER BY run_number DESC) AS age FROM runs
    WHERE batch_month = '2022_05' AND status = 'loaded'
)
SELECT layer, l.file_id AS removed_file_id, p.file_id AS restored_file_id,
       CASE layer WHEN 'bronze' THEN l.bronze ELSE l.silver END AS rows_before,
       coalesce(CASE layer WHEN 'bronze' THEN p.bronze ELSE p.silver END, 0) AS rows_after
FROM (SELECT unnest(['bronze', 'silver', 'gold_ai', 'gold_bi']) AS layer)
JOIN loads l ON l.age = 1 LEFT JOIN loads p ON p.age = 2"""
)
