"""Landed files judged by what earlier accepted files looked like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow import contract as C
from meterflow.plans.pipeline import GATE_CHECKS_SQL_CTES, TripPipeline

MIN_HISTORY = 3


def file_measures(files: DataFrame, trips: DataFrame) -> DataFrame:
    """Row count, and null share and median of every numeric column, per file.

    Null and NaN are both missing. The median is the smallest value that at
    least half of the others don't exceed. A measure that a file can't have,
    for want of rows or values, is null. Medians come from counts per distinct
    value, so a large file isn't sorted.
    """
    aggregates = [F.count(F.lit(1)).alias("rows")]
    for c in C.NUMERIC_COLUMNS:
        value = f"nullif(CAST({c} AS DOUBLE), CAST('NaN' AS DOUBLE))"
        aggregates += [
            F.expr(f"count({value})").alias(f"{c}_n"),
            F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})").alias(f"{c}_median"),
        ]
    measures = [F.struct(F.lit("row_count").alias("measure"), F.coalesce("rows", F.lit(0)).cast("double").alias("value"))]
    for c in C.NUMERIC_COLUMNS:
        share = (F.col("rows") - F.col(f"{c}_n")) / F.col("rows")
        measures += [
            F.struct(F.lit(f"null_share:{c}").alias("measure"), share.alias("value")),
            F.struct(F.lit(f"median:{c}").alias("measure"), F.col(f"{c}_median").alias("value")),
        ]
    measured = trips.groupBy("file_id").agg(*aggregates)
    return files.join(measured, "file_id", "left").select(*files.columns, F.inline(F.array(*measures)))


def unusual_measures(measures: DataFrame) -> DataFrame:
    """Hold each file's measures against those of the accepted files before it.

    ``measures`` has file_id, landed_at, accepted, measure and value. A value
    is unusual if it lies further outside the range seen so far than that range
    is wide. Files with fewer than three accepted ones before them aren't judged.
    """
    before = Window.partitionBy("measure").orderBy("landed_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("accepted"), F.col("value"))
    history = measures.withColumns(
        {
            "files": F.count_if("accepted").over(before),
            "lowest": F.min(known).over(before),
            "highest": F.max(known).over(before),
        }
    ).where((F.col("files") >= MIN_HISTORY) & F.col("value").isNotNull() & F.col("lowest").isNotNull())
    width = F.col("highest") - F.col("lowest")
    unusual = (F.col("value") < F.col("lowest") - width) | (F.col("value") > F.col("highest") + width)
    return history.select("file_id", "measure", "value", "lowest", "highest", unusual.alias("unusual"))


def landed_file_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every landed file against the accepted files that landed before it."""
    pipeline = TripPipeline.read(spark, root)
    accepted = pipeline.verdicts().select("file_id", (F.col("status") == "accepted").alias("accepted"))
    files = pipeline.landing.manifest.select("file_id", "landed_at").join(accepted, "file_id")
    return unusual_measures(file_measures(files, pipeline.landing.trips))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views trip_records and landing_files.

LANDED_FILE_ANOMALIES_SQL = (
    "WITH "
    + GATE_CHECKS_SQL_CTES
    + ",\nmeasures AS (\nSELECT file_id, 'row_count' AS measure, CAST(raw_rows AS DOUBLE) AS value FROM file_checks"
    + "".join(
        f"""
UNION ALL SELECT file_id, 'null_share:{c}', avg(CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 1.0 ELSE 0.0 END)
    FROM trip_records GROUP BY file_id
UNION ALL SELECT file_id, 'median:{c}', quantile_disc(CAST({c} AS DOUBLE), 0.5) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE)))
    FROM trip_records GROUP BY file_id"""
        for c in C.NUMERIC_COLUMNS
    )
    + """
),
files AS (SELECT file_id, landed_at, status = 'accepted' AS accepted FROM landing_files JOIN verdicts USING (file_id)),
history AS (
    SELECT f.file_id, h.file_id AS earlier FROM files f
    JOIN files h ON h.accepted AND (h.landed_at, h.file_id) < (f.landed_at, f.file_id)
),
judged AS (SELECT file_id FROM history GROUP BY file_id HAVING count(*) >= 3),
ranges AS (
    SELECT h.file_id, measure, min(value) AS lowest, max(value) AS highest
    FROM history h JOIN judged USING (file_id) JOIN measures m ON m.file_id = h.earlier WHERE value IS NOT NULL
    GROUP BY h.file_id, measure
)
SELECT file_id, measure, value, lowest, highest,
       value < lowest - (highest - lowest) OR value > highest + (highest - lowest) AS unusual
FROM ranges JOIN measures USING (file_id, measure) WHERE value IS NOT NULL"""
)
