"""Validation jobs over every landed file: contract, rules, suite, gate, history.

Each job takes the Spark session and the folder holding the input tables
(``landing_files`` and ``trip_records``) and returns a DataFrame. All rule
counts for all files come from one partial aggregation over the trip rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import contract as C
from meterflow.operators import quality as Q
from meterflow.plans.loads import read_history, record_validation
from meterflow.plans.pipeline import _BAD_TYPE_SQL, GATE_CHECKS_SQL_CTES, TripPipeline, _sql_list
from meterflow.session import fresh_dir
from meterflow.sources.lake import Lake
from meterflow.sources.landing import Landing
from meterflow.sources.suites import load_suite, save_suite


def schema_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing, extra and mistyped contract columns of every landed file."""
    manifest = Landing.read(spark, root).manifest
    return Q.schema_contract(manifest).select(
        "file_id", "file_month", "missing_columns", "extra_columns", "bad_type_columns", "passed"
    )


def _files(landing: Landing) -> DataFrame:
    return landing.small(landing.manifest.select("file_id"))


def not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """Nulls (NaN included) in each of the 13 required columns of every landed file."""
    landing = Landing.read(spark, root)
    rules = [Q.Expectation("not_null", c) for c in C.REQUIRED_COLUMNS]
    res = Q.evaluate_expectations(landing.trips, rules, by=["file_id"], groups=_files(landing))
    return res.select(
        "file_id", "column_name", "element_count", "missing_count", (F.col("missing_count") == 0).alias("success")
    )


def non_negative_expectation(
    spark: SparkSession,
    root: str,
    columns: tuple[str, ...] = ("passenger_count", "trip_distance"),
    mostly: float = 1.0,
) -> DataFrame:
    """The non-negative rule with a 'mostly' threshold, per landed file and column."""
    landing = Landing.read(spark, root)
    rules = [Q.Expectation("non_negative", c, mostly) for c in columns]
    res = Q.evaluate_expectations(landing.trips, rules, by=["file_id"], groups=_files(landing))
    return res.select("file_id", *Q.RESULT_COLUMNS[1:])


def datetime_format_expectation(spark: SparkSession, root: str) -> DataFrame:
    """Whole-second check of both trip timestamps, per landed file."""
    landing = Landing.read(spark, root)
    rules = [Q.Expectation("datetime_format", c) for c in C.TIMESTAMP_COLUMNS]
    res = Q.evaluate_expectations(landing.trips, rules, by=["file_id"], groups=_files(landing))
    return res.select("file_id", *Q.RESULT_COLUMNS[1:])


def run_expectation_suite(spark: SparkSession, root: str, suite: str = "saved") -> DataFrame:
    """A named suite on every landed file, one row per file, rule and column."""
    landing = Landing.read(spark, root)
    res = Q.run_suite(landing.trips, Q.SUITES[suite], by=["file_id"], groups=_files(landing))
    return res.select("file_id", *Q.RESULT_COLUMNS, "suite_success")


def strict_type_check(spark: SparkSession, root: str) -> DataFrame:
    """Landed columns whose physical type is not exactly the contract's, before any conversion."""
    return Q.strict_type_deviations(Landing.read(spark, root).manifest)


def suite_report(trips: DataFrame, suite: list[Q.Expectation], files: DataFrame) -> DataFrame:
    """Per landed file: rules evaluated and passed, and the failed ones as 'rule:column'."""
    results = Q.evaluate_expectations(trips, suite, by=["file_id"], groups=files)
    failed = F.when(~F.col("success"), F.concat_ws(":", "rule", "column_name"))
    return (
        results.groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("evaluated"),
            F.count_if("success").alias("successful"),
            F.array_sort(F.collect_list(failed)).alias("failed_rules"),
        )
        .select(
            "file_id",
            "evaluated",
            "successful",
            (F.col("successful") * 100.0 / F.col("evaluated")).alias("success_percent"),
            "failed_rules",
            (F.size("failed_rules") == 0).alias("success"),
        )
    )


def saved_suite_replay(spark: SparkSession, root: str, name: str = "monthly_files") -> DataFrame:
    """Save the notebook suite under a name, load it by that name and run it on every landed file."""
    folder = fresh_dir(spark, "suites")
    save_suite(spark, folder, name, Q.NOTEBOOK_SUITE)
    landing = Landing.read(spark, root)
    return suite_report(landing.trips, load_suite(spark, folder, name), _files(landing))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, NaN, negatives, zeros, min and max of every numeric column per file."""
    landing = Landing.read(spark, root)
    return Q.column_profile(landing.trips, C.NUMERIC_COLUMNS, by=["file_id"], groups=_files(landing))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """All-or-nothing verdict per landed file with the failed checks named."""
    return TripPipeline.read(spark, root).verdicts().select("file_id", "batch_month", "status", "failed")


def validation_history(spark: SparkSession, root: str) -> DataFrame:
    """Run the gate over every landed file once and return the stored history."""
    pipeline = TripPipeline.read(spark, root)
    lake = Lake(spark, fresh_dir(spark, "lake"))
    record_validation(lake, pipeline.checks())
    return read_history(lake)


def summarize_history(history: DataFrame) -> DataFrame:
    """Per file and run: checks evaluated, passed and failed, and the verdict."""
    return (
        history.groupBy("file_id", "batch_month", "run_id")
        .agg(
            F.count(F.lit(1)).alias("checks_evaluated"),
            F.count_if("success").alias("checks_passed"),
            F.count_if(~F.col("success")).alias("checks_failed"),
        )
        .withColumn("success", F.col("checks_failed") == 0)
    )


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Validation report per file for one gate run over every landed file."""
    history = validation_history(spark, root)
    return summarize_history(history).select(
        "file_id", "batch_month", "checks_evaluated", "checks_passed", "checks_failed", "success"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views trip_records and landing_files.


QUALITY_GATE_SQL = "WITH " + GATE_CHECKS_SQL_CTES + "\nSELECT file_id, batch_month, status, failed FROM verdicts"

VALIDATION_SUMMARY_SQL = (
    "WITH "
    + GATE_CHECKS_SQL_CTES
    + """
SELECT file_id, batch_month, count(*) AS checks_evaluated,
       count(*) FILTER (WHERE success) AS checks_passed,
       count(*) FILTER (WHERE NOT success) AS checks_failed,
       count(*) FILTER (WHERE NOT success) = 0 AS success
FROM check_rows GROUP BY file_id, batch_month"""
)

SCHEMA_CONTRACT_CHECK_SQL = f"""
WITH contract AS (SELECT unnest([{_sql_list(C.TRIP_COLUMNS)}]) AS name),
manifest_columns AS (SELECT file_id, unnest(column_names) AS name, unnest(column_types) AS type FROM landing_files),
missing AS (
    SELECT l.file_id, list(c.name ORDER BY c.name) AS names
    FROM landing_files l JOIN contract c ON NOT list_contains(l.column_names, c.name) GROUP BY l.file_id
),
extra AS (
    SELECT file_id, list(DISTINCT name ORDER BY name) AS names FROM manifest_columns
    WHERE name NOT IN (SELECT name FROM contract) GROUP BY file_id
),
bad AS (
    SELECT file_id, list(DISTINCT name ORDER BY name) AS names FROM manifest_columns WHERE {_BAD_TYPE_SQL} GROUP BY file_id
)
SELECT l.file_id, l.file_month,
       coalesce(m.names, CAST([] AS VARCHAR[])) AS missing_columns,
       coalesce(e.names, CAST([] AS VARCHAR[])) AS extra_columns,
       coalesce(b.names, CAST([] AS VARCHAR[])) AS bad_type_columns,
       m.names IS NULL AND e.names IS NULL AND b.names IS NULL AS passed
FROM landing_files l LEFT JOIN missing m USING (file_id) LEFT JOIN extra e USING (file_id) LEFT JOIN bad b USING (file_id)
"""


def _per_file_column_sql(columns: list[str], select: str) -> str:
    """UNION ALL of one per-file aggregate per column; ``select`` uses {c}."""
    parts = [
        f"SELECT l.file_id, '{c}' AS column_name, {select.format(c=c)} "
        f"FROM landing_files l LEFT JOIN trip_records t USING (file_id) GROUP BY l.file_id"
        for c in columns
    ]
    return "\nUNION ALL ".join(parts)


NOT_NULL_CHECK_SQL = _per_file_column_sql(
    C.REQUIRED_COLUMNS,
    "count(t.file_id) AS element_count, "
    "count(t.file_id) FILTER (WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE))) AS missing_count, "
    "count(t.file_id) FILTER (WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE))) = 0 AS success",
).replace("isnan(CAST(lpep_pickup_datetime AS DOUBLE))", "false").replace(
    "isnan(CAST(lpep_dropoff_datetime AS DOUBLE))", "false"
)

_RULE_COUNTS = (
    "count(t.file_id) AS element_count, "
    "count(t.file_id) FILTER (WHERE {missing}) AS missing_count, "
    "count(t.file_id) FILTER (WHERE NOT ({missing}) AND {unexpected}) AS unexpected_count"
)
_RULE_RESULT = """
SELECT file_id, column_name, element_count, missing_count, unexpected_count,
       CASE WHEN element_count - missing_count > 0
            THEN unexpected_count * 100.0 / (element_count - missing_count) END AS unexpected_percent,
       unexpected_count = 0 AS success
FROM ({inner})"""

NON_NEGATIVE_EXPECTATION_SQL = _RULE_RESULT.format(
    inner="\nUNION ALL ".join(
        f"SELECT l.file_id, '{c}' AS column_name, "
        + _RULE_COUNTS.format(missing=f"{c} IS NULL OR isnan({c})", unexpected=f"{c} < 0")
        + " FROM landing_files l LEFT JOIN trip_records t USING (file_id) GROUP BY l.file_id"
        for c in ["passenger_count", "trip_distance"]
    )
)

DATETIME_FORMAT_EXPECTATION_SQL = _RULE_RESULT.format(
    inner="\nUNION ALL ".join(
        f"SELECT l.file_id, '{c}' AS column_name, "
        + _RULE_COUNTS.format(missing=f"{c} IS NULL", unexpected=f"microsecond({c}) % 1000000 <> 0")
        + " FROM landing_files l LEFT JOIN trip_records t USING (file_id) GROUP BY l.file_id"
        for c in C.TIMESTAMP_COLUMNS
    )
)

STRICT_TYPE_CHECK_SQL = f"""
WITH places AS (
    SELECT file_id, unnest(range(1, len(column_names) + 1)) AS position, column_names, column_types FROM landing_files
),
typed AS (
    SELECT file_id, position, column_names[position] AS name, column_types[position] AS type,
           CASE WHEN column_names[position] IN ({_sql_list(C.TIMESTAMP_COLUMNS)}) THEN 'timestamp[us]'
                WHEN column_names[position] = 'store_and_fwd_flag' THEN 'string' ELSE 'double' END AS required_type
    FROM places WHERE column_names[position] IN ({_sql_list(C.TRIP_COLUMNS)})
)
SELECT file_id, position, name AS column_name, required_type, type AS found_type,
       type IS NOT NULL AND NOT ({_BAD_TYPE_SQL}) AS convertible
FROM typed
WHERE type IS DISTINCT FROM required_type AND NOT (name = 'store_and_fwd_flag' AND type IS NOT DISTINCT FROM 'null')
"""

SAVED_SUITE_REPLAY_SQL = """
WITH failures AS (
    SELECT l.file_id,
           list_filter([
               CASE WHEN count(*) FILTER (WHERE microsecond(lpep_dropoff_datetime) % 1000000 <> 0) > 0
                    THEN 'datetime_format:lpep_dropoff_datetime' END,
               CASE WHEN count(*) FILTER (WHERE microsecond(lpep_pickup_datetime) % 1000000 <> 0) > 0
                    THEN 'datetime_format:lpep_pickup_datetime' END,
               CASE WHEN count(*) FILTER (WHERE passenger_count < 0) > 0 THEN 'non_negative:passenger_count' END,
               CASE WHEN count(*) FILTER (WHERE tolls_amount < 0) > 0 THEN 'non_negative:tolls_amount' END,
               CASE WHEN count(*) FILTER (WHERE trip_distance < 0) > 0 THEN 'non_negative:trip_distance' END
           ], lambda x: x IS NOT NULL) AS failed_rules
    FROM landing_files l LEFT JOIN trip_records t USING (file_id) GROUP BY l.file_id
)
SELECT file_id, 5 AS evaluated, 5 - len(failed_rules) AS successful, (5 - len(failed_rules)) * 20.0 AS success_percent,
       failed_rules, len(failed_rules) = 0 AS success
FROM failures
"""

COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"""SELECT l.file_id, '{c}' AS column_name, count(t.file_id) AS row_count,
       count(t.file_id) FILTER (WHERE t.{c} IS NULL) AS null_count,
       count(t.file_id) FILTER (WHERE isnan(CAST(t.{c} AS DOUBLE))) AS nan_count,
       count(t.file_id) FILTER (WHERE NOT isnan(CAST(t.{c} AS DOUBLE)) AND t.{c} < 0) AS negative_count,
       count(t.file_id) FILTER (WHERE NOT isnan(CAST(t.{c} AS DOUBLE)) AND t.{c} = 0) AS zero_count,
       min(CAST(t.{c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(t.{c} AS DOUBLE))) AS min_value,
       max(CAST(t.{c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(t.{c} AS DOUBLE))) AS max_value
FROM landing_files l LEFT JOIN trip_records t USING (file_id) GROUP BY l.file_id"""
    for c in C.NUMERIC_COLUMNS
)
