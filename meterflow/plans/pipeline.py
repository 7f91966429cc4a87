"""The trip pipeline: gate, batches and the bronze, silver and gold layers.

``TripPipeline`` wires the landed files to the layer transforms. The gate's
per-file check table is the only thing computed up front: one partial
aggregation over all trip rows, a few rows per landed file, checkpointed to
the shared folder so later stages (and retries after a lost executor) reuse
it without rescanning. Everything else stays lazy, so the path from a landed
file to a gold row is one scan, a broadcast semi-join against the (size
checked) accepted-file list, a filter and a projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import contract as C
from meterflow.operators import quality as Q
from meterflow.operators import transforms as T
from meterflow.session import materialize
from meterflow.sources.landing import Landing, months_frame


@dataclass
class TripPipeline:
    spark: SparkSession
    landing: Landing
    _checks: DataFrame | None = field(default=None, repr=False)
    _accepted: list[tuple[int, str]] | None = field(default=None, repr=False)
    _bronze: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "TripPipeline":
        return cls(spark, Landing.read(spark, root))

    def of_month(self, month: str) -> "TripPipeline":
        """The same pipeline over one month's ('YYYY-MM') current file alone.

        Its file id is pushed into the trip scan, so judging and loading the
        month reads no other file's rows.
        """
        current = self.landing.current_files().where(F.col("file_month") == month).select("file_id")
        ids = [r.file_id for r in current.collect()]  # one at most
        own = F.col("file_id").isin(ids)
        return TripPipeline(
            self.spark, Landing(self.landing.manifest.where(own), self.landing.trips.where(own), len(ids))
        )

    # -- gate ---------------------------------------------------------------

    def checks(self) -> DataFrame:
        """Every gate check evaluated for every landed file (checkpointed)."""
        if self._checks is None:
            self._checks = materialize(Q.gate_checks(self.landing.manifest, self.landing.trips), "gate")
        return self._checks

    def verdicts(self) -> DataFrame:
        """Per landed file: batch_month, failed checks (sorted), status, raw_rows."""
        return Q.gate_verdicts(self.checks())

    # -- batches ------------------------------------------------------------

    def batches(self) -> DataFrame:
        """Per landed month: its current file, that file's status and raw rows."""
        current = self.landing.current_files().select("file_month", "batch_month", "file_id")
        verdicts = self.verdicts().select("file_id", "status", "raw_rows", "failed")
        return current.join(verdicts, "file_id", "left")

    def month_status(self, first: str, last: str) -> DataFrame:
        """One row per calendar month: file_id, status (loaded/rejected/missing), raw_rows."""
        months = months_frame(self.spark, first, last)
        b = self.batches().drop("batch_month")
        return months.join(b, "file_month", "left").select(
            "batch_month",
            "file_month",
            F.col("file_id").cast("long"),
            F.when(F.col("file_id").isNull(), "missing")
            .when(F.col("status") == "accepted", "loaded")
            .otherwise("rejected")
            .alias("status"),
            F.when(F.col("file_id").isNull(), F.lit(0)).otherwise(F.coalesce("raw_rows", F.lit(0))).cast("long").alias("raw_rows"),
        )

    def accepted_batches(self) -> DataFrame:
        """(file_id, batch_month) of every month whose current file is accepted."""
        return self.batches().where(F.col("status") == "accepted").select("file_id", "batch_month")

    def accepted_list(self) -> list[tuple[int, str]]:
        """(file_id, batch_month) of the accepted current files, resolved once.

        This is control metadata, at most one entry per landed file.
        """
        if self._accepted is None:
            rows = self.accepted_batches().collect()
            self._accepted = sorted((r.file_id, r.batch_month) for r in rows)
        return self._accepted

    def batch_rows(self, pairs: list[tuple[int, str]]) -> DataFrame:
        """Raw trip rows of the given (file_id, batch_month) pairs, labelled.

        The file ids are pushed into the scan as a literal IN list, so Parquet
        row groups of other files are skipped; a broadcast join against the
        pairs (bounded by the manifest) attaches each row's batch label.
        """
        # A literal table built in the JVM (no Python-side data to ship).
        files = self.spark.range(1).select(
            F.inline(
                F.array(
                    *[F.struct(F.lit(f).cast("long").alias("file_id"), F.lit(m).alias("batch_month")) for f, m in pairs]
                )
                if pairs
                else F.array().cast("array<struct<file_id:bigint,batch_month:string>>")
            )
        )
        rows = self.landing.trips.where(F.col("file_id").isin([p[0] for p in pairs]))
        return rows.join(self.landing.small(files), "file_id")

    def accepted_rows(self, months: list[str] | None = None) -> DataFrame:
        pairs = [p for p in self.accepted_list() if months is None or p[1] in months]
        return self.batch_rows(pairs)

    # -- layers (lazy) ----------------------------------------------------

    def bronze(self, months: list[str] | None = None) -> DataFrame:
        """Bronze rows computed from the landed files (lazy; what a layer write consumes)."""
        return T.bronze_rows(self.accepted_rows(months), "batch_month")

    def stored(self) -> "TripPipeline":
        """Write bronze for every accepted month once; later layers read that copy.

        For jobs that read the trips many times, such as model training. A
        report that reads them once or twice scans only its own columns of the
        landed files instead.
        """
        if self._bronze is None:
            self._bronze = materialize(self.bronze(), "bronze")
        return self

    def _base(self, months: list[str] | None) -> DataFrame:
        return self._bronze if months is None and self._bronze is not None else self.bronze(months)

    def silver(self, months: list[str] | None = None) -> DataFrame:
        return T.silver_rows(self._base(months))

    def gold_ai(self, months: list[str] | None = None) -> DataFrame:
        return T.gold_ai_rows(self.silver(months))

    def gold_bi(self, months: list[str] | None = None, corrected: bool = False) -> DataFrame:
        return T.gold_bi_rows(self.silver(months), corrected=corrected)

    def staged(self, month: str) -> DataFrame:
        """Staging rows of one month ('YYYY-MM'); empty unless its batch is accepted."""
        label = C.batch_month_label(month)
        rows = self.accepted_rows([label])
        return T.stage_rows(rows).select(*C.TRIP_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the gate and the layers, over views named
# trip_records and landing_files. Tests run it to check the DataFrame plans;
# the query-specific statements in the other plan modules build on it.


def _sql_list(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _missing_sql(column: str) -> str:
    floating = column not in ("VendorID", "PULocationID", "DOLocationID", *C.TIMESTAMP_COLUMNS)
    return f"{column} IS NULL OR isnan({column})" if floating else f"{column} IS NULL"


def _fill_sql(column: str) -> str:
    return f"CASE WHEN {column} IS NULL OR isnan({column}) THEN -999 ELSE {column} END"


_BAD_TYPE_SQL = (
    f"(name IN ({_sql_list(C.NUMERIC_COLUMNS)}) AND NOT (type IN ({_sql_list(C.NUMERIC_PHYSICAL_TYPES)})"
    f" OR (name IN ({_sql_list(C.NULLABLE_COLUMNS)}) AND type = 'null')))"
    f" OR (name IN ({_sql_list(C.TIMESTAMP_COLUMNS)}) AND type <> 'timestamp[us]')"
    f" OR (name = 'store_and_fwd_flag' AND type NOT IN ('string', 'null'))"
)

GATE_CHECKS_SQL_CTES = f"""
file_counts AS (
    SELECT file_id,
           count(*) AS raw_rows,
           count(*) FILTER (WHERE {' OR '.join(_missing_sql(c) for c in C.REQUIRED_COLUMNS)}) AS null_rows,
           count(*) FILTER (WHERE passenger_count < 0) AS neg_passengers,
           count(*) FILTER (WHERE trip_distance < 0) AS neg_distance,
           count(*) FILTER (WHERE microsecond(lpep_pickup_datetime) % 1000000 <> 0) AS frac_pickup,
           count(*) FILTER (WHERE microsecond(lpep_dropoff_datetime) % 1000000 <> 0) AS frac_dropoff
    FROM trip_records GROUP BY file_id
),
manifest_columns AS (
    SELECT file_id, unnest(column_names) AS name, unnest(column_types) AS type FROM landing_files
),
type_checks AS (
    SELECT file_id, count(*) FILTER (WHERE {_BAD_TYPE_SQL}) AS bad_types FROM manifest_columns GROUP BY file_id
),
file_checks AS (
    SELECT l.file_id,
           replace(l.file_month, '-', '_') AS batch_month,
           CAST(coalesce(f.raw_rows, 0) AS BIGINT) AS raw_rows,
           len(l.column_names) = {len(C.TRIP_COLUMNS)}
               AND list_sort(l.column_names) = list_sort([{_sql_list(C.TRIP_COLUMNS)}]) AS columns_ok,
           coalesce(t.bad_types, 0) = 0 AS types_ok,
           coalesce(f.null_rows, 0) = 0 AS not_null_ok,
           coalesce(f.neg_passengers, 0) = 0 AS passengers_ok,
           coalesce(f.neg_distance, 0) = 0 AS distance_ok,
           coalesce(f.frac_pickup, 0) = 0 AS pickup_ok,
           coalesce(f.frac_dropoff, 0) = 0 AS dropoff_ok
    FROM landing_files l LEFT JOIN file_counts f USING (file_id) LEFT JOIN type_checks t USING (file_id)
),
check_rows AS (
    SELECT file_id, batch_month, 'contract' AS stage, 'columns' AS check_name, columns_ok AS success FROM file_checks
    UNION ALL SELECT file_id, batch_month, 'contract', 'types', types_ok FROM file_checks
    UNION ALL SELECT file_id, batch_month, 'contract', 'not_null', not_null_ok FROM file_checks
    UNION ALL SELECT file_id, batch_month, 'suite', 'non_negative_passenger_count', passengers_ok FROM file_checks
        WHERE columns_ok AND types_ok AND not_null_ok
    UNION ALL SELECT file_id, batch_month, 'suite', 'non_negative_trip_distance', distance_ok FROM file_checks
        WHERE columns_ok AND types_ok AND not_null_ok
    UNION ALL SELECT file_id, batch_month, 'suite', 'datetime_format_pickup', pickup_ok FROM file_checks
        WHERE columns_ok AND types_ok AND not_null_ok
    UNION ALL SELECT file_id, batch_month, 'suite', 'datetime_format_dropoff', dropoff_ok FROM file_checks
        WHERE columns_ok AND types_ok AND not_null_ok
),
verdicts AS (
    SELECT file_id, batch_month,
           CASE WHEN count(*) FILTER (WHERE NOT success) = 0 THEN 'accepted' ELSE 'rejected' END AS status,
           coalesce(list(check_name ORDER BY check_name) FILTER (WHERE NOT success), CAST([] AS VARCHAR[])) AS failed
    FROM check_rows GROUP BY file_id, batch_month
)"""

LAYER_SQL_CTES = (
    GATE_CHECKS_SQL_CTES
    + f""",
current_files AS (
    SELECT file_month, file_id, files_landed FROM (
        SELECT file_month, file_id, count(*) OVER (PARTITION BY file_month) AS files_landed,
               row_number() OVER (PARTITION BY file_month ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM landing_files) WHERE rn = 1
),
accepted_batches AS (
    SELECT c.file_id, v.batch_month FROM current_files c JOIN verdicts v USING (file_id) WHERE v.status = 'accepted'
),
bronze AS (
    SELECT CAST(round(VendorID) AS BIGINT) AS vendorid,
           CAST(round({_fill_sql('RatecodeID')}) AS BIGINT) AS ratecodeid,
           CAST(round(PULocationID) AS BIGINT) AS pickup_locationid,
           CAST(round(DOLocationID) AS BIGINT) AS dropoff_locationid,
           lpep_pickup_datetime AS pickup_datetime,
           lpep_dropoff_datetime AS dropoff_datetime,
           coalesce(store_and_fwd_flag, '-999') AS store_and_fwd_flag,
           CAST(round({_fill_sql('passenger_count')}) AS BIGINT) AS passenger_count,
           trip_distance,
           CAST(round({_fill_sql('trip_type')}) AS BIGINT) AS trip_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           CAST(round(CASE WHEN isnan(ehail_fee) THEN NULL ELSE ehail_fee END) AS BIGINT) AS ehail_fee,
           improvement_surcharge, total_amount,
           CAST(round({_fill_sql('payment_type')}) AS BIGINT) AS payment_type,
           CAST({_fill_sql('congestion_surcharge')} AS DOUBLE) AS congestion_surcharge,
           a.batch_month
    FROM trip_records r JOIN accepted_batches a USING (file_id)
),
silver_flags AS (
    SELECT *,
           coalesce(ratecodeid <> -999 AND passenger_count <> -999 AND payment_type <> -999 AND trip_type <> -999
                    AND congestion_surcharge <> -999 AND store_and_fwd_flag <> '-999', false) AS ok_sentinel,
           coalesce(pickup_locationid BETWEEN {C.ZONE_MIN} AND {C.ZONE_MAX}
                    AND dropoff_locationid BETWEEN {C.ZONE_MIN} AND {C.ZONE_MAX}, false) AS ok_zone,
           coalesce(passenger_count > 0, false) AS ok_passengers,
           coalesce({' AND '.join(f'{c} >= 0 AND NOT isnan({c})' for c in ['trip_distance', 'fare_amount', 'total_amount', 'mta_tax', 'tip_amount', 'tolls_amount'])}, false) AS ok_amounts
    FROM bronze
),
silver AS (
    SELECT * EXCLUDE (ok_sentinel, ok_zone, ok_passengers, ok_amounts) FROM silver_flags
    WHERE ok_sentinel AND ok_zone AND ok_passengers AND ok_amounts
),
gold_base AS (
    SELECT *,
           CAST(year(dropoff_datetime) AS BIGINT) AS dropoff_year,
           CAST(month(dropoff_datetime) AS BIGINT) AS dropoff_month,
           CAST(day(dropoff_datetime) AS BIGINT) AS dropoff_day,
           CAST(year(pickup_datetime) AS BIGINT) AS pickup_year,
           CAST(month(pickup_datetime) AS BIGINT) AS pickup_month,
           CAST(day(pickup_datetime) AS BIGINT) AS pickup_day,
           CAST(date_sub('second', dropoff_datetime, pickup_datetime) AS BIGINT) AS trip_duration,
           CASE WHEN total_amount = 0 THEN 0.0
                ELSE round(tip_amount * 100.0 / total_amount * 100.0) / 100.0 END AS tip_rate
    FROM silver
),
gold_bi AS (
    SELECT * EXCLUDE (tip_rate),
           CASE WHEN trip_duration <> 0 THEN trip_distance * 3600.0 / trip_duration
                WHEN trip_distance = 0 THEN 'nan'::DOUBLE
                WHEN trip_distance > 0 THEN 'inf'::DOUBLE
                ELSE '-inf'::DOUBLE END AS avg_speed,
           tip_rate
    FROM gold_base
)"""
)
