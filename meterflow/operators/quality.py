"""Data-quality operators: schema contract, expectations, suites and the gate.

Every rule is a pair of column predicates (``missing`` and ``unexpected``).
A suite of rules is evaluated in ONE aggregation per group (a landed file or
a batch): Spark runs it as a partial aggregate on every task and a tiny final
aggregate, so a file holding a third of all rows costs no more than any
other. The per-rule rows are then unfolded with ``inline``.

A rule passes when the share of non-missing values that are not unexpected
is at least ``mostly`` (1 by default); with no non-missing values it passes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from meterflow import contract as C
from meterflow.functions.columns import has_fractional_second, is_missing


@dataclass(frozen=True)
class RuleKind:
    """How a named rule judges one column."""

    name: str
    unexpected: Callable[[Column], Column]
    missing: Callable[[Column], Column]


_RULES: dict[str, RuleKind] = {}


def register_expectation(
    name: str,
    unexpected: Callable[[Column], Column],
    missing: Callable[[Column], Column] | None = None,
) -> RuleKind:
    """Register a custom column rule that suites can call by name.

    ``unexpected`` maps the column to a boolean that is true for a failing
    value; it is only applied to values that are not missing. ``missing``
    defaults to null or NaN (NaN is only checked in floating columns).
    """
    kind = RuleKind(name, unexpected, missing or is_missing)
    _RULES[name] = kind
    return kind


def rule_kind(name: str) -> RuleKind:
    return _RULES[name]


# Value below zero; null and NaN count as missing and are ignored.
register_expectation("non_negative", lambda c: c < 0, is_missing)
# Timestamp whose text form is not 'yyyy-MM-dd HH:mm:ss', i.e. a fractional second.
register_expectation("datetime_format", has_fractional_second)
# Null or NaN value: every non-missing value passes, so success means no missing values.
register_expectation("not_null", lambda c: F.lit(False), is_missing)


@dataclass(frozen=True)
class Expectation:
    rule: str
    column: str
    mostly: float = 1.0


# The saved suite, and the notebook variant that adds a tolls rule.
SAVED_SUITE = [
    Expectation("datetime_format", "lpep_pickup_datetime"),
    Expectation("datetime_format", "lpep_dropoff_datetime"),
    Expectation("non_negative", "passenger_count"),
    Expectation("non_negative", "trip_distance"),
]
NOTEBOOK_SUITE = SAVED_SUITE + [Expectation("non_negative", "tolls_amount")]
SUITES = {"saved": SAVED_SUITE, "notebook": NOTEBOOK_SUITE}

RESULT_COLUMNS = [
    "rule",
    "column_name",
    "element_count",
    "missing_count",
    "unexpected_count",
    "unexpected_percent",
    "success",
]


def _floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def missing_value(df: DataFrame, column: str) -> Column:
    """Null, or NaN for a floating column."""
    return is_missing(column) if _floating(df, column) else F.col(column).isNull()


def _rule_aggregates(df: DataFrame, expectations: Sequence[Expectation]) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, e in enumerate(expectations):
        kind = rule_kind(e.rule)
        c = F.col(e.column)
        # NaN only exists in floating columns; elsewhere "missing" means null.
        missing = kind.missing(c) if _floating(df, e.column) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
        aggs.append(F.count_if(~missing & kind.unexpected(c)).alias(f"_u{i}"))
    return aggs


def rule_success(
    element: Column, missing: Column, unexpected: Column, mostly: Column | float
) -> Column:
    """Pass when the passing share of non-missing values reaches ``mostly``."""
    present = element - missing
    return (present == 0) | ((present - unexpected) / present >= mostly)


def evaluate_expectations(
    df: DataFrame,
    expectations: Sequence[Expectation],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """One result row per group and expectation, from a single aggregation.

    ``groups`` (optional) lists every group that must appear, for example
    every landed file, so groups with no rows still get a result (counts 0).
    """
    by = list(by)
    aggs = _rule_aggregates(df, expectations)
    counts = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    if groups is not None:
        counts = groups.select(*by).join(counts, by, "left")
    structs = [
        F.struct(
            F.lit(e.rule).alias("rule"),
            F.lit(e.column).alias("column_name"),
            F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("element_count"),
            F.coalesce(F.col(f"_m{i}"), F.lit(0)).cast("long").alias("missing_count"),
            F.coalesce(F.col(f"_u{i}"), F.lit(0)).cast("long").alias("unexpected_count"),
            F.lit(float(e.mostly)).alias("mostly"),
            F.lit(i).alias("rule_order"),
        )
        for i, e in enumerate(expectations)
    ]
    rows = counts.select(*by, F.inline(F.array(*structs)))
    present = F.col("element_count") - F.col("missing_count")
    return rows.select(
        *by,
        "rule",
        "column_name",
        "element_count",
        "missing_count",
        "unexpected_count",
        F.when(present > 0, F.col("unexpected_count") * 100.0 / present).alias("unexpected_percent"),
        rule_success(
            F.col("element_count"), F.col("missing_count"), F.col("unexpected_count"), F.col("mostly")
        ).alias("success"),
        "rule_order",
    )


def run_suite(
    df: DataFrame,
    suite: Sequence[Expectation],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Evaluate a suite; ``suite_success`` is true when every rule of the group passes."""
    from pyspark.sql import Window

    results = evaluate_expectations(df, suite, by, groups)
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return results.withColumn("suite_success", F.min(F.col("success").cast("int")).over(w) == 1)


# ---------------------------------------------------------------------------
# Schema contract, judged from a manifest of physical column names and types.


def _bad_type(name: Column, typ: Column) -> Column:
    nullable = name.isin(C.NULLABLE_COLUMNS)
    numeric_ok = typ.isin(C.NUMERIC_PHYSICAL_TYPES) | (nullable & (typ == C.NULL_PHYSICAL_TYPE))
    text_ok = typ.isin(C.TEXT_PHYSICAL_TYPES + [C.NULL_PHYSICAL_TYPE])
    return (
        (name.isin(C.NUMERIC_COLUMNS) & ~numeric_ok)
        | (name.isin(C.TIMESTAMP_COLUMNS) & (typ != C.TIMESTAMP_PHYSICAL_TYPE))
        | (name.isin(C.TEXT_COLUMNS) & ~text_ok)
    )


def schema_contract(manifest: DataFrame, names: str = "column_names", types: str = "column_types") -> DataFrame:
    """Add missing, extra and mistyped column lists and ``passed`` to a manifest.

    Names compare case-sensitively and order is free. Each list is sorted.
    """
    contract = F.array(*[F.lit(c) for c in C.TRIP_COLUMNS])
    zipped = F.arrays_zip(F.col(names).alias("n"), F.col(types).alias("t"))
    bad = F.transform(F.filter(zipped, lambda z: _bad_type(z["n"], z["t"])), lambda z: z["n"])
    out = manifest.withColumns(
        {
            "missing_columns": F.array_sort(F.array_except(contract, F.col(names))),
            "extra_columns": F.array_sort(F.array_except(F.col(names), contract)),
            "bad_type_columns": F.array_sort(F.array_distinct(bad)),
        }
    )
    return out.withColumn(
        "passed",
        (F.size("missing_columns") == 0) & (F.size("extra_columns") == 0) & (F.size("bad_type_columns") == 0),
    )


def strict_type_deviations(manifest: DataFrame, names: str = "column_names", types: str = "column_types") -> DataFrame:
    """Contract columns whose physical type is not exactly the contract's.

    Nothing is converted: one row per file and place (from 1) of a contract
    column with another type, or with none. ``convertible`` tells whether
    ``schema_contract`` would accept the type.
    """
    places = manifest.select("file_id", F.posexplode(F.arrays_zip(F.col(names).alias("n"), F.col(types).alias("t"))))
    name, found = F.col("col.n"), F.col("col.t")
    required = (
        F.when(name.isin(C.TIMESTAMP_COLUMNS), C.TIMESTAMP_PHYSICAL_TYPE)
        .when(name.isin(C.TEXT_COLUMNS), C.TEXT_PHYSICAL_TYPES[0])
        .when(name.isin(C.NUMERIC_COLUMNS), "double")
    )
    exact = (found == required) | (name.isin(C.TEXT_COLUMNS) & (found == C.NULL_PHYSICAL_TYPE))
    return places.where(required.isNotNull() & ~F.coalesce(exact, F.lit(False))).select(
        "file_id",
        (F.col("pos") + 1).cast("long").alias("position"),
        name.alias("column_name"),
        required.alias("required_type"),
        found.alias("found_type"),
        F.coalesce(~_bad_type(name, found), F.lit(False)).alias("convertible"),
    )


def columns_exact(names: str = "column_names") -> Column:
    """Exactly the 20 contract names, each once."""
    contract = F.array_sort(F.array(*[F.lit(c) for c in C.TRIP_COLUMNS]))
    return (F.size(names) == len(C.TRIP_COLUMNS)) & (F.array_sort(F.col(names)) == contract)


# ---------------------------------------------------------------------------
# The gate: contract checks, then the saved suite.

GATE_SUITE_CHECKS = [
    ("non_negative_passenger_count", "_u_pc"),
    ("non_negative_trip_distance", "_u_td"),
    ("datetime_format_pickup", "_u_pu"),
    ("datetime_format_dropoff", "_u_do"),
]


def file_check_counts(trips: DataFrame, key: str = "file_id") -> DataFrame:
    """Per file, the counts every gate check needs, in one aggregation."""
    return trips.groupBy(key).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(reduce(lambda a, b: a | b, [missing_value(trips, c) for c in C.REQUIRED_COLUMNS])).alias(
            "_null_rows"
        ),
        F.count_if(~is_missing("passenger_count") & (F.col("passenger_count") < 0)).alias("_u_pc"),
        F.count_if(~is_missing("trip_distance") & (F.col("trip_distance") < 0)).alias("_u_td"),
        F.count_if(has_fractional_second("lpep_pickup_datetime")).alias("_u_pu"),
        F.count_if(has_fractional_second("lpep_dropoff_datetime")).alias("_u_do"),
    )


def gate_checks(manifest: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per check evaluated for every landed file.

    Contract checks ('columns', 'types', 'not_null') are always evaluated;
    the four suite checks only when all three pass. Columns: file_id,
    batch_month, stage, check_name, success, check_order, raw_rows.
    """
    counts = file_check_counts(trips)
    files = schema_contract(manifest.select("file_id", "file_month", "column_names", "column_types"))
    joined = files.join(counts, "file_id", "left").withColumns(
        {
            "batch_month": F.regexp_replace("file_month", "-", "_"),
            "raw_rows": F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long"),
        }
    )
    contract_checks = [
        ("columns", columns_exact()),
        ("types", F.size("bad_type_columns") == 0),
        ("not_null", F.coalesce(F.col("_null_rows"), F.lit(0)) == 0),
    ]
    suite_checks = [(name, F.coalesce(F.col(cnt), F.lit(0)) == 0) for name, cnt in GATE_SUITE_CHECKS]
    structs = [
        F.struct(F.lit("contract").alias("stage"), F.lit(n).alias("check_name"), ok.alias("success"), F.lit(i).alias("check_order"))
        for i, (n, ok) in enumerate(contract_checks)
    ] + [
        F.struct(F.lit("suite").alias("stage"), F.lit(n).alias("check_name"), ok.alias("success"), F.lit(3 + i).alias("check_order"))
        for i, (n, ok) in enumerate(suite_checks)
    ]
    contract_ok = contract_checks[0][1] & contract_checks[1][1] & contract_checks[2][1]
    checks = joined.select(
        "file_id", "batch_month", "raw_rows", contract_ok.alias("_contract_ok"), F.inline(F.array(*structs))
    )
    return checks.where((F.col("stage") == "contract") | F.col("_contract_ok")).drop("_contract_ok")


def gate_verdicts(checks: DataFrame) -> DataFrame:
    """Collapse gate checks to one verdict per file: failed names sorted, status.

    A file has at most seven checks, so the per-file list is bounded.
    """
    return checks.groupBy("file_id", "batch_month").agg(
        F.array_sort(F.collect_list(F.when(~F.col("success"), F.col("check_name")))).alias("failed"),
        F.max("raw_rows").alias("raw_rows"),
    ).withColumn("status", F.when(F.size("failed") == 0, "accepted").otherwise("rejected"))


def column_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Per group and column: rows, nulls, NaN, negatives, zeros, min and max.

    Negatives, zeros, min and max only consider values that are neither null
    nor NaN (min and max are null when there are none). One aggregation for
    all columns; ``groups`` lists groups that must appear even with no rows.
    """
    by = list(by)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        ok = v.isNotNull() & ~F.isnan(v)
        aggs += [
            F.count_if(v.isNull()).alias(f"_n{i}"),
            F.count_if(F.isnan(v)).alias(f"_nan{i}"),
            F.count_if(ok & (v < 0)).alias(f"_neg{i}"),
            F.count_if(ok & (v == 0)).alias(f"_z{i}"),
            F.min(F.when(ok, v)).alias(f"_min{i}"),
            F.max(F.when(ok, v)).alias(f"_max{i}"),
        ]
    counts = df.groupBy(*by).agg(*aggs)
    if groups is not None:
        counts = groups.select(*by).join(counts, by, "left")

    def n(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            n("_rows").alias("row_count"),
            n(f"_n{i}").alias("null_count"),
            n(f"_nan{i}").alias("nan_count"),
            n(f"_neg{i}").alias("negative_count"),
            n(f"_z{i}").alias("zero_count"),
            F.col(f"_min{i}").alias("min_value"),
            F.col(f"_max{i}").alias("max_value"),
        )
        for i, c in enumerate(columns)
    ]
    return counts.select(*by, F.inline(F.array(*structs)))
