"""Expectation suites stored as data, so that a later run needs only their name.

Every save appends one row; the newest row of a name is the suite in use, so
saving again replaces a suite without touching what readers have open.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterflow.operators.quality import Expectation, rule_kind

SUITE_SCHEMA = "name string, saved_at string, rules array<struct<rule:string,column:string,mostly:double>>"


def save_suite(spark: SparkSession, folder: str, name: str, rules: Sequence[Expectation]) -> None:
    """Store ``rules`` as the suite called ``name`` under ``folder``."""
    if not rules:
        raise ValueError(f"suite {name!r} has no rules")
    for e in rules:
        rule_kind(e.rule)  # an unknown rule type is an error now, not when the suite runs
    row = (name, datetime.now(UTC).isoformat(timespec="microseconds"), [(e.rule, e.column, float(e.mostly)) for e in rules])
    spark.createDataFrame([row], SUITE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def load_suite(spark: SparkSession, folder: str, name: str) -> list[Expectation]:
    """The suite last saved as ``name``; a name never saved is a ``KeyError``."""
    saved = spark.read.schema(SUITE_SCHEMA).parquet(folder).where(F.col("name") == name)
    newest = saved.orderBy(F.desc("saved_at")).first()
    if newest is None:
        raise KeyError(f"no suite is saved as {name!r}")
    return [Expectation(r["rule"], r["column"], r["mostly"]) for r in newest["rules"]]
