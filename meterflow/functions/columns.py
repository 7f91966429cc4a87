"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Timestamps are zone-less (``timestamp_ntz``); every
duration is computed by interval subtraction, which ignores the session
time zone and daylight-saving shifts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow import contract as C


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values pass through (the input appears once)."""
    return F.nanvl(col(c).cast("double"), F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    """True for null or NaN, never null itself."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def round_half_away(c: str | Column) -> Column:
    """Round a double to a whole number, halves away from zero.

    Plain double arithmetic instead of ``round``, which goes through a decimal
    per value. Exact: below 2^52 adding 0.5 cannot round, and larger doubles
    are already whole.
    """
    x = col(c)
    return F.when(F.abs(x) < 2.0**52, F.signum(x) * F.floor(F.abs(x) + 0.5)).otherwise(x)


def round_to_long(c: str | Column) -> Column:
    """Round half away from zero, then cast to bigint (null when out of range).

    ``round`` references its input once, which matters here: filters on the
    result are pushed below the projection with the expression inlined.
    """
    return F.round(nan_to_null(c)).try_cast("long")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, fractions truncated toward zero.

    Interval subtraction of ``timestamp_ntz`` values is wall-clock arithmetic,
    so no time zone or daylight shift applies.
    """
    return (col(end) - col(start)).cast("long")


def has_fractional_second(c: str | Column) -> Column:
    """True when a timestamp carries a non-zero fraction of a second."""
    c = col(c)
    return F.extract(F.lit("SECOND"), c) != F.second(c)


def timestamp_text(c: str | Column) -> Column:
    """Render a timestamp as 'yyyy-MM-dd HH:mm:ss' (fractions dropped), in no time zone."""
    return F.substring(col(c).cast("string"), 1, 19)


def parse_timestamp_text(c: str | Column) -> Column:
    """Parse staged timestamp text back into a zone-less timestamp."""
    return F.to_timestamp_ntz(col(c), F.lit("yyyy-MM-dd HH:mm:ss"))


def month_label(month_text: str | Column) -> Column:
    """'YYYY-MM' -> 'YYYY_MM'."""
    return F.regexp_replace(col(month_text), "-", "_")


def month_start(batch_month: str | Column) -> Column:
    """First day of the month named by a 'YYYY_MM' label, as a date."""
    return F.to_date(F.concat(F.regexp_replace(col(batch_month), "_", "-"), F.lit("-01")))


def avg_speed(distance: str | Column, duration_seconds: str | Column) -> Column:
    """distance * 3600 / duration with IEEE semantics for a zero duration.

    A zero duration gives +/- infinity by the sign of the distance, and NaN
    when the distance is 0 too. Spark's ANSI mode would raise instead, so the
    special values are produced explicitly.
    """
    d = col(duration_seconds)
    dist = col(distance)
    return (
        F.when(d != 0, dist * 3600.0 / d.cast("double"))
        .when(dist == 0, F.lit(float("nan")))
        .when(dist > 0, F.lit(float("inf")))
        .when(dist < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def avg_speed_or_null(distance: str | Column, duration_seconds: str | Column) -> Column:
    """distance * 3600 / duration, null when the duration is 0."""
    d = col(duration_seconds)
    return F.when(d != 0, col(distance) * 3600.0 / d.cast("double"))


def tip_rate(tip: str | Column, total: str | Column) -> Column:
    """Tip as a percentage of the total, to two places; 0 when the total is 0.

    Rounding is half away from zero on the scaled binary value, computed as
    round(rate * 100) / 100.
    """
    t = col(total)
    rate = col(tip) * 100.0 / t
    return F.when(t == 0, F.lit(0.0)).otherwise(round_half_away(rate * 100.0) / 100.0)


def fill_sentinels() -> dict[str, Column]:
    """Expressions that replace null or NaN with the staging sentinels."""
    sentinel = F.lit(float(C.SENTINEL))
    out = {c: F.coalesce(F.nanvl(F.col(c).cast("double"), sentinel), sentinel) for c in C.SENTINEL_NUMERIC_COLUMNS}
    out["store_and_fwd_flag"] = F.coalesce(F.col("store_and_fwd_flag"), F.lit(C.SENTINEL_TEXT))
    return out
