"""Ordered per-key scans that stay distributed when one key is huge.

A window ``PARTITION BY key ORDER BY ...`` puts every row of a key in one
task. These helpers split each key's rows into chunks (for example the day
of a timestamp), run the window inside each (key, chunk), and stitch chunks
together through a per-chunk summary: one row per key and chunk, so the
cross-chunk window is bounded by the number of chunks, not of rows.

``order`` is a struct column that totally orders the rows of a key and
``chunk`` a column that is monotone in it (a coarser key of the order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def chunked_lag(df: DataFrame, key: str | Sequence[str], order: str, chunk: str, value: str, out: str) -> DataFrame:
    """``out`` = ``value`` of the previous row of the same key (null for the first)."""
    k = _keys(key)
    w = Window.partitionBy(*k, chunk).orderBy(order)
    local = df.withColumn(out, F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    summary = df.groupBy(*k, chunk).agg(F.max_by(value, order).alias("_last"))
    summary = summary.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*k).orderBy(chunk))).drop("_last")
    joined = local.join(summary, [*k, chunk], "left")
    return joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out))).drop(
        "_first", "_carry"
    )


def chunked_lead(df: DataFrame, key: str | Sequence[str], order: str, chunk: str, value: str, out: str) -> DataFrame:
    """``out`` = ``value`` of the next row of the same key (null for the last)."""
    k = _keys(key)
    w = Window.partitionBy(*k, chunk).orderBy(order)
    wd = Window.partitionBy(*k, chunk).orderBy(F.col(order).desc())
    local = df.withColumn(out, F.lead(value).over(w)).withColumn("_last", F.row_number().over(wd) == 1)
    summary = df.groupBy(*k, chunk).agg(F.min_by(value, order).alias("_head"))
    summary = summary.withColumn("_carry", F.lead("_head").over(Window.partitionBy(*k).orderBy(chunk))).drop("_head")
    joined = local.join(summary, [*k, chunk], "left")
    return joined.withColumn(out, F.when(F.col("_last"), F.col("_carry")).otherwise(F.col(out))).drop(
        "_last", "_carry"
    )


def chunked_row_number(df: DataFrame, key: str | Sequence[str], order: str, chunk: str, out: str) -> DataFrame:
    """``out`` = 1-based position of the row within its key under ``order``."""
    k = _keys(key)
    w = Window.partitionBy(*k, chunk).orderBy(order)
    local = df.withColumn("_pos", F.row_number().over(w))
    sizes = df.groupBy(*k, chunk).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*k).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return (
        local.join(offsets, [*k, chunk], "left")
        .withColumn(out, (F.col("_pos") + F.col("_offset")).cast("int"))
        .drop("_pos", "_offset")
    )


def order_struct(*cols: str | Column) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])


def totals_before(
    events: DataFrame, key: str | Sequence[str], time: str, values: Sequence[str], asked: str | None = None
) -> DataFrame:
    """For every key and instant of ``events``, the totals of all earlier instants.

    Returns the key, ``time`` and ``values``: what rows of the same key with a
    smaller ``time`` add up to, 0 before the first. Rows that only ask for the
    totals at their time carry zeros. Keys and times can't be null. With
    ``asked``, only instants with an event for which that column is true come back.

    A day of a key is dealt to one task once, which takes the running totals
    within the day and sums the whole day up. Each day then starts from the sum
    of the days before it, so the longest sorted run is one day of one key.
    """
    k = _keys(key)
    asks = F.col(asked).cast("int") if asked else F.lit(1)
    dealt = events.select(*k, time, F.to_date(time).alias("_day"), *values, asks.alias("_asks"))
    dealt = dealt.where("_day IS NOT NULL").repartition(*k, "_day")

    # timestamps are whole microseconds: one less is the latest earlier instant
    run = f"PARTITION BY {', '.join(f'`{c}`' for c in [*k, '_day'])} ORDER BY `{time}`"
    frame = f"({run} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    earlier = {v: F.coalesce(F.expr(f"sum(`{v}`) OVER {frame}"), F.lit(0)) for v in [*values, "_asks"]}
    rows_above = Window.partitionBy(*k, "_day").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    # of the rows that ask at one instant, the first stands for all
    first = earlier.pop("_asks") == F.coalesce(F.sum("_asks").over(rows_above), F.lit(0))
    running = dealt.select(*k, time, "_day", "_asks", first.alias("_first"), *[total.alias(v) for v, total in earlier.items()])

    # days need every dealt column too, so that Spark deals the events once for both
    days = dealt.groupBy(*k, "_day").agg(*[F.sum(v).alias(v) for v in values], F.max("_asks").alias("_asks"), F.max(time).alias("_end"))
    earlier_days = Window.partitionBy(*k).orderBy("_end").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*k, "_day", "_asks", *[F.coalesce(F.sum(v).over(earlier_days), F.lit(0)).alias(f"_{v}") for v in values])
    out = running.where("_asks = 1 AND _first").join(carried.where("_asks = 1").drop("_asks"), [*k, "_day"])
    return out.select(*k, time, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
