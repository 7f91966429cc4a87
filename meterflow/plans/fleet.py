"""How many taxis carry passengers at once, hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import seconds_between
from meterflow.plans.pipeline import TripPipeline

HOUR = 3600
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _time(second: Column) -> Column:
    """The wall-clock time of a second counted from 1970."""
    hour = F.floor(second / HOUR)
    return F.expr(EPOCH) + F.make_dt_interval(hours=hour.cast("int"), secs=(second - hour * HOUR).cast("decimal(18,6)"))


def running_trips(trips: DataFrame) -> DataFrame:
    """Peak and total time of the trips running in each clock hour.

    A trip runs from ``pickup_datetime`` up to, not including,
    ``dropoff_datetime``; both are whole seconds. Trips that don't end after
    they start, or lack a time, are left out. Hours in which nothing runs have
    no row.

    Starts and ends are added up per second before anything is sorted, so an
    hour has at most 3,600 rows however many trips it sees. The trips carried
    into an hour come from one running total over the hours.
    """
    start, end = (seconds_between(F.expr(EPOCH), c) for c in ("pickup_datetime", "dropoff_datetime"))
    times = trips.select(start.alias("start"), end.alias("end")).where("end > start")
    changes = times.select(F.inline(F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("second"), F.lit(-1).alias("change")),
    )))
    seconds = changes.groupBy("second").agg(F.sum("change").alias("change"))
    seconds = seconds.withColumn("hour", F.floor(F.col("second") / HOUR))

    in_order = Window.orderBy("hour")  # one row per clock hour
    hours = (
        seconds.groupBy("hour")
        .agg(F.sum("change").alias("change"))
        .withColumns({"after": F.sum("change").over(in_order), "next": F.lead("hour").over(in_order)})
        .withColumn("carried", F.col("after") - F.col("change"))
    )
    # Hours without a start or an end, in which carried trips run all along.
    quiet = hours.where((F.col("after") > 0) & (F.col("next") > F.col("hour") + 1)).select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), F.col("after").alias("carried")
    )
    opening = hours.select("hour", "carried").union(quiet).select(
        "hour", (F.col("hour") * HOUR).alias("second"), F.col("carried").alias("change")
    )
    steps = seconds.select("hour", "second", "change").union(opening).groupBy("hour", "second").agg(F.sum("change").alias("change"))
    within = Window.partitionBy("hour").orderBy("second")
    steps = steps.withColumns(
        {
            "running": F.sum("change").over(within),
            "until": F.coalesce(F.lead("second").over(within), (F.col("hour") + 1) * HOUR),
        }
    )
    return (
        steps.groupBy("hour")
        .agg(
            F.max("running").alias("peak_trips"),
            F.max_by("second", F.struct("running", -F.col("second"))).alias("peak"),
            F.sum(F.col("running") * (F.col("until") - F.col("second"))).alias("trip_seconds"),
        )
        .where("peak_trips > 0")
        .select(_time(F.col("hour") * HOUR).alias("hour_start"), "peak_trips", _time(F.col("peak")).alias("peak_at"), "trip_seconds")
    )


def fleet_in_use(spark: SparkSession, root: str) -> DataFrame:
    """Trips running at once in every clock hour, over the gold reporting rows of all months."""
    return running_trips(TripPipeline.read(spark, root).gold_bi())
