"""What was known about a trip's zone and route when it started.

A model must not learn from the future, so every feature of a trip counts only
what had happened before its pickup. Starts and finishes of all trips form one
time-ordered run per zone and per route; a trip's features are the running
totals at the moment it starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.columns import round_half_away, seconds_between, tip_rate
from meterflow.operators.sequences import totals_before
from meterflow.plans.pipeline import LAYER_SQL_CTES, TripPipeline

HISTORY_FEATURES = ["zone_trips_last_hour", "route_trips", "route_mean_duration", "zone_mean_tip_rate"]


def _events(**kinds: tuple[Column, Column, Column]) -> Column:
    """Events of one trip: per name, when it happens and what it adds to a count and to a sum."""
    rows = [
        F.struct(at.alias("at"), F.lit(name).alias("kind"), count.cast("long").alias("n"), total.cast("double").alias("total"))
        for name, (at, count, total) in kinds.items()
    ]
    return F.inline(F.array(*rows))


def with_trip_history(trips: DataFrame) -> DataFrame:
    """Add the four history features to trips in the layout of the gold modelling table.

    With t the pickup time of a row: ``zone_trips_last_hour`` counts pickups
    in its zone from an hour before t up to t. The others cover finished
    trips, whose pickup and dropoff both lie before t: ``route_trips`` and
    ``route_mean_duration`` (seconds) those with the same two zones,
    ``zone_mean_tip_rate`` those from the same pickup zone. Trips at t itself
    never count. A mean over no trips is null. Rows without a pickup time or
    zone have no history: counts of 0 and null means.
    """
    start, finish = F.col("pickup_datetime"), F.greatest("pickup_datetime", "dropoff_datetime")
    none, one = F.lit(0), F.lit(1)
    known = trips.where("pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND pickup_locationid IS NOT NULL")

    # tip rates have two places: whole hundredths add up exactly, in any order
    hundredths = round_half_away(tip_rate("tip_amount", "total_amount") * 100)
    # a pickup leaves the last hour as a second event one hour later
    zone_runs = known.select(
        "pickup_locationid",
        _events(
            start=(start, one, none),
            hour_over=(start + F.expr("INTERVAL 1 HOUR"), -one, none),
            finish=(finish, one, hundredths),
        ),
    )
    recent = F.when(F.col("kind") != "finish", F.col("n")).otherwise(0)
    done = F.when(F.col("kind") == "finish", F.col("n")).otherwise(0)
    zone_runs = zone_runs.select(
        "pickup_locationid",
        "at",
        recent.alias("zone_trips_last_hour"),
        done.alias("zone_trips"),
        F.col("total").alias("zone_tips"),
        (F.col("kind") == "start").alias("starts"),
    )
    zones = totals_before(zone_runs, "pickup_locationid", "at", ["zone_trips_last_hour", "zone_trips", "zone_tips"], "starts")

    route = ["pickup_locationid", "dropoff_locationid"]
    route_runs = known.where("dropoff_locationid IS NOT NULL").select(
        *route,
        _events(start=(start, none, none), finish=(finish, one, seconds_between("pickup_datetime", "dropoff_datetime"))),
    )
    route_runs = route_runs.select(
        *route, "at", F.col("n").alias("route_trips"), F.col("total").alias("route_seconds"), (F.col("kind") == "start").alias("starts")
    )
    routes = totals_before(route_runs, route, "at", ["route_trips", "route_seconds"], "starts")

    # both histories meet before the trips are joined, which moves the trips once
    history = routes.join(zones, ["pickup_locationid", "at"]).select(
        *route,
        F.col("at").alias("pickup_datetime"),
        "zone_trips_last_hour",
        "route_trips",
        F.when(F.col("route_trips") > 0, F.col("route_seconds") / F.col("route_trips")).alias("route_mean_duration"),
        F.when(F.col("zone_trips") > 0, F.col("zone_tips") / F.col("zone_trips") / 100).alias("zone_mean_tip_rate"),
    )
    out = trips.join(history, [*route, "pickup_datetime"], "left").fillna(0, ["zone_trips_last_hour", "route_trips"])
    return out.select(*trips.columns, *HISTORY_FEATURES)


def trip_history_features(spark: SparkSession, root: str) -> DataFrame:
    """The gold modelling table of all months with the history of each trip's zone and route."""
    return with_trip_history(TripPipeline.read(spark, root).stored().gold_ai())


# Reference SQL (DuckDB dialect): each feature by a direct search of all trips.
TRIP_HISTORY_FEATURES_SQL = (
    "WITH "
    + LAYER_SQL_CTES
    + """,
trips AS (SELECT row_number() OVER () AS trip, * FROM silver),
past AS (SELECT pickup_locationid, dropoff_locationid, greatest(pickup_datetime, dropoff_datetime) AS finish,
                -trip_duration AS seconds, tip_rate FROM gold_bi),
hour AS (SELECT t.trip, count(*) AS n FROM trips t JOIN trips o ON o.pickup_locationid = t.pickup_locationid
             AND o.pickup_datetime < t.pickup_datetime AND o.pickup_datetime >= t.pickup_datetime - INTERVAL 1 HOUR
         GROUP BY t.trip),
zone AS (SELECT t.trip, avg(p.tip_rate) AS rate FROM trips t JOIN past p ON p.pickup_locationid = t.pickup_locationid
             AND p.finish < t.pickup_datetime GROUP BY t.trip),
route AS (SELECT t.trip, count(*) AS n, avg(p.seconds) AS seconds FROM trips t
          JOIN past p ON p.pickup_locationid = t.pickup_locationid AND p.dropoff_locationid = t.dropoff_locationid
             AND p.finish < t.pickup_datetime GROUP BY t.trip)
SELECT t.* EXCLUDE (trip), coalesce(h.n, 0) AS zone_trips_last_hour, coalesce(r.n, 0) AS route_trips,
       r.seconds AS route_mean_duration, z.rate AS zone_mean_tip_rate
FROM trips t LEFT JOIN hour h USING (trip) LEFT JOIN route r USING (trip) LEFT JOIN zone z USING (trip)"""
)
