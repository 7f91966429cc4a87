"""Reports over the gold reporting table.

Each report has a DataFrame-level function (``gold`` in, report out) and a
job of the same purpose taking ``(spark, root)`` that builds gold from the
landed files first. Aggregations run partial-then-final, so a hot zone or
month only costs map-side work; lookups join the zone table after the trips
have been aggregated, so the join sees one row per zone or zone pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import month_start, seconds_between
from meterflow.operators.ranking import rank_within, top_n_per_group
from meterflow.operators.stats import bin_index, exact_percentiles, psi_term, trailing_sum_by_day
from meterflow.plans.pipeline import LAYER_SQL_CTES, TripPipeline
from meterflow.session import bounded_broadcast, read_table

# ---------------------------------------------------------------------------
# helpers


def _gold(spark: SparkSession, root: str) -> DataFrame:
    return TripPipeline.read(spark, root).gold_bi()


def _stored_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold over a stored bronze copy, for reports that sort whole trips or read them many times."""
    return TripPipeline.read(spark, root).stored().gold_bi()


def _zones(spark: SparkSession, root: str) -> DataFrame:
    zones = read_table(spark, root, "zones").select("zone_id", "borough", "zone_name")
    return bounded_broadcast(zones, zones.count())


def duration_seconds() -> F.Column:
    """Dropoff minus pickup in whole seconds (the positive direction)."""
    return seconds_between("pickup_datetime", "dropoff_datetime")


# ---------------------------------------------------------------------------
# monthly figures


def trip_summary_by_month(gold: DataFrame) -> DataFrame:
    return gold.groupBy("batch_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("long").alias("passengers"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum("tip_amount").alias("total_tips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("tip_rate").alias("avg_tip_rate"),
        F.avg(-F.col("trip_duration")).alias("avg_duration_seconds"),
    )


def monthly_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly headline figures: trips, passengers, distance, fares, tips, revenue."""
    return trip_summary_by_month(_gold(spark, root))


def speed_classes(gold: DataFrame) -> DataFrame:
    s = F.col("avg_speed")
    cls = (
        F.when(F.isnan(s), "nan")
        .when(s == float("inf"), "positive_infinity")
        .when(s == float("-inf"), "negative_infinity")
        .when(s > 0, "positive")
        .when(s < 0, "negative")
        .when(s == 0, "zero")
    )
    return gold.groupBy("batch_month", cls.alias("speed_class")).agg(F.count(F.lit(1)).alias("trips")).where(
        F.col("speed_class").isNotNull()
    )


def speed_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per month, trips with a positive, negative, zero, infinite or NaN speed."""
    return speed_classes(_gold(spark, root))


def payment_mix(gold: DataFrame) -> DataFrame:
    p = F.col("payment_type")
    named = {1: "card_trips", 2: "cash_trips", 3: "no_charge_trips", 4: "dispute_trips", 5: "unknown_trips"}
    aggs = [F.count_if(p == k).alias(v) for k, v in named.items()]
    aggs.append(F.count_if(~p.isin(list(named)) | p.isNull()).alias("other_trips"))
    aggs.append(F.count(F.lit(1)).alias("_all"))
    return (
        gold.groupBy("batch_month")
        .agg(*aggs)
        .withColumn("card_share", F.col("card_trips") / F.col("_all"))
        .drop("_all")
    )


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month, trips by payment type as columns, with the card share."""
    return payment_mix(_gold(spark, root))


def vendor_share(gold: DataFrame) -> DataFrame:
    counts = gold.groupBy("batch_month", "vendorid").agg(F.count(F.lit(1)).alias("trips"))
    # One row per vendor per month: the month window is bounded by the vendor count.
    total = F.sum("trips").over(Window.partitionBy("batch_month"))
    return counts.withColumn("share", F.col("trips") / total)


def vendor_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's share of a month's gold trips."""
    return vendor_share(_gold(spark, root))


def fare_per_mile(gold: DataFrame) -> DataFrame:
    out = gold.groupBy("batch_month", "ratecodeid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum("trip_distance").alias("total_distance"),
    )
    return out.withColumn(
        "fare_per_mile", F.when(F.col("total_distance") != 0, F.col("total_fare") / F.col("total_distance"))
    )


def fare_per_mile_by_ratecode(spark: SparkSession, root: str) -> DataFrame:
    """Fare per mile for each rate code and month."""
    return fare_per_mile(_gold(spark, root))


def tipping_by_payment(gold: DataFrame) -> DataFrame:
    return gold.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        F.avg("tip_rate").alias("avg_tip_rate"),
        F.max("tip_rate").alias("max_tip_rate"),
    )


def tip_rate_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Tipping behaviour per payment type over all loaded months."""
    return tipping_by_payment(_gold(spark, root))


# ---------------------------------------------------------------------------
# zones and routes


def zone_pickups(gold: DataFrame, zones: DataFrame) -> DataFrame:
    counts = gold.groupBy("batch_month", F.col("pickup_locationid").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )
    return counts.join(zones, "zone_id", "left").select(
        "batch_month", "zone_id", "borough", "zone_name", "trips", "revenue", "avg_distance"
    )


def zone_pickup_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and mean distance per month and pickup zone, with zone names."""
    return zone_pickups(_gold(spark, root), _zones(spark, root))


def borough_flows(gold: DataFrame, zones: DataFrame) -> DataFrame:
    pairs = gold.groupBy("batch_month", "pickup_locationid", "dropoff_locationid").agg(
        F.count(F.lit(1)).alias("_t"), F.sum("total_amount").alias("_r")
    )
    pu = zones.select(F.col("zone_id").alias("pickup_locationid"), F.col("borough").alias("pickup_borough"))
    do = zones.select(F.col("zone_id").alias("dropoff_locationid"), F.col("borough").alias("dropoff_borough"))
    return (
        pairs.join(pu, "pickup_locationid", "left")
        .join(do, "dropoff_locationid", "left")
        .groupBy("batch_month", "pickup_borough", "dropoff_borough")
        .agg(F.sum("_t").cast("long").alias("trips"), F.sum("_r").alias("revenue"))
    )


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue between pickup and dropoff boroughs per month."""
    return borough_flows(_gold(spark, root), _zones(spark, root))


def route_counts(gold: DataFrame) -> DataFrame:
    return gold.groupBy("batch_month", "pickup_locationid", "dropoff_locationid").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )


def top_routes(gold: DataFrame, n: int = 10) -> DataFrame:
    ranked = rank_within(
        route_counts(gold),
        ["batch_month"],
        [F.col("trips").desc(), F.col("pickup_locationid").asc(), F.col("dropoff_locationid").asc()],
        "rank",
        kind="row",
    )
    return ranked.where(F.col("rank") <= n).select(
        "batch_month", "rank", "pickup_locationid", "dropoff_locationid", "trips", "revenue"
    )


def top_routes_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest pickup-to-dropoff zone pairs of each month."""
    return top_routes(_gold(spark, root))


def zone_ranks(gold: DataFrame) -> DataFrame:
    counts = gold.groupBy("batch_month", "pickup_locationid").agg(F.count(F.lit(1)).alias("trips"))
    return rank_within(counts, ["batch_month"], [F.col("trips").desc()], "zone_rank")


def zone_rank_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of pickup zones by trips within each month."""
    return zone_ranks(_gold(spark, root))


def zone_growth(gold: DataFrame) -> DataFrame:
    counts = gold.groupBy("pickup_locationid", "batch_month").agg(F.count(F.lit(1)).alias("trips"))
    prev_label = F.date_format(F.add_months(month_start("batch_month"), -1), "yyyy_MM")
    months = gold.select(F.col("batch_month").alias("_pm")).distinct()
    prev = counts.select(
        "pickup_locationid", F.col("batch_month").alias("_pm"), F.col("trips").alias("_pt")
    )
    out = (
        counts.withColumn("_pm", prev_label)
        .join(prev, ["pickup_locationid", "_pm"], "left")
        .join(months.withColumn("_loaded", F.lit(True)), "_pm", "left")
    )
    prev_trips = F.when(F.col("_loaded"), F.coalesce("_pt", F.lit(0))).cast("long")
    return out.select(
        "pickup_locationid",
        "batch_month",
        "trips",
        prev_trips.alias("prev_trips"),
        F.when(prev_trips > 0, (F.col("trips") - prev_trips) / prev_trips).alias("growth"),
    )


def zone_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change in pickups per zone."""
    return zone_growth(_gold(spark, root))


def revenue_cube_of(gold: DataFrame, zones: DataFrame) -> DataFrame:
    base = gold.groupBy("batch_month", "pickup_locationid", "payment_type").agg(
        F.count(F.lit(1)).alias("_t"), F.sum("total_amount").alias("_r")
    )
    boroughs = zones.select(F.col("zone_id").alias("pickup_locationid"), F.col("borough").alias("pickup_borough"))
    return (
        base.join(boroughs, "pickup_locationid", "left")
        .cube("batch_month", "pickup_borough", "payment_type")
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.sum("_t").cast("long").alias("trips"),
            F.sum("_r").alias("revenue"),
        )
    )


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue over every subset of month, pickup borough and payment type."""
    return revenue_cube_of(_gold(spark, root), _zones(spark, root))


# ---------------------------------------------------------------------------
# time profiles


def demand_profile(gold: DataFrame) -> DataFrame:
    dow = (F.weekday("pickup_datetime") + 1).cast("int")
    return gold.groupBy(dow.alias("day_of_week"), F.hour("pickup_datetime").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"), F.avg("tip_rate").alias("avg_tip_rate")
    )


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean fare and mean tip rate per weekday (1 = Monday) and pickup hour."""
    return demand_profile(_gold(spark, root))


def daily_revenue(gold: DataFrame) -> DataFrame:
    daily = gold.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    return trailing_sum_by_day(daily, "pickup_date", "revenue", 7, "revenue_7d").select(
        "pickup_date", "trips", "revenue", "revenue_7d"
    )


def daily_revenue_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips and revenue with a trailing seven-day revenue total."""
    return daily_revenue(_gold(spark, root))


def month_to_date(gold: DataFrame) -> DataFrame:
    daily = gold.groupBy("batch_month", F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.sum("total_amount").alias("revenue")
    )
    # One row per day of a month (plus stray dates): the month window is bounded.
    w = Window.partitionBy("batch_month").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("mtd_revenue", F.sum("revenue").over(w))


def month_to_date_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running month-to-date revenue per batch month, day by day of pickup."""
    return month_to_date(_gold(spark, root))


# ---------------------------------------------------------------------------
# distributions


def duration_percentiles_of(gold: DataFrame) -> DataFrame:
    d = gold.withColumn("_d", duration_seconds())
    out = exact_percentiles(d, ["batch_month"], "_d", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return out.select(
        "batch_month",
        F.col("n").cast("long").alias("trips"),
        F.col("min_value").cast("long").alias("min_duration"),
        F.col("max_value").cast("long").alias("max_duration"),
        "p50",
        "p90",
        "p99",
    )


def duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact p50, p90 and p99 of trip duration per month."""
    return duration_percentiles_of(_gold(spark, root))


def approx_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from a mergeable sketch (rank error about 1/accuracy)."""
    q = F.percentile_approx(duration_seconds(), [0.5, 0.9, 0.99], accuracy)
    out = gold.groupBy("batch_month").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select(
        "batch_month",
        "trips",
        F.col("_q")[0].cast("long").alias("q50"),
        F.col("_q")[1].cast("long").alias("q90"),
        F.col("_q")[2].cast("long").alias("q99"),
    )


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration quantiles per month within 1% rank error."""
    return approx_quantiles(_gold(spark, root))


def approx_routes(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct route estimate per month from a HyperLogLog++ sketch."""
    route = F.xxhash64("pickup_locationid", "dropoff_locationid")
    return gold.groupBy("batch_month").agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(route, rsd).cast("long").alias("routes_estimate")
    )


def approx_route_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct routes per month within 5%."""
    return approx_routes(_gold(spark, root))


def longest_trips(gold: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` longest trips of each month under a fixed order.

    The n largest distances of a month say which trips can be among them, so
    that only these few are sorted as whole rows.
    """
    month = "batch_month"
    far = top_n_per_group(gold.select(month, "trip_distance").distinct(), [month], [F.col("trip_distance").desc()], n)
    # no limit for a month with fewer distances
    least = far.groupBy(month).agg(F.when(F.count("trip_distance") == n, F.min("trip_distance")).alias("_least"))
    near_top = F.col("_least").isNull() | (F.col("trip_distance") >= F.col("_least"))
    gold = gold.join(F.broadcast(least), month).where(near_top).select(*gold.columns)
    order = [
        F.col("trip_distance").desc(),
        F.col("pickup_datetime").asc(),
        F.col("dropoff_datetime").asc(),
        F.col("pickup_locationid").asc(),
        F.col("dropoff_locationid").asc(),
        F.col("fare_amount").asc(),
        F.col("total_amount").asc(),
    ]
    return top_n_per_group(gold, ["batch_month"], order, n, position="position")


def long_trip_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty longest gold trips by distance in each month."""
    return longest_trips(_stored_gold(spark, root))


# Bin edges (left-closed, last bin open above) of the drifted features.
DRIFT_BINS = {
    "trip_distance": [0, 1, 2, 3, 5, 10, 20],
    "fare_amount": [0, 5, 10, 15, 20, 30, 50],
    "duration": [float("-inf"), 0, 300, 600, 900, 1800, 3600],
    "pickup_hour": list(range(24)),
}


def feature_drift(gold: DataFrame, threshold: float = 0.2) -> DataFrame:
    """PSI of binned features between each month and the latest earlier month."""
    values = {
        "trip_distance": F.col("trip_distance"),
        "fare_amount": F.col("fare_amount"),
        "duration": duration_seconds(),
        "pickup_hour": F.hour("pickup_datetime"),
    }
    binned = gold.select(
        "batch_month",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), bin_index(values[f], edges).alias("bin"))
                    for f, edges in DRIFT_BINS.items()
                ]
            )
        ),
    )
    counts = binned.groupBy("batch_month", "feature", "bin").agg(F.count(F.lit(1)).alias("_c"))
    totals = gold.groupBy("batch_month").agg(F.count(F.lit(1)).alias("_n"))
    months = totals.select("batch_month")
    # Previous month: the latest earlier batch_month (one row per month, bounded).
    prev = months.withColumn("previous_month", F.lag("batch_month").over(Window.orderBy("batch_month")))
    grid = prev.where(F.col("previous_month").isNotNull()).select(
        "batch_month",
        "previous_month",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.sequence(F.lit(0), F.lit(len(e) - 1)).alias("bins"))
                    for f, e in DRIFT_BINS.items()
                ]
            )
        ),
    ).select("batch_month", "previous_month", "feature", F.explode("bins").alias("bin"))
    shares = counts.join(totals, "batch_month").select(
        "batch_month", "feature", "bin", (F.col("_c") / F.col("_n")).alias("_share")
    )
    cur = shares.withColumnRenamed("_share", "_p")
    old = shares.select(
        F.col("batch_month").alias("previous_month"), "feature", "bin", F.col("_share").alias("_q")
    )
    joined = (
        grid.join(cur, ["batch_month", "feature", "bin"], "left")
        .join(old, ["previous_month", "feature", "bin"], "left")
        .fillna(0.0, ["_p", "_q"])
    )
    return (
        joined.groupBy("batch_month", "previous_month", "feature")
        .agg(F.sum(psi_term(F.col("_p"), F.col("_q"))).alias("psi"))
        .withColumn("drifted", F.col("psi") > threshold)
    )


def month_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index of distance, fare, duration and hour between months."""
    return feature_drift(_gold(spark, root))


def zone_flow_rank_of(gold: DataFrame) -> DataFrame:
    """Damped random-walk rank of zones in the trip flow graph, with trip degrees."""
    from meterflow.operators.graph import pagerank

    edges = gold.groupBy(
        F.col("pickup_locationid").alias("src"), F.col("dropoff_locationid").alias("dst")
    ).agg(F.count(F.lit(1)).alias("weight"))
    ranks = pagerank(edges)
    out_trips = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out_trips"))
    in_trips = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_trips"))
    return (
        ranks.join(out_trips, "node", "left")
        .join(in_trips, "node", "left")
        .select(
            F.col("node").alias("zone_id"),
            "rank",
            F.coalesce("out_trips", F.lit(0)).cast("long").alias("out_trips"),
            F.coalesce("in_trips", F.lit(0)).cast("long").alias("in_trips"),
        )
    )


def zone_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """Zones ranked by damped random-walk centrality over all loaded trips."""
    return zone_flow_rank_of(_stored_gold(spark, root))


def stratified_sample(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: every row (each repeat too) kept independently with ``fraction``.

    The same rate applies in every (batch_month, vendorid) stratum, so each
    stratum's sample size concentrates around n * fraction. A row is drawn by
    a hash of the seed, its file's name and its place in that file, so the same
    seed and input files give the same rows however the scan is split.
    ``silver`` must be derived from files without a shuffle.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return silver.where(F.pmod(place, F.lit(1 << 30)) < int(fraction * (1 << 30)))


def stratified_trip_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible 1% sample of silver trips at the same rate in every month and vendor."""
    pipeline = TripPipeline.read(spark, root).stored()
    months = [month for _, month in pipeline.accepted_list()]
    return stratified_sample(pipeline.silver(months), fraction, seed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views trip_records, landing_files, zones.


def _over_gold(body: str) -> str:
    """Prefix the layer CTEs; ``body`` is a SELECT or further CTEs then a SELECT."""
    joiner = "\n" if body.lstrip().upper().startswith("SELECT") else ",\n"
    return "WITH " + LAYER_SQL_CTES + joiner + body


_DURATION_SQL = "date_sub('second', pickup_datetime, dropoff_datetime)"

MONTHLY_TRIP_SUMMARY_SQL = _over_gold(
    """SELECT batch_month, count(*) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers,
       sum(trip_distance) AS total_distance, sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tips,
       sum(total_amount) AS total_revenue, avg(tip_rate) AS avg_tip_rate, avg(-trip_duration) AS avg_duration_seconds
FROM gold_bi GROUP BY batch_month"""
)
SPEED_CLASS_COUNTS_SQL = _over_gold(
    """c AS (
    SELECT batch_month, CASE WHEN isnan(avg_speed) THEN 'nan'
        WHEN avg_speed = 'inf'::DOUBLE THEN 'positive_infinity'
        WHEN avg_speed = '-inf'::DOUBLE THEN 'negative_infinity'
        WHEN avg_speed > 0 THEN 'positive' WHEN avg_speed < 0 THEN 'negative' ELSE 'zero' END AS speed_class
    FROM gold_bi)
SELECT batch_month, speed_class, count(*) AS trips FROM c GROUP BY ALL"""
)
PAYMENT_MIX_BY_MONTH_SQL = _over_gold(
    """SELECT batch_month,
       count(*) FILTER (WHERE payment_type = 1) AS card_trips,
       count(*) FILTER (WHERE payment_type = 2) AS cash_trips,
       count(*) FILTER (WHERE payment_type = 3) AS no_charge_trips,
       count(*) FILTER (WHERE payment_type = 4) AS dispute_trips,
       count(*) FILTER (WHERE payment_type = 5) AS unknown_trips,
       count(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN (1, 2, 3, 4, 5)) AS other_trips,
       count(*) FILTER (WHERE payment_type = 1) / count(*) AS card_share
FROM gold_bi GROUP BY batch_month"""
)
VENDOR_MONTHLY_SHARE_SQL = _over_gold(
    """c AS (SELECT batch_month, vendorid, count(*) AS trips FROM gold_bi GROUP BY ALL)
SELECT batch_month, vendorid, trips, trips / sum(trips) OVER (PARTITION BY batch_month) AS share FROM c"""
)
FARE_PER_MILE_BY_RATECODE_SQL = _over_gold(
    """c AS (SELECT batch_month, ratecodeid, count(*) AS trips, sum(fare_amount) AS total_fare,
                  sum(trip_distance) AS total_distance FROM gold_bi GROUP BY ALL)
SELECT *, CASE WHEN total_distance <> 0 THEN total_fare / total_distance END AS fare_per_mile FROM c"""
)
TIP_RATE_BY_PAYMENT_SQL = _over_gold(
    """SELECT payment_type, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       avg(tip_rate) AS avg_tip_rate, max(tip_rate) AS max_tip_rate
FROM gold_bi GROUP BY payment_type"""
)
ZONE_PICKUP_SUMMARY_SQL = _over_gold(
    """c AS (SELECT batch_month, pickup_locationid AS zone_id, count(*) AS trips, sum(total_amount) AS revenue,
                  avg(trip_distance) AS avg_distance FROM gold_bi GROUP BY ALL)
SELECT c.batch_month, c.zone_id, z.borough, z.zone_name, c.trips, c.revenue, c.avg_distance
FROM c LEFT JOIN zones z USING (zone_id)"""
)
BOROUGH_FLOW_MATRIX_SQL = _over_gold(
    """SELECT g.batch_month, p.borough AS pickup_borough, d.borough AS dropoff_borough,
       count(*) AS trips, sum(g.total_amount) AS revenue
FROM gold_bi g LEFT JOIN zones p ON p.zone_id = g.pickup_locationid LEFT JOIN zones d ON d.zone_id = g.dropoff_locationid
GROUP BY ALL"""
)
TOP_ROUTES_BY_MONTH_SQL = _over_gold(
    """c AS (SELECT batch_month, pickup_locationid, dropoff_locationid, count(*) AS trips, sum(total_amount) AS revenue
          FROM gold_bi GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY batch_month
          ORDER BY trips DESC, pickup_locationid, dropoff_locationid) AS INTEGER) AS rank FROM c)
SELECT batch_month, rank, pickup_locationid, dropoff_locationid, trips, revenue FROM r WHERE rank <= 10"""
)
ZONE_RANK_BY_MONTH_SQL = _over_gold(
    """c AS (SELECT batch_month, pickup_locationid, count(*) AS trips FROM gold_bi GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY batch_month ORDER BY trips DESC) AS INTEGER) AS zone_rank FROM c"""
)
ZONE_MONTH_GROWTH_SQL = _over_gold(
    """c AS (SELECT pickup_locationid, batch_month, count(*) AS trips FROM gold_bi GROUP BY ALL),
m AS (SELECT DISTINCT batch_month FROM gold_bi),
p AS (SELECT c.*, strftime(strptime(c.batch_month || '_01', '%Y_%m_%d') - INTERVAL 1 MONTH, '%Y_%m') AS prev_month FROM c),
j AS (
    SELECT p.pickup_locationid, p.batch_month, p.trips,
           CASE WHEN m.batch_month IS NULL THEN NULL ELSE coalesce(q.trips, 0) END AS prev_trips
    FROM p LEFT JOIN m ON m.batch_month = p.prev_month
           LEFT JOIN c q ON q.batch_month = p.prev_month AND q.pickup_locationid = p.pickup_locationid)
SELECT pickup_locationid, batch_month, trips, CAST(prev_trips AS BIGINT) AS prev_trips,
       CASE WHEN prev_trips > 0 THEN (trips - prev_trips) / prev_trips END AS growth FROM j"""
)
HOURLY_DEMAND_PROFILE_SQL = _over_gold(
    """SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, avg(fare_amount) AS avg_fare, avg(tip_rate) AS avg_tip_rate
FROM gold_bi GROUP BY ALL"""
)
DAILY_REVENUE_ROLLING_SQL = _over_gold(
    """d AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, sum(total_amount) AS revenue
          FROM gold_bi GROUP BY ALL)
SELECT a.pickup_date, a.trips, a.revenue, sum(b.revenue) AS revenue_7d
FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date
GROUP BY a.pickup_date, a.trips, a.revenue"""
)
MONTH_TO_DATE_REVENUE_SQL = _over_gold(
    """d AS (SELECT batch_month, CAST(pickup_datetime AS DATE) AS pickup_date, sum(total_amount) AS revenue
          FROM gold_bi GROUP BY ALL)
SELECT *, sum(revenue) OVER (PARTITION BY batch_month ORDER BY pickup_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mtd_revenue FROM d"""
)
DURATION_PERCENTILES_SQL = _over_gold(
    f"""SELECT batch_month, count(*) AS trips, min({_DURATION_SQL}) AS min_duration, max({_DURATION_SQL}) AS max_duration,
       quantile_cont({_DURATION_SQL}, 0.5) AS p50, quantile_cont({_DURATION_SQL}, 0.9) AS p90,
       quantile_cont({_DURATION_SQL}, 0.99) AS p99
FROM gold_bi GROUP BY batch_month"""
)
REVENUE_CUBE_SQL = _over_gold(
    """SELECT g.batch_month, z.borough AS pickup_borough, g.payment_type,
       CAST(grouping(g.batch_month, z.borough, g.payment_type) AS INTEGER) AS grouping_level,
       count(*) AS trips, sum(g.total_amount) AS revenue
FROM gold_bi g LEFT JOIN zones z ON z.zone_id = g.pickup_locationid
GROUP BY CUBE (g.batch_month, z.borough, g.payment_type)"""
)
LONG_TRIP_OUTLIERS_SQL = _over_gold(
    """r AS (SELECT *, CAST(row_number() OVER (PARTITION BY batch_month ORDER BY trip_distance DESC, pickup_datetime,
          dropoff_datetime, pickup_locationid, dropoff_locationid, fare_amount, total_amount) AS INTEGER) AS position
          FROM gold_bi)
SELECT * FROM r WHERE position <= 20"""
)
