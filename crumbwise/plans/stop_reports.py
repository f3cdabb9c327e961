"""Delay, ridership, dwell and headway analysis over distinct accepted stop events.

All reports start from one row per distinct accepted payload (redelivered
copies collapsed), with numeric fields parsed from text: stripped of white
space and read as whole numbers, null otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crumbwise.functions.columns import direction_label, parse_int, service_label
from crumbwise.plans.stops import distinct_accepted_stops

# Arrivals up to this many seconds late count as on time.
LATE_AFTER = 300
# Arrivals more than this many seconds early count as early.
EARLY_BEFORE = -60
# Buses of one route reaching a stop within this many seconds are bunched.
BUNCHED_BELOW = 60


def stop_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accepted stop events with parsed numbers, labels and ``delay``."""
    e = distinct_accepted_stops(spark, tables_dir)
    out = e.select(
        "seq", "batch_id",
        parse_int("trip_id", "bigint").alias("trip_id"),
        parse_int("route_number").alias("route_id"),
        direction_label("direction").alias("direction"),
        service_label("service_key").alias("service_key"),
        parse_int("location_id").alias("location_id"),
        parse_int("arrive_time").alias("arrive_time"),
        parse_int("leave_time").alias("leave_time"),
        parse_int("stop_time").alias("stop_time"),
        parse_int("dwell").alias("dwell"),
        parse_int("ons").alias("ons"),
        parse_int("offs").alias("offs"),
        parse_int("estimated_load").alias("estimated_load"),
    )
    return out.withColumn("delay", F.col("arrive_time") - F.col("stop_time"))


def route_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay against schedule per route, direction and service type."""
    f = stop_facts(spark, tables_dir).filter(F.col("delay").isNotNull())
    return f.groupBy("route_id", "direction", "service_key").agg(
        F.count("*").alias("events"), F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") > LATE_AFTER).alias("late_events"))


def on_time_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of arrivals on time, early and late, per route and direction."""
    f = stop_facts(spark, tables_dir).filter(F.col("delay").isNotNull())
    d = F.col("delay")
    g = f.groupBy("route_id", "direction").agg(
        F.count("*").alias("events"),
        F.count_if(d.between(EARLY_BEFORE, LATE_AFTER)).alias("on_time"),
        F.count_if(d < EARLY_BEFORE).alias("early"),
        F.count_if(d > LATE_AFTER).alias("late"))
    return g.withColumn("on_time_share", F.col("on_time") / F.col("events"))


def stop_dwell_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell time and boardings per stop location."""
    f = stop_facts(spark, tables_dir).filter(F.col("location_id").isNotNull())
    return f.groupBy("location_id").agg(
        F.count("dwell").alias("events"), F.avg("dwell").alias("mean_dwell"),
        F.max("dwell").alias("max_dwell"), F.sum("ons").alias("total_ons"),
        F.sum("offs").alias("total_offs"))


def route_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boardings and alightings per collection day and route."""
    f = stop_facts(spark, tables_dir)
    zero = F.lit(0).cast("bigint")
    return f.groupBy("batch_id", "route_id").agg(
        F.count("*").alias("events"),
        F.coalesce(F.sum("ons"), zero).alias("ons"),
        F.coalesce(F.sum("offs"), zero).alias("offs"),
        F.max("estimated_load").alias("max_load"))


def segment_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel time between consecutive stops of a trip, per route segment."""
    f = stop_facts(spark, tables_dir).filter(
        F.col("trip_id").isNotNull() & F.col("location_id").isNotNull()
        & F.col("arrive_time").isNotNull() & F.col("leave_time").isNotNull())
    w = Window.partitionBy("trip_id").orderBy("arrive_time", "seq")
    seg = f.select(
        "route_id", "direction", F.col("location_id").alias("from_location"),
        F.lead("location_id").over(w).alias("to_location"),
        (F.lead("arrive_time").over(w) - F.col("leave_time")).alias("seconds"))
    return seg.filter(F.col("to_location").isNotNull()).groupBy(
        "route_id", "direction", "from_location", "to_location").agg(
        F.count("*").alias("traversals"), F.avg("seconds").alias("mean_seconds"),
        F.min("seconds").alias("min_seconds"), F.max("seconds").alias("max_seconds"))


def headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successive arrivals of a route's buses at a stop, one per trip, with the headway."""
    f = stop_facts(spark, tables_dir).filter(
        F.col("route_id").isNotNull() & F.col("location_id").isNotNull()
        & F.col("arrive_time").isNotNull() & F.col("trip_id").isNotNull())
    group = ["batch_id", "route_id", "direction", "location_id"]
    w_trip = Window.partitionBy(*group, "trip_id").orderBy("arrive_time", "seq")
    firsts = f.withColumn("_n", F.row_number().over(w_trip)).filter(F.col("_n") == 1)
    w = Window.partitionBy(*group).orderBy("arrive_time", "trip_id", "seq")
    return firsts.withColumn("headway", F.col("arrive_time") - F.lag("arrive_time").over(w))


def stop_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headway statistics per collection day, route, direction and stop."""
    h = headways(spark, tables_dir)
    g = h.groupBy("batch_id", "route_id", "direction", "location_id").agg(
        F.count("*").alias("arrivals"), F.count("headway").alias("_n"),
        F.avg("headway").alias("mean_headway"), F.min("headway").alias("min_headway"))
    return g.filter(F.col("_n") > 0).drop("_n")


def bus_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bunched arrivals (headway under a minute) per route and direction."""
    h = headways(spark, tables_dir).filter(F.col("headway").isNotNull())
    g = h.groupBy("route_id", "direction").agg(
        F.count("*").alias("headways"),
        F.count_if(F.col("headway") < BUNCHED_BELOW).alias("bunched"))
    return g.withColumn("bunched_share", F.col("bunched") / F.col("headways"))


def worst_delay_stops(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The stop locations of each route with the highest mean arrival delay."""
    f = stop_facts(spark, tables_dir).filter(
        F.col("delay").isNotNull() & F.col("route_id").isNotNull()
        & F.col("location_id").isNotNull())
    g = f.groupBy("route_id", "location_id").agg(
        F.count("*").alias("events"), F.avg("delay").alias("mean_delay"))
    w = Window.partitionBy("route_id").orderBy(
        F.col("mean_delay").desc(), F.col("events").desc(), "location_id")
    r = g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return r.select("route_id", "rank", "location_id", "events", "mean_delay")


def load_quantiles_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of passenger load per route."""
    f = stop_facts(spark, tables_dir).filter(
        F.col("route_id").isNotNull() & F.col("estimated_load").isNotNull())
    q = F.percentile_approx("estimated_load", [0.5, 0.9], 10_000)
    return f.groupBy("route_id").agg(F.count("*").alias("events"), q.alias("_q")).select(
        "route_id", "events", F.col("_q")[0].cast("int").alias("p50_load"),
        F.col("_q")[1].cast("int").alias("p90_load"))


def delay_anomaly_detection(spark: SparkSession, tables_dir: str,
                            threshold: float = 3.0) -> DataFrame:
    """Stop events whose delay deviates strongly from their route and hour's norm.

    The norm is learned per (route, hour of scheduled time) as the mean and
    standard deviation of delay over all distinct accepted events; an event
    is flagged when its z-score exceeds ``threshold`` in absolute value.
    Groups with fewer than five events or no spread flag nothing.
    """
    f = stop_facts(spark, tables_dir).filter(F.col("delay").isNotNull()).withColumn(
        "hour", F.pmod(F.floor(F.col("stop_time") / 3600), F.lit(24)).cast("int"))
    norms = f.groupBy("route_id", "hour").agg(
        F.count("*").alias("group_events"), F.avg("delay").alias("mean_delay"),
        F.stddev_samp("delay").alias("std_delay"))
    # One row per (route, hour of day): bounded by the route network times 24.
    n = F.broadcast(norms.withColumnRenamed("route_id", "_route").withColumnRenamed("hour", "_hour"))
    j = f.join(n, f["route_id"].eqNullSafe(n["_route"]) & (f["hour"] == n["_hour"]), "left")
    z = (F.col("delay") - F.col("mean_delay")) / F.col("std_delay")
    usable = (F.col("group_events") >= 5) & (F.col("std_delay") > 0)
    return j.select(
        "seq", "trip_id", "route_id", "hour", "location_id", "delay", "mean_delay",
        "std_delay", F.when(usable, z).alias("z_score"),
        F.coalesce(usable & (F.abs(z) > threshold), F.lit(False)).alias("anomaly"))
