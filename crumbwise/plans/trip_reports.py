"""Reports over curated breadcrumbs: trips, vehicles, routes, grid cells, gaps.

Each function takes the Spark session and the folder of raw tables and
returns a DataFrame built from the curated readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.functions.columns import parse_int, service_date
from crumbwise.operators import analytics
from crumbwise.operators import trips as trip_ops
from crumbwise.operators.trajectory import CURATED_COLUMNS, with_deltas, with_timestamps
from crumbwise.plans.breadcrumbs import accepted_crumbs, enriched_crumbs, validated_crumbs
from crumbwise.plans.stops import (accepted_stops, distinct_accepted_stops,
                                   update_trip_attributes, validated_stops)
from crumbwise.sources.tables import read_table


def _trips_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.trip_table(enriched_crumbs(spark, tables_dir))


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per trip: span, readings, distance and speed statistics."""
    return _trips_of(spark, tables_dir).drop("vehicle_id", "service_date")


def vehicle_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and service day: trips, readings, span and distance."""
    return analytics.vehicle_daily_activity(_trips_of(spark, tables_dir))


def trip_block_chaining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's trips of a day in order, with layovers between them."""
    return analytics.trip_block_chaining(_trips_of(spark, tables_dir))


def insert_new_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip table after adding trips first seen in accepted breadcrumbs."""
    firsts = trip_ops.first_vehicle_per_trip(accepted_crumbs(spark, tables_dir))
    return trip_ops.insert_new_trips(read_table(spark, tables_dir, "trips"), firsts)


def orphan_breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows whose trip the stored trip table lacks."""
    return trip_ops.orphan_breadcrumbs(enriched_crumbs(spark, tables_dir).select(*CURATED_COLUMNS),
                                       read_table(spark, tables_dir, "trips"))


def trip_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows that break the key or the label domains."""
    return trip_ops.trip_violations(read_table(spark, tables_dir, "trips"))


def speed_grid_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per hundredth-of-a-degree cell."""
    return analytics.speed_grid(enriched_crumbs(spark, tables_dir))


def route_speed_bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five slowest cells of each route."""
    routed = analytics.with_route(enriched_crumbs(spark, tables_dir),
                                  read_table(spark, tables_dir, "trips"))
    return analytics.slowest_cells(analytics.speed_grid(routed, "route_id"))


def gps_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive readings of a trip more than two minutes apart."""
    # Gaps need only each reading's time: the enrichment windows are skipped.
    return analytics.signal_gaps(with_timestamps(accepted_crumbs(spark, tables_dir)))


def implausible_speed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated readings with a negative or impossibly high speed."""
    return analytics.implausible_speeds(enriched_crumbs(spark, tables_dir))


def hourly_route_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per route and hour of day."""
    routed = analytics.with_route(enriched_crumbs(spark, tables_dir),
                                  read_table(spark, tables_dir, "trips"))
    return routed.filter(F.col("speed").isNotNull()).groupBy(
        "route_id", F.hour("tstamp").alias("hour")).agg(
        F.count("*").alias("readings"), F.avg("speed").alias("mean_speed"))


def approx_speed_quantiles_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile speed per route (rank error below 0.1%)."""
    routed = analytics.with_route(enriched_crumbs(spark, tables_dir),
                                  read_table(spark, tables_dir, "trips"))
    q = F.percentile_approx("speed", [0.5, 0.9], 10_000)
    return routed.filter(F.col("speed").isNotNull()).groupBy("route_id").agg(
        F.count("*").alias("readings"), q.alias("_q")).select(
        "route_id", "readings", F.col("_q")[0].alias("p50_speed"),
        F.col("_q")[1].alias("p90_speed"))


def approx_distinct_vehicles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting vehicles per batch (HyperLogLog, 1% error)."""
    a = accepted_crumbs(spark, tables_dir).filter(F.col("vehicle_id").isNotNull())
    return a.groupBy("batch_id").agg(
        F.approx_count_distinct("vehicle_id", 0.01).alias("vehicles_est"),
        F.count("*").alias("readings"))


def odometer_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: how often the odometer goes backwards within a trip."""
    return analytics.odometer_regressions(with_deltas(accepted_crumbs(spark, tables_dir)))


def vehicle_duty_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's readings split into sessions by 30-minute silences."""
    # Sessions need only each reading's time: the enrichment windows are skipped.
    return analytics.duty_sessions(with_timestamps(accepted_crumbs(spark, tables_dir)))


def gps_jump_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each fix is kept by the along-trip jump filter."""
    return analytics.gps_jump_filter(accepted_crumbs(spark, tables_dir))


def trip_duration_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and longest trip duration per route and direction."""
    t = _trips_of(spark, tables_dir).select("trip_id", "duration_seconds")
    stored = update_trip_attributes(spark, tables_dir).filter(
        F.col("route_id").isNotNull() & F.col("direction").isNotNull())
    return t.join(stored.select("trip_id", "route_id", "direction"), "trip_id").groupBy(
        "route_id", "direction").agg(
        F.count("*").alias("trips"), F.avg("duration_seconds").alias("mean_duration"),
        F.max("duration_seconds").alias("max_duration"))


def route_daily_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, vehicles and readings per route and service day."""
    t = _trips_of(spark, tables_dir).select("trip_id", "vehicle_id", "service_date", "readings")
    stored = update_trip_attributes(spark, tables_dir).filter(F.col("route_id").isNotNull())
    return t.join(stored.select("trip_id", "route_id"), "trip_id").groupBy(
        "route_id", "service_date").agg(
        F.count("*").alias("trips"), F.countDistinct("vehicle_id").alias("vehicles"),
        F.sum("readings").alias("readings"))


def stop_visit_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stop event placed at its trip's breadcrumb nearest in time."""
    stops = distinct_accepted_stops(spark, tables_dir).select(
        "seq", parse_int("trip_id", "bigint").alias("trip_id"),
        parse_int("arrive_time").alias("arrive_time")).filter(
        F.col("trip_id").isNotNull() & F.col("arrive_time").isNotNull())
    crumbs = enriched_crumbs(spark, tables_dir).select(
        "seq", "trip_id", "act_time", "latitude", "longitude")
    return analytics.nearest_in_time(stops, crumbs)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings collected with another day's batch than their operating date."""
    v = validated_crumbs(spark, tables_dir, keep=("published_at",))
    d = v.withColumn("opd_service_date", service_date("opd_date")).filter(
        F.col("opd_service_date").isNotNull() & (F.col("opd_service_date") != F.col("batch_id")))
    lag_hours = F.timestamp_diff(
        "MICROSECOND", F.col("opd_service_date").cast("timestamp_ntz"), F.col("published_at")) / 3.6e9
    return d.groupBy("batch_id", "opd_service_date").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.max(lag_hours).alias("max_lag_hours"))


def trip_feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which trips have breadcrumbs, stop events, a stored row, or only some."""
    crumbs = trip_ops.first_vehicle_per_trip(accepted_crumbs(spark, tables_dir)).select(
        "trip_id", F.lit(1).alias("c"), F.lit(0).alias("s"), F.lit(0).alias("t"),
        F.col("readings").alias("cr"), F.lit(0).cast("bigint").alias("se"))
    stops = accepted_stops(spark, tables_dir).select(
        parse_int("trip_id", "bigint").alias("trip_id")).filter(
        F.col("trip_id").isNotNull()).groupBy("trip_id").agg(F.count("*").alias("se")).select(
        "trip_id", F.lit(0).alias("c"), F.lit(1).alias("s"), F.lit(0).alias("t"),
        F.lit(0).cast("bigint").alias("cr"), "se")
    stored = read_table(spark, tables_dir, "trips").select("trip_id").distinct().select(
        "trip_id", F.lit(0).alias("c"), F.lit(0).alias("s"), F.lit(1).alias("t"),
        F.lit(0).cast("bigint").alias("cr"), F.lit(0).cast("bigint").alias("se"))
    u = crumbs.unionByName(stops).unionByName(stored)
    return u.groupBy("trip_id").agg(
        (F.max("c") == 1).alias("in_crumbs"), (F.max("s") == 1).alias("in_stops"),
        (F.max("t") == 1).alias("in_table"), F.sum("cr").alias("crumb_readings"),
        F.sum("se").alias("stop_events"))


def daily_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard line per batch for both feeds."""
    v = validated_crumbs(spark, tables_dir)
    crumb_counts = v.groupBy("batch_id").agg(
        F.count("*").alias("crumb_messages"),
        F.count_if(F.col("reject_reason").isNull()).alias("crumb_accepted"),
        F.count_if(F.col("reject_reason") == "duplicate").alias("duplicates"))
    # Distinct trips per batch: first per (batch, trip) on the existing trip
    # partitioning, then a count per batch.
    trips = (v.filter(F.col("reject_reason").isNull()).groupBy("batch_id", "trip_key").count()
             .groupBy("batch_id").agg(F.count("*").alias("trips")))
    s = validated_stops(spark, tables_dir).groupBy("batch_id").agg(
        F.count("*").alias("stop_messages"),
        F.count_if(F.col("reject_reason").isNull()).alias("stop_accepted"))
    out = crumb_counts.join(trips, "batch_id", "left").join(s, "batch_id", "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "batch_id",
        *[F.coalesce(c, zero).alias(c) for c in
          ["crumb_messages", "crumb_accepted", "duplicates", "trips", "stop_messages",
           "stop_accepted"]])
