"""Network planning: the shared trip table, fleet need, transfers, delays handed on, feed gaps, replay and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crumbwise.functions.columns import parse_int, strip_ws
from crumbwise.operators import analytics, geo
from crumbwise.operators import trips as trip_ops
from crumbwise.plans.breadcrumbs import enriched_crumbs, first_vehicle_per_trip
from crumbwise.plans.stop_reports import stop_facts
from crumbwise.plans.stops import last_attributes_per_trip
from crumbwise.plans.trip_reports import insert_new_trips
from crumbwise.sinks.catalog import create_tables, point_table
from crumbwise.sinks.tables import write_partitioned, write_table
from crumbwise.sources import html
from crumbwise.sources.messages import decode_stop_events
from crumbwise.sources.tables import read_table
from crumbwise.workspace import cut_lineage, fresh_dir

# What identifies a stop event in both the pages and the message feed.
EVENT_KEY = ["trip_id", "location_id", "stop_time"]


def current_trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one trip table for both feeds, registered as ``trip``.

    Breadcrumbs insert the trips they see first; stop events then set route,
    service and direction on the same stored table, new trips included.
    """
    base = fresh_dir(spark, "current_trip_table")
    create_tables(spark, base)
    write_table(insert_new_trips(spark, tables_dir), f"{base}/inserted")
    point_table(spark, "trip", f"{base}/inserted")
    write_table(trip_ops.update_trip_attributes(spark.table("trip"), last_attributes_per_trip(spark, tables_dir)),
                f"{base}/updated")
    point_table(spark, "trip", f"{base}/updated")
    return spark.table("trip").select(*trip_ops.TRIP_COLUMNS)


def peak_vehicles_in_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service day: vehicles used, and the most that were on the road at one moment."""
    return analytics.peak_in_service(analytics.trip_table(enriched_crumbs(spark, tables_dir)))


def transfer_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long passengers wait at a stop for the next bus of another route.

    Every arrival asks each other route of its stop and day for the next
    departure. One running window per stop, day and route asked answers all,
    so arrivals are never paired with departures.
    """
    place = ["batch_id", "location_id"]
    events = stop_facts(spark, tables_dir).select(
        *place, "route_id", "arrive_time", "leave_time").dropna()
    routes = events.groupBy(*place).agg(F.collect_set("route_id").alias("routes"))
    asked = (events.groupBy(*place, "route_id", "arrive_time").agg(F.count("*").alias("arrivals"))
             .join(routes, place)
             .select(*place, F.col("route_id").alias("from_route"), F.explode("routes").alias("to_route"),
                     F.col("arrive_time").alias("at"), "arrivals", F.lit(None).cast("int").alias("leaves"))
             .where("from_route != to_route"))
    offered = events.select(
        *place, F.lit(None).cast("int").alias("from_route"), F.col("route_id").alias("to_route"),
        F.col("leave_time").alias("at"), F.lit(0).cast("bigint").alias("arrivals"),
        F.col("leave_time").alias("leaves")).distinct()
    # From the day's end backwards, the last departure passed is the next one to leave.
    back = (Window.partitionBy(*place, "to_route").orderBy(F.desc("at"), "arrivals")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    answered = (asked.unionByName(offered)
                .withColumn("wait", F.last("leaves", ignorenulls=True).over(back) - F.col("at"))
                .where("arrivals > 0"))
    connected = F.when(F.col("wait").isNotNull(), F.col("arrivals")).otherwise(0)
    return answered.groupBy("location_id", "from_route", "to_route").agg(
        F.sum("arrivals").alias("arrivals"), F.sum(connected).alias("connected"),
        F.try_divide(F.sum(F.col("wait") * F.col("arrivals")), F.sum(connected)).alias("mean_wait"))


def fleet_replay_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every running bus was at each full minute, to replay a service day on a map."""
    vehicles = first_vehicle_per_trip(spark, tables_dir).select("trip_id", "vehicle_id")
    return analytics.replay_positions(enriched_crumbs(spark, tables_dir)).join(vehicles, "trip_id", "left").select(
        "trip_id", "minute", "vehicle_id", "latitude", "longitude")


def knock_on_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run of a bus: its late start, and the part of it that came from the run before."""
    shown = html.extract_stop_tables(read_table(spark, tables_dir, "stop_pages")).where("trip_id != ''")
    times = [parse_int(c).alias(c) for c in ("stop_time", "arrive_time")]
    return analytics.knock_on_delays(shown.select("batch_id", "vehicle_id", "trip_id", *times).dropna(
        subset=["stop_time", "arrive_time"]))


def stop_feed_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: stop events on fetched pages, and which of them the message feed delivered."""
    shown = html.extract_stop_tables(read_table(spark, tables_dir, "stop_pages"))
    sent = decode_stop_events(read_table(spark, tables_dir, "stop_messages")).where("not malformed")
    key = [F.nullif(strip_ws(c), F.lit("")).alias(c) for c in EVENT_KEY]
    events = shown.select(*key, F.lit(1).alias("page"), F.lit(0).alias("feed")).unionByName(
        sent.select(*key, F.lit(0).alias("page"), F.lit(1).alias("feed"))).groupBy(*EVENT_KEY).agg(
        F.max("page").alias("page"), F.max("feed").alias("feed"))
    page, feed = F.col("page"), F.col("feed")
    return events.groupBy("trip_id").agg(
        F.sum("page").alias("page_events"), F.sum(page * feed).alias("delivered_events"),
        F.sum(page * (1 - feed)).alias("missing_events"), F.sum((1 - page) * feed).alias("unlisted_events"))


def gtfs_stop_times_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the timetable behind the observed trips as GTFS ``stop_times`` and ``trips``.

    Returns the stop times. Hours run past 24 for service after midnight.
    """
    base = fresh_dir(spark, "gtfs_stop_times_export")
    events = cut_lineage(stop_facts(spark, tables_dir).where(
        "trip_id is not null and location_id is not null and stop_time >= 0").select(
        "trip_id", "location_id", "stop_time", "seq", "route_id", "service_key"))
    t = F.col("stop_time")
    clock = F.format_string("%02d:%02d:%02d", F.floor(t / 3600), F.floor(t / 60) % 60, t % 60)
    order = Window.partitionBy("trip_id").orderBy("stop_time", "seq")
    times = events.select(
        "trip_id", F.row_number().over(order).alias("stop_sequence"),
        F.col("location_id").cast("string").alias("stop_id"),
        clock.alias("arrival_time"), clock.alias("departure_time"))
    trips = events.groupBy("trip_id").agg(
        F.max_by(F.struct("route_id", F.col("service_key").alias("service_id")), "seq").alias("last"))
    write_table(trips.select("last.route_id", "last.service_id", "trip_id"), f"{base}/trips", "csv", header="true")
    write_table(times, f"{base}/stop_times", "csv", header="true")
    return times


def route_speed_map_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every route's curated readings as GeoJSON speed points, one feature a line.

    Each route has its own folder, and each run a new one. Returns the features.
    """
    base = fresh_dir(spark, "route_speed_map_export")
    routes = current_trip_table(spark, tables_dir).where("route_id is not null").select("trip_id", "route_id")
    points = enriched_crumbs(spark, tables_dir).select(
        "seq", "trip_id", "latitude", "longitude", F.col("speed").cast("int").alias("speed")).dropna()
    features = cut_lineage(points.join(routes, "trip_id").select(
        "seq", "route_id", F.to_json(geo.feature_struct()).alias("feature")))
    write_partitioned(features.select("route_id", "feature"), base, "route_id", "text")
    return features
