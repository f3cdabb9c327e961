"""Corrections of loaded tables: readings refused for their date, and stop events that never came.

Each correction works from stored tables and replaces only what it changes,
so repeating it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.functions.columns import parse_int, service_date, strip_ws
from crumbwise.operators import long_trips, trips as trip_ops
from crumbwise.operators.trajectory import CURATED_COLUMNS
from crumbwise.operators.validate import (breadcrumb_late_rules, first_value_per_scope,
                                          validate_stop_events)
from crumbwise.plans.ingest import QUARANTINE_COLUMNS, validated_with_raw, write_breadcrumb_tables
from crumbwise.plans.network import EVENT_KEY
from crumbwise.plans.stops import stop_event_rows, validated_stops
from crumbwise.sinks.tables import read_written, staged, write_partitioned, write_quarantine, write_table
from crumbwise.sources import html
from crumbwise.sources.messages import STOP_TABLE_COLUMNS
from crumbwise.sources.tables import read_table
from crumbwise.streaming.breadcrumbs import ACCEPTED_COLUMNS
from crumbwise.workspace import cut_lineage, fresh_dir


def recovered_readings(validated: DataFrame) -> DataFrame:
    """Readings refused for their operating date alone, which is yet the day of their trip.

    A trip's day is the one most of its readings carry, these included; among
    tied days that of the reading that arrived first.
    """
    candidates = validated.where(F.col("reject_reason").isNull() | (
        (F.col("reject_reason") == "operating_date_mismatch") & breadcrumb_late_rules().isNull()))
    days = candidates.groupBy("trip_id", service_date("opd_date").alias("_day")).agg(
        F.struct(F.count("*").alias("n"), (-F.min("seq")).alias("first")).alias("weight"))
    own = days.groupBy("trip_id").agg(F.max_by("_day", "weight").alias("_own"))
    refused = candidates.where(F.col("reject_reason").isNotNull())
    return refused.join(own, "trip_id").where(service_date("opd_date") == F.col("_own")).drop("_own")


def recover_operating_dates(validated: DataFrame, trips: DataFrame, base: str) -> DataFrame:
    """Bring refused readings back into the breadcrumb table stored under ``base``.

    Trips that gain readings are computed anew, and only the service dates
    that they touch are replaced. The quarantine without these messages and
    the trip table with new trips are written as new versions under
    ``corrected``. Returns the breadcrumb table with ``recovered``.
    """
    back = cut_lineage(recovered_readings(validated).select(*ACCEPTED_COLUMNS))
    accepted = validated.where(F.col("reject_reason").isNull()).select(*ACCEPTED_COLUMNS)
    gaining = back.select("trip_id").distinct()
    mended = long_trips.enrich_any_length(cut_lineage(
        accepted.join(gaining, "trip_id", "left_semi").unionByName(back)))
    mended = cut_lineage(mended.select(*CURATED_COLUMNS, "service_date"))
    dates = mended.select("service_date").distinct()
    others = read_written(mended, f"{base}/breadcrumb").join(dates, "service_date", "left_semi").join(gaining, "trip_id", "left_anti")
    # Stored apart first, since a table cannot be read while its parts are replaced.
    rows = cut_lineage(others.select(*mended.columns).unionByName(mended))
    write_partitioned(rows, f"{base}/breadcrumb", "service_date", order_by=("trip_id", "tstamp"))

    refused = validated.join(back.select("seq"), "seq", "left_anti")
    write_quarantine(refused.drop("vehicle_id").withColumnRenamed("vehicle_key", "vehicle_id"),
                     f"{base}/corrected/quarantine", QUARANTINE_COLUMNS)
    write_table(trip_ops.insert_new_trips(trips, trip_ops.first_vehicle_per_trip(back)), f"{base}/corrected/trip")
    flags = back.select("seq", F.lit(True).alias("_back"))
    return read_written(rows, f"{base}/breadcrumb").join(flags, "seq", "left").select(
        *CURATED_COLUMNS, F.col("_back").isNotNull().alias("recovered"))


def operating_date_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the breadcrumb table, then bring back readings refused only for their batch's date."""
    base = fresh_dir(spark, "operating_date_recovery")
    validated = staged(validated_with_raw(spark, tables_dir).drop("trip_key"), f"{base}/validated")
    write_breadcrumb_tables(validated, read_table(spark, tables_dir, "trips"), base)
    return recover_operating_dates(validated, spark.read.parquet(f"{base}/trip"), base)


def _event_key(column: str) -> Column:
    return F.coalesce(strip_ws(column), F.lit("")).alias(f"_{column}")


def undelivered_events(shown: DataFrame, validated: DataFrame) -> DataFrame:
    """Events on pages that came in no message, with the first rule that each fails as ``reject_reason``.

    ``shown`` has the rows of pages, ``validated`` the judged messages, whose
    batches fix the service key that a row must have. Refetched rows count once.
    """
    sent = validated.where("not malformed").select(*map(_event_key, EVENT_KEY)).distinct()
    events = shown.select("batch_id", "vehicle_id", "trip_id", *STOP_TABLE_COLUMNS).distinct()
    missing = events.select("*", *map(_event_key, EVENT_KEY)).join(sent, [f"_{c}" for c in EVENT_KEY], "left_anti")
    judged = validate_stop_events(missing.select(*events.columns, F.lit(False).alias("malformed")), key_lock=False)
    later = ["arrive_after_leave", "unpaired_coordinates"]
    reached = F.col("reject_reason").isNull() | F.col("reject_reason").isin(later)
    before = F.col("reject_reason").isNull() | F.col("reject_reason").isin("service_key_mismatch", *later)
    fixed = first_value_per_scope(validated.where(before), "batch_id", "service_key", "_fixed")
    wrong = reached & (F.col("service_key") != F.col("_fixed"))
    return judged.join(fixed, "batch_id", "left").withColumn("reject_reason", F.when(
        wrong, "service_key_mismatch").otherwise(F.col("reject_reason"))).drop("_fixed", "malformed")


def stop_feed_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stop events that pages show but the message feed never delivered.

    They fill partitions of the ``stop_event`` table of their own, beside
    those of the feed, so a repeated load replaces them. Stored trips take
    route, service and direction from them; refused rows are quarantined.
    Returns the added events.
    """
    base = fresh_dir(spark, "stop_feed_backfill")
    validated = staged(validated_stops(spark, tables_dir), f"{base}/validated")
    feed = stop_event_rows(validated.where(F.col("reject_reason").isNull()), keep=("batch_id",))
    write_partitioned(feed.withColumn("origin", F.lit("feed")), f"{base}/stop_event", ["batch_id", "origin"])

    judged = cut_lineage(undelivered_events(html.extract_stop_tables(read_table(spark, tables_dir, "stop_pages")), validated))
    write_quarantine(judged, f"{base}/rejected", [*judged.columns])
    # Page rows have no arrival order; day, time and then their values put them in a fixed one.
    added = judged.where(F.col("reject_reason").isNull()).withColumn("seq", F.struct(
        "batch_id", parse_int("stop_time").alias("time"), *[c for c in STOP_TABLE_COLUMNS]))
    rows = stop_event_rows(added, keep=("batch_id", "location_id", "stop_time")).drop("seq")
    write_partitioned(rows.withColumn("origin", F.lit("page")), f"{base}/stop_event", ["batch_id", "origin"])
    write_table(trip_ops.update_trip_attributes(read_table(spark, tables_dir, "trips"),
                                                trip_ops.last_attributes_per_trip(added)), f"{base}/trip")
    return rows.select("batch_id", "trip_id", "location_id", "stop_time", "vehicle_number", "route_number",
                       "direction", "service_key")
