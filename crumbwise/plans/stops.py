"""Stop-event jobs: decode, validate, load the stop_event table, update trips.

Two loading variants share one validated batch: the appending job decodes
codes to labels and appends every accepted event to ``stop_event``; the
updating job backfills blank attributes and sets route, service and
direction on stored trips, where the last event (highest ``seq``) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.functions.columns import direction_label, parse_int, service_label
from crumbwise.operators import trips as trip_ops
from crumbwise.operators.validate import validate_stop_events as _validate
from crumbwise.sinks.tables import (read_written, staged, write_gzip_csv_by_batch, write_partitioned,
                                    write_quarantine, write_table)
from crumbwise.sources.messages import decode_stop_events as _decode
from crumbwise.sources.tables import read_table
from crumbwise.workspace import fresh_dir

STOP_EVENT_TABLE = ["seq", "vehicle_number", "route_number", "direction", "service_key",
                    "trip_id"]


def validated_stops(spark: SparkSession, tables_dir: str, **rules) -> DataFrame:
    """Stop messages with their decoded fields, raw value and ``reject_reason``."""
    raw = read_table(spark, tables_dir, "stop_messages")
    return _validate(_decode(raw, keep=("published_at", "value")), **rules)


def accepted_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validated_stops(spark, tables_dir).filter(F.col("reject_reason").isNull())


def distinct_accepted_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One accepted event per distinct payload: the lowest-seq copy, with ``copies``.

    Grouped on the payload text with map-side partial aggregation, so a
    payload redelivered many times costs one row per partition in the shuffle.
    Copies have equal fields, which are decoded again after the grouping.
    """
    first = accepted_stops(spark, tables_dir).groupBy("value").agg(
        F.min("seq").alias("seq"), F.min_by("batch_id", "seq").alias("batch_id"),
        F.min_by("published_at", "seq").alias("published_at"), F.count("*").alias("copies"))
    return _decode(first, keep=("published_at", "value", "copies"))


def stop_event_rows(accepted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the stop_event table: parsed numbers and decoded labels, nothing filled."""
    return accepted.select(
        *keep,
        "seq",
        parse_int("vehicle_number").alias("vehicle_number"),
        parse_int("route_number").alias("route_number"),
        direction_label("direction").alias("direction"),
        service_label("service_key").alias("service_key"),
        parse_int("trip_id", "bigint").alias("trip_id"),
    )


# ---------------------------------------------------------------- queries


def decode_stop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stop message's 26 fields as untouched text, and whether it parsed."""
    return _decode(read_table(spark, tables_dir, "stop_messages"))


def validate_stop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failed rule of every stop message, null when accepted."""
    return validated_stops(spark, tables_dir).select("seq", "batch_id", "reject_reason")


def stop_event_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop messages per batch and outcome."""
    v = validated_stops(spark, tables_dir)
    return (v.groupBy("batch_id", F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"))
            .agg(F.count("*").alias("n")))


def stop_event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected stop messages with their reason, partitioned by batch, and read back."""
    path = fresh_dir(spark, "stop_event_quarantine")
    cols = ["seq", "batch_id", "published_at", "value", "reject_reason"]
    return write_quarantine(validated_stops(spark, tables_dir), path, cols)


def distinct_stop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted stop events with redelivered copies collapsed to the first."""
    return distinct_accepted_stops(spark, tables_dir).select("seq", "batch_id", "copies")


def stop_event_append_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appending stop-event job; returns the stop_event table it wrote.

    Per batch: accepted messages are archived as JSON lines by ingest date
    and as gzip CSV, rejects are quarantined with their reason, and the
    decoded rows fill that batch's partition of ``stop_event``. Every run
    writes to a folder of its own.
    """
    base = fresh_dir(spark, "stop_event_append_ingest")
    v = staged(validated_stops(spark, tables_dir), f"{base}/validated")
    accepted = v.filter(F.col("reject_reason").isNull())
    rows = stop_event_rows(accepted, keep=("batch_id",))
    write_partitioned(rows, f"{base}/stop_event", "batch_id")
    write_partitioned(accepted.select(F.col("batch_id").alias("ingest_date"), "value"),
                      f"{base}/accepted_archive", "ingest_date", fmt="text")
    write_gzip_csv_by_batch(rows.select(*STOP_EVENT_TABLE[1:], "batch_id"),
                            f"{base}/batch_archive")
    write_quarantine(v, f"{base}/rejected",
                     ["seq", "batch_id", "published_at", "value", "reject_reason"])
    return read_written(rows, f"{base}/stop_event").select(*STOP_EVENT_TABLE)


def backfill_stop_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank route or vehicle filled from the trip's next event in arrival order."""
    b = trip_ops.backfill_stop_attributes(accepted_stops(spark, tables_dir))
    return b.select("seq", "trip_id", "route_number", "vehicle_number")


def _last_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_ops.last_attributes_per_trip(
        trip_ops.backfill_stop_attributes(accepted_stops(spark, tables_dir)))


def last_attributes_per_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (trip, vehicle): route, service and direction of the last accepted event."""
    return _last_attributes(spark, tables_dir)


def update_trip_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip table after setting attributes from the matching last stop events."""
    return trip_ops.update_trip_attributes(read_table(spark, tables_dir, "trips"),
                                           _last_attributes(spark, tables_dir))


def stop_event_update_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The updating stop-event job; returns the trip table version it wrote.

    Rejected messages are kept with their reason; each batch of accepted
    events is archived as gzip CSV; the updated trip table is written as a
    new version folder by this single writer and read back.
    """
    base = fresh_dir(spark, "stop_event_update_ingest")
    v = staged(validated_stops(spark, tables_dir), f"{base}/validated")
    write_quarantine(v, f"{base}/rejected",
                     ["seq", "batch_id", "published_at", "value", "reject_reason"])
    accepted = v.filter(F.col("reject_reason").isNull())
    write_gzip_csv_by_batch(
        stop_event_rows(accepted, keep=("batch_id",)).select(*STOP_EVENT_TABLE[1:], "batch_id"),
        f"{base}/batch_archive")
    trips = read_table(spark, tables_dir, "trips")
    updated = trip_ops.update_trip_attributes(
        trips, trip_ops.last_attributes_per_trip(trip_ops.backfill_stop_attributes(accepted)))
    version = f"{base}/trip"
    write_table(updated, version)
    return spark.read.parquet(version).select(*trip_ops.TRIP_COLUMNS)


def trip_stop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integration view ``trip_stop_events``, registered under that name."""
    events = stop_event_rows(accepted_stops(spark, tables_dir))
    view = trip_ops.trip_stop_events(read_table(spark, tables_dir, "trips"), events)
    view.createOrReplaceTempView("trip_stop_events")
    return spark.table("trip_stop_events")
