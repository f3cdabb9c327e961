"""Breadcrumb jobs: decode, validate and enrich GPS readings.

Every function takes the Spark session and the folder holding the raw
tables, and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.functions.columns import service_date
from crumbwise.operators import trajectory
from crumbwise.operators.validate import validate_breadcrumbs as _validate
from crumbwise.sources.messages import decode_breadcrumbs as _decode
from crumbwise.sources.tables import read_table


def decoded_crumbs(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return _decode(read_table(spark, tables_dir, "crumb_messages"), keep=keep)


def validated_crumbs(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = (),
                     **rules) -> DataFrame:
    """Decoded breadcrumbs with ``reject_reason``, partitioned on the trip."""
    return _validate(decoded_crumbs(spark, tables_dir, keep), **rules)


def accepted_crumbs(spark: SparkSession, tables_dir: str, **rules) -> DataFrame:
    return validated_crumbs(spark, tables_dir, **rules).filter(F.col("reject_reason").isNull())


def enriched_crumbs(spark: SparkSession, tables_dir: str, *, speed_backfill: str = "trip",
                    **rules) -> DataFrame:
    """Accepted readings with timestamps, deltas, speeds and filled positions."""
    return trajectory.enrich(accepted_crumbs(spark, tables_dir, **rules),
                             speed_backfill=speed_backfill)


def usable_crumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings a job without validation can still place in time and in a trip."""
    d = decoded_crumbs(spark, tables_dir)
    usable = (~F.col("malformed") & F.col("trip_id").isNotNull() & F.col("act_time").isNotNull()
              & service_date("opd_date").isNotNull())
    return d.filter(usable)


# ---------------------------------------------------------------- queries


def decode_breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's typed fields, the keys present and whether it parsed."""
    return decoded_crumbs(spark, tables_dir)


def validate_breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failed rule of every message, null when accepted."""
    return validated_crumbs(spark, tables_dir).select("seq", "batch_id", "reject_reason")


def breadcrumb_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per batch and outcome: the reconciliation report of a run."""
    v = validated_crumbs(spark, tables_dir)
    return (v.groupBy("batch_id", F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"))
            .agg(F.count("*").alias("n")))


def breadcrumb_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service date and event timestamp of every accepted reading."""
    a = trajectory.with_timestamps(accepted_crumbs(spark, tables_dir))
    return a.select("seq", "trip_id", "service_date", "tstamp")


def trip_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and time since the previous reading of the same trip."""
    a = trajectory.with_deltas(accepted_crumbs(spark, tables_dir))
    return a.select("seq", "trip_id", "d_meters", "d_seconds")


def breadcrumb_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed from the previous reading of the trip, before any filling."""
    a = trajectory.with_raw_speed(accepted_crumbs(spark, tables_dir))
    return a.select("seq", "trip_id", "raw_speed")


def forward_fill_gps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates carried forward from the trip's last known fix."""
    a = trajectory.with_forward_fill(accepted_crumbs(spark, tables_dir))
    return a.select("seq", "trip_id", "latitude", "longitude")


def enrich_breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated breadcrumb rows: timestamp, filled position, speed and trip."""
    return trajectory.curated(enriched_crumbs(spark, tables_dir))


def backfill_speed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows with the original speed backfill that crosses trips in a batch."""
    return trajectory.curated(enriched_crumbs(spark, tables_dir, speed_backfill="batch"))


def breadcrumb_warn_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows when a reading without a fix is kept with a warning."""
    e = enriched_crumbs(spark, tables_dir, gps_fix="warn")
    return e.select(*trajectory.CURATED_COLUMNS, "warned")


def breadcrumb_raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows without validation; coordinates still missing become 0.0."""
    e = trajectory.enrich(usable_crumbs(spark, tables_dir))
    return e.select(
        "seq", "tstamp",
        F.coalesce("latitude", F.lit(0.0)).alias("latitude"),
        F.coalesce("longitude", F.lit(0.0)).alias("longitude"),
        "speed", "trip_id")


def first_vehicle_per_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip of accepted readings: vehicle of its first-arriving reading and count."""
    from crumbwise.operators.trips import first_vehicle_per_trip as first_vehicle
    return first_vehicle(accepted_crumbs(spark, tables_dir))

