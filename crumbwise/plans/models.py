"""Learned views: stop positions from stationary readings, trip-duration model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crumbwise.operators import analytics, models
from crumbwise.plans.breadcrumbs import enriched_crumbs
from crumbwise.plans.stops import update_trip_attributes
from crumbwise.sources.tables import read_table


def stop_position_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical stop positions learned from where buses stand still."""
    return models.stop_position_clusters(enriched_crumbs(spark, tables_dir))


def travel_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip durations predicted from route, direction, service type and start hour.

    Routes, directions and service types come from the trip table after the
    stop-event update; durations from the curated readings.
    """
    summary = analytics.trip_table(enriched_crumbs(spark, tables_dir)).select(
        "trip_id", "first_tstamp", "duration_seconds")
    stored = update_trip_attributes(spark, tables_dir).select(
        "trip_id", "route_id", "direction", "service_key")
    return models.travel_time_model(summary.join(stored, "trip_id"))


def travel_time_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the duration model predicts held-out trips, against always saying the mean."""
    return models.duration_model_metrics(read_table(spark, tables_dir, "measured_trips"))


def stop_position_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each stop event's reported position lies from where buses stand at that stop."""
    return models.stop_position_check(read_table(spark, tables_dir, "stop_calls"),
                                      read_table(spark, tables_dir, "stop_fixes"))
