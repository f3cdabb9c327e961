"""Load collection batches one at a time into tables that earlier batches already filled.

A load reads its own batch's messages and what earlier loads stored: the keys
of earlier readings, accepted readings by service date, accepted stop events and the
trip table. Everything it writes is keyed by the batch. Its last step is a row
in the ledger; until that row stands the load has not happened, so a broken
load is simply run again and replaces its own output, and a batch that has its row
is not loaded again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.functions.columns import parse_int, service_date
from crumbwise.operators import trajectory
from crumbwise.operators import trips as trip_ops
from crumbwise.operators.validate import (BREADCRUMB_REASONS, validate_breadcrumbs,
                                          validate_stop_events)
from crumbwise.plans.stops import stop_event_rows
from crumbwise.sinks.catalog import create_tables, point_table
from crumbwise.sinks.tables import read_written, write_partitioned
from crumbwise.sources.messages import decode_breadcrumbs, decode_stop_events
from crumbwise.sources.tables import read_table
from crumbwise.streaming import state
from crumbwise.streaming.breadcrumbs import ACCEPTED_COLUMNS
from crumbwise.workspace import fresh_dir

LEDGER = "batch_id date, breadcrumb_rows long, stop_event_rows long, new_trips long, total_breadcrumbs long"
_BEFORE_DUPLICATE = BREADCRUMB_REASONS[:BREADCRUMB_REASONS.index("duplicate")]


class BatchLoader:
    """Loads batches into the tables under ``root``; ``trips`` is the trip table before the first load.

    The curated tables are registered as ``trip``, ``breadcrumb`` and
    ``stop_event`` once ``register`` is called.
    """

    def __init__(self, spark: SparkSession, root: str, trips: DataFrame):
        self.spark, self.root, self.trips = spark, root.rstrip("/"), trips.select(*trip_ops.TRIP_COLUMNS)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ledger(self) -> DataFrame:
        return state.read_table(self.spark, self.path("ledger"), LEDGER)

    def load(self, batch_id: datetime.date, crumbs: DataFrame, stops: DataFrame) -> None:
        """Load one batch of both feeds; nothing happens if the ledger has it.

        Batches are loaded in order, since a copy counts as one only after its original.
        """
        loaded = sorted(r.batch_id for r in self.ledger().select("batch_id").collect())
        if batch_id in loaded:
            return
        if loaded and loaded[-1] > batch_id:
            raise ValueError(f"batch {batch_id} comes after {loaded[-1]}, which is loaded already")
        epoch = batch_id.toordinal()
        accepted = self._stored_crumbs(crumbs, epoch)
        events = self._stored_stops(stops, epoch)
        current = self.trip_version(loaded[-1]) if loaded else self.trips
        self._next_trips(current, accepted, events, epoch)
        self._next_breadcrumbs(accepted, epoch)
        row = (batch_id, accepted.count(), events.where(F.col(state.EPOCH) == epoch).count(),
               self.trip_version(batch_id).count() - current.count(), self.breadcrumbs().count())
        state.write_epoch(self.spark.createDataFrame([row], LEDGER), self.path("ledger"), epoch)

    def _write_judged(self, validated: DataFrame, name: str, epoch: int) -> DataFrame:
        """Store a batch's messages, rejected ones with their reason in partitions of their own; returns those of all batches."""
        outcome = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
        judged = validated.withColumn("outcome", outcome).withColumn(state.EPOCH, F.lit(epoch))
        write_partitioned(judged, self.path(name), ["outcome", state.EPOCH], rebalance=False)
        return read_written(judged, self.path(name)).where(F.col(state.EPOCH) <= epoch)

    def _stored_crumbs(self, crumbs: DataFrame, epoch: int) -> DataFrame:
        """Validate a batch against the readings of those before; returns its accepted ones."""
        earlier = state.before(self.spark, self.path("breadcrumb_messages"), epoch)
        if earlier is not None:
            earlier = earlier.where(~F.coalesce(F.col("reject_reason").isin(_BEFORE_DUPLICATE), F.lit(False)))
        v = validate_breadcrumbs(decode_breadcrumbs(crumbs, keep=("published_at", "value")), prior_keys=earlier)
        stored = self._write_judged(v.drop("trip_key"), "breadcrumb_messages", epoch)
        return stored.where((F.col(state.EPOCH) == epoch) & (F.col("outcome") == "accepted")).select(*ACCEPTED_COLUMNS)

    def _stored_stops(self, stops: DataFrame, epoch: int) -> DataFrame:
        """Validate a batch of stop events and add them to the stop_event table; returns the accepted events of all batches."""
        v = validate_stop_events(decode_stop_events(stops, keep=("published_at", "value")))
        stored = self._write_judged(v, "stop_messages", epoch).where("outcome = 'accepted'")
        write_partitioned(stop_event_rows(stored.where(F.col(state.EPOCH) == epoch), keep=("batch_id",)), self.path("stop_event"),
                          "batch_id")
        return stored

    def _next_trips(self, current: DataFrame, accepted: DataFrame, events: DataFrame, epoch: int) -> None:
        """Write the next version of the trip table.

        Trips new from readings take the attributes of stop events that came before them.
        """
        firsts = trip_ops.first_vehicle_per_trip(accepted)
        trip = parse_int("trip_id", "bigint")
        touched = firsts.select(F.col("trip_id").alias("_trip")).unionByName(
            events.where(F.col(state.EPOCH) == epoch).select(trip.alias("_trip"))).distinct()
        last = trip_ops.last_attributes_per_trip(trip_ops.backfill_stop_attributes(
            events.join(touched, trip == F.col("_trip"), "left_semi")))
        state.write_epoch(trip_ops.update_trip_attributes(trip_ops.insert_new_trips(current, firsts), last), self.path("trip"), epoch)

    def trip_version(self, batch_id: datetime.date) -> DataFrame:
        """The trip table as the load of a batch left it."""
        return self.spark.read.schema(self.trips.schema).parquet(f"{self.path('trip')}/{state.EPOCH}={batch_id.toordinal()}")

    def _next_breadcrumbs(self, accepted: DataFrame, epoch: int) -> None:
        """Replace the service dates that the batch's trips run on, from all stored readings of those trips."""
        dated = accepted.withColumn("service_date", service_date("opd_date")).withColumn(state.EPOCH, F.lit(epoch))
        write_partitioned(dated, self.path("accepted"), ["service_date", state.EPOCH])
        state.write_epoch(dated.select("trip_id", "service_date").distinct(), self.path("trip_dates"), epoch)
        index = read_written(dated.select("trip_id", "service_date", state.EPOCH), self.path("trip_dates")).where(F.col(state.EPOCH) <= epoch)
        dates = index.join(accepted.select("trip_id").distinct(), "trip_id", "left_semi").select("service_date").distinct()
        trips = index.join(dates, "service_date", "left_semi").select("trip_id").distinct()
        days = index.join(trips, "trip_id", "left_semi").select("service_date").distinct()
        stored = (read_written(dated, self.path("accepted")).where(F.col(state.EPOCH) <= epoch)
                  .join(F.broadcast(days), "service_date", "left_semi").join(trips, "trip_id", "left_semi").drop(state.EPOCH, "service_date"))
        rows = trajectory.enrich(stored).join(F.broadcast(dates), "service_date", "left_semi")
        write_partitioned(rows.select(*trajectory.CURATED_COLUMNS, "service_date"), self.path("breadcrumb"), "service_date",
                          order_by=("trip_id", "tstamp"))

    def breadcrumbs(self) -> DataFrame:
        return state.read_table(self.spark, self.path("breadcrumb"), "seq long, tstamp timestamp_ntz, latitude double, "
                                "longitude double, speed double, trip_id long, service_date date")

    def register(self) -> None:
        """Point the catalog's tables at what the loads have stored so far."""
        create_tables(self.spark, self.path("registered"))
        newest = self.ledger().agg(F.max("batch_id")).first()[0]
        if newest:
            point_table(self.spark, "trip", f"{self.path('trip')}/{state.EPOCH}={newest.toordinal()}")
        for name in ("breadcrumb", "stop_event"):
            if state.read_state(self.spark, self.path(name)) is not None:
                point_table(self.spark, name, self.path(name))


def next_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every batch of both feeds in turn, and report what each load added."""
    feeds = [read_table(spark, tables_dir, name) for name in ("crumb_messages", "stop_messages")]
    loader = BatchLoader(spark, fresh_dir(spark, "batch_loads"), read_table(spark, tables_dir, "trips"))
    # One row per collection day.
    batches = feeds[0].select("batch_id").union(feeds[1].select("batch_id")).distinct().orderBy("batch_id").collect()
    for (batch_id,) in batches:
        loader.load(batch_id, *(feed.where(F.col("batch_id") == F.lit(batch_id)) for feed in feeds))
    loader.register()
    return loader.ledger()
