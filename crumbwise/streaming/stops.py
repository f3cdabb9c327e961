"""The stop-event job as a restartable Structured Streaming query.

Each micro-batch is validated with the service-key locks fixed by earlier
epochs, its accepted events are appended to ``stop_event`` under the
epoch's partition, and the trip table gets a new version: the last
attributes of every trip the epoch touched are recomputed from all stored
accepted events of those trips (blank routes are backfilled from a trip's
later events, which may arrive in later epochs) and applied to the previous
version. A replayed epoch overwrites its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crumbwise.functions.columns import parse_int
from crumbwise.operators import trips as trip_ops
from crumbwise.operators.validate import first_value_per_scope, validate_stop_events
from crumbwise.plans.stops import STOP_EVENT_TABLE, stop_event_rows
from crumbwise.sinks.tables import staged, write_gzip_csv_by_batch
from crumbwise.sources.messages import STOP_EVENT_COLUMNS, decode_stop_events
from crumbwise.streaming import state

_LOCK_RULES = ["malformed", "missing_direction", "missing_trip_number", "missing_service_key",
               "missing_route", "invalid_direction", "invalid_service_key"]


STOP_EVENT_SCHEMA = ("seq long, vehicle_number int, route_number int, direction string, "
                     "service_key string, trip_id long")


class StopEventMicroBatch:
    """``foreachBatch`` handler keeping all state in tables under ``out_dir``."""

    def __init__(self, out_dir: str, trips: DataFrame):
        self.out = out_dir.rstrip("/")
        self.trips = trips

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        prior_locks = state.before(spark, self.path("locks"), epoch_id)
        v = staged(validate_stop_events(decode_stop_events(batch, keep=("published_at", "value")),
                                        prior_locks=prior_locks), self.path(f"validated/epoch={epoch_id}"))
        # The key of the first message per batch that passed the rules before the lock.
        passed = F.col("reject_reason").isNull() | ~F.col("reject_reason").isin(_LOCK_RULES)
        locks = first_value_per_scope(v.filter(passed), "batch_id", "service_key",
                                      "locked_service_key")
        if prior_locks is not None:
            locks = locks.join(prior_locks.select("batch_id"), "batch_id", "left_anti")
        state.write_epoch(locks, self.path("locks"), epoch_id)
        state.write_epoch(
            v.filter(F.col("reject_reason").isNotNull()).select(
                "seq", "batch_id", "published_at", "value", "reject_reason"),
            self.path("rejected"), epoch_id)
        accepted = v.filter(F.col("reject_reason").isNull())
        state.write_epoch(accepted.select("seq", "batch_id", *STOP_EVENT_COLUMNS),
                          self.path("accepted"), epoch_id)
        rows = stop_event_rows(accepted, keep=("batch_id",))
        state.write_epoch(rows.select(*STOP_EVENT_TABLE), self.path("stop_event"), epoch_id)
        write_gzip_csv_by_batch(rows.select(*STOP_EVENT_TABLE[1:], "batch_id"),
                                self.path(f"archive/epoch={epoch_id}"))
        self._update_trips(spark, accepted, epoch_id)

    def _update_trips(self, spark: SparkSession, accepted: DataFrame, epoch_id: int) -> None:
        current = state.latest_version(spark, self.path("trip"), epoch_id)
        if current is None:
            current = self.trips.select(*trip_ops.TRIP_COLUMNS)
        touched = accepted.select(parse_int("trip_id", "bigint").alias("_t")).distinct()
        stored = state.upto(spark, self.path("accepted"), epoch_id)
        if stored is None:  # no event has been accepted yet
            return
        stored = stored.drop(state.EPOCH)
        events = stored.join(touched, parse_int(stored["trip_id"], "bigint") == touched["_t"],
                             "left_semi")
        last = trip_ops.last_attributes_per_trip(trip_ops.backfill_stop_attributes(events))
        state.write_epoch(trip_ops.update_trip_attributes(current, last), self.path("trip"),
                          epoch_id)


def start_stop_event_stream(messages: DataFrame, out_dir: str, checkpoint: str,
                            trips: DataFrame, available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Start the stop-event job over a streaming DataFrame of stop messages."""
    w = messages.writeStream.foreachBatch(StopEventMicroBatch(out_dir, trips)).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(
        processingTime=processing_time or "500 seconds")
    return w.start()


def read_stop_event_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return state.read_table(spark, f"{out_dir.rstrip('/')}/stop_event", STOP_EVENT_SCHEMA)


def read_accepted_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """All accepted stop events as received."""
    return state.read_table(spark, f"{out_dir.rstrip('/')}/accepted",
                            "seq long, batch_id date, " + ", ".join(f"{c} string" for c in STOP_EVENT_COLUMNS))


def read_trip_table(spark: SparkSession, out_dir: str) -> DataFrame:
    df = spark.read.parquet(f"{out_dir.rstrip('/')}/trip")
    newest = df.agg(F.max(state.EPOCH)).first()[0]
    return df.filter(F.col(state.EPOCH) == newest).select(*trip_ops.TRIP_COLUMNS)
