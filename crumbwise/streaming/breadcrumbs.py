"""The breadcrumb job as a restartable Structured Streaming query.

Window functions such as ``lag`` are not allowed on a streaming DataFrame,
so each micro-batch runs the batch operators inside ``foreachBatch``:

1. decode and validate the micro-batch, checking duplicates against keys
   claimed by earlier epochs and the operating date against locks fixed by
   earlier epochs;
2. store the epoch's claimed keys, new locks, accepted readings, rejects
   and a gzip CSV archive, all under its epoch partition;
3. write a new trip-table version with the trips first seen;
4. recompute the service dates the epoch touched, from all stored accepted
   readings of the trips on those dates, and replace those partitions of
   the breadcrumb table.

Because every write is keyed by the epoch or the service date, a replayed
micro-batch overwrites its own output, and the final tables equal the batch
job's whatever the micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crumbwise.functions.columns import service_date
from crumbwise.operators import trajectory
from crumbwise.operators import trips as trip_ops
from crumbwise.operators.validate import (BREADCRUMB_REASONS, DEDUP_KEY,
                                          breadcrumb_lock_table, validate_breadcrumbs)
from crumbwise.sinks.tables import staged, write_gzip_csv_by_batch, write_partitioned
from crumbwise.sources.messages import BREADCRUMB_COLUMNS, decode_breadcrumbs
from crumbwise.streaming import state

# Reasons decided before the duplicate rule: such messages claim no key.
_BEFORE_DUPLICATE = BREADCRUMB_REASONS[:BREADCRUMB_REASONS.index("duplicate")]
ACCEPTED_COLUMNS = ["seq", "batch_id", "vehicle_id", "trip_id", "stop_id", "opd_date",
                    "act_time", "meters", "latitude", "longitude"]
QUARANTINE_COLUMNS = ["seq", "batch_id", "vehicle_id", "published_at", "value",
                      "reject_reason"]


POSITION_SCHEMA = ("vehicle_id int, seq long, tstamp timestamp_ntz, latitude double, longitude double, "
                   "speed double, trip_id long")


def keys_of_same_trips(prior_keys: DataFrame, decoded: DataFrame) -> DataFrame:
    """The earlier duplicate keys that ``decoded`` readings can match: those of their trips, and those without a trip."""
    trips_here = decoded.select("trip_id").filter(F.col("trip_id").isNotNull()).distinct()
    return prior_keys.filter(F.col("trip_id").isNull()).unionByName(
        prior_keys.join(trips_here, "trip_id", "left_semi"))


class BreadcrumbMicroBatch:
    """``foreachBatch`` handler keeping all state in tables under ``out_dir``.

    ``trips`` is the trip table before the stream started. With
    ``enrich=False`` only validation state, rejects and accepted readings
    are kept (enough for the operating-date lock report).
    """

    def __init__(self, out_dir: str, trips: DataFrame | None = None, enrich: bool = True):
        self.out = out_dir.rstrip("/")
        self.trips = trips
        self.enrich = enrich

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_breadcrumbs(batch, keep=("published_at", "value"))
        prior_keys = state.before(spark, self.path("keys"), epoch_id)
        if prior_keys is not None:
            prior_keys = keys_of_same_trips(prior_keys, decoded)
        prior_locks = state.before(spark, self.path("locks"), epoch_id)
        v = validate_breadcrumbs(decoded, prior_keys=prior_keys, prior_locks=prior_locks, by_trip=False)
        # Kept as a table, of which each later step reads only its columns, in tasks of bounded size.
        v = staged(v.drop("trip_key"), self.path(f"validated/epoch={epoch_id}"))
        self._store_validation(v, prior_locks, epoch_id)
        if self.enrich:
            accepted = v.filter(F.col("reject_reason").isNull())
            self._insert_trips(spark, accepted, epoch_id)
            write_gzip_csv_by_batch(
                accepted.select("seq", *BREADCRUMB_COLUMNS, "batch_id"),
                self.path(f"archive/epoch={epoch_id}"))
            self._refresh_dates(spark, accepted, epoch_id)

    def _store_validation(self, v: DataFrame, prior_locks, epoch_id: int) -> None:
        reached = F.col("reject_reason").isNull() | ~F.col("reject_reason").isin(_BEFORE_DUPLICATE)
        state.write_epoch(v.filter(reached).select(*DEDUP_KEY).distinct(),
                          self.path("keys"), epoch_id)
        locks = breadcrumb_lock_table(v).select("batch_id", "locked_opd_date")
        if prior_locks is not None:
            locks = locks.join(prior_locks.select("batch_id"), "batch_id", "left_anti")
        state.write_epoch(locks.filter(F.col("locked_opd_date").isNotNull()),
                          self.path("locks"), epoch_id)
        rejects = v.filter(F.col("reject_reason").isNotNull()).drop("vehicle_id") \
            .withColumnRenamed("vehicle_key", "vehicle_id").select(*QUARANTINE_COLUMNS)
        state.write_epoch(rejects, self.path("quarantine"), epoch_id)
        accepted = v.filter(F.col("reject_reason").isNull()).select(*ACCEPTED_COLUMNS).withColumn(
            "service_date", service_date("opd_date"))
        # Accepted readings are kept by service date, so a later epoch reads only
        # the dates it recomputes; a small (trip, date) index tells which.
        write_partitioned(accepted.withColumn(state.EPOCH, F.lit(epoch_id).cast("bigint")),
                          self.path("accepted"), ["service_date", state.EPOCH])
        state.write_epoch(accepted.select("trip_id", "service_date").distinct(),
                          self.path("trip_dates"), epoch_id)

    def _insert_trips(self, spark: SparkSession, accepted: DataFrame, epoch_id: int) -> None:
        current = state.latest_version(spark, self.path("trip"), epoch_id)
        if current is None:
            current = self.trips
        if current is None:
            return
        firsts = trip_ops.first_vehicle_per_trip(accepted)
        state.write_epoch(trip_ops.insert_new_trips(current, firsts), self.path("trip"), epoch_id)

    def _refresh_dates(self, spark: SparkSession, accepted: DataFrame, epoch_id: int) -> None:
        index = state.upto(spark, self.path("trip_dates"), epoch_id)
        if index is None:  # no reading has been accepted yet
            return
        index = index.drop(state.EPOCH)
        touched = accepted.select("trip_id").distinct()
        # Dates holding readings of the trips this epoch touched ...
        dates = index.join(touched, "trip_id", "left_semi").select("service_date").distinct()
        # ... every trip with readings on them, and every date those trips span.
        trips_on_dates = index.join(dates, "service_date", "left_semi").select(
            "trip_id").distinct()
        needed = index.join(trips_on_dates, "trip_id", "left_semi").select(
            "service_date").distinct()
        stored = (spark.read.parquet(self.path("accepted"))
                  .filter(F.col(state.EPOCH) <= epoch_id)
                  .join(F.broadcast(needed), "service_date", "left_semi")
                  .drop(state.EPOCH, "service_date"))
        rows = stored.join(trips_on_dates, "trip_id", "left_semi")
        enriched = trajectory.enrich(rows).join(dates, "service_date", "left_semi")
        table = enriched.select(*trajectory.CURATED_COLUMNS, "vehicle_id", "service_date")
        write_partitioned(table, self.path("breadcrumb"), "service_date", order_by=("trip_id", "tstamp"))
        refreshed = read_breadcrumb_table(spark, self.out).join(
            dates, "service_date", "left_semi")
        self._update_positions(spark, refreshed, dates, epoch_id)
        if self.trips is not None:
            self._update_route_windows(refreshed, self.trips)

    def _update_positions(self, spark: SparkSession, refreshed: DataFrame, dates: DataFrame,
                          epoch_id: int) -> None:
        """Latest position per vehicle: the previous state outside the refreshed dates
        plus every refreshed row; rows never vanish and keep their time, so the
        newest of these is the newest overall."""
        cols = ["vehicle_id", "seq", "tstamp", "latitude", "longitude", "speed", "trip_id",
                "service_date"]
        cand = refreshed.filter(F.col("vehicle_id").isNotNull()).select(*cols)
        prev = state.latest_version(spark, self.path("positions"), epoch_id)
        if prev is not None:
            cand = cand.unionByName(
                prev.join(dates, "service_date", "left_anti").select(*cols))
        latest = cand.groupBy("vehicle_id").agg(
            F.max_by(F.struct(*cols[1:]), F.struct("tstamp", "seq")).alias("p"))
        state.write_epoch(latest.select("vehicle_id", "p.*"), self.path("positions"), epoch_id)

    def _update_route_windows(self, refreshed: DataFrame, trips: DataFrame) -> None:
        """Per service date, reading counts and speed sums per route and 15-minute window."""
        routes = trips.filter(F.col("route_id").isNotNull()).select("trip_id", "route_id")
        w = refreshed.filter(F.col("speed").isNotNull()).join(routes, "trip_id")
        part = w.groupBy("service_date", "route_id", window_start_ntz().alias("window_start")).agg(
            F.count("*").alias("readings"), F.sum("speed").alias("speed_sum"))
        write_partitioned(part, self.path("route_windows"), "service_date")


def window_start_ntz() -> F.Column:
    """``tstamp`` floored to a multiple of 15 minutes from midnight."""
    day = F.col("tstamp").cast("date").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", day, F.col("tstamp"))
    return F.timestamp_add("SECOND", F.floor(seconds / 900) * 900, day)


def start_breadcrumb_stream(messages: DataFrame, out_dir: str, checkpoint: str,
                            trips: DataFrame | None = None, enrich: bool = True,
                            available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Start the breadcrumb job over a streaming DataFrame of feed messages.

    Progress lives in ``checkpoint``; ``available_now`` drains what is there
    and stops, otherwise the query runs on a processing-time trigger.
    """
    handler = BreadcrumbMicroBatch(out_dir, trips, enrich)
    w = messages.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(
        processingTime=processing_time or "1000 seconds")
    return w.start()


def read_breadcrumb_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return state.read_table(spark, f"{out_dir.rstrip('/')}/breadcrumb",
                            f"{POSITION_SCHEMA}, service_date date")


def read_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    df = state.read_table(spark, f"{out_dir.rstrip('/')}/positions",
                          f"{POSITION_SCHEMA}, service_date date, {state.EPOCH} long")
    newest = df.agg(F.max(state.EPOCH)).first()[0]
    return df.filter(F.col(state.EPOCH) == newest).drop(state.EPOCH, "service_date")


def read_route_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    part = state.read_table(spark, f"{out_dir.rstrip('/')}/route_windows",
                            "route_id int, window_start timestamp_ntz, readings long, speed_sum double")
    return part.groupBy("route_id", "window_start").agg(
        F.sum("readings").alias("readings"),
        (F.sum("speed_sum") / F.sum("readings")).alias("mean_speed"))


def read_trip_table(spark: SparkSession, out_dir: str) -> DataFrame:
    df = state.read_state(spark, f"{out_dir.rstrip('/')}/trip")
    newest = df.agg(F.max(state.EPOCH)).first()[0]
    return df.filter(F.col(state.EPOCH) == newest).select(*trip_ops.TRIP_COLUMNS)


def start_raw_archive(messages: DataFrame, path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append every received message, as received, to JSON lines by ingest date.

    The file sink commits each micro-batch once through its log, so a
    restarted query never writes a batch twice.
    """
    out = messages.select(F.col("batch_id").alias("ingest_date"), "value")
    w = (out.writeStream.format("json").partitionBy("ingest_date")
         .option("path", path).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()
