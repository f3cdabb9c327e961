"""Streaming jobs over the message tables, and the live views they maintain.

The message tables are read with ``readStream`` (a feed folder receives
one file per collection run; ``maxFilesPerTrigger`` bounds a micro-batch).
Each function drains what is available, keeps its progress in a checkpoint
under the job's folder, and returns the table it maintains. Running it
again resumes from the checkpoint and leaves the tables as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crumbwise.functions.columns import parse_int
from crumbwise.operators.trajectory import CURATED_COLUMNS
from crumbwise.operators.validate import BREADCRUMB_REASONS, DEDUP_KEY, breadcrumb_row_rules
from crumbwise.plans.breadcrumbs import validated_crumbs
from crumbwise.sources.messages import decode_breadcrumbs
from crumbwise.sources.tables import SCHEMAS, read_table
from crumbwise.streaming import breadcrumbs as crumb_stream
from crumbwise.streaming import state
from crumbwise.streaming import stops as stop_stream
from crumbwise.streaming.dedup import flag_copies
from crumbwise.workspace import job_dir

# How long a reading is remembered after its last delivery, in seconds.
DEDUP_HORIZON = 2 * 86_400
# Groups of readings that the dedup keeps for an hour of the day.
GROUPS_PER_HOUR = 128
# How often the feed's consumer used to flush what it remembered.
FLUSH_SECONDS = 1000


def message_stream(spark: SparkSession, source_dir: str, table: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``table`` from ``source_dir`` with its declared schema.

    Takes single files and folders of part files whose names begin with the table's.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def run_breadcrumb_stream(spark: SparkSession, source_dir: str, out_dir: str, trips: DataFrame,
                          enrich: bool = True, max_files_per_trigger: int | None = None) -> str:
    """Drain the breadcrumb feed in ``source_dir`` into the tables under ``out_dir``."""
    stream = message_stream(spark, source_dir, "crumb_messages", max_files_per_trigger)
    q = crumb_stream.start_breadcrumb_stream(stream, f"{out_dir}/tables",
                                             f"{out_dir}/checkpoint", trips=trips, enrich=enrich)
    q.awaitTermination()
    return f"{out_dir}/tables"


def run_stop_event_stream(spark: SparkSession, source_dir: str, out_dir: str, trips: DataFrame,
                          max_files_per_trigger: int | None = None) -> str:
    """Drain the stop-event feed in ``source_dir`` into the tables under ``out_dir``."""
    stream = message_stream(spark, source_dir, "stop_messages", max_files_per_trigger)
    q = stop_stream.start_stop_event_stream(stream, f"{out_dir}/tables",
                                            f"{out_dir}/checkpoint", trips=trips)
    q.awaitTermination()
    return f"{out_dir}/tables"


def _crumb_tables(spark: SparkSession, tables_dir: str) -> str:
    return run_breadcrumb_stream(spark, tables_dir, job_dir(spark, "breadcrumb_stream", tables_dir),
                                 read_table(spark, tables_dir, "trips"))


def breadcrumb_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The breadcrumb table maintained by the streaming job."""
    out = _crumb_tables(spark, tables_dir)
    return crumb_stream.read_breadcrumb_table(spark, out).select(*CURATED_COLUMNS)


def latest_vehicle_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live map state: latest accepted position and speed of every vehicle."""
    out = _crumb_tables(spark, tables_dir)
    return crumb_stream.read_positions(spark, out).select(
        "vehicle_id", "seq", "tstamp", "latitude", "longitude", "speed", "trip_id")


def windowed_route_speed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per route and 15-minute window, late readings included."""
    out = _crumb_tables(spark, tables_dir)
    return crumb_stream.read_route_windows(spark, out)


def operating_date_lock_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating date locked per batch by the stream, and the readings it rejected."""
    out = run_breadcrumb_stream(spark, tables_dir,
                                job_dir(spark, "operating_date_lock_stream", tables_dir),
                                read_table(spark, tables_dir, "trips"), enrich=False)
    locks = state.read_table(spark, f"{out}/locks", "batch_id date, locked_opd_date string")
    rejected = state.read_table(spark, f"{out}/quarantine", "batch_id date, reject_reason string")
    mism = rejected.filter(F.col("reject_reason") == "operating_date_mismatch").groupBy(
        "batch_id").agg(F.count("*").alias("mismatches"))
    return locks.join(mism, "batch_id", "left").select(
        "batch_id", "locked_opd_date",
        F.coalesce("mismatches", F.lit(0).cast("bigint")).alias("mismatches"))


def stop_event_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop_event table maintained by the streaming job (which also updates trips)."""
    out = run_stop_event_stream(spark, tables_dir,
                                job_dir(spark, "stop_event_stream", tables_dir),
                                read_table(spark, tables_dir, "trips"))
    return stop_stream.read_stop_event_table(spark, out)


def live_delay_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each running bus was last, and how late it ran at its latest stop, from both feeds.

    Each stream maintains its own tables, and the map joins them by trip, so it
    is the same whichever feed is ahead and however often a stream restarts.
    """
    crumbs = crumb_stream.read_breadcrumb_table(spark, _crumb_tables(spark, tables_dir))
    place = ["tstamp", "latitude", "longitude", "speed"]
    last = crumbs.where("trip_id is not null").groupBy("trip_id").agg(
        F.max_by(F.struct(*place), F.struct("tstamp", "seq")).alias("p")).select("trip_id", "p.*")
    stops = run_stop_event_stream(spark, tables_dir, job_dir(spark, "stop_event_stream", tables_dir),
                                  read_table(spark, tables_dir, "trips"))
    calls = stop_stream.read_accepted_events(spark, stops).select(
        "seq", parse_int("trip_id", "bigint").alias("trip_id"), parse_int("location_id").alias("location_id"),
        parse_int("arrive_time").alias("arrived"), parse_int("stop_time").alias("due")).dropna(subset=["trip_id", "arrived", "due"])
    latest = calls.groupBy("trip_id").agg(F.max_by(
        F.struct("location_id", (F.col("arrived") - F.col("due")).alias("delay")),
        F.struct("arrived", -F.col("seq"))).alias("s")).select("trip_id", "s.*")
    return last.join(latest, "trip_id", "left")


def _flagged(spark: SparkSession, tables_dir: str, job: str, unreadable: Column, horizon_seconds: int) -> DataFrame:
    """Drain the breadcrumb feed, marking copies; returns ``seq``, ``batch_id``, the duplicate key, ``unreadable`` and ``copy``.

    Messages for which ``unreadable`` holds are compared by their text and only with each other.
    They stay in the stream, since a filter on decoded fields would parse every message once per field.
    """
    base = job_dir(spark, job, tables_dir)
    fields = [*DEDUP_KEY, "unreadable"]
    decoded = decode_breadcrumbs(message_stream(spark, tables_dir, "crumb_messages"), keep=("published_at", "value"))
    decoded = decoded.withColumn("unreadable", F.when(unreadable, F.col("value")))
    kinds = ", ".join(f"{f} {decoded.schema[f].dataType.simpleString()}" for f in fields)
    # An hour of the day for a share of the trips: few large groups, of which new readings touch only the latest hours'.
    share = F.when(F.col("unreadable").isNotNull(), F.xxhash64("unreadable")).otherwise(F.xxhash64("vehicle_id", "trip_id"))
    group = F.xxhash64(F.floor(F.col("act_time") / 3600), F.pmod(share, F.lit(GROUPS_PER_HOUR)))
    flagged = flag_copies(decoded, F.to_json(F.struct(*fields)), group, horizon_seconds)
    out = flagged.select("seq", "batch_id", F.from_json("key", kinds).alias("key"), "copy").select("seq", "batch_id", "key.*", "copy")
    q = (out.writeStream.format("parquet").option("path", f"{base}/flagged")
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(out.schema).parquet(f"{base}/flagged")


def breadcrumb_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breadcrumb readings with redelivered copies dropped, using bounded state.

    Keyed by vehicle, trip, stop, time and distance. A copy is dropped if it was
    published at most ``DEDUP_HORIZON`` after the delivery before it; a
    reading that was never delivered is kept, however late or wrongly dated.
    Messages that cannot be decoded are compared by their text.
    """
    flagged = _flagged(spark, tables_dir, "breadcrumb_stream_dedup", F.coalesce(*DEDUP_KEY[1:]).isNull(), DEDUP_HORIZON)
    return flagged.where("not copy").select("seq", "batch_id", *DEDUP_KEY)


def breadcrumb_stream_dedup_report(spark: SparkSession, tables_dir: str, horizon_seconds: int = FLUSH_SECONDS) -> DataFrame:
    """Per batch, how many exact copies a stream that remembers keys for ``horizon_seconds`` would drop.

    ``longest_gap`` is the longest time, in seconds, from the first delivery of a reading to
    a copy of it: the horizon that would catch every copy.
    """
    caught = _flagged(spark, tables_dir, f"breadcrumb_stream_dedup_report_{horizon_seconds}", breadcrumb_row_rules().isNotNull(),
                      horizon_seconds).where("copy and unreadable is null").select("seq", F.lit(True).alias("caught"))
    validated = validated_crumbs(spark, tables_dir, keep=("published_at",))
    before = BREADCRUMB_REASONS[:BREADCRUMB_REASONS.index("duplicate")]
    passed = F.coalesce(~F.col("reject_reason").isin(before), F.lit(True))
    deliveries = Window.partitionBy("trip_key", passed, *DEDUP_KEY).orderBy("seq")
    first = F.first("published_at").over(deliveries)
    gaps = validated.withColumn("gap", F.timestamp_diff("MICROSECOND", first, F.col("published_at")) / 1e6)
    exact = F.coalesce(F.col("reject_reason") == "duplicate", F.lit(False))
    counted = gaps.select("seq", "batch_id", exact.alias("exact"), F.when(exact, F.col("gap")).alias("gap")).join(
        caught, "seq", "left").groupBy("batch_id").agg(
        F.count_if("exact").alias("exact_copies"), F.count_if(F.col("exact") & F.col("caught").isNotNull()).alias("stream_copies"),
        F.max("gap").alias("longest_gap"))
    return counted.select("batch_id", "exact_copies", "stream_copies",
                          (F.col("exact_copies") - F.col("stream_copies")).alias("missed_copies"), "longest_gap")
