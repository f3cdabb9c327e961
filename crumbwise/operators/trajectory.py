"""Per-trip time series of accepted breadcrumbs: timestamps, deltas, speed, fills.

All windows share one specification, ``partitionBy(trip_key)`` ordered by
``act_time`` then ``seq``. The input of ``enrich`` is already hash-partitioned
on ``trip_key`` by validation, so the windows add no exchange, and since they
share one ordering the rows are sorted once. The backfill uses
``lead(...) IGNORE NULLS`` on the same ordering instead of a frame over all
following rows, which would be quadratic in the trip length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbwise.functions.columns import event_timestamp, service_date

RUNNING = (Window.unboundedPreceding, Window.currentRow)


def trip_window(key: str = "trip_key", *extra: str):
    """Readings of one trip in trip order: ``act_time``, then arrival ``seq``."""
    return Window.partitionBy(key, *extra).orderBy("act_time", "seq")


def _ensure_trip_key(df: DataFrame) -> DataFrame:
    if "trip_key" in df.columns:
        return df
    return df.withColumn("trip_key", F.col("trip_id")).repartition("trip_key")


def with_timestamps(df: DataFrame) -> DataFrame:
    """Add ``service_date`` (day of the operating date) and ``tstamp``."""
    return df.withColumn("service_date", service_date("opd_date")).withColumn(
        "tstamp", event_timestamp("opd_date", "act_time"))


def with_deltas(df: DataFrame) -> DataFrame:
    """Add ``d_meters`` and ``d_seconds`` since the trip's previous reading."""
    df = _ensure_trip_key(df)
    w = trip_window()
    return df.withColumn("d_meters", F.col("meters") - F.lag("meters").over(w)).withColumn(
        "d_seconds", F.col("act_time") - F.lag("act_time").over(w))


def with_raw_speed(df: DataFrame) -> DataFrame:
    """Add ``raw_speed`` in m/s from the previous reading of the trip.

    Null on a trip's first reading; 0.0 when no time elapsed, even if the
    distance is unknown; otherwise distance over time, negative values kept.
    """
    if "d_seconds" not in df.columns:
        df = with_deltas(df)
    ds = F.col("d_seconds")
    return df.withColumn(
        "raw_speed",
        F.when(ds.isNull(), F.lit(None).cast("double"))
        .when(ds == 0, F.lit(0.0))
        .otherwise(F.col("d_meters") / ds),
    )


def with_forward_fill(df: DataFrame) -> DataFrame:
    """Fill a null latitude or longitude, each on its own, from the trip's last known value."""
    df = _ensure_trip_key(df)
    w = trip_window().rowsBetween(*RUNNING)
    return df.withColumn("latitude", F.last("latitude", ignorenulls=True).over(w)).withColumn(
        "longitude", F.last("longitude", ignorenulls=True).over(w))


def next_non_null(column: str):
    """The nearest later non-null value of ``column`` in trip order, as a window expression."""
    return F.expr(f"lead({column}, 1, null, true)")


def with_backfilled_speed(df: DataFrame) -> DataFrame:
    """``speed``: ``raw_speed``, else the nearest later known speed of the same trip."""
    w = trip_window()
    return df.withColumn(
        "speed", F.coalesce(F.col("raw_speed"), next_non_null("raw_speed").over(w)))


def with_batch_backfilled_speed(df: DataFrame) -> DataFrame:
    """``speed`` filled across trip boundaries inside a collection batch.

    Within a batch, readings are ordered by trip, time and seq, and a null
    ``raw_speed`` takes the next known one, possibly of the following trip.
    Done in two levels so no batch lands in one task: first inside the
    (trip, batch) group, then from a small table with one row per (batch,
    trip) holding its first known speed, where each trip looks up the next
    trip's value.
    """
    w_tb = trip_window("trip_key", "batch_id")
    df = df.withColumn(
        "_within", F.coalesce(F.col("raw_speed"), next_non_null("raw_speed").over(w_tb)))
    firsts = (
        df.groupBy("batch_id", "trip_key")
        .agg(F.min_by(F.col("raw_speed"),
                      F.when(F.col("raw_speed").isNotNull(), F.struct("act_time", "seq")))
             .alias("_first"))
    )
    w_batch = Window.partitionBy("batch_id").orderBy("trip_key")
    following = firsts.withColumn("_next", next_non_null("_first").over(w_batch))
    per_trip = following.groupBy("trip_key").agg(
        F.map_from_entries(F.collect_list(F.struct("batch_id", "_next"))).alias("_next_by_batch"))
    out = df.join(per_trip, "trip_key", "left")
    return out.withColumn(
        "speed", F.coalesce(F.col("_within"), F.element_at("_next_by_batch", F.col("batch_id")))
    ).drop("_within", "_next_by_batch")


def enrich(accepted: DataFrame, *, speed_backfill: str = "trip") -> DataFrame:
    """Timestamps, deltas, speed and filled coordinates of accepted readings.

    ``speed_backfill`` is ``"trip"`` (a null speed takes the next one of the
    same trip) or ``"batch"`` (the original behaviour that crosses trips).
    Returns every input column plus ``service_date``, ``tstamp``,
    ``d_meters``, ``d_seconds``, ``raw_speed`` and ``speed``; ``latitude``
    and ``longitude`` are forward filled.
    """
    df = with_timestamps(_ensure_trip_key(accepted))
    df = with_raw_speed(with_deltas(df))
    df = with_forward_fill(df)
    if speed_backfill == "trip":
        return with_backfilled_speed(df)
    if speed_backfill == "batch":
        return with_batch_backfilled_speed(df)
    raise ValueError(f"speed_backfill must be 'trip' or 'batch', not {speed_backfill!r}")


CURATED_COLUMNS = ["seq", "tstamp", "latitude", "longitude", "speed", "trip_id"]


def curated(enriched: DataFrame) -> DataFrame:
    """Rows of the breadcrumb table, in its column order plus ``seq``."""
    return enriched.select(*CURATED_COLUMNS)
