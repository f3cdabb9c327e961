"""Per-trip series of trips too long for one task.

A long trip is cut by time into slices of bounded size, each a group of its
own. The rows next to a cut are lent to the slice beyond it, with the last
known position or the next known speed, so the functions for whole trips give
each slice the same values that the uncut trip would have. Only one small row
per slice is looked at across cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbwise.operators import trajectory
from crumbwise.workspace import cut_lineage

# Readings of a trip that one task takes; longer trips are cut.
SLICE_ROWS = 500_000
ORDER = "struct(act_time, seq)"


def sliced(readings: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Set ``trip_key`` to the trip and its slice; readings of one second stay together."""
    seconds = readings.groupBy("trip_id", "act_time").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("trip_id").orderBy("act_time")) - F.col("_n")
    cuts = seconds.select("trip_id", "act_time", F.floor(before / slice_rows).alias("_slice"))
    return readings.join(cuts, ["trip_id", "act_time"]).withColumn(
        "trip_key", F.struct(F.col("trip_id").alias("trip"), F.col("_slice").alias("slice"))).drop("_slice")


def _slices(ends: DataFrame, *wanted) -> DataFrame:
    """One row per slice with what the others of its trip lend it; slices that get nothing are left out."""
    return ends.select("trip_key", *wanted).where("act_time is not null")


def rows_before(readings: DataFrame) -> DataFrame:
    """Per slice the last reading before it, at the last known position."""
    known = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.expr(ORDER))).alias(c)
    ends = readings.groupBy("trip_key").agg(
        F.max_by(F.struct("act_time", "seq", "meters"), F.expr(ORDER)).alias("end"), known("latitude"), known("longitude"))
    w = Window.partitionBy("trip_key.trip").orderBy("trip_key.slice")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    return _slices(ends, *[F.lag(f"end.{c}").over(w).alias(c) for c in ("act_time", "seq", "meters")],
                   *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in ("latitude", "longitude")])


def rows_after(readings: DataFrame) -> DataFrame:
    """Per slice the next reading after it that has a speed."""
    known = F.when(F.col("raw_speed").isNotNull(), F.expr(ORDER))
    starts = readings.groupBy("trip_key").agg(F.min_by(F.struct("act_time", "seq", "raw_speed"), known).alias("start"))
    w = Window.partitionBy("trip_key.trip").orderBy("trip_key.slice")
    following = starts.withColumn("next", trajectory.next_non_null("start").over(w))
    return _slices(following, "next.act_time", "next.seq", "next.raw_speed")


def _with_lent(readings: DataFrame, lent: DataFrame) -> DataFrame:
    return readings.withColumn("_lent", F.lit(False)).unionByName(
        lent.withColumn("_lent", F.lit(True)), allowMissingColumns=True).repartition("trip_key")


def enrich_sliced(accepted: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The rows of ``trajectory.enrich``, from slices of trips; ``trip_key`` is the trip again."""
    readings = cut_lineage(sliced(accepted, slice_rows))
    moved = trajectory.with_forward_fill(trajectory.with_raw_speed(trajectory.with_deltas(
        _with_lent(readings, rows_before(readings)))))
    moved = cut_lineage(moved.where(~F.col("_lent")).drop("_lent"))
    out = trajectory.with_backfilled_speed(_with_lent(moved, rows_after(moved))).where(~F.col("_lent"))
    return trajectory.with_timestamps(out.drop("_lent").withColumn("trip_key", F.col("trip_id")))


def enrich_any_length(accepted: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Enrich stored readings whose trips may be of any length.

    Trips are counted first, so ``accepted`` should be a table and not a plan
    that would run again. Without long trips this is ``trajectory.enrich``.
    """
    long = cut_lineage(accepted.groupBy("trip_id").count().where(F.col("count") > slice_rows).select("trip_id"))
    if long.isEmpty():
        return trajectory.enrich(accepted)
    short = trajectory.enrich(accepted.join(long, "trip_id", "left_anti"))
    return short.unionByName(enrich_sliced(accepted.join(long, "trip_id", "left_semi"), slice_rows))
