"""Analytics over curated breadcrumbs: trips, vehicles, grid cells, gaps, sessions.

Per-trip work groups on ``trip_key``, the column the readings are already
hash-partitioned on, so it adds no exchange. Work that follows one vehicle
through time is split by (vehicle, day) first: a busy vehicle then spreads
over many tasks, and only a table with one row per vehicle and day crosses
day boundaries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbwise.functions.columns import grid_cell, seconds_between

SESSION_GAP_SECONDS = 30 * 60
SIGNAL_GAP_SECONDS = 120
# Fastest plausible bus speed in m/s.
MAX_BUS_SPEED = 35.0
# Fastest speed a GPS jump may imply before the fix is dropped, m/s.
MAX_JUMP_SPEED = 40.0


def _key(df: DataFrame) -> str:
    return "trip_key" if "trip_key" in df.columns else "trip_id"


def trip_table(enriched: DataFrame) -> DataFrame:
    """One row per trip of enriched readings, with everything trip reports need.

    ``trip_id``, ``vehicle_id`` (of the first-arriving reading),
    ``service_date`` (earliest of its readings), ``readings``,
    ``first_tstamp``, ``last_tstamp``, ``duration_seconds``, ``distance_m``
    (last minus first known meters in trip order), ``mean_speed``, ``max_speed``.
    """
    k = _key(enriched)
    order = F.when(F.col("meters").isNotNull(), F.struct("act_time", "seq"))
    t = enriched.groupBy(k).agg(
        F.min_by("vehicle_id", "seq").alias("vehicle_id"),
        F.min("service_date").alias("service_date"),
        F.count("*").alias("readings"),
        F.min("tstamp").alias("first_tstamp"),
        F.max("tstamp").alias("last_tstamp"),
        (F.max_by("meters", order) - F.min_by("meters", order)).alias("distance_m"),
        F.avg("speed").alias("mean_speed"),
        F.max("speed").alias("max_speed"),
    )
    return t.select(
        F.col(k).cast("bigint").alias("trip_id"), "vehicle_id", "service_date", "readings",
        "first_tstamp", "last_tstamp",
        seconds_between("first_tstamp", "last_tstamp").alias("duration_seconds"),
        "distance_m", "mean_speed", "max_speed")


def peak_in_service(trips: DataFrame) -> DataFrame:
    """Per service day: distinct vehicles, the most in service at once, and the first such moment.

    A vehicle's overlapping trips count as one spell. Starts and ends are
    summed per second first, so a day's running count reads at most one row
    for each second of the day, whatever the fleet's size.
    """
    own = Window.partitionBy("service_date", "vehicle_id").orderBy("first_tstamp", "last_tstamp", "trip_id")
    earlier = F.max("last_tstamp").over(own.rowsBetween(Window.unboundedPreceding, -1))
    spells = (trips.where("vehicle_id is not null")
              .withColumn("fresh", F.coalesce(F.col("first_tstamp") > earlier, F.lit(True)).cast("int"))
              .withColumn("spell", F.sum("fresh").over(own))
              .groupBy("service_date", "vehicle_id", "spell")
              .agg(F.min("first_tstamp").alias("start"), F.max("last_tstamp").alias("end")))
    zero, one = F.lit(0), F.lit(1)
    moments = spells.select("service_date", F.inline(F.array(
        F.struct(F.col("start").alias("at"), one.alias("starts"), zero.alias("ends"),
                 (F.col("spell") == 1).cast("int").alias("vehicles")),
        F.struct(F.col("end").alias("at"), zero.alias("starts"), one.alias("ends"), zero.alias("vehicles")))))
    moments = moments.groupBy("service_date", "at").agg(*[F.sum(c).alias(c) for c in ("starts", "ends", "vehicles")])
    so_far = Window.partitionBy("service_date").orderBy("at")
    # A vehicle still counts in the second in which its trip ends.
    busy = F.sum("starts").over(so_far) - F.sum("ends").over(so_far) + F.col("ends")
    return moments.withColumn("busy", busy).groupBy("service_date").agg(
        F.sum("vehicles").alias("vehicles"), F.max("busy").alias("peak_vehicles"),
        F.min_by("at", F.struct(-F.col("busy"), "at")).alias("peak_start"))


def vehicle_daily_activity(trips: DataFrame) -> DataFrame:
    """Per (vehicle, service day): trips, readings, service span and distance."""
    return trips.groupBy("vehicle_id", "service_date").agg(
        F.count("*").alias("trips"),
        F.sum("readings").alias("readings"),
        F.min("first_tstamp").alias("first_tstamp"),
        F.max("last_tstamp").alias("last_tstamp"),
        F.sum("distance_m").alias("distance_m"),
    )


def trip_block_chaining(trips: DataFrame) -> DataFrame:
    """Each vehicle's trips of a day in order, with the layover to the next trip."""
    w = Window.partitionBy("vehicle_id", "service_date").orderBy("first_tstamp", "trip_id")
    nxt_start = F.lead("first_tstamp").over(w)
    return trips.select(
        "trip_id", "vehicle_id", "service_date",
        F.row_number().over(w).alias("block_pos"),
        F.lead("trip_id").over(w).alias("next_trip_id"),
        seconds_between("last_tstamp", nxt_start).alias("layover_seconds"),
    )


def with_route(enriched: DataFrame, trips: DataFrame) -> DataFrame:
    """Readings of trips whose stored row has a route, with that ``route_id``.

    Joined on the trip key the readings are partitioned on, so only the trip
    table moves (or is broadcast when Spark measures it as small).
    """
    k = _key(enriched)
    routes = trips.filter(F.col("route_id").isNotNull()).select(
        F.col("trip_id").alias(k), "route_id")
    return enriched.join(routes, k)


def speed_grid(enriched: DataFrame, *by: str) -> DataFrame:
    """Readings, mean speed and stopped readings per grid cell (and ``by`` columns)."""
    pts = enriched.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                          & F.col("speed").isNotNull())
    return pts.groupBy(*by, grid_cell("latitude").alias("cell_lat"),
                       grid_cell("longitude").alias("cell_lon")).agg(
        F.count("*").alias("readings"),
        F.avg("speed").alias("mean_speed"),
        F.count_if(F.col("speed") == 0).alias("stopped"),
    )


def slowest_cells(route_cells: DataFrame, top: int = 5, min_readings: int = 20) -> DataFrame:
    """The ``top`` slowest cells of each route among cells with enough readings."""
    w = Window.partitionBy("route_id").orderBy(
        F.col("mean_speed").asc(), F.col("readings").desc(), "cell_lat", "cell_lon")
    ranked = route_cells.filter(F.col("readings") >= min_readings).withColumn(
        "rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select(
        "route_id", "rank", "cell_lat", "cell_lon", "readings", "mean_speed")


def signal_gaps(enriched: DataFrame, threshold: int = SIGNAL_GAP_SECONDS) -> DataFrame:
    """Consecutive readings of a trip more than ``threshold`` seconds apart."""
    w = Window.partitionBy(_key(enriched)).orderBy("act_time", "seq")
    g = enriched.withColumn("gap_start", F.lag("tstamp").over(w)).withColumn(
        "gap_seconds", seconds_between("gap_start", "tstamp"))
    return g.filter(F.col("gap_seconds") > threshold).select(
        "seq", "trip_id", "gap_start", F.col("tstamp").alias("gap_end"), "gap_seconds")


def replay_positions(enriched: DataFrame, max_gap: int = SIGNAL_GAP_SECONDS) -> DataFrame:
    """Each trip's place at every full minute, on the line between the readings around it.

    A reading answers for its own second and for the minutes up to the next one; across a signal gap
    it answers for its own second only. Of readings with equal time, the last stands for that second.
    """
    order = Window.partitionBy(_key(enriched)).orderBy("tstamp", "seq")
    placed = enriched.dropna(subset=["latitude", "longitude"])
    near = placed.withColumn("_next", F.lead(F.struct("tstamp", "latitude", "longitude")).over(order)).withColumn(
        "_gap", seconds_between("tstamp", "_next.tstamp"))
    to_minute = F.pmod(60 - F.second("tstamp"), F.lit(60)).cast("bigint")
    last = F.when(F.col("_gap") <= max_gap, F.col("_gap") - 1).otherwise(F.when(F.col("_gap").isNull() | (F.col("_gap") > 0), 0))
    minutes = near.withColumn("_to", to_minute).where(F.col("_to") <= last).withColumn(
        "_after", F.explode(F.sequence("_to", last.cast("bigint"), F.lit(60).cast("bigint"))))
    between = lambda c: F.when(F.col("_after") == 0, F.col(c)).otherwise(
        F.col(c) + (F.col(f"_next.{c}") - F.col(c)) * F.col("_after") / F.col("_gap")).alias(c)
    return minutes.select("trip_id", F.timestamp_add("SECOND", F.col("_after"), F.col("tstamp")).alias("minute"),
                          between("latitude"), between("longitude"))


def knock_on_delays(stops: DataFrame) -> DataFrame:
    """How much of each run's late start its bus brought along from the run before.

    ``stops`` has batch_id, vehicle_id, trip_id and whole-second stop_time (planned) and arrive_time. The
    run before is the one of the same bus and day that ended last by the time this one starts. What its
    delay exceeds the layover by is handed on, as far as this run did start late.
    """
    bus = ["batch_id", "vehicle_id"]
    call = F.struct("stop_time", "arrive_time")
    runs = stops.groupBy(*bus, "trip_id").agg(F.min(call).alias("start"), F.max(call).alias("end"))
    delay = lambda c: F.col(f"{c}.arrive_time") - F.col(f"{c}.stop_time")
    ended = F.struct(F.col("trip_id").alias("trip"), F.col("end.stop_time").alias("at"), delay("end").alias("delay"))
    by_end = Window.partitionBy(*bus).orderBy("end.stop_time", "trip_id")
    runs = runs.withColumn("ended", ended).withColumn("earlier", F.lag("ended").over(by_end))
    # Ends come before starts of the same second; the last end passed is the run before.
    events = runs.select(*bus, "trip_id", F.explode(F.array(
        F.struct(F.col("end.stop_time").alias("at"), F.lit(0).alias("starts"), F.struct("ended", "earlier").alias("last")),
        F.struct(F.col("start.stop_time").alias("at"), F.lit(1).alias("starts"), F.lit(None).alias("last")))).alias("e"),
        delay("start").alias("start_delay")).select(*bus, "trip_id", "start_delay", "e.*")
    so_far = Window.partitionBy(*bus).orderBy("at", "starts", "trip_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = events.withColumn("last", F.last("last", ignorenulls=True).over(so_far)).where("starts = 1")
    # A run of a single moment has ended by its own start; the one before it counts.
    before = met.withColumn("before", F.when(F.col("last.ended.trip") == F.col("trip_id"), F.col("last.earlier"))
                            .otherwise(F.col("last.ended")))
    layover = F.col("at") - F.col("before.at")
    brought = F.greatest(F.lit(0), F.least("start_delay", F.col("before.delay") - layover))
    return before.select(*bus, "trip_id", F.col("before.trip").alias("previous_trip_id"), layover.alias("layover_seconds"),
                         F.col("before.delay").alias("previous_delay"), "start_delay",
                         F.when(F.col("before").isNotNull(), brought).alias("inherited_delay"))


def implausible_speeds(enriched: DataFrame, limit: float = MAX_BUS_SPEED) -> DataFrame:
    """Readings whose speed is negative or faster than a bus can go."""
    kind = (F.when(F.col("speed") < 0, F.lit("negative"))
            .when(F.col("speed") > limit, F.lit("too_fast")))
    return enriched.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "seq", "trip_id", "tstamp", "speed", "kind")


def odometer_regressions(deltas: DataFrame) -> DataFrame:
    """Per vehicle: readings, backwards odometer steps and the worst step."""
    w = Window.partitionBy(_key(deltas))
    d = deltas.withColumn("trip_vehicle", F.min_by("vehicle_id", "seq").over(w))
    back = F.col("d_meters") < 0
    return d.groupBy(F.col("trip_vehicle").alias("vehicle_id")).agg(
        F.count("*").alias("readings"),
        F.count_if(back).alias("regressions"),
        F.min(F.when(back, F.col("d_meters"))).alias("worst_regression"),
    )


def duty_sessions(readings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each vehicle's readings into sessions separated by ``gap_seconds`` of silence.

    Input columns: ``vehicle_id``, ``tstamp``, ``seq``, ``trip_id``. Rows are
    windowed per (vehicle, day), so no vehicle's history sits in one task.
    A small table with one row per (vehicle, day) then tells each day where
    its first reading stands against the vehicle's previous day, and which
    session start it continues.
    """
    r = readings.filter(F.col("vehicle_id").isNotNull()).withColumn(
        "_day", F.to_date("tstamp"))
    w_day = Window.partitionBy("vehicle_id", "_day").orderBy("tstamp", "seq")
    r = r.withColumn("_gap", seconds_between(F.lag("tstamp").over(w_day), "tstamp"))
    r = r.withColumn("_rn", F.row_number().over(w_day))

    days = r.groupBy("vehicle_id", "_day").agg(
        F.min("tstamp").alias("_day_first"),
        F.max("tstamp").alias("_day_last"),
        # Latest session start inside the day after its first reading.
        F.max(F.when(F.col("_gap") >= gap_seconds, F.col("tstamp"))).alias("_inner_start"),
    )
    w_v = Window.partitionBy("vehicle_id").orderBy("_day")
    days = days.withColumn("_prev_last", F.lag("_day_last").over(w_v))
    days = days.withColumn(
        "_first_is_start",
        F.col("_prev_last").isNull()
        | (seconds_between("_prev_last", "_day_first") >= gap_seconds))
    days = days.withColumn(
        "_last_start",
        F.coalesce("_inner_start", F.when(F.col("_first_is_start"), F.col("_day_first"))))
    # Session start open at the end of the previous days: carried forward.
    days = days.withColumn(
        "_carried",
        F.last("_last_start", ignorenulls=True).over(
            w_v.rowsBetween(Window.unboundedPreceding, -1)))

    r = r.join(days.select("vehicle_id", "_day", "_first_is_start", "_carried"),
               ["vehicle_id", "_day"])
    starts = (F.col("_gap") >= gap_seconds) | ((F.col("_rn") == 1) & F.col("_first_is_start"))
    r = r.withColumn("_start", F.when(starts, F.col("tstamp")))
    r = r.withColumn(
        "session_start",
        F.coalesce(F.last("_start", ignorenulls=True).over(
            w_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.col("_carried")))
    return r.groupBy("vehicle_id", "session_start").agg(
        F.max("tstamp").alias("session_end"),
        F.count("*").alias("readings"),
        F.countDistinct("trip_id").alias("trips"),
    ).select("vehicle_id", "session_start", "session_end", "readings", "trips")


_JUMP_OUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("kept", T.BooleanType()),
])


def _jump_filter_trip(pdf: pd.DataFrame, max_speed: float = MAX_JUMP_SPEED) -> pd.DataFrame:
    """Keep or drop each fix of one trip against the last fix kept (sequential by nature)."""
    pdf = pdf.sort_values(["act_time", "seq"], kind="mergesort")
    lat = np.radians(pdf["latitude"].to_numpy(dtype=float))
    lon = np.radians(pdf["longitude"].to_numpy(dtype=float))
    t = pdf["act_time"].to_numpy(dtype=np.int64)
    kept = np.zeros(len(pdf), dtype=bool)
    last = -1
    for i in range(len(pdf)):
        if last < 0:
            kept[i] = True
            last = i
            continue
        a = (np.sin((lat[i] - lat[last]) / 2) ** 2
             + np.cos(lat[last]) * np.cos(lat[i]) * np.sin((lon[i] - lon[last]) / 2) ** 2)
        dist = 2 * 6_371_000.0 * np.arcsin(min(1.0, np.sqrt(a)))
        dt = t[i] - t[last]
        ok = (dt > 0 and dist / dt <= max_speed) or (dt == 0 and dist == 0)
        if ok:
            kept[i] = True
            last = i
    return pd.DataFrame({"seq": pdf["seq"].to_numpy(), "trip_id": pdf["trip_id"].to_numpy(),
                         "kept": kept})


def gps_jump_filter(accepted: DataFrame) -> DataFrame:
    """Flag fixes implying an impossible jump from the trip's last kept fix.

    Whether a fix is kept depends on which earlier fixes were kept, so the
    rule runs per trip in a grouped pandas function. The grouping reuses the
    trip partitioning, and a trip holds at most a few thousand readings.
    """
    k = _key(accepted)
    fixes = accepted.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return fixes.select(k, "seq", "trip_id", "act_time", "latitude", "longitude").groupBy(
        k).applyInPandas(lambda pdf: _jump_filter_trip(pdf), _JUMP_OUT)


def nearest_in_time(stops: DataFrame, crumbs: DataFrame) -> DataFrame:
    """For each stop event, the breadcrumb of its trip nearest in time.

    An as-of match without pairing every stop with every reading: stops and
    readings of a trip are unioned and ordered by time; a running window
    finds the last reading at or before the stop and, in reverse order, the
    first at or after it; the nearer wins, ties to the earlier time, then
    the lower seq.

    ``stops``: ``seq``, ``trip_id``, ``arrive_time``. ``crumbs``: ``seq``,
    ``trip_id``, ``act_time``, ``latitude``, ``longitude``.
    """
    c = crumbs.select(
        "trip_id", F.col("act_time").alias("_t"), F.lit(0).alias("_kind"),
        F.col("seq").alias("_order"), F.lit(None).cast("bigint").alias("stop_seq"),
        F.struct(F.col("act_time").alias("t"), "seq", "latitude", "longitude").alias("_c"))
    s = stops.select(
        "trip_id", F.col("arrive_time").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(0).cast("bigint").alias("_order"), F.col("seq").alias("stop_seq"),
        F.lit(None).cast(c.schema["_c"].dataType).alias("_c"))
    u = c.unionByName(s)
    running = (Window.unboundedPreceding, Window.currentRow)
    # Readings at the stop's own time come before it in both orders, and
    # among equal times the lowest seq comes last, so it is the one kept.
    w_before = Window.partitionBy("trip_id").orderBy(
        F.col("_t").asc(), "_kind", F.col("_order").desc()).rowsBetween(*running)
    w_after = Window.partitionBy("trip_id").orderBy(
        F.col("_t").desc(), "_kind", F.col("_order").desc()).rowsBetween(*running)
    u = u.withColumn("_b", F.last("_c", ignorenulls=True).over(w_before))
    u = u.withColumn("_a", F.last("_c", ignorenulls=True).over(w_after))
    m = u.filter(F.col("_kind") == 1)
    db = F.col("_t") - F.col("_b.t")
    da = F.col("_a.t") - F.col("_t")
    pick = F.when(F.col("_a").isNull() | (F.col("_b").isNotNull() & (db <= da)), F.col("_b")) \
        .otherwise(F.col("_a"))
    m = m.withColumn("_m", pick)
    return m.select(
        F.col("stop_seq").alias("seq"), "trip_id",
        F.col("_m.seq").alias("crumb_seq"),
        F.abs(F.col("_m.t") - F.col("_t")).cast("int").alias("time_diff"),
        F.col("_m.latitude").alias("latitude"), F.col("_m.longitude").alias("longitude"))
