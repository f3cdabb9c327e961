"""Keyed maintenance of the trip table and the checks its keys imply.

Parquet has no UPDATE, so each change is a pure function from the old table
(plus new events) to the new one; callers write the result as a new version.
All joins are equi-joins on the trip key and left to Spark, which shuffles on
the key or broadcasts a side it has measured as small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbwise.functions.columns import direction_label, parse_int, service_label, strip_ws

TRIP_COLUMNS = ["trip_id", "route_id", "vehicle_id", "service_key", "direction"]
SERVICE_LABEL_SET = ["Weekday", "Saturday", "Sunday"]
DIRECTION_LABEL_SET = ["Out", "Back"]


def _trip_group(df: DataFrame) -> str:
    # Accepted readings carry trip_key == trip_id and are already partitioned
    # on it; grouping on it reuses that exchange.
    return "trip_key" if "trip_key" in df.columns else "trip_id"


def first_vehicle_per_trip(accepted: DataFrame) -> DataFrame:
    """One row per trip: vehicle of its lowest-seq reading, that seq, and readings."""
    key = _trip_group(accepted)
    return accepted.groupBy(key).agg(
        F.min_by("vehicle_id", "seq").alias("vehicle_id"),
        F.min("seq").alias("first_seq"),
        F.count("*").alias("readings"),
    ).select(F.col(key).cast("bigint").alias("trip_id"), "vehicle_id", "first_seq", "readings")


def insert_new_trips(trips: DataFrame, firsts: DataFrame) -> DataFrame:
    """Trip table plus the trips first seen in breadcrumbs; stored rows stay as they are.

    Idempotent: applied to its own output with the same readings it adds
    nothing, since every trip it added is then stored.
    """
    new = firsts.join(trips.select("trip_id"), "trip_id", "left_anti").select(
        "trip_id",
        F.lit(None).cast("int").alias("route_id"),
        F.col("vehicle_id").cast("int"),
        F.lit(None).cast("string").alias("service_key"),
        F.lit(None).cast("string").alias("direction"),
    )
    return trips.select(*TRIP_COLUMNS).unionByName(new)


def orphan_breadcrumbs(breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """Breadcrumb rows whose trip is not in the trip table (a foreign key would refuse them)."""
    return (breadcrumbs.filter(F.col("trip_id").isNotNull())
            .join(trips.select("trip_id"), "trip_id", "left_anti")
            .select("seq", "trip_id"))


def trip_violations(trips: DataFrame) -> DataFrame:
    """One row per trip row and broken check: key or label domain."""
    trips = trips.withColumn("_rows", F.count("*").over(Window.partitionBy("trip_id")))
    shared = F.col("_rows") > 1
    checks = F.array_compact(F.array(
        F.when(F.col("trip_id").isNull(), F.lit("null_trip_id")),
        F.when(F.col("trip_id").isNotNull() & shared, F.lit("repeated_trip_id")),
        F.when(F.col("service_key").isNotNull() & ~F.col("service_key").isin(SERVICE_LABEL_SET),
               F.lit("bad_service_key")),
        F.when(F.col("direction").isNotNull() & ~F.col("direction").isin(DIRECTION_LABEL_SET),
               F.lit("bad_direction")),
    ))
    return trips.select("trip_id", F.explode(checks).alias("violation"))


def _missing_text(c: str) -> F.Column:
    return F.col(c).isNull() | (strip_ws(c) == "")


def backfill_stop_attributes(accepted_stops: DataFrame,
                             columns=("route_number", "vehicle_number")) -> DataFrame:
    """Fill a blank route or vehicle from the trip's next event in arrival order.

    Grouped by the trip text and ordered by ``seq``; present values stay as
    they are, untrimmed. A trip's events are few, so the window is small.
    """
    w = Window.partitionBy("trip_id").orderBy("seq")
    out = accepted_stops
    for c in columns:
        out = out.withColumn(f"_{c}", F.when(~_missing_text(c), F.col(c)))
    for c in columns:
        out = out.withColumn(
            c, F.coalesce(F.col(f"_{c}"), F.expr(f"lead(_{c}, 1, null, true)").over(w)))
    return out.drop(*[f"_{c}" for c in columns])


def last_attributes_per_trip(stops: DataFrame) -> DataFrame:
    """Per (trip, vehicle) of stop events, the labels of the highest-seq event."""
    keyed = stops.select(
        parse_int("trip_id", "bigint").alias("trip_id"),
        parse_int("vehicle_number").alias("vehicle_id"),
        "seq",
        F.struct(
            parse_int("route_number").alias("route_id"),
            service_label("service_key").alias("service_key"),
            direction_label("direction").alias("direction"),
            F.col("seq").alias("last_seq"),
        ).alias("attrs"),
    ).filter(F.col("trip_id").isNotNull() & F.col("vehicle_id").isNotNull())
    last = keyed.groupBy("trip_id", "vehicle_id").agg(F.max_by("attrs", "seq").alias("a"))
    return last.select("trip_id", "vehicle_id", "a.route_id", "a.service_key", "a.direction",
                       "a.last_seq")


def update_trip_attributes(trips: DataFrame, last: DataFrame) -> DataFrame:
    """Trip table with route, service and direction taken from matching last events.

    A trip row changes only when an event names the same trip and vehicle; it
    then takes the event's values, nulls included. Unknown trips insert
    nothing. Idempotent for the same events.
    """
    upd = last.select(
        "trip_id", "vehicle_id",
        F.col("route_id").alias("_route"), F.col("service_key").alias("_service"),
        F.col("direction").alias("_direction"), F.lit(True).alias("_matched"))
    j = trips.join(upd, ["trip_id", "vehicle_id"], "left")
    m = F.col("_matched").isNotNull()
    return j.select(
        "trip_id",
        F.when(m, F.col("_route")).otherwise(F.col("route_id")).alias("route_id"),
        "vehicle_id",
        F.when(m, F.col("_service")).otherwise(F.col("service_key")).alias("service_key"),
        F.when(m, F.col("_direction")).otherwise(F.col("direction")).alias("direction"),
    )


def trip_stop_events(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Distinct stop-event attributes of trips whose stored vehicle matches the event's.

    A semi join, so trips never multiply events; nulls never match, and the
    final ``distinct`` treats nulls as equal.
    """
    ev = stop_events.select(
        "trip_id", F.col("vehicle_number").alias("vehicle_id"),
        F.col("route_number").alias("route_id"), "service_key", "direction")
    keys = trips.select("trip_id", "vehicle_id")
    return ev.join(keys, ["trip_id", "vehicle_id"], "left_semi").distinct()
