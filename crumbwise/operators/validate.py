"""Ordered data-quality rules for both feeds.

Each message gets the code of the first rule it fails, or null when accepted.
Rules are evaluated in stages because two of them depend on earlier outcomes:

* ``duplicate`` compares a message only with earlier messages that passed the
  rules before it, and a message claims its key even if a later rule rejects it;
* ``operating_date_mismatch`` (breadcrumbs) and ``service_key_mismatch`` (stop
  events) compare with the first value, per collection batch, among messages
  that passed every earlier rule.

Breadcrumbs are hash-partitioned once on their trip. That exchange serves the
duplicate window and every later per-trip window (lag, fill, backfill), so the
full readings are shuffled a single time. The per-batch locks are aggregated
map-side to one row per batch and broadcast; by default the branch feeding
them is recomputed, pruned to the few fields it needs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crumbwise.functions.columns import parse_int, service_date
from crumbwise.workspace import cut_lineage

# Breadcrumb reason codes in the order they are checked.
BREADCRUMB_REASONS = [
    "malformed", "missing_trip", "missing_date_or_time", "missing_stop",
    "latitude_range", "longitude_range", "duplicate", "negative_meters",
    "operating_date_mismatch", "missing_meters", "no_gps_fix", "unusable",
]
# Stop-event reason codes in the order they are checked.
STOP_EVENT_REASONS = [
    "malformed", "missing_direction", "missing_trip_number", "missing_service_key",
    "missing_route", "invalid_direction", "invalid_service_key",
    "service_key_mismatch", "arrive_after_leave", "unpaired_coordinates",
]

# Service area of the fleet, inclusive bounds in degrees.
LATITUDE_RANGE = (45.2, 45.7)
LONGITUDE_RANGE = (-124.0, -122.0)
# Columns that together identify a redelivered reading.
DEDUP_KEY = ["vehicle_id", "trip_id", "stop_id", "act_time", "meters"]
# Buckets that spread rows without a usable trip over the cluster.
_SPREAD_BUCKETS = 1 << 16


def _first(*rules: Column) -> Column:
    return F.coalesce(*rules)


def _has(key: str) -> Column:
    return F.array_contains(F.col("keys"), key)


def key_partitioned(df: DataFrame, reached: Column) -> DataFrame:
    """Hash-partition rows on the whole duplicate key, which spreads a trip of any length.

    Rows that did not reach the duplicate rule are spread by their ``seq`` as well.
    """
    key = F.xxhash64(F.when(~reached, F.col("seq")), *DEDUP_KEY)
    return df.withColumn("trip_key", key).repartition("trip_key")


def trip_partitioned(df: DataFrame, reached: Column) -> DataFrame:
    """Hash-partition rows on ``trip_key``, which equals ``trip_id`` where set.

    Rows that did not reach the duplicate rule, or carry no trip, are spread
    over many negative buckets so that no single null key lands in one task.
    The buckets of trip-less rows hash the rest of the duplicate key, so equal
    keys still meet.
    """
    trip_key = (
        F.when(~reached, -1 - F.pmod(F.xxhash64("seq"), F.lit(_SPREAD_BUCKETS)))
        .when(F.col("trip_id").isNull(),
              -1 - F.pmod(F.xxhash64(*[c for c in DEDUP_KEY if c != "trip_id"]),
                          F.lit(_SPREAD_BUCKETS)))
        .otherwise(F.col("trip_id"))
    )
    return df.withColumn("trip_key", trip_key).repartition("trip_key")


def _materialized(df: DataFrame, how: str | None) -> DataFrame:
    if how == "cache":
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    if how == "checkpoint":
        return cut_lineage(df)
    if how is None:
        return df
    raise ValueError(f"materialize must be 'cache', 'checkpoint' or None, not {how!r}")


def first_value_per_scope(df: DataFrame, scope: str, value: str, out: str) -> DataFrame:
    """Per ``scope``, the ``value`` of the lowest-``seq`` row: one row per scope.

    Aggregated map-side first, so the shuffle carries one row per scope and
    partition, and the result is as small as the number of scope values.
    """
    return df.groupBy(scope).agg(F.min_by(value, "seq").alias(out))


def breadcrumb_row_rules(latitude_range: tuple[float, float] = LATITUDE_RANGE,
                         longitude_range: tuple[float, float] = LONGITUDE_RANGE) -> Column:
    """The rules before ``duplicate``, which look at one message only; null when it passes them all."""
    return _first(
        F.when(F.col("malformed"), F.lit("malformed")),
        F.when(~_has("EVENT_NO_TRIP"), F.lit("missing_trip")),
        F.when(~_has("OPD_DATE") | ~_has("ACT_TIME"), F.lit("missing_date_or_time")),
        F.when(~_has("EVENT_NO_STOP"), F.lit("missing_stop")),
        F.when(~F.col("latitude").between(*latitude_range), F.lit("latitude_range")),
        F.when(~F.col("longitude").between(*longitude_range), F.lit("longitude_range")),
    )


def breadcrumb_late_rules(gps_fix: str = "reject") -> Column:
    """The rules after the date lock, which look at one message only; null when it passes them all."""
    if gps_fix not in ("reject", "warn"):
        raise ValueError(f"gps_fix must be 'reject' or 'warn', not {gps_fix!r}")
    no_fix = F.col("latitude").isNull() & F.col("longitude").isNull()
    unusable = (F.col("trip_id").isNull() | F.col("act_time").isNull()
                | service_date("opd_date").isNull())
    return _first(
        F.when(~_has("METERS"), F.lit("missing_meters")),
        F.when(no_fix & F.lit(gps_fix == "reject"), F.lit("no_gps_fix")),
        F.when(unusable, F.lit("unusable")),
    )


def validate_breadcrumbs(
    decoded: DataFrame,
    *,
    gps_fix: str = "reject",
    latitude_range: tuple[float, float] = LATITUDE_RANGE,
    longitude_range: tuple[float, float] = LONGITUDE_RANGE,
    lock_scope: str = "batch_id",
    date_lock: bool = True,
    prior_keys: DataFrame | None = None,
    prior_locks: DataFrame | None = None,
    materialize: str | None = None,
    by_trip: bool = True,
) -> DataFrame:
    """Add ``reject_reason`` (and ``warned``) to decoded breadcrumbs.

    ``gps_fix`` is ``"reject"`` (a reading without any coordinate fails
    ``no_gps_fix``) or ``"warn"`` (it is kept and ``warned`` is true).
    ``prior_keys`` holds duplicate keys claimed by earlier input (a stream's
    earlier micro-batches); ``prior_locks`` holds ``(scope, locked_opd_date)``
    fixed earlier, which take precedence. The result also carries
    ``trip_key`` and is hash-partitioned on it. With ``by_trip`` off,
    ``trip_key`` is a hash of the duplicate key instead: for results that are
    stored before trips are looked at, so that no long trip sits in one task.

    The date lock needs a global pass over the rows that passed the first
    rules, and the rows themselves are needed again after it. By default the
    lock branch is recomputed: Spark prunes it to the few fields the lock
    needs (the JSON parse included), which costs less than keeping every
    decoded row. ``materialize="cache"`` persists the partitioned rows in
    executor memory and disk instead, and ``"checkpoint"`` writes them
    eagerly to the shared checkpoint folder and cuts the lineage.
    """
    staged = decoded.withColumn("_r1", breadcrumb_row_rules(latitude_range, longitude_range))
    reached = F.col("_r1").isNull()
    staged = trip_partitioned(staged, reached) if by_trip else key_partitioned(staged, reached)

    # A message is a duplicate when an earlier message that reached this rule
    # has the same key; nulls compare equal, as in grouping.
    w_dup = Window.partitionBy("trip_key", "_r1", *DEDUP_KEY).orderBy("seq")
    is_dup = F.row_number().over(w_dup) > 1
    if prior_keys is not None:
        seen = prior_keys.select(*DEDUP_KEY).distinct().withColumn("_seen", F.lit(True))
        staged = staged.join(seen, [staged[c].eqNullSafe(seen[c]) for c in DEDUP_KEY], "left")
        staged = staged.drop(*[seen[c] for c in DEDUP_KEY])
        is_dup = is_dup | (reached & F.col("_seen").isNotNull())
    staged = staged.withColumn(
        "_r2",
        _first(F.col("_r1"),
               F.when(reached & is_dup, F.lit("duplicate")),
               F.when(F.col("meters") < 0, F.lit("negative_meters"))),
    )

    if date_lock:
        staged = _materialized(staged, materialize)
        candidates = staged.filter(F.col("_r2").isNull() & F.col("opd_date").isNotNull())
        locks = first_value_per_scope(candidates, lock_scope, "opd_date", "_lock")
        if prior_locks is not None:
            earlier = prior_locks.select(
                F.col(lock_scope), F.col("locked_opd_date").alias("_prior"))
            locks = (locks.join(earlier, lock_scope, "full")
                     .select(lock_scope, F.coalesce("_prior", "_lock").alias("_lock")))
        # One row per collection batch: bounded by the number of batches.
        staged = staged.join(F.broadcast(locks), lock_scope, "left")
        mismatch = F.col("opd_date").isNotNull() & (F.col("opd_date") != F.col("_lock"))
    else:
        staged = staged.withColumn("_lock", F.lit(None).cast("string"))
        mismatch = F.lit(False)

    no_fix = F.col("latitude").isNull() & F.col("longitude").isNull()
    out = staged.withColumn("reject_reason", _first(
        F.col("_r2"), F.when(mismatch, F.lit("operating_date_mismatch")), breadcrumb_late_rules(gps_fix)))
    out = out.withColumn("warned", F.col("reject_reason").isNull() & no_fix)
    return out.drop("_r1", "_r2", "_lock", "_seen")


def breadcrumb_lock_table(validated: DataFrame, lock_scope: str = "batch_id") -> DataFrame:
    """``(scope, locked_opd_date, mismatches)`` implied by validated breadcrumbs.

    The locked date is that of the earliest message that passed every rule
    before the date check and has a date; it is recovered from validated rows
    as the lowest-``seq`` row that is accepted or failed a later rule.
    """
    after_lock = ["operating_date_mismatch", "missing_meters", "no_gps_fix", "unusable"]
    passed = (F.col("reject_reason").isNull() | F.col("reject_reason").isin(after_lock[1:]))
    locks = first_value_per_scope(
        validated.filter(passed & F.col("opd_date").isNotNull()),
        lock_scope, "opd_date", "locked_opd_date")
    mism = (validated.groupBy(lock_scope)
            .agg(F.count_if(F.col("reject_reason") == "operating_date_mismatch").alias("mismatches")))
    return locks.join(mism, lock_scope, "left")


def validate_stop_events(
    decoded: DataFrame,
    *,
    require_route: bool = True,
    lexicographic_times: bool = False,
    key_lock: bool = True,
    lock_scope: str = "batch_id",
    prior_locks: DataFrame | None = None,
    materialize: str | None = None,
) -> DataFrame:
    """Add ``reject_reason`` to decoded stop events.

    Fields are compared as raw text: an empty string is not null. The
    service-key lock takes the raw code of the first message per batch that
    passed the earlier rules, so ``M`` and ``W`` differ. Arrival after leave
    is decided on the integer values; ``lexicographic_times=True`` compares
    the raw text instead. ``prior_locks`` holds ``(scope, locked_service_key)``
    from earlier input, which takes precedence. ``materialize`` is as for
    breadcrumbs: by default the pruned lock branch is recomputed.
    """
    d = F.col
    rules = [
        F.when(d("malformed"), F.lit("malformed")),
        F.when(d("direction").isNull(), F.lit("missing_direction")),
        F.when(d("trip_number").isNull(), F.lit("missing_trip_number")),
        F.when(d("service_key").isNull(), F.lit("missing_service_key")),
    ]
    if require_route:
        rules.append(F.when(d("route_number").isNull(), F.lit("missing_route")))
    rules += [
        F.when(~d("direction").isin("0", "1"), F.lit("invalid_direction")),
        F.when(~d("service_key").isin("M", "S", "U", "W"), F.lit("invalid_service_key")),
    ]
    staged = decoded.withColumn("_r1", _first(*rules))

    if key_lock:
        staged = _materialized(staged, materialize)
        locks = first_value_per_scope(
            staged.filter(d("_r1").isNull()), lock_scope, "service_key", "_lock")
        if prior_locks is not None:
            earlier = prior_locks.select(
                d(lock_scope), d("locked_service_key").alias("_prior"))
            locks = (locks.join(earlier, lock_scope, "full")
                     .select(lock_scope, F.coalesce("_prior", "_lock").alias("_lock")))
        # One row per collection batch: bounded by the number of batches.
        staged = staged.join(F.broadcast(locks), lock_scope, "left")
        mismatch = d("service_key") != d("_lock")
    else:
        staged = staged.withColumn("_lock", F.lit(None).cast("string"))
        mismatch = F.lit(False)

    if lexicographic_times:
        late = d("arrive_time") > d("leave_time")
    else:
        late = parse_int("arrive_time", "bigint") > parse_int("leave_time", "bigint")
    out = staged.withColumn(
        "reject_reason",
        _first(
            d("_r1"),
            F.when(mismatch, F.lit("service_key_mismatch")),
            F.when(late, F.lit("arrive_after_leave")),
            F.when(d("x_coordinate").isNull() != d("y_coordinate").isNull(),
                   F.lit("unpaired_coordinates")),
        ),
    )
    return out.drop("_r1", "_lock")
