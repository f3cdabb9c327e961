"""Decode the JSON text of feed messages into typed columns.

A message keeps its ``seq`` (unique arrival stamp) and ``batch_id``
(collection run). Decoding is a narrow projection: no shuffle, and the JSON is
parsed once by ``from_json`` with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbwise.functions.columns import finite

# JSON keys of one GPS reading and the typed column each becomes.
BREADCRUMB_FIELDS = [
    ("VEHICLE_ID", "vehicle_id", T.IntegerType()),
    ("EVENT_NO_TRIP", "trip_id", T.LongType()),
    ("EVENT_NO_STOP", "stop_id", T.LongType()),
    ("OPD_DATE", "opd_date", T.StringType()),
    ("ACT_TIME", "act_time", T.IntegerType()),
    ("METERS", "meters", T.LongType()),
    ("GPS_LATITUDE", "latitude", T.DoubleType()),
    ("GPS_LONGITUDE", "longitude", T.DoubleType()),
    ("GPS_SATELLITES", "satellites", T.DoubleType()),
    ("GPS_HDOP", "hdop", T.DoubleType()),
]
BREADCRUMB_JSON = T.StructType([T.StructField(k, t) for k, _, t in BREADCRUMB_FIELDS])
BREADCRUMB_COLUMNS = [c for _, c, _ in BREADCRUMB_FIELDS]

# The 24 stop-table columns, then the two keys the publisher adds.
STOP_TABLE_COLUMNS = [
    "vehicle_number", "leave_time", "train", "route_number", "direction",
    "service_key", "trip_number", "stop_time", "arrive_time", "dwell",
    "location_id", "door", "lift", "ons", "offs", "estimated_load",
    "maximum_speed", "train_mileage", "pattern_distance", "location_distance",
    "x_coordinate", "y_coordinate", "data_source", "schedule_status",
]
STOP_EVENT_COLUMNS = STOP_TABLE_COLUMNS + ["vehicle_id", "trip_id"]
STOP_EVENT_JSON = T.StructType([T.StructField(c, T.StringType()) for c in STOP_EVENT_COLUMNS])


# One pair of braces and nothing around it: the form of nearly every message.
FLAT_OBJECT = r"^\s*\{[^{}]*\}\s*$"


def is_json_object(value) -> F.Column:
    """True when the whole text is one JSON object.

    ``json_object_keys`` reads the first object and ignores what follows, so
    texts with further braces are also parsed as the only element of an array.
    """
    text = F.col(value) if isinstance(value, str) else value
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull()
                      & F.when(text.rlike(FLAT_OBJECT), True).otherwise(
                          text.rlike(r"\}\s*$") & alone), F.lit(False))


def decode_breadcrumbs(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per breadcrumb message.

    ``keys`` lists the top-level keys present (JSON nulls included), sorted,
    so rules can tell an absent key from an explicit null. A key of the wrong
    JSON type decodes to null. ``malformed`` marks text that is not a JSON
    object; its fields and keys are null. Columns named in ``keep`` are
    carried along unchanged.
    """
    # Parse once in its own projection: fields below sit inside conditional
    # expressions, where Spark would otherwise parse the text once per use.
    parsed = messages.select(
        "*", F.when(is_json_object("value"), F.json_object_keys("value")).alias("_keys"),
        F.from_json("value", BREADCRUMB_JSON).alias("_j"))
    malformed = F.col("_keys").isNull()
    fields = []
    for key, name, dtype in BREADCRUMB_FIELDS:
        v = F.col("_j")[key]
        if isinstance(dtype, T.DoubleType):
            v = finite(v)
        if isinstance(dtype, T.StringType):
            # Numbers and objects also decode to text; only a quoted value counts.
            v = F.when(F.col("value").rlike(rf'"{key}"\s*:\s*"'), v)
        fields.append(F.when(~malformed, v).alias(name))
    return parsed.select(
        "seq",
        "batch_id",
        F.col("vehicle_id").alias("vehicle_key"),
        *fields,
        F.array_sort("_keys").alias("keys"),
        malformed.alias("malformed"),
        *keep,
    )


def decode_stop_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per stop-event message with its 26 fields as untouched text.

    White space and empty strings are kept; an absent key or JSON null is
    null. ``malformed`` marks text that is not a JSON object. Columns named
    in ``keep`` are carried along unchanged.
    """
    parsed = messages.select(
        "*", (~is_json_object("value")).alias("malformed"),
        F.from_json("value", STOP_EVENT_JSON).alias("_j"))
    malformed = F.col("malformed")
    return parsed.select(
        "seq",
        "batch_id",
        *[F.when(~malformed, F.col("_j")[c]).alias(c) for c in STOP_EVENT_COLUMNS],
        malformed,
        *keep,
    )
