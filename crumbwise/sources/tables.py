"""Declared schemas of the raw feed tables and a reader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CRUMB_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.DateType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

STOP_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.DateType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

STOP_PAGES = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("batch_id", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

SPEED_ROWS = T.StructType([
    T.StructField("x", T.StringType()),
    T.StructField("y", T.StringType()),
    T.StructField("speed", T.StringType()),
])

TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("route_id", T.IntegerType()),
    T.StructField("vehicle_id", T.IntegerType()),
    T.StructField("service_key", T.StringType()),
    T.StructField("direction", T.StringType()),
])

FETCH_LOG = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("batch_id", T.DateType()),
    T.StructField("feed", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body_bytes", T.LongType()),
    T.StructField("error", T.StringType()),
])

FLEET_ROSTER = T.StructType([T.StructField("vehicle_id", T.StringType())])

MEASURED_TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("route_id", T.LongType()),
    T.StructField("direction", T.StringType()),
    T.StructField("service_key", T.StringType()),
    T.StructField("service_date", T.DateType()),
    T.StructField("start_time", T.IntegerType()),
    T.StructField("end_time", T.IntegerType()),
])

STOP_CALLS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("arrive_time", T.IntegerType()),
    T.StructField("leave_time", T.IntegerType()),
    T.StructField("x_coordinate", T.DoubleType()),
    T.StructField("y_coordinate", T.DoubleType()),
])

STOP_FIXES = T.StructType([
    T.StructField("fix_id", T.LongType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("act_time", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "crumb_messages": CRUMB_MESSAGES,
    "stop_messages": STOP_MESSAGES,
    "stop_pages": STOP_PAGES,
    "speed_rows": SPEED_ROWS,
    "trips": TRIPS,
    "fetch_log": FETCH_LOG,
    "fleet_roster": FLEET_ROSTER,
    "measured_trips": MEASURED_TRIPS,
    "stop_calls": STOP_CALLS,
    "stop_fixes": STOP_FIXES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Set to spread every feed table over so many tasks, for files that Spark cannot split.
INPUT_TASKS_CONF = "spark.crumbwise.input.tasks"
FEED_TABLES = {"crumb_messages", "stop_messages", "stop_pages"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``tables_dir`` with its declared schema.

    The Parquet scan prunes columns and pushes filters down, so callers only
    pay for the columns they select.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    tasks = spark.conf.get(INPUT_TASKS_CONF, None)
    return df.repartition(int(tasks)) if tasks and name in FEED_TABLES else df


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Scan CSV files with a header and a declared schema; empty fields read as null."""
    opts = {"header": "true", "nullValue": "", "mode": "PERMISSIVE"}
    opts.update(options)
    return spark.read.schema(schema).options(**opts).csv(path)


def read_speed_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated speed export (longitude, latitude, speed) as text columns.

    The first line is a header; every field stays text so that cleaning
    decides what parses. A trailing footer such as ``(N rows)`` becomes a
    row with only ``x`` set and is dropped by cleaning.
    """
    return spark.read.schema(SPEED_ROWS).options(
        header="true", sep="\t", nullValue=None, emptyValue="").csv(path)
