"""Stop-event pages: dump every trip table as JSON, or publish first tables as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbwise.sinks.tables import write_partitioned
from crumbwise.sources import html
from crumbwise.sources.messages import STOP_TABLE_COLUMNS
from crumbwise.sources.tables import read_table
from crumbwise.workspace import fresh_dir

DUMP_SCHEMA = T.StructType(
    [T.StructField("vehicle_id", T.StringType()), T.StructField("trip_id", T.StringType()),
     T.StructField("row_pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in STOP_TABLE_COLUMNS])

PUBLISHED_COLUMNS = ["vehicle_id", "batch_id", "trip_id", "row_pos", "vehicle_number",
                     "leave_time", "route_number", "direction", "service_key", "trip_number",
                     "stop_time", "arrive_time", "x_coordinate", "y_coordinate"]


def write_stop_dump(rows: DataFrame, path: str) -> None:
    """Write extracted stop rows as JSON lines, one folder per ingest date."""
    write_partitioned(rows.withColumnRenamed("batch_id", "ingest_date"), path, "ingest_date",
                      fmt="json", ignoreNullFields="false")


def read_stop_dump(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a dated stop-row dump with a declared schema; ``ingest_date`` comes from the folder.

    ``multi_line`` reads files that each hold one JSON array of rows.
    """
    schema = T.StructType(DUMP_SCHEMA.fields + [T.StructField("ingest_date", T.DateType())])
    return spark.read.schema(schema).option("multiLine", str(multi_line).lower()).json(path)


def stop_page_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract every trip's stop rows from the fetched pages, write the dated JSON dump, read it back."""
    path = fresh_dir(spark, "stop_page_dump")
    rows = html.extract_stop_tables(read_table(spark, tables_dir, "stop_pages"))
    write_stop_dump(rows, path)
    back = read_stop_dump(spark, path)
    return back.select("vehicle_id", F.col("ingest_date").alias("batch_id"), "trip_id",
                       "row_pos", *STOP_TABLE_COLUMNS)


def stop_page_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn each page's first stop table into messages, publish them, and return the rows.

    Each row becomes one UTF-8 JSON message with every table key plus
    ``vehicle_id`` and ``trip_id``, written as text lines per batch.
    """
    path = fresh_dir(spark, "stop_page_publish")
    rows = html.extract_first_stop_table(read_table(spark, tables_dir, "stop_pages"))
    write_partitioned(html.to_messages(rows), path, "batch_id", fmt="text")
    return rows.select(*PUBLISHED_COLUMNS)


def read_stop_event_dumps(spark: SparkSession, line_paths: list[str],
                          array_paths: list[str]) -> DataFrame:
    """Read dated stop-row dumps in both forms into one row set.

    ``line_paths`` hold JSON lines; ``array_paths`` hold older files that
    each contain one JSON array of rows. Both are read with the declared
    schema, so null fields stay null and no schema is inferred.
    """
    parts = [read_stop_dump(spark, p) for p in line_paths]
    parts += [read_stop_dump(spark, p, multi_line=True) for p in array_paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
