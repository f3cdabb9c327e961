"""Readers for raw exports: speed TSV, CSV records, snapshots and the raw archive stream."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T
from crumbwise.sources.tables import read_csv_records, read_table


def test_csv_records_keep_nulls(spark, tmp_path):
    p = tmp_path / "rows.csv"
    p.write_text("vehicle_number,route_number,direction\n7,,Out\n8,20,\n")
    schema = T.StructType([T.StructField("vehicle_number", T.IntegerType()),
                           T.StructField("route_number", T.IntegerType()),
                           T.StructField("direction", T.StringType())])
    assert read_csv_records(spark, str(p), schema).collect() == [(7, None, "Out"), (8, 20, None)]


def test_raw_archive_stream_is_exact_and_idempotent(spark, tables_dir, tmp_path):
    from crumbwise.plans.streams import message_stream
    from crumbwise.streaming.breadcrumbs import start_raw_archive
    out, ck = str(tmp_path / "archive"), str(tmp_path / "ck")
    for _ in range(2):
        start_raw_archive(message_stream(spark, tables_dir, "crumb_messages"), out,
                          ck).awaitTermination()
    back = spark.read.schema("value string, ingest_date date").json(out)
    src = read_table(spark, tables_dir, "crumb_messages").select(
        F.col("batch_id").alias("ingest_date"), "value")
    assert back.count() == src.count()
    assert back.exceptAll(src.select("value", "ingest_date")).count() == 0
    assert os.path.isdir(out)
