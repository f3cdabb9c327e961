"""Whole ingest job, quarantines, archives, reloads and snapshots."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from crumbwise.plans import ingest_sql as sql
from crumbwise.sinks.tables import staged, write_partitioned


def snapshot_body_as_text():
    return F.col("body").alias("value")


def test_files_follow_the_data_not_the_tasks(spark, scratch):
    rows = spark.range(0, 4000, numPartitions=40).withColumn("day", F.col("id") % 5)
    write_partitioned(rows, f"{scratch}/days", "day", order_by=("id",))
    back = spark.read.parquet(f"{scratch}/days")
    assert back.count() == 4000
    assert len(back.inputFiles()) <= 10


def test_staged_rows_stay_in_their_tasks(spark, tmp_path):
    rows = spark.range(0, 80, 1, 4).selectExpr("id seq", "date_add(date'2026-11-02', cast(id % 5 as int)) batch_id")
    back = staged(rows, f"{tmp_path}/staged")
    assert sorted(back.collect()) == sorted(rows.collect())
    assert len(back.inputFiles()) == 4
