"""Loads batch by batch, the collection chain and the live map, on the first days of the feeds."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from crumbwise.functions.columns import parse_int
from crumbwise.plans import collection, loads, stops, streams
from crumbwise.plans.breadcrumbs import accepted_crumbs, enriched_crumbs
from crumbwise.sources.tables import SCHEMAS, read_table

LAST = datetime.date(2026, 11, 4)


@pytest.fixture(scope="module")
def few_days(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    for name in ("crumb_messages", "stop_messages"):
        read_table(spark, small_dir, name).where(F.col("batch_id") <= F.lit(LAST)).write.parquet(f"{folder}/{name}.parquet")
    read_table(spark, small_dir, "trips").write.parquet(f"{folder}/trips.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_every_task_stores_its_own_messages_of_a_batch(spark, tmp_path):
    loader = loads.BatchLoader(spark, str(tmp_path), spark.createDataFrame([], SCHEMAS["trips"]))
    judged = spark.range(0, 1000, 1, 5).selectExpr("id seq", "if(id % 2 = 0, 'malformed', null) reject_reason")
    stored = loader._write_judged(judged, "messages", 3)
    assert dict(stored.groupBy("outcome").count().collect()) == {"accepted": 500, "rejected": 500}
    assert stored.where("outcome = 'accepted'").select(F.input_file_name()).distinct().count() == 5


def test_numbers_have_no_gaps(spark):
    rows = spark.range(1000).select((F.hash("id") % 500).alias("a"), "id").repartition(7)
    got = collection.numbered(rows, "a", "id").orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1000))
    assert [(r.a, r.id) for r in got] == sorted((r.a, r.id) for r in got)


def test_live_map_holds_each_trips_last_place_and_stop(spark, few_days):
    got = {r.trip_id: r for r in streams.live_delay_map(spark, few_days).collect()}
    last, stop = {}, {}
    for r in enriched_crumbs(spark, few_days).collect():
        if r.trip_id not in last or (r.tstamp, r.seq) > (last[r.trip_id].tstamp, last[r.trip_id].seq):
            last[r.trip_id] = r
    events = stops.accepted_stops(spark, few_days).select(
        "seq", *[parse_int(c, "bigint").alias(c) for c in ("trip_id", "location_id", "arrive_time", "stop_time")])
    for r in events.dropna(subset=["trip_id", "arrive_time", "stop_time"]).orderBy("arrive_time", F.desc("seq")).collect():
        stop[r.trip_id] = r.location_id, r.arrive_time - r.stop_time
    assert {k: (r.tstamp, r.latitude, r.longitude, r.speed, r.location_id, r.delay) for k, r in got.items()} == {
        k: (r.tstamp, r.latitude, r.longitude, r.speed, *stop.get(k, (None, None))) for k, r in last.items()}
