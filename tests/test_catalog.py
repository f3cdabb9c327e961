"""Curated tables registered in the catalog, and reloads into them."""

from __future__ import annotations

import datetime

from crumbwise.sinks.catalog import create_tables


def test_create_insert_and_replace(spark, tmp_path):
    spark.sql("DROP TABLE IF EXISTS stop_event")
    loc = str(tmp_path / "warehouse")
    assert create_tables(spark, loc) == ["trip", "breadcrumb", "stop_event"]
    spark.sql("INSERT INTO trip VALUES (1, NULL, 7, 'Weekday', 'Out')")
    spark.sql("INSERT INTO stop_event VALUES (3, 7, 20, 'Out', 'Weekday', 1, DATE'2026-11-02')")
    create_tables(spark, loc, replace=True)
    assert spark.table("trip").count() == spark.table("breadcrumb").count() == 0
    assert spark.table("stop_event").collect()[0].batch_id == datetime.date(2026, 11, 2)
    assert [f.name for f in spark.table("breadcrumb").schema] == [
        "seq", "tstamp", "latitude", "longitude", "speed", "trip_id", "service_date"]
