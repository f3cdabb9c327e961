"""Corrections of loaded tables, against SQL and plain loops."""

from __future__ import annotations

from pyspark.sql import functions as F

from crumbwise.plans import breadcrumbs_sql, recovery, stops
from crumbwise.sources import html
from crumbwise.sources.messages import STOP_TABLE_COLUMNS
from crumbwise.sources.tables import read_table
from oracle import assert_same, duck


def test_operating_dates_are_recovered_once(spark, small_dir, monkeypatch):
    seen = {}
    recover = recovery.recover_operating_dates
    monkeypatch.setattr(recovery, "recover_operating_dates", lambda *a: seen.update(args=a) or recover(*a))
    got = recovery.operating_date_recovery(spark, small_dir)
    expected = duck(small_dir, breadcrumbs_sql.RECOVERED_BREADCRUMBS)
    assert expected.recovered.any()
    assert_same(got, expected)
    # The repeat replaces the files that the first result was read from.
    again = recover(*seen["args"])
    assert_same(again, expected)
    validated, trips, base = seen["args"]
    refused = spark.read.parquet(f"{base}/corrected/quarantine").select("seq")
    assert refused.count() == validated.where("reject_reason is not null").count() - int(expected.recovered.sum())
    stored = spark.read.parquet(f"{base}/corrected/trip").select("trip_id")
    assert again.join(stored, "trip_id", "left_anti").isEmpty() and stored.distinct().count() == stored.count() >= trips.count()


def test_undelivered_stop_events(spark, tables_dir):
    clean = lambda *texts: tuple((t or "").strip() for t in texts)
    validated = stops.validated_stops(spark, tables_dir).orderBy("seq").collect()
    sent = {clean(r.trip_id, r.location_id, r.stop_time) for r in validated if not r.malformed}
    fixed = {}
    for r in validated:
        if r.reject_reason in (None, "service_key_mismatch", "arrive_after_leave", "unpaired_coordinates"):
            fixed.setdefault(r.batch_id, r.service_key)
    shown = {tuple(r) for r in html.extract_stop_tables(read_table(spark, tables_dir, "stop_pages")).select(
        "batch_id", "vehicle_id", "trip_id", *STOP_TABLE_COLUMNS).collect()}
    number = lambda t: int(t) if t and t.strip().lstrip("-").isdigit() else None
    expected = []
    for batch, _, trip, *cells in shown:
        c = dict(zip(STOP_TABLE_COLUMNS, cells))
        late = number(c["arrive_time"]) is not None and number(c["leave_time"]) is not None and number(c["arrive_time"]) > number(c["leave_time"])
        if (clean(trip, c["location_id"], c["stop_time"]) not in sent and c["direction"] in ("0", "1") and c["trip_number"] is not None
                and c["route_number"] is not None and c["service_key"] in ("M", "S", "U", "W")
                and c["service_key"] == fixed.get(batch, c["service_key"]) and not late
                and (c["x_coordinate"] is None) == (c["y_coordinate"] is None)):
            expected.append((batch, number(trip), c["location_id"], c["stop_time"], number(c["vehicle_number"]), number(c["route_number"]),
                             ["Out", "Back"][int(c["direction"])], {"S": "Saturday", "U": "Sunday"}.get(c["service_key"], "Weekday")))
    assert expected
    got = recovery.stop_feed_backfill(spark, tables_dir)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_refetched_pages_add_no_event(spark, tables_dir):
    validated = stops.validated_stops(spark, tables_dir)
    shown = html.extract_stop_tables(read_table(spark, tables_dir, "stop_pages")).where(F.col("vehicle_id") != "9417")
    once, twice = (recovery.undelivered_events(pages, validated).count() for pages in (shown, shown.unionByName(shown)))
    assert once == twice > 0
