"""Stop-event decode, validation, loading and trip updates against plain SQL."""

from __future__ import annotations

import pytest

from crumbwise.plans import stops as q
from crumbwise.plans import stops_sql as sql
from oracle import assert_same, duck

CASES = [
    (q.decode_stop_events, sql.DECODED_STOP_EVENTS_FIELDS),
    (q.validate_stop_events, sql.STOP_EVENT_REASONS),
    (q.stop_event_reject_counts, sql.STOP_EVENT_REJECT_COUNTS),
    (q.stop_event_quarantine, sql.STOP_EVENT_QUARANTINE),
    (q.distinct_stop_events, sql.DISTINCT_STOP_EVENTS),
    (q.stop_event_append_ingest, sql.STOP_EVENT_ROWS),
    (q.backfill_stop_attributes, sql.BACKFILL_STOP_ATTRIBUTES),
    (q.last_attributes_per_trip, sql.LAST_ATTRIBUTES_PER_TRIP),
    (q.update_trip_attributes, sql.UPDATED_TRIPS),
    (q.stop_event_update_ingest, sql.UPDATED_TRIPS),
    (q.trip_stop_events, sql.TRIP_STOP_EVENTS),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, query, statement):
    assert_same(query(spark, tables_dir), duck(tables_dir, statement))


@pytest.mark.parametrize("query,statement", CASES[1:3] + CASES[7:9],
                         ids=[c[0].__name__ for c in CASES[1:3] + CASES[7:9]])
def test_matches_sql_on_odd_rows(spark, data_root, query, statement):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), duck(odd, statement))


def test_quarantine_rerun_does_not_duplicate(spark, tables_dir):
    first = q.stop_event_quarantine(spark, tables_dir).count()
    assert q.stop_event_quarantine(spark, tables_dir).count() == first


def test_update_is_idempotent(spark, tables_dir):
    from crumbwise.operators import trips as ops
    from crumbwise.sources.tables import read_table
    last = q.last_attributes_per_trip(spark, tables_dir)
    once = ops.update_trip_attributes(read_table(spark, tables_dir, "trips"), last)
    twice = ops.update_trip_attributes(once, last)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_view_is_registered(spark, tables_dir):
    q.trip_stop_events(spark, tables_dir)
    assert spark.catalog.tableExists("trip_stop_events")
