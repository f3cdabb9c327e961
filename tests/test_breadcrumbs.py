"""Breadcrumb decode, validation and enrichment against plain SQL statements."""

from __future__ import annotations

import pytest

from crumbwise.plans import breadcrumbs as q
from crumbwise.plans import breadcrumbs_sql as sql
from oracle import assert_same, duck

CASES = [
    (q.decode_breadcrumbs, sql.DECODED_BREADCRUMBS),
    (q.validate_breadcrumbs, sql.BREADCRUMB_REASONS),
    (q.breadcrumb_reject_counts, sql.BREADCRUMB_REJECT_COUNTS),
    (q.breadcrumb_timestamps, sql.BREADCRUMB_TIMESTAMPS),
    (q.trip_deltas, sql.TRIP_DELTAS),
    (q.breadcrumb_speed, sql.BREADCRUMB_SPEED),
    (q.forward_fill_gps, sql.FORWARD_FILL_GPS),
    (q.enrich_breadcrumbs, sql.CURATED_BREADCRUMBS),
    (q.backfill_speed_batch, sql.BATCH_BACKFILLED_BREADCRUMBS),
    (q.breadcrumb_warn_ingest, sql.WARNED_BREADCRUMBS),
    (q.breadcrumb_raw_ingest, sql.RAW_BREADCRUMBS),
    (q.first_vehicle_per_trip, sql.FIRST_VEHICLE_PER_TRIP),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, query, statement):
    assert_same(query(spark, tables_dir), duck(tables_dir, statement))


@pytest.mark.parametrize("query,statement", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_sql_on_odd_rows(spark, data_root, query, statement):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), duck(odd, statement))
