"""Trip, vehicle, route and grid reports against plain SQL statements."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from crumbwise.plans import trip_reports as q
from crumbwise.plans import trip_reports_sql as sql
from crumbwise.plans.breadcrumbs_sql import VALIDATED_BREADCRUMBS
from oracle import assert_same, duck

CASES = [
    (q.trip_summary, sql.TRIP_SUMMARY),
    (q.vehicle_daily_activity, sql.VEHICLE_DAILY_ACTIVITY),
    (q.trip_block_chaining, sql.TRIP_BLOCK_CHAINING),
    (q.insert_new_trips, sql.INSERTED_TRIPS),
    (q.orphan_breadcrumbs, sql.ORPHAN_BREADCRUMBS),
    (q.trip_violations, sql.TRIP_VIOLATIONS),
    (q.speed_grid_map, sql.SPEED_GRID_MAP),
    (q.route_speed_bottlenecks, sql.ROUTE_SPEED_BOTTLENECKS),
    (q.gps_gap_report, sql.GPS_GAP_REPORT),
    (q.implausible_speed_readings, sql.IMPLAUSIBLE_SPEED_READINGS),
    (q.hourly_route_speed, sql.HOURLY_ROUTE_SPEED),
    (q.odometer_regressions, sql.ODOMETER_REGRESSIONS),
    (q.vehicle_duty_sessions, sql.VEHICLE_DUTY_SESSIONS),
    (q.trip_duration_by_route, sql.TRIP_DURATION_BY_ROUTE),
    (q.route_daily_service, sql.ROUTE_DAILY_SERVICE),
    (q.stop_visit_matching, sql.STOP_VISIT_MATCHING),
    (q.late_arrival_report, sql.LATE_ARRIVAL_REPORT),
    (q.trip_feed_coverage, sql.TRIP_FEED_COVERAGE),
    (q.daily_quality_summary, sql.DAILY_QUALITY_SUMMARY),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, query, statement):
    assert_same(query(spark, tables_dir), duck(tables_dir, statement))


@pytest.mark.parametrize("query,statement", [CASES[0], CASES[12], CASES[15]],
                         ids=["trip_summary", "vehicle_duty_sessions", "stop_visit_matching"])
def test_matches_sql_on_odd_rows(spark, data_root, query, statement):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), duck(odd, statement))


def _haversine(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2)
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def test_gps_jump_filter_matches_plain_loop(spark, tables_dir):
    acc = duck(tables_dir, f"SELECT seq, trip_id, act_time, latitude, longitude FROM "
                           f"({VALIDATED_BREADCRUMBS}) WHERE reject_reason IS NULL "
                           f"AND latitude IS NOT NULL AND longitude IS NOT NULL")
    by_trip = defaultdict(list)
    for r in acc.itertuples(index=False):
        by_trip[r.trip_id].append(r)
    expected = {}
    for rows in by_trip.values():
        rows.sort(key=lambda r: (r.act_time, r.seq))
        last = None
        for r in rows:
            if last is None:
                keep = True
            else:
                dist = _haversine((last.latitude, last.longitude), (r.latitude, r.longitude))
                dt = r.act_time - last.act_time
                keep = (dt > 0 and dist / dt <= 40) or (dt == 0 and dist == 0)
            expected[r.seq] = keep
            if keep:
                last = r
    got = {r.seq: r.kept for r in q.gps_jump_filter(spark, tables_dir).collect()}
    assert got == expected
    assert not all(expected.values()), "the data should exercise dropped fixes"


def test_approximate_results_within_bounds(spark, tables_dir):
    est = {r.batch_id: r for r in q.approx_distinct_vehicles_per_day(spark, tables_dir).collect()}
    exact = duck(tables_dir, f"SELECT batch_id, count(DISTINCT vehicle_id) AS v, count(*) AS n "
                             f"FROM ({VALIDATED_BREADCRUMBS}) WHERE reject_reason IS NULL "
                             f"AND vehicle_id IS NOT NULL GROUP BY batch_id")
    assert len(est) == len(exact)
    for r in exact.itertuples(index=False):
        e = est[r.batch_id.date() if hasattr(r.batch_id, "date") else r.batch_id]
        assert e.readings == r.n
        assert abs(e.vehicles_est - r.v) <= 0.05 * r.v


def test_speed_quantiles_within_rank_bounds(spark, tables_dir):
    from crumbwise.plans.trip_reports_sql import _ROUTED
    speeds = duck(tables_dir, f"SELECT route_id, speed FROM ({_ROUTED}) WHERE speed IS NOT NULL")
    groups = speeds.groupby("route_id")["speed"].apply(sorted).to_dict()
    for r in q.approx_speed_quantiles_by_route(spark, tables_dir).collect():
        vals = groups[r.route_id]
        n = len(vals)
        assert r.readings == n
        for qv, got in ((0.5, r.p50_speed), (0.9, r.p90_speed)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and any(abs(k - qv * n) <= 0.01 * n + 1 for k in ranks)
