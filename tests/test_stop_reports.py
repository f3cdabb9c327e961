"""Stop-event delay, dwell, ridership and headway reports against plain SQL."""

from __future__ import annotations

import pytest

from crumbwise.plans import stop_reports as q
from crumbwise.plans import stop_reports_sql as sql
from oracle import assert_same, duck

CASES = [
    (q.route_arrival_delay, sql.ROUTE_ARRIVAL_DELAY),
    (q.on_time_performance, sql.ON_TIME_PERFORMANCE),
    (q.stop_dwell_stats, sql.STOP_DWELL_STATS),
    (q.route_ridership, sql.ROUTE_RIDERSHIP),
    (q.segment_travel_times, sql.SEGMENT_TRAVEL_TIMES),
    (q.stop_headways, sql.STOP_HEADWAYS),
    (q.bus_bunching, sql.BUS_BUNCHING),
    (q.worst_delay_stops, sql.WORST_DELAY_STOPS),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, query, statement):
    assert_same(query(spark, tables_dir), duck(tables_dir, statement))


def test_load_quantiles_within_rank_bounds(spark, tables_dir):
    loads = duck(tables_dir, f"SELECT route_id, estimated_load FROM ({sql.STOP_FACTS}) "
                             "WHERE route_id IS NOT NULL AND estimated_load IS NOT NULL")
    groups = loads.groupby("route_id")["estimated_load"].apply(sorted).to_dict()
    rows = q.load_quantiles_by_route(spark, tables_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[r.route_id]
        n = len(vals)
        assert r.events == n
        for qv, got in ((0.5, r.p50_load), (0.9, r.p90_load)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and any(abs(k - qv * n) <= 0.01 * n + 1 for k in ranks)


def test_anomalies_are_extreme_for_their_group(spark, tables_dir):
    a = q.delay_anomaly_detection(spark, tables_dir)
    facts = duck(tables_dir, f"SELECT count(*) AS n FROM ({sql.STOP_FACTS}) WHERE delay IS NOT NULL")
    assert a.count() == int(facts.n[0])
    flagged = a.filter("anomaly").collect()
    assert all(abs(r.z_score) > 3 for r in flagged)
