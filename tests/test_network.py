"""Network planning jobs against plain SQL, plain counting and held-out accuracy."""

from __future__ import annotations

import json
import random
import re

import pytest

from crumbwise.operators import analytics
from crumbwise.plans import models, network, pages
from crumbwise.plans import network_sql as sql
from crumbwise.sources.messages import decode_stop_events
from crumbwise.sources.tables import read_table
from oracle import assert_same, duck

CASES = [
    (network.current_trip_table, sql.CURRENT_TRIPS),
    (network.peak_vehicles_in_service, sql.PEAK_VEHICLES),
    (network.transfer_waits, sql.TRANSFER_WAITS),
    (network.gtfs_stop_times_export, sql.GTFS_STOP_TIMES),
    (network.fleet_replay_positions, sql.REPLAY_POSITIONS),
    (models.stop_position_check, sql.STOP_POSITION_CHECK),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, query, statement):
    assert_same(query(spark, tables_dir), duck(tables_dir, statement))


def test_speed_map_features(spark, small_dir):
    out = network.route_speed_map_export(spark, small_dir)
    assert_same(out.select("seq", "route_id"), duck(small_dir, sql.ROUTE_SPEED_POINTS))
    feature = json.loads(out.first().feature)
    assert feature["type"] == "Feature" and feature["geometry"]["coordinates"][0] < 0
    assert isinstance(feature["properties"]["speed"], int)


def test_feed_completeness_matches_sets(spark, small_dir):
    def events(rows):
        return {tuple((r[c] or "").strip() or None for c in network.EVENT_KEY) for r in rows}

    shown = events(pages.stop_page_dump(spark, small_dir).collect())
    sent = events(decode_stop_events(read_table(spark, small_dir, "stop_messages")).where("not malformed").collect())
    got = network.stop_feed_completeness(spark, small_dir).collect()
    assert {r.trip_id for r in got} == {e[0] for e in shown | sent}
    for r in got:
        page, feed = ({e for e in side if e[0] == r.trip_id} for side in (shown, sent))
        assert r[1:] == (len(page), len(page & feed), len(page - feed), len(feed - page))


def test_duration_model_beats_the_mean(spark, tables_dir):
    rows = models.travel_time_model_metrics(spark, tables_dir).collect()
    assert [r.split for r in rows] == [0, 1, 2, 3, 4]
    assert all(r.rmse <= 0.7 * r.baseline_rmse for r in rows if r.test_trips >= 100)


def _knock_on(rows):
    """The definition as plain loops over (day, bus, trip, planned, actual)."""
    runs = {}
    for day, bus, trip, planned, actual in rows:
        runs.setdefault((day, bus, trip), []).append((planned, actual))
    for (day, bus, trip), calls in runs.items():
        start = min(calls)
        ended = [(*max(c), t) for (d, b, t), c in runs.items() if (d, b) == (day, bus) and t != trip and max(c)[0] <= start[0]]
        late = start[1] - start[0]
        if not ended:
            yield day, bus, trip, None, None, None, late, None
            continue
        planned, actual, before = max(ended, key=lambda e: (e[0], e[2]))
        layover = start[0] - planned
        yield day, bus, trip, before, layover, actual - planned, late, max(0, min(late, actual - planned - layover))


def test_delays_handed_on_match_loops(spark, small_dir):
    def whole(text):
        return int(text) if re.fullmatch(r"[+-]?\d+", (text or "").strip()) else None

    shown = [(r.batch_id, r.vehicle_id, r.trip_id, whole(r.stop_time), whole(r.arrive_time))
             for r in pages.stop_page_dump(spark, small_dir).collect() if r.trip_id]
    expected = set(_knock_on([r for r in shown if None not in r[3:]]))
    got = [tuple(r) for r in network.knock_on_delays(spark, small_dir).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_runs_of_one_moment_and_equal_ends(spark):
    # Times made up for the test: many runs end, start or both in the same second.
    rng = random.Random(5)
    rows = [("d", f"bus{rng.randrange(3)}", f"t{rng.randrange(12)}", 10 * rng.randrange(8), 10 * rng.randrange(12)) for _ in range(70)]
    stops = spark.createDataFrame(rows, "batch_id string, vehicle_id string, trip_id string, stop_time int, arrive_time int")
    assert {tuple(r) for r in analytics.knock_on_delays(stops).collect()} == set(_knock_on(rows))
