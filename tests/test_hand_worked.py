"""Small cases worked out by hand for rule order, fills, speeds and trip updates.

All messages here are made up for the test.
"""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from crumbwise.operators import trajectory
from crumbwise.operators import trips as trip_ops
from crumbwise.operators.validate import validate_breadcrumbs, validate_stop_events
from crumbwise.plans.stops import stop_event_rows
from crumbwise.sources.messages import STOP_EVENT_COLUMNS, decode_breadcrumbs, decode_stop_events

DAY = datetime.date(2022, 12, 8)

# seq, trip, ACT_TIME, METERS, latitude, longitude
READINGS = [
    (1, 1, 100, 1000, 45.5, -122.6),
    (2, 1, 105, 1050, None, -122.61),
    (3, 1, 105, 1060, 45.52, -122.62),
    (4, 1, 115, 1040, 45.53, -122.63),
    (5, 2, 200, 0, 45.2, -124.0),
    (6, 3, 86395, 10, 45.7, -122.0),
    (7, 3, 86405, 40, 45.6, -122.5),
    (8, 3, 86405, 40, 45.6, -122.5),
    (9, 3, 86410, 50, 45.71, -122.5),
    (10, 3, 86410, 50, 45.6, -122.5),
    (11, 3, 86415, 60, None, None),
    (12, 3, 86415, 60, 45.6, -122.5),
]


def _message(trip, act, meters, lat, lon, **override):
    m = {"EVENT_NO_TRIP": trip, "EVENT_NO_STOP": 1, "OPD_DATE": "08DEC2022:00:00:00",
         "VEHICLE_ID": 7, "METERS": meters, "ACT_TIME": act, "GPS_LATITUDE": lat,
         "GPS_LONGITUDE": lon, "GPS_SATELLITES": 9.0, "GPS_HDOP": 1.0}
    m.update(override)
    return {k: v for k, v in m.items() if v is not ...}


def _frame(spark, rows):
    data = [(seq, DAY, "7", seq, datetime.datetime(2022, 12, 9, 3), text)
            for seq, text in rows]
    return spark.createDataFrame(
        data, "seq long, batch_id date, vehicle_id string, pos int, "
              "published_at timestamp_ntz, value string")


@pytest.fixture(scope="module")
def crumbs(spark):
    rows = [(s, json.dumps(_message(t, a, m, la, lo))) for s, t, a, m, la, lo in READINGS]
    v = validate_breadcrumbs(decode_breadcrumbs(_frame(spark, rows)))
    return {r.seq: r for r in v.collect()}, v


def test_rule_order_and_key_claims(crumbs):
    by_seq, _ = crumbs
    reasons = {s: r.reject_reason for s, r in by_seq.items()}
    assert reasons == {1: None, 2: None, 3: None, 4: None, 5: None, 6: None, 7: None,
                       8: "duplicate", 9: "latitude_range", 10: None, 11: "no_gps_fix",
                       12: "duplicate"}


def test_speeds_fills_and_timestamps(crumbs):
    _, v = crumbs
    e = {r.seq: r for r in trajectory.enrich(v.filter("reject_reason IS NULL")).collect()}
    speeds = {s: e[s].speed for s in e}
    assert speeds == {1: 10.0, 2: 10.0, 3: 0.0, 4: -2.0, 5: None, 6: 3.0, 7: 3.0, 10: 2.0}
    assert e[2].latitude == 45.5
    assert e[1].tstamp == datetime.datetime(2022, 12, 8, 0, 1, 40)
    assert e[6].tstamp == datetime.datetime(2022, 12, 8, 23, 59, 55)
    assert e[7].tstamp == datetime.datetime(2022, 12, 9, 0, 0, 5)


def test_batch_scope_backfill_crosses_trips(crumbs):
    _, v = crumbs
    e = {r.seq: r for r in trajectory.enrich(v.filter("reject_reason IS NULL"),
                                             speed_backfill="batch").collect()}
    assert e[5].speed == 3.0


def test_presence_null_and_text_cases(spark):
    base = dict(trip=1, act=100, meters=10, lat=45.5, lon=-122.6)
    cases = [
        (1, _message(**base, METERS=...), "missing_meters"),
        (2, _message(**{**base, "act": 101, "meters": None}), None),
        (3, _message(**{**base, "act": None}), "unusable"),
        (4, _message(**{**base, "act": 103}, OPD_DATE="09DEC2022:00:00:00"),
         "operating_date_mismatch"),
        (5, None, "malformed"),
        (6, _message(**{**base, "act": 106}, EVENT_NO_TRIP=...), "missing_trip"),
        (7, _message(**{**base, "act": 107, "meters": -1}), "negative_meters"),
        (8, _message(**{**base, "act": 108}, OPD_DATE="31FEB2022:00:00:00"),
         "operating_date_mismatch"),
    ]
    rows = [(s, json.dumps(m) if m is not None else '{"EVENT_NO_TRIP": 1, "OPD')
            for s, m, _ in cases]
    v = validate_breadcrumbs(decode_breadcrumbs(_frame(spark, rows)))
    got = {r.seq: r.reject_reason for r in v.collect()}
    assert got == {s: want for s, _, want in cases}


def test_warn_mode_keeps_readings_without_fix(spark):
    rows = [(s, json.dumps(_message(t, a, m, la, lo))) for s, t, a, m, la, lo in READINGS]
    v = validate_breadcrumbs(decode_breadcrumbs(_frame(spark, rows)), gps_fix="warn")
    got = {r.seq: (r.reject_reason, r.warned) for r in v.collect()}
    assert got[11] == (None, True) and got[12] == ("duplicate", False)


# trip, vehicle, route, direction, service key, arrive, leave
STOPS = [
    (1, "1", "7", "", "0", "W", "100", "110"),
    (2, "1", "7", "20", "0", "W", "9990", "10020"),
    (3, "1", "7", "21", "1", "W", "10100", "10100"),
    (4, "1", "7", "21", "1", "M", "10200", "10210"),
    (5, "1", "7", "21", "", "W", "10300", "10310"),
    (6, "2", "8", "30", "0", "W", "400", "410"),
    (7, "9", "7", "40", "1", "W", "500", "510"),
]


@pytest.fixture(scope="module")
def stops(spark):
    data = []
    for seq, trip, veh, route, d, key, arr, leave in STOPS:
        m = {c: "0" for c in STOP_EVENT_COLUMNS}
        m.update(trip_id=trip, vehicle_id=veh, vehicle_number=veh, route_number=route,
                 direction=d, service_key=key, arrive_time=arr, leave_time=leave,
                 trip_number="5", x_coordinate="7600000", y_coordinate="680000")
        data.append((seq, DAY, datetime.datetime(2022, 12, 9, 5), json.dumps(m)))
    df = spark.createDataFrame(data, "seq long, batch_id date, published_at timestamp_ntz, "
                                     "value string")
    return validate_stop_events(decode_stop_events(df))


def test_stop_rules(stops):
    got = {r.seq: r.reject_reason for r in stops.collect()}
    assert got == {1: None, 2: None, 3: None, 4: "service_key_mismatch",
                   5: "invalid_direction", 6: None, 7: None}


def test_lexicographic_times_reject_string_order(spark, stops):
    lex = validate_stop_events(stops.drop("reject_reason"), lexicographic_times=True)
    assert {r.seq: r.reject_reason for r in lex.collect()}[2] == "arrive_after_leave"


def test_update_and_view(spark, stops):
    trips = spark.createDataFrame(
        [(1, None, 7, None, None), (2, 5, 7, "Sunday", "Out"), (3, None, 7, None, None)],
        "trip_id long, route_id int, vehicle_id int, service_key string, direction string")
    accepted = stops.filter("reject_reason IS NULL")
    filled = {r.seq: r.route_number
              for r in trip_ops.backfill_stop_attributes(accepted).collect()}
    assert filled[1] == "20"
    last = trip_ops.last_attributes_per_trip(trip_ops.backfill_stop_attributes(accepted))
    updated = {r.trip_id: tuple(r) for r in trip_ops.update_trip_attributes(trips, last).collect()}
    assert updated == {1: (1, 21, 7, "Weekday", "Back"), 2: (2, 5, 7, "Sunday", "Out"),
                       3: (3, None, 7, None, None)}
    view = trip_ops.trip_stop_events(trips, stop_event_rows(accepted))
    assert {(r.trip_id, r.route_id) for r in view.collect()} == {(1, None), (1, 20), (1, 21)}
    assert view.count() == 3
    assert view.filter(F.col("trip_id") != 1).count() == 0
