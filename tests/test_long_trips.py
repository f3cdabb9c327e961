"""Trips cut into slices give the rows of whole trips."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from crumbwise.operators import long_trips, trajectory

READINGS = "seq long, trip_id long, vehicle_id int, opd_date string, act_time int, meters long, latitude double, longitude double"
COLUMNS = ["seq", "trip_id", "tstamp", "latitude", "longitude", "d_meters", "d_seconds", "raw_speed", "speed"]


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(3)
    rows = []
    for seq in range(3000):
        # One trip has two thirds of all readings; many lack a position or a distance.
        trip = 1 if rng.random() < 0.67 else rng.randint(2, 40)
        rows.append((seq, trip, trip, "03NOV2026:00:00:00", rng.randint(100, 900), rng.choice([None, None, seq * 3, seq]),
                     rng.choice([None] * 6 + [45.5 + seq / 1e5]), rng.choice([None] * 6 + [-122.5 - seq / 1e5])))
    return spark.createDataFrame(rows, READINGS)


def rows(df):
    return sorted(map(tuple, df.select(*COLUMNS).collect()))


@pytest.mark.parametrize("slice_rows", [1, 7, 100, 10_000])
def test_slices_equal_whole_trips(readings, slice_rows):
    assert rows(long_trips.enrich_any_length(readings, slice_rows)) == rows(trajectory.enrich(readings))


def test_slices_are_bounded(readings):
    sizes = long_trips.sliced(readings, 100).groupBy("trip_key").count().agg(F.max("count")).first()[0]
    at_once = readings.groupBy("trip_id", "act_time").count().agg(F.max("count")).first()[0]
    assert sizes < 100 + at_once


def test_no_readings(readings):
    assert long_trips.enrich_any_length(readings.where("false"), 1).count() == 0
    assert long_trips.enrich_sliced(readings.where("false"), 1).count() == 0
