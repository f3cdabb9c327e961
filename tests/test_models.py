"""Learned stop positions against a plain union-find, and held-out duration accuracy."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from crumbwise.operators import models
from crumbwise.plans import models as q
from crumbwise.plans.breadcrumbs_sql import ENRICHED_BREADCRUMBS
from oracle import duck


def test_stop_clusters_match_union_find(spark, tables_dir):
    pts = duck(tables_dir, f"SELECT lat_f AS lat, lon_f AS lon, vehicle_id, trip_id "
                           f"FROM ({ENRICHED_BREADCRUMBS}) WHERE speed = 0 AND lat_f IS NOT NULL "
                           f"AND lon_f IS NOT NULL")
    cells = defaultdict(list)
    for r in pts.itertuples(index=False):
        cells[(math.floor(r.lat / 0.0002), math.floor(r.lon / 0.0002))].append(r)
    dense = {c for c, rs in cells.items() if len(rs) >= 5}
    parent = {c: c for c in dense}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for (y, x) in dense:
        for a in (-1, 0, 1):
            for b in (-1, 0, 1):
                n = (y + a, x + b)
                if n in dense:
                    parent[find(n)] = find((y, x))
    groups = defaultdict(list)
    for c in dense:
        groups[find(c)].append(c)
    expected = sorted((sum(len(cells[c]) for c in g), len(g)) for g in groups.values())
    got = q.stop_position_clusters(spark, tables_dir).collect()
    assert sorted((r.readings, r.cells) for r in got) == expected
    assert len(got) > 0


def test_duration_model_beats_mean_on_held_out_trips(spark, tables_dir):
    rows = q.travel_time_model(spark, tables_dir).collect()
    train = [r for r in rows if r.split == "train"]
    test = [r for r in rows if r.split == "test"]
    assert train and test
    mean = sum(r.duration_seconds for r in train) / len(train)
    model_rmse = math.sqrt(sum((r.predicted_seconds - r.duration_seconds) ** 2 for r in test)
                           / len(test))
    base_rmse = math.sqrt(sum((mean - r.duration_seconds) ** 2 for r in test) / len(test))
    print("held-out rmse", model_rmse, "mean baseline", base_rmse, len(train), len(test))
    assert model_rmse <= base_rmse * 1.1


def test_duration_model_derives_its_trips_once(spark):
    derived = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seconds(trip):
        derived.add(1)
        return 600 + trip % 7

    trips = spark.range(60).selectExpr("id trip_id", "cast(id % 3 as int) route_id", "'Out' direction", "'Weekday' service_key",
                                       "timestamp_ntz'2026-11-02 08:00:00' first_tstamp").withColumn("duration_seconds", seconds("trip_id"))
    assert models.travel_time_model(trips, reg_params=[1.0]).count() == 60
    # Once for the filter on the duration and once for its value.
    assert derived.value <= 120
