"""Laws the jobs must keep whatever the data layout: coverage, idempotence, partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from crumbwise.operators import trajectory
from crumbwise.operators import trips as trip_ops
from crumbwise.operators.validate import validate_breadcrumbs, validate_stop_events
from crumbwise.plans import breadcrumbs, stops
from crumbwise.sources.messages import decode_breadcrumbs, decode_stop_events
from crumbwise.sources.tables import read_table


def test_every_message_gets_exactly_one_outcome(spark, data_root):
    d = f"{data_root}/odd"
    for table, query in (("crumb_messages", breadcrumbs.validate_breadcrumbs),
                         ("stop_messages", stops.validate_stop_events)):
        raw = read_table(spark, d, table)
        v = query(spark, d)
        assert v.count() == raw.count()
        assert v.select("seq").distinct().count() == raw.count()


def test_insert_new_trips_is_idempotent(spark, tables_dir):
    accepted = breadcrumbs.accepted_crumbs(spark, tables_dir)
    firsts = trip_ops.first_vehicle_per_trip(accepted)
    once = trip_ops.insert_new_trips(read_table(spark, tables_dir, "trips"), firsts)
    twice = trip_ops.insert_new_trips(once, firsts)
    assert once.count() == twice.count()
    assert twice.exceptAll(once).count() == 0


def _enrich_with_layout(spark, tables_dir, partitions: int):
    raw = read_table(spark, tables_dir, "crumb_messages").repartition(
        partitions, F.xxhash64("value", F.lit(partitions)))
    v = validate_breadcrumbs(decode_breadcrumbs(raw))
    return trajectory.curated(trajectory.enrich(v.filter("reject_reason IS NULL")))


def test_results_ignore_partitioning(spark, tables_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _enrich_with_layout(spark, tables_dir, 2).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        b = _enrich_with_layout(spark, tables_dir, 17).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a, key=lambda r: r.seq) == sorted(b, key=lambda r: r.seq)


def test_stop_rules_ignore_partitioning(spark, tables_dir):
    raw = read_table(spark, tables_dir, "stop_messages")
    a = validate_stop_events(decode_stop_events(raw.repartition(1))).select("seq", "reject_reason")
    b = validate_stop_events(decode_stop_events(raw.repartition(13, "value"))).select(
        "seq", "reject_reason")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
