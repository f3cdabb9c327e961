"""Streaming jobs equal the batch jobs, whatever the micro-batch boundaries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crumbwise.plans import breadcrumbs_sql, stops_sql, streams
from crumbwise.plans import trip_reports_sql
from crumbwise.sources.tables import read_table
from crumbwise.streaming import breadcrumbs as crumb_stream
from crumbwise.streaming import stops as stop_stream
from crumbwise.streaming.dedup import flag_copies
from oracle import assert_same, duck

CHUNKS = 4


def _spool(spark, tables_dir, table, folder):
    """Split a message table into files by batch, in batch order, as a feed folder receives them."""
    df = read_table(spark, tables_dir, table)
    batches = sorted(r.batch_id for r in df.select("batch_id").distinct().collect())
    groups = [sorted(b for b in batches if batches.index(b) * CHUNKS // len(batches) == i)
              for i in range(CHUNKS)]
    for i, g in enumerate(groups):
        part = df.filter(F.col("batch_id").isin(g)).coalesce(1)
        tmp = os.path.join(folder, f"_tmp{i}")
        part.write.parquet(tmp)
        [f] = [n for n in os.listdir(tmp) if n.endswith(".parquet")]
        os.rename(os.path.join(tmp, f), os.path.join(folder, f"{table}-{i:03d}.parquet"))
    return folder


@pytest.fixture(scope="module")
def crumb_run(spark, tables_dir, tmp_path_factory):
    feed = _spool(spark, tables_dir, "crumb_messages", str(tmp_path_factory.mktemp("feed")))
    out = str(tmp_path_factory.mktemp("crumb_stream"))
    trips = read_table(spark, tables_dir, "trips")
    streams.run_breadcrumb_stream(spark, feed, out, trips, max_files_per_trigger=1)
    return feed, out, trips


def test_breadcrumb_stream_equals_batch(spark, tables_dir, crumb_run):
    feed, out, _ = crumb_run
    table = crumb_stream.read_breadcrumb_table(spark, f"{out}/tables")
    epochs = spark.read.parquet(f"{out}/tables/accepted").select("epoch").distinct().count()
    assert epochs == CHUNKS
    assert_same(table.select("seq", "tstamp", "latitude", "longitude", "speed", "trip_id"),
                duck(tables_dir, breadcrumbs_sql.CURATED_BREADCRUMBS))
    trips = crumb_stream.read_trip_table(spark, f"{out}/tables")
    assert_same(trips, duck(tables_dir, trip_reports_sql.INSERTED_TRIPS))


def test_each_epoch_keeps_its_judged_messages_as_a_table(spark, crumb_run):
    feed, out, _ = crumb_run
    for i in range(CHUNKS):
        kept = spark.read.parquet(f"{out}/tables/validated/epoch={i}")
        sent = spark.read.parquet(f"{feed}/crumb_messages-{i:03d}.parquet")
        assert kept.count() == sent.count() and sent.select("seq", "value").exceptAll(kept.select("seq", "value")).isEmpty()


def test_restart_changes_nothing(spark, tables_dir, crumb_run):
    feed, out, trips = crumb_run
    before = crumb_stream.read_breadcrumb_table(spark, f"{out}/tables").count()
    streams.run_breadcrumb_stream(spark, feed, out, trips, max_files_per_trigger=1)
    assert crumb_stream.read_breadcrumb_table(spark, f"{out}/tables").count() == before


def test_replayed_epoch_overwrites_its_output(spark, crumb_run):
    feed, out, trips = crumb_run
    tables = f"{out}/tables"
    rows = crumb_stream.read_breadcrumb_table(spark, tables).count()
    keys = spark.read.parquet(f"{tables}/keys").filter("epoch = 0").count()
    handler = crumb_stream.BreadcrumbMicroBatch(tables, trips)
    # Rerun epoch 0 as a restart after a failure would: its state is replaced, not added.
    handler(spark.read.parquet(f"{feed}/crumb_messages-000.parquet"), 0)
    assert spark.read.parquet(f"{tables}/keys").filter("epoch = 0").count() == keys
    assert crumb_stream.read_breadcrumb_table(spark, tables).count() == rows


def test_positions_and_windows_equal_batch(spark, tables_dir, crumb_run):
    _, out, _ = crumb_run
    pos = crumb_stream.read_positions(spark, f"{out}/tables").select(
        "vehicle_id", "seq", "tstamp", "latitude", "longitude", "speed", "trip_id")
    expected = duck(tables_dir, f"""
        SELECT vehicle_id, seq, tstamp, lat_f AS latitude, lon_f AS longitude, speed, trip_id
        FROM ({breadcrumbs_sql.ENRICHED_BREADCRUMBS}) WHERE vehicle_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY tstamp DESC, seq DESC) = 1""")
    assert_same(pos, expected)
    windows = crumb_stream.read_route_windows(spark, f"{out}/tables")
    expected = duck(tables_dir, f"""
        SELECT t.route_id, time_bucket(INTERVAL 15 MINUTE, e.tstamp) AS window_start,
          count(*) AS readings, avg(e.speed) AS mean_speed
        FROM ({breadcrumbs_sql.ENRICHED_BREADCRUMBS}) e JOIN trips t ON t.trip_id = e.trip_id
        WHERE t.route_id IS NOT NULL AND e.speed IS NOT NULL GROUP BY ALL""")
    assert_same(windows, expected)


def test_locks_equal_batch(spark, tables_dir, crumb_run):
    _, out, _ = crumb_run
    locks = spark.read.parquet(f"{out}/tables/locks").select("batch_id", "locked_opd_date")
    expected = duck(tables_dir, f"""
        SELECT batch_id, arg_min(opd_date, seq) AS locked_opd_date
        FROM ({breadcrumbs_sql.VALIDATED_BREADCRUMBS})
        WHERE (reject_reason IS NULL OR reject_reason IN ('missing_meters', 'no_gps_fix',
               'unusable')) AND opd_date IS NOT NULL GROUP BY batch_id""")
    assert_same(locks, expected)


def test_stop_stream_equals_batch(spark, tables_dir, tmp_path):
    feed = _spool(spark, tables_dir, "stop_messages", str(tmp_path / "feed"))
    out = str(tmp_path / "stop_stream")
    trips = read_table(spark, tables_dir, "trips")
    streams.run_stop_event_stream(spark, feed, out, trips, max_files_per_trigger=1)
    assert_same(stop_stream.read_stop_event_table(spark, f"{out}/tables"),
                duck(tables_dir, stops_sql.STOP_EVENT_ROWS))
    assert_same(stop_stream.read_trip_table(spark, f"{out}/tables"),
                duck(tables_dir, stops_sql.UPDATED_TRIPS))


def test_stream_dedup_drops_redeliveries(spark, tables_dir):
    kept = streams.breadcrumb_stream_dedup(spark, tables_dir)
    # Messages without any key field count as copies only when their text is the same.
    distinct = duck(tables_dir, f"""
        SELECT count(*) AS n FROM (SELECT DISTINCT d.vehicle_id, trip_id, stop_id, act_time, meters,
          CASE WHEN coalesce(trip_id, stop_id, act_time, meters) IS NULL THEN value END
        FROM ({breadcrumbs_sql.DECODED_BREADCRUMBS}) d JOIN crumb_messages USING (seq))""")
    assert kept.count() == kept.select("seq").distinct().count() == int(distinct.n[0])


@pytest.mark.parametrize("name", ["breadcrumb_stream_ingest", "latest_vehicle_positions",
                                  "windowed_route_speed_stream", "operating_date_lock_stream",
                                  "stop_event_stream_ingest"])
def test_registered_stream_views_match_sql(spark, tables_dir, name):
    from crumbwise.plans import streams_sql
    statements = {
        "breadcrumb_stream_ingest": breadcrumbs_sql.CURATED_BREADCRUMBS,
        "latest_vehicle_positions": streams_sql.LATEST_VEHICLE_POSITIONS,
        "windowed_route_speed_stream": streams_sql.ROUTE_SPEED_WINDOWS,
        "operating_date_lock_stream": streams_sql.OPERATING_DATE_LOCKS,
        "stop_event_stream_ingest": stops_sql.STOP_EVENT_ROWS,
    }
    assert_same(getattr(streams, name)(spark, tables_dir), duck(tables_dir, statements[name]))


def test_copies_of_many_readings_are_told_apart_in_one_group(spark, tmp_path):
    # Forty readings, each sent again after 50 s and after 500 s more; the last one has no publish time.
    rows = [(r * 100 + k, f"2026-11-0{r + 1}", f"2026-11-02 03:{m}", f"reading {k}") for r, m in enumerate(("00:00", "00:50", "09:10"))
            for k in range(40)] + [(900, "2026-11-03", None, "reading 7")]
    spark.createDataFrame(rows, "seq long, day string, at string, value string").selectExpr(
        "seq", "date(day) batch_id", "cast(at as timestamp_ntz) published_at", "value").write.parquet(f"{tmp_path}/feed")
    feed = spark.readStream.schema("seq long, batch_id date, published_at timestamp_ntz, value string").parquet(f"{tmp_path}/feed")
    q = flag_copies(feed, F.col("value"), F.lit(1).cast("long"), 100).writeStream.format("parquet").option(
        "checkpointLocation", f"{tmp_path}/checkpoint").option("path", f"{tmp_path}/out").trigger(availableNow=True).start()
    q.awaitTermination()
    copies = {r.seq: r.copy for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert len(copies) == 121 and {s for s, c in copies.items() if c} == {*range(100, 140), 900}
    assert max(p.stateOperators[0].numRowsTotal for p in q.recentProgress) == 1


def test_report_catches_copies_without_readable_fields(spark, tmp_path):
    # Made-up readings of one bus that name no trip, stop, time or distance: copies, although their texts differ.
    reading = ('{"VEHICLE_ID": 7, "EVENT_NO_TRIP": null, "EVENT_NO_STOP": null, "OPD_DATE": "02NOV2026:00:00:00", '
               '"ACT_TIME": null, "METERS": null, "GPS_LATITUDE": %s}')
    # The first two lie outside the service area and so never count as copies.
    rows = [(i, "2026-11-02", f"2026-11-03 03:{i:02}:00", reading % latitude) for i, latitude in enumerate((10, 10, 45.3, 45.4, 45.5))]
    spark.createDataFrame(rows, "seq long, day string, at string, value string").selectExpr(
        "seq", "date(day) batch_id", "'7' vehicle_id", "0 pos", "cast(at as timestamp_ntz) published_at", "value").write.parquet(
        f"{tmp_path}/crumb_messages.parquet")
    [got] = streams.breadcrumb_stream_dedup_report(spark, str(tmp_path)).collect()
    assert (got.exact_copies, got.stream_copies, got.missed_copies, got.longest_gap) == (2, 2, 0, 120.0)
