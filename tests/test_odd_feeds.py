"""Feeds as they arrive on bad days: odd JSON, wrong dates, nothing to accept, nothing to reject."""

from __future__ import annotations

import datetime
import json

import pytest

from crumbwise.functions.columns import decode_entities, last_word, strip_ws
from crumbwise.plans import streams
from crumbwise.sources.messages import decode_breadcrumbs, is_json_object
from crumbwise.sources.tables import CRUMB_MESSAGES, TRIPS

DAY = datetime.date(2026, 11, 3)


def _reading(second, date="03NOV2026:00:00:00"):
    return json.dumps({"EVENT_NO_TRIP": 5_000_000_000, "EVENT_NO_STOP": 1, "OPD_DATE": date, "VEHICLE_ID": 7,
                       "METERS": second * 5, "ACT_TIME": second, "GPS_LONGITUDE": -122.6, "GPS_LATITUDE": 45.5,
                       "GPS_SATELLITES": 9, "GPS_HDOP": 1.0})


def _add(spark, folder, values, first=0, day=4):
    """Append messages to the feed table, a folder of part files."""
    rows = [(first + i, DAY, "7", i, datetime.datetime(2026, 11, day, 1, 0, first + i), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, CRUMB_MESSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/crumb_messages.parquet")


@pytest.fixture()
def feed(spark, tmp_path):
    spark.createDataFrame([], TRIPS).write.parquet(f"{tmp_path}/trips.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("text, whole", [
    ('{"a": 1}', True), (' {"a": {"b": "}"}} \n', True), ('{"a": "{"}', True), ('{"a": 1} xyz', False),
    ('{"a": 1}{"b": 2}', False), ('{"a": 1}, {"b": 2}', False), ("[1]", False), ('{"a": ', False), ("", False), (None, False),
])
def test_only_a_whole_object_is_readable(spark, text, whole):
    row = spark.createDataFrame([(text,)], "value string").select(is_json_object("value").alias("ok")).first()
    assert row.ok is whole


def test_dates_of_another_json_type_are_null(spark):
    rows = [(1, DAY, "7", '{"OPD_DATE": 20261102}'), (2, DAY, "7", '{"OPD_DATE": {"x": 1}}'), (3, DAY, "7", '{"OPD_DATE": "x"}')]
    got = decode_breadcrumbs(spark.createDataFrame(rows, "seq long, batch_id date, vehicle_id string, value string"))
    assert {r.seq: r.opd_date for r in got.collect()} == {1: None, 2: None, 3: "x"}


def test_entities_and_no_break_spaces(spark):
    text = "&#8211;&eacute;&#xE9; &amp;lt; &nope; a&b &nbsp;20&nbsp;"
    row = spark.createDataFrame([(text, "trip 12")], "a string, b string").select(
        strip_ws(decode_entities("a")).alias("a"), last_word("b").alias("b"), strip_ws("b").alias("c")).first()
    assert (row.a, row.b, row.c) == ("–éé &lt; &nope; a&b  20", "12", "trip 12")


def test_streams_start_with_an_unreadable_file(spark, feed):
    _add(spark, feed, ["broken", "{"])
    _add(spark, feed, [_reading(s) for s in range(3)], first=10)
    out = streams.run_breadcrumb_stream(spark, feed, f"{feed}/out", spark.createDataFrame([], TRIPS), max_files_per_trigger=1)
    assert streams.crumb_stream.read_breadcrumb_table(spark, out).count() == 3


def test_a_reading_from_the_future_makes_no_other_late(spark, feed):
    _add(spark, feed, [_reading(1, "03NOV2036:00:00:00"), "broken", "also broken"])
    assert streams.breadcrumb_stream_dedup(spark, feed).count() == 3
    _add(spark, feed, [_reading(2), _reading(3), _reading(3)], first=10)
    assert streams.breadcrumb_stream_dedup(spark, feed).count() == 5


def test_originals_are_kept_however_late(spark, feed):
    count = lambda: streams.breadcrumb_stream_dedup(spark, feed).count()
    _add(spark, feed, [_reading(1), _reading(2)], day=10)
    assert count() == 2
    _add(spark, feed, [_reading(3), _reading(1)], first=10, day=11)     # one new, one copy within the horizon
    assert count() == 3
    _add(spark, feed, [_reading(s) for s in (4, 5, 6)] + [_reading(4)], first=20, day=4)     # published six days before the others
    assert count() == 6


def test_dedup_report_counts_copies_and_their_gaps(spark, feed):
    _add(spark, feed, [_reading(1), _reading(2), "broken", "broken"])
    _add(spark, feed, [_reading(1), _reading(1)], first=10)
    _add(spark, feed, [_reading(2)], first=20, day=5)
    row = streams.breadcrumb_stream_dedup_report(spark, feed).first()
    assert (row.exact_copies, row.stream_copies, row.missed_copies, row.longest_gap) == (3, 2, 1, 86_400 + 19)
