"""Stop-table extraction from HTML pages, checked against a plain HTML parser."""

from __future__ import annotations

import html as htmllib
import json
from collections import Counter
from html.parser import HTMLParser

import duckdb
import pytest

from crumbwise.plans import pages as q
from crumbwise.sources import html as extract
from crumbwise.sources.messages import STOP_TABLE_COLUMNS


class _Doc(HTMLParser):
    """Flat list of (kind, payload) for h2 headings and tables of rows of cells."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.items, self._text, self._in = [], None, None
        self._rows, self._cells = None, None

    def handle_starttag(self, tag, attrs):
        if tag == "h2":
            self._in, self._text = "h2", []
        elif tag == "table":
            self._rows = []
        elif tag == "tr" and self._rows is not None:
            self._cells = []
        elif tag in ("td", "th") and self._cells is not None:
            self._in, self._text = tag, []

    def handle_endtag(self, tag):
        if tag == "h2" and self._in == "h2":
            self.items.append(("h2", "".join(self._text)))
            self._in = None
        elif tag in ("td", "th") and self._in == tag:
            self._cells.append((tag, "".join(self._text)))
            self._in = None
        elif tag == "tr" and self._cells is not None:
            self._rows.append(self._cells)
            self._cells = None
        elif tag == "table" and self._rows is not None:
            self.items.append(("table", self._rows))
            self._rows = None

    def handle_data(self, data):
        if self._in:
            self._text.append(data)


def _parse(page):
    d = _Doc()
    d.feed(page)
    return d.items


def _pick(keys, cells):
    out = {}
    for c in STOP_TABLE_COLUMNS:
        idx = max((i for i, k in enumerate(keys) if k == c), default=None)
        out[c] = cells[idx] if idx is not None and idx < len(cells) else None
    return out


def expected_dump(pages):
    rows = []
    for vid, bid, page in pages:
        items = _parse(page)
        for i, (kind, payload) in enumerate(items):
            if kind != "h2":
                continue
            words = payload.split()
            trip = words[-1] if words else None
            table = next((p for k, p in items[i + 1:] if k == "table"), None)
            if not table or len(table) < 2:
                continue
            keys = [t.strip() for _, t in table[0]]
            for pos, cells in enumerate(table[1:], start=1):
                vals = _pick(keys, [t.strip() for _, t in cells])
                rows.append((vid, bid, trip, pos, *[vals[c] for c in STOP_TABLE_COLUMNS]))
    return rows


def expected_publish(pages):
    rows = []
    for vid, bid, page in pages:
        items = _parse(page)
        head = next((p for k, p in items if k == "h2"), None)
        trip = (head.split() or [None])[-1] if head is not None else None
        table = next((p for k, p in items if k == "table"), None)
        if not table:
            continue
        keys = [t for row in table for tag, t in row if tag == "th"]
        for pos, cells in enumerate(table[1:], start=1):
            vals = _pick(keys, [t for tag, t in cells if tag == "td"])
            rows.append((vid, bid, trip, pos, *[vals[c] for c in STOP_TABLE_COLUMNS]))
    return rows


def _pages(tables_dir):
    return duckdb.execute(
        f"SELECT vehicle_id, batch_id, html FROM '{tables_dir}/stop_pages.parquet' "
        "WHERE status = 200 AND html IS NOT NULL").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dump_matches_plain_parser(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = Counter(tuple(r) for r in q.stop_page_dump(spark, d).collect())
    assert got == Counter(expected_dump(_pages(d)))


def test_publish_matches_plain_parser(spark, tables_dir):
    cols = ["vehicle_id", "batch_id", "trip_id", "row_pos"] + STOP_TABLE_COLUMNS
    rows = html_rows = extract.extract_first_stop_table(
        spark.read.parquet(f"{tables_dir}/stop_pages.parquet")).select(*cols).collect()
    assert Counter(tuple(r) for r in rows) == Counter(expected_publish(_pages(tables_dir)))
    assert q.stop_page_publish(spark, tables_dir).count() == len(html_rows)


def test_hand_worked_page(spark):
    page = """<h2>Stop events for trip 11</h2>
<table><tr><th>route_number</th><th>direction</th></tr>
       <tr><td> 20 </td><td>0</td></tr></table>
<h2>Stop events for trip 12</h2>
<h2>Stop events for trip 13</h2>
<table><tr><th>route_number</th><th>direction</th></tr>
       <tr><td>30</td><td>1</td></tr></table>"""
    import datetime
    df = spark.createDataFrame([("7", datetime.date(2026, 11, 2), 200, page)],
                               "vehicle_id string, batch_id date, status int, html string")
    dump = sorted((r.trip_id, r.route_number, r.direction)
                  for r in extract.extract_stop_tables(df).collect())
    assert dump == [("11", "20", "0"), ("12", "30", "1"), ("13", "30", "1")]
    first = [(r.trip_id, r.route_number, r.direction)
             for r in extract.extract_first_stop_table(df).collect()]
    assert first == [("11", " 20 ", "0")]


def test_messages_carry_every_key(spark):
    import datetime
    page = ("<h2>trip 5</h2><table><tr><th>route_number</th><th>direction</th></tr>"
            "<tr><td>7 &amp; 8</td></tr></table>")
    df = spark.createDataFrame([("9", datetime.date(2026, 11, 2), 200, page)],
                               "vehicle_id string, batch_id date, status int, html string")
    [m] = extract.to_messages(extract.extract_first_stop_table(df)).collect()
    doc = json.loads(m.value)
    assert set(doc) == set(STOP_TABLE_COLUMNS) | {"vehicle_id", "trip_id"}
    assert doc["route_number"] == "7 & 8" and doc["direction"] is None and doc["trip_id"] == "5"
    assert htmllib.unescape("&amp;") == "&"
