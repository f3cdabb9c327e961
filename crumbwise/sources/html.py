"""Extract stop-event rows from fetched HTML pages with Spark built-ins.

A page holds an ``h2`` per trip whose last word is the trip id, each
followed by a table: a header row of column names, then one row per stop
event. Headings, tables, rows and cells are cut out with regular
expressions (flat, closed tables), so extraction runs in the JVM, one page
per row, with no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbwise.functions.columns import decode_entities, last_word, strip_tags, strip_ws
from crumbwise.sources.messages import STOP_TABLE_COLUMNS

# Headings and tables in document order.
_ELEMENT = r"(?is)<h2\b[^>]*>.*?</h2>|<table\b[^>]*>.*?</table>"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>"
_TH = r"(?is)<th\b[^>]*>(.*?)</th>"
_TD = r"(?is)<td\b[^>]*>(.*?)</td>"


def _text(c, strip: bool) -> F.Column:
    # Most cells hold plain text: skip tag and entity handling when there is none.
    t = F.when(F.instr(c, "<") > 0, strip_tags(c)).otherwise(c)
    t = F.when(F.instr(t, "&") > 0, decode_entities(t)).otherwise(t)
    return strip_ws(t) if strip else t


def _cell_texts(html_fragment: F.Column, pattern: str, strip: bool) -> F.Column:
    return F.transform(F.regexp_extract_all(html_fragment, F.lit(pattern), 1),
                       lambda c: _text(c, strip))


def _columns_from(keys: F.Column, cells: F.Column) -> list[F.Column]:
    """Each stop column's cell: the cell at the position of its (last) header key.

    Missing cells give null; cells beyond the header are ignored.
    """
    out = []
    n = F.size(keys)
    for c in STOP_TABLE_COLUMNS:
        from_end = F.array_position(F.reverse(keys), F.lit(c))
        idx = F.when(from_end > 0, n - from_end + 1)
        out.append(F.try_element_at(cells, idx.cast("int")).alias(c))
    return out


def _is_table(e: F.Column) -> F.Column:
    return F.lower(F.substring(e, 1, 6)) == "<table"


def usable_pages(pages: DataFrame) -> DataFrame:
    return pages.filter((F.col("status") == 200) & F.col("html").isNotNull())


def extract_stop_tables(pages: DataFrame) -> DataFrame:
    """Rows of every trip table of every page.

    For each ``h2``, the trip id is the last word of its text and its rows
    come from the next table after it, so a heading without its own table
    borrows the following one. The first table row gives the keys (``th``
    or ``td`` cells); cell text has tags removed, entities decoded and white
    space stripped. ``row_pos`` counts data rows from 1.
    """
    els = F.regexp_extract_all(F.col("html"), F.lit(_ELEMENT), 0)
    indexed = F.transform(els, lambda e, i: F.struct(e.alias("e"), i.alias("i")))
    heads = F.filter(indexed, lambda s: F.lower(F.substring(s["e"], 1, 3)) == "<h2")
    pairs = F.transform(heads, lambda s: F.struct(
        s["e"].alias("heading"),
        F.try_element_at(
            F.filter(F.slice(els, s["i"] + 2, F.greatest(F.size(els) - s["i"] - 1, F.lit(0))),
                     _is_table), F.lit(1)).alias("table")))
    p = usable_pages(pages).select("vehicle_id", "batch_id", F.explode(pairs).alias("p"))
    p = p.select("vehicle_id", "batch_id",
                 last_word(_text(F.col("p.heading"), True)).alias("trip_id"),
                 F.regexp_extract_all(F.col("p.table"), F.lit(_ROW), 1).alias("rows"))
    p = p.filter(F.size("rows") > 1).withColumn(
        "keys", _cell_texts(F.col("rows")[0], _CELL, True))
    r = p.select("vehicle_id", "batch_id", "trip_id", "keys",
                 F.posexplode("rows").alias("row_pos", "row")).filter(F.col("row_pos") > 0)
    r = r.withColumn("cells", _cell_texts(F.col("row"), _CELL, True))
    return r.select("vehicle_id", "batch_id", "trip_id", F.col("row_pos").cast("int"),
                    *_columns_from(F.col("keys"), F.col("cells")))


def extract_first_stop_table(pages: DataFrame) -> DataFrame:
    """Rows of each page's first table, labelled with its first heading's trip.

    Keys are the table's ``th`` texts; each later row pairs its ``td`` cells
    with them. Text has tags removed and entities decoded but is not
    stripped. ``trip_id`` is null when the page has no ``h2``.
    """
    heading = F.regexp_extract(F.col("html"), r"(?is)<h2\b[^>]*>(.*?)</h2>", 1)
    has_heading = F.col("html").rlike(r"(?is)<h2\b[^>]*>.*?</h2>")
    table = F.regexp_extract(F.col("html"), r"(?is)<table\b[^>]*>.*?</table>", 0)
    p = usable_pages(pages).select(
        "vehicle_id", "batch_id",
        F.when(has_heading, last_word(_text(heading, True))).alias("trip_id"),
        table.alias("table"))
    p = p.withColumn("keys", _cell_texts(F.col("table"), _TH, False)).withColumn(
        "rows", F.regexp_extract_all(F.col("table"), F.lit(_ROW), 1))
    r = p.select("vehicle_id", "batch_id", "trip_id", "keys",
                 F.posexplode("rows").alias("row_pos", "row")).filter(F.col("row_pos") > 0)
    r = r.withColumn("cells", _cell_texts(F.col("row"), _TD, False))
    return r.select("vehicle_id", "batch_id", "trip_id", F.col("row_pos").cast("int"),
                    *_columns_from(F.col("keys"), F.col("cells")))


def to_messages(rows: DataFrame) -> DataFrame:
    """One JSON message per stop row: all table keys plus ``vehicle_id`` and ``trip_id``.

    Null cells are written as JSON nulls, so every message has every key.
    """
    body = F.struct(*[F.col(c) for c in STOP_TABLE_COLUMNS], "vehicle_id", "trip_id")
    return rows.select("batch_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))
