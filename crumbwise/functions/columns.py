"""Scalar column expressions shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it runs inside whole-stage code generation and never calls into Python.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operating-date text as the breadcrumb feed writes it, e.g. ``03NOV2026:00:00:00``.
OPERATING_DATE_PATTERN = "dMMMyyyy:HH:mm:ss"
OPERATING_DATE_SHAPE = r"^\d{1,2}[A-Za-z]{3}\d{4}:\d{2}:\d{2}:\d{2}$"

# Whole number text: optional sign, then digits only.
INTEGER_TEXT = r"^[+-]?\d+$"
# Decimal number text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Service-key codes of the stop-event feed and the labels the trip table stores.
SERVICE_LABELS = {"W": "Weekday", "M": "Weekday", "S": "Saturday", "U": "Sunday"}
# Direction codes of the stop-event feed and the labels the trip table stores.
DIRECTION_LABELS = {"0": "Out", "1": "Back"}

EARTH_RADIUS_M = 6_371_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space: newlines, tabs and no-break spaces included.

    ``trim`` only removes the space character, so a regex is used instead.
    """
    return F.regexp_replace(col(c), r"^[\s\u00A0]+|[\s\u00A0]+$", "")


def parse_int(c: str | Column, dtype: str = "int") -> Column:
    """Integer value of field text after stripping white space, else null.

    Only an optional sign followed by digits parses; ``12.0``, ``''`` and
    values out of range give null.
    """
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(dtype))


def parse_decimal(c: str | Column) -> Column:
    """Finite double value of decimal text after stripping white space, else null.

    Accepts ``12``, ``-2.5``, ``.5`` and ``1e3``; rejects ``NaN``,
    ``Infinity``, hexadecimal and Java suffix forms such as ``1.5d``.
    """
    t = strip_ws(c)
    v = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def finite(c: str | Column) -> Column:
    """Null out NaN and infinities, which only arise from text such as "NaN"."""
    v = col(c)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def service_date(opd_date: str | Column) -> Column:
    """Calendar day written in operating-date text, or null when it does not parse.

    Day, English three-letter month in any case, four-digit year and a
    ``:HH:mm:ss`` time part. Parsed as a date, so no time zone is involved.
    """
    t = col(opd_date)
    return F.when(
        t.rlike(OPERATING_DATE_SHAPE),
        F.try_to_date(t, OPERATING_DATE_PATTERN),
    )


def time_part_seconds(opd_date: str | Column) -> Column:
    """Seconds given by the ``:HH:mm:ss`` tail of operating-date text."""
    t = col(opd_date)
    return (
        F.regexp_extract(t, r":(\d{2}):\d{2}:\d{2}$", 1).cast("int") * 3600
        + F.regexp_extract(t, r":\d{2}:(\d{2}):\d{2}$", 1).cast("int") * 60
        + F.regexp_extract(t, r":\d{2}:\d{2}:(\d{2})$", 1).cast("int")
    )


def event_timestamp(opd_date: str | Column, act_time: str | Column) -> Column:
    """Operating date plus its time part plus ``act_time`` seconds, as ``timestamp_ntz``.

    ``act_time`` may exceed 86,400 and then rolls into the next day. Null when
    the date does not parse or ``act_time`` is null.
    """
    day = service_date(opd_date)
    seconds = time_part_seconds(opd_date).cast("bigint") + col(act_time).cast("bigint")
    return F.when(
        day.isNotNull() & col(act_time).isNotNull(),
        F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz")),
    )


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both ``timestamp_ntz``)."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def service_label(code: str | Column) -> Column:
    """Trip-table label of a raw service-key code; other codes give null."""
    c = col(code)
    out = None
    for k, v in SERVICE_LABELS.items():
        out = F.when(c == k, v) if out is None else out.when(c == k, v)
    return out


def direction_label(code: str | Column) -> Column:
    """Trip-table label of a raw direction code; other codes give null."""
    c = col(code)
    out = None
    for k, v in DIRECTION_LABELS.items():
        out = F.when(c == k, v) if out is None else out.when(c == k, v)
    return out


def last_word(text: str | Column) -> Column:
    """Last white-space-separated word of a text, null when there is none."""
    w = F.regexp_extract(col(text), r"([^\s\u00A0]+)[\s\u00A0]*$", 1)
    return F.when(w != "", w)


def grid_cell(degrees: str | Column) -> Column:
    """Index of the hundredth-of-a-degree grid cell holding a coordinate."""
    return F.floor(col(degrees) * 100).cast("int")


def great_circle_m(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in metres on a sphere of radius 6,371,000 m."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def decode_entities(text: str | Column) -> Column:
    """Decode numeric character references and the standard named ones, in one pass.

    Unknown names stay as they are. Each reference is decoded once, so
    ``&amp;lt;`` becomes ``&lt;``.
    """
    named = F.create_map(*[F.lit(x) for name, code in {**name2codepoint, "apos": 39}.items()
                           for x in (name, code)])

    def decoded(piece: Column) -> Column:
        ref = F.regexp_extract(piece, r"^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);", 1)
        code = (F.when(ref.rlike("^#[xX]"), F.conv(F.substring(ref, 3, 6), 16, 10).cast("int"))
                .when(ref.startswith("#"), F.substring(ref, 2, 7).cast("int"))
                .when(ref != "", F.try_element_at(named, ref)))
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return F.when(valid, F.concat(char, F.substring(piece, F.length(ref) + 2, F.length(piece)))
                      ).otherwise(F.concat(F.lit("&"), piece))

    pieces = F.split(col(text), "&")
    return F.concat(F.get(pieces, F.lit(0)),
                    F.array_join(F.transform(F.slice(pieces, 2, F.size(pieces)), decoded), ""))


def strip_tags(text: str | Column) -> Column:
    """Remove HTML tags, keeping their text content."""
    return F.regexp_replace(col(text), r"<[^>]*>", "")
