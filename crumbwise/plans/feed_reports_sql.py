"""Plain SQL statements of what the feed reports and speed exports return (DuckDB)."""

from crumbwise.plans.breadcrumbs_sql import DECODED_BREADCRUMBS

_FEEDS = """
SELECT 'breadcrumb' AS feed, batch_id, value FROM crumb_messages
UNION ALL SELECT 'stop_event', batch_id, value FROM stop_messages
"""

MESSAGE_COUNTS = f"""
SELECT feed, batch_id, count(*) AS received, count(DISTINCT value) AS distinct_payloads,
  count(*) FILTER (WHERE coalesce(json_type(CASE WHEN json_valid(value) THEN value END), '')
                         <> 'OBJECT') AS malformed
FROM ({_FEEDS}) GROUP BY ALL
"""

REDELIVERY_REPORT = f"""
SELECT feed, batch_id, count(*) FILTER (WHERE c > 1) AS repeated_payloads,
  sum(c) - count(*) AS extra_copies, max(c) AS max_copies
FROM (SELECT feed, batch_id, value, count(*) AS c FROM ({_FEEDS}) GROUP BY ALL) GROUP BY ALL
"""

FILTER_TO_ROSTER = """
SELECT * FROM crumb_messages WHERE vehicle_id IN (SELECT vehicle_id FROM fleet_roster)
"""

ROSTER_COVERAGE = """
WITH b AS (SELECT DISTINCT batch_id FROM crumb_messages),
r AS (SELECT DISTINCT vehicle_id FROM fleet_roster),
c AS (SELECT batch_id, vehicle_id, count(*) AS n FROM crumb_messages GROUP BY ALL),
l AS (SELECT b.batch_id, r.vehicle_id FROM b CROSS JOIN r)
SELECT coalesce(l.batch_id, c.batch_id) AS batch_id, coalesce(l.vehicle_id, c.vehicle_id) AS vehicle_id,
  l.vehicle_id IS NOT NULL AS on_roster, coalesce(c.n, 0) AS messages,
  CASE WHEN l.vehicle_id IS NOT NULL AND c.n IS NULL THEN 'silent'
       WHEN l.vehicle_id IS NULL THEN 'unlisted' ELSE 'reporting' END AS status
FROM l FULL JOIN c ON l.batch_id = c.batch_id AND l.vehicle_id = c.vehicle_id
"""

VEHICLES_FETCHED = """
SELECT batch_id, feed,
  count(DISTINCT vehicle_id) FILTER (WHERE status = 200 AND error IS NULL) AS vehicles,
  count(*) AS attempts,
  count(*) FILTER (WHERE NOT coalesce(status = 200 AND error IS NULL, false)) AS failed
FROM fetch_log GROUP BY ALL
"""

_NUM = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _dec(c: str) -> str:
    s = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({s}, {_NUM}) THEN try_cast({s} AS DOUBLE) END"


_PARSED = f"""
SELECT {_dec('x')} AS longitude, {_dec('y')} AS latitude, {_dec('speed')} AS s,
  regexp_replace(speed, '^\\s+|\\s+$', '', 'g') AS speed_text
FROM speed_rows
"""

CLEAN_SPEED_POINTS = f"""
SELECT longitude, latitude, try_cast(trunc(s) AS INTEGER) AS speed FROM ({_PARSED})
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND s IS NOT NULL
  AND isfinite(longitude) AND isfinite(latitude) AND isfinite(s)
  AND try_cast(trunc(s) AS INTEGER) IS NOT NULL
"""

SPEED_POINTS_STRICT = f"""
SELECT longitude, latitude, try_cast(speed_text AS INTEGER) AS speed FROM ({_PARSED})
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
  AND isfinite(longitude) AND isfinite(latitude)
  AND regexp_full_match(speed_text, '[+-]?[0-9]+') AND try_cast(speed_text AS INTEGER) IS NOT NULL
"""

SPEED_GEOJSON_FEATURES = f"""
SELECT 'Feature' AS type,
  struct_pack(type := 'Point', coordinates := [longitude, latitude]) AS geometry,
  struct_pack(speed := speed) AS properties
FROM ({CLEAN_SPEED_POINTS})
"""

# GPS fix quality per vehicle and batch over readable messages.
GPS_FIX_QUALITY = """
SELECT batch_id, vehicle_key AS vehicle_id, count(*) AS readings,
  count(*) FILTER (WHERE latitude IS NULL AND longitude IS NULL) AS no_fix,
  count(*) FILTER (WHERE (latitude IS NULL) <> (longitude IS NULL)) AS one_coordinate,
  count(*) FILTER (WHERE latitude < 45.2 OR latitude > 45.7 OR longitude < -124.0
                   OR longitude > -122.0) AS outside_area,
  avg(satellites) AS mean_satellites, avg(hdop) AS mean_hdop
FROM ({decoded}) WHERE NOT malformed GROUP BY ALL
""".format(decoded=DECODED_BREADCRUMBS)
