"""Plain SQL statements of what the breadcrumb reports return (DuckDB dialect)."""

from crumbwise.plans.breadcrumbs_sql import ENRICHED_BREADCRUMBS, VALIDATED_BREADCRUMBS
from crumbwise.plans.stops_sql import (ACCEPTED_STOP_EVENTS, DISTINCT_ACCEPTED_STOP_EVENTS,
                                       UPDATED_TRIPS, VALIDATED_STOP_EVENTS)

# One row per trip of curated readings with the values every trip report uses.
TRIP_TABLE = f"""
SELECT trip_id, arg_min_null(vehicle_id, seq) AS vehicle_id, min(service_date) AS service_date,
  count(*) AS readings, min(tstamp) AS first_tstamp, max(tstamp) AS last_tstamp,
  date_diff('second', min(tstamp), max(tstamp)) AS duration_seconds,
  arg_max(meters, (act_time, seq)) FILTER (WHERE meters IS NOT NULL)
    - arg_min(meters, (act_time, seq)) FILTER (WHERE meters IS NOT NULL) AS distance_m,
  avg(speed) AS mean_speed, max(speed) AS max_speed
FROM ({ENRICHED_BREADCRUMBS}) GROUP BY trip_id
"""

TRIP_SUMMARY = f"""
SELECT trip_id, readings, first_tstamp, last_tstamp, duration_seconds, distance_m,
  mean_speed, max_speed FROM ({TRIP_TABLE})
"""

VEHICLE_DAILY_ACTIVITY = f"""
SELECT vehicle_id, service_date, count(*) AS trips, sum(readings) AS readings,
  min(first_tstamp) AS first_tstamp, max(last_tstamp) AS last_tstamp,
  sum(distance_m) AS distance_m
FROM ({TRIP_TABLE}) GROUP BY ALL
"""

TRIP_BLOCK_CHAINING = f"""
SELECT trip_id, vehicle_id, service_date,
  row_number() OVER w AS block_pos,
  lead(trip_id) OVER w AS next_trip_id,
  date_diff('second', last_tstamp, lead(first_tstamp) OVER w) AS layover_seconds
FROM ({TRIP_TABLE})
WINDOW w AS (PARTITION BY vehicle_id, service_date ORDER BY first_tstamp, trip_id)
"""

INSERTED_TRIPS = f"""
SELECT trip_id, route_id, vehicle_id, service_key, direction FROM trips
UNION ALL
SELECT trip_id, NULL::INTEGER, vehicle_id, NULL::VARCHAR, NULL::VARCHAR
FROM (SELECT trip_id, arg_min_null(vehicle_id, seq) AS vehicle_id
      FROM ({VALIDATED_BREADCRUMBS}) WHERE reject_reason IS NULL GROUP BY trip_id) f
WHERE trip_id NOT IN (SELECT trip_id FROM trips)
"""

ORPHAN_BREADCRUMBS = f"""
SELECT seq, trip_id FROM ({ENRICHED_BREADCRUMBS}) e
WHERE trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = e.trip_id)
"""

TRIP_VIOLATIONS = """
WITH t AS (SELECT *, count(*) OVER (PARTITION BY trip_id) AS n FROM trips)
SELECT trip_id, 'null_trip_id' AS violation FROM t WHERE trip_id IS NULL
UNION ALL SELECT trip_id, 'repeated_trip_id' FROM t WHERE trip_id IS NOT NULL AND n > 1
UNION ALL SELECT trip_id, 'bad_service_key' FROM t
  WHERE service_key IS NOT NULL AND service_key NOT IN ('Weekday', 'Saturday', 'Sunday')
UNION ALL SELECT trip_id, 'bad_direction' FROM t
  WHERE direction IS NOT NULL AND direction NOT IN ('Out', 'Back')
"""

_POINTS = f"""
SELECT *, floor(lat_f * 100)::INTEGER AS cell_lat, floor(lon_f * 100)::INTEGER AS cell_lon
FROM ({ENRICHED_BREADCRUMBS})
WHERE lat_f IS NOT NULL AND lon_f IS NOT NULL AND speed IS NOT NULL
"""

SPEED_GRID_MAP = f"""
SELECT cell_lat, cell_lon, count(*) AS readings, avg(speed) AS mean_speed,
  count(*) FILTER (WHERE speed = 0) AS stopped
FROM ({_POINTS}) GROUP BY ALL
"""

_ROUTED = f"""
SELECT e.*, t.route_id FROM ({ENRICHED_BREADCRUMBS}) e
JOIN trips t ON t.trip_id = e.trip_id AND t.route_id IS NOT NULL
"""

ROUTE_SPEED_BOTTLENECKS = f"""
WITH c AS (
  SELECT route_id, floor(lat_f * 100)::INTEGER AS cell_lat, floor(lon_f * 100)::INTEGER AS cell_lon,
    count(*) AS readings, avg(speed) AS mean_speed
  FROM ({_ROUTED}) WHERE lat_f IS NOT NULL AND lon_f IS NOT NULL AND speed IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 20
)
SELECT * FROM (
  SELECT route_id, row_number() OVER (PARTITION BY route_id
    ORDER BY mean_speed, readings DESC, cell_lat, cell_lon) AS rank,
    cell_lat, cell_lon, readings, mean_speed FROM c
) WHERE rank <= 5
"""

GPS_GAP_REPORT = f"""
SELECT seq, trip_id, gap_start, tstamp AS gap_end, date_diff('second', gap_start, tstamp) AS gap_seconds
FROM (SELECT *, lag(tstamp) OVER (PARTITION BY trip_id ORDER BY act_time, seq) AS gap_start
      FROM ({ENRICHED_BREADCRUMBS}))
WHERE date_diff('second', gap_start, tstamp) > 120
"""

IMPLAUSIBLE_SPEED_READINGS = f"""
SELECT seq, trip_id, tstamp, speed, CASE WHEN speed < 0 THEN 'negative' ELSE 'too_fast' END AS kind
FROM ({ENRICHED_BREADCRUMBS}) WHERE speed < 0 OR speed > 35
"""

HOURLY_ROUTE_SPEED = f"""
SELECT route_id, hour(tstamp) AS hour, count(*) AS readings, avg(speed) AS mean_speed
FROM ({_ROUTED}) WHERE speed IS NOT NULL GROUP BY ALL
"""

ODOMETER_REGRESSIONS = f"""
SELECT vehicle_id, count(*) AS readings, count(*) FILTER (WHERE d_meters < 0) AS regressions,
  min(d_meters) FILTER (WHERE d_meters < 0) AS worst_regression
FROM (SELECT d_meters, arg_min_null(vehicle_id, seq) OVER (PARTITION BY trip_id) AS vehicle_id
      FROM ({ENRICHED_BREADCRUMBS}))
GROUP BY vehicle_id
"""

VEHICLE_DUTY_SESSIONS = f"""
WITH r AS (
  SELECT vehicle_id, tstamp, seq, trip_id,
    CASE WHEN lag(tstamp) OVER w IS NULL
           OR date_diff('second', lag(tstamp) OVER w, tstamp) >= 1800 THEN 1 ELSE 0 END AS new
  FROM ({ENRICHED_BREADCRUMBS}) WHERE vehicle_id IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY tstamp, seq)
),
s AS (
  SELECT *, sum(new) OVER (PARTITION BY vehicle_id ORDER BY tstamp, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM r
)
SELECT vehicle_id, min(tstamp) AS session_start, max(tstamp) AS session_end,
  count(*) AS readings, count(DISTINCT trip_id) AS trips
FROM s GROUP BY vehicle_id, sid
"""

TRIP_DURATION_BY_ROUTE = f"""
SELECT u.route_id, u.direction, count(*) AS trips, avg(t.duration_seconds) AS mean_duration,
  max(t.duration_seconds) AS max_duration
FROM ({TRIP_TABLE}) t JOIN ({UPDATED_TRIPS}) u ON u.trip_id = t.trip_id
WHERE u.route_id IS NOT NULL AND u.direction IS NOT NULL
GROUP BY ALL
"""

ROUTE_DAILY_SERVICE = f"""
SELECT u.route_id, t.service_date, count(*) AS trips, count(DISTINCT t.vehicle_id) AS vehicles,
  sum(t.readings) AS readings
FROM ({TRIP_TABLE}) t JOIN ({UPDATED_TRIPS}) u ON u.trip_id = t.trip_id
WHERE u.route_id IS NOT NULL
GROUP BY ALL
"""

_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _int(c: str, t: str = "INTEGER") -> str:
    s = _STRIP.format(c=c)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN try_cast({s} AS {t}) END"


STOP_VISIT_MATCHING = f"""
WITH s AS (
  SELECT seq, {_int('trip_id', 'BIGINT')} AS trip_id, {_int('arrive_time')} AS arrive_time
  FROM ({DISTINCT_ACCEPTED_STOP_EVENTS})
),
s2 AS (SELECT * FROM s WHERE trip_id IS NOT NULL AND arrive_time IS NOT NULL),
c AS (SELECT seq, trip_id, act_time, lat_f, lon_f FROM ({ENRICHED_BREADCRUMBS}))
SELECT s2.seq, s2.trip_id, c.seq AS crumb_seq, abs(c.act_time - s2.arrive_time)::INTEGER AS time_diff,
  c.lat_f AS latitude, c.lon_f AS longitude
FROM s2 LEFT JOIN c ON c.trip_id = s2.trip_id
QUALIFY row_number() OVER (PARTITION BY s2.seq
  ORDER BY abs(c.act_time - s2.arrive_time), c.act_time, c.seq) = 1
"""

LATE_ARRIVAL_REPORT = f"""
WITH v AS (
  SELECT x.*, m.published_at, CAST(x.opd_ts AS DATE) AS opd_service_date
  FROM ({VALIDATED_BREADCRUMBS}) x JOIN crumb_messages m USING (seq)
)
SELECT batch_id, opd_service_date, count(*) AS n,
  count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
  max(epoch_us(published_at) - epoch_us(CAST(opd_service_date AS TIMESTAMP))) / 3.6e9
    AS max_lag_hours
FROM v WHERE opd_service_date IS NOT NULL AND opd_service_date <> batch_id
GROUP BY ALL
"""

TRIP_FEED_COVERAGE = f"""
WITH c AS (SELECT trip_id, count(*) AS n FROM ({VALIDATED_BREADCRUMBS})
           WHERE reject_reason IS NULL GROUP BY trip_id),
s AS (SELECT trip_id, count(*) AS n
      FROM (SELECT {_int('trip_id', 'BIGINT')} AS trip_id FROM ({ACCEPTED_STOP_EVENTS}))
      WHERE trip_id IS NOT NULL GROUP BY trip_id),
t AS (SELECT DISTINCT trip_id FROM trips),
ids AS (SELECT trip_id FROM c UNION SELECT trip_id FROM s UNION SELECT trip_id FROM t)
SELECT ids.trip_id, c.trip_id IS NOT NULL AS in_crumbs, s.trip_id IS NOT NULL AS in_stops,
  t.trip_id IS NOT NULL AS in_table, coalesce(c.n, 0) AS crumb_readings,
  coalesce(s.n, 0) AS stop_events
FROM ids LEFT JOIN c USING (trip_id) LEFT JOIN s USING (trip_id) LEFT JOIN t USING (trip_id)
"""

DAILY_QUALITY_SUMMARY = f"""
WITH c AS (
  SELECT batch_id, count(*) AS crumb_messages,
    count(*) FILTER (WHERE reject_reason IS NULL) AS crumb_accepted,
    count(*) FILTER (WHERE reject_reason = 'duplicate') AS duplicates,
    count(DISTINCT trip_id) FILTER (WHERE reject_reason IS NULL) AS trips
  FROM ({VALIDATED_BREADCRUMBS}) GROUP BY batch_id
),
s AS (
  SELECT batch_id, count(*) AS stop_messages,
    count(*) FILTER (WHERE reject_reason IS NULL) AS stop_accepted
  FROM ({VALIDATED_STOP_EVENTS}) GROUP BY batch_id
)
SELECT coalesce(c.batch_id, s.batch_id) AS batch_id,
  coalesce(crumb_messages, 0) AS crumb_messages, coalesce(crumb_accepted, 0) AS crumb_accepted,
  coalesce(duplicates, 0) AS duplicates, coalesce(trips, 0) AS trips,
  coalesce(stop_messages, 0) AS stop_messages, coalesce(stop_accepted, 0) AS stop_accepted
FROM c FULL JOIN s ON c.batch_id = s.batch_id
"""
