"""Plain SQL statements of what the network planning jobs return (DuckDB dialect)."""

from crumbwise.plans.breadcrumbs_sql import ENRICHED_BREADCRUMBS, FIRST_VEHICLE_PER_TRIP
from crumbwise.plans.stop_reports_sql import STOP_FACTS
from crumbwise.plans.stops_sql import LAST_ATTRIBUTES_PER_TRIP
from crumbwise.plans.trip_reports_sql import INSERTED_TRIPS, TRIP_TABLE

CURRENT_TRIPS = f"""
SELECT t.trip_id, CASE WHEN l.trip_id IS NOT NULL THEN l.route_id ELSE t.route_id END AS route_id,
  t.vehicle_id, CASE WHEN l.trip_id IS NOT NULL THEN l.service_key ELSE t.service_key END AS service_key,
  CASE WHEN l.trip_id IS NOT NULL THEN l.direction ELSE t.direction END AS direction
FROM ({INSERTED_TRIPS}) t LEFT JOIN ({LAST_ATTRIBUTES_PER_TRIP}) l
  ON t.trip_id = l.trip_id AND t.vehicle_id = l.vehicle_id
"""

PEAK_VEHICLES = f"""
WITH t AS (SELECT * FROM ({TRIP_TABLE}) WHERE vehicle_id IS NOT NULL),
moments AS (SELECT DISTINCT service_date, first_tstamp AS moment FROM t),
busy AS (SELECT m.service_date, m.moment, count(DISTINCT t.vehicle_id) AS n FROM moments m JOIN t
  ON t.service_date = m.service_date AND m.moment BETWEEN t.first_tstamp AND t.last_tstamp GROUP BY ALL)
SELECT service_date, (SELECT count(DISTINCT vehicle_id) FROM t WHERE t.service_date = busy.service_date) AS vehicles,
  max(n) AS peak_vehicles, arg_min(moment, (-n, moment)) AS peak_start
FROM busy GROUP BY service_date
"""

TRANSFER_WAITS = f"""
WITH e AS (SELECT * FROM ({STOP_FACTS}) WHERE route_id IS NOT NULL AND location_id IS NOT NULL
  AND arrive_time IS NOT NULL AND leave_time IS NOT NULL),
r AS (SELECT DISTINCT batch_id, location_id, route_id FROM e),
w AS (SELECT e.location_id, e.route_id AS from_route, r.route_id AS to_route,
  (SELECT min(o.leave_time) FROM e o WHERE o.batch_id = e.batch_id AND o.location_id = e.location_id
    AND o.route_id = r.route_id AND o.leave_time >= e.arrive_time) - e.arrive_time AS wait
  FROM e JOIN r ON r.batch_id = e.batch_id AND r.location_id = e.location_id AND r.route_id != e.route_id)
SELECT location_id, from_route, to_route, count(*) AS arrivals, count(wait) AS connected, avg(wait) AS mean_wait
FROM w GROUP BY ALL
"""

GTFS_STOP_TIMES = f"""
SELECT trip_id, row_number() OVER (PARTITION BY trip_id ORDER BY stop_time, seq) AS stop_sequence,
  location_id::VARCHAR AS stop_id,
  printf('%02d:%02d:%02d', stop_time // 3600, stop_time // 60 % 60, stop_time % 60) AS arrival_time,
  arrival_time AS departure_time
FROM ({STOP_FACTS}) WHERE trip_id IS NOT NULL AND location_id IS NOT NULL AND stop_time >= 0
"""

ROUTE_SPEED_POINTS = f"""
SELECT e.seq, t.route_id FROM ({ENRICHED_BREADCRUMBS}) e JOIN ({CURRENT_TRIPS}) t ON t.trip_id = e.trip_id
WHERE t.route_id IS NOT NULL AND e.lat_f IS NOT NULL AND e.lon_f IS NOT NULL AND e.speed IS NOT NULL
"""

STOP_POSITION_CHECK = """
WITH f AS (SELECT DISTINCT c.location_id, x.fix_id, x.latitude, x.longitude
  FROM stop_fixes x JOIN stop_calls c ON c.trip_id = x.trip_id AND x.act_time BETWEEN c.arrive_time AND c.leave_time
  WHERE c.location_id IS NOT NULL AND NOT isnan(x.latitude) AND NOT isnan(x.longitude)),
m AS (SELECT location_id, count(*) AS fixes, quantile_cont(latitude, 0.5) AS la, quantile_cont(longitude, 0.5) AS lo
  FROM f GROUP BY location_id),
p AS (SELECT c.event_id, c.location_id, coalesce(m.fixes, 0) AS fixes, m.la, m.lo,
  45.3 + (c.y_coordinate - 680000) / 360000 AS y, -123 + (c.x_coordinate - 7640000) / 260000 AS x
  FROM stop_calls c LEFT JOIN m ON m.location_id = c.location_id)
SELECT event_id, location_id, fixes, la AS learned_latitude, lo AS learned_longitude,
  2 * 6371000 * asin(sqrt(pow(sin(radians(y - la) / 2), 2)
    + cos(radians(y)) * cos(radians(la)) * pow(sin(radians(x - lo) / 2), 2))) AS distance_m
FROM p
"""

# Every minute of a trip's span, between its last reading up to then and its first from then on.
REPLAY_POSITIONS = f"""
WITH e AS (SELECT trip_id, tstamp, seq, lat_f AS la, lon_f AS lo FROM ({ENRICHED_BREADCRUMBS})
  WHERE lat_f IS NOT NULL AND lon_f IS NOT NULL),
b AS (SELECT trip_id, tstamp, arg_max(la, seq) AS la, arg_max(lo, seq) AS lo FROM e GROUP BY ALL),
a AS (SELECT trip_id, tstamp, arg_min(la, seq) AS la, arg_min(lo, seq) AS lo FROM e GROUP BY ALL),
m AS (SELECT trip_id, unnest(generate_series(date_trunc('minute', min(tstamp)), max(tstamp), INTERVAL 1 MINUTE)) AS minute
  FROM e GROUP BY trip_id),
p AS (SELECT m.trip_id, m.minute, b.tstamp AS t, b.la, b.lo FROM m ASOF JOIN b ON m.trip_id = b.trip_id AND m.minute >= b.tstamp),
q AS (SELECT p.*, a.tstamp AS t2, a.la AS la2, a.lo AS lo2, date_diff('second', p.t, a.tstamp) AS gap,
    date_diff('second', p.t, p.minute) AS passed
  FROM p ASOF JOIN a ON p.trip_id = a.trip_id AND p.minute <= a.tstamp)
SELECT q.trip_id, minute, vehicle_id,
  CASE WHEN passed = 0 THEN la ELSE la + (la2 - la) * passed / gap END AS latitude,
  CASE WHEN passed = 0 THEN lo ELSE lo + (lo2 - lo) * passed / gap END AS longitude
FROM q LEFT JOIN ({FIRST_VEHICLE_PER_TRIP}) v ON v.trip_id = q.trip_id WHERE passed = 0 OR gap <= 120
"""
