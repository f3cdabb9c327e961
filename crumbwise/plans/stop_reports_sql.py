"""Plain SQL statements of what the stop-event reports return (DuckDB dialect)."""

from crumbwise.plans.stops_sql import DISTINCT_ACCEPTED_STOP_EVENTS

_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _int(c: str, t: str = "INTEGER") -> str:
    s = _STRIP.format(c=c)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN try_cast({s} AS {t}) END"


# Distinct accepted stop events with parsed numbers, labels and delay.
STOP_FACTS = f"""
SELECT *, arrive_time - stop_time AS delay FROM (
  SELECT seq, batch_id, {_int('trip_id', 'BIGINT')} AS trip_id, {_int('route_number')} AS route_id,
    CASE WHEN direction = '0' THEN 'Out' WHEN direction = '1' THEN 'Back' END AS direction,
    CASE WHEN service_key IN ('W', 'M') THEN 'Weekday' WHEN service_key = 'S' THEN 'Saturday'
         WHEN service_key = 'U' THEN 'Sunday' END AS service_key,
    {_int('location_id')} AS location_id, {_int('arrive_time')} AS arrive_time,
    {_int('leave_time')} AS leave_time, {_int('stop_time')} AS stop_time,
    {_int('dwell')} AS dwell, {_int('ons')} AS ons, {_int('offs')} AS offs,
    {_int('estimated_load')} AS estimated_load
  FROM ({DISTINCT_ACCEPTED_STOP_EVENTS}))
"""

ROUTE_ARRIVAL_DELAY = f"""
SELECT route_id, direction, service_key, count(*) AS events, avg(delay) AS mean_delay,
  max(delay) AS max_delay, count(*) FILTER (WHERE delay > 300) AS late_events
FROM ({STOP_FACTS}) WHERE delay IS NOT NULL GROUP BY ALL
"""

ON_TIME_PERFORMANCE = f"""
SELECT route_id, direction, count(*) AS events,
  count(*) FILTER (WHERE delay BETWEEN -60 AND 300) AS on_time,
  count(*) FILTER (WHERE delay < -60) AS early, count(*) FILTER (WHERE delay > 300) AS late,
  (count(*) FILTER (WHERE delay BETWEEN -60 AND 300)) / count(*) AS on_time_share
FROM ({STOP_FACTS}) WHERE delay IS NOT NULL GROUP BY ALL
"""

STOP_DWELL_STATS = f"""
SELECT location_id, count(dwell) AS events, avg(dwell) AS mean_dwell, max(dwell) AS max_dwell,
  sum(ons) AS total_ons, sum(offs) AS total_offs
FROM ({STOP_FACTS}) WHERE location_id IS NOT NULL GROUP BY ALL
"""

ROUTE_RIDERSHIP = f"""
SELECT batch_id, route_id, count(*) AS events, coalesce(sum(ons), 0) AS ons,
  coalesce(sum(offs), 0) AS offs, max(estimated_load) AS max_load
FROM ({STOP_FACTS}) GROUP BY ALL
"""

SEGMENT_TRAVEL_TIMES = f"""
SELECT route_id, direction, from_location, to_location, count(*) AS traversals,
  avg(seconds) AS mean_seconds, min(seconds) AS min_seconds, max(seconds) AS max_seconds
FROM (
  SELECT route_id, direction, location_id AS from_location,
    lead(location_id) OVER w AS to_location, lead(arrive_time) OVER w - leave_time AS seconds
  FROM ({STOP_FACTS})
  WHERE trip_id IS NOT NULL AND location_id IS NOT NULL AND arrive_time IS NOT NULL
    AND leave_time IS NOT NULL
  WINDOW w AS (PARTITION BY trip_id ORDER BY arrive_time, seq)
) WHERE to_location IS NOT NULL GROUP BY ALL
"""

HEADWAYS = f"""
SELECT *, arrive_time - lag(arrive_time) OVER (PARTITION BY batch_id, route_id, direction,
  location_id ORDER BY arrive_time, trip_id, seq) AS headway
FROM (
  SELECT * FROM ({STOP_FACTS})
  WHERE route_id IS NOT NULL AND location_id IS NOT NULL AND arrive_time IS NOT NULL
    AND trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_id, route_id, direction, location_id, trip_id
                             ORDER BY arrive_time, seq) = 1
)
"""

STOP_HEADWAYS = f"""
SELECT batch_id, route_id, direction, location_id, count(*) AS arrivals,
  avg(headway) AS mean_headway, min(headway) AS min_headway
FROM ({HEADWAYS}) GROUP BY ALL HAVING count(headway) > 0
"""

BUS_BUNCHING = f"""
SELECT route_id, direction, count(*) AS headways,
  count(*) FILTER (WHERE headway < 60) AS bunched,
  (count(*) FILTER (WHERE headway < 60)) / count(*) AS bunched_share
FROM ({HEADWAYS}) WHERE headway IS NOT NULL GROUP BY ALL
"""

WORST_DELAY_STOPS = f"""
SELECT * FROM (
  SELECT route_id, row_number() OVER (PARTITION BY route_id
      ORDER BY avg(delay) DESC, count(*) DESC, location_id) AS rank,
    location_id, count(*) AS events, avg(delay) AS mean_delay
  FROM ({STOP_FACTS})
  WHERE delay IS NOT NULL AND route_id IS NOT NULL AND location_id IS NOT NULL
  GROUP BY route_id, location_id
) WHERE rank <= 10
"""
