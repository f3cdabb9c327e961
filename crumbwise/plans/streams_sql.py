"""Plain SQL statements of what the streaming jobs' live views hold (DuckDB dialect)."""

from crumbwise.plans.breadcrumbs_sql import ENRICHED_BREADCRUMBS, VALIDATED_BREADCRUMBS

# Latest accepted reading of every vehicle.
LATEST_VEHICLE_POSITIONS = f"""
SELECT vehicle_id, seq, tstamp, lat_f AS latitude, lon_f AS longitude, speed, trip_id
FROM ({ENRICHED_BREADCRUMBS}) WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY tstamp DESC, seq DESC) = 1
"""

# Readings and mean speed per route and 15-minute window.
ROUTE_SPEED_WINDOWS = f"""
SELECT t.route_id, time_bucket(INTERVAL 15 MINUTE, e.tstamp) AS window_start,
  count(*) AS readings, avg(e.speed) AS mean_speed
FROM ({ENRICHED_BREADCRUMBS}) e JOIN trips t ON t.trip_id = e.trip_id
WHERE t.route_id IS NOT NULL AND e.speed IS NOT NULL GROUP BY ALL
"""

# Operating date locked per batch and the readings rejected for another date.
OPERATING_DATE_LOCKS = f"""
SELECT batch_id,
  arg_min(opd_date, seq) FILTER (WHERE (reject_reason IS NULL OR reject_reason IN
    ('missing_meters', 'no_gps_fix', 'unusable')) AND opd_date IS NOT NULL) AS locked_opd_date,
  count(*) FILTER (WHERE reject_reason = 'operating_date_mismatch') AS mismatches
FROM ({VALIDATED_BREADCRUMBS}) GROUP BY batch_id
HAVING locked_opd_date IS NOT NULL
"""
