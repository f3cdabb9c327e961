"""Plain SQL statements of what the ingest, archive and snapshot jobs write (DuckDB)."""

from crumbwise.plans.breadcrumbs_sql import ENRICHED_BREADCRUMBS, VALIDATED_BREADCRUMBS

# Rejected breadcrumb messages with their reason.
BREADCRUMB_QUARANTINE = f"""
SELECT m.seq, m.batch_id, m.vehicle_id, m.published_at, m.value, v.reject_reason
FROM crumb_messages m JOIN ({VALIDATED_BREADCRUMBS}) v USING (seq)
WHERE v.reject_reason IS NOT NULL
"""

# Every message as received, by ingest date.
ARCHIVED_RAW_MESSAGES = "SELECT batch_id AS ingest_date, value FROM crumb_messages"

# Accepted readings with their decoded fields.
ARCHIVED_ACCEPTED_READINGS = f"""
SELECT seq, batch_id, vehicle_id, trip_id, stop_id, opd_date, act_time, meters, latitude,
  longitude, satellites, hdop
FROM ({VALIDATED_BREADCRUMBS}) WHERE reject_reason IS NULL
"""

# Curated rows per service date.
ROWS_PER_SERVICE_DATE = f"""
SELECT service_date, count(*) AS n FROM ({ENRICHED_BREADCRUMBS}) GROUP BY service_date
"""

_OBJECTS = """
SELECT * FROM crumb_messages
WHERE coalesce(json_type(CASE WHEN json_valid(value) THEN value END), '') = 'OBJECT'
"""

# One keyed JSON line per (batch, vehicle).
DAILY_SNAPSHOTS = f"""
SELECT batch_id, vehicle_id, count(*) AS readings,
  '{{' || to_json(vehicle_id) || ': [' || string_agg(value, ',' ORDER BY pos, seq) || ']}}' AS body
FROM ({_OBJECTS}) GROUP BY batch_id, vehicle_id
"""

# Readings per day over roster vehicles.
SNAPSHOT_READING_COUNT = f"""
SELECT batch_id, count(*) FILTER (WHERE vehicle_id IN (SELECT vehicle_id FROM fleet_roster)) AS n
FROM ({_OBJECTS}) GROUP BY batch_id
"""
