"""Plain SQL statements of what the stop-event queries return.

Written for DuckDB over the raw tables registered as views under their
names; the Spark results must equal them.
"""

_FIELDS = [
    "vehicle_number", "leave_time", "train", "route_number", "direction",
    "service_key", "trip_number", "stop_time", "arrive_time", "dwell",
    "location_id", "door", "lift", "ons", "offs", "estimated_load",
    "maximum_speed", "train_mileage", "pattern_distance", "location_distance",
    "x_coordinate", "y_coordinate", "data_source", "schedule_status",
    "vehicle_id", "trip_id",
]

# Every stop message's fields as untouched text; null for absent keys and JSON nulls.
DECODED_STOP_EVENTS = """
WITH v AS (
  SELECT seq, batch_id, published_at, value AS raw,
         CASE WHEN json_valid(value) THEN value END AS value FROM stop_messages
),
m AS (
  SELECT seq, batch_id, published_at, raw,
         CASE WHEN json_type(value) = 'OBJECT' THEN value END AS value,
         coalesce(json_type(value) = 'OBJECT', false) AS ok
  FROM v
)
SELECT seq, batch_id,
""" + ",\n".join(
    f"  CASE WHEN json_type(value, '$.{c}') = 'VARCHAR' THEN value ->> '$.{c}' END AS {c}"
    for c in _FIELDS
) + """,
  NOT ok AS malformed, published_at, raw AS value
FROM m
"""

# Text stripped of surrounding white space, parsed as a whole number.
_INT = "CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') " \
       "THEN try_cast(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS {t}) END"


def _int(c: str, t: str = "INTEGER") -> str:
    return _INT.format(c=c, t=t)


# Decoded stop messages with their first failed rule.
VALIDATED_STOP_EVENTS = f"""
WITH d AS ({DECODED_STOP_EVENTS}),
r1 AS (
  SELECT *,
    CASE WHEN malformed THEN 'malformed'
         WHEN direction IS NULL THEN 'missing_direction'
         WHEN trip_number IS NULL THEN 'missing_trip_number'
         WHEN service_key IS NULL THEN 'missing_service_key'
         WHEN route_number IS NULL THEN 'missing_route'
         WHEN direction NOT IN ('0', '1') THEN 'invalid_direction'
         WHEN service_key NOT IN ('M', 'S', 'U', 'W') THEN 'invalid_service_key'
    END AS r1
  FROM d
),
locks AS (
  SELECT batch_id, arg_min(service_key, seq) AS lock_key FROM r1 WHERE r1 IS NULL
  GROUP BY batch_id
)
SELECT r1.*,
  coalesce(r1,
    CASE WHEN service_key <> lock_key THEN 'service_key_mismatch' END,
    CASE WHEN {_int('arrive_time', 'BIGINT')} > {_int('leave_time', 'BIGINT')}
         THEN 'arrive_after_leave' END,
    CASE WHEN (x_coordinate IS NULL) <> (y_coordinate IS NULL) THEN 'unpaired_coordinates' END
  ) AS reject_reason
FROM r1 LEFT JOIN locks USING (batch_id)
"""

# First failed rule per stop message.
STOP_EVENT_REASONS = f"SELECT seq, batch_id, reject_reason FROM ({VALIDATED_STOP_EVENTS})"

# Stop messages per batch and outcome.
STOP_EVENT_REJECT_COUNTS = f"""
SELECT batch_id, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS n
FROM ({VALIDATED_STOP_EVENTS}) GROUP BY ALL
"""

# Rejected stop messages with their reason.
STOP_EVENT_QUARANTINE = f"""
SELECT seq, batch_id, published_at, value, reject_reason
FROM ({VALIDATED_STOP_EVENTS}) WHERE reject_reason IS NOT NULL
"""

ACCEPTED_STOP_EVENTS = f"SELECT * FROM ({VALIDATED_STOP_EVENTS}) WHERE reject_reason IS NULL"

# One accepted event per distinct payload, with its lowest seq and copies.
DISTINCT_ACCEPTED_STOP_EVENTS = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY seq) AS copy_no,
         count(*) OVER (PARTITION BY value) AS copies
  FROM ({ACCEPTED_STOP_EVENTS})
) WHERE copy_no = 1
"""

# Collapsed redelivered copies.
DISTINCT_STOP_EVENTS = f"SELECT seq, batch_id, copies FROM ({DISTINCT_ACCEPTED_STOP_EVENTS})"

_SERVICE = ("CASE WHEN service_key IN ('W', 'M') THEN 'Weekday' WHEN service_key = 'S' "
            "THEN 'Saturday' WHEN service_key = 'U' THEN 'Sunday' END")
_DIRECTION = "CASE WHEN direction = '0' THEN 'Out' WHEN direction = '1' THEN 'Back' END"

# Rows of the stop_event table.
STOP_EVENT_ROWS = f"""
SELECT seq, {_int('vehicle_number')} AS vehicle_number, {_int('route_number')} AS route_number,
  {_DIRECTION} AS direction, {_SERVICE} AS service_key,
  {_int('trip_id', 'BIGINT')} AS trip_id
FROM ({ACCEPTED_STOP_EVENTS})
"""

# Blank route or vehicle filled from the trip's next event.
BACKFILLED_STOP_EVENTS = f"""
WITH a AS (
  SELECT *,
    CASE WHEN route_number IS NULL OR regexp_replace(route_number, '^\\s+|\\s+$', '', 'g') = ''
         THEN NULL ELSE route_number END AS r_ok,
    CASE WHEN vehicle_number IS NULL
           OR regexp_replace(vehicle_number, '^\\s+|\\s+$', '', 'g') = ''
         THEN NULL ELSE vehicle_number END AS v_ok
  FROM ({ACCEPTED_STOP_EVENTS})
)
SELECT * REPLACE (
  coalesce(r_ok, first_value(r_ok IGNORE NULLS) OVER (PARTITION BY trip_id ORDER BY seq
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS route_number,
  coalesce(v_ok, first_value(v_ok IGNORE NULLS) OVER (PARTITION BY trip_id ORDER BY seq
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS vehicle_number)
FROM a
"""

BACKFILL_STOP_ATTRIBUTES = f"""
SELECT seq, trip_id, route_number, vehicle_number FROM ({BACKFILLED_STOP_EVENTS})
"""

# Per (trip, vehicle), the labels of the last event.
LAST_ATTRIBUTES_PER_TRIP = f"""
WITH k AS (
  SELECT {_int('trip_id', 'BIGINT')} AS trip_id, {_int('vehicle_number')} AS vehicle_id, seq,
    {_int('route_number')} AS route_id, {_SERVICE} AS service_key, {_DIRECTION} AS direction
  FROM ({BACKFILLED_STOP_EVENTS})
)
SELECT trip_id, vehicle_id, route_id, service_key, direction, seq AS last_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id, vehicle_id ORDER BY seq DESC) AS rn FROM k
  WHERE trip_id IS NOT NULL AND vehicle_id IS NOT NULL
) WHERE rn = 1
"""

# Trip table after the update from the last matching events.
UPDATED_TRIPS = f"""
SELECT t.trip_id,
  CASE WHEN l.trip_id IS NOT NULL THEN l.route_id ELSE t.route_id END AS route_id,
  t.vehicle_id,
  CASE WHEN l.trip_id IS NOT NULL THEN l.service_key ELSE t.service_key END AS service_key,
  CASE WHEN l.trip_id IS NOT NULL THEN l.direction ELSE t.direction END AS direction
FROM trips t LEFT JOIN ({LAST_ATTRIBUTES_PER_TRIP}) l
  ON t.trip_id = l.trip_id AND t.vehicle_id = l.vehicle_id
"""

# The integration view.
TRIP_STOP_EVENTS = f"""
SELECT DISTINCT trip_id, vehicle_number AS vehicle_id, route_number AS route_id, service_key,
  direction
FROM ({STOP_EVENT_ROWS}) e
WHERE EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = e.trip_id
              AND t.vehicle_id = e.vehicle_number)
"""

# The decoded fields alone, as the decode query returns them.
DECODED_STOP_EVENTS_FIELDS = (
    f"SELECT * EXCLUDE (published_at, value) FROM ({DECODED_STOP_EVENTS})")
