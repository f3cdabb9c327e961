"""Plain SQL statements of what the breadcrumb queries return.

Written for DuckDB over the raw tables registered as views under their
names. They restate each rule independently of the Spark code and serve as
its test: the Spark result must equal the statement's result.
"""

# Typed fields of every message, the keys present, and whether it is a JSON object.
DECODED_BREADCRUMBS = r"""
WITH v AS (
  SELECT seq, batch_id, vehicle_id AS vehicle_key,
         CASE WHEN json_valid(value) THEN value END AS value
  FROM crumb_messages
),
m AS (
  SELECT seq, batch_id, vehicle_key,
         CASE WHEN json_type(value) = 'OBJECT' THEN value END AS value,
         coalesce(json_type(value) = 'OBJECT', false) AS ok
  FROM v
)
SELECT seq, batch_id, vehicle_key,
  CASE WHEN ok AND json_type(value, '$.VEHICLE_ID') IN ('UBIGINT', 'BIGINT')
       THEN try_cast(value ->> '$.VEHICLE_ID' AS INTEGER) END AS vehicle_id,
  CASE WHEN ok AND json_type(value, '$.EVENT_NO_TRIP') IN ('UBIGINT', 'BIGINT')
       THEN try_cast(value ->> '$.EVENT_NO_TRIP' AS BIGINT) END AS trip_id,
  CASE WHEN ok AND json_type(value, '$.EVENT_NO_STOP') IN ('UBIGINT', 'BIGINT')
       THEN try_cast(value ->> '$.EVENT_NO_STOP' AS BIGINT) END AS stop_id,
  CASE WHEN ok AND json_type(value, '$.OPD_DATE') = 'VARCHAR'
       THEN value ->> '$.OPD_DATE' END AS opd_date,
  CASE WHEN ok AND json_type(value, '$.ACT_TIME') IN ('UBIGINT', 'BIGINT')
       THEN try_cast(value ->> '$.ACT_TIME' AS INTEGER) END AS act_time,
  CASE WHEN ok AND json_type(value, '$.METERS') IN ('UBIGINT', 'BIGINT')
       THEN try_cast(value ->> '$.METERS' AS BIGINT) END AS meters,
  CASE WHEN ok AND json_type(value, '$.GPS_LATITUDE') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN try_cast(value ->> '$.GPS_LATITUDE' AS DOUBLE) END AS latitude,
  CASE WHEN ok AND json_type(value, '$.GPS_LONGITUDE') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN try_cast(value ->> '$.GPS_LONGITUDE' AS DOUBLE) END AS longitude,
  CASE WHEN ok AND json_type(value, '$.GPS_SATELLITES') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN try_cast(value ->> '$.GPS_SATELLITES' AS DOUBLE) END AS satellites,
  CASE WHEN ok AND json_type(value, '$.GPS_HDOP') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN try_cast(value ->> '$.GPS_HDOP' AS DOUBLE) END AS hdop,
  CASE WHEN ok THEN list_sort(json_keys(value)) END AS keys,
  NOT ok AS malformed
FROM m
"""

# Decoded messages with the first failed rule; the gps argument decides whether
# a reading without any fix is rejected.
_VALIDATED_TEMPLATE = r"""
WITH d AS ({decoded}),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(opd_date, '\d{{1,2}}[A-Za-z]{{3}}\d{{4}}:\d{{2}}:\d{{2}}:\d{{2}}')
         THEN try_strptime(opd_date, '%d%b%Y:%H:%M:%S') END AS opd_ts
  FROM d
),
r1 AS (
  SELECT *,
    CASE WHEN malformed THEN 'malformed'
         WHEN NOT list_contains(keys, 'EVENT_NO_TRIP') THEN 'missing_trip'
         WHEN NOT list_contains(keys, 'OPD_DATE') OR NOT list_contains(keys, 'ACT_TIME')
              THEN 'missing_date_or_time'
         WHEN NOT list_contains(keys, 'EVENT_NO_STOP') THEN 'missing_stop'
         WHEN latitude < 45.2 OR latitude > 45.7 THEN 'latitude_range'
         WHEN longitude < -124.0 OR longitude > -122.0 THEN 'longitude_range'
    END AS r1
  FROM p
),
r2 AS (
  SELECT *,
    coalesce(r1,
      CASE WHEN row_number() OVER (PARTITION BY r1 IS NULL, vehicle_id, trip_id, stop_id,
                                   act_time, meters ORDER BY seq) > 1
           THEN 'duplicate' END,
      CASE WHEN meters < 0 THEN 'negative_meters' END) AS r2
  FROM r1
),
locks AS (
  SELECT batch_id, arg_min(opd_date, seq) AS lock_date
  FROM r2 WHERE r2 IS NULL AND opd_date IS NOT NULL GROUP BY batch_id
)
SELECT r2.*,
  coalesce(r2,
    CASE WHEN opd_date <> lock_date THEN 'operating_date_mismatch' END,
    CASE WHEN NOT list_contains(keys, 'METERS') THEN 'missing_meters' END,
    {gps_rule}
    CASE WHEN trip_id IS NULL OR act_time IS NULL OR opd_ts IS NULL THEN 'unusable' END
  ) AS reject_reason,
  latitude IS NULL AND longitude IS NULL AS no_fix
FROM r2 LEFT JOIN locks USING (batch_id)
"""

VALIDATED_BREADCRUMBS = _VALIDATED_TEMPLATE.format(
    decoded=DECODED_BREADCRUMBS,
    gps_rule="CASE WHEN latitude IS NULL AND longitude IS NULL THEN 'no_gps_fix' END,")
VALIDATED_BREADCRUMBS_WARN = _VALIDATED_TEMPLATE.format(decoded=DECODED_BREADCRUMBS, gps_rule="")

# The first failed rule of every message.
BREADCRUMB_REASONS = f"""
SELECT seq, batch_id, reject_reason FROM ({VALIDATED_BREADCRUMBS})
"""

# Messages per batch and outcome.
BREADCRUMB_REJECT_COUNTS = f"""
SELECT batch_id, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS n
FROM ({VALIDATED_BREADCRUMBS}) GROUP BY ALL
"""

_ENRICHED_TEMPLATE = r"""
WITH a AS ({source}),
e1 AS (
  SELECT *,
    CAST(opd_ts AS DATE) AS service_date,
    opd_ts + to_seconds(act_time) AS tstamp,
    meters - lag(meters) OVER w AS d_meters,
    act_time - lag(act_time) OVER w AS d_seconds,
    last_value(latitude IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS lat_f,
    last_value(longitude IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS lon_f
  FROM a WINDOW w AS (PARTITION BY trip_id ORDER BY act_time, seq)
),
e2 AS (
  SELECT *,
    CASE WHEN d_seconds IS NULL THEN NULL WHEN d_seconds = 0 THEN 0.0
         ELSE d_meters / d_seconds END AS raw_speed
  FROM e1
)
SELECT *,
  coalesce(raw_speed, first_value(raw_speed IGNORE NULLS) OVER (
    PARTITION BY trip_id ORDER BY act_time, seq
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS speed
FROM e2
"""

ENRICHED_BREADCRUMBS = _ENRICHED_TEMPLATE.format(
    source=f"SELECT * FROM ({VALIDATED_BREADCRUMBS}) WHERE reject_reason IS NULL")

# Service date and timestamp of accepted readings.
BREADCRUMB_TIMESTAMPS = f"""
SELECT seq, trip_id, service_date, tstamp FROM ({ENRICHED_BREADCRUMBS})
"""

# Distance and time since the previous reading of the trip.
TRIP_DELTAS = f"""
SELECT seq, trip_id, d_meters, d_seconds FROM ({ENRICHED_BREADCRUMBS})
"""

# Speed from the previous reading, before filling.
BREADCRUMB_SPEED = f"""
SELECT seq, trip_id, raw_speed FROM ({ENRICHED_BREADCRUMBS})
"""

# Coordinates carried forward inside the trip.
FORWARD_FILL_GPS = f"""
SELECT seq, trip_id, lat_f AS latitude, lon_f AS longitude FROM ({ENRICHED_BREADCRUMBS})
"""

# The curated breadcrumb rows.
CURATED_BREADCRUMBS = f"""
SELECT seq, tstamp, lat_f AS latitude, lon_f AS longitude, speed, trip_id
FROM ({ENRICHED_BREADCRUMBS})
"""

# Curated rows with the speed backfill crossing trips inside a batch.
BATCH_BACKFILLED_BREADCRUMBS = f"""
SELECT seq, tstamp, lat_f AS latitude, lon_f AS longitude,
  coalesce(raw_speed, first_value(raw_speed IGNORE NULLS) OVER (
    PARTITION BY batch_id ORDER BY trip_id, act_time, seq
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS speed,
  trip_id
FROM ({ENRICHED_BREADCRUMBS})
"""

# Curated rows when readings without a fix are kept with a warning.
WARNED_BREADCRUMBS = """
SELECT seq, tstamp, lat_f AS latitude, lon_f AS longitude, speed, trip_id, no_fix AS warned
FROM ({enriched})
""".format(enriched=_ENRICHED_TEMPLATE.format(
    source=f"SELECT * FROM ({VALIDATED_BREADCRUMBS_WARN}) WHERE reject_reason IS NULL"))

# Curated rows after readings refused only for their batch's date came back to their trip's own day.
RECOVERED_BREADCRUMBS = """
SELECT seq, tstamp, lat_f AS latitude, lon_f AS longitude, speed, trip_id, late AS recovered
FROM ({enriched})
""".format(enriched=_ENRICHED_TEMPLATE.format(source=f"""
  WITH c AS (
    SELECT *, reject_reason IS NOT NULL AS late FROM ({VALIDATED_BREADCRUMBS})
    WHERE reject_reason IS NULL OR (
      reject_reason = 'operating_date_mismatch' AND list_contains(keys, 'METERS') AND NOT no_fix
      AND trip_id IS NOT NULL AND act_time IS NOT NULL AND opd_ts IS NOT NULL)
  ),
  own AS (
    SELECT trip_id, CAST(opd_ts AS DATE) AS own_day FROM c GROUP BY trip_id, own_day
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY count(*) DESC, min(seq)) = 1
  )
  SELECT c.* FROM c JOIN own USING (trip_id) WHERE NOT late OR CAST(opd_ts AS DATE) = own_day"""))

# Curated rows without validation; missing coordinates become 0.0.
RAW_BREADCRUMBS = """
SELECT seq, tstamp, coalesce(lat_f, 0.0) AS latitude, coalesce(lon_f, 0.0) AS longitude,
  speed, trip_id
FROM ({enriched})
""".format(enriched=_ENRICHED_TEMPLATE.format(
    source=r"""SELECT *,
      CASE WHEN regexp_full_match(opd_date, '\d{1,2}[A-Za-z]{3}\d{4}:\d{2}:\d{2}:\d{2}')
           THEN try_strptime(opd_date, '%d%b%Y:%H:%M:%S') END AS opd_ts
    FROM (""" + DECODED_BREADCRUMBS + """)
    WHERE NOT malformed AND trip_id IS NOT NULL AND act_time IS NOT NULL
      AND regexp_full_match(opd_date, '\\d{1,2}[A-Za-z]{3}\\d{4}:\\d{2}:\\d{2}:\\d{2}')
      AND try_strptime(opd_date, '%d%b%Y:%H:%M:%S') IS NOT NULL"""))

# Per trip: vehicle of its first-arriving accepted reading, that seq, readings.
FIRST_VEHICLE_PER_TRIP = f"""
SELECT trip_id, arg_min(vehicle_id, seq) AS vehicle_id, min(seq) AS first_seq,
  count(*) AS readings
FROM ({VALIDATED_BREADCRUMBS}) WHERE reject_reason IS NULL GROUP BY trip_id
"""
