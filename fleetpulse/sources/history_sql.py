"""Reference SQL (DuckDB dialect) for history scans, used as test oracles."""

# Reports of operator KTRX.
OPERATOR_FILTER_SQL = "SELECT * FROM bus_location WHERE operator_ref IN ('KTRX')"

# Reports departing in [2024-03-10, 2024-03-11) UTC.
LOCATION_RANGE_SCAN_SQL = """
SELECT * FROM bus_location
WHERE origin_aimed_departure_time >= TIMESTAMPTZ '2024-03-10 00:00:00+00:00'
  AND origin_aimed_departure_time < TIMESTAMPTZ '2024-03-11 00:00:00+00:00'
"""

# Snapshot direction codes.
DIRECTION_RECODE_SQL = """
SELECT id, direction_ref, CASE WHEN direction_ref = 'INBOUND' THEN 'I'
  WHEN direction_ref = 'OUTBOUND' THEN 'O' ELSE direction_ref END AS direction_code
FROM bus_location
"""

# Earliest and latest timetabled departure.
DEPARTURE_BOUNDS_SQL = """
SELECT min(origin_aimed_departure_time) AS first_departure,
  max(origin_aimed_departure_time) AS last_departure FROM bus_location
"""

# Complete departure days: first departure date up to, not including, the last.
COMPLETE_DEPARTURE_DAYS_SQL = """
WITH b AS (
  SELECT CAST(timezone('UTC', min(origin_aimed_departure_time)) AS DATE) AS a,
    CAST(timezone('UTC', max(origin_aimed_departure_time)) AS DATE) AS z FROM bus_location),
d AS (SELECT CAST(unnest(generate_series(a, z - 1, INTERVAL 1 DAY)) AS DATE) AS departure_date
      FROM b WHERE a < z)
SELECT departure_date, timezone('UTC', CAST(departure_date AS TIMESTAMP)) AS day_start,
  timezone('UTC', CAST(departure_date + 1 AS TIMESTAMP)) AS day_end FROM d
"""
