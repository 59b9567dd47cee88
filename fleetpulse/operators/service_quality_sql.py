"""Reference SQL (DuckDB dialect) for the service-quality figures."""

from fleetpulse.operators.journey_sql import JOURNEY_SEGMENTS_SQL, PREPROCESS_LOCATIONS_SQL

# Reports with a timestamp and a position on the globe.
_LOCATED = """FROM (SELECT * FROM bus_location WHERE timestamp IS NOT NULL
  AND vehicle_lat BETWEEN -90 AND 90 AND vehicle_lon BETWEEN -180 AND 180)"""
_REPORTS = PREPROCESS_LOCATIONS_SQL.replace("FROM bus_location", _LOCATED)
_SEGMENTS = JOURNEY_SEGMENTS_SQL.replace("FROM bus_location", _LOCATED)

# Due and actual departure of each journey that moves.
_DEPARTURES = f"""
p AS MATERIALIZED ({_REPORTS}),
moves AS (SELECT journey_date_line_ref, min(seq) AS seq FROM ({_SEGMENTS}) WHERE speed >= 1.0
          GROUP BY journey_date_line_ref),
departures AS (
  SELECT f.operator_ref, f.line_ref, f.direction_ref, f.origin_ref,
    f.origin_aimed_departure_time AS due, b.timestamp AS left_at
  FROM moves m
  JOIN p b ON b.journey_date_line_ref = m.journey_date_line_ref AND b.seq = m.seq - 1
  JOIN p f ON f.journey_date_line_ref = m.journey_date_line_ref AND f.seq = 1)"""

# Early, punctual and late departures, with delays in seconds.
DEPARTURE_PUNCTUALITY_SQL = f"""
WITH {_DEPARTURES},
delays AS (SELECT *, (epoch_us(left_at) - epoch_us(due)) / 1e6 AS delay FROM departures)
SELECT operator_ref, line_ref, direction_ref, CAST(hour(timezone('UTC', due)) AS INTEGER) AS hour_num,
  count(*) AS num_journeys, count(*) FILTER (WHERE delay < -60) AS num_early,
  count(*) FILTER (WHERE delay >= -60 AND delay < 360) AS num_on_time,
  count(*) FILTER (WHERE delay >= 360) AS num_late, min(delay) AS delay_min_s,
  median(delay) AS delay_med_s, avg(delay) AS delay_mean_s, max(delay) AS delay_max_s
FROM delays GROUP BY ALL
"""

# Mean waits between the timetabled and the actual departures of each group.
EXCESS_WAITING_TIME_SQL = f"""
WITH {_DEPARTURES},
days AS (SELECT *, CAST(timezone('UTC', due) AS DATE) AS departure_date FROM departures),
gaps AS (
  SELECT *,
    (epoch_us(due) - lag(epoch_us(due)) OVER (PARTITION BY operator_ref, line_ref, direction_ref,
      origin_ref, departure_date ORDER BY due)) / 6e7 AS s,
    (epoch_us(left_at) - lag(epoch_us(left_at)) OVER (PARTITION BY operator_ref, line_ref, direction_ref,
      origin_ref, departure_date ORDER BY left_at)) / 6e7 AS a
  FROM days),
waits AS (
  SELECT operator_ref, line_ref, direction_ref, origin_ref, departure_date, count(*) AS num_journeys,
    CASE WHEN sum(s) > 0 THEN sum(s * s) / (2 * sum(s)) END AS scheduled_wait_min,
    CASE WHEN sum(a) > 0 THEN sum(a * a) / (2 * sum(a)) END AS actual_wait_min
  FROM gaps GROUP BY ALL)
SELECT *, actual_wait_min - scheduled_wait_min AS excess_wait_min FROM waits
"""

# Segment speeds per map cell of 0.01 degrees and hour of day.
SPEED_MAP_SQL = f"""
WITH p AS MATERIALIZED ({_REPORTS}),
seg AS (
  SELECT s.*, b.vehicle_lat, b.vehicle_lon, b.timestamp
  FROM ({_SEGMENTS}) s
  JOIN p b ON b.journey_date_line_ref = s.journey_date_line_ref AND b.seq = s.seq - 1)
SELECT CAST(floor(round(vehicle_lat * 1e6) / 10000) AS INTEGER) AS lat_cell,
  CAST(floor(round(vehicle_lon * 1e6) / 10000) AS INTEGER) AS lon_cell,
  CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour_num, count(*) AS num_segments,
  count(DISTINCT journey_date_line_ref) AS num_journeys,
  count(*) FILTER (WHERE speed < 1.0) AS num_stationary, median(speed) AS speed_med_mph,
  sum(time) AS time_total_hrs, sum(dist) AS dist_total_miles
FROM seg GROUP BY ALL
"""

# Reports per departure day, and those that arrived after its last summarising run.
LATE_REPORT_DAYS_SQL = """
WITH seen AS (SELECT departure_date, max(last_location_id) AS last_location_id FROM summary_runs GROUP BY ALL),
days AS (SELECT id, CAST(timezone('UTC', origin_aimed_departure_time) AS DATE) AS departure_date
         FROM bus_location WHERE origin_aimed_departure_time IS NOT NULL)
SELECT d.departure_date, s.last_location_id, count(*) AS n_reports,
  count(*) FILTER (WHERE s.last_location_id IS NULL OR d.id > s.last_location_id) AS n_late
FROM days d LEFT JOIN seen s ON s.departure_date = d.departure_date GROUP BY ALL
"""
