"""Reference SQL (DuckDB dialect) for the journey chain, used as a test oracle.

Each constant is one SELECT over a view named ``bus_location``. Times are read as
UTC wall-clock values with ``timezone('UTC', ...)`` so the session zone of the
database does not matter.
"""

from __future__ import annotations

from fleetpulse.functions.geodesic import ITERATIONS, METRES_PER_MILE, WGS84_A, WGS84_B, WGS84_F


def _vincenty_ctes(source: str, carry: str, iterations: int = ITERATIONS) -> str:
    """CTEs g0..gN computing ``dist`` (miles) from lat1, lon1, lat2, lon2 of ``source``."""
    f = repr(WGS84_F)
    e2 = repr((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)
    parts = [f"""g_base AS (
  SELECT {carry}, lat1, lon2,
    ((radians(lon2 - lon1) + pi()) - 2 * pi() * floor((radians(lon2 - lon1) + pi()) / (2 * pi()))) - pi() AS L,
    sin(atan((1 - {f}) * tan(radians(lat1)))) AS sU1, cos(atan((1 - {f}) * tan(radians(lat1)))) AS cU1,
    sin(atan((1 - {f}) * tan(radians(lat2)))) AS sU2, cos(atan((1 - {f}) * tan(radians(lat2)))) AS cU2
  FROM {source})""",
             "g0 AS (SELECT *, L AS lam FROM g_base)"]

    def terms(prev: str) -> str:
        return f"""t_{prev} AS (
  SELECT *, atan2(s_sig, c_sig) AS sig,
    CASE WHEN s_sig = 0 THEN 0.0 ELSE cU1 * cU2 * sin(lam) / s_sig END AS s_alpha
  FROM (SELECT *, sqrt(pow(cU2 * sin(lam), 2) + pow(cU1 * sU2 - sU1 * cU2 * cos(lam), 2)) AS s_sig,
               sU1 * sU2 + cU1 * cU2 * cos(lam) AS c_sig FROM {prev})),
u_{prev} AS (
  SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE c_sig - 2 * sU1 * sU2 / c2a END AS c2sm
  FROM (SELECT *, 1 - s_alpha * s_alpha AS c2a FROM t_{prev}))"""

    for k in range(iterations):
        prev = f"g{k}"
        parts.append(terms(prev))
        parts.append(f"""g{k + 1} AS (
  SELECT {carry}, lat1, lon2, L, sU1, cU1, sU2, cU2,
    L + (1 - C) * {f} * s_alpha * (sig + C * s_sig * (c2sm + C * c_sig * (-1 + 2 * c2sm * c2sm))) AS lam
  FROM (SELECT *, {f} / 16 * c2a * (4 + {f} * (4 - 3 * c2a)) AS C FROM u_{prev}))""")
    last = f"g{iterations}"
    parts.append(terms(last))
    parts.append(f"""geo AS (
  SELECT {carry}, CASE WHEN lat1 IS NULL OR lon2 IS NULL THEN NULL WHEN s_sig = 0 THEN 0.0 ELSE
    {WGS84_B!r} * A * (sig - B * s_sig * (c2sm + B / 4 * (c_sig * (-1 + 2 * c2sm * c2sm)
      - B / 6 * c2sm * (-3 + 4 * s_sig * s_sig) * (-3 + 4 * c2sm * c2sm)))) / {METRES_PER_MILE!r} END AS dist
  FROM (SELECT *, 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2))) AS A,
               u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2))) AS B
        FROM (SELECT *, c2a * {e2} AS u2 FROM u_{last})))""")
    return ",\n".join(parts)


# Deduplicated, keyed, ordered reports of journeys with at least two reports.
PREPROCESS_LOCATIONS_SQL = """
WITH h AS (
  SELECT *, date_trunc('hour', timezone('UTC', origin_aimed_departure_time)) AS hour_utc
  FROM bus_location),
d AS (
  SELECT * FROM h QUALIFY row_number() OVER (
    PARTITION BY hour_utc, timestamp, line_ref, direction_ref, vehicle_lat, vehicle_lon, vehicle_bearing
    ORDER BY id) = 1),
k AS (
  SELECT *,
    strftime(timezone('UTC', origin_aimed_departure_time), '%Y-%m-%d') || '_' || vehicle_journey_ref
      AS vehicle_journey_date_ref,
    operator_ref || '_' || strftime(timezone('UTC', origin_aimed_departure_time), '%Y-%m-%dT%H:%M')
      || CAST(CAST(epoch(origin_aimed_departure_time) AS BIGINT) AS VARCHAR)
      || '_' || line_ref || '_' || vehicle_journey_ref AS journey_date_line_ref
  FROM d),
j AS (
  SELECT *, count(*) OVER (PARTITION BY journey_date_line_ref) AS n_reports
  FROM k WHERE journey_date_line_ref IS NOT NULL)
SELECT id, entry_id, timestamp, line_ref, direction_ref, line_name, operator_ref, origin_ref,
  origin_name, destination_ref, destination_name, origin_aimed_departure_time, vehicle_lat,
  vehicle_lon, vehicle_bearing, vehicle_journey_ref, vehicle_ref,
  timezone('UTC', hour_utc) AS hour, vehicle_journey_date_ref, journey_date_line_ref,
  CAST(row_number() OVER (PARTITION BY journey_date_line_ref ORDER BY timestamp, id) AS INTEGER) AS seq
FROM j WHERE n_reports >= 2
"""

# Timed segments of each journey, with their geodesic distance and speed.
JOURNEY_SEGMENTS_SQL = f"""
WITH p AS ({PREPROCESS_LOCATIONS_SQL}),
q AS (
  SELECT *, lag(timestamp) OVER w AS prev_ts, lag(vehicle_lat) OVER w AS prev_lat,
    lag(vehicle_lon) OVER w AS prev_lon
  FROM p WINDOW w AS (PARTITION BY journey_date_line_ref ORDER BY seq)),
s AS (
  SELECT journey_date_line_ref, seq,
    (epoch_us(timestamp) - epoch_us(prev_ts)) / 3.6e9 AS time,
    prev_lat AS lat1, prev_lon AS lon1, vehicle_lat AS lat2, vehicle_lon AS lon2
  FROM q WHERE seq >= 2 AND timestamp <> prev_ts),
{_vincenty_ctes("s", "journey_date_line_ref, seq, time")}
SELECT journey_date_line_ref, seq, time, dist, dist / time AS speed FROM geo
"""

# One row per journey with a timed segment: first report's columns and 14 statistics.
JOURNEY_SUMMARIES_SQL = f"""
WITH p AS ({PREPROCESS_LOCATIONS_SQL}),
seg AS ({JOURNEY_SEGMENTS_SQL}),
stats AS (
  SELECT journey_date_line_ref,
    count(*) FILTER (WHERE speed < 1.0) AS num_points_stationary,
    count(*) AS num_points,
    median(time) AS time_intv_med, sum(time) AS time_total_hrs, avg(time) AS time_intv_mean,
    min(time) AS time_intv_min, max(time) AS time_intv_max,
    sum(dist) AS dist_total_miles, median(dist) AS dist_intv_med_miles,
    avg(dist) AS dist_intv_mean_miles,
    min(speed) AS speed_min_mph, max(speed) AS speed_max_mph,
    median(speed) AS speed_med_mph, avg(speed) AS speed_mean_mph
  FROM seg GROUP BY journey_date_line_ref)
SELECT p.line_ref, p.direction_ref, p.origin_ref, p.origin_name, p.destination_ref,
  p.destination_name, p.vehicle_ref, p.vehicle_journey_date_ref, p.journey_date_line_ref, p.hour,
  stats.num_points_stationary, stats.num_points, stats.time_intv_med, stats.time_total_hrs,
  stats.time_intv_mean, stats.time_intv_min, stats.time_intv_max, stats.dist_total_miles,
  stats.dist_intv_med_miles, stats.dist_intv_mean_miles, stats.speed_min_mph,
  stats.speed_max_mph, stats.speed_med_mph, stats.speed_mean_mph
FROM stats JOIN p ON p.journey_date_line_ref = stats.journey_date_line_ref AND p.seq = 1
"""

_DEDUP = """
SELECT * FROM (SELECT *, date_trunc('hour', timezone('UTC', origin_aimed_departure_time)) AS hour_utc
               FROM bus_location)
QUALIFY row_number() OVER (
  PARTITION BY hour_utc, timestamp, line_ref, direction_ref, vehicle_lat, vehicle_lon, vehicle_bearing
  ORDER BY id) = 1"""

# Each report's departure hour.
DEPARTURE_HOUR_SQL = """
SELECT id, origin_aimed_departure_time,
  timezone('UTC', date_trunc('hour', timezone('UTC', origin_aimed_departure_time))) AS hour
FROM bus_location
"""

# 'yyyy-MM-dd_<journey ref>' per report.
VEHICLE_JOURNEY_DATE_KEY_SQL = """
SELECT id, strftime(timezone('UTC', origin_aimed_departure_time), '%Y-%m-%d') || '_'
  || vehicle_journey_ref AS vehicle_journey_date_ref
FROM bus_location
"""

# The journey key per report.
JOURNEY_KEY_SQL = """
SELECT id, operator_ref || '_' || strftime(timezone('UTC', origin_aimed_departure_time), '%Y-%m-%dT%H:%M')
  || CAST(CAST(epoch(origin_aimed_departure_time) AS BIGINT) AS VARCHAR)
  || '_' || line_ref || '_' || vehicle_journey_ref AS journey_date_line_ref
FROM bus_location
"""

# Lowest-id survivor of each group of equal reports within a departure hour.
DEDUP_REPORTS_SQL = f"""
SELECT * EXCLUDE (hour_utc), timezone('UTC', hour_utc) AS hour FROM ({_DEDUP})
"""

# Reports per journey key after duplicate removal.
JOURNEY_REPORT_COUNTS_SQL = f"""
WITH d AS ({_DEDUP}),
k AS (
  SELECT operator_ref || '_' || strftime(timezone('UTC', origin_aimed_departure_time), '%Y-%m-%dT%H:%M')
    || CAST(CAST(epoch(origin_aimed_departure_time) AS BIGINT) AS VARCHAR)
    || '_' || line_ref || '_' || vehicle_journey_ref AS journey_date_line_ref FROM d)
SELECT journey_date_line_ref, count(*) AS num_reports FROM k
WHERE journey_date_line_ref IS NOT NULL GROUP BY journey_date_line_ref
"""

# Reports kept for measuring: keyed journeys with at least two reports.
SHORT_JOURNEY_FILTER_SQL = f"""
SELECT id, journey_date_line_ref FROM ({PREPROCESS_LOCATIONS_SQL})
"""

# Position of each kept report within its journey.
REPORT_ORDERING_SQL = f"""
SELECT id, journey_date_line_ref, timestamp, seq FROM ({PREPROCESS_LOCATIONS_SQL})
"""

_PAIRS = f"""
SELECT journey_date_line_ref, seq, lag(id) OVER w AS prev_id, id,
  lag(timestamp) OVER w AS prev_timestamp, timestamp,
  lag(vehicle_lat) OVER w AS prev_lat, lag(vehicle_lon) OVER w AS prev_lon,
  vehicle_lat AS lat, vehicle_lon AS lon
FROM ({PREPROCESS_LOCATIONS_SQL})
WINDOW w AS (PARTITION BY journey_date_line_ref ORDER BY seq)"""

# Each kept report beside the one before it, zero-time pairs included.
CONSECUTIVE_PAIRS_SQL = f"""
SELECT * FROM ({_PAIRS}) WHERE seq >= 2
"""

# Pairs with elapsed time, in hours.
ZERO_DURATION_FILTER_SQL = f"""
SELECT journey_date_line_ref, seq, prev_id, id,
  (epoch_us(timestamp) - epoch_us(prev_timestamp)) / 3.6e9 AS time_hrs
FROM ({_PAIRS}) WHERE seq >= 2 AND timestamp <> prev_timestamp
"""

# Geodesic miles of every consecutive pair.
SEGMENT_DISTANCE_SQL = f"""
WITH s AS (
  SELECT journey_date_line_ref, seq, prev_lat AS lat1, prev_lon AS lon1, lat AS lat2, lon AS lon2
  FROM ({_PAIRS}) WHERE seq >= 2),
{_vincenty_ctes("s", "journey_date_line_ref, seq")}
SELECT journey_date_line_ref, seq, dist AS dist_miles FROM geo
"""

# Segment time, distance, speed and the stationary flag.
SEGMENT_SPEED_SQL = f"""
SELECT journey_date_line_ref, seq, time AS time_hrs, dist AS dist_miles, speed AS speed_mph,
  speed < 1.0 AS stationary
FROM ({JOURNEY_SEGMENTS_SQL})
"""

# Stationary and total segment counts per journey.
STATIONARY_COUNTS_SQL = f"""
SELECT journey_date_line_ref, count(*) FILTER (WHERE speed < 1.0) AS num_points_stationary,
  count(*) AS num_points
FROM ({JOURNEY_SEGMENTS_SQL}) GROUP BY journey_date_line_ref
"""

# The fourteen statistics per journey.
JOURNEY_STATS_SQL = f"""
SELECT journey_date_line_ref,
  count(*) FILTER (WHERE speed < 1.0) AS num_points_stationary, count(*) AS num_points,
  sum(time) AS time_total_hrs, median(time) AS time_intv_med, avg(time) AS time_intv_mean,
  min(time) AS time_intv_min, max(time) AS time_intv_max,
  sum(dist) AS dist_total_miles, median(dist) AS dist_intv_med_miles, avg(dist) AS dist_intv_mean_miles,
  min(speed) AS speed_min_mph, max(speed) AS speed_max_mph, median(speed) AS speed_med_mph,
  avg(speed) AS speed_mean_mph
FROM ({JOURNEY_SEGMENTS_SQL}) GROUP BY journey_date_line_ref
"""

# Descriptive columns from each journey's first kept report.
JOURNEY_METADATA_SQL = f"""
SELECT journey_date_line_ref, line_ref, direction_ref, origin_ref, origin_name, destination_ref,
  destination_name, hour, vehicle_journey_date_ref, vehicle_ref
FROM ({PREPROCESS_LOCATIONS_SQL}) WHERE seq = 1
"""
