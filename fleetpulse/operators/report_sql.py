"""Reference SQL (DuckDB dialect) for the reports and hour roll-ups, as test oracles.

The report constants use the standard run's start date, 2024-03-06: the detailed
window is (2024-02-29, 2024-03-05] and the hour-of-day window (2024-02-06, 2024-03-05].
"""

from __future__ import annotations

from fleetpulse.operators.journey_sql import JOURNEY_SUMMARIES_SQL


def _window(lower: str, upper: str) -> str:
    return (f"hour > TIMESTAMPTZ '{lower} 00:00:00+00:00' "
            f"AND hour <= TIMESTAMPTZ '{upper} 00:00:00+00:00'")


def _measures() -> str:
    cols = ["count(*) AS num_journeys"]
    for m in ("num_points_stationary", "time_total_hrs", "speed_mean_mph", "speed_med_mph"):
        cols += [f"min({m}) AS {m}_min", f"max({m}) AS {m}_max", f"avg({m}) AS {m}_avg"]
    return ", ".join(cols)


# Summaries departing in the 7-day trailing window before 2024-03-06.
TRAILING_WINDOW_SQL = f"""
SELECT id, line_ref, direction_ref, journey_date_line_ref, hour, num_points_stationary,
  time_total_hrs, speed_mean_mph, speed_med_mph
FROM journey_summary WHERE {_window('2024-02-29', '2024-03-05')}
"""

# Detailed report: per departure hour, line and direction over the 7-day window.
DETAILED_REPORT_SQL = f"""
SELECT hour, line_ref, direction_ref, {_measures()}
FROM journey_summary WHERE {_window('2024-02-29', '2024-03-05')}
GROUP BY hour, line_ref, direction_ref
"""

# Hour-of-day report: per UTC hour of day, line and direction over the 30-day window.
HOUR_OF_DAY_REPORT_SQL = f"""
SELECT CAST(hour(timezone('UTC', hour)) AS INTEGER) AS hour_num, line_ref, direction_ref, {_measures()}
FROM journey_summary WHERE {_window('2024-02-06', '2024-03-05')}
GROUP BY hour_num, line_ref, direction_ref
"""


def _hour_stats_select(source: str, as_written: bool = False) -> str:
    med, lo, hi = ("avg", "max", "min") if as_written else ("median", "min", "max")
    return f"""
SELECT direction_ref, hour, count(*) AS num_journeys,
  avg(num_points_stationary) AS num_stationary_mean,
  median(num_points_stationary) AS num_stationary_med,
  min(num_points_stationary) AS num_stationary_min,
  max(num_points_stationary) AS num_stationary_max,
  avg(num_points) AS num_points_mean, median(num_points) AS num_points_med,
  max(num_points) AS num_points_max, min(num_points) AS num_points_min,
  avg(time_total_hrs) AS time_total_mean_hrs, {med}(time_total_hrs) AS time_total_med_hrs,
  {lo}(time_total_hrs) AS time_total_min_hrs, {hi}(time_total_hrs) AS time_total_max_hrs,
  avg(time_intv_mean) AS time_intv_mean, avg(time_intv_med) AS time_intv_med,
  min(time_intv_min) AS time_intv_min, max(time_intv_max) AS time_intv_max,
  avg(dist_total_miles) AS dist_total_mean_miles, median(dist_total_miles) AS dist_total_med_miles,
  min(dist_total_miles) AS dist_total_min_miles, max(dist_total_miles) AS dist_total_max_miles,
  avg(dist_intv_med_miles) AS dist_intv_med_miles, avg(dist_intv_mean_miles) AS dist_intv_mean_miles,
  min(speed_min_mph) AS speed_min_mph, max(speed_max_mph) AS speed_max_mph,
  avg(speed_med_mph) AS speed_med_mph, avg(speed_mean_mph) AS speed_mean_mph
FROM {source} WHERE direction_ref IS NOT NULL AND hour IS NOT NULL
GROUP BY direction_ref, hour"""


# 27 statistics per (direction_ref, hour) of the stored summaries.
HOUR_STATS_SQL = _hour_stats_select("journey_summary")

# Descriptive columns per (direction_ref, hour) from the journey with the smallest key.
HOUR_METADATA_SQL = """
SELECT direction_ref, hour, line_ref, origin_ref, origin_name, destination_ref,
  destination_name, vehicle_journey_date_ref, journey_date_line_ref, vehicle_ref
FROM journey_summary WHERE direction_ref IS NOT NULL AND hour IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY direction_ref, hour
                           ORDER BY journey_date_line_ref NULLS LAST) = 1
"""


def _hour_summaries(as_written: bool) -> str:
    return f"""
WITH js AS ({JOURNEY_SUMMARIES_SQL}),
meta AS (
  SELECT direction_ref, hour, line_ref, origin_ref, origin_name, destination_ref,
    destination_name, vehicle_journey_date_ref, journey_date_line_ref, vehicle_ref
  FROM js WHERE direction_ref IS NOT NULL AND hour IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY direction_ref, hour
                             ORDER BY journey_date_line_ref NULLS LAST) = 1),
st AS ({_hour_stats_select('js', as_written)})
SELECT meta.*, st.* EXCLUDE (direction_ref, hour)
FROM meta JOIN st USING (direction_ref, hour)
"""


# Hour summaries computed from the raw history, with corrected total-time formulas.
HOUR_SUMMARIES_SQL = _hour_summaries(False)
# The same with the original total-time formulas (mean as median, min and max swapped).
HOUR_SUMMARIES_AS_WRITTEN_SQL = _hour_summaries(True)
