"""Every query that has reference SQL, compared with DuckDB over the same tables."""

import os

import pytest

from fleetpulse.operators import journey_sql, report_sql, service_quality_sql
from fleetpulse.plans import runs
from fleetpulse.sources import history_sql
from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_root

J = ["journey_date_line_ref"]
JS = ["journey_date_line_ref", "seq"]
CASES = [
    ("operator_filter", history_sql.OPERATOR_FILTER_SQL, ["id"]),
    ("location_range_scan", history_sql.LOCATION_RANGE_SCAN_SQL, ["id"]),
    ("direction_recode", history_sql.DIRECTION_RECODE_SQL, ["id"]),
    ("departure_bounds", history_sql.DEPARTURE_BOUNDS_SQL, ["first_departure"]),
    ("complete_departure_days", history_sql.COMPLETE_DEPARTURE_DAYS_SQL, ["departure_date"]),
    ("departure_hour", journey_sql.DEPARTURE_HOUR_SQL, ["id"]),
    ("vehicle_journey_date_key", journey_sql.VEHICLE_JOURNEY_DATE_KEY_SQL, ["id"]),
    ("journey_key", journey_sql.JOURNEY_KEY_SQL, ["id"]),
    ("dedup_reports", journey_sql.DEDUP_REPORTS_SQL, ["id"]),
    ("journey_report_counts", journey_sql.JOURNEY_REPORT_COUNTS_SQL, J),
    ("short_journey_filter", journey_sql.SHORT_JOURNEY_FILTER_SQL, ["id"]),
    ("preprocess_locations", journey_sql.PREPROCESS_LOCATIONS_SQL, ["id"]),
    ("report_ordering", journey_sql.REPORT_ORDERING_SQL, ["id"]),
    ("consecutive_pairs", journey_sql.CONSECUTIVE_PAIRS_SQL, JS),
    ("zero_duration_filter", journey_sql.ZERO_DURATION_FILTER_SQL, JS),
    ("segment_distance", journey_sql.SEGMENT_DISTANCE_SQL, JS),
    ("journey_segments", journey_sql.JOURNEY_SEGMENTS_SQL, JS),
    ("segment_speed", journey_sql.SEGMENT_SPEED_SQL, JS),
    ("stationary_counts", journey_sql.STATIONARY_COUNTS_SQL, J),
    ("journey_stats", journey_sql.JOURNEY_STATS_SQL, J),
    ("journey_metadata", journey_sql.JOURNEY_METADATA_SQL, J),
    ("journey_summaries", journey_sql.JOURNEY_SUMMARIES_SQL, J),
    ("trailing_window_filter", report_sql.TRAILING_WINDOW_SQL, ["id"]),
    ("detailed_report", report_sql.DETAILED_REPORT_SQL, ["hour", "line_ref", "direction_ref"]),
    ("hour_of_day_report", report_sql.HOUR_OF_DAY_REPORT_SQL, ["hour_num", "line_ref", "direction_ref"]),
    ("hour_stats", report_sql.HOUR_STATS_SQL, ["direction_ref", "hour"]),
    ("hour_metadata", report_sql.HOUR_METADATA_SQL, ["direction_ref", "hour"]),
    ("hour_summaries", report_sql.HOUR_SUMMARIES_SQL, ["direction_ref", "hour"]),
    ("hour_summaries_as_written", report_sql.HOUR_SUMMARIES_AS_WRITTEN_SQL, ["direction_ref", "hour"]),
    ("departure_punctuality", service_quality_sql.DEPARTURE_PUNCTUALITY_SQL,
     ["operator_ref", "line_ref", "direction_ref", "hour_num"]),
    ("excess_waiting_time", service_quality_sql.EXCESS_WAITING_TIME_SQL,
     ["operator_ref", "line_ref", "direction_ref", "origin_ref", "departure_date"]),
    ("speed_map", service_quality_sql.SPEED_MAP_SQL, ["lat_cell", "lon_cell", "hour_num"]),
    ("late_report_days", service_quality_sql.LATE_REPORT_DAYS_SQL, ["departure_date"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, sql, key):
    folder_path = os.path.join(data_root(), folder)
    if not os.path.isdir(folder_path):
        pytest.skip(f"no {folder} tables")
    tables = {t: os.path.join(folder_path, f"{t}.parquet")
              for t in ("bus_location", "journey_summary", "feed_polls", "summary_runs")}
    got = getattr(runs, f"run_{name}")(spark, folder_path)
    assert_same_rows(got, duckdb_frame(sql, tables), key)
