import datetime as dt
import json
import os

import pytest

from fleetpulse.operators import hour_stats, report_sql
from tests.compare import assert_same_rows, duckdb_frame


def _summaries(spark, hours):
    rows = [(i, "1", "INBOUND", f"K{i}", h, 1, 0.5, 10.0, 9.0) for i, h in enumerate(hours)]
    return spark.createDataFrame(rows, "id long, line_ref string, direction_ref string, "
                                 "journey_date_line_ref string, hour timestamp, "
                                 "num_points_stationary long, time_total_hrs double, "
                                 "speed_mean_mph double, speed_med_mph double")


@pytest.mark.parametrize("name,build,key", [
    ("HOUR_STATS_SQL", lambda s: hour_stats.hour_stats(s), ["direction_ref", "hour"]),
    ("HOUR_METADATA_SQL", lambda s: hour_stats.hour_metadata(s), ["direction_ref", "hour"]),
])
def test_against_reference_sql(spark, sf001, name, build, key):
    path = os.path.join(sf001, "journey_summary.parquet")
    expected = duckdb_frame(getattr(report_sql, name), {"journey_summary": path})
    assert_same_rows(build(spark.read.parquet(path)), expected, key)


def test_as_written_swaps_total_time(spark, sf001):
    s = spark.read.parquet(os.path.join(sf001, "journey_summary.parquet"))
    fixed = {(r.direction_ref, r.hour): r for r in hour_stats.hour_stats(s).collect()}
    old = {(r.direction_ref, r.hour): r for r in hour_stats.hour_stats(s, as_written=True).collect()}
    for k, r in old.items():
        f = fixed[k]
        assert r.time_total_min_hrs == f.time_total_max_hrs
        assert r.time_total_max_hrs == f.time_total_min_hrs
        assert r.time_total_med_hrs == pytest.approx(f.time_total_mean_hrs)
