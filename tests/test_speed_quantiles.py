"""Speed quantiles from stored sketches against the ranks among all speeds."""

import collections
import datetime as dt
import os

import pytest

from fleetpulse.operators import speed_quantiles
from fleetpulse.operators.journeys import KEY, journey_segments, preprocess_locations
from fleetpulse.operators.service_quality import located_reports
from fleetpulse.plans import runs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranks_are_within_a_hundredth(spark, folder):
    path = os.path.join(os.environ.get("TEST_DATA_DIR", ""), folder)
    if not os.path.exists(path):
        pytest.skip(f"no {folder} tables")
    locations = runs.locations(spark, path)
    first = {r[KEY]: r for r in preprocess_locations(located_reports(locations)).where("seq = 1").collect()}
    speeds = collections.defaultdict(list)
    last = dt.date(2024, 3, 30)
    for r in journey_segments(located_reports(locations)).select(KEY, "speed").collect():
        trip = first[r[KEY]]
        for days in (7, 30):
            if last - dt.timedelta(days=days) < trip.origin_aimed_departure_time.date() <= last:
                speeds[days, trip.operator_ref, trip.line_ref, trip.direction_ref].append(r.speed)
    rows = runs.run_speed_quantiles(spark, path).collect()
    assert len(rows) == len(speeds)
    for r in rows:
        values = sorted(speeds[tuple(r[:4])])
        n = len(values)
        assert r.num_segments == n and r.speed_p10_mph <= r.speed_p50_mph <= r.speed_p90_mph
        for speed, p in ((r.speed_p10_mph, 0.1), (r.speed_p50_mph, 0.5), (r.speed_p90_mph, 0.9)):
            ranks = [i for i, v in enumerate(values, 1) if v == speed]
            assert ranks and min(abs(rank - p * n) for rank in ranks) <= max(1, 0.01 * n)


def test_a_day_is_stored_again_by_itself(spark, sf0001, workdir):
    locations, path = runs.locations(spark, sf0001), os.path.join(workdir, "speeds")
    speed_quantiles.store_daily_speeds(locations, path)
    before = {tuple(r[:3]) + (r.departure_date,): r.num_segments for r in spark.read.parquet(path).drop("speeds").select(
        *speed_quantiles.LINE, "departure_date", "num_segments").collect()}
    day = "to_date(origin_aimed_departure_time) = date'2024-03-10'"
    speed_quantiles.store_daily_speeds(locations.where(day), path)
    after = {tuple(r[:3]) + (r.departure_date,): r.num_segments for r in spark.read.parquet(path).drop("speeds").select(
        *speed_quantiles.LINE, "departure_date", "num_segments").collect()}
    assert before == after
