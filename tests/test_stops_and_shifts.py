"""Standing places and shifts against plain comparisons of all reports, and forecasts against the truth."""

import collections
import datetime as dt
import os
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.geodesic import vincenty_miles
from fleetpulse.operators import journeys as journeys_module
from fleetpulse.operators import stop_places as stop_places_module
from fleetpulse.operators.arrivals import arrival_forecast, remaining_minutes
from fleetpulse.operators.journeys import (DEPARTURE, KEY, dedup_reports, journey_segments, preprocess_locations,
                                           with_departure_hour, with_journey_keys)
from fleetpulse.operators.service_quality import located_reports
from fleetpulse.operators.stop_places import stop_places
from fleetpulse.plans import runs
from fleetpulse.streaming import shifts

FIRST_DATE = dt.date(2024, 3, 25)
LINE = ["operator_ref", "line_ref", "direction_ref"]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    root = os.environ.get("TEST_DATA_DIR", "")
    path = os.path.join(root, request.param)
    if not root or not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return path


def places_by_all_pairs(locations):
    located = located_reports(locations)
    line_of = {r[KEY]: tuple(r[c] for c in LINE) for r in preprocess_locations(located).where("seq = 1").collect()}
    journeys = collections.Counter(line_of.values())
    standing = collections.defaultdict(list)
    for r in journey_segments(located).where("speed < 1").collect():
        standing[line_of[r[KEY]]].append((r.prev_id, r[KEY], r.prev_lat, r.prev_lon))
    places = {}
    for line, reports in standing.items():
        lat, lon = (np.array([r[i] for r in reports]) for i in (2, 3))
        near = np.array([vincenty_miles(np.full(len(lat), a), np.full(len(lat), b), lat, lon)[0] * 1609.344 <= 50 for a, b in zip(lat, lon)])
        met = [len({reports[j][1] for j in np.flatnonzero(row)}) for row in near]
        open_ = {i for i, n in enumerate(met) if n >= 3 and 5 * n >= journeys[line]}
        while open_:
            place, edge = set(), [open_.pop()]
            while edge:
                i = edge.pop()
                place.add(i)
                found = open_ & set(np.flatnonzero(near[i]).tolist())
                open_ -= found
                edge += found
            places[min(reports[i][0] for i in place)] = (*line, len(place), len({reports[i][1] for i in place}),
                                                         round(lat[list(place)].mean(), 9), round(lon[list(place)].mean(), 9))
    return places


def places(locations):
    return {r.place_id: (*r[1:6], round(r.lat, 9), round(r.lon, 9)) for r in stop_places(locations).collect()}


def test_places_match_all_pairs(spark, folder):
    assert places(runs.locations(spark, folder)) == places_by_all_pairs(runs.locations(spark, folder))


def made_reports(spark, rows):
    """Made-up reports: (journey, minute, latitude, longitude)."""
    day = dt.datetime(2024, 3, 4, 8)
    full = [dict.fromkeys(runs.LOCATION_NAMES) | {
        "id": i, "operator_ref": "A", "line_ref": "1", DEPARTURE: day, "vehicle_journey_ref": str(journey), "vehicle_ref": f"bus{journey}",
        "timestamp": day + dt.timedelta(minutes=minute, seconds=journey), "vehicle_lat": lat, "vehicle_lon": lon}
        for i, (journey, minute, lat, lon) in enumerate(rows)]
    return spark.createDataFrame(full, runs.LOCATION_DDL)


def test_chains_of_standing_buses_make_one_place(spark):
    """Twelve buses creep along a street of 400 m, where the day changes and at the equator; others stand alone."""
    rng = np.random.default_rng(5)
    rows = []
    for journey in range(12):
        for minute in range(0, 400, 20):
            lon = 179.998 + minute * 1e-5 + rng.normal() * 5e-5
            rows.append((journey, minute, rng.normal() * 5e-5, lon - 360 if lon > 180 else lon))
        rows += [(journey, 500 + 10 * i, 10.0 + journey, 0.0) for i in range(3)]
    made = made_reports(spark, rows)
    want = places_by_all_pairs(made)
    assert places(made) == want and max(p[3] for p in want.values()) > 100
    assert places(made.limit(0)) == {}


def test_forecasts_beat_the_median(spark, folder):
    locations = runs.locations(spark, folder)
    got = {r.id: r for r in runs.run_arrival_forecast(spark, folder).collect()}
    journeys = collections.defaultdict(list)
    for r in preprocess_locations(located_reports(locations)).collect():
        journeys[r[KEY]].append(r)
    learnt, errors, plain = [], [], []
    for late in (False, True):
        for reports in journeys.values():
            if (reports[0][DEPARTURE].date() >= FIRST_DATE) == late:
                end = max(r.timestamp for r in reports)
                rest = {r.id: (end - r.timestamp).total_seconds() / 60 for r in reports}
                if late:
                    assert all(got[i][KEY] == reports[0][KEY] and got[i].forecast_min >= 0 for i in rest)
                    errors += [abs(got[i].forecast_min - x) for i, x in rest.items()]
                    plain += [abs(usual - x) for x in rest.values()]
                else:
                    learnt += rest.values()
        usual = statistics.median(learnt) if learnt else None
    assert len(got) == len(errors)
    if sum(j[0][DEPARTURE].date() >= FIRST_DATE for j in journeys.values()) >= 50:
        assert np.mean(errors) <= 0.9 * np.mean(plain)


def test_forecasts_do_not_look_ahead(spark, sf0001):
    locations = runs.locations(spark, sf0001)
    learned = remaining_minutes(locations, FIRST_DATE)
    so_far = locations.where("timestamp < '2024-03-28 12:00:00'")
    known = {r.id: r.forecast_min for r in arrival_forecast(locations, learned, FIRST_DATE).collect()}
    early = {r.id: r.forecast_min for r in arrival_forecast(so_far, learned, FIRST_DATE).collect()}
    assert early and early.items() <= known.items()
    assert arrival_forecast(locations, remaining_minutes(locations.limit(0), FIRST_DATE), FIRST_DATE).count() == 0


def shifts_one_by_one(locations):
    vehicles = collections.defaultdict(list)
    for r in with_journey_keys(dedup_reports(with_departure_hour(locations))).where(
            "timestamp is not null and operator_ref is not null and vehicle_ref is not null").collect():
        vehicles[r.operator_ref, r.vehicle_ref].append((r.timestamp, r[KEY]))
    found = set()
    for vehicle, reports in vehicles.items():
        reports.sort(key=lambda r: r[0])
        start = 0
        for i in range(1, len(reports) + 1):
            if i == len(reports) or reports[i][0] - reports[i - 1][0] > dt.timedelta(minutes=30):
                found.add((*vehicle, reports[start][0], reports[i - 1][0], i - start, len({k for _, k in reports[start:i]} - {None})))
                start = i
    return found


def test_shifts_match_the_whole_table(spark, folder):
    assert {tuple(r) for r in runs.run_vehicle_shifts(spark, folder).collect()} == shifts_one_by_one(runs.locations(spark, folder))


def test_late_reports_and_restarts_revise_shifts(spark, sf0001, workdir):
    """Reports land in five files in random order; the stream stops in between and a batch is repeated."""
    locations = runs.locations(spark, sf0001)
    parts = locations.withColumn("part", (locations.id * 7919) % 5).persist()
    path = f"{workdir}/shifts"
    for part in range(5):
        parts.where(f"part = {part}").drop("part").coalesce(1).write.mode("append").parquet(f"{workdir}/landed")
        if part in (1, 4):
            shifts.start_shifts(spark, f"{workdir}/landed", path, available_now=True, max_files_per_trigger=1).awaitTermination()
            so_far = parts.where(f"part <= {part}").drop("part")
            assert {tuple(r) for r in shifts.vehicle_shifts(spark, path).collect()} == shifts_one_by_one(so_far)
    shifts.update_shifts(spark, spark.read.parquet(f"{workdir}/landed").where("id % 5 = 0"), 5, path)
    once = shifts.vehicle_shifts(spark, path).collect()
    shifts.update_shifts(spark, spark.read.parquet(f"{workdir}/landed").where("id % 5 = 0"), 5, path)
    assert sorted(once) == sorted(shifts.vehicle_shifts(spark, path).collect())
    assert {tuple(r) for r in once} == shifts_one_by_one(locations)


def test_blocks_spare_cubes_without_losing_one(spark):
    """Made-up cubes: a crowd, and many that stand alone."""
    number = lambda x, y, z: sum((a + (1 << 18)) << shift for a, shift in ((x, 38), (y, 19), (z, 0)))
    crowd = [(x, y, -3) for x in range(-4, 1) for y in range(7, 12)]
    alone = [(40 * i, 100 - 40 * i, 50) for i in range(1, 200)]
    cubes = spark.createDataFrame([("L", number(*c), 1, 25) for c in crowd + alone], "line string, cube long, here long, journeys long")
    got = {r.cube for r in stop_places_module._hopeful_cubes(cubes, lambda near: near >= 9).collect()}
    near = {number(*c) for c in crowd if sum(max(abs(a - b) for a, b in zip(c, d)) <= 2 for d in crowd) >= 9}
    assert near <= got <= {number(*c) for c in crowd}


def test_tasks_of_shifts_do_not_grow(spark, monkeypatch):
    """Made-up reports, a third of them copies of a single one: more reports make more tasks, not larger ones."""
    monkeypatch.setattr(journeys_module, "REPORTS_A_TASK", 100)
    rows = [(i % 40, i // 40, 50.0, 1.0) for i in range(4000)] + [(0, 0, 50.0, 1.0)] * 2000
    reports = (made_reports(spark, rows).transform(with_departure_hour).transform(with_journey_keys)
               .withColumn("report_date", F.to_date("timestamp")))
    monkeypatch.setattr(shifts, "spread", lambda df, *args: steps.append(journeys_module.spread(df, *args)) or steps[-1])
    steps = []
    spells = shifts.daily_spells(reports)
    assert sum(r.num_reports for r in spells.collect()) == 4000
    assert [step.rdd.getNumPartitions() for step in steps] == [60, 60, 60]
    assert max(r["count"] for r in steps[0].groupBy(F.spark_partition_id()).count().collect()) < 600
