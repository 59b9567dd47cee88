"""Jumps, bunched buses and joint journeys against comparisons of all pairs."""

import collections
import itertools
import os
import random

import numpy as np
import pytest

from fleetpulse.functions.geodesic import vincenty_miles
from fleetpulse.operators import tracks
from fleetpulse.operators.journeys import KEY, preprocess_locations
from fleetpulse.operators.service_quality import journey_departures, located_reports
from fleetpulse.plans import runs


def miles(a, b):
    return float(vincenty_miles([a[0]], [a[1]], [b[0]], [b[1]])[0][0])


def prepared(locations):
    """Prepared reports of each journey, in order."""
    journeys = collections.defaultdict(list)
    for r in preprocess_locations(located_reports(locations)).orderBy(KEY, "seq").collect():
        journeys[r[KEY]].append(r)
    return journeys


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    root = os.environ.get("TEST_DATA_DIR", "")
    path = os.path.join(root, request.param)
    if not root or not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_the_largest_set_matches_all_subsets():
    rng = random.Random(8)
    for _ in range(150):
        n = rng.randrange(1, 9)
        hours = np.cumsum([rng.choice([0, 0.01, 0.02]) for _ in range(n)])
        lat = np.array([53 + rng.choice([0, 0.005, 0.01, 0.03, 0.5]) for _ in range(n)])
        lon = np.zeros(n)
        agree = lambda i, j: miles((lat[i], 0), (lat[j], 0)) <= 100 * (hours[j] - hours[i])
        for size in range(n, 0, -1):
            sets = [s for s in itertools.combinations(range(n), size) if all(agree(i, j) for i, j in itertools.combinations(s, 2))]
            if sets:
                break
        assert tuple(np.flatnonzero(tracks.largest_agreeing_set(hours, lat, lon))) == min(sets)


def test_jumps_leave_and_the_way_is_measured_without_them(spark, folder):
    journeys = prepared(runs.locations(spark, folder))
    got = {r.id: r for r in tracks.smoothed_tracks(runs.locations(spark, folder)).collect()}
    assert len(got) == sum(map(len, journeys.values()))
    for key, reports in journeys.items():
        kept = [r for r in reports if not got[r.id].is_jump]
        assert kept and all(got[r.id][KEY] == key and got[r.id].seq == r.seq for r in reports)
        assert all(got[r.id].dist_miles is None and got[r.id].speed_mph is None for r in reports if got[r.id].is_jump or r is kept[0])
        for a, b in zip(kept, kept[1:]):
            way = miles((a.vehicle_lat, a.vehicle_lon), (b.vehicle_lat, b.vehicle_lon))
            hours = (b.timestamp - a.timestamp).total_seconds() / 3600
            assert way <= 100 * hours and got[b.id].dist_miles == pytest.approx(way, abs=1e-12)
            assert got[b.id].speed_mph == (pytest.approx(way / hours) if hours else None)
        steps = zip(reports, reports[1:])
        if all(miles((a.vehicle_lat, a.vehicle_lon), (b.vehicle_lat, b.vehicle_lon)) <= 100 * (b.timestamp - a.timestamp).total_seconds() / 3600
               for a, b in steps):
            assert kept == reports


def every_meeting(locations):
    """Pairs of journeys with a moment, by comparing all reports of a line."""
    jumps = {r.id for r in tracks.smoothed_tracks(locations).where("is_jump").collect()}
    journeys = prepared(locations)
    lines = collections.defaultdict(list)
    for d in journey_departures(locations).collect():
        for r in journeys[d[KEY]]:
            if r.timestamp >= d.left_at and r.id not in jumps and r.vehicle_ref is not None:
                lines[d.operator_ref, d.line_ref, d.direction_ref].append((r.timestamp, d[KEY], r))
    met = collections.defaultdict(list)
    for line, reports in lines.items():
        reports.sort(key=lambda x: (x[0], x[2].id))
        for i, (at, a, r) in enumerate(reports):
            for later, b, s in reports[i + 1:]:
                if (later - at).total_seconds() > 30:
                    break
                if a != b and r.vehicle_ref != s.vehicle_ref:
                    metres = miles((r.vehicle_lat, r.vehicle_lon), (s.vehicle_lat, s.vehicle_lon)) * 1609.344
                    if metres <= 200:
                        met[*sorted((a, b), key=str.encode), *line].append((metres, at, later))
    return {k: (len(v), min(m[1] for m in v), max(m[2] for m in v), round(min(m[0] for m in v), 6)) for k, v in met.items()}


def test_bunched_buses_match_all_pairs(spark, folder):
    locations = runs.locations(spark, folder)
    got = {tuple(r[:5]): (r.num_moments, r.first_at, r.last_at, round(r.closest_m, 6)) for r in tracks.bus_bunching(locations).collect()}
    assert got == every_meeting(locations)


def test_buses_meet_across_slots(spark, folder):
    """Two made-up buses that follow each other over every border of time and place."""
    template = runs.locations(spark, folder).where("timestamp is not null and line_ref is not null and vehicle_journey_ref is not null "
                                                   "and origin_aimed_departure_time is not null and operator_ref is not null").first()
    rows = []
    for bus in range(2):
        for i in range(60):
            rows.append(template.asDict() | {
                "id": 100 * bus + i, "vehicle_ref": f"bus{bus}", "vehicle_journey_ref": f"made-up-{bus}", "vehicle_bearing": None,
                "timestamp": template.timestamp.replace(microsecond=0) + i * (runs.dt.timedelta(seconds=17)) + bus * runs.dt.timedelta(seconds=11),
                "vehicle_lat": -0.02 + i * 0.0013 - bus * 0.0008, "vehicle_lon": 179.9999})
    made = spark.createDataFrame(rows, runs.locations(spark, folder).schema)
    want = every_meeting(made)
    got = {tuple(r[:5]): (r.num_moments, r.first_at, r.last_at, round(r.closest_m, 6)) for r in tracks.bus_bunching(made).collect()}
    assert got == want and list(want.values())[0][0] > 50


def test_joint_journeys_match_all_pairs(spark, folder):
    own, partners = runs.locations(spark, folder), runs.partner_locations(spark, folder)
    mine, theirs = prepared(own), prepared(partners)
    by_trip = collections.defaultdict(list)
    for key, reports in mine.items():
        by_trip[reports[0].line_ref, reports[0].origin_aimed_departure_time].append(key)
    want = set()
    for partner, reports in theirs.items():
        for key in by_trip[reports[0].line_ref, reports[0].origin_aimed_departure_time]:
            matched = 0
            for r in reports:
                apart = lambda s: abs((s.timestamp - r.timestamp).total_seconds())
                least = min(map(apart, mine[key]))
                if least <= 60:
                    matched += min(miles((s.vehicle_lat, s.vehicle_lon), (r.vehicle_lat, r.vehicle_lon))
                                   for s in mine[key] if apart(s) == least) * 1609.344 <= 200
            if 2 * matched >= len(reports):
                want.add((key, partner, mine[key][0].operator_ref, reports[0].operator_ref, len(reports), matched))
    assert {tuple(r) for r in tracks.joint_journeys(own, partners).collect()} == want
    assert want or "odd" in folder


def test_few_exact_distances_are_needed(monkeypatch):
    """A made-up track of 2,000 reports, 20 of which jump away."""
    measured = []
    exact = tracks.vincenty_miles
    monkeypatch.setattr(tracks, "vincenty_miles", lambda *points: measured.append(len(points[0])) or exact(*points))
    lat = 53 + np.arange(2000) * 1e-4
    lat[50::100] += 1
    kept = tracks.largest_agreeing_set(np.arange(2000) / 360, lat, np.full(2000, -2.9))
    assert list(np.flatnonzero(~kept)) == list(range(50, 2000, 100)) and sum(measured) < 100
