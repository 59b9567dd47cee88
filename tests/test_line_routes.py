"""Typical paths of lines against a comparison of every two journeys."""

import collections
import os

import numpy as np
import pytest

from fleetpulse.functions.geodesic import vincenty_miles
from fleetpulse.operators import line_routes as routes_module
from fleetpulse.operators.journeys import KEY, preprocess_locations
from fleetpulse.operators.line_routes import line_routes
from fleetpulse.operators.service_quality import located_reports
from fleetpulse.operators.tracks import smoothed_tracks
from fleetpulse.plans import runs
from tests.test_stops_and_shifts import LINE, made_reports


def mean_miles(track, other):
    """Average distance of a track's reports to the other's nearest one."""
    a, b = np.repeat(track, len(other), axis=0), np.tile(other, (len(track), 1))
    return vincenty_miles(a[:, 0], a[:, 1], b[:, 0], b[:, 1])[0].reshape(len(track), -1).min(axis=1).mean()


def check_routes(locations):
    """Every line has one whole route, and its journey is central enough; returns the journeys shown."""
    prepared = preprocess_locations(located_reports(locations)).collect()
    jumps = {r.id for r in smoothed_tracks(locations).where("is_jump").collect()}
    line_of = {r[KEY]: tuple(r[c] for c in LINE) for r in prepared if r.seq == 1}
    lines = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in sorted(prepared, key=lambda r: r.seq):
        if r.id not in jumps:
            lines[line_of[r[KEY]]][r[KEY]].append((r.id, r.vehicle_lat, r.vehicle_lon))
    routes = collections.defaultdict(list)
    for r in sorted(line_routes(locations).collect(), key=lambda r: r.point_no):
        routes[tuple(r[c] for c in LINE)].append(r)
    assert routes.keys() == lines.keys()
    for line, route in routes.items():
        shown, journeys = route[0][KEY], lines[line]
        assert [(r.point_no, r[KEY], r.id, r.vehicle_lat, r.vehicle_lon) for r in route] == [
            (i, shown, *report) for i, report in enumerate(journeys[shown], 1)]
        tracks = [np.array(j)[:, 1:] for j in journeys.values()]
        one_way = np.array([[mean_miles(a, b) for b in tracks] for a in tracks])
        costs = ((one_way + one_way.T) / 2).sum(axis=1) / max(len(tracks) - 1, 1)
        assert costs[list(journeys).index(shown)] <= 1.1 * costs.min() + 0.001
    return {line: route[0][KEY] for line, route in routes.items()}


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_routes_are_central(spark, name):
    folder = os.path.join(os.environ.get("TEST_DATA_DIR", ""), name)
    if not os.environ.get("TEST_DATA_DIR") or not os.path.exists(folder):
        pytest.skip(f"no {name} tables")
    assert check_routes(runs.locations(spark, folder))


def test_detours_do_not_change_the_path(spark):
    """Made-up buses drive the same street within a few metres; every fourth one takes a detour."""
    rng = np.random.default_rng(3)
    rows = [(journey, minute, 53.4 + minute * 0.002 + rng.normal() * 1e-5,
             -2.9 + (0.02 if journey % 4 == 0 and 10 < minute < 20 else 0.0) + rng.normal() * 1e-5)
            for journey in range(80) for minute in range(30)]
    made = made_reports(spark, rows)
    (shown,) = check_routes(made).values()
    assert int(shown.rsplit("_", 1)[1]) % 4 != 0
    assert line_routes(made.limit(0)).count() == 0


def test_equal_and_single_journeys(spark):
    same = [(journey, minute, 10.0 + minute * 0.001, 0.0) for journey in range(3) for minute in range(5)]
    assert len(check_routes(made_reports(spark, same))) == 1
    assert len(check_routes(made_reports(spark, same[:5]))) == 1


def spread_out(spark, journeys, metres):
    """Made-up tracks in a plane, with their mean distances to each other: parallel streets of random spacing."""
    rng = np.random.default_rng(7)
    tracks = [np.stack([np.arange(20) * 300.0 + rng.normal() * 50, np.full(20, rng.normal() * metres), np.full(20, 6.3e6)], axis=1)
              for _ in range(journeys)]
    one_way = np.array([[np.sqrt(((a[:, None] - b) ** 2).sum(axis=2)).min(axis=1).mean() for b in tracks] for a in tracks])
    rows = [("L", f"j{i}", [tuple(map(float, p)) for p in track]) for i, track in enumerate(tracks)]
    made = spark.createDataFrame(rows, f"line string, {KEY} string, track array<struct<x:double,y:double,z:double>>")
    return made, (one_way + one_way.T).sum(axis=1) / 2 / (journeys - 1)


@pytest.mark.parametrize("width", [400.0, 60.0])
def test_costs_are_within_their_error(spark, width):
    made, costs = spread_out(spark, 30, 500.0)
    lines = spark.createDataFrame([("L", 30, width)], "line string, journeys long, width double")
    for r in routes_module.journey_costs(made, lines).collect():
        assert abs(r.cost - costs[int(r[KEY][1:])]) <= r.error + 0.01 and r.error < width


def test_cubes_are_only_as_small_as_needed(spark, monkeypatch):
    """Journeys that are hundreds of metres apart need no cubes of a few metres, whose number grows with the journeys."""
    made, costs = spread_out(spark, 30, 1000.0)
    widths, journey_costs = [], routes_module.journey_costs

    def noted(tracks, lines):
        widths.extend(r.width for r in lines.collect())
        return journey_costs(tracks, lines)

    monkeypatch.setattr(routes_module, "journey_costs", noted)
    (chosen,) = routes_module.central_journeys(made).collect()
    assert costs[int(chosen[KEY][1:])] <= 1.1 * costs.min() + 1.6
    assert min(widths) >= 0.1 * costs.min()
