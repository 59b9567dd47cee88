"""Tracks of buses against each other: GPS jumps, bunched buses, and journeys run jointly."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import geodesic_miles
from fleetpulse.functions.geodesic import vincenty_miles
from fleetpulse.operators.journeys import (DEPARTURE, JOURNEY, KEY, STATIONARY_MPH, elapsed_hours,
                                           ordered_journeys, report_counts, spread)
from fleetpulse.operators.service_quality import located_reports
from fleetpulse.session import checkpoint_root

# Ship this module's functions with the tasks, so executors need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRES_PER_MILE = 1609.344
TOP_MPH = 100.0
# The earth's least and greatest radius of curvature in miles. Times an angle, they bound a distance.
LEAST_RADIUS, GREATEST_RADIUS = 6335430.0 / METRES_PER_MILE, 6399600.0 / METRES_PER_MILE
ROUNDING_MILES = 1e-4
NEAR_SECONDS = 30
NEAR_METRES = 200.0
MATCH_SECONDS = 60
# 200 m are at most 0.00181 degrees of latitude, anywhere on the globe.
REACH_DEGREES = 0.0019

TRACK = ["id", KEY, "seq", "timestamp", "vehicle_lat", "vehicle_lon", "vehicle_ref"]
LEAVING = ["operator_ref", "line_ref", "direction_ref", "left_at"]
MEASURED = "is_jump boolean, dist_miles double, speed_mph double"


def _first_agreeing(i: int, later: np.ndarray, hours: np.ndarray, lat: np.ndarray, lon: np.ndarray, places: np.ndarray) -> int:
    """The position in ``later`` of the first report that a bus could get to from report ``i``, or -1.

    Angles between the places settle most cases; only the others need the exact distance.
    """
    allowed = TOP_MPH * (hours[later] - hours[i])
    chord = np.sqrt(((places[later] - places[i]) ** 2).sum(axis=1))
    angle = 2 * np.arcsin(np.minimum(chord / 2, 1))
    agrees = angle * GREATEST_RADIUS + ROUNDING_MILES <= allowed
    end = int(agrees.argmax()) if agrees.any() else len(later)
    unsure = np.flatnonzero(angle[:end] * LEAST_RADIUS - ROUNDING_MILES <= allowed[:end])
    if len(unsure):
        at = later[unsure]
        miles, _ = vincenty_miles(np.full(len(at), lat[i]), np.full(len(at), lon[i]), lat[at], lon[at])
        near = unsure[miles <= allowed[unsure]]
        if len(near):
            return int(near[0])
    return end if end < len(later) else -1


def largest_agreeing_set(hours: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Which reports belong to the largest set that could all be true; of several, the earliest.

    Two reports agree if a bus could get from one to the other at TOP_MPH. If neighbours in a set
    agree, all of it does, so the set is a longest chain. Chains are built from the last report
    backwards. Reports are kept by the length of the chain that they start, and a report looks
    at the longest chains first. On ordinary tracks it agrees with one of the first it meets.
    """
    n = len(hours)
    phi, theta = np.radians(lat), np.radians(lon)
    places = np.stack([np.cos(phi) * np.cos(theta), np.cos(phi) * np.sin(theta), np.sin(phi)], axis=1)
    by_length: list[list[int]] = [[]]
    length, following = np.ones(n, dtype=np.int64), np.full(n, -1)
    for i in range(n - 1, -1, -1):
        for size in range(len(by_length) - 1, 0, -1):
            later = np.array(by_length[size][::-1])
            first = _first_agreeing(i, later, hours, lat, lon, places)
            if first >= 0:
                length[i], following[i] = size + 1, later[first]
                break
        if length[i] == len(by_length):
            by_length.append([])
        by_length[length[i]].append(i)
    kept = np.zeros(n, dtype=bool)
    at = int(np.argmax(length)) if n else -1
    while at >= 0:
        kept[at] = True
        at = following[at]
    return kept


def _without_jumps(journey: pd.DataFrame) -> dict[str, np.ndarray]:
    """Mark the jumps of one journey in order, and measure the way between the other reports."""
    hours = (journey["micros"] - journey["micros"].iloc[0]).to_numpy() / 3.6e9
    lat, lon = journey["vehicle_lat"].to_numpy(), journey["vehicle_lon"].to_numpy()
    kept = largest_agreeing_set(hours, lat, lon)
    at = np.flatnonzero(kept)
    miles, speed = np.full(len(journey), np.nan), np.full(len(journey), np.nan)
    miles[at[1:]], _ = vincenty_miles(lat[at[:-1]], lon[at[:-1]], lat[at[1:]], lon[at[1:]])
    passed = np.diff(hours[at])
    speed[at[1:]] = np.divide(miles[at[1:]], passed, out=np.full(len(passed), np.nan), where=passed > 0)
    return {"is_jump": ~kept, "dist_miles": miles, "speed_mph": speed}


def measured_tracks(locations: DataFrame, with_departures: bool = False) -> DataFrame:
    """The columns of TRACK with is_jump, dist_miles and speed_mph, for every prepared report.

    Most journeys have no jump, which their neighbouring reports show. Only the others are
    searched for the largest set, one journey at a time. ``with_departures`` adds the columns of
    LEAVING: the journey's line, and when its bus left (as in ``journey_departures``).
    """
    columns = TRACK + (LEAVING if with_departures else [])
    hours, whole, in_order = elapsed_hours(), Window.partitionBy(*JOURNEY), Window.partitionBy(*JOURNEY).orderBy("seq")
    located = located_reports(locations)
    counts = report_counts(located)
    pairs = spread(geodesic_miles(ordered_journeys(located, counts=counts), "prev_lat", "prev_lon", "vehicle_lat", "vehicle_lon"),
                   counts[0], JOURNEY)
    jump = F.coalesce(F.col("dist_miles") > TOP_MPH * hours, F.lit(False))
    moving = F.when((hours != 0) & (F.col("dist_miles") / hours >= STATIONARY_MPH), F.col("seq"))
    judged = (pairs.withColumns({"_jumps": F.max(jump).over(whole), "left_at": F.min_by("prev_timestamp", moving).over(whole)})
              .withColumns({c: F.first(c).over(in_order) for c in LEAVING if c != "left_at"})
              .select(*JOURNEY, *[c for c in columns if c not in JOURNEY], "prev_timestamp", "dist_miles", "_jumps"))
    clean = judged.where(~F.col("_jumps")).select(
        *columns, F.lit(False).alias("is_jump"), "dist_miles", F.when(hours > 0, F.col("dist_miles") / hours).alias("speed_mph"))
    searched = (judged.where("_jumps").select(*JOURNEY, *[c for c in columns if c not in JOURNEY], F.unix_micros("timestamp").alias("micros"))
                .groupBy(*JOURNEY).applyInPandas(_searched(columns), ", ".join(
                    f"{name} {kind}" for name, kind in judged.select(*columns).dtypes) + f", {MEASURED}"))
    return clean.unionByName(searched)


def _searched(columns: list[str]):
    def searched(journey: pd.DataFrame) -> pd.DataFrame:
        journey = journey.sort_values("seq", ignore_index=True)
        return journey[columns].assign(**_without_jumps(journey))
    return searched


def smoothed_tracks(locations: DataFrame) -> DataFrame:
    """Which reports are GPS jumps, and the way between the others.

    Each journey keeps the largest set of reports that a bus could have made at up to 100 mph.
    Distance and speed are from the last kept report. They are null for jumps and for a
    journey's first kept report, and speed also where no time has passed.
    """
    number = lambda c: F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)
    return measured_tracks(locations).select("id", KEY, "seq", "is_jump", number("dist_miles"), number("speed_mph"))


def _slots(value: Column, size: float, reach: float) -> Column:
    """The slots of a width of ``size`` that lie within ``reach`` of a value."""
    slot = lambda x: F.floor(x / F.lit(size)).cast("long")
    return F.sequence(slot(value - F.lit(reach)), slot(value + F.lit(reach)))


def _slot(value: Column, size: float) -> Column:
    return F.floor(value / F.lit(size)).cast("long")


def bus_bunching(locations: DataFrame) -> DataFrame:
    """Pairs of journeys whose buses ran bunched: on one line, within 30 seconds and 200 metres.

    Buses count from when they leave their origin, and without GPS jumps. Reports meet only in
    slots of time and latitude, so a busy line is spread over as many keys as it has moments.
    """
    checkpoint_root(locations.sparkSession)
    group = LEAVING[:3]
    seconds = F.unix_micros("timestamp") / F.lit(1e6)
    reports = (measured_tracks(locations, with_departures=True)
               .where("not is_jump and vehicle_ref is not null and timestamp >= left_at")
               .select(KEY, *group, "vehicle_ref", "timestamp", "vehicle_lat", "vehicle_lon", seconds.alias("seconds"))
               .checkpoint())
    a = reports.select(*[F.col(c).alias(f"a_{c}") for c in reports.columns],
                       _slot(F.col("seconds"), 2 * NEAR_SECONDS).alias("a_time"), _slot(F.col("vehicle_lat"), 2 * REACH_DEGREES).alias("a_place"))
    b = (reports.withColumn("time", F.explode(_slots(F.col("seconds"), 2 * NEAR_SECONDS, NEAR_SECONDS)))
         .withColumn("place", F.explode(_slots(F.col("vehicle_lat"), 2 * REACH_DEGREES, REACH_DEGREES))))
    near = (F.abs(F.unix_micros("a_timestamp") - F.unix_micros("timestamp")) <= NEAR_SECONDS * 1_000_000)
    same = [F.col(f"a_{c}").eqNullSafe(F.col(c)) for c in group]
    met = a.join(b, (F.col("a_time") == F.col("time")) & (F.col("a_place") == F.col("place")) & same[0] & same[1] & same[2]
                 & (F.col(f"a_{KEY}") < F.col(KEY)) & (F.col("a_vehicle_ref") != F.col("vehicle_ref")) & near)
    met = geodesic_miles(met, "a_vehicle_lat", "a_vehicle_lon", "vehicle_lat", "vehicle_lon").withColumn(
        "metres", F.col("dist_miles") * METRES_PER_MILE)
    return (met.where(F.col("metres") <= NEAR_METRES).groupBy(F.col(f"a_{KEY}").alias("journey_a"), F.col(KEY).alias("journey_b"), *group)
            .agg(F.count(F.lit(1)).alias("num_moments"), F.min(F.least("a_timestamp", "timestamp")).alias("first_at"),
                 F.max(F.greatest("a_timestamp", "timestamp")).alias("last_at"), F.min("metres").alias("closest_m")))


def _prepared(locations: DataFrame) -> DataFrame:
    """Prepared reports with the operator, line and departure of their journey's first one."""
    first = Window.partitionBy(*JOURNEY).orderBy("seq")
    of_journey = [F.first(c).over(first).alias(c) for c in ("operator_ref", "line_ref", DEPARTURE)]
    return ordered_journeys(located_reports(locations)).select("id", KEY, "timestamp", "vehicle_lat", "vehicle_lon", *of_journey)


def joint_journeys(locations: DataFrame, partner_locations: DataFrame) -> DataFrame:
    """Pairs of journeys, one of each table, that are the same bus reported twice.

    Journeys are compared if line and timetabled departure agree. A partner report is matched if
    the other journey's report nearest in time is at most 60 seconds and 200 metres away. At
    least half of the partner journey's reports must be. Only reports in one slot of time
    meet. The nearest one is among them if any is near enough.
    """
    seconds = F.unix_micros("timestamp") / F.lit(1e6)
    own = _prepared(locations).select(
        F.col(KEY).alias("own_key"), F.col("operator_ref").alias("own_operator"), "line_ref", DEPARTURE,
        F.col("timestamp").alias("own_time"), F.col("vehicle_lat").alias("own_lat"), F.col("vehicle_lon").alias("own_lon"),
        F.explode(_slots(seconds, 2 * MATCH_SECONDS, MATCH_SECONDS)).alias("slot"))
    partner = _prepared(partner_locations).withColumn("slot", _slot(seconds, 2 * MATCH_SECONDS))
    apart = F.abs(F.unix_micros("own_time") - F.unix_micros("timestamp"))
    near = partner.join(own, ["line_ref", DEPARTURE, "slot"]).withColumn("apart", apart).where(F.col("apart") <= MATCH_SECONDS * 1_000_000)
    near = geodesic_miles(near, "own_lat", "own_lon", "vehicle_lat", "vehicle_lon")
    pair = ["own_key", KEY, "own_operator", "operator_ref"]
    nearest = near.groupBy(*pair, "id").agg(F.min(F.struct("apart", "dist_miles")).alias("nearest"))
    matched = nearest.where(F.col("nearest.dist_miles") * METRES_PER_MILE <= NEAR_METRES).groupBy(*pair).agg(F.count(F.lit(1)).alias("num_matched"))
    sizes = partner.groupBy(KEY).agg(F.count(F.lit(1)).alias("num_reports"))
    return (matched.join(sizes, KEY).where(2 * F.col("num_matched") >= F.col("num_reports"))
            .select(F.col("own_key").alias(KEY), F.col(KEY).alias("partner_journey_ref"), F.col("own_operator").alias("operator_ref"),
                    F.col("operator_ref").alias("partner_operator_ref"), "num_reports", "num_matched"))
