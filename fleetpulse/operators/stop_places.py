"""Where the buses of each line regularly stand: clusters of standing reports that many journeys share.

Space is cut into cubes so small that all reports in one are within reach of each other. Most
reports are judged by their cube's count of journeys alone. Only those near the limit are
compared with the reports around them. Clusters are joined from cubes, not from reports.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import geodesic_miles
from fleetpulse.operators.journeys import JOURNEY, KEY, STATIONARY_MPH, ordered_journeys, with_segment_measures
from fleetpulse.operators.service_quality import located_reports
from fleetpulse.session import checkpoint_root

# Ship this module's functions with the tasks, so executors need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRES_PER_MILE = 1609.344
LINE = ["operator_ref", "line_ref", "direction_ref"]
REACH_METRES = 50.0
LEAST_JOURNEYS = 3
LEAST_SHARE = 5  # one in so many of the line's journeys
CUBE_METRES = 28.0  # its diagonal is 48.5 m
CUBES_IN_REACH = range(-2, 3)
BLOCK = 5  # cubes from one block to the next; blocks are twice as long, so one holds all that a cube reaches
AXIS_BITS = 19
EARTH_RADIUS, FLATTENING = 6378137.0, 1 / 298.257223563


def in_space(lat: Column, lon: Column) -> list[Column]:
    """Metres from the centre of the earth along three axes."""
    squash = FLATTENING * (2 - FLATTENING)
    lat, lon = F.radians(lat), F.radians(lon)
    normal = F.lit(EARTH_RADIUS) / F.sqrt(1 - squash * F.sin(lat) * F.sin(lat))
    return [normal * F.cos(lat) * F.cos(lon), normal * F.cos(lat) * F.sin(lon), normal * (1 - squash) * F.sin(lat)]


def _cube(*axes: str) -> Column:
    """The number of a point's cube. Neighbours along an axis differ by a fixed step."""
    number = F.lit(0).cast("long")
    for axis in axes:
        number = F.shiftleft(number, AXIS_BITS) + F.floor(F.col(axis) / CUBE_METRES) + (1 << (AXIS_BITS - 1))
    return number


def _cubes_around(cube: str) -> Column:
    """The cubes that can hold a point within reach, the cube itself included."""
    steps = [(x << 2 * AXIS_BITS) + (y << AXIS_BITS) + z for x, y, z in itertools.product(CUBES_IN_REACH, repeat=3)]
    return F.explode(F.transform(F.array(*map(F.lit, steps)), lambda step: F.col(cube) + step))


def _block(cube: str, back: int) -> Column:
    """The number of the block that begins at or before the cube ``back`` steps back on every axis."""
    number = F.lit(0).cast("long")
    for axis in (2, 1, 0):
        place = F.shiftright(cube, axis * AXIS_BITS).bitwiseAND((1 << AXIS_BITS) - 1)
        number = F.shiftleft(number, AXIS_BITS) + F.floor((place - back) / BLOCK)
    return number


def _hopeful_cubes(cubes: DataFrame, enough: Callable[[Column], Column]) -> DataFrame:
    """The cubes whose block has enough journeys. Spares most cubes a look at each of their neighbours."""
    steps = [(x << 2 * AXIS_BITS) + (y << AXIS_BITS) + z for x, y, z in itertools.product((0, 1), repeat=3)]
    blocks = (cubes.select("line", "here", F.explode(F.transform(F.array(*map(F.lit, steps)), lambda step: _block("cube", 0) - step)).alias("block"))
              .groupBy("line", "block").agg(F.sum("here").alias("in_block")))
    return (cubes.withColumn("block", _block("cube", max(CUBES_IN_REACH))).join(blocks, ["line", "block"])
            .where(enough(F.col("in_block"))).drop("block", "in_block"))


def _within_reach(a: DataFrame, b: DataFrame, later: bool = False) -> DataFrame:
    """Pairs of spots of one line that are at most 50 metres apart; columns of ``b`` start with ``b_``.

    Cubes find each other before their spots do. With ``later``, the second is in a cube of a higher number.
    """
    near = (a.select("line", "cube").distinct().withColumn("around", _cubes_around("cube")).where(F.col("around") > F.col("cube") if later else F.lit(True))
            .join(b.select("line", F.col("cube").alias("around")).distinct(), ["line", "around"]))
    b = b.select(*[F.col(c).alias(f"b_{c}") for c in b.columns])
    chord = sum(((F.col(c) - F.col(f"b_{c}")) * (F.col(c) - F.col(f"b_{c}")) for c in "xyz"), F.lit(0.0))
    pairs = (a.join(near, ["line", "cube"])
             .join(b, (F.col("line") == F.col("b_line")) & (F.col("around") == F.col("b_cube")) & (chord <= REACH_METRES ** 2 + 0.01)))
    return geodesic_miles(pairs, "lat", "lon", "b_lat", "b_lon").where(F.col("dist_miles") * METRES_PER_MILE <= REACH_METRES)


def _joined_cubes(links: pd.DataFrame) -> pd.DataFrame:
    """Name each of a line's cubes after one cube of the cluster that it belongs to."""
    above = {cube: cube for cube in links["cube"]}

    def top(cube: int) -> int:
        while above[cube] != cube:
            above[cube] = cube = above[above[cube]]
        return cube

    for a, b in zip(links["cube"], links["b_cube"]):
        above[top(a)] = top(b)
    return pd.DataFrame({"line": links["line"].iloc[0], "cube": list(above), "place": [top(cube) for cube in above]})


def standing_spots(locations: DataFrame) -> DataFrame:
    """Where each journey stood: its line, the line's number of journeys, the place, and the reports there.

    A report stands if the bus went on from it at less than 1 mph. Reports of a journey at the
    same coordinates are one spot, so a parked bus adds little.
    """
    first = Window.partitionBy(*JOURNEY).orderBy("seq")
    prepared = ordered_journeys(located_reports(locations)).withColumns({c: F.first(c).over(first) for c in LINE})
    line = F.to_json(F.struct(*LINE)).alias("line")  # one text, in which nulls are equal
    journeys = prepared.where("seq = 1").groupBy(line).agg(F.count(F.lit(1)).alias("journeys"))
    return (prepared.transform(with_segment_measures).where(F.col("speed") < STATIONARY_MPH)
            .groupBy(line, *LINE, KEY, F.col("prev_lat").alias("lat"), F.col("prev_lon").alias("lon"))
            .agg(F.count(F.lit(1)).alias("reports"), F.min("prev_id").alias("first_id"))
            .join(journeys, "line")
            .withColumns(dict(zip("xyz", in_space(F.col("lat"), F.col("lon"))))).withColumn("cube", _cube(*"xyz")))


def stop_places(locations: DataFrame) -> DataFrame:
    """Places where buses of a line regularly stand, such as stops and bottlenecks.

    A standing report is dense if those within 50 metres come from at least three journeys and a
    fifth of the line's journeys. Dense reports at most 50 metres apart are in one place, also
    through a chain of others. ``place_id`` is the lowest id of its dense reports.

    A line's clusters are joined in one task. Each of its cubes needs a fifth of the line's
    journeys around it, so their number depends on how often one journey stands, not on how many
    journeys there are.
    """
    checkpoint_root(locations.sparkSession)
    spots = standing_spots(locations).checkpoint()
    enough = lambda journeys: (journeys >= LEAST_JOURNEYS) & (LEAST_SHARE * journeys >= F.col("journeys"))
    cubes = spots.groupBy("line", "cube", "journeys").agg(F.count_distinct(KEY).alias("here"))
    around = cubes.select("line", F.col("cube").alias("around"), F.col("here").alias("near"))
    judged = (_hopeful_cubes(cubes, enough).withColumn("around", _cubes_around("cube")).join(around, ["line", "around"])
              .groupBy("line", "cube", "journeys", "here").agg(F.sum("near").alias("near")).where(enough(F.col("near")))
              .select("line", "cube", enough(F.col("here")).alias("sure")))
    hopeful = spots.join(judged, ["line", "cube"])
    spot = ["line", "cube", KEY, "lat", "lon"]
    compared = (_within_reach(hopeful.where("not sure").select(*spot, *"xyz", "journeys"), spots.select("line", "cube", KEY, "lat", "lon", *"xyz"))
                .groupBy(*spot, "journeys").agg(F.count_distinct(f"b_{KEY}").alias("met")).where(enough(F.col("met"))).select(*spot))
    dense = (hopeful.where("sure").drop("sure")
             .unionByName(hopeful.where("not sure").drop("sure").join(compared, spot, "left_semi"))).checkpoint()

    points = dense.select("line", "cube", "lat", "lon", *"xyz").distinct()
    links = (_within_reach(points, points, later=True).select("line", "cube", "b_cube")
             .unionByName(points.select("line", "cube", F.col("cube").alias("b_cube"))).distinct())
    places = links.groupBy("line").applyInPandas(_joined_cubes, "line string, cube long, place long")
    mean = lambda degrees: (F.sum(F.col(degrees) * F.col("reports")) / F.sum("reports")).alias(degrees)
    return (dense.join(places, ["line", "cube"]).groupBy("line", "place", *LINE)
            .agg(F.min("first_id").alias("place_id"), F.sum("reports").alias("num_reports"),
                 F.count_distinct(KEY).alias("num_journeys"), mean("lat"), mean("lon"))
            .select("place_id", *LINE, "num_reports", "num_journeys", "lat", "lon"))
