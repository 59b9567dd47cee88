"""The path that each line typically takes: the track of its most central journey.

Comparing every two journeys of a line would take work in the square of their number. Instead, reports
are gathered into cubes of space, and each journey is compared with the mean places of the cubes. A line
has only so many of them, however often its buses run. How far reports are from their cube's mean place
bounds the error. Large cubes come first. They become smaller until the journey with the lowest
mean distance to the others is sure to be within a tenth of the most central one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.journeys import KEY
from fleetpulse.operators.stop_places import EARTH_RADIUS, LINE, in_space
from fleetpulse.operators.tracks import measured_tracks
from fleetpulse.session import checkpoint_root

# Ship this module's functions with the tasks, so executors need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How much farther from the others than the most central journey the chosen one may be: a
# share and some metres. Both are a fifth below a tenth and 0.001 miles, as the earth is taken for round.
SPARE_SHARE, SPARE_METRES = 0.08, 1.28
FIRST_WIDTH = 400.0  # metres, until a line's distances are known
WIDTH_A_SPARE = 2.0  # cubes this many times as wide as what is to spare nearly always give a sure choice
JOURNEYS_A_PACK, CUBES_A_PACK, POINTS_AT_ONCE = 256, 1024, 256
BATCH_BYTES = 16 << 20  # packs sent to a Python task at once
COMPARED = f"line string, {KEY} string, cube struct<x:int,y:int,z:int>, metres double"


def _metres_to_nearest(places: np.ndarray, track: np.ndarray) -> np.ndarray:
    """From each place to the nearest point of a track, over the ground."""
    nearest = np.full(len(places), np.inf)
    columns = np.vstack([places.T, np.ones(len(places))])
    for start in range(0, len(track), POINTS_AT_ONCE):
        part = track[start:start + POINTS_AT_ONCE]
        apart = np.column_stack([-2 * part, (part ** 2).sum(axis=1)]) @ columns
        nearest = np.minimum(nearest, apart.min(axis=0))
    half_chord = np.sqrt(np.maximum(nearest + (places ** 2).sum(axis=1), 0)) / (2 * EARTH_RADIUS)
    return 2 * EARTH_RADIUS * np.arcsin(np.minimum(half_chord, 1))


def _axes(points: pa.StructArray) -> np.ndarray:
    return np.stack([points.field(c).to_numpy(zero_copy_only=False) for c in "xyz"], axis=1)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For a pack of journeys and one of cubes: each journey's weighted sum of distances, and each cube's sum."""
    for batch in batches:
        for line, journeys, cubes in zip(*(batch.column(c) for c in ("line", "journeys", "cubes"))):
            cube, weight = cubes.values.field("cube"), cubes.values.field("weight").to_numpy()
            places = _axes(cubes.values.field("place"))
            keys, tracks = journeys.values.field(KEY), journeys.values.field("track")
            origin = places[0].copy()  # small numbers keep their differences exact
            places -= origin
            from_journey, from_cube = [], np.zeros(len(places))
            for track in tracks:
                metres = _metres_to_nearest(places, _axes(track.values) - origin)
                from_journey.append(metres @ weight)
                from_cube += metres
            yield pa.RecordBatch.from_arrays([
                pa.array([line.as_py()] * (len(keys) + len(cube)), pa.string()),
                pa.concat_arrays([keys, pa.nulls(len(cube), pa.string())]),
                pa.concat_arrays([pa.nulls(len(keys), cube.type), cube]),
                pa.array(np.concatenate([from_journey, from_cube]))], names=["line", KEY, "cube", "metres"])


def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distance of two journeys: the mean of both ways."""
    for batch in batches:
        metres = []
        for track, other in zip(batch.column("track"), batch.column("other")):
            a, b = _axes(track.values), _axes(other.values)
            a, b = a - b[0], b - b[0]
            metres.append((_metres_to_nearest(a, b).mean() + _metres_to_nearest(b, a).mean()) / 2)
        yield pa.RecordBatch.from_arrays([batch.column("line"), pa.array(metres, pa.float64())], names=["line", "metres"])


def journey_costs(tracks: DataFrame, lines: DataFrame) -> DataFrame:
    """(line, journey, cost, error): about how many metres each journey is from the line's others, on average.

    ``tracks`` has a row for each journey, with its ``track`` of points in space. ``lines`` has the
    number of ``journeys`` of each line, at least two, and the ``width`` of its cubes. A cost is off by
    ``error`` at most.
    """
    tracks = tracks.join(F.broadcast(lines), "line")
    numbers = F.struct(*[F.floor(F.col(f"point.{c}") / F.col("width")).cast("int").alias(c) for c in "xyz"])
    middle = lambda c: (F.col(f"cube.{c}") + 0.5) * F.col("width")
    square = lambda *names: sum((F.col(n) * F.col(n) for n in names), F.lit(0.0))
    # Places are counted from the middle of their cube. Their mean squares then give the spread without loss.
    sums_of = [F.sum(c).alias(c) for c in ("share", *"xyz", "squares")]
    visits = (tracks.select("line", KEY, "width", (1 / F.size("track")).alias("share"), F.explode("track").alias("point"))
              .withColumn("cube", numbers).withColumns({c: F.col(f"point.{c}") - middle(c) for c in "xyz"})
              .select("line", KEY, "cube", "share", *[(F.col("share") * F.col(c)).alias(c) for c in "xyz"], (F.col("share") * square(*"xyz")).alias("squares"))
              .groupBy("line", KEY, "cube").agg(*sums_of)).checkpoint()
    means = {f"mean_{c}": F.col(c) / F.col("weight") for c in "xyz"}
    cubes = (visits.groupBy("line", "cube").agg(*sums_of).withColumnRenamed("share", "weight").withColumns(means).drop(*"xyz"))
    spread = lambda square: F.sqrt(F.greatest(square, F.lit(0.0)))
    packs = lambda count, size: F.ceil(F.col(count) / size).cast("int")
    packed_journeys = (tracks.groupBy("line", F.pmod(F.hash(KEY), packs("journeys", JOURNEYS_A_PACK)).alias("pack"))
                       .agg(F.collect_list(F.struct(KEY, "track")).alias("journeys")))
    place = F.struct(*[(middle(c) + F.col(f"mean_{c}")).alias(c) for c in "xyz"]).alias("place")
    packed_cubes = (cubes.join(F.broadcast(cubes.groupBy("line").agg(F.count(F.lit(1)).alias("num_cubes"))), "line").join(F.broadcast(lines), "line")
                    .groupBy("line", "journeys", F.pmod(F.hash("cube"), packs("num_cubes", CUBES_A_PACK)).alias("part"))
                    .agg(F.collect_list(F.struct("cube", "weight", place)).alias("cubes"))
                    .select("line", "cubes", F.explode(F.sequence(F.lit(0), packs("journeys", JOURNEYS_A_PACK) - 1)).alias("pack")))
    sums = (packed_journeys.join(packed_cubes, ["line", "pack"]).select("line", "journeys", "cubes")
            .mapInArrow(_compared, COMPARED).groupBy("line", KEY, "cube").agg(F.sum("metres").alias("metres"))).checkpoint()
    of_cubes = cubes.select("line", "cube", *means).join(sums.where("cube is not null").drop(KEY), ["line", "cube"])
    # How far a journey's reports are from their cubes' mean places; its distance to each other journey is off by that.
    astray = spread(F.col("squares") / F.col("share") - 2 * sum((F.col(c) / F.col("share") * F.col(f"mean_{c}") for c in "xyz"), F.lit(0.0))
                    + square(*means))
    to_others = visits.join(of_cubes, ["line", "cube"]).select(
        "line", KEY, (F.col("share") * F.col("metres")).alias("metres"), (F.col("share") * astray).alias("astray"))
    from_others = sums.where(F.col(KEY).isNotNull()).select("line", KEY, "metres", F.lit(0.0).alias("astray"))
    others_astray = cubes.groupBy("line").agg(
        F.sum(F.col("weight") * spread(F.col("squares") / F.col("weight") - square(*means))).alias("others_astray"))
    a_pair = lambda metres: metres / 2 / (F.col("journeys") - 1)
    return (to_others.unionByName(from_others).groupBy("line", KEY).agg(F.sum("metres").alias("metres"), F.sum("astray").alias("astray"))
            .join(F.broadcast(lines), "line").join(F.broadcast(others_astray), "line")
            .select("line", KEY, a_pair(F.col("metres")).alias("cost"),
                    a_pair(F.col("others_astray") + F.col("journeys") * F.col("astray")).alias("error")))


def central_journeys(tracks: DataFrame) -> DataFrame:
    """(line, journey): one journey of each line with about the lowest mean distance to the line's others.

    The journey that looks best is compared with every other one of its line. If one of those could still
    be too much better, the line's cubes are made smaller.
    """
    lines = tracks.groupBy("line").agg(F.count(F.lit(1)).alias("journeys"), F.min(KEY).alias("only")).checkpoint()
    central = lines.where("journeys = 1").select("line", F.col("only").alias(KEY))
    lines = lines.where("journeys > 1").select("line", "journeys", F.lit(FIRST_WIDTH).alias("width"))
    while not lines.isEmpty():
        best = (journey_costs(tracks, lines).groupBy("line")
                .agg(F.min(F.struct("cost", KEY))[KEY].alias(KEY), F.min(F.col("cost") - F.col("error")).alias("least"))).checkpoint()
        shown = tracks.join(F.broadcast(best), ["line", KEY], "left_semi").select("line", F.col("track").alias("other"))
        apart = (tracks.join(F.broadcast(shown), "line").select("line", "track", "other")
                 .mapInArrow(_apart, "line string, metres double").groupBy("line").agg(F.sum("metres").alias("metres")))
        judged = (best.join(apart, "line").join(lines, "line")
                  .withColumn("cost", F.col("metres") / (F.col("journeys") - 1))).checkpoint()
        spare = lambda cost: SPARE_SHARE * cost + SPARE_METRES
        least = F.greatest("least", F.lit(0.0))
        sure = F.col("cost") <= least + spare(least)
        central = central.unionByName(judged.where(sure).select("line", KEY))
        lines = judged.where(~sure).select("line", "journeys", F.least(F.col("width") / 2, WIDTH_A_SPARE * spare(F.col("cost"))).alias("width"))
    return central


def line_routes(locations: DataFrame) -> DataFrame:
    """The typical path of each operator's line in each direction, as the reports of one of its journeys.

    Two journeys are as far apart as their reports are, on average, from the other's nearest report.
    The journey shown is at most a tenth and 0.001 miles farther from the line's others than the most
    central one is. GPS jumps are left out. Bounds the session's Arrow batches by ``BATCH_BYTES``.
    """
    checkpoint_root(locations.sparkSession)
    locations.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    reports = (measured_tracks(locations, with_departures=True).where("not is_jump")
               .select(F.to_json(F.struct(*LINE)).alias("line"), *LINE, KEY, "seq", "id", "vehicle_lat", "vehicle_lon").checkpoint())
    point = F.struct(*[axis.alias(c) for c, axis in zip("xyz", in_space(F.col("vehicle_lat"), F.col("vehicle_lon")))])
    tracks = reports.groupBy("line", KEY).agg(F.collect_list(point).alias("track")).checkpoint()
    in_order = Window.partitionBy(KEY).orderBy("seq")
    return (reports.join(central_journeys(tracks).select(KEY), KEY, "left_semi")
            .select(*LINE, F.row_number().over(in_order).alias("point_no"), KEY, "id", "vehicle_lat", "vehicle_lon"))
