"""From raw position reports to ordered journeys and their segments.

A journey is the set of reports sharing ``journey_date_line_ref``. Every journey
key, and every duplicate group, lies inside one (departure hour, line stem) cell, so
the whole chain partitions once on ``JOURNEY_CELL`` and every later window and
aggregate reuses that partitioning: one shuffle from scan to summary. The number of reports decides
the number of tasks, so that a task's share does not grow with the history. If a cell is too large for
one task, copies are removed by an aggregate before the first shuffle, and journeys are shuffled
by their key. The stem is the line reference up to its first underscore. The whole reference would not do: line ``1``
with journey ``2_3`` and line ``1_2`` with journey ``3`` make the same key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import (departure_hour, geodesic_solution, journey_key,
                                  vehicle_journey_date_key)
from fleetpulse.schemas import LOCATION_NAMES

DEPARTURE = "origin_aimed_departure_time"
KEY = "journey_date_line_ref"
JOURNEY_CELL = ["hour", "line_stem"]
JOURNEY = JOURNEY_CELL + [KEY]
# Reports equal on these columns are one report served again.
DEDUP_COLUMNS = ["timestamp", "line_ref", "direction_ref", "vehicle_lat", "vehicle_lon",
                 "vehicle_bearing"]
STATIONARY_MPH = 1.0
CELL_REPORTS = 1_000_000  # reports that one task may sort
REPORTS_A_TASK = 100_000  # on average, once there are enough for all cores


def with_departure_hour(locations: DataFrame) -> DataFrame:
    """Add ``hour``: the timetabled departure floored to the hour."""
    return locations.withColumn("hour", departure_hour(F.col(DEPARTURE)))


def with_line_stem(df: DataFrame) -> DataFrame:
    """Add ``line_stem``, which both the line and the journey key determine."""
    return df.withColumn("line_stem", F.substring_index("line_ref", "_", 1))


def spread(df: DataFrame, reports: int, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``reports`` rows on the keys, into tasks of about ``REPORTS_A_TASK``.

    Few rows are left to the session's settings. Those would make tasks larger as rows increase.
    """
    tasks = math.ceil(reports / REPORTS_A_TASK)
    enough = tasks > df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks, *keys) if enough else df.repartition(*keys)


def can_form_journeys(locations: DataFrame) -> DataFrame:
    """Reports with a departure and a line; without them there is no journey key.

    Their duplicate groups lack the same columns, so no other report depends on them.
    Dropped before a shuffle, they cannot pile up in a few cells.
    """
    return locations.where(F.col(DEPARTURE).isNotNull() & F.col("line_ref").isNotNull())


def report_counts(locations: DataFrame, apart: Sequence[str] = ()) -> tuple[int, int]:
    """The reports that can form journeys: in all, and in the largest journey cell.

    Reads only the cells' columns. A cell gets over ``CELL_REPORTS`` reports if a feed serves
    reports again in floods, or if all its line references begin alike before their first underscore.
    """
    cells = locations.transform(can_form_journeys).transform(with_departure_hour).transform(with_line_stem)
    total, largest = (cells.groupBy(*apart, *JOURNEY_CELL).count()
                      .agg(F.sum("count"), F.max("count")).first())
    return total or 0, largest or 0


def dedup_reports(with_hour: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Keep the lowest ``id`` of each group of equal reports within a departure hour.

    Vehicle, operator and journey are deliberately not compared; nulls compare equal.
    Reports that differ in a column of ``apart`` are never copies of each other.
    """
    cell = [*apart, *[c for c in JOURNEY_CELL if c in with_hour.columns]]
    w = Window.partitionBy(*cell, *DEDUP_COLUMNS).orderBy("id")
    return (with_hour.withColumn("_dup_rank", F.row_number().over(w))
            .where(F.col("_dup_rank") == 1).drop("_dup_rank"))


def with_journey_keys(df: DataFrame) -> DataFrame:
    """Add ``vehicle_journey_date_ref`` and ``journey_date_line_ref``."""
    dep = F.col(DEPARTURE)
    return (df.withColumn("vehicle_journey_date_ref",
                          vehicle_journey_date_key(dep, F.col("vehicle_journey_ref")))
            .withColumn(KEY, journey_key(F.col("operator_ref"), dep, F.col("line_ref"),
                                         F.col("vehicle_journey_ref"))))


def journey_report_counts(keyed: DataFrame) -> DataFrame:
    """Reports per non-null journey key.

    Grouping includes the journey cell where it is given. The key determines it, so a
    frame that is already partitioned on the cell is counted without another shuffle.
    """
    return (keyed.where(F.col(KEY).isNotNull()).groupBy(*[c for c in JOURNEY if c in keyed.columns])
            .agg(F.count(F.lit(1)).alias("num_reports")).select(KEY, "num_reports"))


def dedup_reports_early(with_hour: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """``dedup_reports`` as an aggregate: copies collapse map-side before any shuffle.

    Partial aggregation keeps one report per duplicate group in every input split, so
    a flood of copies of one report never reaches a single task; the price is that
    the result is partitioned by the duplicate group, not by the journey cell.
    """
    compared = [*apart, "hour", *DEDUP_COLUMNS]
    others = [c for c in with_hour.columns if c not in compared]
    return (with_hour.groupBy(*compared)
            .agg(F.min_by(F.struct(*others), "id").alias("_kept"))
            .select(*compared,
                    *[F.col(f"_kept.{c}").alias(c) for c in others])
            .select(*with_hour.columns))


def ordered_journeys(locations: DataFrame, drop_threshold: int = 2,
                     collapse_copies_early: bool | None = None, apart: Sequence[str] = (),
                     counts: tuple[int, int] | None = None) -> DataFrame:
    """Deduplicate, key, drop short and keyless journeys, and order each journey.

    Reports without a timestamp sort after the timed ones of their journey.
    Adds ``hour``, both keys, ``seq`` (1.. in (timestamp, id) order) and the previous
    report's ``prev_id``, ``prev_timestamp``, ``prev_lat``, ``prev_lon``. Count,
    rank and lag share one window, so they cost one sort.

    The reports are shuffled once, on the journey cell, and duplicate removal and journey
    ordering both run on that partitioning. With ``collapse_copies_early`` duplicates are
    removed by a partially aggregated ``groupBy`` first (see ``dedup_reports_early``) and
    journeys are shuffled on their key: one more shuffle, but no hot cell. By default that is
    chosen if a cell has over ``CELL_REPORTS`` reports. The rows are the same. ``counts`` are the
    ``report_counts`` of the locations, if the caller has them already.

    ``apart`` names columns, for example the operator, whose values are prepared
    independently of each other, as if each had a table of its own.
    """
    reports, largest = counts or report_counts(locations, apart)
    if collapse_copies_early is None:
        collapse_copies_early = largest > CELL_REPORTS
    hours = locations.transform(can_form_journeys).transform(with_departure_hour)
    deduped = (hours.transform(dedup_reports_early, apart).transform(with_line_stem) if collapse_copies_early
               else hours.transform(with_line_stem).transform(spread, reports, [*apart, *JOURNEY_CELL])
               .transform(dedup_reports, apart))
    keyed = deduped.transform(with_journey_keys).where(F.col(KEY).isNotNull())
    if collapse_copies_early:
        keyed = spread(keyed, reports, [*apart, *JOURNEY])
    w = Window.partitionBy(*apart, *JOURNEY).orderBy(F.col("timestamp").asc_nulls_last(), "id")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (keyed
            .withColumn("_journey_size", F.count(F.lit(1)).over(whole))
            .withColumn("seq", F.row_number().over(w))
            .withColumn("prev_id", F.lag("id").over(w))
            .withColumn("prev_timestamp", F.lag("timestamp").over(w))
            .withColumn("prev_lat", F.lag("vehicle_lat").over(w))
            .withColumn("prev_lon", F.lag("vehicle_lon").over(w))
            .where(F.col("_journey_size") >= drop_threshold)
            .drop("_journey_size"))


def preprocess_locations(locations: DataFrame, drop_threshold: int = 2) -> DataFrame:
    """All location columns plus ``hour``, both keys and ``seq``."""
    return ordered_journeys(locations, drop_threshold).select(
        *LOCATION_NAMES, "hour", "vehicle_journey_date_ref", KEY, "seq")


def consecutive_pairs(ordered: DataFrame) -> DataFrame:
    """Each report with seq >= 2 beside the report before it; zero-time pairs kept."""
    return ordered.where(F.col("seq") >= 2).select(
        *JOURNEY_CELL, KEY, "seq", "prev_id", "id", "prev_timestamp", "timestamp",
        "prev_lat", "prev_lon", F.col("vehicle_lat").alias("lat"),
        F.col("vehicle_lon").alias("lon"))


def elapsed_hours(later: str = "timestamp", earlier: str = "prev_timestamp"):
    """Elapsed time in hours, with microsecond precision."""
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(3.6e9)


def with_segment_measures(ordered: DataFrame) -> DataFrame:
    """Add ``time``, ``dist`` and ``speed`` to every report of ``ordered_journeys``.

    They are null for a journey's first report and for zero-time pairs, so null-
    skipping aggregates see exactly the journey's segments. ``geodesic_residual``
    tells how far the distance iteration was from converging.
    """
    pair = F.col("seq") >= 2
    df = ordered.withColumn("time", F.when(pair, elapsed_hours()))
    df = df.withColumn("time", F.when(F.col("time") != 0, F.col("time")))
    df = df.withColumn("_lat1", F.when(F.col("time").isNotNull(), F.col("prev_lat")))
    df = geodesic_solution(df, "_lat1", "prev_lon", "vehicle_lat", "vehicle_lon", dist="dist")
    return (df.drop("_lat1")
            .withColumn("speed", F.col("dist") / F.col("time")))


def zero_duration_filter(pairs: DataFrame) -> DataFrame:
    """Pairs with elapsed time, and that time in hours."""
    return (pairs.withColumn("time_hrs", elapsed_hours())
            .where(F.col("time_hrs") != 0))


def journey_segments(locations: DataFrame, drop_threshold: int = 2) -> DataFrame:
    """One row per segment: ``time`` (h), ``dist`` (miles), ``speed`` (mph)."""
    return (ordered_journeys(locations, drop_threshold)
            .transform(with_segment_measures)
            .where(F.col("time").isNotNull()))
