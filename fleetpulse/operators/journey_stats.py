"""One summary row per journey: descriptive columns and segment statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.journeys import (JOURNEY, KEY, STATIONARY_MPH, ordered_journeys,
                                           report_counts, spread, with_segment_measures)
from fleetpulse.operators.medians import median_agg, with_median_ranks
from fleetpulse.schemas import JOURNEY_METADATA, SUMMARY_NAMES

MEASURES = ["time", "dist", "speed"]
_DESCRIPTIVE = [c for c in JOURNEY_METADATA if c not in ("hour", KEY)]


def _first_report(cols) -> Column:
    """The columns of the journey's seq = 1 report, nulls included."""
    return F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("seq"))


def _statistics(median_of) -> list[Column]:
    t, d, s = F.col("time"), F.col("dist"), F.col("speed")
    return [
        F.count(F.when(s < STATIONARY_MPH, F.lit(1))).alias("num_points_stationary"),
        F.count(t).alias("num_points"),
        median_of("time").alias("time_intv_med"),
        F.sum(t).alias("time_total_hrs"),
        F.avg(t).alias("time_intv_mean"),
        F.min(t).alias("time_intv_min"),
        F.max(t).alias("time_intv_max"),
        F.sum(d).alias("dist_total_miles"),
        median_of("dist").alias("dist_intv_med_miles"),
        F.avg(d).alias("dist_intv_mean_miles"),
        F.min(s).alias("speed_min_mph"),
        F.max(s).alias("speed_max_mph"),
        median_of("speed").alias("speed_med_mph"),
        F.avg(s).alias("speed_mean_mph"),
    ]


def summarise_measured(measured: DataFrame, approximate: bool = False,
                       accuracy: int = 10000, apart: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``with_segment_measures`` rows into the summary columns.

    Journeys without a timed segment give no row. With ``approximate`` the three
    medians come from ``percentile_approx`` sketches (bounded memory, mergeable);
    otherwise they are exact and computed by window ranks.
    """
    if approximate:
        def median_of(m):
            return F.percentile_approx(F.col(m), 0.5, accuracy)
        rows = measured
    else:
        median_of = median_agg
        rows = with_median_ranks(measured, [*apart, *JOURNEY], MEASURES)
    first = (F.min_by(F.col("_meta"), F.col("seq")) if "_meta" in measured.columns
             else _first_report(_DESCRIPTIVE))
    agg = (rows.groupBy(*apart, *JOURNEY)
           .agg(first.alias("_first"), *_statistics(median_of))
           .where(F.col("num_points") > 0))
    return agg.select(*apart, *[F.col(f"_first.{c}").alias(c) if c in _DESCRIPTIVE else F.col(c)
                                for c in SUMMARY_NAMES])


def _slim(ordered: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Only what the statistics need; descriptive columns ride on the first report only.

    The rows are shuffled once more after the distance is computed, so keeping them
    narrow keeps that exchange small.
    """
    meta = F.when(F.col("seq") == 1, F.struct(*[F.col(c) for c in _DESCRIPTIVE]))
    return ordered.select(*apart, *JOURNEY, "seq", "id", "timestamp", "prev_timestamp", "prev_lat",
                          "prev_lon", "vehicle_lat", "vehicle_lon", meta.alias("_meta"))


def journey_summaries(locations: DataFrame, drop_threshold: int = 2,
                      collapse_copies_early: bool | None = None) -> DataFrame:
    """Raw position reports to one row per journey (the stored summary columns).

    ``collapse_copies_early`` trades one more shuffle for spreading the reports of a line
    and hour over tasks; by default their number decides (see ``ordered_journeys``).
    """
    return _exact_summaries(locations, drop_threshold, collapse_copies_early)


def _exact_summaries(locations: DataFrame, drop_threshold: int, collapse_copies_early: bool | None = None,
                     apart: Sequence[str] = ()) -> DataFrame:
    counts = report_counts(locations, apart)
    ordered = ordered_journeys(locations, drop_threshold, collapse_copies_early, apart, counts)
    measured = _slim(ordered, apart).transform(with_segment_measures)
    return summarise_measured(spread(measured, counts[0], [*apart, *JOURNEY]), apart=apart)


def journey_summaries_by_operator(locations: DataFrame, drop_threshold: int = 2) -> DataFrame:
    """``operator_ref`` and the summary columns of each operator's journeys.

    Every operator's reports are summarised as if they were alone: operators share line
    references, and a journey that two of them run jointly is reported by both.
    Reports without an operator belong to no journey.
    """
    return _exact_summaries(locations.where(F.col("operator_ref").isNotNull()), drop_threshold, apart=["operator_ref"])


def journey_summaries_approx(locations: DataFrame, drop_threshold: int = 2,
                             accuracy: int = 10000) -> DataFrame:
    """As ``journey_summaries`` with approximate medians for very long journeys."""
    return summarise_measured(
        _slim(ordered_journeys(locations, drop_threshold)).transform(with_segment_measures),
        approximate=True, accuracy=accuracy)


def journey_metadata(ordered: DataFrame) -> DataFrame:
    """The ten descriptive columns of each journey, from its first report."""
    first = [F.col(f"_first.{c}").alias(c) for c in _DESCRIPTIVE]
    return (ordered.groupBy(*JOURNEY)
            .agg(_first_report(_DESCRIPTIVE).alias("_first"))
            .select(KEY, *first[:6], "hour", *first[6:]))


def stationary_counts(segments: DataFrame) -> DataFrame:
    """Per journey: segments slower than 1 mph, and all segments."""
    return (segments.groupBy(*JOURNEY)
            .agg(F.count(F.when(F.col("speed") < STATIONARY_MPH, F.lit(1)))
                 .alias("num_points_stationary"), F.count(F.lit(1)).alias("num_points"))
            .select(KEY, "num_points_stationary", "num_points"))


def journey_stats(segments: DataFrame) -> DataFrame:
    """The fourteen statistics per journey over ``journey_segments`` rows."""
    ranked = with_median_ranks(segments, JOURNEY, MEASURES)
    stats = ranked.groupBy(*JOURNEY).agg(*_statistics(median_agg))
    order = ["num_points_stationary", "num_points", "time_total_hrs", "time_intv_med",
             "time_intv_mean", "time_intv_min", "time_intv_max", "dist_total_miles",
             "dist_intv_med_miles", "dist_intv_mean_miles", "speed_min_mph",
             "speed_max_mph", "speed_med_mph", "speed_mean_mph"]
    return stats.select(KEY, *order)
