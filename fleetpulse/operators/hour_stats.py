"""Roll journey summaries up to one row per direction and departure hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.medians import median_agg, with_median_ranks

HOUR_GROUP = ["direction_ref", "hour"]
# Descriptive columns copied from the group's journey with the smallest key.
HOUR_METADATA = ["line_ref", "origin_ref", "origin_name", "destination_ref",
                 "destination_name", "vehicle_journey_date_ref", "journey_date_line_ref",
                 "vehicle_ref"]
_MEDIANS = ["num_points_stationary", "num_points", "time_total_hrs", "dist_total_miles"]

HOUR_STAT_NAMES = [
    "num_journeys", "num_stationary_mean", "num_stationary_med", "num_stationary_min",
    "num_stationary_max", "num_points_mean", "num_points_med", "num_points_max",
    "num_points_min", "time_total_mean_hrs", "time_total_med_hrs", "time_total_min_hrs",
    "time_total_max_hrs", "time_intv_mean", "time_intv_med", "time_intv_min", "time_intv_max",
    "dist_total_mean_miles", "dist_total_med_miles", "dist_total_min_miles",
    "dist_total_max_miles", "dist_intv_med_miles", "dist_intv_mean_miles", "speed_min_mph",
    "speed_max_mph", "speed_med_mph", "speed_mean_mph",
]


def _stats(as_written: bool) -> list[Column]:
    c = F.col
    total = c("time_total_hrs")
    if as_written:
        # The original formulas: the "median" is a mean and min and max are swapped.
        total_med, total_min, total_max = F.avg(total), F.max(total), F.min(total)
    else:
        total_med, total_min, total_max = median_agg("time_total_hrs"), F.min(total), F.max(total)
    return [
        F.count(F.lit(1)).alias("num_journeys"),
        F.avg("num_points_stationary").alias("num_stationary_mean"),
        median_agg("num_points_stationary").alias("num_stationary_med"),
        F.min("num_points_stationary").alias("num_stationary_min"),
        F.max("num_points_stationary").alias("num_stationary_max"),
        F.avg("num_points").alias("num_points_mean"),
        median_agg("num_points").alias("num_points_med"),
        F.max("num_points").alias("num_points_max"),
        F.min("num_points").alias("num_points_min"),
        F.avg(total).alias("time_total_mean_hrs"),
        total_med.alias("time_total_med_hrs"),
        total_min.alias("time_total_min_hrs"),
        total_max.alias("time_total_max_hrs"),
        F.avg("time_intv_mean").alias("time_intv_mean"),
        F.avg("time_intv_med").alias("time_intv_med"),
        F.min("time_intv_min").alias("time_intv_min"),
        F.max("time_intv_max").alias("time_intv_max"),
        F.avg("dist_total_miles").alias("dist_total_mean_miles"),
        median_agg("dist_total_miles").alias("dist_total_med_miles"),
        F.min("dist_total_miles").alias("dist_total_min_miles"),
        F.max("dist_total_miles").alias("dist_total_max_miles"),
        F.avg("dist_intv_med_miles").alias("dist_intv_med_miles"),
        F.avg("dist_intv_mean_miles").alias("dist_intv_mean_miles"),
        F.min("speed_min_mph").alias("speed_min_mph"),
        F.max("speed_max_mph").alias("speed_max_mph"),
        F.avg("speed_med_mph").alias("speed_med_mph"),
        F.avg("speed_mean_mph").alias("speed_mean_mph"),
    ]


def _first_journey() -> Column:
    """Columns of the journey with the smallest key; any journey if all keys are null."""
    row = F.struct(*[F.col(m) for m in HOUR_METADATA])
    return F.coalesce(F.min_by(row, F.col("journey_date_line_ref")), F.first(row))


def _grouped(summaries: DataFrame) -> DataFrame:
    return summaries.where(F.col("direction_ref").isNotNull() & F.col("hour").isNotNull())


def hour_stats(summaries: DataFrame, as_written: bool = False) -> DataFrame:
    """27 statistics over the journeys of each (direction_ref, hour), all lines together."""
    ranked = with_median_ranks(_grouped(summaries), HOUR_GROUP, _MEDIANS)
    return ranked.groupBy(*HOUR_GROUP).agg(*_stats(as_written))


def hour_metadata(summaries: DataFrame) -> DataFrame:
    """Descriptive columns of each (direction_ref, hour) from its smallest-key journey."""
    return (_grouped(summaries).groupBy(*HOUR_GROUP).agg(_first_journey().alias("_first"))
            .select(*HOUR_GROUP, *[F.col(f"_first.{m}").alias(m) for m in HOUR_METADATA]))


def hour_summaries(summaries: DataFrame, as_written: bool = False,
                   apart: Sequence[str] = ()) -> DataFrame:
    """Metadata and statistics per (direction_ref, hour) in one aggregation.

    Columns of ``apart``, for example the operator, are grouped by as well.
    """
    group = [*apart, *HOUR_GROUP]
    ranked = with_median_ranks(_grouped(summaries), group, _MEDIANS)
    return (ranked.groupBy(*group)
            .agg(_first_journey().alias("_first"), *_stats(as_written))
            .select(*group, *[F.col(f"_first.{m}").alias(m) for m in HOUR_METADATA],
                    *HOUR_STAT_NAMES))
