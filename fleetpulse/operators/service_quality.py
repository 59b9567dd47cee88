"""How well the service runs: punctual departures, even headways, and where buses are slow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.journeys import (DEPARTURE, JOURNEY, KEY, STATIONARY_MPH, journey_segments,
                                           ordered_journeys, with_segment_measures)
from fleetpulse.operators.medians import median_agg, with_median_ranks

EARLY_SECONDS = -60
LATE_SECONDS = 360
CELLS_PER_DEGREE = 100

PUNCTUALITY_GROUP = ["operator_ref", "line_ref", "direction_ref", "hour_num"]
HEADWAY_GROUP = ["operator_ref", "line_ref", "direction_ref", "origin_ref", "departure_date"]


def located_reports(locations: DataFrame) -> DataFrame:
    """Reports with a timestamp and a position on the globe."""
    return locations.where(F.col("timestamp").isNotNull() & F.col("vehicle_lat").between(-90, 90)
                           & F.col("vehicle_lon").between(-180, 180))


def journey_departures(locations: DataFrame) -> DataFrame:
    """When each journey was due to leave its origin, and when its bus first moved.

    ``left_at`` is the time of the report that starts the journey's first segment at
    1 mph or more. Journeys that never move are left out. The descriptive columns come
    from the journey's first report.
    """
    described = ["operator_ref", "line_ref", "direction_ref", "origin_ref", DEPARTURE]
    first = F.when(F.col("seq") == 1, F.struct(*described))
    measured = (ordered_journeys(located_reports(locations))
                .select(*JOURNEY, "seq", "timestamp", "prev_timestamp", "prev_lat", "prev_lon",
                        "vehicle_lat", "vehicle_lon", first.alias("_first"))
                .transform(with_segment_measures))
    moving = F.when(F.col("speed") >= STATIONARY_MPH, F.col("seq"))
    return (measured.groupBy(*JOURNEY)
            .agg(F.min_by("_first", "seq").alias("_first"), F.min_by("prev_timestamp", moving).alias("left_at"))
            .where(F.col("left_at").isNotNull())
            .select(KEY, "_first.*", "left_at"))


def departure_punctuality(locations: DataFrame) -> DataFrame:
    """Early, punctual and late departures per operator, line, direction and hour of day.

    A journey is early when it leaves over a minute before its time, and late from six
    minutes after it. Delays are in seconds.
    """
    delay = (F.unix_micros("left_at") - F.unix_micros(DEPARTURE)) / F.lit(1e6)
    delays = journey_departures(locations).select(
        "operator_ref", "line_ref", "direction_ref", F.hour(DEPARTURE).alias("hour_num"), delay.alias("delay"))
    early, late = F.col("delay") < EARLY_SECONDS, F.col("delay") >= LATE_SECONDS
    return (with_median_ranks(delays, PUNCTUALITY_GROUP, ["delay"]).groupBy(*PUNCTUALITY_GROUP)
            .agg(F.count(F.lit(1)).alias("num_journeys"), F.count_if(early).alias("num_early"),
                 F.count_if(~early & ~late).alias("num_on_time"), F.count_if(late).alias("num_late"),
                 F.min("delay").alias("delay_min_s"), median_agg("delay").alias("delay_med_s"),
                 F.avg("delay").alias("delay_mean_s"), F.max("delay").alias("delay_max_s")))


def _minutes_since_last(time: str) -> Column:
    """Minutes since the group's previous value of ``time``, in ascending order."""
    earlier = F.lag(time).over(Window.partitionBy(*HEADWAY_GROUP).orderBy(time))
    return (F.unix_micros(time) - F.unix_micros(earlier)) / F.lit(6e7)


def _mean_wait(gap: str) -> Column:
    """Mean wait of passengers who arrive at random between buses ``gap`` minutes apart."""
    total = F.sum(gap)
    return F.when(total > 0, F.sum(F.col(gap) * F.col(gap)) / (2 * total))


def excess_waiting_time(locations: DataFrame) -> DataFrame:
    """Waits at each line's origin per departure day: by timetable, as run, and the excess.

    Waits are null where a group has fewer than two different times.
    """
    gaps = (journey_departures(locations).withColumn("departure_date", F.to_date(DEPARTURE))
            .withColumn("_scheduled", _minutes_since_last(DEPARTURE))
            .withColumn("_actual", _minutes_since_last("left_at")))
    return (gaps.groupBy(*HEADWAY_GROUP)
            .agg(F.count(F.lit(1)).alias("num_journeys"), _mean_wait("_scheduled").alias("scheduled_wait_min"),
                 _mean_wait("_actual").alias("actual_wait_min"))
            .withColumn("excess_wait_min", F.col("actual_wait_min") - F.col("scheduled_wait_min")))


def _cell(degrees: str) -> Column:
    """Number of the map cell, counted from the equator or the prime meridian.

    Whole millionths of a degree are divided, so that a border such as 2.9 is exact.
    """
    millionths = F.round(F.col(degrees) * F.lit(1e6))
    return F.floor(millionths / F.lit(1_000_000 // CELLS_PER_DEGREE)).cast("int")


def speed_map(locations: DataFrame) -> DataFrame:
    """Segment speeds per map cell of 0.01 degrees and hour of day.

    A segment counts where and when it starts. GPS jumps are kept.
    """
    cell = ["lat_cell", "lon_cell", "hour_num"]
    segments = journey_segments(located_reports(locations)).select(
        _cell("prev_lat").alias("lat_cell"), _cell("prev_lon").alias("lon_cell"),
        F.hour("prev_timestamp").alias("hour_num"), KEY, "time", "dist", "speed")
    return (with_median_ranks(segments, cell, ["speed"]).groupBy(*cell)
            .agg(F.count(F.lit(1)).alias("num_segments"), F.count_distinct(KEY).alias("num_journeys"),
                 F.count_if(F.col("speed") < STATIONARY_MPH).alias("num_stationary"),
                 median_agg("speed").alias("speed_med_mph"), F.sum("time").alias("time_total_hrs"),
                 F.sum("dist").alias("dist_total_miles")))
