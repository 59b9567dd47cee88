"""Slow, typical and fast speeds of each line over any span of days, from stored sketches.

Medians of days can't be combined into the median of a week. Mergeable sketches can: one for each
departure day and line is stored once, and a span of days merges its sketches without reading
the history again. Sketches are small and built map-side, so a busy line needs no task of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.operators.journeys import DEPARTURE, JOURNEY, ordered_journeys, with_segment_measures
from fleetpulse.operators.service_quality import located_reports

LINE = ["operator_ref", "line_ref", "direction_ref"]
# Ranks are off by about 0.15 % of the values. Up to this many values are kept as they are.
SKETCH_SIZE = 2048
QUANTILES = {"speed_p10_mph": 0.1, "speed_p50_mph": 0.5, "speed_p90_mph": 0.9}


def daily_speeds(locations: DataFrame) -> DataFrame:
    """(departure_date, line, num_segments, speeds): a sketch of the segment speeds of each day and line.

    A segment belongs to the line and the timetabled departure of its journey's first report.
    """
    first = Window.partitionBy(*JOURNEY).orderBy("seq")
    segments = (ordered_journeys(located_reports(locations))
                .withColumns({c: F.first(c).over(first) for c in [*LINE, DEPARTURE]})
                .transform(with_segment_measures).where(F.col("speed").isNotNull()))
    return (segments.groupBy(F.to_date(DEPARTURE).alias("departure_date"), *LINE)
            .agg(F.count(F.lit(1)).alias("num_segments"), F.kll_sketch_agg_double("speed", SKETCH_SIZE).alias("speeds")))


def store_daily_speeds(locations: DataFrame, path: str) -> None:
    """Write the sketches of the days in ``locations``, replacing what was stored for them."""
    (daily_speeds(locations).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("departure_date").parquet(path))


def speed_quantiles(spark: SparkSession, path: str, last_date: dt.date, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Speeds that a tenth, half and nine tenths of a line's segments don't exceed.

    One row per line and number of days in ``spans``, for the departure days that end with
    ``last_date``. Only the stored days of the longest span are read.
    """
    age = F.date_diff(F.lit(last_date), "departure_date")
    stored = spark.read.parquet(path).where(
        F.col("departure_date").between(last_date - dt.timedelta(days=max(spans) - 1), last_date))
    in_span = F.filter(F.array(*map(F.lit, spans)), lambda days: age < days)
    merged = (stored.withColumn("num_days", F.explode(in_span)).groupBy("num_days", *LINE)
              .agg(F.sum("num_segments").alias("num_segments"), F.kll_merge_agg_double("speeds", SKETCH_SIZE).alias("speeds")))
    return merged.select("num_days", *LINE, "num_segments", *[
        F.kll_sketch_get_quantile_double("speeds", F.lit(p)).alias(name) for name, p in QUANTILES.items()])
