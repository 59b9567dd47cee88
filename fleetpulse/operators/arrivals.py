"""How long a bus still needs to the end of its journey, learned from earlier journeys.

What is left of a journey depends mostly on how long it has been under way. The typical rest is
learned for each five minutes of a journey, for all lines and for each line. It is a small table,
stored once, from which any later report is forecast by lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.journeys import DEPARTURE, JOURNEY, KEY, ordered_journeys
from fleetpulse.operators.service_quality import located_reports

LINE = ["operator_ref", "line_ref", "direction_ref"]
SLOT_MINUTES = 5
LAST_SLOT = 36  # later parts of a journey are taken together
# A line's own figure weighs as much as the figure of all lines once it rests on this many journeys.
LINE_WEIGHT = 20


def _under_way(locations: DataFrame) -> DataFrame:
    """Prepared reports with the line of their journey's first one and the journey's slot of time."""
    in_order = Window.partitionBy(*JOURNEY).orderBy("seq")
    minutes = (F.unix_micros("timestamp") - F.unix_micros(F.first("timestamp").over(in_order))) / F.lit(6e7)
    return (ordered_journeys(located_reports(locations))
            .withColumns({c: F.first(c).over(in_order) for c in LINE} | {
                "slot": F.least(F.floor(minutes / SLOT_MINUTES), F.lit(LAST_SLOT)).cast("int")}))


def remaining_minutes(locations: DataFrame, before: dt.date) -> DataFrame:
    """(level, line, slot, num_journeys, minutes) learned from journeys due to depart before a date.

    ``minutes`` is the median time to the journey's last report. ``level`` tells what it is
    for: ``line`` and slot, ``slot`` of all lines, or ``all`` reports.
    """
    whole = Window.partitionBy(*JOURNEY)
    left = (F.unix_micros(F.max("timestamp").over(whole)) - F.unix_micros("timestamp")) / F.lit(6e7)
    rests = _under_way(locations.where(F.col(DEPARTURE) < F.lit(before))).select(KEY, *LINE, "slot", left.alias("left"))
    learned = [F.approx_count_distinct(KEY).alias("num_journeys"), F.percentile_approx("left", 0.5, 1000).alias("minutes")]
    level = F.when(F.grouping_id() == 0, "line").when(F.grouping("slot") == 0, "slot").otherwise("all")
    return (rests.groupingSets([[*map(F.col, LINE), F.col("slot")], [F.col("slot")], []], *LINE, "slot")
            .agg(level.alias("level"), *learned).where("minutes is not null")
            .select("level", *LINE, "slot", "num_journeys", "minutes"))


def arrival_forecast(locations: DataFrame, learned: DataFrame, first_date: dt.date) -> DataFrame:
    """Minutes that the bus still needs to its journey's end, at every report from a date on.

    ``learned`` is the stored result of ``remaining_minutes``. If it is empty, nothing is forecast.
    Only the journey's earlier reports are looked at, so a forecast never changes afterwards.
    Lines with few learned journeys lean on the figures of all lines.
    """
    reports = _under_way(locations.where(F.col(DEPARTURE) >= F.lit(first_date))).select("id", KEY, *LINE, "slot")
    of_line = learned.where("level = 'line'").select(
        *[F.col(c).alias(f"_{c}") for c in [*LINE, "slot"]], "num_journeys", F.col("minutes").alias("of_line"))
    of_slot = learned.where("level = 'slot'").select("slot", F.col("minutes").alias("of_slot"))
    overall = learned.where("level = 'all'").select(F.col("minutes").alias("overall"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*LINE, "slot"]]
    weight = F.coalesce("num_journeys", F.lit(0))
    general = F.coalesce("of_slot", "overall")
    forecast = (weight * F.coalesce("of_line", F.lit(0.0)) + LINE_WEIGHT * general) / (weight + LINE_WEIGHT)
    return (reports.join(F.broadcast(overall)).join(of_slot, "slot", "left").join(of_line, same, "left")
            .select("id", KEY, forecast.alias("forecast_min")))
