"""Summarising jobs: keep the journey-summary table in step with the history.

Every job computes journey summaries for a set of departure days in one Spark job
(never a loop of small jobs), then rewrites only those days of the table.
Duplicate removal works per departure hour, so a range gives the same rows however
it is split.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.journey_stats import journey_summaries
from fleetpulse.schemas import SUMMARY_NAMES
from fleetpulse.session import checkpoint_root, ensure_utc
from fleetpulse.sources.history import as_datetime, location_range_scan, read_history
from fleetpulse.sources.summary_store import (read_summaries, replace_days, replace_range,
                                              upsert_summaries)

DEPARTURE = "origin_aimed_departure_time"
KEY = "journey_date_line_ref"


def departure_bounds(history: DataFrame) -> DataFrame:
    """One row: earliest and latest timetabled departure (nulls skipped)."""
    return history.agg(F.min(DEPARTURE).alias("first_departure"),
                       F.max(DEPARTURE).alias("last_departure"))


def complete_departure_days(history: DataFrame) -> DataFrame:
    """Every date from the first departure date up to, not including, the last one.

    The last date may still be receiving reports. Built from the one-row bounds with
    ``sequence`` and ``explode``; no list passes through the driver.
    """
    bounds = departure_bounds(history).select(
        F.to_date("first_departure").alias("a"), F.to_date("last_departure").alias("b"))
    days = bounds.where(F.col("a") < F.col("b")).select(
        F.explode(F.sequence("a", F.date_sub("b", 1))).alias("departure_date"))
    return days.select(
        "departure_date",
        F.col("departure_date").cast("timestamp").alias("day_start"),
        F.date_add("departure_date", 1).cast("timestamp").alias("day_end"))


def complete_day_range(history: DataFrame) -> tuple[dt.date, dt.date] | None:
    """[first date, last date) of complete departure days, or None when there are none."""
    row = departure_bounds(history).first()
    if row.first_departure is None:
        return None
    a, b = row.first_departure.date(), row.last_departure.date()
    return (a, b) if a < b else None


def summaries_for_range(history: DataFrame, start, end) -> DataFrame:
    """Journey summaries of the reports departing in [start, end)."""
    return journey_summaries(location_range_scan(history, start, end))


def journey_summary_write(spark: SparkSession, history_paths: Sequence[str], table: str,
                          start, end) -> None:
    """Upsert the summaries of journeys departing in [start, end) by journey key."""
    history = read_history(spark, history_paths)
    upsert_summaries(spark, table, summaries_for_range(history, start, end))


def summarise_range(spark: SparkSession, history_paths: Sequence[str], table: str,
                    start, end) -> None:
    """Recompute [start, end) (hour-aligned) and make it exactly so in the table."""
    ensure_utc(spark)
    history = read_history(spark, history_paths)
    replace_range(spark, table, summaries_for_range(history, start, end), start, end)


def summarise_previous_day(spark: SparkSession, history_paths: Sequence[str], table: str,
                           as_of) -> None:
    """Summarise the journeys that departed on the day before ``as_of`` (a date)."""
    day = as_datetime(as_of).date()
    start = dt.datetime.combine(day - dt.timedelta(days=1), dt.time())
    summarise_range(spark, history_paths, table, start, dt.datetime.combine(day, dt.time()))


def backfill_complete_days(spark: SparkSession, history_paths: Sequence[str],
                           table: str) -> None:
    """Summarise every complete departure day of the history into the table."""
    ensure_utc(spark)
    history = read_history(spark, history_paths)
    days = complete_day_range(history)
    if days is None:
        return
    start, end = (dt.datetime.combine(d, dt.time()) for d in days)
    replace_range(spark, table, summaries_for_range(history, start, end), start, end)


def late_report_days(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Per departure day: reports that arrived after the day was last summarised.

    ``runs`` logs per departure date the highest report id that a summarising run had
    seen. All reports of a day that no run has read are late. Arrival is judged by id.
    """
    days = history.where(F.col(DEPARTURE).isNotNull()).select("id", F.to_date(DEPARTURE).alias("departure_date"))
    seen = (runs.groupBy("departure_date").agg(F.max("last_location_id").alias("last_location_id")))
    late = F.col("last_location_id").isNull() | (F.col("id") > F.col("last_location_id"))
    # One row per calendar day, so the reports can be counted map-side without a shuffle of their own.
    return (days.join(F.broadcast(seen), "departure_date", "left")
            .groupBy("departure_date", "last_location_id")
            .agg(F.count(F.lit(1)).alias("n_reports"), F.count_if(late).alias("n_late")))


def _differs(a: Column, b: Column, is_double: bool) -> Column:
    if is_double:
        close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
        return ~(F.coalesce(close, F.lit(False)) | (a.isNull() & b.isNull()))
    return ~a.eqNullSafe(b)


FINDINGS = ("departure_date date, n_stored bigint, n_computed bigint, n_missing bigint, n_extra bigint, "
            "n_changed bigint, stale boolean")


def stale_days(stored: DataFrame, computed: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Per day of [first, end): how stored summaries differ from recomputed ones.

    ``stored`` is the summary table with its ``departure_date`` partitions, of which
    only the days in question are read. Stored rows without a key are always extra.
    """
    last = end - dt.timedelta(days=1)
    days = stored.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("departure_date"))
    in_days = F.col("departure_date").between(F.lit(first), F.lit(last))
    c = computed.withColumns({"departure_date": F.to_date("hour"), "_join": F.col(KEY)}).where(in_days)
    # Rows without a key match nothing; their ids keep them from hashing to one partition.
    s = stored.where(in_days).withColumn("_join", F.coalesce(KEY, F.col("id").cast("string")))
    types = dict(stored.dtypes)
    joined = s.alias("s").join(
        c.alias("c"), (F.col("s.departure_date") == F.col("c.departure_date"))
        & (F.col("s._join") == F.col("c._join")) & (F.col(f"s.{KEY}") == F.col(f"c.{KEY}")), "full_outer")
    changed = F.lit(False)
    for col in SUMMARY_NAMES:
        changed = changed | _differs(F.col(f"s.{col}"), F.col(f"c.{col}"), types[col] == "double")
    has_s, has_c = F.col("s.id").isNotNull(), F.col(f"c.{KEY}").isNotNull()
    pairs = joined.select(
        F.coalesce("s.departure_date", "c.departure_date").alias("departure_date"),
        has_s.alias("has_s"), F.when(has_c, F.col(f"c.{KEY}")).alias("computed_key"),
        F.when(has_s & has_c & changed, F.col(f"c.{KEY}")).alias("changed_key"))
    counts = pairs.groupBy("departure_date").agg(
        F.count_if("has_s").alias("n_stored"),
        F.count_distinct("computed_key").alias("n_computed"),
        F.count_if(F.col("computed_key").isNotNull() & ~F.col("has_s")).alias("n_missing"),
        F.count_if(F.col("has_s") & F.col("computed_key").isNull()).alias("n_extra"),
        F.count_distinct("changed_key").alias("n_changed"))
    out = days.join(counts, "departure_date", "left")
    for n in ("n_stored", "n_computed", "n_missing", "n_extra", "n_changed"):
        out = out.withColumn(n, F.coalesce(F.col(n), F.lit(0)).cast("long"))
    out = out.select("departure_date", "n_stored", "n_computed", "n_missing", "n_extra",
                     "n_changed")
    return out.withColumn("stale", (F.col("n_missing") + F.col("n_extra") + F.col("n_changed")) > 0)


def resummarise_stale_days(spark: SparkSession, history_paths: Sequence[str],
                           table: str) -> DataFrame:
    """Find stale complete days and rewrite only those. Returns the findings.

    The summaries are computed once, staged, and serve both the comparison and the
    rewrite.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    history = read_history(spark, history_paths)
    days = complete_day_range(history)
    if days is None:
        return spark.createDataFrame([], FINDINGS)
    start, end = (dt.datetime.combine(d, dt.time()) for d in days)
    computed = summaries_for_range(history, start, end).checkpoint(eager=True)
    findings = stale_days(read_summaries(spark, table), computed, *days).checkpoint(eager=True)
    stale = [r[0] for r in findings.where("stale").select("departure_date").collect()]
    if stale:
        replace_days(spark, table, computed, stale)
    return findings
