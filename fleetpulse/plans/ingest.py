"""Batch ingestion: landed polls to the location history and the quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schemas import LOCATION_NAMES
from fleetpulse.session import ensure_utc
from fleetpulse.sources.history import append_reports, logged_polls, path_exists, within_polls
from fleetpulse.sources.siri import (parsed_polls, rejected_rows, scanned_activities,
                                     typed_activities)


def ingest_polls(spark: SparkSession, polls: DataFrame, history_paths: Sequence[str],
                 append_path: str, log_path: str, quarantine_path: str) -> DataFrame:
    """Parse, validate and append every valid activity; quarantine the rest.

    A poll with a bad activity still contributes its valid activities. Polls already
    in the ingest log are skipped, so a re-run appends and quarantines nothing new.
    Returns the appended rows.
    """
    ensure_utc(spark)
    if path_exists(spark, log_path):
        polls = polls.join(logged_polls(spark, polls, log_path).select("poll_seq"), "poll_seq", "left_anti")
    parsed = parsed_polls(polls).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return ingest_parsed(spark, parsed, history_paths, append_path, log_path, quarantine_path)
    finally:
        parsed.unpersist()


def ingest_parsed(spark: SparkSession, parsed: DataFrame, history_paths: Sequence[str],
                  append_path: str, log_path: str, quarantine_path: str) -> DataFrame:
    """``ingest_polls`` for polls that are parsed already (``parsed_polls``, best persisted)."""
    rejects = rejected_rows(parsed)
    if path_exists(spark, quarantine_path):  # an earlier try may have written some
        held = within_polls(spark.read.parquet(quarantine_path), parsed).alias("held")
        rejects = rejects.alias("new").join(
            held, (F.col("new.poll_seq") == F.col("held.poll_seq"))
            & F.col("new.position").eqNullSafe(F.col("held.position")), "left_anti")
    (rejects.withColumn("quarantined_at", F.current_timestamp())
     .write.mode("append").parquet(quarantine_path))
    scanned = scanned_activities(parsed).where(F.col("reject_reason").isNull())
    reports = typed_activities(scanned).select("poll_seq", "position", *[
        c for c in LOCATION_NAMES if c != "id"])
    return append_reports(spark, reports, history_paths, append_path, log_path,
                          polls=parsed.select("poll_seq"))
