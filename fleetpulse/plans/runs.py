"""Standard runs of every job over a folder of tables.

Each ``run_*`` function takes a session and a folder holding the tables as
``feed_polls.parquet``, ``bus_location.parquet``, ``partner_location.parquet``,
``journey_summary.parquet`` and ``summary_runs.parquet``, and returns the job's result as a DataFrame. Parameters default to the values of
the standard run (operator KTRX, report start 2024-03-06, and so on). Jobs that
write do so into fresh folders under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import geodesic_miles, geodesic_solution
from fleetpulse.operators import hour_stats as hours
from fleetpulse.operators import journey_stats as stats
from fleetpulse.operators import journeys as jr
from fleetpulse.operators import reports as rp
from fleetpulse.operators import service_quality as quality
from fleetpulse.operators import snapshot as snap
from fleetpulse.operators import arrivals, line_routes, speed_quantiles, stop_places, tracks
from fleetpulse.plans import reporting, summarise
from fleetpulse.plans.ingest import ingest_polls
from fleetpulse.schemas import LOCATION_COLUMNS, LOCATION_NAMES, STORED_SUMMARY_NAMES
from fleetpulse.session import ensure_utc, scratch_dir
from fleetpulse.sources import history as hist
from fleetpulse.sources import siri
from fleetpulse.sources.publish import publish_documents
from fleetpulse.streaming import collector, shifts
from fleetpulse.streaming import ingest as stream_ingest
from fleetpulse.streaming import snapshots as stream_snap

REPORT_START = dt.date(2024, 3, 6)
KEY = "journey_date_line_ref"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, "bus_location")).select(*LOCATION_NAMES)


def partner_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, "partner_location")).select(*LOCATION_NAMES)


def all_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location history together with that of partner operators."""
    return locations(spark, data_dir).unionByName(partner_locations(spark, data_dir))


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return siri.read_polls(spark, table_path(data_dir, "feed_polls"), spark.sparkContext.defaultParallelism)


def stored_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, "journey_summary")).select(*STORED_SUMMARY_NAMES)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A job's output table, or no rows when the job wrote none."""
    names = [c.split()[0] for c in schema.split(",")]
    if hist.path_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*names)
    return spark.createDataFrame([], schema)


LOCATION_DDL = ", ".join(f"{n} {t.simpleString()}" for n, t in LOCATION_COLUMNS)


def poll_landing(data_dir: str) -> str:
    """The poll table as a file-stream source (a one-file glob)."""
    return f"{data_dir.rstrip('/')}/[f]eed_polls.parquet"


# Feed polls ---------------------------------------------------------------------------

def run_siri_activity_scan(spark, data_dir):
    return siri.siri_activity_scan(polls(spark, data_dir))


def run_activity_flatten(spark, data_dir):
    return siri.activity_flatten(polls(spark, data_dir))


def run_poll_validation(spark, data_dir):
    return siri.poll_validation(polls(spark, data_dir))


def run_poll_rejects(spark, data_dir):
    """Write the rejects to a new quarantine table and return what it holds."""
    path = scratch_dir(spark, "quarantine")
    siri.poll_rejects(polls(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def run_timestamp_normalise(spark, data_dir):
    return siri.timestamp_normalise(polls(spark, data_dir))


def run_snapshot_projection(spark, data_dir):
    return snap.snapshot_projection(polls(spark, data_dir))


def run_snapshot_document(spark, data_dir):
    return snap.snapshot_document(polls(spark, data_dir))


def run_ingest_polls_to_history(spark, data_dir):
    work = scratch_dir(spark, "ingest")
    return ingest_polls(spark, polls(spark, data_dir), [table_path(data_dir, "bus_location")],
                        f"{work}/history", f"{work}/ingest_log", f"{work}/quarantine")


def run_location_append(spark, data_dir):
    work = scratch_dir(spark, "append")
    base = table_path(data_dir, "bus_location")
    ingest_polls(spark, polls(spark, data_dir), [base], f"{work}/history",
                 f"{work}/ingest_log", f"{work}/quarantine")
    return hist.read_history(spark, [base, f"{work}/history"]).select(*LOCATION_NAMES)


def run_stream_ingest_history(spark, data_dir):
    ensure_utc(spark)
    work = scratch_dir(spark, "stream-ingest")
    q = stream_ingest.start_history_ingest(
        spark, poll_landing(data_dir), [table_path(data_dir, "bus_location")],
        f"{work}/history", f"{work}/ingest_log", f"{work}/quarantine", f"{work}/checkpoint",
        available_now=True, parallelism=spark.sparkContext.defaultParallelism)
    try:
        q.awaitTermination()
    finally:
        q.stop()
    return read_or_empty(spark, f"{work}/history", LOCATION_DDL)


def run_stream_latest_snapshot(spark, data_dir):
    ensure_utc(spark)
    work = scratch_dir(spark, "stream-snapshot")
    q = stream_snap.start_latest_snapshot(spark, poll_landing(data_dir), f"{work}/latest",
                                          f"{work}/published", f"{work}/checkpoint",
                                          available_now=True,
                                          parallelism=spark.sparkContext.defaultParallelism)
    try:
        q.awaitTermination()
    finally:
        q.stop()
    return read_or_empty(spark, f"{work}/latest", "operator_code string, poll_seq bigint, "
                         "polled_at timestamp, snapshot string")


def run_stream_throttled_publish(spark, data_dir, n: int = 3):
    ensure_utc(spark)
    work = scratch_dir(spark, "stream-throttled")
    q = stream_snap.start_throttled_publish(spark, poll_landing(data_dir), f"{work}/publications",
                                            f"{work}/published", f"{work}/checkpoint", n=n,
                                            available_now=True,
                                            parallelism=spark.sparkContext.defaultParallelism)
    try:
        q.awaitTermination()
    finally:
        q.stop()
    return read_or_empty(spark, f"{work}/publications", "operator_code string, "
                         "publish_number bigint, poll_seq bigint, snapshot string")


def run_feed_collector(spark, data_dir, n: int = 3, object_name: str = "current_bus_locations.json"):
    """What the collector appended and published for each operator."""
    ensure_utc(spark)
    work = scratch_dir(spark, "collector")
    q = collector.start_collector(
        spark, poll_landing(data_dir), [table_path(data_dir, "bus_location")], f"{work}/history", f"{work}/ingest_log",
        f"{work}/quarantine", f"{work}/state", f"{work}/live", f"{work}/published", f"{work}/checkpoint", n=n,
        object_name=object_name, available_now=True, parallelism=spark.sparkContext.defaultParallelism)
    try:
        q.awaitTermination()
    finally:
        q.stop()
    return collector.collected(collector.newest_state(spark, f"{work}/state"), object_name)


def run_compressed_json_publish(spark, data_dir):
    """Publish the latest snapshot per operator and the daily report; list the objects."""
    ensure_utc(spark)
    work = scratch_dir(spark, "publish-run")
    latest = stream_snap.latest_per_operator(stream_snap.good_poll_documents(polls(spark, data_dir)))
    paths = publish_documents(spark, latest, "snapshot", f"{work}/snapshots",
                              stream_snap.SNAPSHOT_NAME, key_col="operator_code")
    reporting.daily_report(spark, stored_summaries(spark, data_dir), REPORT_START, f"{work}/report")
    paths.append(f"{work}/report/{reporting.REPORT_NAME}")
    return (spark.read.format("binaryFile").load(paths)
            .select(F.col("path").alias("object"), F.col("length").alias("bytes")))


# Location history ---------------------------------------------------------------------

def run_operator_filter(spark, data_dir, codes=("KTRX",)):
    return hist.operator_filter(locations(spark, data_dir), codes)


def run_location_range_scan(spark, data_dir, start=dt.datetime(2024, 3, 10),
                            end=dt.datetime(2024, 3, 11)):
    return hist.location_range_scan(locations(spark, data_dir), start, end)


def run_direction_recode(spark, data_dir):
    return locations(spark, data_dir).select(
        "id", "direction_ref", snap.direction_code(F.col("direction_ref")).alias("direction_code"))


def run_departure_hour(spark, data_dir):
    return jr.with_departure_hour(locations(spark, data_dir)).select(
        "id", "origin_aimed_departure_time", "hour")


def run_vehicle_journey_date_key(spark, data_dir):
    return jr.with_journey_keys(locations(spark, data_dir)).select("id", "vehicle_journey_date_ref")


def run_journey_key(spark, data_dir):
    return jr.with_journey_keys(locations(spark, data_dir)).select("id", KEY)


def run_dedup_reports(spark, data_dir):
    return jr.with_departure_hour(locations(spark, data_dir)).transform(jr.dedup_reports_early)


def _deduped_keyed(spark, data_dir):
    return (locations(spark, data_dir).transform(jr.can_form_journeys)
            .transform(jr.with_departure_hour).transform(jr.dedup_reports_early).transform(jr.with_journey_keys))


def run_journey_report_counts(spark, data_dir):
    return jr.journey_report_counts(_deduped_keyed(spark, data_dir))


def run_short_journey_filter(spark, data_dir, drop_threshold: int = 2):
    return jr.ordered_journeys(locations(spark, data_dir), drop_threshold).select("id", KEY)


def run_preprocess_locations(spark, data_dir):
    return jr.preprocess_locations(locations(spark, data_dir))


def run_report_ordering(spark, data_dir):
    return jr.ordered_journeys(locations(spark, data_dir)).select("id", KEY, "timestamp", "seq")


def run_consecutive_pairs(spark, data_dir):
    return jr.consecutive_pairs(jr.ordered_journeys(locations(spark, data_dir))).drop(*jr.JOURNEY_CELL)


def run_zero_duration_filter(spark, data_dir):
    pairs = jr.consecutive_pairs(jr.ordered_journeys(locations(spark, data_dir)))
    return jr.zero_duration_filter(pairs).select(KEY, "seq", "prev_id", "id", "time_hrs")


def run_segment_distance(spark, data_dir):
    pairs = jr.consecutive_pairs(jr.ordered_journeys(locations(spark, data_dir)))
    return geodesic_miles(pairs, "prev_lat", "prev_lon", "lat", "lon").select(
        KEY, "seq", "dist_miles")


def run_unconverged_segments(spark, data_dir, tolerance: float = 1e-12):
    """Every consecutive pair with its distance, the iteration's last change and a flag.

    ``unconverged`` marks pairs (nearly antipodal points) whose distance iteration
    had not settled, so they can be checked or recomputed. The flag is a column
    rather than a filter: a filter on the residual would be pushed down through the
    unrolled iteration and inline it.
    """
    pairs = jr.consecutive_pairs(jr.ordered_journeys(locations(spark, data_dir)))
    solved = geodesic_solution(pairs, "prev_lat", "prev_lon", "lat", "lon")
    return solved.select(KEY, "seq", "prev_lat", "prev_lon", "lat", "lon", "dist_miles",
                         "geodesic_residual",
                         F.coalesce(F.col("geodesic_residual") > tolerance, F.lit(False))
                         .alias("unconverged"))


def run_journey_segments(spark, data_dir):
    return jr.journey_segments(locations(spark, data_dir)).select(KEY, "seq", "time", "dist", "speed")


def run_segment_speed(spark, data_dir):
    seg = jr.journey_segments(locations(spark, data_dir))
    return seg.select(KEY, "seq", F.col("time").alias("time_hrs"), F.col("dist").alias("dist_miles"),
                      F.col("speed").alias("speed_mph"),
                      (F.col("speed") < jr.STATIONARY_MPH).alias("stationary"))


def run_stationary_counts(spark, data_dir):
    return stats.stationary_counts(jr.journey_segments(locations(spark, data_dir)))


def run_journey_stats(spark, data_dir):
    return stats.journey_stats(jr.journey_segments(locations(spark, data_dir)))


def run_journey_metadata(spark, data_dir):
    return stats.journey_metadata(jr.ordered_journeys(locations(spark, data_dir)))


def run_journey_summaries(spark, data_dir):
    return stats.journey_summaries(locations(spark, data_dir))


def run_journey_summaries_approx(spark, data_dir):
    return stats.journey_summaries_approx(locations(spark, data_dir))


def run_hour_summaries(spark, data_dir):
    return hours.hour_summaries(stats.journey_summaries(locations(spark, data_dir)))


def run_hour_summaries_as_written(spark, data_dir):
    return hours.hour_summaries(stats.journey_summaries(locations(spark, data_dir)), as_written=True)


def run_journey_summaries_by_operator(spark, data_dir):
    return stats.journey_summaries_by_operator(all_operators(spark, data_dir))


def run_hour_summaries_by_operator(spark, data_dir):
    summaries = stats.journey_summaries_by_operator(all_operators(spark, data_dir))
    return hours.hour_summaries(summaries, apart=["operator_ref"])


def run_departure_punctuality(spark, data_dir):
    return quality.departure_punctuality(locations(spark, data_dir))


def run_excess_waiting_time(spark, data_dir):
    return quality.excess_waiting_time(locations(spark, data_dir))


def run_speed_map(spark, data_dir):
    return quality.speed_map(locations(spark, data_dir))


def run_smoothed_tracks(spark, data_dir):
    return tracks.smoothed_tracks(locations(spark, data_dir))


def run_bus_bunching(spark, data_dir):
    return tracks.bus_bunching(locations(spark, data_dir))


def run_joint_journeys(spark, data_dir):
    return tracks.joint_journeys(locations(spark, data_dir), partner_locations(spark, data_dir))


def run_speed_quantiles(spark, data_dir, last_date=dt.date(2024, 3, 30), spans=(7, 30)):
    """Store every day's speeds, then answer the spans from what is stored."""
    path = scratch_dir(spark, "daily-speeds")
    speed_quantiles.store_daily_speeds(locations(spark, data_dir), path)
    return speed_quantiles.speed_quantiles(spark, path, last_date, spans)


def run_stop_places(spark, data_dir):
    return stop_places.stop_places(locations(spark, data_dir))


def run_line_routes(spark, data_dir):
    return line_routes.line_routes(locations(spark, data_dir))


def run_arrival_forecast(spark, data_dir, first_date=dt.date(2024, 3, 25)):
    """Learn and store what is left of journeys, then forecast the later ones from it."""
    path = scratch_dir(spark, "remaining-minutes")
    arrivals.remaining_minutes(locations(spark, data_dir), first_date).write.parquet(path)
    return arrivals.arrival_forecast(locations(spark, data_dir), spark.read.parquet(path), first_date)


def run_vehicle_shifts(spark, data_dir):
    """Read all reports as a stream, then return the shifts found."""
    ensure_utc(spark)
    path = scratch_dir(spark, "shifts")
    shifts.start_shifts(spark, f"{data_dir.rstrip('/')}/[b]us_location.parquet", path, available_now=True).awaitTermination()
    return shifts.vehicle_shifts(spark, path)


def run_late_report_days(spark, data_dir):
    runs = spark.read.parquet(table_path(data_dir, "summary_runs"))
    return summarise.late_report_days(locations(spark, data_dir), runs)


def run_departure_bounds(spark, data_dir):
    return summarise.departure_bounds(locations(spark, data_dir))


def run_complete_departure_days(spark, data_dir):
    return summarise.complete_departure_days(locations(spark, data_dir))


# Stored summaries and reports ---------------------------------------------------------

def run_trailing_window_filter(spark, data_dir, start=REPORT_START, n_days: int = 7):
    return rp.trailing_window_filter(stored_summaries(spark, data_dir), start, n_days).select(
        "id", "line_ref", "direction_ref", KEY, "hour", "num_points_stationary",
        "time_total_hrs", "speed_mean_mph", "speed_med_mph")


def run_detailed_report(spark, data_dir, start=REPORT_START):
    return rp.detailed_report(stored_summaries(spark, data_dir), start, 7)


def run_hour_of_day_report(spark, data_dir, start=REPORT_START):
    return rp.hour_of_day_report(stored_summaries(spark, data_dir), start, 30)


def run_report_format(spark, data_dir, start=REPORT_START):
    return rp.report_format(rp.detailed_report(stored_summaries(spark, data_dir), start, 7))


def run_report_document(spark, data_dir, start=REPORT_START):
    return rp.report_document(stored_summaries(spark, data_dir), start, 7, 30)


def run_daily_report(spark, data_dir, start=REPORT_START):
    work = scratch_dir(spark, "daily-report")
    return reporting.daily_report(spark, stored_summaries(spark, data_dir), start, work)


def run_hour_stats(spark, data_dir):
    return hours.hour_stats(stored_summaries(spark, data_dir))


def run_hour_metadata(spark, data_dir):
    return hours.hour_metadata(stored_summaries(spark, data_dir))
