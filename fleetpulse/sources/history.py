"""The location history: an append-only table of position reports.

A history is one or more Parquet folders read together: typically a table that
already exists, read as it is, plus the folder this library appends to, partitioned
by ``departure_date`` (the UTC date of the timetabled departure). Range scans on the
departure prune those partitions.

Appends give each new report an ``id`` above every existing id, increasing in
(poll_seq, position). A small ingest log records which polls were appended, so
appending the same polls again adds nothing. Beside it, ``<log>_ids`` holds the first id
of each poll, written before its reports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schemas import LOCATION_NAMES
from fleetpulse.session import checkpoint_root, ensure_utc

DEPARTURE = "origin_aimed_departure_time"
# Ids of one poll are base + (poll_seq - first poll_seq of the batch) * STRIDE + position.
# No poll has more activities: its text is under 2^31 bytes long, and each one takes over 16.
POLL_ID_STRIDE = 1 << 27


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_history(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """All reports of the history folders, with a ``departure_date`` column."""
    if isinstance(paths, str):
        paths = [paths]
    frames = []
    for p in paths:
        if not path_exists(spark, p):
            continue
        df = spark.read.parquet(p)
        if "departure_date" not in df.columns:
            df = df.withColumn("departure_date", F.to_date(F.col(DEPARTURE)))
        frames.append(df.select(*LOCATION_NAMES, "departure_date"))
    if not frames:
        raise FileNotFoundError(f"no history under {list(paths)}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _ts(value) -> F.Column:
    return F.lit(as_datetime(value).isoformat(" ")).cast("timestamp")


def as_datetime(value) -> dt.datetime:
    """A bound as a UTC time without zone; one that carries an offset is converted."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value


def location_range_scan(history: DataFrame, start, end) -> DataFrame:
    """Reports with start <= departure < end (UTC); a journey crossing midnight stays whole."""
    s, e = as_datetime(start), as_datetime(end)
    cond = (F.col(DEPARTURE) >= _ts(s)) & (F.col(DEPARTURE) < _ts(e))
    if "departure_date" in history.columns:
        last = (e - dt.timedelta(microseconds=1)).date()
        cond = F.col("departure_date").between(F.lit(s.date()), F.lit(last)) & cond
    return history.where(cond)


def operator_filter(history: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Reports of the given operator codes (exact match; null never matches)."""
    return history.where(F.col("operator_ref").isin(list(codes)))


def within_polls(rows: DataFrame, polls: DataFrame) -> DataFrame:
    """The rows between the polls' lowest and highest poll_seq; Parquet skips the files of others."""
    low, high = polls.agg(F.min("poll_seq"), F.max("poll_seq")).first()
    return rows.where(F.col("poll_seq").between(low, high)) if low is not None else rows.limit(0)


def logged_polls(spark: SparkSession, polls: DataFrame, log_path: str) -> DataFrame:
    """The ingest log's rows around the given polls: poll_seq, n_appended, last_id, appended_at."""
    return within_polls(spark.read.parquet(log_path), polls)


def _next_id(spark: SparkSession, history_paths: Sequence[str], log_path: str) -> int:
    """One above every id issued so far: from the log, or once from the history."""
    if path_exists(spark, log_path):
        row = spark.read.parquet(log_path).agg(F.max("last_id")).first()
        if row[0] is not None:
            return int(row[0]) + 1
    existing = [p for p in history_paths if path_exists(spark, p)]
    if not existing:
        return 1
    row = read_history(spark, existing).agg(F.max("id")).first()
    return 1 if row[0] is None else int(row[0]) + 1


def _missing_from(spark: SparkSession, rows: DataFrame, append_path: str) -> DataFrame:
    """The rows whose ids the append folder lacks; only their date partitions are read."""
    if not path_exists(spark, append_path):
        return rows
    dates = [r[0] for r in rows.select(F.to_date(F.col(DEPARTURE))).distinct().collect()]
    on_dates = F.col("departure_date").isin([d for d in dates if d]) | F.col("departure_date").isNull()
    held = spark.read.parquet(append_path).where(on_dates).select("id")
    return rows.join(held, "id", "left_anti")


def _poll_ids(spark: SparkSession, polls: DataFrame, history_paths: Sequence[str],
              log_path: str) -> tuple[DataFrame, bool]:
    """(poll_seq, first_id) of the polls, and whether some had ids from an earlier try.

    First ids are stored beside the log before any report is written, so a repeated
    batch gives every report the id it had.
    """
    path = f"{log_path}_ids"
    base, new = None, polls
    if path_exists(spark, path):
        given = spark.read.schema("poll_seq long, first_id long").parquet(path)
        base = given.agg(F.max("first_id")).first()[0]
        new = polls.join(within_polls(given, polls), "poll_seq", "left_anti")
    base = _next_id(spark, history_paths, log_path) if base is None else base + POLL_ID_STRIDE
    n_new, first = new.agg(F.count("poll_seq"), F.min("poll_seq")).first()
    if n_new:
        (new.select("poll_seq", (F.lit(base) + (F.col("poll_seq") - F.lit(first)) * F.lit(POLL_ID_STRIDE))
                    .alias("first_id")).write.mode("append").parquet(path))
    elif not path_exists(spark, path):
        return polls.withColumn("first_id", F.lit(base)), False
    ids = within_polls(spark.read.schema("poll_seq long, first_id long").parquet(path), polls).join(polls, "poll_seq", "left_semi")
    return ids, ids.count() > n_new


def append_reports(spark: SparkSession, reports: DataFrame, history_paths: Sequence[str],
                   append_path: str, log_path: str, polls: DataFrame | None = None) -> DataFrame:
    """Append typed reports (with ``poll_seq`` and ``position``) to the history.

    ``polls`` lists every poll_seq of the batch, including polls that gave no valid
    report, so that all of them are logged; it defaults to the reports' polls.
    Polls already in the ingest log are skipped. If an earlier try stopped before the
    log was written, only the reports that it left out are appended.
    Returns the appended rows with their ids, read back from a checkpoint, so the
    caller sees what was written.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    if polls is None:
        polls = reports.select("poll_seq")
    polls = polls.select("poll_seq").distinct()
    if path_exists(spark, log_path):
        done = logged_polls(spark, polls, log_path).select("poll_seq")
        reports = reports.join(done, "poll_seq", "left_anti")
        polls = polls.join(done, "poll_seq", "left_anti")
    ids, repeated = _poll_ids(spark, polls, [*history_paths, append_path], log_path)
    rows = (reports.join(ids, "poll_seq").withColumn("id", (F.col("first_id") + F.col("position")).cast("long"))
            .select("poll_seq", *LOCATION_NAMES).checkpoint(eager=True))
    staged = _missing_from(spark, rows, append_path).checkpoint(eager=True) if repeated else rows
    if not staged.isEmpty():
        (staged.select("poll_seq", *LOCATION_NAMES)
         .withColumn("departure_date", F.to_date(F.col(DEPARTURE)))
         .hint("rebalance", "departure_date")
         .write.mode("append").partitionBy("departure_date").parquet(append_path))
    log = (ids.join(rows.groupBy("poll_seq").agg(F.count(F.lit(1)).alias("n_appended"),
                                                 F.max("id").alias("last_id")), "poll_seq", "left")
           .select("poll_seq", F.coalesce("n_appended", F.lit(0)).alias("n_appended"),
                   F.coalesce("last_id", F.col("first_id") - 1).alias("last_id"),
                   F.current_timestamp().alias("appended_at")))
    log.write.mode("append").parquet(log_path)
    return staged.select(*LOCATION_NAMES)
