"""The journey-summary table: Parquet partitioned by ``departure_date``.

Writes touch only the departure dates they concern, so a daily run rewrites one
day, never the table. Output goes through the ``rebalance`` hint, so adaptive query
execution splits a large day over several tasks and files and merges small ones. Each write is staged through a checkpoint (the shared folder
named by ``spark.checkpoint.dir``) and then replaces whole date partitions with
Spark's dynamic partition overwrite. A row that is written again unchanged keeps
its id, so re-running a write leaves the table exactly as it was. The largest id issued is kept
beside the table in ``<path>_last_id``, so a write needs no scan for it. Rows must therefore be
written by this module alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.schemas import STORED_SUMMARY, STORED_SUMMARY_NAMES, SUMMARY_NAMES
from fleetpulse.session import checkpoint_root, ensure_utc
from fleetpulse.sources.history import as_datetime, path_exists

KEY = "journey_date_line_ref"


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows: ``id``, the summary columns and ``departure_date``."""
    return spark.read.parquet(path).select(*STORED_SUMMARY_NAMES, "departure_date")


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("departure_date", F.to_date(F.col("hour")))


def _write_partitions(spark: SparkSession, rows: DataFrame, path: str,
                      dates: Sequence[dt.date | None]) -> None:
    """Replace the given date partitions of ``path`` with ``rows`` (already staged).

    Dynamic overwrite replaces the partitions present in ``rows``; a listed partition
    left without rows is overwritten with an empty file.
    """
    (rows.select(*STORED_SUMMARY_NAMES, "departure_date")
     .hint("rebalance", "departure_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("departure_date").parquet(path))
    present = {r[0] for r in rows.select("departure_date").distinct().collect()}
    empty = spark.createDataFrame([], STORED_SUMMARY)
    for d in dates:
        if d not in present:
            name = "__HIVE_DEFAULT_PARTITION__" if d is None else d.isoformat()
            part = f"{path}/departure_date={name}"
            if path_exists(spark, part):
                empty.write.mode("overwrite").parquet(part)


def create_summary_table(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Write ``rows`` (stored summary columns with ``id``) as a new partitioned table."""
    ensure_utc(spark)
    (_with_date(rows.select(*STORED_SUMMARY_NAMES)).hint("rebalance", "departure_date")
     .write.mode("errorifexists").partitionBy("departure_date").parquet(path))


def _last_id(spark: SparkSession, path: str) -> int:
    """The largest id issued so far. The table itself is only searched before its first rewrite."""
    issued = f"{path.rstrip('/')}_last_id"
    known = spark.read.schema("last_id long").parquet(issued) if path_exists(spark, issued) else (
        spark.read.parquet(path).select(F.col("id").alias("last_id")))
    return int(known.agg(F.max("last_id")).first()[0] or 0)


def _note_last_id(spark: SparkSession, path: str, last_id: int) -> None:
    """Store the largest issued id beside the table, before rows with it are written."""
    spark.range(1).select(F.lit(last_id).cast("long").alias("last_id")).write.mode("append").parquet(f"{path.rstrip('/')}_last_id")


def _same(a: str, b: str) -> Column:
    cond = F.lit(True)
    for c in SUMMARY_NAMES:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def _assign_ids(new: DataFrame, old: DataFrame, last_id: int) -> DataFrame:
    """Keep the stored id of a row written again unchanged; give other rows fresh ids.

    Fresh ids start above ``last_id``, so they never collide.
    """
    twins = (old.where(F.col(KEY).isNotNull())
             .withColumn("_r", F.row_number().over(Window.partitionBy(KEY).orderBy("id")))
             .where("_r = 1").select("id", *SUMMARY_NAMES))
    joined = new.alias("n").join(twins.alias("o"), F.col(f"n.{KEY}") == F.col(f"o.{KEY}"), "left")
    fresh = F.lit(last_id + 1) + F.monotonically_increasing_id()
    return joined.select(
        F.coalesce(F.when(_same("n", "o"), F.col("o.id")), fresh).alias("id"),
        *[F.col(f"n.{c}").alias(c) for c in SUMMARY_NAMES])


def _rewrite(spark: SparkSession, path: str, new: DataFrame, affected: DataFrame,
             replaced: Column, dates: list) -> None:
    """Rewrite the ``dates`` partitions: affected rows not ``replaced``, plus ``new``."""
    kept = affected.where(~replaced)
    last_id = _last_id(spark, path)
    with_ids = _assign_ids(new.select(*SUMMARY_NAMES), affected.where(replaced), last_id)
    result = (kept.select(*STORED_SUMMARY_NAMES)
              .unionByName(with_ids.select(*STORED_SUMMARY_NAMES)))
    staged = _with_date(result).checkpoint(eager=True)
    _note_last_id(spark, path, max(last_id, staged.agg(F.max("id")).first()[0] or 0))
    _write_partitions(spark, staged, path, dates)


def rows_on_dates(stored: DataFrame, dates: list) -> DataFrame:
    """Stored rows of the given departure dates (None: rows without a date); pruned to
    those partitions."""
    real = [d for d in dates if d is not None]
    cond = F.col("departure_date").isin(real) if real else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col("departure_date").isNull()
    return stored.where(cond)


def upsert_summaries(spark: SparkSession, path: str, new: DataFrame) -> None:
    """Store ``new`` so each of its keys appears once, equal to the new row.

    Stored rows with other keys stay as they are, including rows of the same days.
    A new key's stored rows are looked for on every date, by one read of the key
    column. Only the partitions that hold one, and those of the new rows, are rewritten.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    new = new.select(*SUMMARY_NAMES).checkpoint(eager=True)
    keys = (new.select(KEY).where(F.col(KEY).isNotNull()).distinct()
            .withColumn("_new_key", F.lit(True)))
    held = read_summaries(spark, path).join(keys, KEY, "left_semi").select("departure_date")
    dates = [r[0] for r in new.select(F.to_date("hour")).union(held).distinct().collect()]
    on_dates = rows_on_dates(read_summaries(spark, path), dates)
    # Rows without a key never match; keep them out of the join so they do not all
    # hash to one partition.
    affected = (on_dates.where(F.col(KEY).isNotNull()).join(keys, KEY, "left")
                .unionByName(on_dates.where(F.col(KEY).isNull())
                             .withColumn("_new_key", F.lit(None).cast("boolean"))))
    _rewrite(spark, path, new, affected, F.col("_new_key").isNotNull(), dates)


def replace_range(spark: SparkSession, path: str, new: DataFrame, start, end) -> None:
    """Make the rows with start <= hour < end exactly ``new``; leave all others.

    Both bounds must be on the hour.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    s, e = as_datetime(start), as_datetime(end)
    for b in (s, e):
        if b.minute or b.second or b.microsecond:
            raise ValueError(f"range bounds must be on the hour, got {b}")
    if e <= s:
        return
    days = []
    d = s.date()
    while dt.datetime.combine(d, dt.time()) < e:
        days.append(d)
        d += dt.timedelta(days=1)
    lo = F.lit(s.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    hi = F.lit(e.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    in_range = F.coalesce((F.col("hour") >= lo) & (F.col("hour") < hi), F.lit(False))
    affected = rows_on_dates(read_summaries(spark, path), days)
    _rewrite(spark, path, new.where(in_range), affected, in_range, days)


def replace_days(spark: SparkSession, path: str, new: DataFrame, days: Sequence[dt.date]) -> None:
    """Make the rows whose hour falls on ``days`` exactly ``new``; leave all others."""
    ensure_utc(spark)
    checkpoint_root(spark)
    days = sorted(set(days))
    if not days:
        return
    affected = rows_on_dates(read_summaries(spark, path), days)
    _rewrite(spark, path, new.where(F.to_date("hour").isin(days)), affected, F.lit(True), days)
