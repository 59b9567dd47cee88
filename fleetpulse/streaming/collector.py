"""The whole collector as one stream: history, live snapshots and the published copies.

Every landed poll is parsed once. A micro-batch

1. appends the valid activities to the history and quarantines the rest,
2. stores what is known of each operator: how many good polls it had, its latest one, and the
   last n-th one, with their documents,
3. publishes the documents that changed.

The operators' state after a micro-batch depends only on the state after the one before it and on
the batch's polls. So a batch that is repeated after a failure, wherever that struck, appends
nothing twice, counts no poll twice and publishes the same documents. Polls are counted and
chosen without their documents; at most two documents an operator are then written out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.snapshot import snapshot_documents
from fleetpulse.plans.ingest import ingest_parsed
from fleetpulse.session import checkpoint_root, ensure_utc
from fleetpulse.sources.history import logged_polls, path_exists
from fleetpulse.sources.publish import publish_documents
from fleetpulse.sources.siri import parsed_polls
from fleetpulse.streaming.ingest import poll_stream
from fleetpulse.streaming.snapshots import SNAPSHOT_NAME

_POLL = "struct<{}, poll_seq: bigint>"
# live is the good poll with the latest polled_at; published is the last one whose number is a multiple of n.
STATE = (f"operator_code string, n_appended bigint, n_good bigint, live {_POLL.format('polled_at: timestamp')}, live_snapshot string, "
         f"published {_POLL.format('number: bigint')}, published_snapshot string")


def batch_state(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame:
    """What was known of each operator after a micro-batch; no rows before the first."""
    path = f"{state_path}/{batch_id}"
    return spark.read.schema(STATE).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], STATE)


def newest_state(spark: SparkSession, state_path: str) -> DataFrame:
    """What is known of each operator after the last micro-batch that stored it."""
    if not path_exists(spark, state_path):
        return batch_state(spark, state_path, -1)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(state_path)
    held = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return batch_state(spark, state_path, max((int(f.getPath().getName()) for f in held), default=-1))


def next_state(before: DataFrame, parsed: DataFrame, appended: DataFrame, n: int) -> DataFrame:
    """The operators' state after the polls of ``parsed``.

    ``appended`` holds (poll_seq, n_appended). Good polls are numbered in the order of poll_seq.
    """
    known = before.select(F.struct("*").alias("old"))
    same = lambda df: F.col("old.operator_code").eqNullSafe(df["operator_code"])
    in_order = Window.partitionBy("operator_code").orderBy("poll_seq")
    counted = (parsed.select("operator_code", "poll_seq", "polled_at", "poll_ok").join(appended, "poll_seq", "left")
               .withColumn("_rank", F.sum(F.col("poll_ok").cast("long")).over(in_order)))
    counted = counted.join(known, same(counted), "left").withColumn(
        "number", F.coalesce("old.n_good", F.lit(0)) + F.col("_rank"))
    good = lambda also, *columns: F.max(F.when(F.col("poll_ok") & also, F.struct(*columns)))
    new = counted.groupBy("operator_code").agg(
        F.coalesce(F.sum("n_appended"), F.lit(0)).alias("n_appended"), F.count_if("poll_ok").alias("n_good"),
        good(F.lit(True), "polled_at", "poll_seq").alias("live"),
        good(F.col("number") % n == 0, "number", "poll_seq").alias("published"))
    merged = new.join(known, same(new), "full").select(
        F.coalesce(new["operator_code"], "old.operator_code").alias("operator_code"),
        *[(F.coalesce(new[c], F.lit(0)) + F.coalesce(f"old.{c}", F.lit(0))).alias(c) for c in ("n_appended", "n_good")],
        *[c for name in ("live", "published") for c in (
            F.greatest(new[name], f"old.{name}").alias(name), F.col(f"old.{name}").alias(f"_old_{name}"),
            F.col(f"old.{name}_snapshot").alias(f"_old_{name}_snapshot"))])
    chosen = merged.select(F.explode(F.array("live.poll_seq", "published.poll_seq")).alias("poll_seq")).distinct()
    documents = snapshot_documents(parsed.join(chosen, "poll_seq", "left_semi")).select("poll_seq", "snapshot")
    for name in ("live", "published"):
        found = documents.select(F.col("poll_seq").alias("_seq"), F.col("snapshot").alias("_new"))
        merged = (merged.join(found, F.col(f"{name}.poll_seq") == F.col("_seq"), "left")
                  .withColumn(f"{name}_snapshot", F.when(F.col(name).eqNullSafe(F.col(f"_old_{name}")), F.col(f"_old_{name}_snapshot"))
                              .otherwise(F.col("_new"))).drop("_seq", "_new"))
    return merged.select("operator_code", "n_appended", "n_good", "live", "live_snapshot", "published", "published_snapshot")


def _publish_changes(spark: SparkSession, before: DataFrame, after: DataFrame, name: str, target: str, object_name: str) -> None:
    """Write the documents of the operators whose live or published poll is a new one."""
    old = before.select(F.col("operator_code").alias("_code"), F.col(name).alias("_old"))
    changed = (after.join(old, after["operator_code"].eqNullSafe(F.col("_code")), "left")
               .where(F.col(name).isNotNull() & ~F.col(name).eqNullSafe(F.col("_old"))))
    publish_documents(spark, changed, f"{name}_snapshot", target, object_name, key_col="operator_code")


def start_collector(spark: SparkSession, landing: str, history_paths: Sequence[str], append_path: str,
                    log_path: str, quarantine_path: str, state_path: str, live_target: str,
                    publish_target: str, checkpoint: str, n: int = 3, object_name: str = SNAPSHOT_NAME,
                    available_now: bool = False, processing_time: str = "6 seconds",
                    max_files_per_trigger: int | None = None, parallelism: int | None = None,
                    landing_format: str = "parquet") -> StreamingQuery:
    """Start the stream that feeds all three outputs from each landed poll.

    History, log and quarantine are those of ``ingest_polls``. ``<live_target>/<operator>/
    <object_name>`` holds an operator's latest good poll, and the same name under
    ``publish_target`` every n-th good one, both as gzip JSON. ``state_path`` belongs to
    ``checkpoint``: start a new checkpoint with a new state folder. The landing options are
    those of ``poll_stream``; triggers must follow the order of poll_seq.
    """
    ensure_utc(spark)
    checkpoint_root(spark)

    def collect(polls: DataFrame, batch_id: int) -> None:
        parsed = parsed_polls(polls).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ingest_parsed(spark, parsed, history_paths, append_path, log_path, quarantine_path)
            before = batch_state(spark, state_path, batch_id - 1)
            appended = logged_polls(spark, parsed, log_path).select("poll_seq", "n_appended")
            next_state(before, parsed, appended, n).write.mode("overwrite").parquet(f"{state_path}/{batch_id}")
            after = batch_state(spark, state_path, batch_id)
            _publish_changes(spark, before, after, "live", live_target, object_name)
            _publish_changes(spark, before, after, "published", publish_target, object_name)
        finally:
            parsed.unpersist()

    writer = (poll_stream(spark, landing, max_files_per_trigger, parallelism, landing_format)
              .writeStream.foreachBatch(collect).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def collected(state: DataFrame, object_name: str = SNAPSHOT_NAME) -> DataFrame:
    """One row per operator: reports appended, the live snapshot, and the published object."""
    name = F.concat("operator_code", F.lit(f"/{object_name}"))
    return state.select(
        "operator_code", "n_appended", F.col("live.poll_seq").alias("live_poll_seq"), "live_snapshot",
        F.when(F.col("published").isNotNull(), name).alias("published_object"),
        F.col("published.poll_seq").alias("published_poll_seq"), "published_snapshot")
