"""Continuous ingestion of landed polls into the location history.

The poll table is read as a file stream. Each micro-batch goes through the same
batch ingestion (``fleetpulse.plans.ingest``): valid activities are appended with
arrival-order ids, rejects are quarantined. The stream's checkpoint records which
files were read; the ingest log records which polls were appended, so a replayed
micro-batch after a restart appends nothing twice. A bad poll is just a
quarantine row and never stops the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.plans.ingest import ingest_polls
from fleetpulse.schemas import FEED_POLLS
from fleetpulse.sources.siri import landed_file_stream


def poll_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                parallelism: int | None = None, landing_format: str = "parquet") -> DataFrame:
    """Landed polls as a stream: Parquet rows of the poll table, or raw XML files
    (``landing_format="xml"``, one document per file, named as the feed lands them).

    ``parallelism`` redistributes each micro-batch before parsing, for landings of
    few large files; leave it unset when every trigger brings many files.
    """
    if landing_format == "xml":
        df = landed_file_stream(spark, landing, max_files_per_trigger)
        return df.repartition(parallelism) if parallelism else df
    reader = spark.readStream.schema(FEED_POLLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(landing)
    return df.repartition(parallelism) if parallelism else df


def start_history_ingest(spark: SparkSession, landing: str, history_paths: Sequence[str],
                         append_path: str, log_path: str, quarantine_path: str,
                         checkpoint: str, available_now: bool = False,
                         processing_time: str = "60 seconds",
                         max_files_per_trigger: int | None = None,
                         parallelism: int | None = None,
                         landing_format: str = "parquet") -> StreamingQuery:
    """Start the ingestion stream; ``available_now`` drains what has landed and stops."""
    def batch(df: DataFrame, batch_id: int) -> None:
        ingest_polls(spark, df, history_paths, append_path, log_path, quarantine_path)

    writer = (poll_stream(spark, landing, max_files_per_trigger, parallelism, landing_format)
              .writeStream
              .foreachBatch(batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()
