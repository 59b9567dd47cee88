"""Helpers for jobs in several steps: stored intermediate tables and size-checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import scratch_dir

# A join side is broadcast only if its measured size is at most this.
BROADCAST_BYTES = 32 << 20
# Python tasks get texts in Arrow batches of about this many bytes, whatever their row count.
BATCH_BYTES = 4 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step's result under the checkpoint folder and read it back.

    Cuts the lineage, so that losing an executor never repeats earlier steps. Also bounds
    the session's Arrow batches by ``BATCH_BYTES``.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int | Column) -> DataFrame:
    """Mark a stored table for broadcast if its rows' measured total fits BROADCAST_BYTES.

    ``row_bytes`` is a number or an expression over the columns. A larger table is
    returned as it is, and Spark shuffles both sides of the join.
    """
    size = df.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0]
    return F.broadcast(df) if (size or 0) <= BROADCAST_BYTES else df


def text_key(text: Column) -> Column:
    """Tells apart rows that share a doc_id but not their text."""
    return F.xxhash64(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Join documents to about ``rows`` of their labels, chosen by a hash of doc_id.

    The sample's size is bounded, so it is broadcast and the documents are not shuffled.
    """
    share = min(1.0, rows / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    return docs.join(F.broadcast(sample), "doc_id")
