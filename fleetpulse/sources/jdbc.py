"""The history and summary tables in an external SQL database, through JDBC.

An alternative to the Parquet folders for sites that keep the tables in a database.
Reads are split into parallel range queries on the timetabled departure (or the
summary hour) so no single connection carries the table; appends are batched
inserts from every partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.schemas import LOCATION_NAMES, STORED_SUMMARY_NAMES


def read_table(spark: SparkSession, url: str, table: str, split_column: str,
               lower: dt.datetime, upper: dt.datetime, num_partitions: int,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` as ``num_partitions`` range queries on ``split_column``.

    Rows outside [lower, upper] are still read (by the first and last queries); the
    bounds only decide the split.
    """
    return (spark.read.format("jdbc")
            .option("url", url).option("dbtable", table)
            .option("partitionColumn", split_column)
            .option("lowerBound", lower.strftime("%Y-%m-%d %H:%M:%S"))
            .option("upperBound", upper.strftime("%Y-%m-%d %H:%M:%S"))
            .option("numPartitions", str(num_partitions))
            .options(**(properties or {}))
            .load())


def read_locations(spark: SparkSession, url: str, lower: dt.datetime, upper: dt.datetime,
                   num_partitions: int, table: str = "bus_location",
                   properties: dict[str, str] | None = None) -> DataFrame:
    """The location history, split on the timetabled departure."""
    return read_table(spark, url, table, "origin_aimed_departure_time", lower, upper,
                      num_partitions, properties).select(*LOCATION_NAMES)


def read_summaries(spark: SparkSession, url: str, lower: dt.datetime, upper: dt.datetime,
                   num_partitions: int, table: str = "journey_summary",
                   properties: dict[str, str] | None = None) -> DataFrame:
    """The journey summaries, split on the departure hour."""
    return read_table(spark, url, table, "hour", lower, upper, num_partitions,
                      properties).select(*STORED_SUMMARY_NAMES)


def append_table(df: DataFrame, url: str, table: str, batch_size: int = 10000,
                 properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to ``table`` with batched inserts from every partition."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**(properties or {}))
     .mode("append").save())
