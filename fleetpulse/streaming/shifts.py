"""Follow each bus's working spells while its reports arrive.

A micro-batch stores its reports and then finds the spells of the days that they belong to
again, from all reports of those days. So a late report can lengthen a spell or join two. Each
batch writes only folders named after itself. One that is repeated after a restart replaces what it
wrote before. The newest version of a day counts. Readers join spells across midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.journeys import DEDUP_COLUMNS, KEY, dedup_reports_early, spread, with_departure_hour, with_journey_keys
from fleetpulse.schemas import LOCATION

GAP_MINUTES = 30
VEHICLE = ["operator_ref", "vehicle_ref"]
MOMENT = ["timestamp", "line_ref"]  # copies of a report share these
COPY_PARTS = 32
REPORTS = ("id long, hour timestamp, timestamp timestamp, line_ref string, direction_ref string, vehicle_lat double, vehicle_lon double, "
           f"vehicle_bearing double, operator_ref string, vehicle_ref string, {KEY} string, batch long, report_date date")
SPELLS = ("operator_ref string, vehicle_ref string, shift_start timestamp, shift_end timestamp, num_reports long, "
          "journeys array<string>, batch long, report_date date")


def _in_spells(rows: DataFrame, vehicle: list[str], start: str, end: str) -> DataFrame:
    """Number each vehicle's spells: a new one starts over 30 minutes after the row before ended."""
    in_order = Window.partitionBy(*vehicle).orderBy(start)
    gap = F.unix_micros(start) - F.unix_micros(F.lag(end).over(in_order)) > GAP_MINUTES * 60_000_000
    return rows.withColumn("_new", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("_spell", F.sum("_new").over(in_order))


def daily_spells(reports: DataFrame) -> DataFrame:
    """The spells of each vehicle within each day, from all reports of those days.

    Reports served again count once, as everywhere; which copy counts decides the vehicle.
    The number of reports decides the number of tasks. Copies are first removed within parts
    of them, so that a flood of copies of one report is spread over many tasks.
    """
    total = reports.count()
    parts = reports.withColumn("part", F.pmod("id", F.lit(COPY_PARTS))).transform(spread, total, ["part", *MOMENT])
    fewer = parts.transform(dedup_reports_early, ["part"]).drop("part").transform(spread, total, MOMENT)
    vehicle = ["report_date", *VEHICLE]
    known = (fewer.transform(dedup_reports_early).where("operator_ref is not null and vehicle_ref is not null")
             .transform(spread, total, vehicle))
    return (_in_spells(known, vehicle, "timestamp", "timestamp").groupBy(*vehicle, "_spell")
            .agg(F.min("timestamp").alias("shift_start"), F.max("timestamp").alias("shift_end"),
                 F.count(F.lit(1)).alias("num_reports"), F.collect_set(KEY).alias("journeys")).drop("_spell"))


def update_shifts(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> None:
    """Store one batch of reports and find the spells of its days again."""
    rows = (batch.where("timestamp is not null").transform(with_departure_hour).transform(with_journey_keys)
            .select("id", "hour", *DEDUP_COLUMNS, *VEHICLE, KEY, F.to_date("timestamp").alias("report_date")))
    rows.write.mode("overwrite").partitionBy("report_date").parquet(f"{path}/reports/batch={batch_id}")
    stored = spark.read.schema(REPORTS).parquet(f"{path}/reports").where(F.col("batch") <= batch_id)
    days = [r.report_date for r in stored.where(F.col("batch") == batch_id).select("report_date").distinct().collect()]
    if days:
        # A row without a vehicle marks each day as found again, even if no spell is left on it.
        marks = spark.createDataFrame([(day,) for day in days], "report_date date")
        (stored.where(F.col("report_date").isin(days)).drop("batch").transform(daily_spells).unionByName(marks, allowMissingColumns=True)
         .write.mode("overwrite").partitionBy("report_date").parquet(f"{path}/spells/batch={batch_id}"))


def start_shifts(spark: SparkSession, landing: str, path: str, available_now: bool = False, processing_time: str = "10 minutes",
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over location reports that land as Parquet files.

    ``available_now`` takes what has landed and stops. Each batch writes the spells of its days
    anew, so triggers should be minutes apart.
    """
    reader = spark.readStream.schema(LOCATION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(landing).writeStream.foreachBatch(lambda batch, batch_id: update_shifts(spark, batch, batch_id, path))
              .option("checkpointLocation", f"{path}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def vehicle_shifts(spark: SparkSession, path: str) -> DataFrame:
    """Each vehicle's shifts so far: first and last report, and the numbers of reports and journeys.

    Reads only the stored spells. Reports up to 30 minutes apart are in one shift.
    """
    spells = spark.read.schema(SPELLS).parquet(f"{path}/spells")
    newest = spells.groupBy("report_date").agg(F.max("batch").alias("batch"))  # one row a day
    current = spells.join(F.broadcast(newest), ["report_date", "batch"]).where("vehicle_ref is not null")
    return (_in_spells(current, VEHICLE, "shift_start", "shift_end").groupBy(*VEHICLE, "_spell")
            .agg(F.min("shift_start").alias("shift_start"), F.max("shift_end").alias("shift_end"), F.sum("num_reports").alias("num_reports"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("journeys")))).cast("long").alias("num_journeys")).drop("_spell"))
