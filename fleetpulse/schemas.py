"""Explicit schemas of the stored tables; nothing is inferred."""

from pyspark.sql import types as T

STR, DBL, LONG, TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType()

# One row per position report; `id` is the arrival order.
LOCATION_COLUMNS = [
    ("id", LONG), ("entry_id", STR), ("timestamp", TS), ("line_ref", STR),
    ("direction_ref", STR), ("line_name", STR), ("operator_ref", STR),
    ("origin_ref", STR), ("origin_name", STR), ("destination_ref", STR),
    ("destination_name", STR), ("origin_aimed_departure_time", TS),
    ("vehicle_lat", DBL), ("vehicle_lon", DBL), ("vehicle_bearing", DBL),
    ("vehicle_journey_ref", STR), ("vehicle_ref", STR),
]
LOCATION = T.StructType([T.StructField(n, t) for n, t in LOCATION_COLUMNS])
LOCATION_NAMES = [n for n, _ in LOCATION_COLUMNS]

# The ten descriptive columns a journey takes from its first report.
JOURNEY_METADATA = [
    "line_ref", "direction_ref", "origin_ref", "origin_name", "destination_ref",
    "destination_name", "hour", "vehicle_journey_date_ref", "journey_date_line_ref",
    "vehicle_ref",
]

# One row per journey, in stored column order.
SUMMARY_COLUMNS = [
    ("line_ref", STR), ("direction_ref", STR), ("origin_ref", STR), ("origin_name", STR),
    ("destination_ref", STR), ("destination_name", STR), ("vehicle_ref", STR),
    ("vehicle_journey_date_ref", STR), ("journey_date_line_ref", STR), ("hour", TS),
    ("num_points_stationary", LONG), ("num_points", LONG),
    ("time_intv_med", DBL), ("time_total_hrs", DBL), ("time_intv_mean", DBL),
    ("time_intv_min", DBL), ("time_intv_max", DBL), ("dist_total_miles", DBL),
    ("dist_intv_med_miles", DBL), ("dist_intv_mean_miles", DBL),
    ("speed_min_mph", DBL), ("speed_max_mph", DBL), ("speed_med_mph", DBL),
    ("speed_mean_mph", DBL),
]
SUMMARY_NAMES = [n for n, _ in SUMMARY_COLUMNS]
STORED_SUMMARY_NAMES = ["id"] + SUMMARY_NAMES
STORED_SUMMARY = T.StructType(
    [T.StructField("id", LONG)] + [T.StructField(n, t) for n, t in SUMMARY_COLUMNS])

# One row per landed poll file.
FEED_POLLS = T.StructType([
    T.StructField("poll_seq", LONG), T.StructField("polled_at", TS),
    T.StructField("operator_code", STR), T.StructField("file_name", STR),
    T.StructField("xml", STR),
])
