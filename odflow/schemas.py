"""Explicit schemas for every input and typed result.

Inputs are always read with these schemas, never inferred, so a malformed file
cannot silently change a column's type.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One row per hire as loaded.
HIRES = StructType([
    StructField("rental_id", LongType()),
    StructField("bike_id", LongType()),
    StructField("start_station_id", LongType()),
    StructField("end_station_id", LongType()),
    StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()),
    StructField("duration_s", LongType()),
    StructField("start_station_name", StringType()),
    StructField("end_station_name", StringType()),
    StructField("loaded_at", TimestampType()),
])

# One row per station record.
STATIONS = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("terminal_name", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("docks_count", IntegerType()),
    StructField("installed", BooleanType()),
    StructField("install_date", DateType()),
    StructField("removal_date", DateType()),
])

# One row per line of an exported hire file; ``record`` holds the raw JSON text.
EXPORT_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("record", StringType()),
])

# The two fields read from each exported JSON record. Variant keeps the JSON
# type of each value, so integers can be told apart from "14", 14.0 or true.
EXPORT_RECORD_IDS = "array<struct<start_station_id: variant, end_station_id: variant, record_end: variant>>"

# All fields of a hire in an exported JSON record, read the same way.
EXPORT_RECORD_HIRE = (
    "array<struct<rental_id: variant, bike_id: variant, start_station_id: variant, end_station_id: variant, "
    "duration: variant, start_date: variant, record_end: variant>>"
)

# One row per station status snapshot, every field as delivered text.
STATION_FEED = StructType([
    StructField("snapshot_id", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("id", StringType()),
    StructField("name", StringType()),
    StructField("latitude", StringType()),
    StructField("longitude", StringType()),
    StructField("nb_bikes", IntegerType()),
    StructField("nb_docks", IntegerType()),
])

# One row per pair of points to measure.
POINT_PAIRS = StructType([
    StructField("pair_id", LongType()),
    StructField("lat1", DoubleType()),
    StructField("lon1", DoubleType()),
    StructField("lat2", DoubleType()),
    StructField("lon2", DoubleType()),
])

# Typed results.
PAIR_COUNTS = StructType([
    StructField("start_station_id", LongType()),
    StructField("end_station_id", LongType()),
    StructField("ride_count", LongType()),
])

PAIR_DISTANCES = StructType(PAIR_COUNTS.fields + [StructField("total_distance", DoubleType())])

REPORT_LINES = StructType([StructField("value", StringType())])

# Tables that take corrections. ``part`` is the range of ids that a row belongs to.
DAILY_PAIR_COUNTS = StructType([StructField("ride_day", DateType())] + PAIR_COUNTS.fields)

LATEST_RIDES = StructType([
    StructField("rental_id", LongType()),
    StructField("loaded_at", TimestampType()),
    StructField("start_time", TimestampType()),
    StructField("start_station_id", LongType()),
    StructField("end_station_id", LongType()),
    StructField("part", LongType()),
])

IMPORTED_HIRES = StructType([
    StructField("rental_id", LongType()),
    StructField("bike_id", LongType()),
    StructField("start_station_id", LongType()),
    StructField("end_station_id", LongType()),
    StructField("start_time", TimestampType()),
    StructField("duration_s", LongType()),
    StructField("line_id", LongType()),
    StructField("part", LongType()),
])

REJECTED_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("reason", StringType()),
    StructField("part", LongType()),
])
