"""Import of exported hire lines into a typed hire table that holds each hire once.

A line is a hire when it is exactly one JSON object with an integer
``rental_id``. Other fields that don't convert become NULL and never drop the
hire. Files may be delivered again, whole or in part and in any order: the line
with the greatest ``line_id`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow import schemas
from odflow.functions import parsing
from odflow.functions.evaluation import evaluated_once
from odflow.operators.exports import MALFORMED_RECORD, MISSING_ID, NON_INTEGER_ID
from odflow.sources.keyed_tables import changes, current_rows, id_part
from odflow.workspace import staged

_UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"


def classify_hire_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed hire and a reason (NULL when it is a hire)."""
    parsed = parsing.json_record_array(F.col("record"), schemas.EXPORT_RECORD_HIRE).alias("parsed")
    raw = lines.select("line_id", "record", parsed)
    record = parsing.json_record_ids(F.col("record"), F.col("parsed"))
    hires = evaluated_once(raw.select("line_id", record.alias("hire")))

    def whole(field: str):
        value = F.col("hire")[field]
        return F.when(parsing.json_value_is_integer(value), parsing.json_value_as_long(value))

    started = F.try_variant_get(F.col("hire")["start_date"], "$", "string")
    rental_id = F.col("hire")["rental_id"]
    return hires.select(
        "line_id",
        whole("rental_id").alias("rental_id"),
        whole("bike_id").alias("bike_id"),
        whole("start_station_id").alias("start_station_id"),
        whole("end_station_id").alias("end_station_id"),
        F.when(started.rlike(_UTC_TIME), started.try_cast("timestamp")).alias("start_time"),
        whole("duration").alias("duration_s"),
        F.when(F.col("hire").isNull(), MALFORMED_RECORD)
        .when(parsing.json_value_missing(rental_id), MISSING_ID)
        .when(~parsing.json_value_is_integer(rental_id), NON_INTEGER_ID)
        .alias("reason"),
    )


def import_hires(lines: DataFrame, folder: str) -> None:
    """Bring exported ``lines`` into the tables in ``folder``, made by the first import.

    ``folder/hires`` holds each rental_id once (:func:`imported_hires`), and
    ``folder/rejected`` each line that is not a hire (:func:`quarantined_lines`).
    An import writes only the ranges of ids in which it changes something;
    importing lines again changes nothing.
    """
    classified = staged(classify_hire_lines(lines), "parsed-lines")  # so each line is parsed once
    rejected = classified.where("reason IS NOT NULL").withColumn("part", id_part("line_id"))
    changes(rejected, f"{folder}/rejected", schemas.REJECTED_LINES, "line_id", ["reason"]).written(f"{folder}/rejected", schemas.REJECTED_LINES, "part")
    hires = classified.where("reason IS NULL").withColumn("part", id_part("rental_id"))
    changes(hires, f"{folder}/hires", schemas.IMPORTED_HIRES, "rental_id", ["line_id"]).written(f"{folder}/hires", schemas.IMPORTED_HIRES, "part")


def imported_hires(spark: SparkSession, folder: str) -> DataFrame:
    """The typed hires of all imports into ``folder``, one row per rental_id."""
    return current_rows(spark, f"{folder}/hires", schemas.IMPORTED_HIRES, "part").drop("line_id", "part")


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all imports into ``folder`` that are not hires: line_id and reason."""
    return current_rows(spark, f"{folder}/rejected", schemas.REJECTED_LINES, "part").drop("part")
