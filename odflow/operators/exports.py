"""Rides from exported JSON hire lines, and a quarantine for the rest.

A line is a ride when, ignoring surrounding white space, it is exactly one
JSON object whose ``start_station_id`` and ``end_station_id`` are JSON
integers within the signed 64-bit range. Quoted numbers, ``14.0``, booleans,
``null``, missing keys, empty, truncated and non-object lines are not rides.
Lines are never deduplicated: a file delivered twice counts twice.

Parsing uses ``from_json`` with ``variant`` fields, which keeps each value's
JSON type, so the integer test is exact and stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions import parsing
from odflow.functions.evaluation import evaluated_once

START, END = "start_station_id", "end_station_id"

# Quarantine reasons for export lines, in the order they are tested.
MALFORMED_RECORD = "malformed_record"
MISSING_ID = "missing_id"
NON_INTEGER_ID = "non_integer_id"


def classify_export_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed ids and a reason (NULL when it is a ride).

    Columns: line_id, start_station_id, end_station_id, reason. The ids are
    only filled for rides.
    """
    # The parse gets a projection of its own, so each line is parsed once.
    raw = lines.select("line_id", "record", parsing.json_record_array(F.col("record")).alias("parsed"))
    ids = parsing.json_record_ids(F.col("record"), F.col("parsed"))
    parsed = evaluated_once(raw.select("line_id", ids.alias("ids")))
    start_v, end_v = F.col("ids")[START], F.col("ids")[END]
    reason = (
        F.when(F.col("ids").isNull(), F.lit(MALFORMED_RECORD))
        .when(parsing.json_value_missing(start_v) | parsing.json_value_missing(end_v), F.lit(MISSING_ID))
        .when(
            ~(parsing.json_value_is_integer(start_v) & parsing.json_value_is_integer(end_v)),
            F.lit(NON_INTEGER_ID),
        )
    )
    classified = parsed.select("line_id", start_v.alias("start_v"), end_v.alias("end_v"), reason.alias("reason"))
    return evaluated_once(classified).select(
        "line_id",
        F.when(F.col("reason").isNull(), parsing.json_value_as_long(F.col("start_v"))).alias(START),
        F.when(F.col("reason").isNull(), parsing.json_value_as_long(F.col("end_v"))).alias(END),
        "reason",
    )


def valid_export_rides(lines: DataFrame) -> DataFrame:
    """Lines that are rides: line_id and the two ids as integers."""
    return classify_export_lines(lines).where(F.col("reason").isNull()).select("line_id", START, END)


def rejected_export_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not rides: line_id and the first reason that applies."""
    return classify_export_lines(lines).where(F.col("reason").isNotNull()).select("line_id", "reason")
