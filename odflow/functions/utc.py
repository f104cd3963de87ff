"""UTC days and hours of timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(time: str | Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def utc_hour(time: str | Column) -> Column:
    """The UTC hour of day of a timestamp, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(time) / 3_600), F.lit(24)).cast("int")


def midnight(day: str | Column) -> Column:
    """The timestamp at which a UTC day begins; ``day`` is a date column or text such as ``2025-12-04``."""
    day = F.lit(day).cast("date") if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)
