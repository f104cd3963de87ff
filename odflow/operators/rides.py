"""Which hires count as rides, and why the others do not.

A hire is a ride for the pair-count report when both station ids are present;
every integer is a valid id, including 0, negatives and ids no station table
knows. Ids of an integer type are widened; a variant column counts where it holds an
integer; columns of other types, such as text, hold no ids. The distance report also needs the two ids to differ. Identical hires
each count: nothing here deduplicates. None of these steps shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, VariantType

from odflow.functions import parsing

START, END = "start_station_id", "end_station_id"

# Quarantine reasons for hires, in the order they are tested.
MISSING_ID = "missing_id"
NON_INTEGER_ID = "non_integer_id"
SAME_STATION = "same_station"


def station_id(hires: DataFrame, name: str) -> Column:
    """The column ``name`` as a 64-bit station id, NULL where it holds no integer."""
    kind = hires.schema[name].dataType
    if isinstance(kind, IntegralType):
        return F.col(name).cast("bigint")
    if isinstance(kind, VariantType):
        return F.when(parsing.json_value_is_integer(F.col(name)), parsing.json_value_as_long(F.col(name)))
    return F.lit(None).cast("bigint")


def _absent(hires: DataFrame, name: str) -> Column:
    value = F.col(name)
    return parsing.json_value_missing(value) if isinstance(hires.schema[name].dataType, VariantType) else value.isNull()


def valid_rides(hires: DataFrame) -> DataFrame:
    """Directed (start, end) of every hire whose two station ids are present."""
    ids = hires.select(station_id(hires, START).alias(START), station_id(hires, END).alias(END))
    return ids.where(F.col(START).isNotNull() & F.col(END).isNotNull())


def valid_rides_non_loop(hires: DataFrame) -> DataFrame:
    """Directed (start, end) of every hire between two different stations."""
    return valid_rides(hires).where(F.col(START) != F.col(END))


def ride_rejection_reason(hires: DataFrame) -> Column:
    """Why a hire cannot be used by the distance report; NULL when it can."""
    start, end = station_id(hires, START), station_id(hires, END)
    return (
        F.when(_absent(hires, START) | _absent(hires, END), F.lit(MISSING_ID))
        .when(start.isNull() | end.isNull(), F.lit(NON_INTEGER_ID))
        .when(start == end, F.lit(SAME_STATION))
    )


def rejected_rides(hires: DataFrame) -> DataFrame:
    """Hires the distance report drops, with the first reason that applies.

    Columns: rental_id (if ``hires`` has it), start_station_id, end_station_id,
    reason; ids of a variant column become text. Repeated hires give repeated
    rows, so kept plus rejected equals the input.
    """
    ids = [F.to_json(c).alias(c) if isinstance(hires.schema[c].dataType, VariantType) else F.col(c) for c in (START, END)]
    known = ["rental_id"] if "rental_id" in hires.columns else []
    return hires.select(*known, *ids, ride_rejection_reason(hires).alias("reason")).where(F.col("reason").isNotNull())
