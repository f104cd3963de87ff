"""Report line formats.

Pair counts print as ``start,end,count``; pair distances as
``start,end,count,km`` with the kilometres rounded to exactly six decimals
(half-even on the exact binary value, no exponent, no thousands separator).
Integers print as plain decimals with a leading minus for negatives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six fixed decimals, no grouping: the distance format of the report.
DISTANCE_PATTERN = "0.000000"


def six_decimals(value: Column) -> Column:
    """``value`` as text with exactly six decimals."""
    return F.call_function("format_number", value, F.lit(DISTANCE_PATTERN))


def count_line(start: Column, end: Column, count: Column) -> Column:
    """``start,end,count``. Inputs must be non-NULL (NULLs would be skipped)."""
    return F.concat_ws(",", start.cast("string"), end.cast("string"), count.cast("string"))


def distance_line(start: Column, end: Column, count: Column, km: Column) -> Column:
    """``start,end,count,km`` with ``km`` at six decimals."""
    return F.concat_ws(
        ",", start.cast("string"), end.cast("string"), count.cast("string"), six_decimals(km)
    )
