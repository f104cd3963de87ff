"""The latest reading at or before each event, for keys of any size.

Events and readings of a key are divided into slices of time, so that a busy
key is worked on by many tasks. Each slice begins with the last reading of the
slices before it, which comes from one small row per key and slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLICE_SECONDS = 3_600


def with_latest_reading(events: DataFrame, readings: DataFrame, key: str, time: str, read_at: str, tie: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``events`` with the struct ``reading``: the key's latest row of ``readings`` at or before ``time``, or NULL.

    ``readings`` has the column ``key`` as well, its time ``read_at``, and
    ``tie``, whose greatest value wins among readings of one time. Readings
    without key or time take no part; events without either get no reading.
    """
    slice_of = lambda column: F.floor(F.unix_seconds(column) / slice_seconds)
    reading = F.struct(read_at, tie, *[c for c in readings.columns if c not in (key, read_at, tie)])
    readings = readings.where(F.col(key).isNotNull() & F.col(read_at).isNotNull()).select(
        F.col(key).alias("_key"), slice_of(read_at).alias("_slice"), reading.alias("reading")
    )
    rows = events.select(F.col(key).alias("_key"), slice_of(time).alias("_slice"), F.struct("*").alias("event"), F.col(time).alias("_time"))

    last = readings.groupBy("_key", "_slice").agg(F.max("reading").alias("last"))
    slices = last.unionByName(rows.select("_key", "_slice").distinct(), allowMissingColumns=True)
    slices = slices.groupBy("_key", "_slice").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("_key", "_slice", F.last("last", ignorenulls=True).over(earlier).alias("reading")).where("reading IS NOT NULL")

    everything = rows.unionByName(readings.unionByName(carried), allowMissingColumns=True)
    everything = everything.withColumn("_time", F.coalesce("_time", F.col("reading")[read_at]))
    # At one time, readings come before events, and the one that wins a tie comes last.
    so_far = Window.partitionBy("_key", "_slice").orderBy("_time", F.col("event").isNotNull(), F.col("reading")[tie])
    found = everything.withColumn("reading", F.last("reading", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    return found.where("event IS NOT NULL").select("event.*", F.when(F.col("_key").isNotNull() & F.col("_time").isNotNull(), F.col("reading")).alias("reading"))
