"""Station activity and pair flow balance, built on the counted pairs.

Both start from the per-pair ride counts, so the hires are scanned and
aggregated once (partially, before the shuffle) and the second step works on
at most one row per station pair.

``station_activity``: for every station id that starts or ends a ride,
departures, arrivals and round trips (rides that start and end there).
``pair_flow_balance``: for every unordered pair of different stations, the
rides each way and the net flow, which shows where bikes drift and have to be
moved back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.plans import reports

START, END = reports.START, reports.END


def station_activity(hires: DataFrame) -> DataFrame:
    """Columns: station_id, departures, arrivals, round_trips (all rides with both ids)."""
    counts = reports.pair_counts(hires)
    n = F.col("ride_count")
    loop = F.col(START) == F.col(END)
    zero = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col(START).alias("station_id"), n.alias("departures"), zero.alias("arrivals"),
                 F.when(loop, n).otherwise(zero).alias("round_trips")),
        F.struct(F.col(END).alias("station_id"), zero.alias("departures"), n.alias("arrivals"),
                 zero.alias("round_trips")),
    )
    return (
        counts.select(F.inline(sides))
        .groupBy("station_id")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
             F.sum("round_trips").alias("round_trips"))
    )


def pair_flow_balance(hires: DataFrame) -> DataFrame:
    """Columns: station_a, station_b (a < b), rides_a_to_b, rides_b_to_a, net_a_to_b."""
    counts = reports.pair_counts_non_loop(hires)
    a = F.least(F.col(START), F.col(END))
    b = F.greatest(F.col(START), F.col(END))
    forward = F.col(START) < F.col(END)
    zero = F.lit(0).cast("bigint")
    return (
        counts.groupBy(a.alias("station_a"), b.alias("station_b"))
        .agg(
            F.sum(F.when(forward, F.col("ride_count")).otherwise(zero)).alias("rides_a_to_b"),
            F.sum(F.when(~forward, F.col("ride_count")).otherwise(zero)).alias("rides_b_to_a"),
        )
        .withColumn("net_a_to_b", F.col("rides_a_to_b") - F.col("rides_b_to_a"))
    )
