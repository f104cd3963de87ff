"""Row totals that reconcile every cleaning stage of the distance report.

One pass over the hires groups them by (start, end) with NULL keys kept and
attaches both ends' locations to each group; every ride total and pair total is
a conditional sum over those groups, so the hire table is read once. The
station totals come from the station table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.operators import pairs, stations

START, END = pairs.START, pairs.END

# Metric names, in report order.
METRICS = [
    "rides_read",
    "rides_missing_id",
    "rides_same_station",
    "rides_kept",
    "station_rows_read",
    "station_rows_missing_field",
    "stations_located",
    "pairs_counted",
    "pairs_missing_start_location",
    "pairs_missing_end_location",
    "pairs_invalid_coordinates",
    "pairs_reported",
]


def _as_metrics(one_row: DataFrame) -> DataFrame:
    cols = one_row.columns
    return one_row.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    ).unpivot([], cols, "metric", "value")


def validation_summary(hires: DataFrame, station_rows: DataFrame) -> DataFrame:
    """One row per metric: metric string, value bigint."""
    # Every (start, end) group, NULL keys included, with its locations attached:
    # the ride totals and the pair totals both come from this one aggregate.
    groups = hires.groupBy(START, END).agg(F.count(F.lit(1)).alias("ride_count"))
    lookup = stations.station_lookup(station_rows)
    classified = pairs.classify_pairs(groups, lookup)
    n = F.col("ride_count")
    missing = F.col(START).isNull() | F.col(END).isNull()
    same = ~missing & (F.col(START) == F.col(END))
    kept = ~missing & (F.col(START) != F.col(END))
    reason = F.col("reason")

    def pairs_with(condition):
        return F.count(F.when(kept & condition, F.lit(1)))

    hire_totals = classified.agg(
        F.sum(n).alias("rides_read"),
        F.sum(F.when(missing, n)).alias("rides_missing_id"),
        F.sum(F.when(same, n)).alias("rides_same_station"),
        F.sum(F.when(kept, n)).alias("rides_kept"),
        pairs_with(F.lit(True)).alias("pairs_counted"),
        pairs_with(reason == pairs.MISSING_START_LOCATION).alias("pairs_missing_start_location"),
        pairs_with(reason == pairs.MISSING_END_LOCATION).alias("pairs_missing_end_location"),
        pairs_with(reason == pairs.INVALID_COORDINATES).alias("pairs_invalid_coordinates"),
        pairs_with(reason.isNull()).alias("pairs_reported"),
    )
    station_totals = station_rows.agg(
        F.count(F.lit(1)).alias("station_rows_read"),
        F.count(
            F.when(
                F.col("id").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit(1)
            )
        ).alias("station_rows_missing_field"),
    )
    located_totals = lookup.agg(F.count(F.lit(1)).alias("stations_located"))
    return (
        _as_metrics(hire_totals)
        .unionByName(_as_metrics(station_totals))
        .unionByName(_as_metrics(located_totals))
    )
