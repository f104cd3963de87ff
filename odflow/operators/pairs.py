"""Directed station pairs: counting, locating and measuring.

Counting is one ``groupBy`` on the pair. Spark aggregates partially inside each
map task before the shuffle, so a hub station that starts a large share of all
hires only sends one row per (task, pair) across the network.

Locating joins the counted pairs, never the individual hires, with the station
lookup on each end. The lookup is a dimension table; Spark broadcasts it when
its measured size is below ``spark.sql.autoBroadcastJoinThreshold`` (checked
again at run time by adaptive execution) and falls back to a shuffle join
otherwise, so no unbounded side is ever forced into memory. The lookup holds
one row per id, so a join can never multiply a pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.functions.geodesic import valid_coordinates, with_approx_distance_km, with_geodesic_km

START, END = "start_station_id", "end_station_id"
COORDS = ["start_latitude", "start_longitude", "end_latitude", "end_longitude"]

# Reasons a counted pair is left out of the distance report, in test order.
MISSING_START_LOCATION = "missing_start_location"
MISSING_END_LOCATION = "missing_end_location"
INVALID_COORDINATES = "invalid_coordinates"


def count_pairs(rides: DataFrame) -> DataFrame:
    """Ride count per directed pair: start_station_id, end_station_id, ride_count."""
    return rides.groupBy(START, END).agg(F.count(F.lit(1)).alias("ride_count"))


def _attach_locations(counts: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join the lookup on the start and on the end id, then name the coordinates.

    Both joins use the same lookup plan, renamed only after joining, so Spark
    builds and broadcasts the lookup once and reuses it for the second join.
    """
    start = lookup.alias("s")
    end = lookup.alias("e")
    joined = counts.alias("c").join(start, F.col(f"c.{START}") == F.col("s.id"), how).join(
        end, F.col(f"c.{END}") == F.col("e.id"), how
    )
    return joined.select(
        F.col(f"c.{START}").alias(START),
        F.col(f"c.{END}").alias(END),
        F.col("c.ride_count").alias("ride_count"),
        F.col("s.latitude").alias("start_latitude"),
        F.col("s.longitude").alias("start_longitude"),
        F.col("e.latitude").alias("end_latitude"),
        F.col("e.longitude").alias("end_longitude"),
    )


def pair_exclusion_reason() -> Column:
    """Why a located pair cannot be measured; NULL when it can."""
    return (
        F.when(F.col("start_latitude").isNull(), F.lit(MISSING_START_LOCATION))
        .when(F.col("end_latitude").isNull(), F.lit(MISSING_END_LOCATION))
        .when(
            ~(
                valid_coordinates(F.col("start_latitude"), F.col("start_longitude"))
                & valid_coordinates(F.col("end_latitude"), F.col("end_longitude"))
            ),
            F.lit(INVALID_COORDINATES),
        )
    )


def classify_pairs(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Counted pairs with both ends' coordinates (NULL if unknown) and a reason.

    Columns: start_station_id, end_station_id, ride_count, the four
    coordinates, reason (NULL for pairs the distance report keeps).
    """
    joined = _attach_locations(counts, lookup, "left")
    return joined.select(START, END, "ride_count", *COORDS, pair_exclusion_reason().alias("reason"))


def locate_pairs(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pairs whose two ends both have a location, coordinates copied unchanged."""
    return _attach_locations(counts, lookup, "inner")


def measurable(located: DataFrame) -> DataFrame:
    """Located pairs whose four coordinates can be measured."""
    return located.where(
        valid_coordinates(F.col("start_latitude"), F.col("start_longitude"))
        & valid_coordinates(F.col("end_latitude"), F.col("end_longitude"))
    )


def measure_pairs(located: DataFrame, approximate: bool = False) -> DataFrame:
    """Add distance_km and total_distance = ride_count * distance_km.

    Pairs with an unmeasurable end are dropped. Columns: start_station_id,
    end_station_id, ride_count, distance_km, total_distance.
    """
    measure = with_approx_distance_km if approximate else with_geodesic_km
    usable = measurable(located)
    measured = measure(usable, *COORDS, out="distance_km")
    return measured.select(
        START, END, "ride_count", "distance_km",
        (F.col("ride_count") * F.col("distance_km")).alias("total_distance"),
    )
