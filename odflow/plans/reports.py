"""The pair-count and pair-distance reports, typed and as text lines.

Plan shape of the distance report: scan the two station-id columns of the
hires (filters pushed to the scan) -> partial count per pair -> shuffle on the
pair -> final count -> two joins with the one-row-per-id station lookup ->
geodesic distance for each counted pair -> ride_count * distance. The distance
is computed once per pair, after aggregation, so its cost depends on the number
of station pairs and not on the number of hires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions import formatting
from odflow.functions.geodesic import valid_coordinates, with_geodesic_km
from odflow.operators import exports, pairs, rides, stations

START, END = pairs.START, pairs.END


def pair_counts(hires: DataFrame) -> DataFrame:
    """Rides per directed pair, same-station rides included."""
    return pairs.count_pairs(rides.valid_rides(hires))


def pair_counts_non_loop(hires: DataFrame) -> DataFrame:
    """Rides per directed pair of two different stations."""
    return pairs.count_pairs(rides.valid_rides_non_loop(hires))


def pair_locations(hires: DataFrame, station_rows: DataFrame) -> DataFrame:
    """Pairs of different stations whose two ends have a location, with coordinates."""
    return pairs.locate_pairs(pair_counts_non_loop(hires), stations.station_lookup(station_rows))


def pair_total_distance(hires: DataFrame, station_rows: DataFrame) -> DataFrame:
    """Located, measurable pairs with one-way distance_km and total_distance."""
    return pairs.measure_pairs(pair_locations(hires, station_rows))


def pair_distances_from_lookup(counts: DataFrame, lookup: DataFrame, approximate: bool = False) -> DataFrame:
    """Typed distance result for counted pairs against any station lookup."""
    located = pairs.locate_pairs(counts, lookup)
    return pairs.measure_pairs(located, approximate=approximate).select(
        START, END, "ride_count", "total_distance"
    )


def pair_distances(hires: DataFrame, station_rows: DataFrame) -> DataFrame:
    """Rides and total ellipsoidal km per directed pair of different located stations."""
    return pair_distances_from_lookup(pair_counts_non_loop(hires), stations.station_lookup(station_rows))


def approx_pair_distances(hires: DataFrame, station_rows: DataFrame) -> DataFrame:
    """As ``pair_distances`` but with the single-projection approximate distance."""
    return pair_distances_from_lookup(
        pair_counts_non_loop(hires), stations.station_lookup(station_rows), approximate=True
    )


def feed_pair_distances(hires: DataFrame, feed: DataFrame) -> DataFrame:
    """Pair distances with locations taken from the raw text station feed."""
    lookup = stations.station_lookup(stations.station_feed_locations(feed))
    return pair_distances_from_lookup(pair_counts_non_loop(hires), lookup)


def distant_pairs(hires: DataFrame, station_rows: DataFrame, min_km: float = 100.0) -> DataFrame:
    """Pairs whose rides together covered at least ``min_km`` kilometres."""
    return pair_distances(hires, station_rows).where(F.col("total_distance") >= F.lit(float(min_km)))


def rejected_pairs(hires: DataFrame, station_rows: DataFrame) -> DataFrame:
    """Counted pairs the distance report drops, with the first reason that applies."""
    classified = pairs.classify_pairs(pair_counts_non_loop(hires), stations.station_lookup(station_rows))
    return classified.where(F.col("reason").isNotNull()).select(START, END, "ride_count", "reason")


def export_pair_counts(lines: DataFrame) -> DataFrame:
    """Rides per directed pair from raw exported JSON hire lines."""
    return pairs.count_pairs(exports.valid_export_rides(lines).select(START, END))


def point_distances(points: DataFrame) -> DataFrame:
    """Geodesic km for every point pair with valid coordinates: pair_id, distance_km."""
    usable = points.where(
        valid_coordinates(F.col("lat1"), F.col("lon1")) & valid_coordinates(F.col("lat2"), F.col("lon2"))
    )
    return with_geodesic_km(usable, "lat1", "lon1", "lat2", "lon2").select("pair_id", "distance_km")


def ride_count_lines(counts: DataFrame) -> DataFrame:
    """``start,end,count`` lines from typed pair counts."""
    return counts.select(formatting.count_line(F.col(START), F.col(END), F.col("ride_count")).alias("value"))


def distance_lines(distances: DataFrame) -> DataFrame:
    """``start,end,count,km`` lines from typed pair distances."""
    return distances.select(
        formatting.distance_line(F.col(START), F.col(END), F.col("ride_count"), F.col("total_distance")).alias("value")
    )


def ride_count_report(hires: DataFrame) -> DataFrame:
    """Report lines of ride counts per directed pair (one ``value`` column)."""
    return ride_count_lines(pair_counts(hires))


def distance_report(hires: DataFrame, station_rows: DataFrame) -> DataFrame:
    """Report lines of rides and total km per directed pair (one ``value`` column)."""
    return distance_lines(pair_distances(hires, station_rows))
