"""Pair distances with every ride measured between the places where its stations stood that day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.geodesic import valid_coordinates, with_geodesic_km
from odflow.functions.utc import utc_date
from odflow.operators.pairs import COORDS, MISSING_END_LOCATION, MISSING_START_LOCATION
from odflow.operators.rides import END, START


def places_by_day(visits: DataFrame, stations: DataFrame) -> DataFrame:
    """``visits`` (id, day; each once) that have a location, with latitude and longitude.

    A station row holds from its install date up to the day before its removal.
    Where several hold, the latest installed counts, then the smallest location.
    """
    usable = stations.where(valid_coordinates(F.col("latitude"), F.col("longitude"))).select(
        "id", "latitude", "longitude", "install_date", "removal_date"
    )
    holds = "(install_date IS NULL OR install_date <= day) AND (removal_date IS NULL OR removal_date > day)"
    age = F.coalesce(F.date_diff("day", "install_date"), F.lit(2**31 - 1))
    best = F.min(F.struct(age.alias("age"), "latitude", "longitude")).alias("place")
    return visits.join(usable, "id").where(holds).groupBy("id", "day").agg(best).select("id", "day", "place.latitude", "place.longitude")


def located_rides(hires: DataFrame, stations: DataFrame) -> DataFrame:
    """Rides per directed pair of different stations and day, with both places and a reason (NULL if both are known)."""
    rides = hires.where(F.col(START) != F.col(END)).groupBy(START, END, utc_date("start_time").alias("day")).agg(F.count("*").alias("ride_count"))
    visits = rides.select("day", F.explode(F.array(START, END)).alias("id")).distinct()
    places = places_by_day(visits, stations)
    for end, (latitude, longitude) in ((START, COORDS[:2]), (END, COORDS[2:])):
        there = places.select(F.col("id").alias(end), "day", F.col("latitude").alias(latitude), F.col("longitude").alias(longitude))
        rides = rides.join(there, [end, "day"], "left")
    reason = F.when(F.col(COORDS[0]).isNull(), MISSING_START_LOCATION).when(F.col(COORDS[2]).isNull(), MISSING_END_LOCATION)
    return rides.select(START, END, "day", "ride_count", *COORDS, reason.alias("reason"))


def dated_pair_distances(hires: DataFrame, stations: DataFrame) -> DataFrame:
    """Rides and their total km per directed pair; rides with an unlocated end are left out (:func:`unlocated_rides`)."""
    located = located_rides(hires, stations).where("reason IS NULL")
    between = located.groupBy(START, END, *COORDS).agg(F.sum("ride_count").alias("ride_count"))  # so each line is measured once
    measured = with_geodesic_km(between, *COORDS)
    return measured.groupBy(START, END).agg(
        F.sum("ride_count").alias("ride_count"), F.sum(F.col("ride_count") * F.col("distance_km")).alias("total_distance")
    )


def unlocated_rides(hires: DataFrame, stations: DataFrame) -> DataFrame:
    """Rides per pair and day that :func:`dated_pair_distances` leaves out, with the reason."""
    return located_rides(hires, stations).where("reason IS NOT NULL").select(START, END, "day", "ride_count", "reason")
