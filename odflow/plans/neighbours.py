"""The nearest other stations of each station, by a search in cells of growing size.

Stations are points in space, in kilometres from the Earth's centre, and space is
divided into cubes. Whatever lies outside the 27 cubes around a station is
farther away than a cube's edge, in a straight line and all the more along the
ground. So a station is done once its k-th neighbour in these cubes is nearer
than that. The others are searched again with larger cubes. No pair of stations
is measured that no cubes bring together, and poles and the date line need no
care.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from odflow.functions.ellipsoid import WGS84_A_KM, WGS84_F
from odflow.functions.geodesic import valid_coordinates, with_geodesic_km
from odflow.operators.stations import station_lookup
from odflow.workspace import staged

FIRST_EDGE_KM = 0.5
GROWTH = 3.0


def _points(places: DataFrame) -> DataFrame:
    """``places`` with x, y and z in km."""
    squared = WGS84_F * (2 - WGS84_F)
    north, east = F.radians("latitude"), F.radians("longitude")
    normal = WGS84_A_KM / F.sqrt(1 - squared * F.sin(north) ** 2)
    return places.withColumns({
        "x": normal * F.cos(north) * F.cos(east), "y": normal * F.cos(north) * F.sin(east), "z": normal * (1 - squared) * F.sin(north),
    })


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """``(station_id, rank, neighbour_id, distance_km)`` for the ``k`` nearest others of each usable station.

    Stations have the location that :func:`station_lookup` gives; those without
    a measurable one take no part. Of equally distant ones, the smaller id comes
    first. With fewer than ``k`` others, all are returned.
    """
    usable = station_lookup(stations).where(valid_coordinates(F.col("latitude"), F.col("longitude")))
    places = staged(_points(usable), "station-points")
    nearest = Window.partitionBy("station_id").orderBy("distance_km", "neighbour_id")
    around = F.array(*[F.struct(*[F.lit(d).alias(c) for d, c in zip(step, "abc")]) for step in itertools.product((-1, 0, 1), repeat=3)])
    left, edge, found = places, FIRST_EDGE_KM, []
    while True:
        cube = [F.floor(F.col(axis) / edge) for axis in "xyz"]
        others = places.select(F.col("id").alias("neighbour_id"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), *[c.alias(n) for c, n in zip(cube, "abc")])
        searched = left.select(F.col("id").alias("station_id"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"), *[c.alias(n) for c, n in zip(cube, "ijk")], F.explode(around).alias("step"))
        searched = searched.select("station_id", "lat1", "lon1", *[(F.col(n) + F.col("step")[m]).alias(m) for n, m in zip("ijk", "abc")])
        pairs = searched.join(others, ["a", "b", "c"]).where("station_id <> neighbour_id")
        ranked = with_geodesic_km(pairs, "lat1", "lon1", "lat2", "lon2").withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        ranked = staged(ranked.select("station_id", "rank", "neighbour_id", "distance_km"), "neighbours")
        if edge > 2 * WGS84_A_KM:  # the cubes hold every station
            return reduce(DataFrame.unionByName, [*found, ranked])
        done = ranked.where((F.col("rank") == k) & (F.col("distance_km") < edge)).select("station_id")
        found.append(ranked.join(done, "station_id", "left_semi"))
        left = staged(left.join(done, F.col("id") == F.col("station_id"), "left_anti"), "stations-left")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, found)
        edge *= GROWTH
