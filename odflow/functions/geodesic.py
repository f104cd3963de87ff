"""Distances between two points as DataFrame transforms.

``with_geodesic_km`` appends the exact WGS-84 ellipsoidal distance. The solver
is iterative (a root search on the geodesic integrals), so it runs as one Arrow
``pandas_udf`` over NumPy arrays: unrolling the iteration into Catalyst
expressions made every query pay seconds of planning and code-generation time
for a few thousand rows. In the pair reports the UDF only sees aggregated
station pairs, never individual hires.

``with_approx_distance_km`` is a single projection of built-in functions,
within 0.2% of the geodesic, for quick looks at large inputs.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from odflow.functions import geodesic_solver
from odflow.functions.ellipsoid import WGS84_A_KM, WGS84_F
from odflow.functions.evaluation import evaluated_once

# The solver travels with the UDF, so executors need NumPy and pandas but not
# this package.
cloudpickle.register_pickle_by_value(geodesic_solver)
geodesic_km_udf = F.pandas_udf(geodesic_solver.distance_series, DoubleType())


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """True when a location can be measured: finite and |latitude| <= 90.

    Spark orders NaN above every number, so both comparisons reject NaN.
    """
    return (F.abs(lat) <= 90.0) & (F.abs(lon) < float("inf"))


def with_geodesic_km(
    df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, out: str = "distance_km"
) -> DataFrame:
    """Append ``out``: the WGS-84 geodesic distance in km between the two points.

    Rows should already satisfy ``valid_coordinates``; any that do not get NaN.
    Longitudes count modulo 360; swapping the points gives a bit-identical
    value and equal points give exactly 0. The distance sits behind a pushdown
    barrier, so a later filter on it does not call the solver a second time.
    """
    measured = df.withColumn(out, geodesic_km_udf(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2)))
    return evaluated_once(measured, [out])


def with_approx_distance_km(
    df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, out: str = "distance_km"
) -> DataFrame:
    """Append a cheap distance within 0.2% of the geodesic (one projection).

    Great-circle angle (haversine) times an Earth radius chosen for the line:
    for short lines the ellipsoid's radius of curvature at the mid-latitude in
    the direction of travel, blending by cos^2(angle / 2) into the mean radius
    (2a + b) / 3 for lines approaching half the globe, where no single local
    radius fits the whole path. Equal points give exactly 0.
    """
    a, f = WGS84_A_KM, WGS84_F
    e2 = f * (2 - f)
    mean_radius = (2 * a + a * (1 - f)) / 3
    p1, p2 = F.radians(F.col(lat1)), F.radians(F.col(lat2))
    dphi = p2 - p1
    dlam = F.radians(F.pmod(F.col(lon2) - F.col(lon1) + 180.0, F.lit(360.0)) - 180.0)
    hav = F.sin(dphi / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlam / 2) ** 2
    angle = 2 * F.asin(F.sqrt(F.least(F.lit(1.0), hav)))
    mid = (p1 + p2) / 2
    w2 = 1 - e2 * F.sin(mid) ** 2
    meridian = a * (1 - e2) / (w2 * F.sqrt(w2))
    normal = a / F.sqrt(w2)
    east = dlam * F.cos(mid)
    along = dphi * dphi + east * east
    cos2 = F.when(along == 0, F.lit(1.0)).otherwise(dphi * dphi / along)
    local_radius = 1.0 / (cos2 / meridian + (1.0 - cos2) / normal)
    weight = F.cos(angle / 2) ** 2
    radius = weight * local_radius + (1.0 - weight) * mean_radius
    return df.withColumn(out, F.when(angle == 0, F.lit(0.0)).otherwise(angle * radius))
