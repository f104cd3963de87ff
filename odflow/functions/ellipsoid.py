"""WGS-84 ellipsoid constants shared by the distance functions."""

# WGS-84 semi-major axis in kilometres and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
# Semi-minor axis and second eccentricity squared, derived from the two above.
WGS84_B_KM = WGS84_A_KM * (1 - WGS84_F)
WGS84_EP2 = (WGS84_A_KM ** 2 - WGS84_B_KM ** 2) / WGS84_B_KM ** 2
