"""Geodesic distance on the WGS-84 ellipsoid, computed in Arrow batches.

Vincenty's inverse method (Survey Review 23(176), 1975): iterate on the auxiliary
longitude difference, then evaluate the series for the distance. Spark hands the
coordinates to a vectorised NumPy kernel in Arrow batches (``pandas_udf``), so the
iteration runs over whole arrays at once. Written as native columns instead, the
unrolled iteration needs about sixty projections and ran ten times slower.

The iteration converges quickly except for nearly antipodal points. Those are solved by
bisection on the azimuth at the first point, on which the longitude difference depends
monotonically (Karney, Journal of Geodesy 87, 2013). The kernel also returns the
iteration's last change, so that such pairs can be flagged.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# WGS-84 semi-major axis (m) and flattening, and metres per international mile.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A
METRES_PER_MILE = 1609.344

ITERATIONS = 10
SETTLED = 1e-12    # radians of longitude; pairs that still change by more are solved by bisection

# Ship this module's functions with the tasks, so executors need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _longitude_correction(s_alpha, sig, c2sm):
    """Longitude difference on the auxiliary sphere less that on the ellipsoid."""
    f, c2_alpha, s_sig, c_sig = WGS84_F, 1 - s_alpha * s_alpha, np.sin(sig), np.cos(sig)
    C = f / 16 * c2_alpha * (4 + f * (4 - 3 * c2_alpha))
    return (1 - C) * f * s_alpha * (sig + C * s_sig * (c2sm + C * c_sig * (-1 + 2 * c2sm * c2sm)))


def _arc_miles(c2_alpha, sig, s_sig, c_sig, c2sm):
    """Length of an arc ``sig`` of the auxiliary sphere on the ellipsoid."""
    u_sq = c2_alpha * (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
    A = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    B = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    d_sig = B * s_sig * (c2sm + B / 4 * (c_sig * (-1 + 2 * c2sm * c2sm)
                                         - B / 6 * c2sm * (-3 + 4 * s_sig * s_sig)
                                         * (-3 + 4 * c2sm * c2sm)))
    return WGS84_B * A * (sig - d_sig) / METRES_PER_MILE


def antipodal_miles(u1, u2, L):
    """Distances for reduced latitudes and longitude differences, by bisection."""
    # By symmetry the first point can be the one farther from the equator, and south of it.
    swap = np.abs(u1) < np.abs(u2)
    u1, u2 = np.where(swap, u2, u1), np.where(swap, u1, u2)
    u1, u2 = np.minimum(-np.abs(u1), -1e-16), np.where(u1 > 0, -u2, u2)
    s1, c1, s2, c2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    low, high = np.zeros_like(L), np.full_like(L, np.pi)
    for _ in range(60):  # halves the interval down to the precision of a double
        azimuth = (low + high) / 2
        s_alpha, north = np.sin(azimuth) * c1, np.cos(azimuth) * c1
        arc1 = np.arctan2(s1, north)
        arc2 = np.arctan2(s2, np.sqrt(np.maximum(north ** 2 + (s1 - s2) * (s1 + s2), 0)))
        sig, c2sm = arc2 - arc1, np.cos(arc1 + arc2)
        lam = (np.arctan2(s_alpha * np.sin(arc2), np.cos(arc2))
               - np.arctan2(s_alpha * np.sin(arc1), np.cos(arc1)))
        short = lam - _longitude_correction(s_alpha, sig, c2sm) < np.abs(L)
        low, high = np.where(short, azimuth, low), np.where(short, high, azimuth)
    return _arc_miles(1 - s_alpha ** 2, sig, np.sin(sig), np.cos(sig), c2sm)


def vincenty_miles(lat1, lon1, lat2, lon2, iterations: int = ITERATIONS):
    """Distances (miles) and last longitude-difference changes for arrays of pairs.

    NaN coordinates give NaN results; equal points give 0.
    """
    f = WGS84_F
    lat1, lon1, lat2, lon2 = (np.asarray(x, dtype="float64") for x in (lat1, lon1, lat2, lon2))
    L = np.radians(lon2 - lon1)
    L = (L + np.pi) % (2 * np.pi) - np.pi
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam, change = L.copy(), np.zeros_like(L)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(iterations + 1):
            s_lam, c_lam = np.sin(lam), np.cos(lam)
            s_sig = np.sqrt((cu2 * s_lam) ** 2 + (cu1 * su2 - su1 * cu2 * c_lam) ** 2)
            c_sig = su1 * su2 + cu1 * cu2 * c_lam
            sig = np.arctan2(s_sig, c_sig)
            s_alpha = np.where(s_sig == 0, 0.0, cu1 * cu2 * s_lam / s_sig)
            c2_alpha = 1 - s_alpha * s_alpha
            c2sm = np.where(c2_alpha == 0, 0.0, c_sig - 2 * su1 * su2 / c2_alpha)
            new = L + _longitude_correction(s_alpha, sig, c2sm)
            change, lam = np.abs(new - lam), new
        # The last pass above re-evaluated sigma and friends at the final lambda.
        miles = np.where(s_sig == 0, 0.0, _arc_miles(c2_alpha, sig, s_sig, c_sig, c2sm))
    far = (change > SETTLED) | (np.abs(lam) > np.pi)
    if far.any():
        miles[far] = antipodal_miles(u1[far], u2[far], L[far])
    return miles, change


_RESULT = T.StructType([T.StructField("dist", T.DoubleType()),
                        T.StructField("residual", T.DoubleType())])


@pandas_udf(_RESULT)
def _geodesic(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.DataFrame:
    miles, change = vincenty_miles(lat1, lon1, lat2, lon2)
    return pd.DataFrame({"dist": miles, "residual": change})


def geodesic(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Struct (dist, residual): miles between two points and the iteration's last change."""
    return _geodesic(lat1.cast("double"), lon1.cast("double"), lat2.cast("double"),
                     lon2.cast("double"))


def geodesic_solution(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                      dist: str = "dist_miles", residual: str = "geodesic_residual") -> DataFrame:
    """Add the distance in miles and the iteration's residual; missing points give null."""
    g = "_geodesic"
    out = df.withColumn(g, geodesic(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2)))
    missing = F.isnan(F.col(f"{g}.dist")) | F.col(f"{g}.dist").isNull()
    return (out.withColumn(dist, F.when(~missing, F.col(f"{g}.dist")))
            .withColumn(residual, F.when(~missing, F.col(f"{g}.residual")))
            .drop(g))


def geodesic_miles(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                   out: str = "dist_miles") -> DataFrame:
    """Add only the distance column (see ``geodesic_solution``)."""
    return geodesic_solution(df, lat1, lon1, lat2, lon2, dist=out,
                             residual="_geo_residual").drop("_geo_residual")
