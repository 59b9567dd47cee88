import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions import (geodesic_solution, journey_key,
                                  vehicle_journey_date_key)
from fleetpulse.functions.geodesic import vincenty_miles

# WGS-84 distances in miles; the second and third follow from a * pi / 180 and the
# quarter meridian.
VECTORS = [
    ((53.4, -2.9), (53.4, -2.9), 0.0),
    ((0.0, 0.0), (0.0, 1.0), 69.17072471),
    ((0.0, 0.0), (90.0, 0.0), 6214.93336994),
    ((0.0, 179.5), (0.0, -179.5), 69.17072471),
    ((53.4, -2.9), (53.401, -2.9), 0.06915476),
    ((53.4, -2.9), (53.4, -2.899), 0.04133057),
    ((41.49008, -71.312796), (41.499498, -81.695391), 538.39044537),
    ((53.4, -2.9), (0.0, 0.0), 3681.77031436),
]


def test_geodesic_vectors(spark):
    rows = [(a[0], a[1], b[0], b[1], d) for a, b, d in VECTORS]
    rows += [(b[0], b[1], a[0], a[1], d) for a, b, d in VECTORS]
    df = spark.createDataFrame(rows, "la double, lo double, lb double, lob double, expect double")
    for r in geodesic_solution(df, "la", "lo", "lb", "lob").collect():
        assert abs(r.dist_miles - r.expect) < 1e-6, r
        assert r.geodesic_residual < 1e-12


def test_geodesic_flags_near_antipodal_and_keeps_nulls(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.5, 179.7), (None, 0.0, 1.0, 1.0)],
                               "la double, lo double, lb double, lob double")
    near, missing = geodesic_solution(df, "la", "lo", "lb", "lob").collect()
    assert near.geodesic_residual > 1e-12
    assert missing.dist_miles is None


def test_journey_keys(spark):
    df = spark.createDataFrame(
        [("KTRX", dt.datetime(2024, 3, 4, 8, 15), "1", "1001"),
         ("KTRX", dt.datetime(2024, 3, 4, 8, 15), "007", ""),
         ("KTRX", dt.datetime(2024, 3, 4, 8, 15), None, "1001")],
        "op string, dep timestamp, line string, ref string")
    rows = df.select(journey_key(F.col("op"), F.col("dep"), F.col("line"), F.col("ref")).alias("k"),
                     vehicle_journey_date_key(F.col("dep"), F.col("ref")).alias("v")).collect()
    assert rows[0].k == "KTRX_2024-03-04T08:151709540100_1_1001"
    assert rows[0].v == "2024-03-04_1001"
    assert rows[1].k == "KTRX_2024-03-04T08:151709540100_007_" and rows[1].v == "2024-03-04_"
    assert rows[2].k is None


@pytest.mark.parametrize("lat, lon, metres", [
    (0.0, 180.0, 20003931.459), (0.5, 179.5, 19936288.579), (0.5, 179.7, 19944127.421)])
def test_nearly_antipodal_distances(lat, lon, metres):
    miles, _ = vincenty_miles([0.0], [0.0], [lat], [lon])
    assert abs(miles[0] * 1609.344 - metres) < 0.01
