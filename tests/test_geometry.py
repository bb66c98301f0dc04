"""Geometry helpers, spherical area and the grid spatial join against brute force."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dasymetry.functions import geometry as G
from dasymetry.sources.tables import read_table


def box(x0, y0, x1, y1):
    return f"POLYGON (({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))"


def test_sphere_area(spark):
    # Rings in lon/lat degrees; expected areas on a sphere of radius 6371010 m.
    df = spark.createDataFrame(
        [("[[[[0,0],[1,0],[1,1],[0,1],[0,0]]]]",), ("[[[[0,0],[90,0],[0,90],[0,0]]]]",)], "j string")
    got = [r[0] for r in df.select(G.sphere_area(F.from_json("j", G.COORDS_TYPE))).collect()]
    assert got[0] == pytest.approx(12_364_036_567, rel=1e-6)
    assert got[1] == pytest.approx(math.pi * 6371010.0 ** 2 / 2, rel=1e-9)


def test_mercator_inverse(spark):
    df = spark.createDataFrame([("[[[[0,0],[20037508.342789244,0],[0,7361866.113]]]]",)], "j string")
    v = df.select(G.mercator_to_lonlat(F.from_json("j", G.COORDS_TYPE)).alias("c")).first()["c"][0][0]
    assert v[0] == [0.0, 0.0]
    assert v[1][0] == pytest.approx(180.0)
    expected_lat = math.degrees(2 * math.atan(math.exp(7361866.113 / 6378137.0)) - math.pi / 2)
    assert v[2][1] == pytest.approx(expected_lat, rel=1e-12)


# Made-up shapes against a layer with a hole, a notch, two overlapping parts and a region inside a parcel.
LAYER = [("MULTIPOLYGON", [[[[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]], [[3, 3], [7, 3], [7, 7], [3, 7], [3, 3]]]]),
         ("MULTIPOLYGON", [[[[20, 0], [30, 0], [30, 4], [24, 4], [24, 10], [20, 10], [20, 0]]]]),
         ("MULTIPOLYGON", [[[[40, 0], [50, 0], [50, 10], [40, 10], [40, 0]]], [[[42, 2], [52, 2], [52, 12], [42, 12], [42, 2]]]]),
         ("POLYGON", [[[60.2, 0.2], [60.4, 0.2], [60.3, 0.4], [60.2, 0.2]]]), ("POLYGON", [[[0, 0], [55, 20], [0, 20], [0, 0]]])]
