import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from innsight.functions.geohash import BASE32, geohash, match_precision
from tests.plans import plan_text


def bisection(lat, lng, precision=5):
    """Textbook geohash: halve the intervals, upper half when at or above the middle."""
    if lat is None or lng is None or np.isnan(lat) or np.isnan(lng):
        lat, lng = 0.0, 0.0
    lat, lng = float(np.float32(lat)), float(np.float32(lng))
    lat_lo, lat_hi, lng_lo, lng_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], [], True
    while len(out) < precision:
        if even:
            mid = (lng_lo + lng_hi) / 2
            if lng >= mid:
                bits.append(1)
                lng_lo = mid
            else:
                bits.append(0)
                lng_hi = mid
        else:
            mid = (lat_lo + lat_hi) / 2
            if lat >= mid:
                bits.append(1)
                lat_lo = mid
            else:
                bits.append(0)
                lat_hi = mid
        even = not even
        if len(bits) == 5:
            out.append(BASE32[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def hashes(spark, points, precision=5, on_null="origin"):
    df = spark.createDataFrame(points, "lat double, lng double")
    return [r[0] for r in df.select(geohash("lat", "lng", precision, on_null)).collect()]


def test_known_values(spark):
    points = [(57.64911, 10.40744), (42.6, -5.6), (0.0, 0.0), (45.0, 90.0), (90.0, 180.0),
              (-90.0, -180.0), (-1e-20, -1e-20), (None, 10.0), (float("nan"), 3.0)]
    assert hashes(spark, points) == ["u4pru", "ezs42", "s0000", "y0000", "zzzzz", "00000",
                                     "7zzzz", "s0000", "s0000"]


def test_null_mode(spark):
    assert hashes(spark, [(None, 10.0), (1.0, 1.0)], on_null="null") == [None, "s00tw"]


def test_agrees_with_bisection_on_random_and_edge_points(spark):
    rng = random.Random(7)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(3000)]
    # points on cell edges at 5 characters: multiples of the cell size
    points += [(-90 + 180 / 4096 * rng.randrange(4097), -180 + 360 / 8192 * rng.randrange(8193))
               for _ in range(1000)]
    got = hashes(spark, points)
    assert got == [bisection(a, b) for a, b in points]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=30),
       st.integers(1, 8))
def test_bisection_property(spark, points, precision):
    assert hashes(spark, points, precision) == [bisection(a, b, precision) for a, b in points]


def test_match_precision_labels(spark):
    df = spark.createDataFrame([("u4pru", "u4pru"), ("u4pru", "u4prv"), ("u4pru", "u4pzz"),
                                ("u4pru", "u4qqq")], "a string, b string")
    got = [r[0] for r in df.select(match_precision("a", "b")).collect()]
    assert got == [5, 4, 3, None]


def test_no_python_in_plan(spark):
    df = spark.range(3).select(geohash(F.col("id").cast("double"), F.col("id").cast("double")))
    assert "EvalPython" not in plan_text(df)
