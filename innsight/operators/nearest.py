"""The nearest of many places for each of many points on the earth.

Space around the globe is cut into cubes, from a few large ones down to cubes of 12 km. At each
size, cubes that hold points are paired with the cubes that hold places and may hold the
nearest one: those not more than the diagonals of the cubes further away than the closest.
Only their parts are looked at in the next size. So a point far from all places costs no more
than one among many, crowded cubes are not compared with each other as a whole, and no search radius
has to be chosen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.sphere import distance_km, is_located, unit_vector
from innsight.session import checkpoint_root

CUBE_BITS = 10  # 1,024 cubes along each axis
STEP_BITS = 2  # each size has cubes four times as wide as the next
# Two points in cubes whose centres are d sides apart are d - sqrt(3) to d + sqrt(3) sides apart.
SLACK = 2 * math.sqrt(3) + 1e-6


def _positions(df: DataFrame, lat: str, lng: str) -> DataFrame:
    """Distinct positions with their unit vectors and smallest cubes."""
    known = df.where(is_located(F.col(lat), F.col(lng))).select(F.col(lat).alias("lat"), F.col(lng).alias("lng")).distinct()
    side = lambda v: F.least(F.floor((v + 1) * (1 << CUBE_BITS - 1)), F.lit((1 << CUBE_BITS) - 1)).cast("int")
    at = F.col("at")
    return known.withColumn("at", unit_vector(F.col("lat"), F.col("lng"))).withColumn(
        "cube", F.struct(*(side(at[c]).alias(c) for c in ("x", "y", "z"))))


def _wider(cube: Column, bits: int) -> Column:
    return F.struct(*(F.shiftright(cube[c], bits).alias(c) for c in ("x", "y", "z")))


def _cubes(positions: DataFrame, bits: int, name: str) -> DataFrame:
    """Cubes in use, ``bits`` above the smallest, each with the one around it."""
    cubes = positions.select(_wider(F.col("cube"), bits).alias(name)).distinct()
    return cubes.withColumn(f"around_{name}", _wider(F.col(name), STEP_BITS))


def _near_cubes(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each smallest cube with points, those with places that may hold the nearest: a, b."""
    near = None
    for bits in range(CUBE_BITS - STEP_BITS, -1, -STEP_BITS):
        a, b = _cubes(points, bits, "a"), _cubes(places, bits, "b")
        if near is None:  # one cube is around all of these, at most 64 a side
            pairs = a.join(b, F.col("around_a") == F.col("around_b"))
        else:
            wider = near.select(F.col("a").alias("around_a"), F.col("b").alias("around_b"))
            pairs = wider.join(a, "around_a").join(b, "around_b")
        apart = F.sqrt(sum(((F.col("a")[c] - F.col("b")[c]) * (F.col("a")[c] - F.col("b")[c]) for c in ("x", "y", "z")), F.lit(0)).cast("double"))
        pairs = pairs.select("a", "b", apart.alias("apart"))
        closest = F.min("apart").over(Window.partitionBy("a"))
        near = pairs.withColumn("closest", closest).where(F.col("apart") <= F.col("closest") + SLACK).select("a", "b")
    return near


def nearest(points: DataFrame, places: DataFrame, point: tuple[str, str] = ("latitude", "longitude"),
            place: tuple[str, str] = ("lat", "lng")) -> DataFrame:
    """Every row of ``points`` with the nearest of ``places``: place_lat, place_lng and distance_km.

    ``point`` and ``place`` name the latitude and longitude on each side. Rows without a position
    on the globe take no part. Of places equally near, to the millimetre, the smallest latitude
    and then the smallest longitude wins. Without any place there are no rows.
    """
    checkpoint_root(points.sparkSession)  # the shared folder must be set before a checkpoint
    here, there = _positions(points, *point).checkpoint(), _positions(places, *place).checkpoint()
    to = there.select(F.col("cube").alias("b"), F.col("lat").alias("place_lat"), F.col("lng").alias("place_lng"), F.col("at").alias("place_at"))
    pairs = here.join(_near_cubes(here, there), F.col("cube") == F.col("a")).join(to, "b")
    distance = distance_km(F.col("at"), F.col("place_at"))
    best = pairs.groupBy("lat", "lng").agg(
        F.min(F.struct(F.round(distance, 6), "place_lat", "place_lng", distance.alias("distance_km"))).alias("best"))
    best = best.select(F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), "best.place_lat", "best.place_lng", "best.distance_km")
    return points.join(best, (points[point[0]] == best["_lat"]) & (points[point[1]] == best["_lng"])).drop("_lat", "_lng")
