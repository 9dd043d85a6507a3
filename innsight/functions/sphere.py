"""Points on the earth, taken as a sphere: unit vectors and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_located(lat: Column, lng: Column) -> Column:
    """Whether both coordinates lie in their ranges; never NULL. NULL and NaN do not."""
    return F.coalesce(lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0), F.lit(False))


def unit_vector(lat: Column, lng: Column) -> Column:
    """The point as a struct of x, y and z. Neither the 180th meridian nor the poles are an edge there."""
    return F.struct((F.cos(F.radians(lat)) * F.cos(F.radians(lng))).alias("x"),
                    (F.cos(F.radians(lat)) * F.sin(F.radians(lng))).alias("y"), F.sin(F.radians(lat)).alias("z"))


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two unit vectors, exact to a fraction of a millimetre for near and opposite points alike."""
    length = lambda f: F.sqrt(sum((f(a[c], b[c]) * f(a[c], b[c]) for c in ("x", "y", "z")), F.lit(0.0)))
    return F.atan2(length(lambda u, v: u - v), length(lambda u, v: u + v)) * (2 * EARTH_RADIUS_KM)
