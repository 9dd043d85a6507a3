"""Geohash as pure column arithmetic (no Python UDF).

A geohash of ``n`` characters interleaves ``5n`` bits: longitude supplies the first
bit and every second one after it, latitude the others. Repeated halving of
[-180, 180] and [-90, 90], taking the upper half when the value is at or above the
midpoint, is the same as reading the integer cell index

    x = floor(lng * 2^bx / 360) + 2^(bx-1),   y = floor(lat * 2^by / 180) + 2^(by-1)

clamped to the grid, so cell edges belong to the cell above or east. Inputs are
first rounded to 32-bit floats; at that precision the scaled value never rounds
across an integer, so the arithmetic agrees with bisection exactly. (Shifting by
180 before scaling would not: 180 + 1e-20 rounds to 180 and moves a point just
west of the meridian into the eastern half.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def _as_float32(c: Column) -> Column:
    return c.cast("float").cast("double")


def _cell(value: Column, span: float, bits: int) -> Column:
    scaled = F.floor(value * F.lit(float(1 << bits)) / F.lit(span)) + F.lit(1 << (bits - 1))
    return F.least(F.greatest(scaled, F.lit(0)), F.lit((1 << bits) - 1)).cast("long")


def geohash(lat: str | Column, lng: str | Column, precision: int = 5,
            on_null: str = "origin") -> Column:
    """Base-32 geohash of ``(lat, lng)`` with ``precision`` characters.

    ``on_null="origin"`` hashes a NULL or NaN coordinate as the point (0, 0), which
    gives ``s0000`` at five characters; ``on_null="null"`` returns NULL instead.
    """
    if precision < 1 or precision > 12:
        raise ValueError("precision must be between 1 and 12")
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    lng_c = F.col(lng) if isinstance(lng, str) else lng
    lat32, lng32 = _as_float32(lat_c), _as_float32(lng_c)
    missing = lat32.isNull() | lng32.isNull() | F.isnan(lat32) | F.isnan(lng32)
    lat_v = F.when(missing, F.lit(0.0)).otherwise(lat32)
    lng_v = F.when(missing, F.lit(0.0)).otherwise(lng32)

    total = 5 * precision
    lng_bits = (total + 1) // 2
    lat_bits = total // 2
    x = _cell(lng_v, 360.0, lng_bits)
    y = _cell(lat_v, 180.0, lat_bits)

    chars = []
    for i in range(precision):
        digit = None
        for j in range(5):
            k = 5 * i + j  # bit position from the most significant end
            if k % 2 == 0:
                src, shift = x, lng_bits - 1 - k // 2
            else:
                src, shift = y, lat_bits - 1 - k // 2
            bit = F.shiftleft(F.shiftright(src, shift).bitwiseAND(F.lit(1)), 4 - j)
            digit = bit if digit is None else digit.bitwiseOR(bit)
        chars.append(F.substring(F.lit(BASE32), (digit + F.lit(1)).cast("int"), F.lit(1)))
    out = F.concat(*chars)
    if on_null == "null":
        return F.when(~missing, out)
    if on_null != "origin":
        raise ValueError("on_null must be 'origin' or 'null'")
    return out


def prefix(c: str | Column, n: int) -> Column:
    """The first ``n`` characters of a geohash."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col, 1, n)


def match_precision(a: str | Column, b: str | Column, lengths=(5, 4, 3)) -> Column:
    """The longest of ``lengths`` at which the two geohashes share a prefix, or NULL."""
    expr = None
    for n in lengths:
        cond = prefix(a, n) == prefix(b, n)
        expr = F.when(cond, F.lit(n)) if expr is None else expr.when(cond, F.lit(n))
    return expr
