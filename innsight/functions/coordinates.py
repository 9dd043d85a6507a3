"""Hotel coordinate text: validity, parsing and the geocoder query key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with an optional exponent.
NUMBER_LAYOUT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_coordinates(lat: str | Column = "latitude",
                        lng: str | Column = "longitude") -> Column:
    """True when either coordinate is NULL or contains the text ``NA``.

    The search is case-sensitive and unanchored: ``NA`` and ``xNAx`` count as
    missing, ``NaN``, ``na`` and ``N/A`` do not. The result is never NULL, so its
    negation selects exactly the other rows.
    """
    la, lo = _col(lat), _col(lng)
    return (la.isNull() | lo.isNull()
            | F.coalesce(la.contains("NA"), F.lit(False))
            | F.coalesce(lo.contains("NA"), F.lit(False)))


def parse_coordinate(c: str | Column) -> Column:
    """Coordinate text to double after trimming spaces; non-numeric text gives NULL.

    ``NA``, ``N/A``, ``NaN`` and words are NULL (a plain cast would turn ``NaN``
    into a NaN double). Numbers already typed as doubles pass through, with NaN
    mapped to NULL.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(NUMBER_LAYOUT), text.try_cast("double"))


def geocoder_query(name="name", address="address", city="city", country="country") -> Column:
    """The geocoder query text ``name,address,city,country``.

    A NULL part is written as the word ``None``; spaces, case and scripts are kept,
    so the text equals the query the geocoder cache was filled with.
    """
    parts = [F.coalesce(_col(p), F.lit("None")) for p in (name, address, city, country)]
    return F.concat_ws(",", *parts)
