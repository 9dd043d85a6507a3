"""Hotel cleansing: find rows without usable coordinates, repair them from the
geocoder's results, keep valid rows once and add a geohash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from innsight.functions.coordinates import (geocoder_query, missing_coordinates,
                                            parse_coordinate)
from innsight.functions.geohash import geohash

HOTEL_ATTRIBUTES = ("id", "name", "country", "city", "address")


def invalid_coordinates(hotels: DataFrame) -> DataFrame:
    """Rows whose latitude or longitude is NULL or contains ``NA``; repeats kept."""
    return hotels.where(missing_coordinates("latitude", "longitude"))


def valid_coordinates(hotels: DataFrame) -> DataFrame:
    """All other rows, each distinct row once (NULLs compare equal)."""
    return hotels.where(~missing_coordinates("latitude", "longitude")).distinct()


def first_results(geocodes: DataFrame) -> DataFrame:
    """The geocoder's first result per query text. Repeated cache rows are copies,
    so any one of them serves."""
    return (geocodes.where(F.col("result_no") == 0)
            .groupBy("query").agg(F.min("lat").alias("lat"), F.min("lng").alias("lng")))


def resolve_addresses(hotels: DataFrame, geocodes: DataFrame,
                      resolver: Callable | None = None) -> DataFrame:
    """Each distinct query text of an invalid row once, with the first result's
    ``lat``/``lng`` from the cache, NULL when there is none.

    ``resolver`` optionally fills cache misses: a function from an iterator of
    pandas frames with a ``query`` column to frames of ``query, lat, lng``, run with
    ``mapInPandas`` so each address is sent once and the calls spread over tasks.
    """
    queries = (invalid_coordinates(hotels)
               .select(geocoder_query().alias("query")).distinct())
    resolved = queries.join(first_results(geocodes), "query", "left")
    if resolver is None:
        return resolved
    hits = resolved.where(F.col("lat").isNotNull())
    misses = resolved.where(F.col("lat").isNull()).select("query")
    looked_up = misses.mapInPandas(resolver, "query string, lat double, lng double")
    return hits.unionByName(looked_up)


def repair_coordinates(hotels: DataFrame, geocodes: DataFrame,
                       resolver: Callable | None = None) -> DataFrame:
    """Invalid rows with both coordinates replaced by the geocoder's first result
    for their address (even when one was good); without a result both are NULL
    and the row stays."""
    resolved = resolve_addresses(hotels, geocodes, resolver)
    invalid = invalid_coordinates(hotels).withColumn("_query", geocoder_query())
    joined = invalid.join(resolved, invalid["_query"] == resolved["query"], "left")
    return joined.select(*[invalid[c] for c in HOTEL_ATTRIBUTES],
                         resolved["lat"].alias("latitude"),
                         resolved["lng"].alias("longitude"))


def parsed_coordinates(hotels: DataFrame) -> DataFrame:
    """Coordinate text parsed to doubles; other columns unchanged."""
    return hotels.withColumns({
        "latitude": parse_coordinate("latitude"),
        "longitude": parse_coordinate("longitude"),
    })


def with_geohash(df: DataFrame, lat: str = "latitude", lng: str = "longitude",
                 name: str = "geohash", precision: int = 5,
                 on_null: str = "origin") -> DataFrame:
    return df.withColumn(name, geohash(lat, lng, precision, on_null))


def cleanse_hotels(hotels: DataFrame, geocodes: DataFrame,
                   resolver: Callable | None = None,
                   counts: dict[str, Observation] | None = None) -> DataFrame:
    """Valid rows once plus every repaired row, with a 5-character geohash.

    The two parts are combined by column name, so the coordinate columns line up
    whatever their position in the input.

    ``counts`` optionally maps ``valid_rows``, ``valid``, ``invalid`` and ``final``
    to observations that receive those stages' row counts (column ``rows``) when
    the result is computed, with no extra pass. Each is attached where its rows
    flow exactly once; the raw count is ``valid_rows + invalid``.
    """
    def seen(df: DataFrame, stage: str) -> DataFrame:
        if counts is None or stage not in counts:
            return df
        return df.observe(counts[stage], F.count(F.lit(1)).alias("rows"))

    valid_rows = seen(hotels.where(~missing_coordinates("latitude", "longitude")), "valid_rows")
    valid = parsed_coordinates(seen(valid_rows.distinct(), "valid")).select(
        *HOTEL_ATTRIBUTES, "latitude", "longitude")
    repaired = seen(repair_coordinates(hotels, geocodes, resolver), "invalid")
    return seen(with_geohash(valid.unionByName(repaired)), "final")


def unresolved(cleansed: DataFrame) -> DataFrame:
    """Cleansed rows still without a coordinate (hashed at the origin)."""
    return cleansed.where(F.col("latitude").isNull() | F.col("longitude").isNull())


def geohash_cells(cleansed: DataFrame) -> DataFrame:
    return cleansed.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("hotel_rows"),
        F.countDistinct("id").alias("hotel_ids"))


def duplicate_ids(hotels: DataFrame) -> DataFrame:
    """Hotel ids carried by two or more rows: the row count, the number of distinct
    rows (NULLs equal; 1 means exact repeats only) and of distinct coordinate text
    pairs, which tells re-sent rows from conflicting versions of a hotel."""
    per_row = hotels.groupBy(*hotels.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("id")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct(F.struct("latitude", "longitude")).alias("coordinate_versions"))
            .where(F.col("rows") > 1))
