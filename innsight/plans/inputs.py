"""Shared inputs of the jobs: scored bookings, cleansed hotels, geohashed weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.operators import bookings as bk
from innsight.operators import hotels as ht
from innsight.operators import matching as mt
from innsight.sources.tables import POSITION, read_table


def bookings(spark: SparkSession, root: str, with_position: bool = False) -> DataFrame:
    return read_table(spark, root, "bookings", with_row_position=with_position)


def scored_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Every booking with ``idle_days`` (no sampling)."""
    return bk.idle_days(bookings(spark, root, with_position=True)).drop(*POSITION)


def valid_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Valid bookings (idle days 2 to 30) with ``idle_days``, read from the first
    rows of each (hotel, check-in date) group without scoring every row."""
    return bk.valid_first_rows(bookings(spark, root, with_position=True))


def cleansed_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Valid hotel rows once plus repaired rows, geohashed (computed, not written)."""
    return ht.cleanse_hotels(read_table(spark, root, "hotels"),
                             read_table(spark, root, "geocodes"))


def readings(spark: SparkSession, root: str, with_position: bool = False) -> DataFrame:
    """Weather readings with ``geohash_weather``."""
    return mt.weather_with_geohash(read_table(spark, root, "weather", with_row_position=with_position))


def pairs(spark: SparkSession, root: str) -> DataFrame:
    """Hotel-weather pairs labelled with their match precision."""
    return mt.match(cleansed_hotels(spark, root), readings(spark, root, with_position=True))

