"""Hotel-weather matching jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.operators import matching as mt
from innsight.operators.nearest import nearest
from innsight.plans import inputs
from innsight.sources.tables import read_table


def hotel_weather_match(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed hotels paired with readings sharing a 3-character geohash cell,
    labelled with the match precision (5, 4 or 3). Every pair is kept."""
    return inputs.pairs(spark, root)


def match_precision_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per precision, counted from per-geohash counts of each side."""
    return mt.precision_counts(inputs.cleansed_hotels(spark, root), inputs.readings(spark, root))


def hotel_weather_match_located_only(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of hotels and readings that both have coordinates; unlocated points
    are left out instead of meeting at the origin cell."""
    return mt.match(mt.located_hotels(inputs.cleansed_hotels(spark, root)),
                    mt.located_readings(inputs.readings(spark, root, with_position=True)))


def hotels_without_weather(spark: SparkSession, root: str) -> DataFrame:
    return mt.without_readings(inputs.cleansed_hotels(spark, root), inputs.readings(spark, root))


def hotel_weather_best_precision(spark: SparkSession, root: str) -> DataFrame:
    return mt.best_precision(inputs.cleansed_hotels(spark, root), inputs.readings(spark, root))


def warm_pair_counts_per_hotel(spark: SparkSession, root: str) -> DataFrame:
    return mt.warm_pair_counts(inputs.cleansed_hotels(spark, root), inputs.readings(spark, root))


def hotel_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Per cleansed hotel and day: readings at the hotel's best match precision, the
    warm ones, and their lowest and highest temperatures."""
    return mt.daily_weather(inputs.cleansed_hotels(spark, root), inputs.readings(spark, root))


def hotel_nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """The weather station nearest to each position of a cleansed hotel, whatever geohash cells they are in."""
    hotels = inputs.cleansed_hotels(spark, root).select("id", "latitude", "longitude").distinct()
    found = nearest(hotels, read_table(spark, root, "weather"))
    return found.withColumnsRenamed({"place_lat": "station_lat", "place_lng": "station_lng"})
