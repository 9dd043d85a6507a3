"""Hotels matched to weather readings by geohash prefix.

Two geohashes match when their first three characters agree; the precision of a
match is the longest of 5, 4 and 3 characters at which they agree. Equality on
five or four characters implies equality on three, so every match is found by one
equi-join on the 3-character cell and labelled afterwards: no OR-condition, no
nested-loop join.

Three characters give at most 32^3 = 32,768 cells, so any table keyed by cell has
a proven size bound and may be broadcast. Reports that only count pairs are
computed from per-cell counts, without materialising the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.geohash import geohash, match_precision, prefix
from innsight.operators.spread import cell_join
from innsight.sources.tables import POSITION

CELL = 3
PRECISIONS = (5, 4, 3)


def weather_with_geohash(weather: DataFrame, name: str = "geohash_weather",
                         on_null: str = "origin") -> DataFrame:
    return weather.withColumn(name, geohash("lat", "lng", 5, on_null))


def located_hotels(hotels: DataFrame) -> DataFrame:
    return hotels.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def located_readings(weather: DataFrame) -> DataFrame:
    lat, lng = F.col("lat"), F.col("lng")
    return weather.where(lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng))


def match(hotels: DataFrame, readings: DataFrame, hotel_hash: str = "geohash",
          reading_hash: str = "geohash_weather") -> DataFrame:
    """Every (hotel row, reading) pair sharing a 3-character cell, with precision.

    Repeated rows on either side repeat pairs. A crowded cell (a city, or the origin cell where
    unlocated points land) is produced by as many tasks as its output needs.
    """
    h = hotels.withColumn("_cell", prefix(hotel_hash, CELL))
    r = readings.withColumn("_cell", prefix(reading_hash, CELL))
    pairs = cell_join(h, r, alike=(reading_hash,), labels={"precision": match_precision(hotel_hash, reading_hash, PRECISIONS)})
    return pairs.select(*hotels.columns, *[c for c in readings.columns if c not in POSITION], "precision")


def precision_counts(hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """Pairs per precision, from counts per prefix on each side (no pair rows).

    The pairs that agree on 4 characters include those that agree on 5, which are taken off.
    """
    counted = lambda df, geohash, name: _prefix_keys(
        df.groupBy(geohash).agg(F.count(F.lit(1)).alias("_n")), geohash).groupBy("_p", "_key").agg(F.sum("_n").alias(name))
    agreeing = counted(hotels, "geohash", "_h").join(counted(readings, "geohash_weather", "_r"), ["_p", "_key"])
    totals = agreeing.groupBy("_p").agg(F.sum(F.col("_h") * F.col("_r")).alias("_n"))
    share = lambda p, n: F.struct(p.alias("precision"), n.alias("pairs"))
    shares = totals.select(F.inline(F.array(share(F.col("_p"), F.col("_n")), share(F.col("_p") - 1, -F.col("_n")))))
    return (shares.where(F.col("precision") >= CELL).groupBy("precision").agg(F.sum("pairs").alias("pairs"))
            .where(F.col("pairs") > 0))


def reading_cells(readings: DataFrame) -> DataFrame:
    """Distinct 3-character cells of the readings (at most 32,768 rows)."""
    return readings.select(prefix("geohash_weather", CELL).alias("_cell")).distinct()


def without_readings(hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """Hotel rows whose cell holds no reading. The cell table is bounded by the
    geohash alphabet, so it is broadcast."""
    cells = F.broadcast(reading_cells(readings))
    return (hotels.withColumn("_cell", prefix("geohash", CELL))
            .join(cells, "_cell", "left_anti").drop("_cell"))


def _prefix_keys(rows: DataFrame, geohash_column: str = "geohash_weather") -> DataFrame:
    """Each row once per precision, tagged ``_p`` with its ``_p``-character
    geohash prefix ``_key``."""
    keys = F.array(*[F.struct(F.lit(p).alias("_p"), prefix(geohash_column, p).alias("_key"))
                     for p in PRECISIONS])
    return (rows.select("*", F.explode(keys).alias("_k"))
            .select(*rows.columns, F.col("_k._p").alias("_p"), F.col("_k._key").alias("_key")))


def _ranked_hotels(hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """Hotel rows with their best precision ``_best`` and their geohash prefix at
    that precision ``_key`` (hotels no reading matches are dropped)."""
    best = _best_per_geohash(hotels, readings)
    return (hotels.join(best, "geohash")
            .withColumn("_key", F.substring(F.col("geohash"), F.lit(1), F.col("_best"))))


def best_precision(hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """Pairs at the highest precision their hotel geohash reaches.

    The best precision depends only on the hotel's geohash, so it is found from the
    distinct hotel and reading geohashes. A hotel whose best is ``p`` then pairs with
    the readings sharing its first ``p`` characters: all those pairs have precision
    exactly ``p`` (a longer match would have raised the best). Readings are tagged
    with their prefix at each precision, so one equi-join on (precision, prefix)
    finds every kept pair without producing the pairs that would be dropped.
    """
    h = _ranked_hotels(hotels, readings)
    r = _prefix_keys(readings).withColumnRenamed("_key", "_rkey")
    joined = h.join(r, (F.col("_best") == F.col("_p")) & (F.col("_key") == F.col("_rkey")))
    return joined.select(*hotels.columns, *readings.columns, F.col("_best").alias("precision"))


def cell_reading_counts(readings: DataFrame) -> DataFrame:
    """Readings and warm readings (avg_tmpr_c above 0) per 3-character cell."""
    return (readings.groupBy(prefix("geohash_weather", CELL).alias("_cell"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count(F.when(F.col("avg_tmpr_c") > 0.0, 1)).alias("warm_pairs")))


def warm_pair_counts(hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """Per hotel id: matched readings and warm ones, summed over its hotel rows.

    Computed from per-cell counts (a table bounded by the cell alphabet, broadcast),
    so no hotel-reading pair is materialised.
    """
    cells = F.broadcast(cell_reading_counts(readings))
    return (hotels.select("id", prefix("geohash", CELL).alias("_cell"))
            .join(cells, "_cell")
            .groupBy("id")
            .agg(F.sum("pairs").alias("pairs"), F.sum("warm_pairs").alias("warm_pairs")))


def _best_per_geohash(hotel_hashes: DataFrame, readings: DataFrame) -> DataFrame:
    """The longest prefix of each hotel geohash that some reading shares, by looking its
    prefixes up among those of the readings."""
    known = _prefix_keys(readings.select("geohash_weather").distinct()).select("_p", "_key").distinct()
    asked = _prefix_keys(hotel_hashes.select("geohash").distinct(), "geohash")
    return asked.join(known, ["_p", "_key"]).groupBy("geohash").agg(F.max("_p").alias("_best"))


def daily_weather(hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """Per hotel (id and geohash) and reading date: the readings matched at the best
    precision the hotel reaches, how many of them are warm (avg_tmpr_c above 0), and
    their lowest and highest Celsius and Fahrenheit averages. Counts and extremes do
    not depend on the order of summation, so the figures are exact.

    Readings are first reduced per (precision, prefix, date), so the join with
    hotels sees one row per cell and day rather than one per reading; repeated
    hotel rows count once.
    """
    ranked = _ranked_hotels(hotels.select("id", "geohash").distinct(), readings)
    per_day = (_prefix_keys(readings).groupBy("_p", "_key", "wthr_date")
               .agg(F.count(F.lit(1)).alias("readings"),
                    F.count(F.when(F.col("avg_tmpr_c") > 0.0, 1)).alias("warm_readings"),
                    F.min("avg_tmpr_c").alias("min_tmpr_c"), F.max("avg_tmpr_c").alias("max_tmpr_c"),
                    F.min("avg_tmpr_f").alias("min_tmpr_f"), F.max("avg_tmpr_f").alias("max_tmpr_f")))
    per_day = per_day.withColumnRenamed("_key", "_rkey")
    joined = ranked.join(per_day, (F.col("_best") == F.col("_p")) & (F.col("_key") == F.col("_rkey")))
    return joined.select("id", "geohash", "wthr_date", F.col("_best").alias("precision"), "readings",
                         "warm_readings", "min_tmpr_c", "max_tmpr_c", "min_tmpr_f", "max_tmpr_f")
