"""Hotel jobs: coordinate validation, geocoder repair, geohash and cleansing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from innsight.functions.geohash import geohash
from innsight.operators import hotels as ht
from innsight.plans import inputs
from innsight.sources.files import read_hotels_csv
from innsight.sources.tables import read_table
from innsight.sources.versions import VersionedTable


def invalid_hotel_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Raw hotel rows whose coordinates are missing or marked NA."""
    return ht.invalid_coordinates(read_table(spark, root, "hotels"))


def valid_hotels_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Raw hotel rows with usable coordinate text, each distinct row once."""
    return ht.valid_coordinates(read_table(spark, root, "hotels"))


def resolve_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct address of a hotel without coordinates, resolved once."""
    return ht.resolve_addresses(read_table(spark, root, "hotels"),
                                read_table(spark, root, "geocodes"))


def hotel_geocode_repair(spark: SparkSession, root: str) -> DataFrame:
    """Invalid hotel rows with coordinates from the geocoder's first result."""
    return ht.repair_coordinates(read_table(spark, root, "hotels"),
                                 read_table(spark, root, "geocodes"))


def hotel_geohash(spark: SparkSession, root: str) -> DataFrame:
    """Every raw hotel row with parsed coordinates and a 5-character geohash."""
    h = ht.parsed_coordinates(read_table(spark, root, "hotels"))
    return h.select("id", "latitude", "longitude",
                    geohash("latitude", "longitude", 5).alias("geohash"))


def clean_hotel_table(spark: SparkSession, hotels: DataFrame, geocodes: DataFrame,
                      out_path: str) -> dict[str, int]:
    """Cleanse ``hotels`` into the versioned table at ``out_path``; return stage counts.

    Each run publishes a whole new version, so a re-run cannot duplicate rows. The raw, invalid, valid and final counts are observed
    during the write itself.
    """
    counts = {stage: Observation(f"hotels_{stage}") for stage in ("valid_rows", "valid", "invalid", "final")}
    VersionedTable(spark, out_path).publish(ht.cleanse_hotels(hotels, geocodes, counts=counts))
    rows = {stage: int(obs.get.get("rows", 0)) for stage, obs in counts.items()}
    return {"raw": rows["valid_rows"] + rows["invalid"], "invalid": rows["invalid"],
            "valid": rows["valid"], "final": rows["final"]}


def hotel_cleansing_from_csv(spark: SparkSession, csv_path: str, geocodes: DataFrame,
                             out_path: str) -> DataFrame:
    """The hotel cleansing job as delivered: read the hotel list from CSV files with
    a header row, cleanse it against the geocoder cache, write the hotel table to
    ``out_path`` (replacing its rows) and return it as read back. Stage counts of every
    version are kept in a small ``_stage_counts`` table beside it."""
    table = VersionedTable(spark, out_path)
    counts = clean_hotel_table(spark, read_hotels_csv(spark, csv_path), geocodes, out_path)
    version = table.latest()[0]
    spark.createDataFrame([(version, *c) for c in sorted(counts.items())], "version bigint, stage string, rows bigint") \
        .coalesce(1).write.mode("append").parquet(out_path.rstrip("/") + "_stage_counts")
    return table.read()


def unresolved_hotels(spark: SparkSession, root: str) -> DataFrame:
    return ht.unresolved(inputs.cleansed_hotels(spark, root))


def hotel_geohash_cells(spark: SparkSession, root: str) -> DataFrame:
    return ht.geohash_cells(inputs.cleansed_hotels(spark, root))


def hotel_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Hotel ids carried by more than one raw row, with row, distinct-row and
    coordinate-version counts."""
    return ht.duplicate_ids(read_table(spark, root, "hotels"))
