"""The input tables, read from Parquet with their embedded schemas.

``read_table(..., with_position=True)`` adds a stable identity for every row read
from a file: a hash of the file path and the row's index inside the file. Unlike
``monotonically_increasing_id`` it does not depend on how the scan is split, so two
scans of the same files agree, and a retried task reproduces it. Operators that must
tell exact copies apart (idle days, per-row sampling) use it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names of the row identity added by ``with_position``.
POSITION = ("_pos_file", "_pos_row")

# Column order of the tables as delivered.
BOOKING_COLUMNS = (
    "id", "date_time", "site_name", "posa_continent", "user_location_country",
    "user_location_region", "user_location_city", "orig_destination_distance",
    "user_id", "is_mobile", "is_package", "channel", "srch_ci", "srch_co",
    "srch_adults_cnt", "srch_children_cnt", "srch_rm_cnt", "srch_destination_id",
    "srch_destination_type_id", "hotel_id",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def with_position(df: DataFrame) -> DataFrame:
    """Add the file-based row identity; ``df`` must be a plain file scan."""
    return df.select(
        "*",
        F.xxhash64(F.col("_metadata.file_path")).alias(POSITION[0]),
        F.col("_metadata.row_index").alias(POSITION[1]),
    )


def read_table(spark: SparkSession, root: str, name: str,
               with_row_position: bool = False) -> DataFrame:
    """Read table ``name`` from ``root``; optionally with the row identity."""
    df = spark.read.parquet(table_path(root, name))
    return with_position(df) if with_row_position else df


def stream_location(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Where a file stream over table ``name`` should look: the table's own folder
    when it is stored as a folder of files, else ``root`` with a file-name filter
    selecting the single file. Works for any storage that Spark reads."""
    path = table_path(root, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and os.path.basename(files[0]) == os.path.basename(path):
        return root, os.path.basename(path)
    return path, None
