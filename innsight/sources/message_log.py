"""A message log kept as files: publish bodies, replay them in batch or as a stream.

Where a broker connector is installed (``kafka`` and similar), the same functions
take its format name and options; the file-backed log is the default because it
needs nothing beyond Spark. Published rows carry the body and the publish time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(bodies: DataFrame, log_path: str, fmt: str = "parquet",
            options: dict[str, str] | None = None) -> None:
    """Append one message per row of ``bodies`` (a ``body`` column) to the log.

    Publishing the same rows twice stores them twice, as a broker would.
    """
    out = bodies.select(F.col("body").cast("string").alias("body"),
                        F.localtimestamp().alias("enqueued_time"))
    writer = out.write.format(fmt).mode("append")
    if options:
        writer = writer.options(**options)
    writer.save(log_path)


def replay(spark: SparkSession, log_path: str, fmt: str = "parquet",
           since: dt.datetime | None = None, time_col: str = "enqueued_time",
           options: dict[str, str] | None = None) -> DataFrame:
    """Every message from the earliest (inclusive), or from ``since`` inclusive."""
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    df = reader.load(log_path)
    return from_time(df, since, time_col)


def from_time(log: DataFrame, since: dt.datetime | None,
              time_col: str = "enqueued_time") -> DataFrame:
    """Messages enqueued at or after ``since``; all messages when it is None."""
    if since is None:
        return log
    return log.where(F.col(time_col) >= time_literal(since))


def stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
           file_glob: str | None = None, max_files_per_trigger: int | None = None,
           options: dict[str, str] | None = None) -> DataFrame:
    """The log as a streaming DataFrame over the files under ``path``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def time_literal(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal built from text (no time zone involved)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
