"""The weather message log as a stream: decode and geohash each message into a
table, match each reading to the cleansed hotels as it arrives, or keep every
station's latest reading."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innsight.functions.dates import exact_date
from innsight.functions.geohash import prefix
from innsight.functions.messages import READING_FIELDS
from innsight.operators import matching as mt
from innsight.operators import readings as rd
from innsight.plans import inputs
from innsight.session import run_folder
from innsight.sources import message_log
from innsight.sources.tables import stream_location
from innsight.sources.versions import VersionedTable

STATION_SCHEMA = "lng double, lat double, wthr_date string, avg_tmpr_c double, avg_tmpr_f double, seq_no bigint"


def log_stream(spark: SparkSession, source_dir: str, file_glob: str | None,
               schema, max_files_per_trigger: int | None = None) -> DataFrame:
    return message_log.stream(spark, source_dir, schema, file_glob=file_glob,
                              max_files_per_trigger=max_files_per_trigger)


def start_ingest(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                 file_glob: str | None = None, schema=None,
                 available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Decode and geohash every message into a Parquet table at ``out_path``.

    The file sink and the checkpoint together make the output exactly-once: a
    restart on the same checkpoint neither loses nor repeats a message.
    """
    schema = schema or spark.read.parquet(source_dir if file_glob is None
                                          else os.path.join(source_dir, file_glob)).schema
    log = log_stream(spark, source_dir, file_glob, schema, max_files_per_trigger)
    readings = rd.with_reading_geohash(rd.decode_log(log))
    writer = (readings.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_path)


def start_match(spark: SparkSession, source_dir: str, hotels: DataFrame, out_path: str,
                checkpoint: str, file_glob: str | None = None, schema=None,
                available_now: bool = True,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pair each arriving reading with the cleansed hotels sharing its 3-character
    cell (a stream-static join; the hotel table is read once per micro-batch)."""
    schema = schema or spark.read.parquet(source_dir if file_glob is None
                                          else os.path.join(source_dir, file_glob)).schema
    log = log_stream(spark, source_dir, file_glob, schema, max_files_per_trigger)
    readings = rd.with_reading_geohash(rd.decode_log(log))
    h = hotels.select("id", "geohash", prefix("geohash", mt.CELL).alias("_cell"))
    r = readings.withColumn("_cell", prefix("geohash_weather", mt.CELL))
    pairs = (r.join(h, "_cell")
             .select("id", "geohash", *READING_FIELDS, "geohash_weather",
                     mt.match_precision("geohash", "geohash_weather", mt.PRECISIONS).alias("precision")))
    writer = (pairs.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_path)


def start_latest(spark: SparkSession, source_dir: str, table: VersionedTable, checkpoint: str,
                 file_glob: str | None = None, schema=None, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep in ``table`` the latest reading of every station (its exact ``lng`` and ``lat``).

    The stream's state holds one reading for each station: that of the greatest date and then
    the greatest message number, so neither the order of messages nor how many are taken at
    once matters, and a late message never replaces a newer reading. State and progress are in
    the checkpoint, from which a stopped stream goes on. Each batch that brings something
    publishes all stations as a new version; one repeated after a crash publishes the same again.
    """
    schema = schema or spark.read.parquet(source_dir if file_glob is None
                                          else os.path.join(source_dir, file_glob)).schema
    log = log_stream(spark, source_dir, file_glob, schema, max_files_per_trigger)
    readings = rd.decode_log(log, keep=("seq_no",)).where(
        F.col("lng").isNotNull() & F.col("lat").isNotNull() & exact_date("wthr_date").isNotNull())
    latest = readings.groupBy("lng", "lat").agg(
        F.max(F.struct("wthr_date", "seq_no", "avg_tmpr_c", "avg_tmpr_f")).alias("last"))

    def publish(stations: DataFrame, _: int) -> None:
        table.publish(stations.select("lng", "lat", "last.wthr_date", "last.avg_tmpr_c", "last.avg_tmpr_f", "last.seq_no"))

    writer = latest.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def weather_log_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest reading of every station after all messages of the log have arrived."""
    folder = run_folder(spark, "weather_log_stream_latest")
    table = VersionedTable(spark, os.path.join(folder, "stations"))
    source, glob = stream_location(spark, root, "weather_log")
    start_latest(spark, source, table, os.path.join(folder, "checkpoint"), file_glob=glob).awaitTermination()
    return table.read(STATION_SCHEMA)


def weather_log_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The weather log read as a stream into a readings table; returns the table."""
    folder = run_folder(spark, "weather_log_stream_ingest")
    out = os.path.join(folder, "readings")
    source, glob = stream_location(spark, root, "weather_log")
    q = start_ingest(spark, source, out, os.path.join(folder, "checkpoint"), file_glob=glob)
    q.awaitTermination()
    return spark.read.parquet(out)


def weather_log_stream_match(spark: SparkSession, root: str) -> DataFrame:
    """Readings arriving on the log matched to the cleansed hotel table."""
    folder = run_folder(spark, "weather_log_stream_match")
    hotels_path = os.path.join(folder, "hotels_clean")
    inputs.cleansed_hotels(spark, root).write.parquet(hotels_path)
    out = os.path.join(folder, "pairs")
    source, glob = stream_location(spark, root, "weather_log")
    q = start_match(spark, source, spark.read.parquet(hotels_path), out,
                    os.path.join(folder, "checkpoint"), file_glob=glob)
    q.awaitTermination()
    return spark.read.parquet(out)

