"""Weather jobs: geohash, warm readings, month reads, samples, and the message log
(publish, replay, replay from a time, de-duplication and quarantine)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from innsight.functions.messages import READING_FIELDS
from innsight.operators import bookings as bk
from innsight.operators import readings as rd
from innsight.operators.forecast import forecast
from innsight.plans import inputs
from innsight.session import checkpoint_root, run_folder
from innsight.sources import message_log
from innsight.sources.tables import POSITION, read_table
from innsight.sources.versions import VersionedTable

SAMPLE_SEED = 2024
# Replay start used by the replay-from-time job.
REPLAY_FROM = dt.datetime(2017, 10, 1, 0, 0, 0)


def weather_geohash(spark: SparkSession, root: str) -> DataFrame:
    """Every stored reading with its 5-character geohash."""
    return inputs.readings(spark, root)


def warm_readings(spark: SparkSession, root: str) -> DataFrame:
    return rd.warm(read_table(spark, root, "weather"))


def weather_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Readings of January 2017, selected by the year and month columns."""
    return rd.month(read_table(spark, root, "weather"), 2017, 1)


def weather_station_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per station: date span, days with readings, missing days and repeats."""
    return rd.station_coverage(read_table(spark, root, "weather"))


def clean_weather_table(stored: DataFrame, table: VersionedTable, rejected_path: str) -> DataFrame:
    """Publish the cleansed rows of ``stored`` as the current version of ``table``, and write the
    rejected ones apart, unchanged. A second run replaces the first."""
    stored.where(rd.usable_temperature().isNull()).write.mode("overwrite").parquet(rejected_path)
    table.publish(rd.cleanse_weather(stored))
    return table.read()


def weather_cleansing(spark: SparkSession, root: str) -> DataFrame:
    """One usable reading per station and day, with both temperature scales."""
    folder = run_folder(spark, "weather_cleansing")
    return clean_weather_table(read_table(spark, root, "weather"), VersionedTable(spark, os.path.join(folder, "weather")),
                               os.path.join(folder, "rejected"))


def weather_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every station's expected temperature on the 153 days after the stored readings."""
    return forecast(weather_cleansing(spark, root))


def weather_sample_1pct(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of the readings."""
    w = read_table(spark, root, "weather", with_row_position=True)
    return bk.hash_sample(w, 0.01, SAMPLE_SEED).drop(*POSITION)


def weather_publish(spark: SparkSession, root: str) -> DataFrame:
    """Encode every reading as a JSON body and publish the bodies to a log; return
    the bodies as the log holds them."""
    log_path = os.path.join(run_folder(spark, "weather_publish"), "log")
    bodies = rd.message_bodies(read_table(spark, root, "weather"))
    message_log.publish(bodies, log_path)
    return message_log.replay(spark, log_path).select("body")


def decoded_log(spark: SparkSession, root: str, since: dt.datetime | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    log = message_log.from_time(read_table(spark, root, "weather_log"), since)
    return rd.decode_log(log, keep)


def replay_log(log: DataFrame, readings_path: str) -> dict[str, int]:
    """Decode and geohash every message of ``log`` into a table at ``readings_path``. The numbers
    of messages and of decoded ones (any field present) are counted while it is written, returned,
    and kept in a small ``_counts`` table beside it."""
    seen = Observation("replay")
    decoded = rd.with_reading_geohash(rd.decode_log(log)).observe(
        seen, F.count(F.lit(1)).alias("messages"), F.count(F.when(rd.has_any_field(), 1)).alias("decoded"))
    decoded.write.parquet(readings_path)
    counts = seen.get
    log.sparkSession.createDataFrame([(counts["messages"], counts["decoded"])], "messages bigint, decoded bigint") \
        .coalesce(1).write.parquet(readings_path.rstrip("/") + "_counts")
    return counts


def weather_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every message from the earliest, decoded and geohashed, as stored by the replay."""
    path = os.path.join(run_folder(spark, "weather_replay"), "readings")
    replay_log(read_table(spark, root, "weather_log"), path)
    return spark.read.parquet(path)


def log_replay_from_time(spark: SparkSession, root: str) -> DataFrame:
    """Messages enqueued from 2017-10-01 00:00:00 on, decoded."""
    return decoded_log(spark, root, REPLAY_FROM, keep=("seq_no", "enqueued_time"))


def weather_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings of the log; messages published twice count once."""
    return rd.distinct_readings(decoded_log(spark, root))


def weather_log_late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages enqueued more than three days after the date of their reading."""
    return rd.late_messages(read_table(spark, root, "weather_log"), days=3)


def split_log(log: DataFrame, readings_path: str, quarantine_path: str) -> None:
    """Write clean messages, decoded and geohashed, to ``readings_path`` and the
    messages that cannot be decoded cleanly, unchanged, to ``quarantine_path``. The log
    is read and checked once."""
    checkpoint_root(log.sparkSession)  # the shared folder must be set before a checkpoint
    checked, bad = rd.checked_log(log).checkpoint(), F.col("problem").isNotNull()
    (checked.where(bad).select("seq_no", "partition_id", "enqueued_time", "body", "problem")
     .write.mode("append").parquet(quarantine_path))
    (rd.with_reading_geohash(checked.where(~bad).select("seq_no", "enqueued_time", *READING_FIELDS))
     .write.mode("append").parquet(readings_path))


def weather_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be decoded cleanly, set apart from the decoded readings:
    both are written to a new folder and the quarantine is returned as read back."""
    folder = run_folder(spark, "weather_log_quarantine")
    quarantine_path = os.path.join(folder, "quarantine")
    split_log(read_table(spark, root, "weather_log"), os.path.join(folder, "readings"),
              quarantine_path)
    return (spark.read.parquet(quarantine_path)
            .select("seq_no", "partition_id", "enqueued_time", "body"))
