"""Weather readings: decoding the message log, de-duplication, quarantine, warm
readings and month reads."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions.dates import exact_date, parse_date
from innsight.functions.geohash import geohash
from innsight.functions.messages import (READING_FIELDS, decode_problem,
                                         decode_reading, encode_json)
from innsight.functions.sphere import is_located


def decode_log(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message: ``keep`` columns plus the eight decoded fields."""
    return log.select(*keep, decode_reading("body").alias("_r")).select(
        *keep, *[F.col("_r").getField(f).alias(f) for f in READING_FIELDS])


def with_reading_geohash(readings: DataFrame, name: str = "geohash_weather") -> DataFrame:
    return readings.withColumn(name, geohash("lat", "lng", 5))


def has_any_field() -> Column:
    """Whether a decoded message gave at least one of the eight fields."""
    return F.coalesce(*[F.col(f).cast("string") for f in READING_FIELDS]).isNotNull()


def distinct_readings(decoded: DataFrame) -> DataFrame:
    """Distinct decoded readings, dropping rows with all eight fields NULL.
    Messages published more than once collapse (map-side first)."""
    return decoded.select(*READING_FIELDS).where(has_any_field()).distinct()


def checked_log(log: DataFrame) -> DataFrame:
    """Every message with its decoded fields and ``problem``, why it cannot be decoded cleanly;
    the body is kept only where there is one."""
    decoded = log.select("seq_no", "partition_id", "enqueued_time", "body", decode_problem("body").alias("problem"),
                         decode_reading("body").alias("_r"))
    return decoded.select("seq_no", "partition_id", "enqueued_time", F.when(F.col("problem").isNotNull(), F.col("body")).alias("body"),
                          "problem", *[F.col("_r").getField(f).alias(f) for f in READING_FIELDS])


def late_messages(log: DataFrame, days: int = 3) -> DataFrame:
    """Messages enqueued more than ``days`` calendar days after the date of their reading, with
    the delay. Messages without a real date are left out; a reading published twice counts twice."""
    decoded = decode_log(log, keep=("seq_no", "partition_id", "enqueued_time"))
    delay = F.datediff(F.to_date("enqueued_time"), exact_date("wthr_date"))
    return (decoded.select("seq_no", "partition_id", "enqueued_time", "wthr_date", delay.alias("delay_days"))
            .where(F.col("delay_days") > days))


def new_readings(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct decoded readings that ``stored`` does not hold yet, NULLs compared as equal.

    Both sides are sorted: stored readings take several times their file size in memory, so no task should hold them all.
    """
    new, held = distinct_readings(decoded), stored.select(*[F.col(f).alias(f"_{f}") for f in READING_FIELDS])
    alike = reduce(and_, (F.col(f).eqNullSafe(F.col(f"_{f}")) for f in READING_FIELDS))
    return new.join(held.hint("merge"), alike, "left_anti")


def quarantine(log: DataFrame) -> DataFrame:
    """Messages that cannot be decoded cleanly, unchanged, with the reason."""
    return (log.withColumn("problem", decode_problem("body"))
            .where(F.col("problem").isNotNull()))


def warm(readings: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Readings whose Celsius average is above ``threshold`` (NULL is not)."""
    return readings.where(F.col("avg_tmpr_c") > F.lit(threshold))


def month(readings: DataFrame, year: int, month_no: int) -> DataFrame:
    """Readings of one month by their ``year``/``month`` columns. On a table stored
    partitioned by those columns this prunes folders; on a flat table the predicates
    are pushed to the Parquet reader and skip row groups by their statistics."""
    return readings.where((F.col("year") == year) & (F.col("month") == month_no))


def message_bodies(readings: DataFrame) -> DataFrame:
    """One JSON body per reading, NULL fields left out."""
    return encode_json(readings, READING_FIELDS)


def station_coverage(readings: DataFrame) -> DataFrame:
    """Per station (its exact ``lng``/``lat``): first and last reading date, days
    with at least one reading, days missing between the first and the last, and
    readings beyond one per day (repeats). Unreadable dates are ignored."""
    day = parse_date("wthr_date")
    per_day = (readings.where(day.isNotNull())
               .groupBy("lng", "lat", day.alias("_day")).agg(F.count(F.lit(1)).alias("_n")))
    return (per_day.groupBy("lng", "lat")
            .agg(F.min("_day").alias("first_date"), F.max("_day").alias("last_date"),
                 F.count(F.lit(1)).alias("days_with_readings"),
                 F.sum(F.col("_n") - 1).alias("repeated_readings"))
            .withColumn("days_missing",
                        F.datediff("last_date", "first_date") + 1 - F.col("days_with_readings"))
            .select("lng", "lat", "first_date", "last_date", "days_with_readings",
                    "days_missing", "repeated_readings"))


def usable_temperature() -> Column:
    """The Celsius average of a stored row, taken from the Fahrenheit one where it is missing; NULL where
    the row has no position on the globe, no real date or no temperature from -90 to 60."""
    celsius = F.coalesce("avg_tmpr_c", F.round((F.col("avg_tmpr_f") - 32) / 1.8, 1))
    fit = is_located(F.col("lat"), F.col("lng")) & exact_date("wthr_date").isNotNull() & celsius.between(-90.0, 60.0)
    return F.when(fit, celsius)


def cleanse_weather(readings: DataFrame) -> DataFrame:
    """One row per station and day: the mean of its different usable temperatures, on both scales.

    Temperatures are added as decimals, so their order can't change a mean.
    """
    exact = F.col("celsius").cast("decimal(18,15)")
    values = readings.withColumn("celsius", usable_temperature()).where(F.col("celsius").isNotNull())
    means = (values.select("lng", "lat", "wthr_date", exact.alias("celsius")).distinct()
             .groupBy("lng", "lat", "wthr_date").agg((F.sum("celsius").cast("double") / F.count(F.lit(1))).alias("avg_tmpr_c")))
    day = exact_date("wthr_date")
    return means.select("lng", "lat", (F.col("avg_tmpr_c") * 1.8 + 32).alias("avg_tmpr_f"), "avg_tmpr_c", "wthr_date",
                        F.year(day).alias("year"), F.month(day).alias("month"), F.day(day).alias("day"))
