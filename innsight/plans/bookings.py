"""Booking jobs: typing, validation by idle days, duplicates, samples and labels."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.labels import stay_duration as duration
from innsight.functions.labels import stay_type as stay_label
from innsight.functions.labels import with_children
from innsight.operators import bookings as bk
from innsight.plans import inputs
from innsight.session import run_folder
from innsight.sources.tables import POSITION

# Seeds of the repeatable samples.
SAMPLE_SEED = 2024
FIRST_ROWS = 20000


def bookings_typed(spark: SparkSession, root: str) -> DataFrame:
    """The booking export with typed time and dates; unreadable text is NULL."""
    return bk.typed_bookings(inputs.bookings(spark, root))


def bookings_bad_dates(spark: SparkSession, root: str) -> DataFrame:
    """Bookings whose time or stay dates are present but unreadable."""
    return bk.bad_date_bookings(inputs.bookings(spark, root))


def booking_idle_days(spark: SparkSession, root: str) -> DataFrame:
    """Every booking with days since its hotel's previous check-in."""
    return inputs.scored_bookings(spark, root)


def write_validation(bookings_with_position: DataFrame, valid_path: str, invalid_path: str) -> None:
    """Write the two outputs of validation: valid bookings (repeats kept), taken
    from the per-group first rows, and invalid bookings (each distinct row once),
    which need every row scored. The group table (one row per hotel and check-in
    date, far smaller than the bookings) is persisted and shared by both, so the
    bookings are aggregated once."""
    firsts = bk.first_rows(bookings_with_position).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bk.valid_first_rows(bookings_with_position, firsts=firsts) \
            .write.mode("errorifexists").parquet(valid_path)
        scored = bk.idle_days(bookings_with_position, firsts=firsts).drop(*POSITION)
        bk.invalid_bookings(scored).write.mode("errorifexists").parquet(invalid_path)
    finally:
        firsts.unpersist()


def booking_validation(spark: SparkSession, root: str) -> DataFrame:
    """Valid bookings: idle days from 2 to 30, repeats kept. The job delivers valid
    and invalid bookings as two tables in a new folder and returns the valid one."""
    folder = run_folder(spark, "booking_validation")
    valid_path, invalid_path = os.path.join(folder, "valid"), os.path.join(folder, "invalid")
    write_validation(inputs.bookings(spark, root, with_position=True), valid_path, invalid_path)
    return spark.read.parquet(valid_path)


def invalid_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Bookings failing validation, each distinct row once."""
    return bk.invalid_bookings(inputs.scored_bookings(spark, root))


def idle_days_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per idle-days value, from per-hotel row counts and the gaps."""
    totals, gaps = bk.idle_days_summary(inputs.bookings(spark, root, with_position=True))
    return bk.idle_days_histogram_from_summary(totals, gaps)


def hotel_validity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid and other bookings per hotel, from per-hotel row counts and the gaps."""
    totals, gaps = bk.idle_days_summary(inputs.bookings(spark, root, with_position=True))
    return bk.validity_counts_from_summary(totals, gaps)


def booking_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """(id, hotel_id) keys carried by more than one row."""
    return bk.duplicate_keys(inputs.bookings(spark, root))


def first_bookings_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The 20,000 bookings with the smallest ids, in a repeatable order."""
    return bk.first_by(inputs.bookings(spark, root), FIRST_ROWS, ("id", "hotel_id", "date_time"))


def bookings_sample_25pct(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable 25% Bernoulli sample of the booking rows."""
    sampled = bk.hash_sample(inputs.bookings(spark, root, with_position=True), 0.25, SAMPLE_SEED)
    return sampled.drop(*POSITION)


def sampled_booking_validation(spark: SparkSession, root: str) -> DataFrame:
    """Valid bookings when idle days are computed within a 25% sample, as the
    sample-first analytic does (sampling first stretches the gaps)."""
    sampled = bk.hash_sample(inputs.bookings(spark, root, with_position=True), 0.25, SAMPLE_SEED)
    return bk.valid_first_rows(sampled)


def stay_duration(spark: SparkSession, root: str) -> DataFrame:
    b = inputs.bookings(spark, root)
    return b.select("id", "hotel_id", "srch_ci", "srch_co",
                    duration("srch_ci", "srch_co").alias("stay_duration"))


def _stay_types(spark: SparkSession, root: str, bands: str) -> DataFrame:
    b = inputs.bookings(spark, root)
    d = duration("srch_ci", "srch_co")
    return b.select("id", "hotel_id", d.alias("stay_duration"),
                    stay_label(d, bands).alias("stay_type"))


def stay_type_labelled(spark: SparkSession, root: str) -> DataFrame:
    return _stay_types(spark, root, "labelled")


def stay_type_as_written(spark: SparkSession, root: str) -> DataFrame:
    return _stay_types(spark, root, "as_written")


def children_flag(spark: SparkSession, root: str) -> DataFrame:
    b = inputs.bookings(spark, root)
    return b.select("id", "hotel_id", "srch_children_cnt",
                    with_children("srch_children_cnt").alias("with_children"))


def children_by_stay_type(spark: SparkSession, root: str) -> DataFrame:
    valid = inputs.valid_bookings(spark, root)
    return (valid.groupBy(stay_label(duration("srch_ci", "srch_co")).alias("stay_type"),
                          with_children("srch_children_cnt").alias("with_children"))
            .agg(F.count(F.lit(1)).alias("bookings")))
