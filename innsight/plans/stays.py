"""Stay analytics jobs: bookings by place, bookings against weather, stay reports,
counts and top groups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from innsight.functions.labels import stay_duration, stay_type
from innsight.operators import bookings as bk
from innsight.operators import stays as st
from innsight.operators import travel as tr
from innsight.plans import inputs, loads
from innsight.session import run_folder
from innsight.sources.opened import write_opened
from innsight.sources.tables import with_position


def bookings_with_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Valid bookings with their hotel's attributes; unknown hotels give NULLs."""
    return st.with_hotels(inputs.valid_bookings(spark, root), inputs.cleansed_hotels(spark, root))


def bookings_by_country(spark: SparkSession, root: str) -> DataFrame:
    return st.count_by_hotel_attribute(inputs.valid_bookings(spark, root),
                                       inputs.cleansed_hotels(spark, root), ["country"])


def bookings_by_city(spark: SparkSession, root: str) -> DataFrame:
    return st.count_by_hotel_attribute(inputs.valid_bookings(spark, root),
                                       inputs.cleansed_hotels(spark, root), ["city"])


def stay_types_by_country(spark: SparkSession, root: str) -> DataFrame:
    valid = inputs.valid_bookings(spark, root).withColumn(
        "stay_type", stay_type(stay_duration("srch_ci", "srch_co")))
    return st.count_by_hotel_attribute(valid, inputs.cleansed_hotels(spark, root), ["country"],
                                       booking_dims=["stay_type"], name="bookings")


def _fan_out_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (inputs.valid_bookings(spark, root), inputs.cleansed_hotels(spark, root),
            inputs.readings(spark, root, with_position=True))


def bookings_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Valid bookings joined to every reading matched to their hotel."""
    return st.with_weather(*_fan_out_inputs(spark, root), bookings=inputs.bookings(spark, root))


def stay_report_frame(spark: SparkSession, root: str, bands: str = "labelled", in_arrays: bool = False) -> DataFrame:
    return st.stay_report(*_fan_out_inputs(spark, root), bands, bookings=inputs.bookings(spark, root), in_arrays=in_arrays)


def save_report(spark: SparkSession, report: DataFrame, job: str) -> DataFrame:
    path = os.path.join(run_folder(spark, job), "report")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stay_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid bookings against warm readings near their hotel, with stay length,
    five-band stay type and children flag; saved as a table and read back."""
    path = os.path.join(run_folder(spark, "stay_report"), "report")
    write_opened(stay_report_frame(spark, root, "labelled", in_arrays=True), path, list(st.REPORT))
    return spark.read.parquet(path)


def stay_report_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The stay report with stay types from the as-written conditions (2 to 29 days
    all Standard Stay)."""
    return stay_report_frame(spark, root, "as_written")


def hotel_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Per hotel and month of check-in: valid bookings, families, preferred stay type and days
    with weather near the hotel. The warehouse is loaded first and the bookings validated among its
    rows; the report is saved as a table and read back."""
    loaded = with_position(loads.booking_incremental_load(spark, root))
    report = st.monthly_report(bk.valid_first_rows(loaded), inputs.cleansed_hotels(spark, root), inputs.readings(spark, root))
    return save_report(spark, report, "hotel_monthly_report")


def hotel_nightly_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """How full each hotel is night by night; saved as a table and read back."""
    report = tr.nightly_occupancy(tr.current_stays(inputs.bookings(spark, root)))
    return save_report(spark, report, "hotel_nightly_occupancy")


def traveller_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each traveller's overlapping or back-to-back stays as one trip."""
    return tr.trips(tr.current_stays(inputs.bookings(spark, root)))


def _type_counts(spark: SparkSession, root: str, bands: str) -> DataFrame:
    return st.stay_type_counts(inputs.valid_bookings(spark, root),
                               inputs.cleansed_hotels(spark, root),
                               inputs.readings(spark, root), bands)


def stay_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return _type_counts(spark, root, "labelled")


def top_stay_type(spark: SparkSession, root: str) -> DataFrame:
    return st.top_group(_type_counts(spark, root, "labelled"))


def top_stay_type_as_written(spark: SparkSession, root: str) -> DataFrame:
    return st.top_group(_type_counts(spark, root, "as_written"))


def top_stay_groups(spark: SparkSession, root: str) -> DataFrame:
    return st.top_groups(_type_counts(spark, root, "labelled"), 10)


def warm_stays_during_stay(spark: SparkSession, root: str) -> DataFrame:
    """Valid bookings with the warm readings near their hotel dated within the stay."""
    return st.warm_stays_during_stay(inputs.valid_bookings(spark, root), inputs.cleansed_hotels(spark, root),
                                     inputs.readings(spark, root))


def stay_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per valid booking: readings near its hotel during the stay, the warm ones, and
    the lowest and highest Celsius average among them."""
    return st.stay_weather_summary(inputs.valid_bookings(spark, root),
                                   inputs.cleansed_hotels(spark, root), inputs.readings(spark, root))
