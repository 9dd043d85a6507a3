"""Stays as they stand now: who sleeps where each night, and the trips that stays make up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import parse_date, parse_timestamp

LONGEST_STAY = 29  # nights; longer stays are errors


def current_rows(bookings: DataFrame, keys: tuple[str, ...] = ("id", "hotel_id"), time_col: str = "date_time") -> DataFrame:
    """The latest row of each key; an unreadable time is the oldest.

    Of rows saved at the same time the greatest by the other columns, in table order and
    NULL first, is taken. Rows are dealt by key before they are compared: a maximum over texts sorts whole
    rows, and those of a large file would fill a task's memory.
    """
    others = [c for c in bookings.columns if c not in (*keys, time_col)]
    latest = F.max(F.struct(parse_timestamp(time_col).alias("_saved"), *others, time_col)).alias("_row")
    return bookings.repartition(*keys).groupBy(*keys).agg(latest).select(*[c if c in keys else f"_row.{c}" for c in bookings.columns])


def current_stays(bookings: DataFrame) -> DataFrame:
    """Current rows of bookings that last 1 to 29 nights, with dates ``check_in`` and ``check_out``."""
    dated = current_rows(bookings).withColumns({"check_in": parse_date("srch_ci"), "check_out": parse_date("srch_co")})
    return dated.where(F.date_diff("check_out", "check_in").between(1, LONGEST_STAY))


def nightly_occupancy(stays: DataFrame) -> DataFrame:
    """Bookings, rooms and guests per hotel and night, from check-in to the day before check-out.

    Stays with the same dates are summed before they are spread over their nights, so a busy hotel costs
    as many rows as it has pairs of dates.
    """
    count = lambda c: F.coalesce(F.col(c).cast("long"), F.lit(0))
    by_dates = stays.groupBy("hotel_id", "check_in", "check_out").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum(count("srch_rm_cnt")).alias("rooms"),
        F.sum(count("srch_adults_cnt") + count("srch_children_cnt")).alias("guests"))
    nights = by_dates.withColumn("night", F.explode(F.sequence("check_in", F.date_sub("check_out", 1))))
    return nights.groupBy("hotel_id", "night").agg(*(F.sum(c).alias(c) for c in ("bookings", "rooms", "guests")))


def trips(stays: DataFrame) -> DataFrame:
    """Stays of one ``user_id`` that overlap or follow each other on the same day, joined into trips.

    Whether a trip goes on is decided among a traveller's distinct check-in dates, each with its
    latest check-out, so an agency that books a large share of all stays sorts no more than a calendar.
    """
    known = stays.where(F.col("user_id").isNotNull()).groupBy("user_id", "check_in", "hotel_id").agg(
        F.count(F.lit(1)).alias("stays"), F.max("check_out").alias("check_out"))
    dates = known.groupBy("user_id", "check_in").agg(F.max("check_out").alias("until"))
    in_order = Window.partitionBy("user_id").orderBy("check_in")
    before = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    dates = dates.withColumn("starts", F.when(before.isNull() | (F.col("check_in") > before), F.col("check_in")))
    dates = dates.select("user_id", "check_in", F.max("starts").over(in_order).alias("trip_start"))
    by_hotel = known.join(dates, ["user_id", "check_in"]).groupBy("user_id", "trip_start", "hotel_id").agg(
        F.sum("stays").alias("stays"), F.max("check_out").alias("check_out"))
    joined = by_hotel.groupBy("user_id", "trip_start").agg(
        F.max("check_out").alias("trip_end"), F.sum("stays").alias("stays"), F.count(F.lit(1)).alias("hotels"))
    return joined.withColumn("nights", F.date_diff("trip_end", "trip_start"))
