"""Stay analytics: valid bookings joined to hotels and to the weather near them,
stay length and type, children flag, counts and top groups.

Joining a booking to every reading near its hotel multiplies rows by the readings
per hotel. The row-level reports need those rows; the counting reports do not: a
(hotel, stay type) group holds (its bookings) x (warm readings near the hotel)
pairs, so they aggregate each side first and multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import parse_date
from innsight.functions.geohash import match_precision, prefix
from innsight.functions.labels import stay_duration, stay_type, with_children
from innsight.operators.matching import CELL, warm_pair_counts
from innsight.operators.spread import BLOCK_ROWS, cell_join
from innsight.sources.tables import POSITION

HOTEL_OUTPUT = ("id", "name", "country", "city", "address", "latitude", "longitude", "geohash")
PAIR_OUTPUT = ("geohash", "geohash_weather", "precision", "wthr_date", "avg_tmpr_c", "avg_tmpr_f")
REPORT_BOOKING = ("booking_id", "hotel_id", "srch_ci", "srch_co", "srch_children_cnt", "idle_days")
REPORT_STAY = ("stay_duration", "stay_type", "with_children")
REPORT = (*REPORT_BOOKING, *PAIR_OUTPUT, *REPORT_STAY)


def as_booking_id(valid: DataFrame) -> DataFrame:
    return valid.withColumnRenamed("id", "booking_id")


def with_hotels(valid: DataFrame, hotels: DataFrame) -> DataFrame:
    """Valid bookings (``id`` renamed ``booking_id``) left-joined to hotel rows.

    A booking whose hotel is unknown appears once with NULL hotel columns; a hotel
    id with several rows repeats the booking once per row.
    """
    b = as_booking_id(valid)
    h = hotels.select(*HOTEL_OUTPUT)
    return b.join(h, b["hotel_id"] == h["id"], "left").select(
        *[b[c] for c in b.columns], *[h[c] for c in HOTEL_OUTPUT])


def count_by_hotel_attribute(valid: DataFrame, hotels: DataFrame, dims: list[str],
                             booking_dims: list[str] | None = None,
                             name: str = "count") -> DataFrame:
    """Rows of ``with_hotels`` counted by hotel attributes ``dims`` (and booking
    columns ``booking_dims``), computed by counting bookings per hotel first.

    The per-hotel counts are small (one row per hotel and booking group), so the
    join with the hotel table never sees individual bookings; a hotel holding a
    large share of bookings collapses in the map-side partial aggregation.
    """
    booking_dims = booking_dims or []
    per_hotel = valid.groupBy("hotel_id", *booking_dims).agg(F.count(F.lit(1)).alias("_n"))
    h = hotels.select("id", *dims)
    joined = per_hotel.join(h, per_hotel["hotel_id"] == h["id"], "left")
    return (joined.groupBy(*[h[d] for d in dims], *[per_hotel[d] for d in booking_dims])
            .agg(F.sum("_n").alias(name)))


def with_stay_columns(df: DataFrame, bands: str = "labelled") -> DataFrame:
    return (df.withColumn("stay_duration", stay_duration("srch_ci", "srch_co"))
            .withColumn("stay_type", stay_type("stay_duration", bands)))


def with_weather(valid: DataFrame, hotels: DataFrame, readings: DataFrame, bookings: DataFrame | None = None,
                 block_rows: int = BLOCK_ROWS, more: tuple[str, ...] = (), in_arrays: bool = False) -> DataFrame:
    """Each valid booking joined to every reading matched to its hotel, with no date
    condition; a booking repeats once per reading near its hotel.

    The result is far larger than its inputs: a cell gives its bookings times its readings.
    So bookings take the geohash of their hotel and meet the readings in one join that
    is spread by output; hotel-reading pairs are not built first. ``bookings`` with
    a ``hotel_id`` column, such as the raw bookings, may stand in for the valid ones when rows per
    cell are counted, which saves validating them twice. Columns of ``valid`` named in ``more`` come last.
    ``in_arrays`` leaves the readings of a booking in arrays, as ``cell_join`` does.
    """
    places = hotels.select(F.col("id").alias("_hotel"), "geohash", prefix("geohash", CELL).alias("_cell"))
    b = as_booking_id(valid).select(*REPORT_BOOKING, *more)
    b = b.join(places, b["hotel_id"] == places["_hotel"]).drop("_hotel")
    per_hotel = (valid if bookings is None else bookings).groupBy("hotel_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = per_hotel.join(places, per_hotel["hotel_id"] == places["_hotel"]).groupBy("_cell").agg(F.sum("_n").cast("double").alias("_left"))
    kept = [c for c in readings.columns if c in (*PAIR_OUTPUT, *POSITION)]
    r = readings.select(*kept, prefix("geohash_weather", CELL).alias("_cell"))
    joined = cell_join(b, r, block_rows=block_rows, left_counts=counts, alike=("geohash_weather",),
                       labels={"precision": match_precision("geohash", "geohash_weather")}, in_arrays=in_arrays)
    return joined.drop("_cell") if in_arrays else joined.select(*REPORT_BOOKING, *PAIR_OUTPUT, *more)


def stay_report(valid: DataFrame, hotels: DataFrame, readings: DataFrame, bands: str = "labelled",
                bookings: DataFrame | None = None, in_arrays: bool = False) -> DataFrame:
    """Booking-reading rows with a warm reading (avg_tmpr_c above 0), plus stay
    length, stay type and the children flag, which are worked out once for each booking.
    ``in_arrays`` leaves the readings in arrays, to be saved by ``write_opened`` with the columns ``REPORT``."""
    warm = readings.where(F.col("avg_tmpr_c") > 0.0)
    labelled = with_stay_columns(valid, bands).withColumn("with_children", with_children("srch_children_cnt"))
    return with_weather(labelled, hotels, warm, bookings, more=REPORT_STAY, in_arrays=in_arrays)


def stay_type_counts(valid: DataFrame, hotels: DataFrame, readings: DataFrame,
                     bands: str = "labelled") -> DataFrame:
    """Rows of the stay report per (hotel_id, stay_type), as a product of counts:
    bookings per (hotel, type) times warm readings matched to the hotel."""
    per_type = (with_stay_columns(valid, bands)
                .groupBy("hotel_id", "stay_type").agg(F.count(F.lit(1)).alias("_n")))
    warm = warm_pair_counts(hotels, readings).where(F.col("warm_pairs") > 0)
    joined = per_type.join(warm, per_type["hotel_id"] == warm["id"])
    return joined.select("hotel_id", "stay_type",
                         (F.col("_n") * F.col("warm_pairs")).alias("pair_count"))


def top_groups(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` groups with the most pairs (ties: smaller hotel, then stay type in
    code-point order), numbered from 1. The limit runs as a top-k per task."""
    order = [F.col("pair_count").desc(), F.col("hotel_id").asc(), F.col("stay_type").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "hotel_id", "stay_type", "pair_count")


def top_group(counts: DataFrame) -> DataFrame:
    order = [F.col("pair_count").desc(), F.col("hotel_id").asc(), F.col("stay_type").asc()]
    return counts.orderBy(*order).limit(1).select("hotel_id", "stay_type", "pair_count")


def warm_stays_during_stay(valid: DataFrame, hotels: DataFrame, readings: DataFrame, bands: str = "labelled") -> DataFrame:
    """Valid bookings joined to warm readings near their hotel dated within the
    stay: on or after check-in and before check-out.

    Each booking is expanded to the days of its stay and joined on (cell, day), so no pair of a
    hotel and a reading outside a stay is built. The expansion is clipped to the span of
    reading dates (read once as two scalars), so a stay with an absurd check-out date costs at
    most that span; without readings nothing is left of it.
    """
    day = parse_date("wthr_date")
    warm = readings.where((F.col("avg_tmpr_c") > 0.0) & day.isNotNull()).select(
        prefix("geohash_weather", CELL).alias("_cell"), day.alias("_day"), "wthr_date", "avg_tmpr_c", "geohash_weather")
    first, last = warm.agg(F.min("_day"), F.max("_day")).first()
    places = hotels.select(F.col("id").alias("_hotel"), "geohash", prefix("geohash", CELL).alias("_cell"))
    b = with_stay_columns(as_booking_id(valid), bands)
    ci, co = parse_date("srch_ci"), parse_date("srch_co")
    # greatest/least skip NULLs, so a stay missing either date is excluded first
    start = F.greatest(ci, F.lit(first).cast("date"))
    end = F.least(F.date_sub(co, 1), F.lit(last).cast("date"))
    known = ci.isNotNull() & co.isNotNull() & (start <= end) & F.lit(first is not None)
    days = b.join(places, b["hotel_id"] == places["_hotel"]).withColumn("_day", F.explode(F.when(known, F.sequence(start, end))))
    return days.join(warm, ["_cell", "_day"]).select(
        "booking_id", "hotel_id", "srch_ci", "srch_co", "wthr_date", "avg_tmpr_c",
        match_precision("geohash", "geohash_weather").alias("precision"), "stay_duration", "stay_type")


def stay_weather_summary(valid: DataFrame, hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """Per valid booking: the readings near its hotel (same 3-character cell, as in
    the pairs) dated within the stay, on or after check-in and before check-out: how
    many, how many warm (avg_tmpr_c above 0), and the lowest and highest Celsius
    average among them. Bookings without such a reading, or without readable dates,
    get 0 readings and NULL extremes. Counts and extremes do not depend on the order
    of summation, so the figures are exact.

    Readings are reduced to counts and extremes per (cell, day), then per (hotel id,
    day); each booking is expanded to its stay days (clipped to the span of reading
    dates, read once as two scalars) and joined on (hotel, day), so a hotel's
    bookings spread over the days of their stays.
    """
    day = parse_date("wthr_date")
    cell_day = (readings.where(day.isNotNull())
                .groupBy(F.substring("geohash_weather", 1, 3).alias("_cell"), day.alias("_day"))
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.count(F.when(F.col("avg_tmpr_c") > 0.0, 1)).alias("_warm"),
                     F.min("avg_tmpr_c").alias("_lo"), F.max("avg_tmpr_c").alias("_hi")))
    hotel_day = (hotels.select(F.col("id").alias("_hotel"), F.substring("geohash", 1, 3).alias("_cell"))
                 .join(cell_day, "_cell")
                 .groupBy("_hotel", "_day")
                 .agg(F.sum("_n").alias("_n"), F.sum("_warm").alias("_warm"),
                      F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")))
    span = readings.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).collect()[0]
    b = as_booking_id(valid).select("booking_id", "hotel_id", "srch_ci", "srch_co")
    ci, co = parse_date("srch_ci"), parse_date("srch_co")
    if span["lo"] is None:
        days = b.withColumn("_day", F.lit(None).cast("date"))
    else:
        start = F.greatest(ci, F.lit(span["lo"]))
        end = F.least(F.date_sub(co, 1), F.lit(span["hi"]))
        known = ci.isNotNull() & co.isNotNull() & (start <= end)
        days = b.withColumn("_day", F.explode_outer(F.when(known, F.sequence(start, end))))
    joined = days.join(hotel_day, (days["hotel_id"] == hotel_day["_hotel"])
                       & (days["_day"] == hotel_day["_day"]), "left")
    return (joined.groupBy("booking_id", "hotel_id", "srch_ci", "srch_co")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("readings"),
                 F.coalesce(F.sum("_warm"), F.lit(0)).alias("warm_readings"),
                 F.min("_lo").alias("min_tmpr_c"), F.max("_hi").alias("max_tmpr_c")))


def weather_days(hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """Per hotel id and month: days on which a reading in one of its 3-character cells holds a
    Celsius average (``weather_days``), and days with one above 0 (``warm_days``).

    Readings are first reduced to one row per cell and day, so neither repeated readings nor
    repeated hotel rows count, and no hotel-reading pair is built.
    """
    day = parse_date("wthr_date")
    days = (readings.where(day.isNotNull() & F.col("avg_tmpr_c").isNotNull())
            .groupBy(prefix("geohash_weather", CELL).alias("_cell"), day.alias("_day"))
            .agg(F.max(F.col("avg_tmpr_c") > 0.0).alias("_warm")))
    cells = hotels.select(F.col("id").alias("hotel_id"), prefix("geohash", CELL).alias("_cell")).distinct()
    return (cells.join(days, "_cell").groupBy("hotel_id", "_day").agg(F.max("_warm").alias("_warm"))
            .groupBy("hotel_id", F.trunc("_day", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("int").alias("weather_days"), F.count_if("_warm").cast("int").alias("warm_days")))


def monthly_report(valid: DataFrame, hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """Valid bookings per hotel and month of check-in: their number, those with children, the stay
    type most of them have (of equally frequent ones the first by code point), and the days of
    the month with weather, and with warm weather, near the hotel (0 where none is known)."""
    per_type = (with_stay_columns(valid).groupBy("hotel_id", F.trunc(parse_date("srch_ci"), "month").alias("month"), "stay_type")
                .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.coalesce(F.col("srch_children_cnt") > 0, F.lit(False))).alias("_children")))
    report = per_type.groupBy("hotel_id", "month").agg(
        F.sum("_n").alias("bookings"), F.sum("_children").alias("with_children"),
        F.min(F.struct((-F.col("_n")).alias("n"), "stay_type"))["stay_type"].alias("preferred_stay_type"))
    return report.join(weather_days(hotels, readings), ["hotel_id", "month"], "left").fillna(0, ["weather_days", "warm_days"])
