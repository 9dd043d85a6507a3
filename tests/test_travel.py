import datetime as dt

from innsight.operators.travel import current_rows, current_stays, nightly_occupancy, trips
from innsight.sources.tables import BOOKING_COLUMNS
from tests.plans import plan_text

NUMBERS = ("id", "hotel_id", "user_id", "srch_rm_cnt", "srch_adults_cnt", "srch_children_cnt")


def bookings(spark, *rows):
    """Made-up bookings; columns that are not given are NULL."""
    schema = ", ".join(f"{c} {'long' if c in NUMBERS else 'string'}" for c in BOOKING_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in BOOKING_COLUMNS) for r in rows], schema)


def booking(id, hotel, user, check_in, check_out, saved="2017-01-01 00:00:00", **more):
    return {"id": id, "hotel_id": hotel, "user_id": user, "srch_ci": check_in, "srch_co": check_out, "date_time": saved, **more}


def test_trips_join_chains_of_stays(spark):
    rows = [booking(1, 7, 1, "2017-03-01", "2017-03-20"), booking(2, 8, 1, "2017-03-02", "2017-03-04"),  # inside the first
            booking(3, 7, 1, " 2017-03-20 ", "2017-03-21"), booking(4, 9, 1, "2017-03-22", "2017-03-23"),  # a night later
            booking(5, 9, None, "2017-03-01", "2017-03-02"), booking(6, 9, 2, "2017-03-01", "2017-03-31"),  # 30 nights
            booking(7, 9, 2, "2017-02-30", "2017-03-02"), booking(8, 9, 2, "2017-03-05", "2017-03-05")]
    got = sorted(tuple(r) for r in trips(current_stays(bookings(spark, *rows, *rows))).collect())
    day = lambda n: dt.date(2017, 3, n)
    assert got == [(1, day(1), day(21), 3, 2, 20), (1, day(22), day(23), 1, 1, 1)]


def test_only_the_latest_row_of_a_booking_fills_nights(spark):
    rows = [booking(1, 7, 1, "2017-03-01", "2017-03-03", srch_rm_cnt=2, srch_adults_cnt=3),
            booking(1, 7, 1, "2017-03-05", "2017-03-09", saved=None), booking(1, 7, 1, "2017-03-05", "2017-03-09", saved="2017-1-2"),
            booking(2, 7, 1, "2017-03-02", "2017-03-03", srch_rm_cnt=1, srch_children_cnt=1),
            booking(3, 7, 1, "2017-03-02", "2017-03-03"), booking(3, 7, 1, "2017-03-02", "2017-05-03", saved="2017-01-01 00:00:01")]
    got = sorted(tuple(r) for r in nightly_occupancy(current_stays(bookings(spark, *rows, *rows))).collect())
    assert got == [(7, dt.date(2017, 3, 1), 1, 2, 3), (7, dt.date(2017, 3, 2), 2, 3, 4)]
    assert nightly_occupancy(current_stays(bookings(spark, *rows).limit(0))).count() == 0


def test_bookings_are_dealt_by_key_before_they_are_sorted(spark, small):
    plan = plan_text(current_rows(spark.read.parquet(f"{small}/bookings.parquet")), "simple")
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
