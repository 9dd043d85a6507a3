import datetime as dt

from innsight.operators import bookings as bk
from innsight.sources.tables import BOOKING_COLUMNS, read_table
from tests.plans import plan_text

SCHEMA = ", ".join(
    f"{c} {'bigint' if c in ('id', 'user_id', 'hotel_id') else 'double' if c == 'orig_destination_distance' else 'string' if c in ('date_time', 'srch_ci', 'srch_co') else 'int'}"
    for c in BOOKING_COLUMNS)


def booking(id_, ci, hotel=7, date_time="2016-01-01 10:00:00", co=None, children=0, site=1):
    row = {c: None for c in BOOKING_COLUMNS}
    row.update(id=id_, srch_ci=ci, hotel_id=hotel, date_time=date_time, srch_co=co,
               srch_children_cnt=children, site_name=site)
    return tuple(row[c] for c in BOOKING_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def idle(df):
    return sorted((r["id"], r["idle_days"]) for r in bk.idle_days(df).collect())


def test_idle_days_check_example(spark):
    dates = ["2017-01-01", "2017-01-01", "2017-01-02", "2017-01-04", "2017-02-03", "2017-03-06"]
    df = frame(spark, [booking(i + 1, d) for i, d in enumerate(dates)])
    assert idle(df) == [(1, 0), (2, 0), (3, 1), (4, 2), (5, 30), (6, 31)]
    valid = [r["id"] for r in bk.valid_bookings(bk.idle_days(df)).collect()]
    assert sorted(valid) == [4, 5]


def test_idle_days_nulls_unreadable_dates_and_hotels(spark):
    rows = [booking(1, None), booking(2, "2017-01-05"), booking(3, "2017-02-30"),
            booking(4, " 2017-01-09"), booking(5, "2017/01/20"), booking(6, "2017-01-20", hotel=8),
            booking(7, "2017-01-25", hotel=8)]
    # NULL and unreadable check-ins sort first and score 0; the next row follows a
    # NULL date, so it scores 0 as well
    assert idle(frame(spark, rows)) == [(1, 0), (2, 0), (3, 0), (4, 4), (5, 0), (6, 0), (7, 5)]


def test_idle_days_exact_copies_share_one_gap(spark):
    rows = [booking(1, "2017-01-01"), booking(2, "2017-01-11"), booking(2, "2017-01-11"),
            booking(2, "2017-01-11")]
    got = idle(frame(spark, rows))
    assert got == [(1, 0), (2, 0), (2, 0), (2, 10)]


def test_idle_days_tie_broken_by_id_then_columns(spark):
    rows = [booking(9, "2017-01-01"), booking(3, "2017-01-05"), booking(2, "2017-01-05", site=5),
            booking(2, "2017-01-05", site=4)]
    got = sorted((r["id"], r["site_name"], r["idle_days"]) for r in bk.idle_days(frame(spark, rows)).collect())
    assert got == [(2, 4, 4), (2, 5, 0), (3, 1, 0), (9, 1, 0)]


def test_idle_days_without_position_uses_pinned_identity(spark):
    rows = [booking(1, "2017-01-01"), booking(2, "2017-01-03"), booking(2, "2017-01-03")]
    got = sorted((r["id"], r["idle_days"]) for r in bk.idle_days(frame(spark, rows), position=None).collect())
    assert got == [(1, 0), (2, 0), (2, 2)]


def test_idle_days_plan_has_no_window_over_bookings(spark, small):
    from innsight.sources.tables import read_table
    scored = bk.idle_days(read_table(spark, small, "bookings", with_row_position=True))
    plan = plan_text(scored)
    # the only window runs over per-(hotel, date) aggregates
    assert "Window" in plan and "SortAggregate" in plan


def test_valid_and_invalid_partition_the_rows(spark, small):
    from innsight.sources.tables import read_table
    scored = bk.idle_days(read_table(spark, small, "bookings", with_row_position=True)).drop("_pos_file", "_pos_row")
    valid, invalid = bk.split_bookings(scored)
    assert valid.distinct().intersect(invalid).count() == 0
    assert valid.distinct().union(invalid).distinct().count() == scored.distinct().count()


def test_typed_and_bad_dates(spark):
    rows = [booking(1, "2017-02-30", date_time="2016-02-30 10:00:00"),
            booking(2, "2161-10-05", date_time="2016-01-01 10:00:00", co=" 2016-11-03"),
            booking(3, None, date_time=None), booking(4, "0000-00-00", date_time="2016-1-1 1:00:00")]
    df = frame(spark, rows)
    typed = {r["id"]: r for r in bk.typed_bookings(df).collect()}
    assert typed[1]["date_time"] is None and typed[1]["srch_ci"] is None
    assert typed[2]["srch_ci"] == dt.date(2161, 10, 5) and typed[2]["srch_co"] == dt.date(2016, 11, 3)
    assert typed[2]["date_time"] == dt.datetime(2016, 1, 1, 10)
    assert typed[4]["date_time"] is None
    assert sorted(r["id"] for r in bk.bad_date_bookings(df).collect()) == [1, 4]


def test_duplicate_keys(spark):
    rows = [booking(1, "2017-01-01"), booking(1, "2017-01-01"), booking(1, "2017-01-02"),
            booking(2, "2017-01-01"), booking(2, "2017-01-01", hotel=8), booking(3, None), booking(3, None)]
    got = sorted(tuple(r) for r in bk.duplicate_keys(frame(spark, rows)).collect())
    assert got == [(1, 7, 3, 2), (3, 7, 2, 1)]


def test_first_by_orders_nulls_first(spark):
    rows = [booking(2, "2017-01-01"), booking(1, "2017-01-01", date_time="2016-05-05 00:00:00"),
            booking(1, "2017-01-01", date_time=None)]
    got = [(r["id"], r["date_time"]) for r in bk.first_by(frame(spark, rows), 2, ("id", "hotel_id", "date_time")).collect()]
    assert got == [(1, None), (1, "2016-05-05 00:00:00")]


def test_hash_sample_is_repeatable_and_near_fraction(spark, small):
    from innsight.sources.tables import read_table
    df = read_table(spark, small, "bookings", with_row_position=True)
    n = df.count()
    a = bk.hash_sample(df, 0.25, 11)
    b = bk.hash_sample(read_table(spark, small, "bookings", with_row_position=True), 0.25, 11)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    assert abs(len(rows_a) - 0.25 * n) <= 4 * (0.1875 * n) ** 0.5


def test_validity_counts(spark):
    dates = ["2017-01-01", "2017-01-05", "2017-03-30"]
    df = bk.idle_days(frame(spark, [booking(i, d) for i, d in enumerate(dates)]))
    assert [tuple(r) for r in bk.validity_counts(df).collect()] == [(7, 1, 2)]
    hist = sorted(tuple(r) for r in bk.idle_days_histogram(df).collect())
    assert hist == [(0, 1), (4, 1), (84, 1)]


def test_valid_first_rows_equal_scoring_every_row(spark, small):
    from innsight.sources.tables import read_table
    df = read_table(spark, small, "bookings", with_row_position=True)
    fast = bk.valid_first_rows(df)
    slow = bk.valid_bookings(bk.idle_days(df)).drop("_pos_file", "_pos_row")
    assert fast.columns == slow.columns
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_counts_from_summary_equal_counts_from_scored_rows(spark):
    dates = ["2017-01-01", "2017-01-05", "2017-03-30", "2017-03-30", None, "2017-04-02"]
    rows = [booking(i, d) for i, d in enumerate(dates)] + [booking(9, "2017-01-01", hotel=8)]
    df = frame(spark, rows)
    totals, gaps = bk.idle_days_summary(df)
    scored = bk.idle_days(df)
    assert sorted(map(tuple, bk.validity_counts_from_summary(totals, gaps).collect())) == \
        sorted(map(tuple, bk.validity_counts(scored).collect()))
    assert sorted(map(tuple, bk.idle_days_histogram_from_summary(totals, gaps).collect())) == \
        sorted(map(tuple, bk.idle_days_histogram(scored).collect()))


def test_first_rows_read_little_more_than_they_return(spark, small):
    ids = [None, None] + [5] * 30 + list(range(-40, 40)) + [10**15, 10**15 + 1]
    df = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "id bigint, n int")
    ordered = sorted(((i, n) for n, i in enumerate(ids)), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for n in (1, 60, 113, 500):
        for ranges in (7, 1000):
            bound = bk.first_values_bound(df, "id", n, ranges)
            assert bound is None or sum(i is None or i <= bound for i in ids) >= min(n, len(ids))
        assert list(map(tuple, bk.first_by(df, n, ("id",)).collect())) == ordered[:n]
    assert bk.first_by(df.limit(0), 5, ("id",)).count() == 0
    bookings = read_table(spark, small, "bookings")
    first = bk.first_by(bookings, 20, ("id", "hotel_id", "date_time"))
    assert "LessThanOrEqual(id," in plan_text(first)
    bound = bk.first_values_bound(bookings, "id", 20)
    assert 20 <= bookings.where(bookings.id <= bound).count() <= 40
