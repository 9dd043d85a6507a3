import collections

from pyspark.sql import functions as F
from innsight.operators import stays as st
from innsight.operators import matching as mt
from tests.plans import plan_text
from tests.test_bookings import booking, frame
from tests.test_matching import HOTELS, READINGS


def scenario(spark):
    valid = frame(spark, [
        booking(1, "2017-01-02", hotel=1, co="2017-01-05", children=1),
        booking(2, "2017-01-03", hotel=1, co="2017-01-04"),
        booking(2, "2017-01-03", hotel=1, co="2017-01-04"),
        booking(3, "2017-01-01", hotel=2, co="2017-02-20"),
        booking(4, "2017-01-01", hotel=3, co=None),
        booking(5, "2017-01-01", hotel=404, co="2017-01-03"),
    ]).withColumn("idle_days", F.lit(5))
    hotels = spark.createDataFrame([
        (1, "a", "NL", "X", "s", 1.0, 1.0, "u4pru"), (2, "b", "DE", "Y", "s", 1.0, 1.0, "u4pqq"),
        (3, "c", None, None, "s", 1.0, 1.0, "zzzzz"), (1, "a2", "NL", "X", "s", 1.0, 1.0, "u4prv")], HOTELS)
    readings = spark.createDataFrame([
        (1.0, 1.0, 40.0, 4.0, "2017-01-03", 2017, 1, 3, "u4pru"),
        (1.0, 1.0, 40.0, -2.0, "2017-01-04", 2017, 1, 4, "u4prw"),
        (1.0, 1.0, 40.0, 1.0, "2017-01-02", 2017, 1, 2, "u4pbb"),
        (1.0, 1.0, 40.0, None, "2017-01-02", 2017, 1, 2, "u4pbb"),
        (1.0, 1.0, 40.0, 9.0, "2017-01-05", 2017, 1, 5, "zzzzz")], READINGS)
    return valid, hotels, readings


def test_counts_by_hotel_attribute_equal_join_then_count(spark):
    valid, hotels, _ = scenario(spark)
    joined = st.with_hotels(valid, hotels)
    want = collections.Counter(r["country"] for r in joined.collect())
    got = {r["country"]: r["count"] for r in st.count_by_hotel_attribute(valid, hotels, ["country"]).collect()}
    assert got == dict(want)
    assert joined.where("booking_id = 5").first()["name"] is None


def test_stay_type_counts_equal_report_counts(spark):
    valid, hotels, readings = scenario(spark)
    for bands in ("labelled", "as_written"):
        report = st.stay_report(valid, hotels, readings, bands)
        want = collections.Counter((r["hotel_id"], r["stay_type"]) for r in report.collect())
        got = {(r["hotel_id"], r["stay_type"]): r["pair_count"]
               for r in st.stay_type_counts(valid, hotels, readings, bands).collect()}
        assert got == dict(want)


def test_top_groups_order_and_ties(spark):
    counts = spark.createDataFrame([(5, "Long Stay", 10), (3, "Short Stay", 10), (3, "Long Stay", 10),
                                    (1, "Standard Stay", 4)], "hotel_id bigint, stay_type string, pair_count bigint")
    assert [tuple(r) for r in st.top_group(counts).collect()] == [(3, "Long Stay", 10)]
    ranked = [tuple(r) for r in st.top_groups(counts, 3).collect()]
    assert ranked == [(1, 3, "Long Stay", 10), (2, 3, "Short Stay", 10), (3, 5, "Long Stay", 10)]


def test_warm_stays_during_stay_equals_brute_force(spark):
    valid, hotels, readings = scenario(spark)
    got = collections.Counter(tuple(r) for r in st.warm_stays_during_stay(valid, hotels, readings).collect())
    assert st.warm_stays_during_stay(valid, hotels, readings.where("avg_tmpr_c < 0")).count() == 0
    report = st.with_stay_columns(st.with_weather(valid, hotels, readings))
    want = collections.Counter(
        (r["booking_id"], r["hotel_id"], r["srch_ci"], r["srch_co"], r["wthr_date"], r["avg_tmpr_c"],
         r["precision"], r["stay_duration"], r["stay_type"])
        for r in report.collect()
        if r["avg_tmpr_c"] is not None and r["avg_tmpr_c"] > 0 and r["srch_co"] is not None
        and r["srch_ci"] <= r["wthr_date"] < r["srch_co"])
    assert got == want and sum(got.values()) > 0


def test_fan_out_equals_joining_pairs(spark):
    valid, hotels, readings = scenario(spark)
    b = st.as_booking_id(valid)
    p = mt.match(hotels, readings).select(F.col("id").alias("_hotel"), *st.PAIR_OUTPUT)
    plain = b.join(p, b["hotel_id"] == p["_hotel"]).select(*[b[c] for c in st.REPORT_BOOKING],
                                                           *[p[c] for c in st.PAIR_OUTPUT])
    for rows, bookings in ((1, None), (3, valid.union(valid)), (1000, valid.limit(0))):
        spread = st.with_weather(valid, hotels, readings, bookings, block_rows=rows)
        assert spread.exceptAll(plain).count() == 0 and plain.exceptAll(spread).count() == 0


def test_stay_weather_summary_equals_brute_force(spark):
    valid, hotels, readings = scenario(spark)
    rows = st.with_weather(valid, hotels, readings).collect()
    want = {}
    for r in st.as_booking_id(valid).collect():
        key = (r["booking_id"], r["hotel_id"], r["srch_ci"], r["srch_co"])
        temps = [p["avg_tmpr_c"] for p in rows
                 if (p["booking_id"], p["hotel_id"], p["srch_ci"], p["srch_co"]) == key
                 and p["srch_co"] is not None and p["srch_ci"] <= p["wthr_date"] < p["srch_co"]]
        known = [t for t in temps if t is not None]
        want[key] = (len(temps), sum(1 for t in known if t > 0),
                     min(known) if known else None, max(known) if known else None)
    got = {(r["booking_id"], r["hotel_id"], r["srch_ci"], r["srch_co"]):
           (r["readings"], r["warm_readings"], r["min_tmpr_c"], r["max_tmpr_c"])
           for r in st.stay_weather_summary(valid, hotels, readings).collect()}
    assert got == want and any(v[0] > 0 for v in want.values())


def test_monthly_report(spark):
    _, hotels, readings = scenario(spark)
    stays = [("2017-01-02", "2017-01-03", 1), ("2017-01-05", "2017-01-20", None), ("2017-01-05", "2017-01-06", 0), ("2017-01-05", "2017-01-20", 2),
             ("2017-02-01", None, 0)]  # hotel 1: as many short as long stays in January
    valid = frame(spark, [booking(i, ci, hotel=1, co=co, children=n) for i, (ci, co, n) in enumerate(stays)]
                  + [booking(9, "2017-01-31", hotel=404, co="2017-02-02")])
    report = st.monthly_report(valid, hotels.union(hotels), readings.union(readings)).collect()
    # hotel 1 has rows in two places of one cell, with a NULL, a cold and two warm days of readings
    assert sorted((r.hotel_id, str(r.month), *r[2:]) for r in report) == [
        (1, "2017-01-01", 4, 2, "Long Stay", 3, 2), (1, "2017-02-01", 1, 0, "Erroneous data", 0, 0),
        (404, "2017-01-01", 1, 0, "Standard Stay", 0, 0)]


def test_labels_are_worked_out_before_rows_multiply(spark):
    for bands in ("labelled", "as_written"):
        plan = plan_text(st.stay_report(*scenario(spark), bands), "simple")
        last = plan.split("Generate")[0]  # what runs once for every row of the report
        assert "CASE" not in last and "substring" not in last and "SortMergeJoin" not in last
