import datetime as dt
import math
import os

from pyspark.sql import functions as F

from innsight.operators.forecast import forecast
from innsight.plans.weather import decoded_log, weather_cleansing, weather_forecast


def test_forecast_beats_the_temperature_of_a_year_before(spark, data_dir):
    for size in ("sf0.001", "sf0.01", "sf0.1"):
        root = os.path.join(data_dir, size)
        station = ["lat", "lng", "wthr_date"]
        later = decoded_log(spark, root).select(*station, F.col("avg_tmpr_c").alias("real")).dropna().distinct()
        before = weather_cleansing(spark, root).select(
            "lat", "lng", F.add_months(F.to_date("wthr_date"), 12).cast("string").alias("wthr_date"), F.col("avg_tmpr_c").alias("before"))
        both = weather_forecast(spark, root).join(later, station).join(before, station)
        n, ours, plain = both.agg(F.count("*"), F.avg(F.abs(F.col("forecast_c") - F.col("real"))), F.avg(F.abs(F.col("before") - F.col("real")))).first()
        assert n > 100 and ours <= 0.8 * plain, (size, n, ours, plain)


def test_every_day_ahead_of_stations_with_enough_days(spark):
    start = dt.date(2016, 1, 1)
    rows = [(lat, 2.0, str(start + dt.timedelta(k)), 10 + 8 * math.cos(2 * math.pi * k / 365.2425))
            for lat, days in ((1.0, 366), (3.0, 180), (5.0, 179)) for k in range(days)]
    got = forecast(spark.createDataFrame(rows, "lat double, lng double, wthr_date string, avg_tmpr_c double")).collect()
    assert {r.lat for r in got} == {1.0, 3.0} and len(got) == 2 * 153 and all(-30 < r.forecast_c < 50 for r in got)
    whole = {r.wthr_date: r.forecast_c for r in got if r.lat == 1.0}
    assert min(whole) == "2017-01-01" and max(whole) == "2017-06-02" and abs(whole["2017-01-01"] - 18) < 0.2
    assert forecast(spark.createDataFrame([], "lat double, lng double, wthr_date string, avg_tmpr_c double")).count() == 0
