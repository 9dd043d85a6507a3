from pyspark.sql import functions as F

from innsight.functions.messages import READING_FIELDS, decode_problem
from innsight.operators import readings as rd
from innsight.sources import message_log
from innsight.sources.tables import read_table

LOG = "seq_no bigint, partition_id int, enqueued_time timestamp_ntz, body binary"


def log_frame(spark, bodies):
    import datetime as dt
    rows = [(i, i % 16, dt.datetime(2017, 8, 1) + dt.timedelta(days=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, LOG)


# Message bodies made up for the test: a clean reading, mistyped fields, broken
# JSON, invalid UTF-8 and an extra key.
BODIES = [
    b'{"lng":9.1,"lat":11.5,"avg_tmpr_f":64.0,"avg_tmpr_c":17.8,"wthr_date":"2017-08-01","year":2017,"month":8,"day":1}',
    b'{"lng":9.1,"lat":"north","year":"2017","month":8}',
    b'{"lng":9.1,"la',
    b'',
    b'heartbeat',
    b'\xff\xfe":109.0,"lat":-52.3}',
    b'{"lng":1,"lat":2.5,"wthr_date":20170801,"station_note":"' + b'x' * 3000 + b'"}',
    b'[1,2]',
]


def decoded(spark):
    return [tuple(r) for r in rd.decode_log(log_frame(spark, BODIES)).collect()]


def test_decode_rules(spark):
    rows = decoded(spark)
    assert rows[0] == (9.1, 11.5, 64.0, 17.8, "2017-08-01", 2017, 8, 1)
    assert rows[1] == (9.1, None, None, None, None, None, 8, None)
    for i in (2, 3, 4, 5, 7):
        assert rows[i] == (None,) * 8
    assert rows[6] == (1.0, 2.5, None, None, None, None, None, None)


def test_quarantine_reasons(spark):
    q = rd.quarantine(log_frame(spark, BODIES))
    got = {r["seq_no"]: r["problem"] for r in q.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    assert got[5] == "invalid utf-8" and got[7] == "not a json object"
    assert got[6] == "wthr_date is not a string"
    assert "lat" in got[1]


def test_only_real_json_is_decoded(spark):
    # made-up bodies that lenient readers take for readings
    whole = [b"{'lat':1.5}", b'{"lat":NaN}', b'{"lat":1.5} x', b'{"lat":1.5}{"lat":2}', b'{"lat":1.5},{"lat":2}', b'null',
             b'{"lat":1.5},{}] x', b'{"lat":1.5},{"_seal":"1"}]', b'{"lat":1.5}]']
    fields = [b'{"lat":"NaN","lng":2}', b'{"lat":"Infinity","lng":2}', b'{"wthr_date":5,"lng":2,"note":{"wthr_date":"x"}}']
    log = log_frame(spark, whole + fields)
    rows = [tuple(r) for r in rd.decode_log(log).collect()]
    assert rows[:len(whole)] == [(None,) * 8] * len(whole)
    assert rows[len(whole):] == [(2.0,) + (None,) * 7] * len(fields)
    assert rd.quarantine(log).count() == len(whole + fields)


def test_dedup_drops_all_null_and_repeats(spark):
    df = log_frame(spark, BODIES + [BODIES[0]])
    got = rd.distinct_readings(rd.decode_log(df)).collect()
    assert len(got) == 3


def test_round_trip_through_the_log(spark, small, tmp_path):
    weather = read_table(spark, small, "weather")
    log_path = str(tmp_path / "log")
    message_log.publish(rd.message_bodies(weather), log_path)
    message_log.publish(rd.message_bodies(weather), log_path)
    replayed = message_log.replay(spark, log_path)
    decoded_rows = rd.decode_log(replayed).select(*READING_FIELDS)
    # publishing twice stores every reading twice
    assert decoded_rows.exceptAll(weather.unionAll(weather)).count() == 0
    assert weather.unionAll(weather).exceptAll(decoded_rows).count() == 0


def test_null_fields_are_left_out_of_bodies(spark):
    df = spark.createDataFrame([(1.0, None, None, None, "2017-01-01", 2017, 1, 1)],
                               "lng double, lat double, avg_tmpr_f double, avg_tmpr_c double, wthr_date string, year int, month int, day int")
    body = rd.message_bodies(df).first()[0]
    assert "lat" not in body and '"lng":1.0' in body


def test_problem_is_null_for_clean_bodies(spark):
    df = spark.createDataFrame([(BODIES[0],)], "body binary")
    assert df.select(decode_problem("body")).first()[0] is None
    assert df.select(F.length("body")).first()[0] > 0


def test_warm_keeps_only_above_freezing(spark):
    df = spark.createDataFrame([(-0.1,), (0.0,), (0.1,), (None,)], "avg_tmpr_c double")
    assert [r[0] for r in rd.warm(df).collect()] == [0.1]


def test_month_pushes_year_and_month(spark, small):
    from tests.plans import plan_text
    jan = rd.month(read_table(spark, small, "weather"), 2017, 1)
    pushed = [line for line in plan_text(jan).splitlines() if "PushedFilters" in line][0]
    assert "EqualTo(year,2017)" in pushed and "EqualTo(month,1)" in pushed


def test_split_log_writes_every_message_once(spark, small, tmp_path):
    from innsight.plans.weather import split_log
    log = read_table(spark, small, "weather_log")
    readings_path, quarantine_path = str(tmp_path / "readings"), str(tmp_path / "quarantine")
    split_log(log, readings_path, quarantine_path)
    good = spark.read.parquet(readings_path).select("seq_no")
    bad = spark.read.parquet(quarantine_path).select("seq_no")
    assert good.intersect(bad).count() == 0
    both = good.unionAll(bad)
    assert both.count() == log.count() and both.distinct().count() == log.count()
    assert bad.count() == rd.quarantine(log).count()
