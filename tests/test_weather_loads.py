import datetime as dt
import json
import random

import pytest

from innsight.functions.messages import READING_FIELDS, READING_SCHEMA
from innsight.operators import readings as rd
from innsight.plans.weather_loads import WeatherTable, load_readings
from innsight.sources.control import ControlTable
from innsight.sources.versions import VersionedTable
from innsight.streaming import weather_stream
from tests.plans import plan_text
from tests.test_messages import LOG
from tests.test_streaming import arrive

START = dt.datetime(2017, 8, 1)


def reading(day, c, lng=1.5, lat=2.5, **more):
    """A made-up reading as the fields of its message."""
    return {"lng": lng, "lat": lat, "avg_tmpr_c": c, "wthr_date": day} | more


def encoded(body):
    return body if isinstance(body, bytes) else json.dumps(body).encode()


def log(spark, *bodies, first=0):
    return spark.createDataFrame([(first + i, 0, START + dt.timedelta(days=first + i), encoded(b)) for i, b in enumerate(bodies)], LOG)


def rows(df):
    return sorted(map(tuple, df.select(*READING_FIELDS).collect()), key=repr)


@pytest.fixture
def store(spark, tmp_path):
    stored = [(1.5, 2.5, None, 9.0, "2017-07-31", None, None, None)] * 2 + [(None,) * 8]
    spark.createDataFrame(stored, READING_SCHEMA).write.parquet(str(tmp_path / "weather"))
    return (WeatherTable(spark, str(tmp_path / "weather"), str(tmp_path / "added")),
            VersionedTable(spark, str(tmp_path / "bad")), ControlTable(spark, str(tmp_path / "control")))


def test_each_new_reading_is_added_once(spark, store):
    table, bad, control = store
    control.create()
    before = rows(table.read())
    messages = log(spark, reading("2017-07-31", 9.0), reading("2017-08-01", 5.0), reading("2017-08-01", 5.0), reading("2017-08-01", None),
                   {"note": 1}, b"not json", reading("2017-08-02", "warm"), reading("2016-01-01", 1.0))
    first = load_readings(messages, table, bad, control)
    new = [(1.5, 2.5, None, c, day, None, None, None) for day, c in (("2017-08-01", 5.0), ("2017-08-01", None), ("2016-01-01", 1.0))]
    want = sorted(before + new, key=repr)
    assert rows(table.read()) == want
    assert (first.messages, first.decoded, first.quarantined) == (8, 5, 2)
    assert first.mark_before is None and first.mark_after == START + dt.timedelta(days=7) == control.current("weather_log")
    again = load_readings(messages, table, bad, control)  # only the last message is at the mark
    assert again.messages == 1 and rows(table.read()) == want
    old = ControlTable(spark, control.path + "-set-back")
    old.create()
    assert load_readings(messages, table, bad, old).messages == 8 and rows(table.read()) == want
    more = log(spark, reading("2017-08-09", 7.0), first=8)
    load_readings(messages.union(more), table, bad, control)
    assert rows(table.read()) == sorted(want + [(1.5, 2.5, None, 7.0, "2017-08-09", None, None, None)], key=repr)


def test_a_load_that_failed_before_its_mark_runs_again(spark, store, monkeypatch):
    table, bad, control = store
    control.create()
    messages = log(spark, reading("2017-08-01", 5.0), b"{", b"\xff")
    with monkeypatch.context() as broken:
        broken.setattr(ControlTable, "append", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_readings(messages, table, bad, control)
    once = rows(table.read())
    assert control.current("weather_log") is None and len(once) == 4
    load_readings(messages, table, bad, control)
    assert rows(table.read()) == once
    assert sorted(r.seq_no for r in bad.read().collect()) == [1, 2]  # set apart once each
    idle = load_readings(messages.limit(0), table, bad, control)
    assert idle.messages == 0 and idle.mark_after == control.current("weather_log")


def test_late_messages_by_calendar_day(spark):
    # enqueued on days 0, 1, 2, ... after the first of August
    found = rd.late_messages(log(spark, reading("2017-07-28", 1.0), reading("2017-07-30", 1.0), reading("2017-07-29", None, lat="x"),
                                 reading("2017-07-32", 1.0), reading(" 2017-07-01", 1.0), {"lat": 1}, b"[]", reading("2017-07-01", 1.0)))
    assert sorted((r.seq_no, r.delay_days) for r in found.collect()) == [(0, 4), (2, 5), (7, 38)]


def latest(table):
    return {(r.lng, r.lat): (r.wthr_date, r.avg_tmpr_c, r.seq_no) for r in table.read(weather_stream.STATION_SCHEMA).collect()}


def test_latest_readings_do_not_depend_on_order_batches_or_restarts(spark, tmp_path):
    rng, messages, want = random.Random(4), [], {}
    for seq in range(120):
        day, place = f"2017-08-{rng.randrange(1, 29):02}", float(rng.randrange(5))
        messages.append((seq, reading(day, rng.choice([None, 1.0, 2.0]), lng=place)))
        body = messages[-1][1]
        want[place, 2.5] = max(want.get((place, 2.5), ("", None, -1)), (day, body["avg_tmpr_c"], seq), key=lambda r: (r[0], r[2]))
    messages += [(200 + i, b) for i, b in enumerate([b"{", reading("2018-02-30", 1.0), reading("2019-01-01 ", 1.0), reading("2019-01-01", 1.0, lat=None)])]
    rng.shuffle(messages)
    parts = [messages[i::4] for i in range(4)]
    for name, stops, files in (("restarts", 4, None), ("batches", 1, 1), ("once", 1, None)):
        source, table = tmp_path / name / "source", VersionedTable(spark, str(tmp_path / name / "stations"))
        for i, part in enumerate(parts):
            staged = str(tmp_path / name / f"staged{i}")
            spark.createDataFrame([(seq, 0, START, encoded(body)) for seq, body in part], LOG).coalesce(1).write.parquet(staged)
            arrive(staged, str(source), f"p{i}")
            if stops == 4 or i == 3:
                weather_stream.start_latest(spark, str(source), table, str(tmp_path / name / "checkpoint"),
                                            schema=spark.createDataFrame([], LOG).schema, max_files_per_trigger=files).awaitTermination()
        assert latest(table) == want, name


def test_a_batch_stopped_after_its_write_leaves_the_same_stations(spark, tmp_path, monkeypatch):
    source, table = tmp_path / "source", VersionedTable(spark, str(tmp_path / "stations"))
    log(spark, reading("2017-08-01", 5.0)).coalesce(1).write.parquet(str(tmp_path / "staged"))
    arrive(str(tmp_path / "staged"), str(source), "a")
    start = lambda: weather_stream.start_latest(spark, str(source), table, str(tmp_path / "checkpoint"),
                                                schema=spark.createDataFrame([], LOG).schema).awaitTermination()
    publish = VersionedTable.publish

    def fail_after(self, *args, **more):
        publish(self, *args, **more)
        raise RuntimeError("stopped after the write")

    with monkeypatch.context() as broken:
        broken.setattr(VersionedTable, "publish", fail_after)
        with pytest.raises(Exception, match="stopped after the write"):
            start()
    assert latest(table) == {(1.5, 2.5): ("2017-08-01", 5.0, 0)}
    log(spark, reading("2017-07-01", 6.0), reading("2017-07-01", 6.0, lng=0.0), first=5).coalesce(1).write.parquet(str(tmp_path / "more"))
    arrive(str(tmp_path / "more"), str(source), "b")
    start()
    assert latest(table) == {(1.5, 2.5): ("2017-08-01", 5.0, 0), (0.0, 2.5): ("2017-07-01", 6.0, 6)}


def test_stored_readings_are_never_held_by_one_task(spark, small):
    stored = spark.read.parquet(f"{small}/weather.parquet")
    assert "Broadcast" not in plan_text(rd.new_readings(stored, stored))
