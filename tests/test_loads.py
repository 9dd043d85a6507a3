import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st_
from pyspark.sql import functions as F

from innsight.operators import marks as mk
from innsight.operators import upsert as up
from innsight.plans import loads
from innsight.sources.control import ControlTable
from innsight.sources.ranges import range_predicates
from innsight.sources.tables import read_table, table_path
from innsight.sources.versions import VersionedTable
from tests.test_bookings import booking, frame


def test_ranges_cover_every_key_once(spark):
    ids = [None, -5, 0, 10, 11, 58, 59, 60, 495943, 495944, 10**9]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    preds = range_predicates("id", 10, 495944, 10)
    assert len(preds) == 10
    hits = [df.where(p).count() for p in preds]
    assert sum(hits) == len(ids)


def test_upsert_semantics(spark):
    target = frame(spark, [booking(1, "2017-01-01", site=1), booking(1, "2017-01-01", hotel=8),
                           booking(2, "2017-01-01"), booking(2, "2017-01-01"), booking(3, "2017-01-01")])
    delta = frame(spark, [booking(1, "2017-01-01", site=9), booking(1, "2017-01-01", site=9),
                          booking(3, "2017-02-01", site=7), booking(4, "2017-01-01")])
    got = sorted((r["id"], r["hotel_id"], r["site_name"]) for r in up.upsert(target, delta).collect())
    assert got == [(1, 7, 9), (1, 7, 9), (1, 8, 1), (2, 7, 1), (2, 7, 1), (3, 7, 7), (4, 7, 1)]


def test_changed_since_is_inclusive_and_skips_unreadable(spark):
    rows = [booking(1, None, date_time="2017-02-28 23:59:59"), booking(2, None, date_time="2017-03-01 00:00:00"),
            booking(3, None, date_time="2017-03-02 00:00:00"), booking(4, None, date_time=None),
            booking(5, None, date_time="2017-03-40 00:00:00")]
    got = sorted(r["id"] for r in up.changed_since(frame(spark, rows), dt.datetime(2017, 3, 1)).collect())
    assert got == [2, 3]


def test_control_table_create_seed_and_current(spark, tmp_path):
    control = ControlTable(spark, str(tmp_path / "control"))
    assert control.create()
    assert not control.create()
    assert loads.seed_marks(spark, control, ["bookings", "hotels"]) == 2
    assert loads.seed_marks(spark, control, ["bookings", "hotels"]) == 0
    control.append(mk.mark_row(spark, "bookings", dt.datetime(2017, 3, 1)))
    assert control.current("bookings") == dt.datetime(2017, 3, 1)
    assert control.current("Bookings") is None
    assert mk.next_mark(dt.datetime(2017, 3, 1), dt.datetime(2016, 1, 1)) == dt.datetime(2017, 3, 1)
    assert mk.next_mark(dt.datetime(2017, 3, 1), None) == dt.datetime(2017, 3, 1)


def prepared(spark, small, tmp_path):
    control = ControlTable(spark, str(tmp_path / "control"))
    control.create(initial=read_table(spark, small, "load_marks"))
    source = str(tmp_path / "source")
    loads.stage_bookings_table(read_table(spark, small, "bookings"), source)
    return control, source


def warehouse(spark, small, tmp_path, name="warehouse"):
    return VersionedTable(spark, str(tmp_path / name), table_path(small, "bookings_dw"))


def test_incremental_load_then_rerun_on_own_output(spark, small, tmp_path):
    control, source = prepared(spark, small, tmp_path)
    mark = control.current("bookings")
    table = warehouse(spark, small, tmp_path)
    target = table.read()
    first = loads.load_increment(spark, source, table, control)
    assert first.mark_before == mark and first.mark_after >= mark and first.delta_rows > 0
    out1 = spark.read.parquet(first.table_path)
    assert out1.count() == first.delta_rows + target.join(
        loads.read_source(spark, source).where(F.col("date_time") >= F.lit(mark)).select("id", "hotel_id").distinct(),
        ["id", "hotel_id"], "left_anti").count()
    # the same mark applied again to the load's own output changes nothing
    rerun_control = ControlTable(spark, str(tmp_path / "control2"))
    rerun_control.create(initial=read_table(spark, small, "load_marks"))
    second = loads.load_increment(spark, source, table, rerun_control)
    out2 = spark.read.parquet(second.table_path)
    assert out1.exceptAll(out2).count() == 0 and out2.exceptAll(out1).count() == 0
    # the mark advanced once per load and never backwards
    marks = sorted(r["start_time"] for r in control.read().where("tablename = 'bookings'").collect())
    assert marks[-1] == first.mark_after


def test_empty_delta_keeps_mark_and_table(spark, small, tmp_path):
    control, source = prepared(spark, small, tmp_path)
    control.append(mk.mark_row(spark, "bookings", dt.datetime(2099, 1, 1)))
    table = warehouse(spark, small, tmp_path)
    target = table.read()
    result = loads.load_increment(spark, source, table, control)
    assert result.delta_rows == 0 and result.mark_after == dt.datetime(2099, 1, 1)
    assert spark.read.parquet(result.table_path).exceptAll(target).count() == 0
    assert target.count() == spark.read.parquet(result.table_path).count()


def test_load_runs_again_after_a_crash_before_the_mark(spark, small, tmp_path, monkeypatch):
    control, source = prepared(spark, small, tmp_path)
    marks, table = control.read().count(), warehouse(spark, small, tmp_path)
    with monkeypatch.context() as broken:
        broken.setattr(ControlTable, "append", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.load_increment(spark, source, table, control)
    after_crash = table.read()
    assert control.read().count() == marks
    loads.load_increment(spark, source, table, control)
    assert control.read().count() == marks + 1
    assert table.read().exceptAll(after_crash).count() == after_crash.exceptAll(table.read()).count() == 0


def test_second_staging_replaces_the_first(spark, tmp_path):
    source = str(tmp_path / "source")
    for ids in ([1, 2, 60_000], [3]):
        loads.stage_bookings_table(frame(spark, [booking(i, "2017-01-01") for i in ids]), source)
    assert [r.id for r in loads.read_source(spark, source).collect()] == [3]


def test_extract_pushes_mark_into_scan(spark, small, tmp_path):
    from tests.plans import plan_text
    _, source = prepared(spark, small, tmp_path)
    delta = loads.extract_changed(spark, source, dt.datetime(2017, 3, 1))
    text = plan_text(delta)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    pruned = [line for line in text.splitlines() if "PartitionFilters" in line]
    # one scan per id-range folder, each pruned to its folder with the mark pushed
    assert len(pushed) == 10 and len(pruned) == 10
    assert all("GreaterThanOrEqual(date_time" in line for line in pushed)
    assert all("id_range" in line for line in pruned)


def test_range_index_matches_predicates(spark):
    from innsight.sources.ranges import range_index
    ids = [None, -5, 0, 10, 49602, 49603, 495943, 495944, 10**9]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = [r[0] for r in df.select(range_index("id", 10, 495944, 10)).collect()]
    preds = range_predicates("id", 10, 495944, 10)
    want = [next(k for k, p in enumerate(preds) if df.where(p).where(
        (df.id == i) if i is not None else df.id.isNull()).count()) for i in ids]
    assert got == want


def test_explicit_advance_time_never_moves_back(spark, small, tmp_path):
    control, source = prepared(spark, small, tmp_path)
    mark = control.current("bookings")
    table = warehouse(spark, small, tmp_path)
    target = table.read()
    earlier = loads.load_increment(spark, source, table, control,
                                   advance_to=mark - dt.timedelta(days=1))
    assert earlier.mark_after == mark
    later = loads.load_increment(spark, source, table, control,
                                 advance_to=dt.datetime(2018, 1, 1))
    assert later.mark_after == dt.datetime(2018, 1, 1) == control.current("bookings")


ROWS = st_.lists(st_.tuples(st_.integers(1, 4), st_.sampled_from([7, 8]), st_.integers(1, 3)),
                 max_size=8)


@settings(max_examples=12, deadline=None)
@given(ROWS, ROWS)
def test_upsert_is_idempotent_and_keeps_every_delta_row(spark, target_rows, delta_rows):
    target = frame(spark, [booking(i, "2017-01-01", hotel=h, site=s) for i, h, s in target_rows])
    delta = frame(spark, [booking(i, "2017-01-01", hotel=h, site=s) for i, h, s in delta_rows])
    once = up.upsert(target, delta)
    twice = up.upsert(once, delta)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(once) == rows(twice)
    keys = {(i, h) for i, h, _ in delta_rows}
    want = sorted([r for r in map(tuple, delta.collect())] +
                  [r for r in map(tuple, target.collect()) if (r[0], r[-1]) not in keys], key=repr)
    assert rows(once) == want


def test_loads_follow_each_other_from_mark_to_mark(spark, tmp_path):
    frame(spark, [booking(1, "2017-01-01", site=0), booking(9, "2017-01-01", site=0)]).write.parquet(str(tmp_path / "before"))
    table = VersionedTable(spark, str(tmp_path / "warehouse"), str(tmp_path / "before"))
    control = ControlTable(spark, str(tmp_path / "control"))
    at = lambda day, i, site: booking(i, "2017-01-01", site=site, date_time=f"2017-03-{day:02} 00:00:00")
    exports = [[at(1, 1, 1), at(2, 2, 1), at(2, 2, 1)],
               [at(1, 1, 2), at(2, 2, 2), at(3, 3, 2)],  # key 1 changed before the mark: not seen
               [at(1, 1, 2)],  # nothing since the mark
               [at(5, 3, 4), at(5, 3, 5)]]
    results = loads.successive_loads([frame(spark, e) for e in exports], str(tmp_path / "source"), table, control)
    assert [r.delta_rows for r in results] == [3, 2, 0, 2]
    assert [r.mark_after.day for r in results] == [2, 3, 3, 5]
    got = sorted((r["id"], r["site_name"]) for r in table.read().collect())
    assert got == [(1, 1), (2, 2), (3, 4), (3, 5), (9, 0)]
    assert control.read().count() == 4  # the first mark and one for each load that extracted rows


def test_differences_are_between_sets_of_rows(spark):
    schema = "id bigint, hotel_id bigint, price double, note string"
    left = [(1, 7, 1.0, None), (1, 7, 1.0, None), (2, 7, 1.0, "a"), (3, 7, None, "a"), (4, 7, 1.0, "a"), (4, 7, 2.0, "a"), (5, 7, 1.0, "a"), (5, 8, 1.0, "a")]
    right = [(1, 7, 1.0, None), (2, 7, 1.0, "a "), (3, 7, None, "a"), (3, 7, None, "a"), (4, 7, 1.0, "a"), (6, 7, 1.0, "a"), (6, 7, 2.0, "a"), (5, 8, 1.0, "a")]
    got = up.differences(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).collect()
    assert sorted(map(tuple, got)) == [(2, 7, "different", 1, 1), (4, 7, "different", 2, 1), (5, 7, "missing", 1, 0), (6, 7, "deleted", 0, 2)]
