import glob
import os
import shutil

from pyspark.sql import functions as F

from innsight.operators import readings as rd
from innsight.operators import upsert as up
from innsight.sources.tables import read_table
from innsight.streaming import booking_stream, weather_stream


def split_write(df, folder, parts, column):
    """Write ``df`` as ``parts`` separate files, one per slice of ``column``."""
    bounds = df.agg(F.min(column), F.max(column)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        df.where((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step)) \
            .coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(staged, folder, name):
    """Make the files of one staged part arrive in the watched folder."""
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(sorted(glob.glob(os.path.join(staged, "*.parquet")))):
        shutil.copy(path, os.path.join(folder, f"{name}-{i}.parquet"))


def test_ingest_resumes_without_loss_or_repeats(spark, small, tmp_path):
    log = read_table(spark, small, "weather_log")
    src = tmp_path / "src"
    staged = split_write(log, str(tmp_path / "staged"), 2, "seq_no")
    schema = log.schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    arrive(staged[0], str(src), "a")
    weather_stream.start_ingest(spark, str(src), out, ckpt, schema=schema).awaitTermination()
    first = spark.read.parquet(out).count()
    # a restart with nothing new adds nothing
    weather_stream.start_ingest(spark, str(src), out, ckpt, schema=schema).awaitTermination()
    assert spark.read.parquet(out).count() == first
    arrive(staged[1], str(src), "b")
    weather_stream.start_ingest(spark, str(src), out, ckpt, schema=schema).awaitTermination()
    result = spark.read.parquet(out)
    batch = rd.with_reading_geohash(rd.decode_log(log))
    assert result.count() == log.count()
    assert result.exceptAll(batch).count() == 0 and batch.exceptAll(result).count() == 0


def test_booking_stream_upserts_batches_in_order(spark, small, tmp_path):
    bookings = read_table(spark, small, "bookings")
    target_path = str(tmp_path / "dw")
    read_table(spark, small, "bookings_dw").write.parquet(target_path)
    src = tmp_path / "src"
    staged = split_write(bookings, str(tmp_path / "staged"), 2, "id")
    table = booking_stream.VersionedTable(spark, str(tmp_path / "wh"), target_path)
    ckpt = str(tmp_path / "ckpt")
    arrive(staged[0], str(src), "a")
    booking_stream.start_upsert_stream(spark, str(src), table, ckpt, schema=bookings.schema).awaitTermination()
    arrive(staged[1], str(src), "b")
    booking_stream.start_upsert_stream(spark, str(src), table, ckpt, schema=bookings.schema).awaitTermination()
    booking_stream.start_upsert_stream(spark, str(src), table, ckpt, schema=bookings.schema).awaitTermination()
    got = table.read()
    assert table.latest()[0] == 2
    want = up.upsert(up.upsert(spark.read.parquet(target_path), spark.read.parquet(staged[0])),
                     spark.read.parquet(staged[1]))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streams_share_a_table_and_files_per_batch_do_not_matter(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "id bigint, hotel_id bigint, site int")
    rows((1, 7, 0), (9, 7, 0)).write.parquet(str(tmp_path / "dw"))
    exports = [rows((1, 7, 1), (2, 7, 1), (2, 7, 2)), rows((2, 7, 3), (3, 7, 3), (3, 7, 3)), rows((1, 7, 4), (None, 7, 4))]
    for i, export in enumerate(exports):
        export.coalesce(1).write.parquet(str(tmp_path / f"staged{i}"))
        for folder in ("all", f"only{i}"):
            arrive(str(tmp_path / f"staged{i}"), str(tmp_path / folder), f"p{i}")
            for path in glob.glob(str(tmp_path / folder / f"p{i}-*")):
                os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    runs = [("one", "all", 1), ("two", "all", 2), ("every", "all", None)]
    runs += [("apart", f"only{i}", None) for i in range(3)]  # a stream of its own for each file
    for name, source, files in runs:
        table = booking_stream.VersionedTable(spark, str(tmp_path / name), str(tmp_path / "dw"))
        booking_stream.start_upsert_stream(spark, str(tmp_path / source), table, str(tmp_path / f"ckpt-{name}-{source}"),
                                           schema=exports[0].schema, max_files_per_trigger=files).awaitTermination()
    want = [(1, 7, 4), (2, 7, 3), (3, 7, 3), (3, 7, 3), (9, 7, 0), (None, 7, 4)]
    for name in ("one", "two", "every", "apart"):
        table = booking_stream.VersionedTable(spark, str(tmp_path / name))
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(want, key=str), name


def test_ingest_in_several_micro_batches(spark, small, tmp_path):
    log = read_table(spark, small, "weather_log")
    src = tmp_path / "src"
    staged = split_write(log, str(tmp_path / "staged"), 3, "seq_no")
    for i, part in enumerate(staged):
        arrive(part, str(src), f"p{i}")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    weather_stream.start_ingest(spark, str(src), out, ckpt, schema=log.schema,
                                max_files_per_trigger=1).awaitTermination()
    batch = rd.with_reading_geohash(rd.decode_log(log))
    result = spark.read.parquet(out)
    assert result.exceptAll(batch).count() == 0 and batch.exceptAll(result).count() == 0


def test_stream_jobs_equal_batch_on_odd_tables(spark, data_dir):
    from innsight.plans import weather
    root = os.path.join(data_dir, "odd")
    streamed = weather_stream.weather_log_stream_ingest(spark, root)
    batch = weather.weather_replay(spark, root)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    upserted = booking_stream.booking_stream_incremental_load(spark, root)
    want = up.upsert(read_table(spark, root, "bookings_dw"), read_table(spark, root, "bookings"))
    assert upserted.exceptAll(want).count() == 0 and want.exceptAll(upserted).count() == 0
