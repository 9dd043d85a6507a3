import pytest

from innsight.sources import files, jdbc
from innsight.sources.tables import read_table, stream_location


def test_avro_round_trip(spark, small, tmp_path):
    bookings = read_table(spark, small, "bookings")
    path = str(tmp_path / "avro")
    files.write_avro(bookings, path)
    back = files.read_avro(spark, path + "/*.avro")
    assert back.schema == bookings.schema
    assert back.exceptAll(bookings).count() == 0 and bookings.exceptAll(back).count() == 0


def test_hotel_csv_round_trip_keeps_spaces_nulls_and_na(spark, tmp_path):
    # made-up hotel rows: padded names and coordinates, NA text, NULL parts
    rows = [(1, "  Inn  ", "NL", "X ", None, " 11.5 ", "NA"), (2, None, "de", "Y", "a, b", None, "9.0"),
            (3, 'The "Old"\nInn, north', "", " ", "back\\slash \\", "", "1")]
    df = spark.createDataFrame(rows, "id bigint, name string, country string, city string, address string, latitude string, longitude string")
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    back = files.read_hotels_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_partitioned_parquet_prunes_folders(spark, small, tmp_path):
    from tests.plans import plan_text
    weather = read_table(spark, small, "weather")
    path = str(tmp_path / "weather")
    files.write_parquet(weather, path, partition_by=("year", "month"))
    jan = files.read_parquet(spark, path).where("year = 2017 AND month = 1")
    assert "PartitionFilters: [isnotnull(year" in plan_text(jan)
    assert jan.count() == weather.where("year = 2017 AND month = 1").count()


def test_jdbc_arguments_are_checked(spark):
    with pytest.raises(ValueError):
        jdbc.read_jdbc(spark, {"url": "jdbc:none"})
    with pytest.raises(ValueError):
        jdbc.read_jdbc(spark, {"url": "jdbc:none"}, table="t", partition_column="id")


def test_stream_location_is_the_same_for_paths_and_uris(spark, small, tmp_path):
    read_table(spark, small, "load_marks").write.parquet(str(tmp_path / "marks.parquet"))
    for root in (str(tmp_path), f"file://{tmp_path}"):
        assert stream_location(spark, root, "marks") == (f"{root}/marks.parquet", None)
    single = read_table(spark, small, "load_marks").inputFiles()
    expected = (small, "load_marks.parquet") if single[0].endswith("load_marks.parquet") else (f"{small}/load_marks.parquet", None)
    assert stream_location(spark, small, "load_marks") == expected
