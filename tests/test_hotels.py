from innsight.functions.coordinates import geocoder_query, missing_coordinates, parse_coordinate
from innsight.operators import hotels as ht

HOTEL = "id bigint, name string, country string, city string, address string, latitude string, longitude string"
GEO = "query string, result_no int, lat double, lng double, confidence int, formatted string"


def test_missing_coordinates_is_case_sensitive_and_never_null(spark):
    values = [None, "NA", "xNAx", "12.5", "NaN", "na", "N/A"]
    df = spark.createDataFrame([(v, "1.0") for v in values], "latitude string, longitude string")
    got = [r[0] for r in df.select(missing_coordinates()).collect()]
    assert got == [True, True, True, False, False, False, False]


def test_parse_coordinate(spark):
    values = ["12.5", "  -7.25 ", "NaN", "N/A", "na", "1e3", "abc", None, "+.5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_coordinate("v")).collect()]
    assert got == [12.5, -7.25, None, None, None, 1000.0, None, None, 0.5]


def test_query_text_writes_none_for_null_parts(spark):
    df = spark.createDataFrame([(" Inn ", None, "Oslo", "NO")], "name string, address string, city string, country string")
    assert df.select(geocoder_query()).first()[0] == " Inn ,None,Oslo,NO"


def hotels(spark):
    rows = [
        (1, "A", "NL", "X", "1 St", "11.5", "9.5"),
        (1, "A", "NL", "X", "1 St", "11.5", "9.5"),       # exact repeat of a valid row
        (2, "B", "NL", "X", "2 St", "NA", "9.5"),          # invalid, geocoder hit
        (2, "B", "NL", "X", "2 St", "NA", "9.5"),          # exact repeat of an invalid row
        (3, None, "NL", "X", "3 St", None, "9.5"),         # invalid, query with None
        (4, "D", "NL", "X", "4 St", "12.0", None),         # invalid, geocoder miss
        (5, "E", "NL", "X", "5 St", " NaN", "9.0"),        # valid text, not a number
    ]
    return spark.createDataFrame(rows, HOTEL)


def geocodes(spark):
    rows = [("B,2 St,X,NL", 0, 11.1, 9.1, 5, "f"), ("B,2 St,X,NL", 1, 50.0, 50.0, 1, "f"),
            ("B,2 St,X,NL", 0, 11.1, 9.1, 5, "f"), ("None,3 St,X,NL", 0, 11.3, 9.3, 2, "f")]
    return spark.createDataFrame(rows, GEO)


def test_repair_replaces_both_coordinates_and_keeps_misses(spark):
    got = sorted(tuple(r) for r in ht.repair_coordinates(hotels(spark), geocodes(spark)).collect())
    assert got == [(2, "B", "NL", "X", "2 St", 11.1, 9.1), (2, "B", "NL", "X", "2 St", 11.1, 9.1),
                   (3, None, "NL", "X", "3 St", 11.3, 9.3), (4, "D", "NL", "X", "4 St", None, None)]


def test_resolve_each_address_once(spark):
    got = sorted(tuple(r) for r in ht.resolve_addresses(hotels(spark), geocodes(spark)).collect())
    assert got == [("B,2 St,X,NL", 11.1, 9.1), ("D,4 St,X,NL", None, None), ("None,3 St,X,NL", 11.3, 9.3)]


def test_cleanse_keeps_valid_once_and_invalid_all(spark):
    out = ht.cleanse_hotels(hotels(spark), geocodes(spark))
    rows = sorted((r["id"], r["latitude"], r["longitude"], r["geohash"]) for r in out.collect())
    assert [r[0] for r in rows] == [1, 2, 2, 3, 4, 5]
    by_id = {r[0]: r for r in rows}
    assert by_id[4][3] == "s0000" and by_id[5][1] is None and by_id[5][3] == "s0000"
    assert ht.unresolved(out).count() == 2


def test_resolver_fills_cache_misses(spark):
    def resolver(frames):
        for f in frames:
            f = f.copy()
            f["lat"] = 1.0
            f["lng"] = 2.0
            yield f[["query", "lat", "lng"]]
    got = sorted(tuple(r) for r in ht.resolve_addresses(hotels(spark), geocodes(spark), resolver).collect())
    assert ("D,4 St,X,NL", 1.0, 2.0) in got and len(got) == 3


def test_geohash_cells(spark):
    out = ht.cleanse_hotels(hotels(spark), geocodes(spark))
    cells = {r["geohash"]: (r["hotel_rows"], r["hotel_ids"]) for r in ht.geohash_cells(out).collect()}
    assert cells["s0000"] == (2, 2)


def test_stage_counts_observed_during_the_write(spark, tmp_path):
    from innsight.plans.hotels import clean_hotel_table
    counts = clean_hotel_table(spark, hotels(spark), geocodes(spark), str(tmp_path / "out"))
    assert counts == {"raw": 7, "invalid": 4, "valid": 2, "final": 6}
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
