import math
import random

import pytest
from pyspark.sql import functions as F

from innsight.functions.sphere import distance_km, unit_vector
from innsight.operators.nearest import nearest
from innsight.plans import inputs, matching
from innsight.sources.tables import read_table
from tests.plans import plan_text


def haversine(a, b):
    (la, lo), (mb, mo) = (map(math.radians, x) for x in (a, b))
    h = math.sin((mb - la) / 2) ** 2 + math.cos(la) * math.cos(mb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def brute(points, places):
    out = {}
    for p in points:
        if places:
            best = min((round(haversine(p, q), 5), *q) for q in places)
            out[p] = (best[1], best[2], haversine(p, best[1:]))
    return out


def found(spark, points, places):
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, latitude double, longitude double")
    rows = nearest(frame, spark.createDataFrame(places, "lat double, lng double")).collect()
    return {(r.latitude, r.longitude): (r.place_lat, r.place_lng, r.distance_km) for r in rows}, rows


def check(got, want):
    assert got.keys() == want.keys()
    for p, (lat, lng, km) in want.items():
        assert got[p][:2] == (lat, lng) and got[p][2] == pytest.approx(km, abs=1e-4), (p, got[p], want[p])


@pytest.mark.parametrize("spread", [180, 3, 0.05])
def test_equals_comparing_everything(spark, spread):
    rng = random.Random(spread)
    point = lambda: (round(rng.uniform(-spread / 2, spread / 2), 4), round(rng.uniform(-spread, spread), 4))
    points, places = [point() for _ in range(150)], [point() for _ in range(120)]
    places += [(round(50 + rng.random() / 50, 4), round(9 + rng.random() / 50, 4)) for _ in range(200)]  # a crowded town
    check(found(spark, points, places)[0], brute(points, places))


def test_meridian_poles_ties_and_points_off_the_globe(spark):
    places = [(0.0, 179.9), (0.0, -170.0), (89.9, 10.0), (-90.0, 50.0), (-90.0, -50.0), (10.0, 1.0), (10.0, -1.0), (10.0, -1.0),
              (None, 5.0), (float("nan"), 5.0), (91.0, 5.0), (5.0, 181.0)]
    points = [(0.0, -179.9), (89.95, -170.0), (-89.0, 130.0), (10.0, 0.0), (0.0, 0.0), (10.0, 1.0), (-0.0, -180.0)]
    real = [p for p in places if p[0] is not None and -90 <= p[0] <= 90 and -180 <= p[1] <= 180]
    got, rows = found(spark, points + [(None, 1.0), (1.0, None), (95.0, 1.0), (1.0, float("nan")), (10.0, 0.0)], places)
    check(got, brute(points, real))
    assert len(rows) == len(points) + 1  # a repeated position keeps its rows
    assert got[-89.0, 130.0][:2] == (-90.0, -50.0) and got[10.0, 0.0][:2] == (10.0, -1.0)
    assert found(spark, points, [(None, 1.0)])[1] == []


def test_distance_of_one_degree_and_of_opposite_points(spark):
    at = lambda lat, lng: unit_vector(F.lit(lat), F.lit(lng))
    row = spark.range(1).select(distance_km(at(0.0, 0.0), at(0.0, 1.0)), distance_km(at(0.0, 0.0), at(0.0, 180.0))).first()
    assert row[0] == pytest.approx(111.19493, abs=1e-5) and row[1] == pytest.approx(math.pi * 6371, abs=1e-9)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stations_of_cleansed_hotels(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    df = matching.hotel_nearest_station(spark, root)
    plan = plan_text(df)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    on_globe = lambda p: p[0] is not None and p[1] is not None and abs(p[0]) <= 90 and abs(p[1]) <= 180
    hotels = {tuple(r) for r in inputs.cleansed_hotels(spark, root).select("id", "latitude", "longitude").collect() if on_globe(r[1:])}
    stations = {tuple(r) for r in read_table(spark, root, "weather").select("lat", "lng").distinct().collect() if on_globe(r)}
    want = brute({h[1:] for h in hotels}, stations)
    rows = df.collect()
    assert {(r.id, r.latitude, r.longitude) for r in rows} == hotels and len(rows) == len(hotels)
    check({(r.latitude, r.longitude): (r.station_lat, r.station_lng, r.distance_km) for r in rows}, want)
