import collections
import random

from innsight.operators import matching as mt
from tests.plans import plan_text

HOTELS = "id bigint, name string, country string, city string, address string, latitude double, longitude double, geohash string"
READINGS = ("lng double, lat double, avg_tmpr_f double, avg_tmpr_c double, wthr_date string, "
            "year int, month int, day int, geohash_weather string")
ALPHA = "u4pqrs0"


def make(spark, seed=3):
    rng = random.Random(seed)
    gh = lambda: "u4" + "".join(rng.choice("pq") for _ in range(1)) + "".join(rng.choice("rs0") for _ in range(2))
    hotels = [(i % 9, f"h{i}", "NL", "X", "a", 1.0, 2.0, gh()) for i in range(25)]
    hotels.append((99, "origin", None, None, None, None, None, "s0000"))
    hotels.append(hotels[0])  # a repeated hotel row
    readings = [(1.0, 1.0, 40.0, rng.choice([-1.0, 0.0, 0.5, None, 3.0]), "2017-01-0%d" % (i % 9 + 1),
                 2017, 1, i % 9 + 1, gh()) for i in range(40)]
    readings.append((None, None, 30.0, 2.0, "2017-01-01", 2017, 1, 1, "s0000"))
    readings.append(readings[0])
    return spark.createDataFrame(hotels, HOTELS), spark.createDataFrame(readings, READINGS), hotels, readings


def precision(a, b):
    for n in (5, 4, 3):
        if a[:n] == b[:n]:
            return n
    return None


def brute_pairs(hotels, readings):
    return collections.Counter(h + r + (precision(h[7], r[8]),) for h in hotels for r in readings
                               if precision(h[7], r[8]) is not None)


def test_match_equals_brute_force(spark):
    h, r, hl, rl = make(spark)
    got = collections.Counter(tuple(x) for x in mt.match(h, r).collect())
    assert got == brute_pairs(hl, rl)


def test_match_plan_is_an_equi_join(spark):
    h, r, _, _ = make(spark)
    plan = plan_text(mt.match(h, r))
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


def test_precision_counts_from_cell_counts(spark):
    h, r, hl, rl = make(spark)
    got = {x["precision"]: x["pairs"] for x in mt.precision_counts(h, r).collect()}
    want = collections.Counter(p[-1] for p in brute_pairs(hl, rl).elements())
    assert got == dict(want)


def test_best_precision_equals_filtered_pairs(spark):
    h, r, hl, rl = make(spark)
    pairs = list(brute_pairs(hl, rl).elements())
    best = collections.defaultdict(int)
    for p in pairs:
        best[(p[0], p[7])] = max(best[(p[0], p[7])], p[-1])
    want = collections.Counter(p for p in pairs if p[-1] == best[(p[0], p[7])])
    got = collections.Counter(tuple(x) for x in mt.best_precision(h, r).collect())
    assert got == want


def test_warm_pair_counts(spark):
    h, r, hl, rl = make(spark)
    pairs = list(brute_pairs(hl, rl).elements())
    want = collections.defaultdict(lambda: [0, 0])
    for p in pairs:
        want[p[0]][0] += 1
        want[p[0]][1] += 1 if (p[11] is not None and p[11] > 0.0) else 0
    got = {x["id"]: [x["pairs"], x["warm_pairs"]] for x in mt.warm_pair_counts(h, r).collect()}
    assert got == dict(want)


def test_without_readings_and_located_only(spark):
    h, r, hl, rl = make(spark)
    extra = spark.createDataFrame([(500, "far", None, None, None, 5.0, 5.0, "zzzzz")], HOTELS)
    assert [x["id"] for x in mt.without_readings(h.unionByName(extra), r).collect()] == [500]
    located = mt.match(mt.located_hotels(h), mt.located_readings(r))
    assert located.where("geohash = 's0000'").count() == 0
    assert mt.match(h, r).where("geohash = 's0000'").count() == 1
