import itertools
import random

import xxhash
from pyspark.sql import functions as F

from innsight.llm.components import connected_components
from innsight.llm.simhash import fingerprint, fingerprint_links, near_duplicates, one_of_each
from tests.llm.conftest import ODD_ROWS


def brute_components(nodes, linked):
    group = {n: n for n in nodes}
    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b) and group[a] != group[b]:
            old, new = group[b], group[a]
            group = {n: new if g == old else g for n, g in group.items()}
    return group


def partition(pairs):
    groups = {}
    for node, root in pairs:
        groups.setdefault(root, set()).add(node)
    return sorted(map(sorted, groups.values()))


def test_fingerprint_counts_shingle_bits():
    words = "a b c d e a b c d".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(6)]
    ones = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert fingerprint("A b\tc D e \n a b c d", 4) % 2 ** 64 == ones
    assert fingerprint("one two", 4) % 2 ** 64 == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_links_equal_all_pairs(spark):
    draw = random.Random(3)
    values = {0, -1, 2 ** 63 - 1, -2 ** 63}
    for _ in range(30):
        value = draw.getrandbits(64)
        for _ in range(12):
            values.add((value := value ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5)))) - 2 ** 63)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for distance in (2, 4, 6):
        found = {tuple(r) for r in fingerprint_links(table, distance).collect()}
        assert found == {(a, b) for a in values for b in values
                         if a < b and ((a ^ b) % 2 ** 64).bit_count() <= distance}


def test_components_of_odd_shapes(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(20)] + [(7, 7), (300, 301), (301, 300)]
    nodes = sorted({n for e in edges for n in e})
    links = spark.createDataFrame(edges, "a long, b long")
    wanted = brute_components(nodes, lambda a, b: (a, b) in edges or (b, a) in edges)
    found = connected_components(links)
    assert partition(found.collect()) == partition(wanted.items())
    assert connected_components(links.limit(0)).count() == 0


def test_groups_of_odd_rows(spark, odd_docs, no_docs):
    text = "it was a bright cold day in april and the clocks were striking thirteen while he slipped through the doors "
    more = spark.createDataFrame([(i, text * 9 + w) for i, w in ((20, "x"), (21, "y"), (22, ""))],
                                 "doc_id long, text string")
    docs = odd_docs.unionByName(more, allowMissingColumns=True)
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(ODD_ROWS) + 3
    prints = {(r.doc_id, r.fingerprint) for r in rows}
    near = lambda a, b: ((a[1] ^ b[1]) % 2 ** 64).bit_count() <= 4
    wanted = brute_components(sorted(prints, key=str), near)
    least = {g: min((n[0] for n in wanted if wanted[n] == g and n[0] is not None), default=None) for g in wanted.values()}
    assert {(r.doc_id, r.component_id) for r in rows} == {(n[0], least[g]) for n, g in wanted.items()}
    assert {r.component_id for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert near_duplicates(no_docs).withColumn("x", F.lit(1)).count() == 0


def test_one_row_of_each_group_stays(spark, odd_docs, no_docs):
    rows = one_of_each(odd_docs).collect()
    groups = {r.component_id for r in near_duplicates(odd_docs).collect()}
    assert len(rows) == len(groups) and {r.doc_id for r in rows} == groups and rows[0].part == 1
    assert one_of_each(no_docs).count() == 0
