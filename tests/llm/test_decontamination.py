import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from innsight.llm.decontamination import RADIUS, BenchmarkIndex, find_passages, shingles, without_passages


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def plain_similarity(text, item):
    """Best weighted similarity of any item-sized window, or of the whole of a shorter text."""
    grams = lambda w: [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    doc, own = grams(words_of(text)), Counter(grams(words_of(item)))
    size = own.total()
    windows = (Counter(doc[i:i + size]) for i in range(max(len(doc) - size, 0) + 1))
    return max(((w & own).total() / (w | own).total() for w in windows), default=0) if size else 0


def prose(draw, n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


WORDS = "river stone Light émile wind paper seven window garden iron letter cloud salt bridge".split()


def test_shingles_stay_within_texts():
    texts = ["a b c d e f", None, "a b", "", "A, b-c “d” e!", "x a b c d e"]
    hashes, starts = shingles(pa.array(texts))
    assert starts.tolist() == [0, 2, 2, 2, 2, 3, 5]
    assert hashes[0] == hashes[2] == hashes[4] and len(set(hashes.tolist())) == 3


def test_table_returns_everything_within_the_radius():
    draw = random.Random(1)
    index = BenchmarkIndex([(i, prose(draw, 12)) for i in range(300)], 0.8)
    prints = index.sizes[8][2]
    for _ in range(300):
        mark = int(prints[draw.randrange(300)]) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 26)))
        near = np.flatnonzero(np.bitwise_count(prints ^ np.uint64(mark)) <= RADIUS)
        assert set(index._near(8, np.uint64(mark)).tolist()) == set(near.tolist())
    for item in range(300):  # windows of similarity 0.8 can be that far away
        assert item in index._near(8, prints[item] ^ np.uint64(sum(1 << b for b in draw.sample(range(64), 23))))


def test_passages_equal_plain_search(spark, odd_docs, no_docs):
    draw = random.Random(5)
    items = [(i, prose(draw, draw.randint(5, 60))) for i in range(25)] + [(90, "too short"), (91, None), (92, "")]
    docs = []
    for i in range(80):
        text = items[i % 25][1].split()
        if i % 4 == 1:
            text[-1] = "changed"
        if i % 4 == 2:
            text = text[:len(text) // 2]
        docs.append((100 + i, prose(draw, draw.randint(0, 50)) + ".\n" + ", ".join(text).upper() + "! " + prose(draw, 9)))
    docs += [(200 + i, " ".join(t.split()[:-4])) for i, t in items[:25]]
    assert sum(plain_similarity(t, items[d - 200][1]) >= 0.8 for d, t in docs[80:]) > 10
    table = odd_docs.unionByName(spark.createDataFrame(docs, "doc_id long, text string"), allowMissingColumns=True)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in find_passages(table, benchmark).collect()}
    wanted = {(d, i): round(s, 9) for d, t in docs for i, u in items if (s := plain_similarity(t, u)) >= 0.8}
    assert len(wanted) > 40 and found == wanted
    left = without_passages(table, benchmark).collect()
    assert len(left) == table.count() - len({d for d, _ in wanted}) and left[0].part == 1
    assert find_passages(no_docs, benchmark).count() == find_passages(table, benchmark.limit(0)).count() == 0
    assert without_passages(table, benchmark.limit(0)).count() == table.count()
