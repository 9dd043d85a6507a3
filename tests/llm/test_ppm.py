import math
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from innsight.llm import ppm
from tests.llm.conftest import ODD_ROWS

HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 1"


def plain_chance(texts, context, symbol):
    """log10 chance by the textbook: escape by the number of distinct symbols, with exclusion."""
    follow = {}
    for text in texts:
        line = b"\xff" * ppm.ORDER + text + b"\xff"
        for at in range(ppm.ORDER, len(line)):
            for k in range(ppm.ORDER + 1):
                follow.setdefault(line[at - k:at], Counter())[line[at]] += 1
    ruled_out, chance = set(), 0.0
    for k in range(ppm.ORDER, -1, -1):
        counts = {s: n for s, n in follow.get(context[ppm.ORDER - k:], {}).items() if s not in ruled_out}
        if counts:
            total = sum(counts.values()) + len(counts)
            if symbol in counts:
                return chance + math.log10(counts[symbol] / total)
            chance += math.log10(len(counts) / total)
            ruled_out |= set(counts)
    return chance - math.log10(256 - len(ruled_out))


def trie_of(texts):
    strings, counts = np.unique(ppm.windows(texts, ppm.ORDER + 1)[0], return_counts=True)
    return ppm.ContextTrie(ppm.suffix_counts(strings, counts, range(ppm.ORDER + 1)))


def plain_score(texts, text):
    line = b"\xff" * ppm.ORDER + text + b"\xff"
    return sum(plain_chance(texts, line[i - ppm.ORDER:i], line[i]) for i in range(ppm.ORDER, len(line)))


def test_trie_equals_the_textbook():
    texts = [b"abracadabra", b"abrakadabra", b"", b"cadaver \xc3\xa9", b"abba"]
    trie = trie_of(texts)
    for text in (b"abracadabra", b"zebra", b"", b"dabba\xc3\xa9"):
        line = b"\xff" * ppm.ORDER + text + b"\xff"
        wanted = [plain_chance(texts, line[i - ppm.ORDER:i], line[i]) for i in range(ppm.ORDER, len(line))]
        assert np.allclose(trie.log10_chances(ppm.windows([text], ppm.ORDER + 1)[0]), wanted)


def test_chances_add_up_to_one():
    text = b"the cat sat on the mat and the dog sat too " * 9
    trie = trie_of([text])
    assert len(trie.levels[5].seen) == len({(b"\xff" * 5 + text + b"\xff")[i:i + 6] for i in range(len(text) + 1)})
    for context in (b"e cat", b" the ", b"xxthe", b"zzzzz"):
        key = int.from_bytes(context, "big") << 8
        assert np.isclose((10 ** trie.log10_chances(np.arange(key, key + 256, dtype=np.uint64))).sum(), 1)


def test_scores_keep_every_string_whatever_its_share(spark, monkeypatch):
    monkeypatch.setattr(ppm, "MOST_STRINGS", 60)
    monkeypatch.setattr(ppm, "CHUNK", 50)
    texts = ["the cat sat on the mat and the dog sat too " * 9, "abracadabra", "a zebra sat", "", "cadaver é", "the dogma"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = [t.encode() for i, t in enumerate(texts) if i % 3 != 2]
    for r in ppm.score(docs, F.expr("doc_id % 3 = 2")).collect():
        assert math.isclose(r.score, plain_score(training, texts[r.doc_id].encode()), rel_tol=1e-9), texts[r.doc_id]
    for r in ppm.score(docs, F.lit(True)).collect():
        assert math.isclose(r.score, plain_score([], texts[r.doc_id].encode()), rel_tol=1e-9)


def test_scores_of_odd_rows(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(ppm, "MOST_FREQUENT", 20)
    rows = ppm.score(odd_docs, F.expr(HELD_OUT)).collect()
    assert len(rows) == len(ODD_ROWS)
    held_out = {r.doc_id for r in rows if r.held_out}
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for i, t, _ in ODD_ROWS if i not in held_out for w in tokens(t))
    total, texts = sum(counts.values()), {i: t for i, t, _ in ODD_ROWS}
    for r in rows:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert ppm.score(no_docs, F.expr(HELD_OUT)).count() == 0
    assert {r.n_known for r in ppm.score(odd_docs, F.lit(True)).collect()} == {0}


def test_scoring_takes_little_memory_beside_the_tables(monkeypatch):
    monkeypatch.setattr(ppm, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    table = SimpleNamespace(value=(ppm.Table(np.arange(9, dtype=np.uint64)), np.zeros(10)))
    texts = [f"word {i} " * 200 for i in range(4000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(4000)), "text": texts, "held_out": [False] * 4000})
    tracemalloc.start()
    rows = sum(len(out) for out in ppm._scored(table, SimpleNamespace(value={b"word": -1.0}), 1)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 4000 and peak < 160 << 20
