import random
from collections import Counter

import pytest

from innsight.llm import repeats
from tests.llm.conftest import ODD_ROWS


def plain(texts):
    data = [(t or "").encode() for t in texts]
    n = repeats.LENGTH
    counts = Counter(d[i:i + n] for d in data for i in range(len(d) - n + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - n + 1):
            if counts[d[i:i + n]] > 1:
                gone[i:i + n] = [True] * n
        out.append(bytes(b for b, g in zip(d, gone) if not g))
    return out


@pytest.mark.parametrize("most", [20_000, 1])
def test_kept_bytes_equal_plain_counting(spark, odd_docs, no_docs, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_WINDOWS", most)
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("aeiounrstl é") for _ in range(draw.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(60) for _ in range(6)] + ["ab" * 150, "z" * 420, prose(26)]
    texts = []
    for i in range(70):
        passage = draw.choice(shared)
        cut = draw.choice([0, 0, 3, 40, 150])
        texts.append(prose(draw.randint(0, 60)) + passage[cut:len(passage) - draw.choice([0, 0, 7, 90])] + prose(draw.randint(0, 40)))
    docs = odd_docs.where("doc_id is null or doc_id <> 9").unionByName(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"), allowMissingColumns=True)
    given = [(i, t) for i, t, _ in ODD_ROWS if i != 9] + [(100 + i, t) for i, t in enumerate(texts)]
    wanted = sorted((str(i), kept) for (i, _), kept in zip(given, plain([t for _, t in given])))
    rows = repeats.without_repeats(docs).collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in rows) == wanted
    sizes = dict(given)
    assert all(len(r.kept) + sum(s.end - s.start for s in r.removed) == len((sizes[r.doc_id] or "").encode()) for r in rows)
    assert repeats.without_repeats(no_docs).count() == 0


def test_long_texts_are_cut_into_overlapping_parts(spark, monkeypatch):
    draw = random.Random(9)
    text = "".join(draw.choice("abcdefgh ") for _ in range(9000))
    texts = [text, text[4000:4900], text[:199] + "!" + text[8500:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(repeats, "PIECE", 1024)
    rows = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs).collect()}
    assert [rows[i] for i in range(3)] == plain(texts)
