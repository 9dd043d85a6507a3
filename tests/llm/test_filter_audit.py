import random
import re
from collections import Counter
from itertools import permutations

from innsight.llm import filter_audit
from innsight.llm.queries import filter_interactions

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_audit(docs, filters, watched):
    """Applies every order to the documents (part, names of what is true of them) themselves."""
    rows, by_filter = [], Counter()
    for part in {p for p, _ in docs}:
        for order in permutations(filters):
            left = [true for p, true in docs if p == part]
            everything = list(left)
            for step, name in enumerate(order, 1):
                gone = [t for t in left if name in t]
                left = [t for t in left if name not in t]
                by_filter[part, name] += len(gone)
                failing = [t for t in everything if name in t]
                rows.append((part, "".join(order), step, len(left), len(gone), len(failing) - len(gone),
                             sum(t & set(filters) == {name} for t in failing), *(sum(w in t for t in gone) for w in watched)))
    return sorted(r + (by_filter[r[0], r[1][r[2] - 1]],) for r in rows)


def test_merge_counts_every_id_once():
    rng = random.Random(1)
    for _ in range(300):
        lists = [sorted(rng.sample(range(60), rng.choice([0, 1, 9, 40]))) for _ in range(4)]
        want = Counter(sum(1 << i for i, ids in enumerate(lists) if x in ids) for x in set().union(*lists))
        assert filter_audit.overlaps(lists) == want


def test_effects_equal_applying_every_order(spark):
    rng = random.Random(2)
    docs = [(i * 30_001, rng.choice(["a", "b", None]), *(rng.choice([True, False, None]) for _ in range(4))) for i in range(300)]
    docs.append((None, "a", True, False, False, True))  # made-up rows without an id or told twice
    frame = spark.createDataFrame(docs + docs[:40], "doc_id long, part string, X boolean, Y boolean, Z boolean, kind boolean")
    got = sorted(map(tuple, filter_audit.audit_filters(frame, "XYZ", ["kind"]).collect()))
    named = [(part or "", {n for n, v in zip(["X", "Y", "Z", "kind"], true) if v}) for _, part, *true in docs]
    assert got == plain_audit(named, "XYZ", ["kind"])
    assert filter_audit.audit_filters(frame.limit(0), "XYZ").count() == 0


def test_documents_fail_as_defined(spark, small):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    docs, seen = [], set()
    for row in sorted(spark.read.parquet(f"{small}/documents.parquet").collect(), key=lambda r: r.doc_id):
        text, true = row.text or "", set()
        words, label = WORDS.findall(text), labels.get(row.doc_id)
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "E": text in seen,
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search("[#$%&*|]", text),
                  "good": label and label.quality == 1, "toxic": label and label.toxic == 1}
        true.update(name for name, holds in checks.items() if holds)
        seen.add(text)
        docs.append((row.source or "", true))
    got = sorted(map(tuple, filter_interactions(spark, small).collect()))
    assert got == plain_audit(docs, "ABCDE", ["good", "toxic"])
