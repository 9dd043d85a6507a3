import random

import numpy as np
import pytest

from innsight.llm import runs
from tests.llm.conftest import ODD_ROWS


def plain_runs(words, least=6, times=4):
    """Every maximal repeat by its definition: for each period, stretches of words equal to those a period before."""
    found = {}
    for period in range(len(words) // times, 0, -1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, times * period):
                    found[start, i] = period  # smaller periods come later
                start = i - period + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repetitive(rng):
    """Made-up words with repeats inside repeats."""
    words = []
    while len(words) < rng.choice([5, 40, 200]):
        unit = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 2, 3, 5, 8, 13]))]
        words += unit * rng.choice([1, 1, 2, 4, 5, 9]) + unit[:rng.randrange(len(unit) + 1)]
        if rng.random() < 0.2:
            words += words[-rng.randrange(1, len(words) + 1):] * rng.choice([1, 3, 4])
    return words[:900]


@pytest.mark.parametrize("least, times", [(6, 4), (1, 3)])
def test_runs_equal_their_definition_however_words_arrive(least, times):
    rng = random.Random(5)
    for turn in range(150):
        words = repetitive(rng)
        want = plain_runs(words, least, times)
        for portion in (len(words), 1, 7) if turn % 10 == 0 else (len(words), rng.randrange(1, 90)):
            catcher = runs.SquareCatcher(least, times)
            for at in range(0, len(words), portion):
                catcher.append(np.array(words[at:at + portion]))
            assert catcher.runs() == want, (words, portion)


def test_long_texts_are_read_in_portions(monkeypatch):
    text = "start " + "a b  c\n" * 500 + "end x x x x x x"
    want = (1508, [(1, 1500, 3), (1502, 6, 1)], "start a b c end x")
    assert runs.text_runs(text) == want
    monkeypatch.setattr(runs, "PORTION", 10)
    assert runs.text_runs(text) == want


def test_every_row_has_its_words_back(spark, odd_docs, no_docs):
    texts = {doc_id: text for doc_id, text, _ in ODD_ROWS}
    rows = runs.find_runs(odd_docs).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(i) for i, *_ in ODD_ROWS)
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        want = plain_runs(words)
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == want
        left = [w for i, w in enumerate(words) if not any(a + p <= i < a + n for a, n, p in want)]
        assert row.collapsed == b" ".join(left).decode()
    assert runs.find_runs(no_docs).count() == 0
