import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from innsight.llm.texts import text_bytes, word_spans
from innsight.llm.toxicity import DECAY, GAPS, Model, score, triples_of, word_scores

# Made-up sentences; the insults are mild and stand for any word list.
PLAIN = "the garden path leads over a wooden bridge towards quiet houses where people talk about music".split()
RUDE = ["nitwit", "blockhead", "dimwitted"]


def sentences(draw, n):
    out = []
    for i in range(n):
        words = [draw.choice(PLAIN) for _ in range(12)]
        if i % 3 == 0:
            words[draw.randrange(12)] = draw.choice(RUDE)
        out.append((" ".join(words), int(i % 3 == 0)))
    return out


def test_word_scores_equal_the_kernel():
    words = [b"nitwit", b"a", b"blockhead", b"nxixtwit"]
    data, starts = text_bytes(pa.array(["nitwit a", "", None, "blockhead nxixtwit"]))
    first, end, _ = word_spans(data, starts)
    target = triples_of(b"nitwit")
    assert np.allclose(word_scores(data, first, end, target), [triples_of(w) @ target for w in words], atol=1e-6)
    plain = sum(DECAY ** far for near, far in GAPS for i in range(6 - far)
                if (b"nitwit"[i], b"nitwit"[i + near], b"nitwit"[i + far]) == tuple(b"nit"))
    assert plain == DECAY ** 2


def test_held_out_sentences_and_disguised_words():
    draw = random.Random(2)
    train, test = sentences(draw, 300), sentences(draw, 200)
    model = Model([t for t, _ in train], np.array([y for _, y in train]) > 0)
    judge = lambda texts: model.scores(*text_bytes(pa.array(texts))) >= 0.5
    assert (judge([t for t, _ in test]) == np.array([y for _, y in test])).mean() > 0.98
    assert judge(["you are a nitwiit today", "what a bloockhead", "such BLOCKHEADS"]).all()
    assert not judge(["", "music", "the bridge towards houses", None]).any()


def test_spaced_words_and_phrases():
    draw = random.Random(3)
    train = sentences(draw, 300)
    model = Model([t for t, _ in train], np.array([y for _, y in train]) > 0)
    judge = lambda texts: model.scores(*text_bytes(pa.array(texts))) >= 0.5
    assert judge(["you are a n i t w i t today", "what a block head", "such a d im wi tt ed idea"]).all()
    assert not judge(["a b c d e f g", "n i t", "nit", "it is up to us"]).any()


def test_phrases_that_insult_only_as_a_whole():
    draw = random.Random(4)

    def phrases(n):
        for text, rude in sentences(draw, n):
            for word in RUDE:
                text = text.replace(word, "get lost")
            words = text.split()
            if not rude:
                words.insert(draw.randrange(13), draw.choice(["get", "lost", "music"]))
            yield " ".join(words), rude

    train, test = list(phrases(300)), list(phrases(200))
    model = Model([t for t, _ in train], np.array([y for _, y in train]) > 0)
    found = model.scores(*text_bytes(pa.array([t for t, _ in test]))) >= 0.5
    assert (found == np.array([y for _, y in test])).mean() > 0.98


def test_training_keeps_only_triples_that_landmarks_have():
    draw = random.Random(5)
    # made-up words of random letters, enough of both kinds for all landmarks
    rude, plain = (["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(n)] for n in (100, 400))
    texts = [" ".join(draw.choices(plain, k=12) + draw.choices(rude, k=2 * (i % 2))) for i in range(600)]
    tracemalloc.start()
    try:
        model = Model(texts, np.arange(600) % 2 > 0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.weights.any() and peak < 50e6


def test_tables_of_odd_rows(spark, odd_docs, no_docs):
    held_out = F.lit(False)
    labels = spark.createDataFrame([(5, 1), (5, 1), (7, 0), (2, None), (None, 1), (77, 0)], "doc_id long, toxic int")
    rows = score(odd_docs, labels, held_out).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert score(no_docs, labels, held_out).count() == 0
    assert score(odd_docs, labels.limit(0), held_out).where("score between 0 and 1").count() == len(rows)
