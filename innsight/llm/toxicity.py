"""Toxicity scores: a support vector machine with a subsequence kernel over words.

Words are compared by the letter triples they share, in order but with gaps; the wider a
triple is spread, the less it counts. Insults with letters inserted, left out or changed
endings so stay close to the plain ones. The kernel is approximated through landmark words
(Nyström), which turns the trained machine into one weight per triple, and scoring a corpus
into table look-ups. Neighbouring words are judged joined as well: pairs, and runs of very short words,
which insults become when they are spaced out. A text is as toxic as the worst of these.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.texts import SPACE, span_hashes, split_words, text_bytes, word_spans

MOST_DOCS = 6000  # labelled documents to learn from
LONGEST_DOC = 20_000  # characters of a document to learn from; all lengths are scored
MOST_WORDS = 12_000  # ordinary words to learn from
LANDMARKS = 160
DECAY = 0.6  # weight of a triple for each place it spans
GAPS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))  # places of the second and third letter
PENALTY = 1e-3
LETTERS = 64
VERY_SHORT = (1, 2)  # bytes of words that are joined in runs
TEXTS_AT_ONCE = 512
LEARNT_AT_ONCE = 32

_KIND = np.full(256, 28, np.int32)  # other signs
_KIND[128:] = 29 + (np.arange(128, 256) & 31)
_KIND[ord("a"):ord("z") + 1] = _KIND[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_KIND[ord("0"):ord("9") + 1] = 27


def _spread(sizes: np.ndarray) -> np.ndarray:
    """Length of a word's vector of triples, by the word's length in bytes."""
    return np.sqrt(sum(np.maximum(sizes - far, 0) * DECAY ** (2 * far) for _, far in GAPS) + 1e-9)


def word_scores(data: np.ndarray, first: np.ndarray, end: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Product of each word's normalised triples with ``weights`` (one for each triple of letter kinds)."""
    kinds = np.append(_KIND[data], np.zeros(4, np.int32))
    n, total = len(data), np.zeros(np.shape(end))
    for near, far in GAPS:
        triples = (kinds[:n] * LETTERS + kinds[near:n + near]) * LETTERS + kinds[far:n + far]
        sums = np.zeros(n + 1)
        np.cumsum(weights[triples], out=sums[1:])
        total += (sums[np.maximum(end - far, first)] - sums[first]) * DECAY ** far
    return total / _spread(end - first)


def joined_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts without white space, where each word starts in them, and where what starts there ends.

    That is, by row: the word, it and the next one, and the runs of very short words from it
    on. Nothing crosses texts. The last array numbers the first word of each text.
    """
    first, end, begins = word_spans(data, starts)
    sizes, n = end - first, len(first)
    letters = data[~SPACE[data]]
    stops = np.cumsum(sizes)
    opens = np.zeros(n + 1, bool)
    opens[begins] = True
    words = np.arange(n)
    ends = [stops, stops[np.where(opens[1:], words, np.minimum(words + 1, n - 1))]]
    for most in VERY_SHORT:
        cuts = np.flatnonzero(opens | np.append(sizes > most, True))
        last = cuts[np.searchsorted(cuts, words + 1)] - 1
        ends.append(stops[np.where(sizes <= most, last, words)])
    return letters, stops - sizes, np.stack(ends), begins


def _joined(text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The letters of a text in lower case, start and end of neighbouring words joined, and their hashes."""
    letters, first, ends, _ = joined_words(*text_bytes(pa.array([text], pa.string())))
    held = letters.tobytes().lower()
    spans = np.concatenate([np.stack([first, end], axis=1)[end > ends[0]] for end in ends[1:]])
    return held, spans, span_hashes(np.frombuffer(held, np.uint8), spans[:, 0], spans[:, 1])


def triples_of(word: bytes) -> np.ndarray:
    """The normalised vector of one word's triples."""
    kinds, out = _KIND[np.frombuffer(word, np.uint8)], np.zeros(LETTERS ** 3, np.float32)
    for near, far in GAPS:
        if len(kinds) > far:
            m = len(kinds) - far
            np.add.at(out, (kinds[:m] * LETTERS + kinds[near:m + near]) * LETTERS + kinds[far:], DECAY ** far)
    return out / _spread(np.array(len(word)))


def _score_words(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    ends = np.cumsum([len(w) for w in words])
    return word_scores(np.frombuffer(b"".join(words), np.uint8), np.append(0, ends[:-1]), ends, weights)


def _machine(points: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton's method; the last weight is the bias."""
    x, w = np.hstack([points, np.ones((len(points), 1))]), np.zeros(points.shape[1] + 1)
    ridge = np.eye(len(w)) * PENALTY * costs.sum()
    for _ in range(30):
        active = signs * (x @ w) < 1
        own = x[active] * costs[active, None]
        new = np.linalg.solve(own.T @ x[active] + ridge, own.T @ signs[active])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


class Model:
    """Weights of the letter triples, a bias, and the curve from a text's worst word to its score."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        self.weights, self.bias, self.slope, self.middle = np.zeros(LETTERS ** 3, np.float32), 0.0, 1.0, 0.0
        rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
        self.middle = np.log(1 / rate - 1)
        if not 0 < toxic.sum() < len(toxic):
            return
        often = self._often_joined([t for t, y in zip(texts, toxic) if y])
        bad, good = Counter(), Counter()
        for text, y in zip(texts, toxic):
            letters, spans, hashes = _joined(text)
            kept = {letters[a:b] for a, b in spans[np.isin(hashes, often)].tolist()}
            (bad if y else good).update(w for w in kept.union(split_words(text)) if len(w) > 2)
        excess = {w: (n / toxic.sum() - good[w] / (len(toxic) - toxic.sum())) * np.sqrt(n) for w, n in bad.items()}
        chosen = Counter({w: bad[w] for w in sorted(excess, key=lambda w: (-excess[w], w))[:LANDMARKS * 2]
                          if bad[w] > 2 * good[w] and excess[w] > 0})
        ordinary = sorted(good, key=lambda w: (-good[w], w))
        ordinary = (ordinary[:MOST_WORDS // 2] + ordinary[MOST_WORDS // 2::max(1, 2 * len(ordinary) // MOST_WORDS)])[:MOST_WORDS]
        for _ in range(3):
            if not chosen or not ordinary:
                return
            self._fit(chosen, ordinary)
            worst = [found for at in range(0, len(texts), LEARNT_AT_ONCE)
                     for found in self._worst(*text_bytes(pa.array(texts[at:at + LEARNT_AT_ONCE], pa.string())))]
            chosen = Counter(w for (s, w), t in zip(worst, toxic) if t and s + self.bias > 0) or chosen
            ordinary = sorted({*ordinary, *(w for (s, w), t in zip(worst, toxic) if not t and len(w) > 2)} - chosen.keys())
        self._set_curve(np.array([s for s, _ in worst]) + self.bias, toxic)

    @staticmethod
    def _often_joined(texts: list[str]) -> np.ndarray:
        """Hashes of the joined words that more than two of ``texts`` have."""
        hashes, n = np.unique(np.concatenate([np.unique(_joined(t)[2]) for t in texts]), return_counts=True)
        return hashes[n > 2]

    def _worst(self, data: np.ndarray, starts: np.ndarray) -> list[tuple[float, bytes]]:
        """The highest score in each text without the bias, and the letters that have it."""
        letters, first, ends, begins = joined_words(data, starts)
        out = [(0.0, b"")] * (len(starts) - 1)
        scores = word_scores(letters, first, ends, self.weights)
        for text in np.flatnonzero(np.diff(begins)).tolist():
            own = scores[:, begins[text]:begins[text + 1]]
            row, word = np.unravel_index(own.argmax(), own.shape)
            at = begins[text] + word
            out[text] = float(own[row, word]), letters[first[at]:ends[row, at]].tobytes().lower()
        return out

    def _fit(self, chosen: Counter, ordinary: list[bytes]) -> None:
        marks = [w for w, _ in chosen.most_common(LANDMARKS // 2)]
        marks += ordinary[::max(1, len(ordinary) * 2 // LANDMARKS)][:LANDMARKS // 2]
        words = [*chosen, *ordinary]
        near = np.stack([_score_words(words, triples_of(w)) for w in marks], axis=1)
        # few triples occur in any landmark; the vectors leave out all others
        held = np.unique(np.concatenate([np.flatnonzero(triples_of(w)) for w in marks]))
        vectors = np.array([triples_of(w)[held] for w in marks])
        values, ways = np.linalg.eigh((vectors @ vectors.T).astype(float))
        kept = values > 1e-6 * values.max()
        ways = ways[:, kept] / np.sqrt(values[kept])
        signs = np.r_[np.ones(len(chosen)), -np.ones(len(ordinary))]
        costs = np.r_[np.array(list(chosen.values())) / sum(chosen.values()), np.full(len(ordinary), 1 / len(ordinary))]
        w = _machine(near @ ways, signs, costs)
        self.weights, self.bias = np.zeros(LETTERS ** 3, np.float32), float(w[-1])
        self.weights[held] = (ways @ w[:-1]) @ vectors

    def _set_curve(self, worst: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic curve through the training texts, by gradient steps on its two numbers."""
        x, w = np.stack([worst, np.ones(len(worst))], axis=1), np.array([2.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slack = (p * (1 - p))[:, None] * x
            w += np.linalg.solve(slack.T @ x + np.eye(2) * 0.05, x.T @ (toxic - p) - 0.05 * w)
        self.slope, self.middle = float(w[0]), float(-w[1])

    def scores(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Score from 0 to 1 of each text (``text_bytes``); texts without words get the lowest word score."""
        letters, first, ends, begins = joined_words(data, starts)
        worst = np.full(len(starts) - 1, -1.0)
        held = np.flatnonzero(np.diff(begins))
        if len(held):
            worst[held] = np.maximum.reduceat(word_scores(letters, first, ends, self.weights).max(axis=0), begins[held]) + self.bias
        return 1 / (1 + np.exp(np.clip(self.middle - self.slope * worst, -30, 30)))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from at most ``MOST_DOCS`` rows of ``labels`` (doc_id, toxic) and their ``docs`` (doc_id, text).

    The sample is drawn by a hash of doc_id. Rows without a label or a text are left out.
    """
    drawn = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_DOCS))
    rows = (docs.select("doc_id", "text").where(F.length("text") <= LONGEST_DOC)
            .join(F.broadcast(drawn), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
            .orderBy("doc_id").toArrow())
    return Model(rows.column("text").to_pylist(), rows.column("toxic").to_numpy() > 0)


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                scores = model.value.scores(*text_bytes(texts[at:at + TEXTS_AT_ONCE]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[at:at + TEXTS_AT_ONCE].cast(pa.int64()),
                    "held_out": batch.column("held_out")[at:at + TEXTS_AT_ONCE], "score": pa.array(scores, pa.float64())})
    return run


def score(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score all ``docs`` (doc_id, text), learning only from labels where ``held_out`` is not true.

    Returns doc_id, held_out and score (0 to 1, higher is likelier toxic) for every row.
    NULL and empty texts get a low score like any text without insults. Without labels of
    both kinds every text has the share of toxic labels as its score.
    """
    marked = lambda df: df.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = docs.sparkSession.sparkContext.broadcast(train(docs, marked(labels).where("not held_out")))
    return marked(docs.select("doc_id", "text")).mapInArrow(_scored(model), "doc_id long, held_out boolean, score double")
