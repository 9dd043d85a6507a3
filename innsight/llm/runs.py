"""Finds stretches of words that repeat over and over, while the words arrive.

At every level the words so far are cut into blocks of 1, 2, 4, ... words. A complete block
catches squares: whatever is appended, the words that end there are compared with the block
before their own, by fingerprints built from those of the level below. Equal ones stand a
period apart and are half of a square or more. It is followed in both directions, and as
long as it reaches the last word, the words appended next can make it longer. Squares of one
period that overlap are one run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from innsight.llm.texts import mix

PORTION = 1 << 20  # bytes of a text read at once
ROWS = 500  # texts given back at once
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SquareCatcher:
    """Runs of a growing sequence of whole numbers: stretches of at least ``least`` of them and
    ``times`` (3 or more) times their smallest period, which no neighbour makes longer."""

    def __init__(self, least: int = 6, times: int = 4):
        self.least, self.times = least, times
        self.words = np.empty(0, np.int64)
        self.prints: list[np.ndarray] = []  # by level, those that words to come can need
        self.repeats: dict[int, list[list[int]]] = {}  # by period: start and end, from left to right

    def append(self, words: np.ndarray) -> None:
        old, n = len(self.words), len(self.words) + len(words)
        self.words = np.concatenate([self.words, words])
        for period, held in self.repeats.items():
            if held[-1][1] == old:
                held[-1][1] = self._same_until(old, period)
        new = mix(words.astype(np.uint64) + np.uint64(1))
        for level in range(n.bit_length()):
            size = 1 << level
            if level == len(self.prints):
                self.prints.append(np.empty(0, np.uint64))
            held = np.concatenate([self.prints[level], new])
            first = n - size + 1 - len(held)  # where the words of the first fingerprint start
            if size * self.times <= n:
                at = np.arange(max(size, n - size + 1 - len(new)), n - size + 1)
                blocks = (at // size - 1) * size
                same = held[at - first] == held[blocks - first]
                self._merge(blocks[same], at[same], size)
            above = np.arange(max(0, old - 2 * size + 1), n - 2 * size + 1) - first
            new = mix(held[above] * np.uint64(3) + held[above + size])
            self.prints[level] = held[-3 * size:]

    def _merge(self, blocks: np.ndarray, at: np.ndarray, size: int) -> None:
        """Add the squares of equal words at ``blocks`` and ``at`` to the runs.

        Squares inside a repeat with a period of at most ``size`` only repeat its multiples.
        """
        if not len(at):
            return
        known = np.array(sorted(r for period, held in self.repeats.items() if period <= size for r in held)).reshape(-1, 2)
        if len(known):
            reach = np.append(0, np.maximum.accumulate(known[:, 1]))
            new = reach[np.searchsorted(known[:, 0], blocks, "right")] < at + size
            blocks, at = blocks[new], at[new]
        for place, period in zip(at.tolist(), (at - blocks).tolist()):
            held = self.repeats.get(period)
            if held and place + size <= held[-1][1]:
                continue
            end = self._same_until(place, period)
            if end >= place + size:
                self.repeats.setdefault(period, []).append([self._same_since(place, period) - period, end])

    def _same_until(self, at: int, period: int) -> int:
        """The first place from ``at`` on whose word is not the one a period before."""
        step = 16
        while at < len(self.words):
            end = min(at + step, len(self.words))
            other = np.flatnonzero(self.words[at:end] != self.words[at - period:end - period])
            if len(other):
                return at + int(other[0])
            at, step = end, step * 2
        return at

    def _same_since(self, at: int, period: int) -> int:
        """The first place from which all words up to ``at`` are those a period before."""
        step = 16
        while at > period:
            start = max(at - step, period)
            other = np.flatnonzero(self.words[start:at] != self.words[start - period:at - period])
            if len(other):
                return start + int(other[-1]) + 1
            at, step = start, step * 2
        return at

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and period of the runs so far, by start, then period."""
        smallest = {(start, end): period for period in sorted(self.repeats, reverse=True)
                    for start, end in self.repeats[period] if end - start >= max(self.least, self.times * period)}
        return sorted((start, end - start, period) for (start, end), period in smallest.items())


def _portions(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some at a time."""
    at = 0
    while at < len(data):
        gap = _SPACE.search(data, at + PORTION)
        end = gap.start() if gap else len(data)
        yield data[at:end].split()
        at = end


def text_runs(text: str | None, least: int = 6, times: int = 4) -> tuple[int, list[tuple[int, int, int]], str]:
    """Number of words, runs, and the words left when each run keeps its first period only, joined by spaces."""
    data = (text or "").encode()
    numbers: dict[bytes, int] = {}
    catcher = SquareCatcher(least, times)
    for words in _portions(data):
        catcher.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
    runs, kept = catcher.runs(), np.ones(len(catcher.words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    if runs:
        names = list(numbers)
        return len(kept), runs, b" ".join([names[i] for i in catcher.words[kept].tolist()]).decode()
    return len(kept), runs, b" ".join([w for words in _portions(data) for w in words]).decode()


def _found(least: int, times: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                n, runs, left = zip(*(text_runs(t.as_py(), least, times) for t in part.column("text")))
                runs = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(runs, _RUNS),
                     pa.array(left, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])
    return run


def find_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """Runs in the words of all ``docs`` (doc_id, text), one row for each of theirs.

    A run is a stretch of at least ``least`` words and ``times`` times its smallest period in
    which words a period apart are equal, and which the words beside it don't continue. Words
    are what stands between ASCII white space. Returns doc_id, n_words, runs (start, length,
    period, counted in words) and collapsed, the text without the words of a run after its
    first period. NULL and empty texts have no words; repeated rows are searched each; other
    columns are left out.
    """
    if times < 3:
        raise ValueError("runs repeat three times or more")
    return docs.select("doc_id", "text").mapInArrow(
        _found(least, times),
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
