"""Benchmark decontamination: finds passages of benchmark items in documents.

An item is compared with windows of a document that have as many five-word shingles as the
item; a document with fewer is compared as a whole. Each window gets a SimHash fingerprint; a multi-index table over blocks of the items'
fingerprints returns every item within ``RADIUS`` bits, and the exact weighted similarity
of the two shingle collections decides. A window can only reach the wanted similarity if
enough of its shingles occur in the benchmark at all, so others are passed over first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from innsight.llm.ppm import Table
from innsight.llm.texts import mix, span_hashes, text_bytes, word_spans

SHINGLE = 5
BLOCKS = 8  # of 8 bits each
RADIUS = 3 * BLOCKS - 1  # of so many differing bits, some block has at most two
BALL = [v for v in range(256) if v.bit_count() <= 2]
MOST_ITEMS = 100_000  # benchmark items held by tasks at once; more take further passes
DOCS_AT_ONCE = 256
PIECE = 1 << 20  # bytes of texts hashed at once, but for longer texts

_SEPARATOR = np.ones(256, dtype=bool)
_SEPARATOR[128:] = False
for _first, _last in ("09", "az", "AZ"):
    _SEPARATOR[ord(_first):ord(_last) + 1] = False


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every five-word shingle of the texts, and where each text starts among them.

    Words are runs of letters and digits in lower case; all signs are separators.
    """
    data, starts = text_bytes(pc.utf8_lower(column))
    quote = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80)) if len(data) > 2 else []
    if len(quote):  # dashes, quotes and dots beyond ASCII
        data = data.copy()
        for k in range(3):
            data[quote + k] = 0x20
    first, end, begins = word_spans(data, starts, _SEPARATOR)
    words = span_hashes(data, first, end)
    n = np.maximum(np.diff(begins) - SHINGLE + 1, 0)
    sums = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        sums += words[k:k + len(sums)] * np.uint64(0x9E3779B97F4A7C15 * (2 * k + 1) % 2 ** 64)
    own = np.ones(len(words), bool)
    for k in range(1, SHINGLE):
        own[np.maximum(begins[1:] - k, begins[:-1])[np.diff(begins) > 0]] = False
    return mix(sums[own[:len(sums)]]), np.append(0, np.cumsum(n))


def fingerprints(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows of ``size`` shingles that start at ``first``."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return np.packbits((sums[first + size] - sums[first]) * 2 > size, axis=1, bitorder="little").view("<u8").ravel()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two shingle collections, each shingle weighted by how often it occurs."""
    kinds, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = (np.bincount(p, minlength=len(kinds)) for p in (place[:len(a)], place[len(a):]))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


class BenchmarkIndex:
    """Shingles and fingerprint blocks of benchmark items; items under five words are left out."""

    def __init__(self, items: list[tuple[int, str]], least: float):
        self.least = least
        hashes, starts = shingles(pa.array([t for _, t in items], pa.string()))
        self.known = Table(np.unique(hashes))
        self.sizes: dict[int, tuple] = {}
        by_size: dict[int, list[int]] = {}
        for i, size in enumerate(np.diff(starts).tolist()):
            if size:
                by_size.setdefault(size, []).append(i)
        for size, own in by_size.items():
            prints = np.concatenate([fingerprints(hashes[starts[i]:starts[i + 1]], np.array([0]), size) for i in own])
            self.sizes[size] = ([items[i][0] for i in own], [hashes[starts[i]:starts[i + 1]] for i in own],
                                prints, self._table(prints))

    @staticmethod
    def _table(prints: np.ndarray) -> list[list[np.ndarray]]:
        """For each block and value, the fingerprints whose block differs from it in at most two bits."""
        out = []
        for block in range(BLOCKS):
            keys = (prints >> np.uint64(8 * block)).astype(np.uint8)[:, None] ^ np.array(BALL, np.uint8)
            order = np.argsort(keys, axis=None, kind="stable")
            cuts = np.searchsorted(keys.ravel()[order], np.arange(1, 256))
            out.append(np.split((order // len(BALL)).astype(np.int32), cuts))
        return out

    def _near(self, size: int, mark: np.uint64) -> np.ndarray:
        _, _, prints, table = self.sizes[size]
        some = np.concatenate([table[b][int(mark) >> 8 * b & 255] for b in range(BLOCKS)])
        return np.unique(some[np.bitwise_count(prints[some] ^ mark) <= RADIUS])

    def find(self, column: pa.Array) -> list[dict[int, tuple[float, int, int]]]:
        """For each text, the items found in it: similarity, first shingle and number of shingles."""
        size = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(size // PIECE)) + 1).tolist(), len(column)]
        return [found for a, b in zip(cuts, cuts[1:]) for found in self._find(column.slice(a, b - a))]

    def _find(self, column: pa.Array) -> list[dict[int, tuple[float, int, int]]]:
        hashes, starts = shingles(column)
        found: list[dict] = [{} for _ in range(len(column))]
        if not len(hashes) or not self.sizes:
            return found
        hit = np.append(0, np.cumsum(self.known.find(hashes) >= 0))
        least = int(np.ceil(min(self.sizes) * self.least))
        docs = np.flatnonzero(hit[starts[1:]] - hit[starts[:-1]] >= least)
        for at in range(0, len(docs), DOCS_AT_ONCE):
            self._find_in(docs[at:at + DOCS_AT_ONCE], hashes, starts, found)
        return found

    def _find_in(self, docs: np.ndarray, all_hashes: np.ndarray, starts: np.ndarray, found: list[dict]) -> None:
        hashes = np.concatenate([all_hashes[starts[d]:starts[d + 1]] for d in docs])
        sizes = starts[docs + 1] - starts[docs]
        owner, begins = np.repeat(np.arange(len(docs)), sizes), np.cumsum(sizes) - sizes
        hit = np.append(0, np.cumsum(self.known.find(hashes) >= 0))
        sums = np.append(np.uint64(0), np.cumsum(mix(hashes)))
        known = hit[begins + sizes] - hit[begins]
        for size, (ids, items, _, _) in self.sizes.items():
            for doc in np.flatnonzero((sizes < size) & (known >= size * self.least)):
                whole = hashes[begins[doc]:begins[doc] + sizes[doc]]
                for i in self._near(size, fingerprints(whole, np.array([0]), len(whole))[0]):
                    score = similarity(whole, items[i])
                    if score >= self.least and score > found[docs[doc]].get(ids[i], (0,))[0]:
                        found[docs[doc]][ids[i]] = (score, 0, len(whole))
            first = np.arange(len(hashes) - size + 1)
            first = first[hit[first + size] - hit[first] >= size * self.least]
            first = first[owner[first] == owner[first + size - 1]]
            if not len(first):
                continue
            _, one, same = np.unique(sums[first + size] - sums[first], return_index=True, return_inverse=True)
            alike = []
            for place, mark in zip(first[one], fingerprints(hashes, first[one], size)):
                window = hashes[place:place + size]
                scores = [(similarity(window, items[i]), ids[i]) for i in self._near(size, mark)]
                alike.append([(s, i) for s, i in scores if s >= self.least])
            for place, kind in zip(first.tolist(), same.tolist()):
                for score, item in alike[kind]:
                    doc = owner[place]
                    best = found[docs[doc]]
                    if item not in best or best[item][0] < score:
                        best[item] = (score, place - int(begins[doc]), size)


def _indexes(benchmark: DataFrame, least: float) -> Iterator:
    """Broadcast indexes of all items, ``MOST_ITEMS`` in each."""
    rows = benchmark.select("item_id", "text").where("text is not null").toLocalIterator()
    while block := [tuple(r) for r in islice(rows, MOST_ITEMS)]:
        yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkIndex(block, least))


def _passages(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = index.value.find(batch.column("text"))
            rows = [(doc, item, *best) for doc, items in zip(batch.column("doc_id").to_pylist(), found)
                    for item, best in items.items()]
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            names = ("doc_id", "item_id", "similarity", "first_word", "n_shingles")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
    return run


def _clean(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not items for items in index.value.find(batch.column("text"))], pa.bool_()))
    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Items of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text) with at least ``least`` similarity.

    One row for each document and item found in it: doc_id, item_id, similarity, first_word
    and n_shingles of the best window. Clean documents, NULL and empty texts have no row;
    repeated rows have one each. Items without five words are never found.
    """
    schema = "doc_id long, item_id long, similarity double, first_word long, n_shingles long"
    out = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, least):
        out = out.union(docs.select("doc_id", "text").mapInArrow(_passages(index), schema))
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text holds an item of ``benchmark``; all columns stay."""
    for index in _indexes(benchmark, least):
        docs = docs.mapInArrow(_clean(index), docs.schema)
    return docs
