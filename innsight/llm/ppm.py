"""Language-model scores: prediction by partial matching over bytes, beside word frequencies.

The model is a trie of byte contexts up to five bytes long with the counts of what follows
each. A byte is predicted from its longest known context; where that has never seen the
byte, the model escapes to the next shorter one, in which bytes already ruled out no longer
count (symbol exclusion). The code length of a text is the sum over its bytes and its end.

Counts cover all training texts and every string of bytes in them. The chance of a byte
depends only on the five before it, so a table holds the chance of each string of six bytes
that occurs in any text. Tasks look up the frequent ones; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.components import saved
from innsight.llm.texts import count_words, mix

ORDER = 5
SHORT = 2  # contexts up to this length are known to every task; there are few
MOST_STRINGS = 1 << 20  # so many of the most frequent strings are looked up in tasks at most
MOST_FREQUENT = 1 << 17  # words that hold at least one in this many tokens are looked up in tasks
END = b"\xff"  # never part of UTF-8; ends a text and stands for what precedes it
CHUNK = 1 << 19
COUNTED_BYTES = 1 << 23  # of text taken at once: many when strings are counted, so that few come twice,
SCORED_BYTES = 1 << 20  # and few when they are looked up, beside the large table of chances


class Table:
    """Whole-number keys to row numbers, for arrays of keys at once (open addressing)."""

    def __init__(self, keys: np.ndarray):
        self.mask = np.uint64((1 << max(4, int(4 * len(keys)).bit_length())) - 1)
        self.keys = np.full(int(self.mask) + 1, ~np.uint64(0))
        self.rows = np.full(int(self.mask) + 1, -1, np.int32)
        left, slots = np.arange(len(keys)), mix(keys) & self.mask
        while len(left):
            free = np.flatnonzero(self.rows[slots] < 0)
            _, first = np.unique(slots[free], return_index=True)
            now = free[first]
            self.keys[slots[now]], self.rows[slots[now]] = keys[left[now]], left[now]
            rest = np.ones(len(left), bool)
            rest[now] = False
            left, slots = left[rest], (slots[rest] + np.uint64(1)) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row number of each key, -1 where there is none."""
        found = np.full(len(keys), -1, np.int32)
        at, slots = slice(None), mix(keys) & self.mask
        while len(keys):
            held, rows = self.keys[slots], self.rows[slots]
            hit = held == keys
            found[at] = np.where(hit, rows, -1)
            more = np.flatnonzero(~hit & (rows >= 0))
            at = more if isinstance(at, slice) else at[more]
            keys, slots = keys[more], (slots[more] + np.uint64(1)) & self.mask
        return found


def windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The last ``length`` bytes at every byte and end of ``texts`` as a number, the latest byte lowest.

    Also returns where each text starts among them.
    """
    pad = END * (length - 1)
    data = np.frombuffer(b"".join(x for t in texts for x in (pad, t, END)), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    keys = np.zeros(len(data), np.uint64)
    for back in range(length):
        keys[back:] |= data[:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    own = np.ones(len(data), bool)
    begins = np.cumsum(sizes + length - 1) - sizes - length + 1
    own[(begins[:, None] + np.arange(length - 1)).ravel()] = False
    return keys[own], np.cumsum(sizes) - sizes


class Level(NamedTuple):
    """Contexts of one length and the bytes that follow them."""

    contexts: Table
    strings: Table  # context and following byte
    seen: np.ndarray  # log10 chance of each string's byte in its context
    count: np.ndarray  # log10 count of each string
    escape: np.ndarray  # log10 chance to escape from each context
    rest: np.ndarray  # log10 weight left in the next shorter context after an escape from each
    rest_escape: np.ndarray  # log10 chance to escape from that one too


def _log(x: np.ndarray) -> np.ndarray:
    return np.log10(np.maximum(x, 1e-300))


class ContextTrie:
    """The trained model; ``levels[k]`` has the contexts of k bytes."""

    def __init__(self, rows: dict[int, tuple[np.ndarray, np.ndarray]]):
        """``rows``: by context length, the strings (context and byte) and their counts."""
        self.levels: list[Level] = []
        shorter = None
        for order in range(ORDER + 1):
            strings, counts = rows.get(order, (np.empty(0, np.uint64), np.empty(0)))
            contexts, owner = np.unique(strings >> np.uint64(8), return_inverse=True)
            kinds = np.bincount(owner, minlength=len(contexts)).astype(float)
            total = np.bincount(owner, counts, len(contexts))
            table = Table(strings)
            rest = rest_escape = np.zeros(len(contexts))
            if order:
                mask = np.uint64((1 << 8 * order) - 1)
                above = shorter["contexts"].find(contexts & (mask >> np.uint64(8)))
                out = np.bincount(owner, shorter["counts"][shorter["strings"].find(strings & mask)], len(contexts))
                unseen = shorter["kinds"][above] - kinds
                left = shorter["total"][above] - out + unseen
                rest = _log(left)
                rest_escape = np.where(left > 0, _log(unseen) - rest, 0)
            shorter = {"contexts": Table(contexts), "strings": table, "counts": counts, "total": total, "kinds": kinds}
            self.levels.append(Level(
                shorter["contexts"], table, _log(counts) - _log(total + kinds)[owner], _log(counts),
                _log(kinds) - _log(total + kinds), rest, rest_escape))
        self.unknown = -np.log10(256 - len(rows[0][0]) if 0 in rows and len(rows[0][0]) < 256 else 256)

    def log10_chances(self, keys: np.ndarray) -> np.ndarray:
        """log10 chance of the latest byte of each window of ``ORDER + 1`` bytes, given the others."""
        out = np.zeros(len(keys))
        left, before = np.arange(len(keys)), np.full(len(keys), -1)
        for order in range(ORDER, -1, -1):
            level, own = self.levels[order], keys & np.uint64((1 << 8 * (order + 1)) - 1)
            row = level.strings.find(own)
            hit, fresh = row >= 0, before < 0
            longer = self.levels[order + 1] if order < ORDER else None
            now = hit & fresh
            out[left[now]] += level.seen[row[now]]
            if longer:
                now = hit & ~fresh
                out[left[now]] += level.count[row[now]] - longer.rest[before[now]]
            left, keys, own, before, fresh = (x[~hit] for x in (left, keys, own, before, fresh))
            node = level.contexts.find(own >> np.uint64(8))
            now = fresh & (node >= 0)
            out[left[now]] += level.escape[node[now]]
            if longer:
                out[left[~fresh]] += longer.rest_escape[before[~fresh]]
            before = node
        out[left] += self.unknown
        return out


def suffix_counts(strings: np.ndarray, counts: np.ndarray, orders: range) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By context length, the distinct ends of ``strings`` (context and byte) and their counts."""
    out = {}
    for order in orders:
        ends, place = np.unique(strings & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
        out[order] = ends, np.bincount(place, counts, len(ends))
    return out


def _batches(texts: list[str | None], most: int) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 in runs that end with the text that takes them past ``most`` bytes, each with the number of its first text."""
    at, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text or "").encode())
        size += len(held[-1])
        if size > most:
            yield at, held
            at, held, size = i + 1, [], 0
    if held:
        yield at, held


def _string_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for held_out in (False, True):
            own = batch.filter(pc.equal(batch.column("held_out"), held_out))
            for _, texts in _batches(own.column("text").to_pylist(), COUNTED_BYTES):
                keys, counts = np.unique(windows(texts, ORDER + 1)[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"string": pa.array(keys.astype(np.int64)), "n": pa.array(counts),
                                                  "learnt": pa.array(counts * (not held_out))})


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Columns of ``batches`` in large runs; strings with the same three bytes before the last stay together."""
    held, size, enough = [], 0, CHUNK
    for batch in batches:
        held.append([batch.column(c).to_numpy() for c in ("string", "n", "learnt")])
        size += len(batch)
        if size >= enough:
            whole = [np.concatenate(c) for c in zip(*held)]
            middle = whole[0] & _MIDDLE
            cut = int(np.searchsorted(middle, middle[-1]))
            if cut:
                yield tuple(c[:cut] for c in whole)
            held, size = [[c[cut:] for c in whole]], size - cut
            enough = max(CHUNK, 2 * size)
    if size:
        yield tuple(np.concatenate(c) for c in zip(*held))


def _chances(short):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strings, n, learnt in _groups(batches):
            keys, known = strings.astype(np.uint64), learnt > 0
            trie = ContextTrie(short.value | suffix_counts(keys[known], learnt[known], range(SHORT + 1, ORDER + 1)))
            yield pa.RecordBatch.from_pydict({"string": pa.array(strings), "n": pa.array(n),
                                              "chance": pa.array(trie.log10_chances(keys))})
    return run


_MIDDLE = (1 << 8 * (SHORT + 2)) - (1 << 8)


def string_chances(docs: DataFrame) -> DataFrame:
    """Every string of ``ORDER + 1`` bytes in ``docs`` (text, held_out): string, n and chance.

    ``n`` counts it in all texts; ``chance`` is the log10 chance of its last byte after the
    others, learnt from the rows that are not held out; without any it is uniform. All
    contexts of more than ``SHORT`` bytes that a chance depends on end in the same bytes, so
    they meet in one task.
    """
    strings = saved(docs.select("text", "held_out").mapInArrow(_string_counts, "string long, n long, learnt long")
                    .groupBy("string").agg(F.sum("n").alias("n"), F.sum("learnt").alias("learnt")), "strings")
    ends = (strings.where("learnt > 0").groupBy(F.col("string").bitwiseAND((1 << 8 * (SHORT + 1)) - 1).alias("string"))
            .agg(F.sum("learnt").alias("n")).toArrow())
    short = suffix_counts(ends.column("string").to_numpy().astype(np.uint64), ends.column("n").to_numpy(), range(SHORT + 1))
    middle = F.col("string").bitwiseAND(_MIDDLE)
    return saved(strings.repartition(middle).sortWithinPartitions(middle).mapInArrow(
        _chances(docs.sparkSession.sparkContext.broadcast(short)), "string long, n long, chance double"), "chances")


def _frequent(chances: DataFrame) -> Column:
    """Condition for the most frequent strings, ``MOST_STRINGS`` at most."""
    step = F.floor(F.log2("n") * 4)
    held, least = 0, 4 * 64
    for row in chances.groupBy(step.alias("step")).agg(F.count("*").alias("strings")).orderBy(F.desc("step")).collect():
        held += row.strings
        if held > MOST_STRINGS:
            break
        least = row.step
    return step >= least


def _scored(chances, frequent, end_count: int):
    """Sums over the strings and words that ``chances`` and ``frequent`` have; the others are returned."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (keys, logs_of), known = chances.value, frequent.value
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            texts = batch.column("text").to_pylist()
            ids, train = batch.column("doc_id").cast(pa.int64()), batch.column("held_out")
            for at, part in _batches(texts, SCORED_BYTES):
                sums, counts, rare = [], [], []
                for text in part:
                    words = text.lower().split()
                    logs = list(map(known.get, words))
                    rest = [w for w, x in zip(words, logs) if x is None] if None in logs else []
                    sums.append(sum(filter(None, logs)) + np.log10(end_count + 0.5))
                    counts.append(len(words))
                    rare.append(rest)
                strings, starts = windows(part, ORDER + 1)
                place = keys.find(strings)
                missed = np.flatnonzero(place < 0)
                cuts = np.searchsorted(missed, np.append(starts, len(strings))).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array(range(row, row + len(part)), pa.int64()), "doc_id": ids[at:at + len(part)],
                    "held_out": train[at:at + len(part)], "n_words": pa.array(counts, pa.int64()),
                    "logs": pa.array(sums, pa.float64()), "rare": pa.array(rare, pa.list_(pa.binary())),
                    "strings": pa.ListArray.from_arrays(cuts, strings[missed].astype(np.int64)),
                    "score": pa.array(np.add.reduceat(np.where(place < 0, 0, logs_of[place]), starts), pa.float64())})
                row += len(part)
    return run


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all ``docs`` (doc_id, text) by models of the rows where ``held_out`` is not true.

    Returns for each row doc_id, held_out, n_tokens (words and one end), n_known (tokens that
    training texts have), train_tokens, base_score (log10 probability of lower-cased words,
    each count raised by a half) and score (log10 probability of the text by the context
    trie). A NULL text is empty: one end. Repeated rows are learnt and scored each. Words and
    strings too rare to be looked up inside tasks are joined with their counts and chances.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    chances = string_chances(docs)
    often = _frequent(chances)
    known = chances.where(often).toArrow()
    looked_up = spark.sparkContext.broadcast((Table(known.column("string").to_numpy().astype(np.uint64)),
                                              np.append(known.column("chance").to_numpy(), 0.0)))
    counts = saved(count_words(training), "words")
    ends = training.count()
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = total + ends, kinds + (ends > 0)
    common = F.col("n") >= max(2, total / MOST_FREQUENT)
    held = counts.where(common).toArrow()  # at most MOST_FREQUENT words
    logs = np.log10(held.column("n").to_numpy() + 0.5).tolist()
    frequent = spark.sparkContext.broadcast(dict(zip(held.column("word").to_pylist(), logs)))
    scored = saved(docs.mapInArrow(_scored(looked_up, frequent, ends),
                                   "row long, doc_id long, held_out boolean, n_words long, logs double, "
                                   "rare array<binary>, strings array<long>, score double"), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.where(~common), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
                                F.count(F.when(F.col("n").isNull(), 1)).alias("unknown")))
    others = (scored.select("row", F.explode("strings").alias("string")).join(chances.where(~often), "string")
              .groupBy("row").agg(F.sum("chance").alias("other_chances")))
    n_tokens = F.col("n_words") + 1
    unknown = F.coalesce("unknown", F.lit(0)) + F.lit(0 if ends else 1)
    weight = float(np.log10(total + 0.5 * (kinds + 1)))
    return scored.drop("rare", "strings").join(rare, "row", "left").join(others, "row", "left").select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"), (n_tokens - unknown).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - n_tokens * F.lit(weight)).alias("base_score"),
        (F.col("score") + F.coalesce("other_chances", F.lit(0.0))).alias("score"))
