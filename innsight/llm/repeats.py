"""Exact repeats: removes every byte that lies in a long string found more than once.

Every string of ``LENGTH`` bytes has an anchor, the ``ANCHOR`` bytes in it with the least
hash, so equal strings have equal anchors in the same place. Strings that follow each other
and share an anchor form a run. A run whose anchor is nowhere else holds no repeat; one that
occurs twice as a whole is all repeats. Where runs are left open, one of each kind with their
anchor is laid into a text in which the anchor is a single letter, and its suffix array tells
the repeats. Anchors with very many open runs are made longer first by the bytes beside them,
which parts their runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.components import saved
from innsight.llm.suffix_groups import repeated_strings
from innsight.llm.texts import span_hashes, text_bytes

LENGTH = 200
ANCHOR = 112
LETTERS = LENGTH - ANCHOR + 1  # of a string whose anchor is one letter
PIECE = 1 << 22  # bytes of texts looked at together
BITMAPS = 4096  # of 32,768 bits each, to pass over texts and runs that are settled
ANY = -1  # stands in the bitmaps for any run of a text
MOST_HOT = 1024
SHARES = 64
SUFFIXES_AT_ONCE = 1 << 18
ROWS_AT_ONCE = 1 << 14  # open runs compared side by side
ROWS_IN_TASK = 100_000
MOST_WINDOWS = 4000  # open runs of one anchor in one suffix array; beyond that the anchor is made longer

RUN_SCHEMA = "doc long, start long, n long, anchor long, whole long"


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    """Texts long enough to hold a string: their key, a place in them, and the bytes from there.

    A text longer than a piece comes in overlapping parts, so that each string is in one.
    """
    data, starts = text_bytes(batch.column("text"))
    for key, a, b in zip(batch.column("doc").to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
        for at in range(0, b - a - LENGTH + 1, PIECE - LENGTH + 1):
            yield key, at, data[a + at:min(a + at + PIECE, b)]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    have = 1
    while have * 2 <= width:
        values, have = np.minimum(values[:-have], values[have:]), have * 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if have < width else values


def runs_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of one text: first string, number of strings, and place of their anchor."""
    n = len(data) - ANCHOR + 1
    at = np.arange(n)
    marks = span_hashes(data, at, at + ANCHOR) & ~np.uint64(PIECE * 2 - 1) | (n - at).astype(np.uint64)
    anchors = n - (_least(marks, LETTERS) & np.uint64(PIECE * 2 - 1)).astype(np.int64)  # of equals, the last
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    return first, np.diff(np.append(first, len(anchors))), anchors[first]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = []
        for key, at, data in _parts(batch):
            first, n, anchors = runs_of(data)
            held.append((np.full(len(first), key), first + at, n, span_hashes(data, anchors, anchors + ANCHOR),
                         span_hashes(data, first, first + n + LENGTH - 1)))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*held)] or [np.empty(0, np.int64)] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "start", "n", "anchor", "whole"])


def _slot(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Place of a run in the bitmaps; the same as ``_slot_column``."""
    return (doc ^ start * 40503) & (BITMAPS * 32768 - 1)


def _slot_column() -> Column:
    return F.col("doc").bitwiseXOR(F.col("start") * 40503).bitwiseAND(BITMAPS * 32768 - 1)


def _windows(bitmap):
    """Runs that the bitmap has, with the letters of their strings before and after the anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in batches:
            rows = []
            for key, at, data in _parts(batch):
                whole = int(_slot(np.int64(key), np.int64(ANY)))
                if not bits[whole >> 3] >> (whole & 7) & 1:
                    continue
                first, n, anchors = runs_of(data)
                slots = _slot(np.int64(key), first + at)
                for i in np.flatnonzero(bits[slots >> 3] >> (slots & 7) & 1).tolist():
                    a, b = int(first[i]), int(anchors[i])
                    rows.append((key, a + at, data[a:b].tobytes(), data[b + ANCHOR:a + int(n[i]) + LENGTH - 1].tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc", "start", "before", "behind"])
    return run


def _shared(anchors: np.ndarray, sides: pa.BinaryArray, backwards: bool) -> np.ndarray:
    """How many bytes next to the anchor each run has in common with some other run of its anchor."""
    cuts = np.frombuffer(sides.buffers()[1], np.int32)[sides.offset:sides.offset + len(sides) + 1].astype(np.int64)
    data = np.frombuffer(sides.buffers()[2] or b"", np.uint8)
    lengths, steps = np.diff(cuts), np.arange(LETTERS - 1)
    at = cuts[1:, None] - 1 - steps if backwards else cuts[:-1, None] + steps
    inside = steps < lengths[:, None]
    rows = np.zeros(at.shape, np.uint8)
    rows[inside] = data[at[inside]]
    order = np.lexsort((rows.view(f"S{LETTERS - 1}").ravel(), anchors))
    rows, anchors = rows[order], anchors[order]
    other = np.ones((len(rows) - 1, LETTERS), bool)
    other[:, :-1] = rows[1:] != rows[:-1]
    common = np.where(anchors[1:] == anchors[:-1], other.argmax(axis=1), 0)
    most = np.empty(len(rows), np.int64)
    most[order] = np.maximum(np.append(common, 0), np.append(0, common))
    return np.minimum(most, lengths)


def _trimmed(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Open runs (doc, start, n, anchor, before, behind) less the strings that reach past all that they share."""
    anchors, n = batch.column("anchor").to_numpy(), batch.column("n").to_numpy()
    before, behind = batch.column("before"), batch.column("behind")
    left, right = _shared(anchors, before, True), _shared(anchors, behind, False)
    lengths = np.diff(np.frombuffer(before.buffers()[1], np.int32)[before.offset:before.offset + len(before) + 1])
    spare = np.diff(np.frombuffer(behind.buffers()[1], np.int32)[behind.offset:behind.offset + len(behind) + 1]) - right
    cut = lengths - left
    n = n - cut - spare
    keep = np.flatnonzero(n > 0)
    starts = batch.column("start").to_numpy() + cut
    texts = (c.take(pa.array(keep)).to_pylist() for c in (before, behind))
    facts = (c[keep].tolist() for c in (batch.column("doc").to_numpy(), starts, n, anchors, left, right))
    for doc, start, count, anchor, a, b, x, y in zip(*facts, *texts):
        yield doc, start, count, anchor, x[len(x) - a:], y[:b]


def _letters(runs: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (n, anchor, before, behind) as one text; the starts of their strings, and whose they are.

    An anchor is a letter of its own, repeated for each byte by which it was made longer.
    """
    parts, starts, at = [], [], 0
    names: dict[int, int] = {}
    for n, anchor, before, behind in runs:
        name = names.setdefault(anchor, 257 + len(names))
        parts += [np.frombuffer(before, np.uint8).astype(np.int64) + 1,
                  np.full(n + LETTERS - 1 - len(before) - len(behind), name),
                  np.frombuffer(behind, np.uint8).astype(np.int64) + 1, [0]]
        starts.append(np.arange(at, at + n))
        at += n + LETTERS
    return np.concatenate(parts), np.concatenate(starts), np.repeat(np.arange(len(runs)), [r[0] for r in runs])


def _decide(kinds: dict[tuple, list[tuple[int, int]]]) -> pa.RecordBatch:
    """Repeated strings of open runs, neighbours joined: doc, start, n.

    ``kinds`` has the places (doc, start) of each run (n, anchor, before, behind). Two of
    a kind are enough to tell what is repeated in all of them.
    """
    runs = [kind for kind, places in kinds.items() for _ in places[:2]]
    text, starts, owner = _letters(runs)
    twice = repeated_strings(text, LETTERS, starts)
    new = twice & ~np.append(False, twice[:-1] & (owner[1:] == owner[:-1]))
    first = np.flatnonzero(new)
    offset = (starts - starts[np.searchsorted(owner, owner)])[first].tolist()
    counts = np.bincount(np.cumsum(new)[twice] - 1, minlength=len(first)).tolist()
    found: dict[int, list[tuple[int, int]]] = {}
    for run, at, n in zip(owner[first].tolist(), offset, counts):
        found.setdefault(run, []).append((at, n))
    rows, run = [], 0
    for places in kinds.values():
        rows += [(doc, start + at, n) for at, n in found.get(run, []) for doc, start in places]
        run += len(places[:2])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * 3], ["doc", "start", "n"])


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor in portions that do not part those of one anchor."""
    held, size = [], 0
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        if held and size >= ROWS_AT_ONCE:
            last = held[-1].column("anchor")[-1].as_py()
            cut = int(np.argmax(np.append(anchors, last + 1 if last < 0 else last - 1) != last))
            if cut < len(batch):
                yield pa.concat_batches([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += len(batch)
    if size:
        yield pa.concat_batches(held)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide open runs that come sorted by anchor, some whole groups at a time."""
    for portion in _whole_anchors(batches):
        kinds: dict[tuple, list[tuple[int, int]]] = {}
        size, last = 0, None
        for doc, start, *kind in _trimmed(portion):
            if size > SUFFIXES_AT_ONCE and kind[1] != last:
                yield _decide(kinds)
                kinds, size = {}, 0
            places = kinds.setdefault(tuple(kind), [])
            places.append((doc, start))
            size, last = size + (kind[0] + LETTERS if len(places) < 3 else 0), kind[1]
        if kinds:
            yield _decide(kinds)


def _longer_anchors(rows: DataFrame) -> DataFrame:
    """Open runs whose anchor takes in half of the bytes that their strings have beside it.

    A string has at least half of them before the anchor, or more than half behind it. So each
    run is dealt into two, and strings that are equal still have equal anchors.
    """
    sized = rows.withColumn("a", F.length("before")).withColumn("b", F.length("behind"))
    sized = sized.withColumn("beside", F.expr("int(a + b - n + 1)")).withColumn("half", F.expr("int(ceil(beside / 2))"))
    early = sized.where("a >= half").withColumn("m", F.expr("least(n, a - half + 1)")).selectExpr(
        "doc", "start", "m as n", "xxhash64(anchor, 0, substring(before, a - half + 1, half)) as anchor",
        "substring(before, 1, a - half) as before", "substring(behind, 1, int(b - n + m)) as behind")
    late = sized.withColumn("skip", F.expr("greatest(0, a - half + 1)")).where("skip < n").selectExpr(
        "doc", "start + skip as start", "n - skip as n", "xxhash64(anchor, 1, substring(behind, 1, beside - half + 1)) as anchor",
        "substring(before, skip + 1, a - skip) as before", "substring(behind, beside - half + 2, b) as behind")
    return early.union(late)


def _open_repeats(rows: DataFrame) -> DataFrame:
    """Repeated strings of open runs (doc, start, n, anchor, before, behind), as stretches: doc, start, n."""
    few, alike = [], []
    while True:
        crowded = saved(rows.groupBy("anchor").count().where(F.col("count") > MOST_WINDOWS).select("anchor"), "crowded")
        if crowded.isEmpty():
            break
        few.append(rows.join(crowded, "anchor", "left_anti").select(rows.columns))
        many = rows.join(crowded, "anchor", "left_semi").select(rows.columns)
        whole = F.length("before") + F.length("behind") == 0  # the anchor has become all of the string
        alike.append(many.where(whole).select("doc", "start", "n"))
        rows = saved(_longer_anchors(many.where(~whole)), "windows")
    rows = reduce(DataFrame.union, few, rows)
    tasks = max(2 * rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_IN_TASK)
    decided = rows.repartition(tasks, "anchor").sortWithinPartitions("anchor").mapInArrow(
        _suffixes, "doc long, start long, n long")
    return reduce(DataFrame.union, alike, decided)


def _with_facts(rows: DataFrame, facts: DataFrame, *key: str) -> DataFrame:
    """Join ``rows`` with ``facts``, one row with a ``count`` for each key; other rows are left out.

    Rows of a key that holds at least one in ``MOST_HOT`` of them are spread over ``SHARES`` tasks.
    """
    facts = saved(facts, "facts")
    total = facts.agg(F.sum("count")).first()[0] or 0
    hot = F.col("count") >= max(SHARES, total / MOST_HOT)
    marked = F.broadcast(facts.where(hot).select(*key, F.lit(True).alias("hot")))  # at most MOST_HOT
    share = F.when(F.col("hot"), F.pmod(F.xxhash64("doc", "start"), F.lit(SHARES)).cast("int")).otherwise(0)
    shares = F.when(hot, F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))
    spread = rows.join(marked, list(key), "left").withColumn("share", share).drop("hot")
    return spread.join(facts.withColumn("share", F.explode(shares)), [*key, "share"]).drop("share", "count")


def _settled(docs: DataFrame) -> DataFrame:
    """Runs whose anchor occurs again; ``twice`` where the whole run does, ``lead`` for one run of each kind."""
    runs = docs.mapInArrow(_runs, RUN_SCHEMA)
    near = saved(_with_facts(runs, runs.groupBy("anchor").count().where("count > 1"), "anchor"), "runs")
    place = F.struct("doc", "start")
    kinds = near.groupBy("anchor", "whole").agg(F.count("*").alias("count"), F.min(place).alias("first"))
    kinds = kinds.withColumn("twice", F.col("count") > 1)
    return saved(_with_facts(near, kinds, "anchor", "whole").withColumn("lead", F.col("first") == place).drop("first"), "runs")


def _repeats(docs: DataFrame) -> DataFrame:
    """Starts of all repeated strings, as stretches of ``n``: doc, start, n."""
    runs = _settled(docs)
    unsure = runs.where("not twice").select("anchor").distinct()
    open_ = runs.where("lead").join(unsure, "anchor", "left_semi").select("doc", "start", "n", "anchor")
    starts = F.array("start", F.lit(ANY).cast("long"))
    slot = open_.select("doc", F.explode(starts).alias("start")).select(_slot_column().alias("slot"))
    parts = slot.groupBy(F.expr("slot div 32768").alias("part")).agg(
        F.expr("bitmap_construct_agg(slot % 32768)").alias("bits")).collect()  # BITMAPS at most
    bitmap = np.zeros(BITMAPS * 4096, np.uint8)
    for row in parts:
        bitmap[row.part * 4096:(row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    windows = docs.mapInArrow(_windows(docs.sparkSession.sparkContext.broadcast(bitmap)),
                              "doc long, start long, before binary, behind binary").distinct()
    rows = saved(open_.distinct().join(windows, ["doc", "start"])
                 .select("doc", "start", "n", "anchor", "before", "behind"), "windows")
    return runs.where("twice").select("doc", "start", "n").union(_open_repeats(rows))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            data, parts, spans, at = (text or "").encode(), [], [], 0
            for row in sorted((r["start"], r["start"] + r["n"] + LENGTH - 1) for r in found or []):
                if spans and row[0] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], row[1])
                else:
                    spans.append({"start": row[0], "end": row[1]})
            for span in spans:
                parts.append(data[at:span["start"]])
                at = span["end"]
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(spans)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(kept, pa.binary()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["doc_id", "kept", "removed"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from all ``docs`` (doc_id, text) the bytes in strings of ``LENGTH`` bytes that start twice or more.

    Texts are UTF-8 bytes; strings stay within a text, overlap, and are judged on the input.
    Returns for every row doc_id, kept (the bytes left, end to end) and removed (start and
    end of each stretch taken out). Each of several repeated rows loses all its strings. NULL
    and texts shorter than a string lose nothing.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))  # equal rows share their repeats
    found = _repeats(docs.select("doc", "text")).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("found"))
    return docs.join(found, "doc", "left").select("doc_id", "text", "found").mapInArrow(
        _cut, "doc_id long, kept binary, removed array<struct<start: long, end: long>>")
