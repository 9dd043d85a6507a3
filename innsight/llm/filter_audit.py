"""What each filter of a corpus removes, in every order in which the filters can be applied.

For each part of the corpus and range of ids there is a sorted list of the ids that fail each
filter. One merge of the lists tells how many ids are in exactly which of them; where only one
list goes on, the merge leaps to where the next one continues. Unions and differences of any
filters are sums of these sizes, so no order is tried out on the documents.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BITS = 16  # ids that differ in these low bits only share lists
NO_ID = -(1 << 63)


def posting_lists(verdicts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Sorted ids for which each column in ``names`` is true, by part and range of ids: part, ids (all of them), and a list for each name.

    ``verdicts`` has doc_id, part and the named columns. A list holds at most 65,536 ids however
    large the part is. Rows of a part that share an id are one document, for which a column is
    true if it is in any of them; so are rows without an id. A NULL verdict is false.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    ids = lambda c: F.sort_array(F.collect_set(c))
    return verdicts.groupBy(F.coalesce("part", F.lit("")).alias("part"), F.shiftright(doc, RANGE_BITS).alias("range")).agg(
        ids(doc).alias("ids"), *(ids(F.when(F.col(n), doc)).alias(n) for n in names)).drop("range")


def _leap(ids: list[int], at: int, bound: int) -> int:
    """The first place from ``at`` on whose id is ``bound`` or more, looked for in growing steps."""
    step = 1
    while at + step < len(ids) and ids[at + step] < bound:
        step *= 2
    return bisect_left(ids, bound, at + step // 2, min(at + step, len(ids)))


def overlaps(lists: Sequence[list[int]]) -> Counter[int]:
    """How many ids are in exactly which of the sorted ``lists``: bit i of a key stands for list i."""
    sizes: Counter[int] = Counter()
    left = {i: 0 for i, ids in enumerate(lists) if ids}
    while left:
        heads = {i: lists[i][at] for i, at in left.items()}
        least = min(heads.values())
        first = [i for i, head in heads.items() if head == least]
        if len(first) == 1:
            i, others = first[0], [head for head in heads.values() if head != least]
            end = _leap(lists[i], left[i], min(others)) if others else len(lists[i])
            sizes[1 << i] += end - left[i]
            left[i] = end
        else:
            sizes[sum(1 << i for i in first)] += 1
            for i in first:
                left[i] += 1
        for i in first:
            if left[i] == len(lists[i]):
                del left[i]
    return sizes


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for part, ids, *lists in zip(*(c.to_pylist() for c in batch.columns)):
            sizes = overlaps(lists)
            sizes[0] = len(ids) - sizes.total()
            rows += [(part, failed, n) for failed, n in sizes.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "failed", "n"), r)) for r in rows],
                                         pa.schema([("part", pa.string()), ("failed", pa.int64()), ("n", pa.int64())]))


def order_effects(sizes: dict[int, int], filters: Sequence[str], watched: Sequence[str]) -> Iterator[dict]:
    """The effects of all orders, from the number of documents by exactly what they fail; bits after those of the filters are ``watched``."""
    every = (1 << len(filters)) - 1
    orders = math.factorial(len(filters))
    count = lambda holds: sum(n for failed, n in sizes.items() if holds(failed))
    effects = {}
    for i, bit in ((i, 1 << i) for i in range(len(filters))):
        alone = {"unique_fails": count(lambda f: f & every == bit),
                 "shapley": sum(n * orders // (f & every).bit_count() for f, n in sizes.items() if f & bit)}
        for before in range(every + 1):
            if not before & bit:
                removed = lambda f: f & bit and not f & before
                lost = {f"{name}_lost": count(lambda f: removed(f) and f >> len(filters) + k & 1) for k, name in enumerate(watched)}
                effects[before, i] = {"kept": count(lambda f: not f & (before | bit)), "removed": count(removed),
                                      "redundant": count(lambda f: f & bit and f & before), **alone, **lost}
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            yield {"filter_order": "".join(filters[k] for k in order), "step": step, **effects[before, i]}
            before |= 1 << i


def audit_filters(verdicts: DataFrame, filters: Sequence[str], watched: Sequence[str] = ()) -> DataFrame:
    """Effects of ``filters``, applied one after another in every order, on each part of a corpus.

    ``verdicts`` (doc_id, part, and a boolean column for each filter, true where a document
    fails it, and for each kind of documents to watch) is read as in ``posting_lists``. One row for each part, order and
    step: part, filter_order (names joined), step (from 1), and numbers of documents: kept after the step,
    removed by it, redundant (they fail its filter and are gone already), unique_fails (they
    fail no other filter), shapley (removed by this filter, summed over all orders), and
    ``<name>_lost`` (removed and watched). Orders grow with the factorial of the number of filters; a
    NULL part is empty text; no documents give no rows.
    """
    counts = ("kept", "removed", "redundant", "unique_fails", *(f"{name}_lost" for name in watched), "shapley")
    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *((c, pa.int64()) for c in counts)])

    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = {s["failed"]: s["n"] for s in row["sizes"]}
                yield pa.RecordBatch.from_pylist([{"part": row["part"], **e} for e in order_effects(sizes, filters, watched)], schema)

    sizes = posting_lists(verdicts, [*filters, *watched]).mapInArrow(_sizes, "part string, failed long, n long")
    sizes = sizes.groupBy("part", "failed").agg(F.sum("n").alias("n"))
    return sizes.groupBy("part").agg(F.collect_list(F.struct("failed", "n")).alias("sizes")).mapInArrow(
        effects, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts))
