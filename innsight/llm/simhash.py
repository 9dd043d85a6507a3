"""SimHash near-duplicates: fingerprints of word shingles, linked through a multi-index table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from innsight.llm.components import connected_components, free_name, saved

#: First bit and width of the fingerprint's segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's shingles of ``shingle`` words, as a signed number.

    Words are cut at ASCII white space, A-Z are lower-cased, and each occurrence of a
    shingle counts. A bit is 1 if it is set in over half of the shingles' hashes. A text
    of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row").cast(pa.int64()), "doc_id": batch.column("doc_id").cast(pa.int64()),
                "fingerprint": pa.array(values, pa.int64())})
    return run


def _segment(start: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << width) - 1)


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of the distinct ``fingerprints`` at most ``distance`` bits apart.

    Of ``distance`` differing bits, some segment holds at most a third. Each fingerprint is
    in the table under every segment's value, and asks for all values within that many bits
    of its own; whole distances are then verified.
    """
    reach = distance // len(SEGMENTS)
    table, probes = [], []
    for number, (start, width) in enumerate(SEGMENTS):
        ball = [0]
        for _ in range(reach):
            ball = sorted({m ^ bit for m in ball for bit in (0, *(1 << b for b in range(width)))})
        key = _segment(start, width)
        place = lambda value: (value * len(SEGMENTS) + number).alias("place")
        table.append(place(key))
        probes.append(F.transform(F.array(*map(F.lit, ball)), lambda m: place(key.bitwiseXOR(m))))
    table = fingerprints.select(F.explode(F.array(*table)).alias("place"), F.col("fingerprint").alias("b"))
    probes = fingerprints.select(F.explode(F.flatten(F.array(*probes))).alias("place"), F.col("fingerprint").alias("a"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return probes.join(table, (probes.place == table.place) & near).select("a", "b").distinct()


def _marked(docs: DataFrame, row: Column, shingle: int) -> DataFrame:
    return saved(docs.select(row.alias("row"), "doc_id", "text")
                 .mapInArrow(_fingerprints(shingle), "row long, doc_id long, fingerprint long"), "fingerprints")


def _groups(marked: DataFrame, distance: int) -> DataFrame:
    """For each distinct fingerprint its group: root (one of its fingerprints) and component_id."""
    each = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(fingerprint_links(each.select("fingerprint"), distance))
    rooted = each.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    return rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").drop("least")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (signed) and component_id, the smallest doc_id of the group,
    for every row, repeated ones too. Texts without words, NULL among them, share fingerprint
    0. A NULL doc_id is never a group's smallest unless it has no other. Copies count once
    when fingerprints are compared, however many there are.
    """
    marked = _marked(docs, F.lit(0), shingle)
    return marked.join(_groups(marked, distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group, that of the smallest doc_id; all columns stay."""
    name = free_name(docs, "row")
    numbered = saved(docs.withColumn(name, F.monotonically_increasing_id()), "documents")
    marked = _marked(numbered, F.col(name), shingle)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    each = marked.groupBy("fingerprint").agg(F.min(order).alias("first"))  # however many copies there are
    first = each.join(_groups(marked, distance), "fingerprint").groupBy("root").agg(F.min("first")["row"].alias(name))
    return numbered.join(first, name, "left_semi").select(docs.columns)
