"""Packs documents into training sequences along a space-filling curve.

Each document becomes a vector: the sum of pseudo-random directions hashed from its token
ids. A Hilbert curve through the space of these vectors puts similar documents next to each
other; documents are sorted by their place on it and laid end to end into sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.texts import mix
from innsight.llm.tokens import encoder
from innsight.session import run_folder

DIMENSIONS = 4
BITS = 12  # of each dimension's coordinate

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")


def directions(size: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """A fixed pseudo-random direction for each token id, every coordinate from -1 to 1."""
    cells = np.arange(1, size * dimensions + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mix(cells) >> np.uint64(40)).astype(np.float64) / (1 << 23) - 1).reshape(size, dimensions)


def coordinates(vector: np.ndarray, n: int) -> np.ndarray:
    """A document's sum of ``n`` directions as whole numbers of ``BITS`` bits.

    The mean direction shrinks as documents grow; its scale by the root of ``n`` keeps
    the numbers spread out. A document without ids stands in the middle.
    """
    spread = np.tanh(vector / (np.sqrt(max(n, 1)) * 2))
    return np.minimum(((spread + 1) * (1 << (BITS - 1))).astype(np.int64), (1 << BITS) - 1)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point (rows of whole coordinates of ``bits`` bits) on the Hilbert curve.

    Skilling's transform: undo the curve's rotations from the highest bit down, then turn
    the Gray code into a number. The result has dimensions x bits bits, at most 63.
    """
    x = points.T.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit = 1 << level
        for axis in range(n):
            turned = (x[axis] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & (bit - 1))
            x[0] ^= np.where(turned, bit - 1, swap)
            x[axis] ^= swap
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(n):
            key = (key << 1) | ((x[axis] >> level) & 1)
    return key


def _keyed(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        toward = directions(len(coder.spaced))
        end = np.array([end_id], coder.dtype).tobytes()
        for batch in batches:
            held = coder.encode_all(batch.column("text"))
            points = np.zeros((len(held), DIMENSIONS), np.int64)
            for i, ids in enumerate(held):
                numbers = np.frombuffer(ids, coder.dtype)
                points[i] = coordinates(toward[numbers].sum(axis=0), len(numbers))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "curve": pa.array(hilbert_keys(points), pa.int64()),
                "ids": pa.array([ids + end for ids in held], pa.binary())})
    return run


def tail_lengths(n: int) -> list[int]:
    """``n`` ids as sequences whose lengths are powers of two, longest first, so that none needs padding."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def _packed(dtype: str, most: int):
    width = np.dtype(dtype).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        ready: list[tuple] = []  # pieces of the sequence that is being filled
        used = 0

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [()] * 7
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            done = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                total, at = len(ids) // width, 0
                while at < total:
                    n = min(most - used, total - at)
                    wide = np.frombuffer(ids, dtype, n, at * width).astype("<u4").tobytes()
                    ready.append((doc_id, at, n, wide, total, sequence, used))
                    at, used = at + n, used + n
                    if used == most:
                        done += ready
                        ready, used, sequence = [], 0, sequence + 1
            yield table(done)
        lengths, last, left = tail_lengths(used), [], 0
        for doc_id, start, n, ids, total, _, _ in ready:
            at = 0
            while at < n:
                m = min(lengths[0] - left, n - at)
                last.append((doc_id, start + at, m, ids[4 * at:4 * (at + m)], total, sequence, left))
                at, left = at + m, left + m
                if left == lengths[0]:
                    lengths, left, sequence = lengths[1:], 0, sequence + 1
        yield table(last)
    return run


def pack(docs: DataFrame, tokenizer: str, most: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack every text of ``docs`` (doc_id, text) into sequences of at most ``most`` ids.

    Each document is its token ids and ``end_id``, laid after its neighbour on the curve and
    cut where a sequence is full, so that full sequences hold ``most`` ids. What is left at
    the end of each stretch of the curve goes to sequences whose lengths are powers of two.
    One row per piece: doc_id, start (its document's ids before it), length, ids
    (little-endian uint32), doc_tokens, sequence_id, offset in the sequence. A NULL text
    is empty and gives one piece, ``end_id``; repeated rows are packed each; other columns
    are left out. Token ids are kept in the shared folder while the curve is cut.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "packing")
    docs.select("doc_id", "text").mapInArrow(
        _keyed(tokenizer, end_id), "doc_id long, curve long, ids binary"
    ).write.option("compression", "zstd").parquet(path)
    dtype = encoder(tokenizer).dtype.str
    return (spark.read.parquet(path).withColumn("_tie", F.xxhash64("ids"))
            .repartitionByRange("curve", "doc_id", "_tie").sortWithinPartitions("curve", "doc_id", "_tie")
            .select("doc_id", "ids").mapInArrow(_packed(dtype, most), PIECE_SCHEMA))

