"""Token files: the ids of a corpus in document order, entropy-coded with static range ANS.

A token file is a Parquet folder of sections. A section holds whole documents, about four
million ids, and one frequency table that all its blocks share. Blocks are coded apart from
each other; in a block, ids go round robin to interleaved lanes, each a coder of its own.
At every checkpoint the file keeps the lanes' states and the place in the block's words, so
a reader starts at all checkpoints of a section at once, and a checksum guards each block.

``parts.parquet`` beside the sections says how many ids precede each part of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.llm.tokens import encoder

SECTION_IDS = 1 << 22
BLOCK_IDS = 1 << 16
LANES = 32
CHECKPOINTS = 4
SCALE = 20  # frequencies of a table add up to 2**SCALE
LOW = np.uint64(1 << 31)  # a lane's state stays at or above this
WORD = np.uint64(32)

SECTION_SCHEMA = ("part int, section int, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, "
                  "symbols binary, frequencies binary, states binary, places binary, words binary, checksums binary")


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that occur, and frequencies of at least 1 that add up to ``2**SCALE``."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    free = (1 << SCALE) - len(symbols)
    frequencies = counts * free // counts.sum() + 1
    frequencies[counts.argmax()] += (1 << SCALE) - frequencies.sum()
    return symbols.astype(np.uint32), frequencies.astype(np.uint32)


def encode_section(ids: np.ndarray) -> dict[str, bytes]:
    """Code ``ids`` (at least one) as blocks of equal length; the last is filled up with the commonest id."""
    symbols, frequencies = frequency_table(ids)
    blocks = -(-len(ids) // BLOCK_IDS)
    steps = -(-len(ids) // (blocks * LANES * CHECKPOINTS)) * CHECKPOINTS
    coded = np.full(blocks * steps * LANES, frequencies.argmax(), np.int64)
    place = np.zeros(int(symbols[-1]) + 1, np.int64)
    place[symbols] = np.arange(len(symbols))
    coded[:len(ids)] = place[ids]
    coded = coded.reshape(blocks, steps, LANES)
    size = frequencies.astype(np.uint64)
    below = np.cumsum(size) - size
    most = size << np.uint64(63 - SCALE)  # a state at or above this gives a word away first
    state = np.full((blocks, LANES), LOW, np.uint64)
    words = np.empty((steps, blocks, LANES), np.uint32)
    given = np.empty((steps, blocks, LANES), bool)
    states = np.empty((blocks, CHECKPOINTS, LANES), np.uint64)
    for step in range(steps - 1, -1, -1):
        symbol = coded[:, step]
        full = state >= most[symbol]
        given[step], words[step] = full, state
        state = np.where(full, state >> WORD, state)
        own = size[symbol]
        whole = state // own
        state = (whole << np.uint64(SCALE)) + (state - whole * own) + below[symbol]
        if step % (steps // CHECKPOINTS) == 0:
            states[:, step // (steps // CHECKPOINTS)] = state
    given, words = given.transpose(1, 0, 2), words.transpose(1, 0, 2)
    per_stretch = given.reshape(blocks * CHECKPOINTS, -1).sum(axis=1)
    places = np.cumsum(per_stretch) - per_stretch
    whole = symbols[coded]
    return {"symbols": zlib.compress(symbols.tobytes()), "frequencies": zlib.compress(frequencies.tobytes()),
            "states": states.tobytes(), "places": places.astype(np.int64).tobytes(), "words": words[given].tobytes(),
            "checksums": np.array([zlib.crc32(block) for block in whole], np.uint32).tobytes()}


def decode_section(row: dict, n_ids: int) -> np.ndarray:
    """The ids of a section; raises ``ValueError`` if a block does not match its checksum."""
    symbols = np.frombuffer(zlib.decompress(row["symbols"]), np.uint32)
    size = np.frombuffer(zlib.decompress(row["frequencies"]), np.uint32).astype(np.uint64)
    below = np.cumsum(size) - size
    slots = np.repeat(np.arange(len(size), dtype=np.uint32), size.astype(np.int64))
    state = np.frombuffer(row["states"], np.uint64).reshape(-1, LANES)
    place = np.frombuffer(row["places"], np.int64).copy()
    words = np.append(np.frombuffer(row["words"], np.uint32), np.uint32(0)).astype(np.uint64)
    checksums = np.frombuffer(row["checksums"], np.uint32)
    blocks = len(checksums)
    steps = -(-n_ids // (blocks * LANES * CHECKPOINTS))
    out = np.empty((len(place), steps, LANES), np.uint32)
    mask = np.uint64((1 << SCALE) - 1)
    for step in range(steps):
        slot = state & mask
        symbol = slots[slot]
        out[:, step] = symbol
        state = size[symbol] * (state >> np.uint64(SCALE)) + slot - below[symbol]
        short = state < LOW
        rank = np.cumsum(short, axis=1)
        taken = words[np.where(short, place[:, None] + rank - 1, -1)]
        state = np.where(short, (state << WORD) | taken, state)
        place += rank[:, -1]
    ids = symbols[out.reshape(blocks, -1)]
    if any(zlib.crc32(block) != own for block, own in zip(ids, checksums)):
        raise ValueError("a block of the token file does not match its checksum")
    return ids.reshape(-1)[:n_ids]


def _sections(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], coder.dtype).tobytes()
        held, doc_ids, sizes, before, section = [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            nonlocal held, doc_ids, sizes, before, section
            ids = np.frombuffer(b"".join(held), coder.dtype)
            row = {"part": part, "section": section, "first_id": before, "n_ids": len(ids), "doc_ids": doc_ids,
                   "lengths": [n // coder.dtype.itemsize for n in sizes], **encode_section(ids)}
            held, doc_ids, sizes, before, section = [], [], [], before + len(ids), section + 1
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        waiting = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coder.encode_all(batch.column("text"))):
                ids += end
                held.append(ids)
                doc_ids.append(doc_id)
                sizes.append(len(ids))
                waiting += len(ids)
                if waiting >= SECTION_IDS * coder.dtype.itemsize:
                    yield close()
                    waiting = 0
        if held:
            yield close()
    return run


_ARROW = pa.schema([("part", pa.int32()), ("section", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    *((name, pa.binary()) for name in
                      ("symbols", "frequencies", "states", "places", "words", "checksums"))])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the token files to ``path``, a new folder.

    Documents stand in ascending ``doc_id`` order (NULL first; rows that share an id in an
    order fixed by their text), each followed by ``end_id``. A NULL text is empty. Other
    columns are left out. An empty table gives files without sections.
    """
    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("_tie"))
               .repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie").drop("_tie"))
    sections = f"{path}/sections.parquet"
    ordered.mapInArrow(_sections(tokenizer, end_id), SECTION_SCHEMA).write.parquet(sections)
    spark = docs.sparkSession
    parts = spark.read.parquet(sections).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("ids_before")
                 ).write.parquet(f"{path}/parts.parquet")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_section(row, row["n_ids"]).astype("<u4")
            ends = np.cumsum(row["lengths"])
            begins = ends - row["lengths"]
            data = ids.tobytes()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([row["part"]] * len(ends), pa.int32()),
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": pa.array(begins + row["first_id"], pa.int64()),
                "ids": pa.array([data[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files: doc_id, start (ids before it), ids (little-endian uint32)."""
    parts = F.broadcast(spark.read.parquet(f"{path}/parts.parquet"))  # one row for each task that wrote
    return (spark.read.parquet(f"{path}/sections.parquet")
            .mapInArrow(_documents, "part int, doc_id long, start long, ids binary")
            .join(parts, "part").select("doc_id", (F.col("start") + F.col("ids_before")).alias("start"), "ids"))
