"""Named jobs over the document and page tables; each takes the session and the tables' folder."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import (
    chat, decontamination, filter_audit, packing, ppm, quality, repeats, runs, secrets, simhash, token_files, toxicity, url_templates,
)
from innsight.llm.components import saved
from innsight.session import run_folder
from innsight.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids_crc32() -> Column:
    return F.crc32("ids").alias("ids_crc32")


def token_output(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as entropy-coded token files and list them as read back."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer_file())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), _ids_crc32())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens, similar documents together."""
    pieces = packing.pack(read_table(spark, root, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", _ids_crc32(), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of all documents, and whether the quality rules keep each."""
    judged = quality.measure_and_judge(read_table(spark, root, "documents"), language="lang")
    return judged.select(
        "doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (F.size("quality.base_failures") > 0).alias("base_failed"), quality.passes().alias("kept"),
        F.concat("quality.base_failures", "quality.failures").alias("failures"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all documents."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of all documents; one fifth, drawn by doc_id, is kept out of training."""
    return ppm.score(read_table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in all documents: counts by kind, a digest of the pattern matches, and all spans."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "password")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(secrets.listed(base), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"))


#: Hosts and paths to keep out of the crawl, and exceptions.
URL_RULES = [
    url_templates.Rule("allow", "com", "/"),
    url_templates.Rule("block", "example.com", "/en/"),
    url_templates.Rule("allow", "www.example.com", "/en/"),
    url_templates.Rule("block", "net", "/es/"),
    url_templates.Rule("block", "net", "/fr/"),
]


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the url filter allows each page, and the rule that says so."""
    return url_templates.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; one fifth of the labels, drawn by doc_id, is kept out of training."""
    scores = toxicity.score(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                            F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that all documents hold: one row for each document and item in it."""
    return decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the bytes in strings of 200 that occur again anywhere."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeats.without_repeats(read_table(spark, root, "documents")).select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in ``docs``: how many, the one with the most periods, and digests of all and of what is left."""
    found = runs.find_runs(docs)
    more = lambda a, b: a["length"] * b["period"] < b["length"] * a["period"]
    top = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def conversation_examples(turns: DataFrame) -> DataFrame:
    """Training examples of all conversations in ``turns``, read back: counts and digests of what they say and teach.

    A digest needs its whole conversation in one place, so turns are brought together once, at the start. Each
    example is reduced to its figures before they are gathered, as the texts are far longer than the conversation.
    """
    examples = chat.reply_examples(turns.repartition("conv_id"))
    marks = F.length("text") - F.length(F.replace("text", F.lit(chat.START), F.lit("")))
    is_whole = F.col("last") == F.col("turns")
    read = examples.select(
        "conv_id", "last", F.length("text").alias("chars"), chat.learnt_from(examples).alias("learnt"),
        F.when(is_whole, marks / len(chat.START)).alias("n_turns"), F.when(is_whole, F.sha2(chat.said_in(F.col("text")), 256)).alias("turns_sha256"))
    learnt = F.array_join("learnt.learnt", "")
    return read.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("examples"), F.sort_array(F.collect_list(F.struct("last", "learnt"))).alias("learnt"),
    ).select("conv_id", "n_turns", "turns_sha256", F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
             "formatted_chars", "examples")


_NOT_CAPITALS = bytes(c for c in range(256) if not 65 <= c <= 90)
_SYMBOLS = re.compile(rb"[#$%&*|]")


def _text_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            data = text.encode()
            words = data.split()
            rows.append((len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                         100 * len(data.translate(None, _NOT_CAPITALS)) > 2 * len(text), bool(_SYMBOLS.search(data)),
                         hashlib.sha256(data).digest()))
        columns = [pa.array(c) for c in zip(*rows)] or [pa.array([], t) for t in [pa.bool_()] * 4 + [pa.binary()]]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("source"), *columns],
                                         ["doc_id", "part", *"ABCD", "digest"])


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source, in all orders: few words (A), repeated words (B), capitals (C), symbols (D), copies (E).

    A copy is a text that a smaller doc_id has as well. The first of each text is found by
    aggregation and looked up by its doc_id, so a text with many copies burdens no task.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    judged = saved(docs.mapInArrow(_text_failures, "doc_id long, part string, A boolean, B boolean, C boolean, D boolean, digest binary"),
                   "filter-verdicts")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    verdicts = judged.join(first, ["doc_id", "digest"], "left").join(labels, "doc_id", "left")
    return filter_audit.audit_filters(verdicts.withColumn("E", F.col("first").isNull()), "ABCDE", ["good", "toxic"])
