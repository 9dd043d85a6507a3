"""Secrets in texts: key patterns, and passwords told by what they would cost to guess."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.components import saved
from innsight.llm.texts import split_words

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A name of something secret, a sign or word that gives its value, and the value, quoted or not.
CONTEXT = re.compile(
    r"""(?:password|passwd|passphrase|passcode|pwd|secret|token|api[_-]?key|credentials?)["']?"""
    r"""(?:\x20*(?:=>|:=|[:=])\x20*|\x20+is\x20+)(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'<>]+))""", re.IGNORECASE | re.ASCII)
#: Every match of ASSIGN or CONTEXT holds one of these in lower case.
NAMES = ("passw", "passphrase", "passcode", "pwd", "secret", "token", "api", "credential")
KINDS = ("assign", "access", "hex", "password")

KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
LONGEST_WORD = 24
LONGEST_UNIT = 8  # of a repeat
PARTS_AT_ONCE = 100_000  # parts of values that a task holds before it passes them on
NEXT_SPAN = math.log10(2)  # what each further span costs, for its place
HARD_TO_GUESS = 8.0  # log10 guesses from which a value counts as a secret

_PLACES = {key: (row, column) for row, keys in enumerate(KEYBOARD) for column, key in enumerate(keys)}
_DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?"
                   r"|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)?\d\d")


def _beside(a: str, b: str) -> bool:
    """Whether two keys touch on the keyboard; rows are set off by half a key."""
    if a not in _PLACES or b not in _PLACES:
        return False
    (r, c), (s, d) = _PLACES[a], _PLACES[b]
    return (r == s and abs(c - d) == 1) or (s - r == 1 and d - c in (-1, 0)) or (r - s == 1 and c - d in (-1, 0))


def _alphabet(letter: str) -> int:
    return 10 if letter.isdigit() else 26 if letter.isalpha() and letter.isascii() else 33


def guess_cost(value: str, words: dict[str, float]) -> float:
    """log10 of the guesses that the cheapest way to build ``value`` takes.

    The value is cut into dictionary words (``words``: log10 rank), dates, repeats of up to
    eight characters, walks over neighbouring keys, and brute-force spans; the minimum over
    all cuts comes from one pass over the ends of spans. Time is linear in the length.
    """
    low, n = value.lower(), len(value)
    best = [0.0] + [math.inf] * n
    brute = [math.inf] * (n + 1)  # the cheapest way whose last span is brute force
    run = [0] * (LONGEST_UNIT + 1)  # characters up to here that equal the one so far before
    walk, turns, step = 1, 0, None
    spans: dict[int, list[tuple[int, float]]] = {}  # by end: start and cost
    for at in range(n):
        if (found := _DATE.match(low, at)):
            spans.setdefault(found.end(), []).append((at, math.log10(200 * (372 if len(found[0]) > 4 else 1))))
    for end in range(1, n + 1):
        letter = low[end - 1]
        ways = spans.get(end, [])
        for size in range(3, min(end, LONGEST_WORD) + 1):
            rank = words.get(low[end - size:end])
            if rank is not None:
                shifted = value[end - size:end] != low[end - size:end]
                ways.append((end - size, rank + NEXT_SPAN * shifted))
        if end > 1 and _beside(low[end - 2], letter):
            toward = tuple(b - a for a, b in zip(_PLACES[low[end - 2]], _PLACES[letter]))
            walk, turns, step = walk + 1, turns + (toward != step), toward
            if walk >= 3:
                ways.append((end - walk, math.log10(len(_PLACES) * walk) + turns * math.log10(4)))
        else:
            walk, turns, step = 1, 0, None
        for size in range(1, min(LONGEST_UNIT, end - 1) + 1):
            run[size] = run[size] + 1 if low[end - 1 - size] == letter else 0
            times = run[size] // size + 1
            if times > 1 and size * times > 2:
                unit = sum(math.log10(_alphabet(c)) for c in low[end - size:end])
                ways.append((end - size * times, unit + math.log10(times)))
        one = math.log10(_alphabet(letter))
        brute[end] = min(brute[end - 1], best[end - 1] + NEXT_SPAN * (end > 1)) + one
        best[end] = min([brute[end], *(best[start] + cost + NEXT_SPAN * (start > 0) for start, cost in ways)])
    return best[n]


def _matches(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[int, int]]]:
    """Matches of the patterns, and the values in a credential's place that they do not cover as a whole."""
    spans, values = [("hex", *m.span()) for m in HEX.finditer(text)], []
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    low = text.lower()
    if any(name in low for name in NAMES):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        covered = sorted((a, b) for _, a, b in spans)
        at = reach = 0  # matches seen so far, and where the last stretch of them ends
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            if m.lastindex == 3:
                end = start + len(m[3].rstrip(".,;:!?)]}"))
            while at < len(covered) and covered[at][0] <= max(reach, start):
                at, reach = at + 1, max(reach, covered[at][1])
            if reach < end:
                values.append((start, end))
    return spans, values


def secret_spans(text: str | None, words: dict[str, float]) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points) of each secret in ``text``, by start, then kind as in ``KINDS``.

    Patterns are matched from left to right without overlap, each kind by itself. A value in
    a credential's place that patterns do not cover as a whole is a ``password`` if it is hard to guess.
    """
    if not text:
        return []
    spans, values = _matches(text)
    spans += [("password", a, b) for a, b in values if guess_cost(text[a:b], words) >= HARD_TO_GUESS]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _word_rows(words: dict[bytes, int], asked: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"word": pa.array(list(words), pa.binary()), "n": pa.array(list(words.values()), pa.int64()),
                                       "asked": pa.array([asked] * len(words), pa.bool_())})


def _words_and_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts, and with a count of 0 all parts of credential values that could be words.

    The values themselves are not counted: a password does not become a word by being used.
    """
    parts: dict[bytes, int] = {}
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in batch.column("text").to_pylist():
            at, around = 0, []
            for start, end in _matches(text or "")[1]:
                around.append(text[at:start])
                at = end
                for found in re.finditer("[a-z]{3,}", text[start:end].lower()):
                    letters = found[0]
                    for a in range(len(letters) - 2):
                        parts.update((letters[a:b].encode(), 0) for b in range(a + 3, min(a + LONGEST_WORD, len(letters)) + 1))
                        if len(parts) > PARTS_AT_ONCE:
                            yield _word_rows(parts, True)
                            parts = {}
            counts.update(split_words(" ".join([*around, text[at:]]) if around else text))
        yield _word_rows(counts, False)
    yield _word_rows(parts, True)


def value_words(docs: DataFrame) -> dict[str, float]:
    """Words of a-z in all ``docs`` (text), outside credential values, that are part of such a value: log10 rank among all words.

    Words that occur equally often share their middle rank.
    """
    counts = docs.select("text").mapInArrow(_words_and_parts, "word binary, n long, asked boolean")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n"), F.max("asked").alias("asked"))
    words = saved(counts.where((F.col("n") > 0) & F.col("word").cast("string").rlike("^[a-z]{3,}$")), "words")
    ranks, before = {}, 0
    for row in words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).collect():
        ranks[row.n] = math.log10(before + (row.words + 1) / 2 + 1)
        before += row.words
    return {bytes(r.word).decode(): ranks[r.n] for r in words.where("asked").collect()}


def _scan(words, redact: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [secret_spans(t, known) for t in texts]
            at = batch.schema.get_field_index("text" if redact else "spans")
            if redact:
                column = pa.array([_masked(t, s) for t, s in zip(texts, found)], batch.schema.field(at).type)
                yield batch.set_column(at, batch.schema.field(at), column)
            else:
                rows = [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found]
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()),
                                                  "spans": pa.array(rows, _SPANS)})
    return run


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _masked(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with every stretch of secrets replaced by one mark."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if spans else text


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in all ``docs`` (doc_id, text): doc_id and spans (kind, start, end), for every row.

    Words that are cheap to guess are learnt from the texts themselves. NULL and empty texts
    have no spans; repeated rows are scanned each.
    """
    words = docs.sparkSession.sparkContext.broadcast(value_words(docs))
    return docs.select("doc_id", "text").mapInArrow(
        _scan(words, False), "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a mark in place of each secret in ``text``; all columns and rows stay."""
    words = docs.sparkSession.sparkContext.broadcast(value_words(docs))
    return docs.mapInArrow(_scan(words, True), docs.schema)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
