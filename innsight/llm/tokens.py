"""Token ids of whole texts from a tokenizer file, fast enough for a corpus."""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

MOST_KNOWN = 350_000  # words remembered by a task, and as many seen before them; a matter of speed and memory only

TEXTS = 1000  # whose words are looked up together
WORDS = 500  # given to the tokenizer at once
LAST_PLAIN = "\u052f"  # letters and digits up to here are such in every version of Unicode in use


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of words.

    The tokenizer never joins a word to a single space after it, so a text's ids are the
    ids of its parts cut before each single space. Words repeat, and each part is given to
    the tokenizer once. Where the tokenizer parts words from the marks behind them, a word with
    marks takes the ids of both. A text where a space touches other white space goes to it whole.
    Strings of special tokens in a text are those tokens.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores already
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.spaced = np.zeros(size, dtype=bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.spaced[number] = token.startswith("Ġ")  # how byte-level BPE writes a space
        before = self.tokenizer.pre_tokenizer
        apart = isinstance(before, pre_tokenizers.ByteLevel) and before.use_regex and not self.tokenizer.normalizer
        special = {t.content[-1:] for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.marks = "".join(set(string.punctuation) - special) if apart else ""  # no special token ends in one
        self.tails: dict[str, bytes] = {}
        self.known: dict[str, bytes | None] = {}
        self.before: dict[str, bytes | None] = {}

    def _ids(self, text: str) -> np.ndarray:
        # the form for batches can leave out the places of tokens in the text, which nothing here needs
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _whole(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _learn(self, parts: list[str]) -> None:
        """Find the ids of parts that are not known; None for those with white space at an edge."""
        again = {p for p in parts if p in self.before}
        self.known.update((p, self.before[p]) for p in again)
        marked, clean = {}, set()
        for part in parts:
            if part in again:
                continue
            if not part or part.strip() != part:
                self.known[part] = None
                continue
            word = part.rstrip(self.marks)
            if word != part and word and word[-1] <= LAST_PLAIN and word[-1].isalnum():
                marked[part] = word
                if word in self.known:
                    continue
                if word in self.before:
                    self.known[word] = self.before[word]
                    continue
                part = word
            clean.add(part)
        words = list(clean)
        for at in range(0, len(words), WORDS):
            self._learn_words(words[at:at + WORDS])
        for part, word in marked.items():
            tail = part[len(word):]
            if tail not in self.tails:
                self.tails[tail] = self._whole(tail)
            self.known[part] = self.known[word] + self.tails[tail]

    def _learn_words(self, words: list[str]) -> None:
        ids = self._ids(" " + " ".join(words))
        cuts = np.append(np.flatnonzero(self.spaced[ids]), len(ids)) * self.dtype.itemsize
        if len(cuts) != len(words) + 1:
            self.known.update((w, self._whole(" " + w)) for w in words)
            return
        data = ids.tobytes()
        self.known.update(zip(words, [data[a:b] for a, b in pairwise(cuts.tolist())]))

    def _encode_together(self, texts: pa.Array) -> list[bytes]:
        if len(self.known) > MOST_KNOWN:
            self.known, self.before, self.tails = {}, self.known, {}
        cut = pc.split_pattern(texts.fill_null(""), " ")
        ends = np.cumsum(cut.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
        begins = np.append(0, ends[:-1])
        parts = cut.flatten()
        later = np.ones(len(parts), bool)
        later[begins] = False  # the first part of a text has no space before it
        coded = parts.filter(pa.array(later)).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([p for p in distinct if p not in self.known])
        ids = [self.known[p] for p in distinct]
        odd = np.array([x is None for x in ids], bool)
        ids = [x or b"" for x in ids]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
        table, rows = np.frombuffer(b"".join(ids), self.dtype), coded.indices.to_numpy()
        n = sizes[rows]
        sums = np.append(0, np.cumsum(n))
        data = table[np.repeat((np.cumsum(sizes) - sizes)[rows] - sums[:-1], n) + np.arange(sums[-1])].tobytes()
        cuts = np.append(0, ends - np.arange(1, len(ends) + 1))
        bounds = (sums[cuts] * self.dtype.itemsize).tolist()
        whole = np.diff(np.append(0, np.cumsum(odd[rows]))[cuts]) > 0  # white space beside a space
        out = []
        for i, head in enumerate(parts.take(pa.array(begins)).to_pylist()):
            if whole[i] or cuts[i + 1] > cuts[i] and (not head or head[-1].isspace()):
                out.append(self._whole(texts[i].as_py()))
            else:
                out.append(self._whole(head) + data[bounds[i]:bounds[i + 1]])
        return out

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned integers of ``dtype``; none for NULL."""
        return [ids for at in range(0, len(texts), TEXTS) for ids in self._encode_together(texts.slice(at, TEXTS))]

    def encode(self, text: str | None) -> bytes:
        """The ids of one text, as by ``encode_all``."""
        return self.encode_all(pa.array([text], pa.string()))[0]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one for each Python worker."""
    return TextEncoder(path)
