import numpy as np
import pytest
from tokenizers import Tokenizer

from innsight.llm import tokens
from innsight.llm.packing import BITS, hilbert_keys, pack, tail_lengths
from innsight.llm.token_files import decode_section, encode_section, read_token_files, write_token_files
from innsight.llm.tokens import TextEncoder
from tests.llm.conftest import ODD_ROWS


def plain_ids(tokenizer, text):
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("most", [5, 350_000])
def test_encoder_equals_the_tokenizer(tokenizer, monkeypatch, most):
    monkeypatch.setattr(tokens, "MOST_KNOWN", most)
    coder = TextEncoder(tokenizer)
    texts = [t for _, t, _ in ODD_ROWS] + [
        " a b", "a b ", "a  b", "a \n b", "a\nb c", "a b   c", "<|endoftext|> is a token", "a<|endoftext|>b <|endoftext|> c <|endoftext|>", "don't 'll x's 12 3!? !", "Ġ Ġa b"]
    for text in texts * 2:
        assert np.frombuffer(coder.encode(text), coder.dtype).tolist() == plain_ids(tokenizer, text)


def test_a_word_is_learnt_once_whatever_marks_follow_it(tokenizer):
    coder, given = TextEncoder(tokenizer), []
    ids = coder._ids
    coder._ids = lambda text: given.append(text) or ids(text)
    for text in ["the strange one", "a strange, b", "a strange. b", "strange words are strange!?"]:
        assert np.frombuffer(coder.encode(text), coder.dtype).tolist() == plain_ids(tokenizer, text)
    assert sum(text.count(" strange") for text in given) == 1


@pytest.mark.parametrize("n", [1, 31, 128, 129, 70_000, 200_001])
def test_section_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_000).astype(np.uint16)
    row = encode_section(ids)
    assert (decode_section(row, n) == ids).all()
    if n > 100_000:
        assert len(row["words"]) < 2 * n


def test_damage_is_noticed():
    row = encode_section(np.arange(5000, dtype=np.uint16) % 700)
    words = bytearray(row["words"])
    words[40] ^= 1
    with pytest.raises(ValueError):
        decode_section(row | {"words": bytes(words)}, 5000)


def test_token_files_hold_every_document_in_order(spark, odd_docs, no_docs, tokenizer, tmp_path):
    write_token_files(odd_docs, str(tmp_path / "some"), tokenizer)
    rows = sorted(read_token_files(spark, str(tmp_path / "some")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, -8, 1, 2, 3, 4, 4, 5, 6, 7, 9]
    at, texts = 0, {i: t for i, t, _ in ODD_ROWS}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == at and ids == plain_ids(tokenizer, texts[r.doc_id]) + [0]
        at += len(ids)
    write_token_files(no_docs, str(tmp_path / "none"), tokenizer)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_hilbert_curve_visits_each_point_by_single_steps():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
    assert BITS * 4 < 64


def test_packing_places_each_id_once(spark, odd_docs, no_docs, tokenizer):
    rows = pack(odd_docs, tokenizer, most=64).collect()
    sequences, found = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        found.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0
    for doc_id, text in {i: t for i, t, _ in ODD_ROWS}.items():
        ids, copies = plain_ids(tokenizer, text) + [0], 2 if doc_id == 4 else 1
        pieces = sorted(found[doc_id])
        assert all(p[2] == len(ids) and p[1] == ids[p[0]:p[0] + len(p[1])] for p in pieces)
        assert sorted(k for p in pieces for k in range(p[0], p[0] + len(p[1]))) == sorted(list(range(len(ids))) * copies)
    assert pack(no_docs, tokenizer).count() == 0


def test_similar_documents_are_packed_together(spark, tokenizer):
    kinds = {0: "red green blue colour paint ", 1: "seven eight nine count sum "}
    docs = spark.createDataFrame([(i, kinds[i % 2] * (20 + i)) for i in range(40)], "doc_id long, text string")
    order = [r.doc_id % 2 for r in pack(docs, tokenizer).orderBy("sequence_id", "offset").collect() if r.start == 0]
    assert sum(a != b for a, b in zip(order, order[1:])) <= 4


def test_tail_lengths():
    assert tail_lengths(700) == [512, 128, 32, 16, 8, 4] and tail_lengths(0) == []
