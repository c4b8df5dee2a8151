"""Packing and byte-pair encoding against the tokenizers library, on invented texts."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epiwatch.llm import packing
from epiwatch.llm.bpe import codec, decoded, encoded
from epiwatch.llm.common import parts_of
from epiwatch.llm.packing import best_two_fit, is_plain, letter_ids, pack_documents, packed_documents, tightest_pair, word_encoder, word_ids

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, WORDS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "word_bpe_49k.json")
ODD = ["", " ", "\n\n x", "a  b\t c", "<|endoftext|>a<|endoftext|>", "é é ﬁ Σας İ", "漢字😀 ½²", "it's 'tis 1234", "x.", "don't,", "***.", "\x1c\x85　 z"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["alpha", "Beta,", "gamma.", "δέλτα", "5"], k=rng.randint(1, 400))) for _ in range(40)]
    rows = [(i, t, 0) for i, t in enumerate([None, *ODD, *texts, "long " * 3000])]
    return spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)


def test_packing(docs):
    tokenizer = Tokenizer.from_file(WORDS)
    rows = pack_documents(docs, WORDS, capacity=512).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, _ in docs.collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 512)):
            part, r = ids[start : start + 512], pieces[doc_id].pop(piece)
            assert (r.start, r.length, array("I", r.ids).tolist()) == (start, len(part), part)
        assert not pieces[doc_id]
    for parts in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 512
    assert len(sequences) <= -(-sum(r.length for r in rows) // 512) + 1
    assert pack_documents(docs.where("false"), WORDS).count() == 0


def test_packed_places_and_checksums(spark, docs, tmp_path, monkeypatch):
    """With a row twice and one without id."""
    monkeypatch.setenv("TOKENIZER_DIR", FOLDER)
    more = docs.union(docs.where("doc_id = 20")).union(docs.where("doc_id = 21").selectExpr("null", "text", "length"))
    more.write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer, sequences, got = Tokenizer.from_file(WORDS), defaultdict(list), []
    for r in packed_documents(spark, str(tmp_path)).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        got.append((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32))
    expected = []
    for doc_id, text, _ in more.collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), 4096):
            part = ids[start : start + 4096]
            expected.append((doc_id or -1, start // 4096, start, len(part), zlib.crc32(array("I", part).tobytes())))
    assert sorted(got) == sorted(expected)
    for parts in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 4096


@lru_cache
def word_library() -> Tokenizer:
    return Tokenizer.from_file(WORDS)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(["a", "B", " ", ".", ",", "***", "<|endoftext|>", "<|EndOfText|>", "'s", "İ", "é", "\ufb1d"]), st.characters(exclude_categories=["Cs", "Cn"])), max_size=40).map("".join))
def test_any_words_are_encoded_like_the_library(text):
    assert array("I", word_ids([text], WORDS)[0]).tolist() == word_library().encode(text, add_special_tokens=False).ids


def test_plain_words_are_encoded_together():
    """One text for all of them, cut where words end; without such ends each word is encoded by itself."""
    words = ["fever", "niñoñe", "漢字", "xqzwvkjy", "δέλτα", "a"]
    assert all(map(is_plain, words)) and not any(map(is_plain, ["É", "e\u0301", "it's", "x1", ""]))
    _, encoder, ends, _, _ = word_encoder(WORDS)
    expected = [word_library().encode(word, add_special_tokens=False).ids for word in words]
    given_texts = []

    class Noting:
        def encode_batch_fast(self, texts, **options):
            given_texts.append(len(texts))
            return encoder.encode_batch_fast(texts, **options)

    for marks in (ends, np.zeros_like(ends)):
        assert [array("I", ids).tolist() for ids in letter_ids(words, Noting(), marks)] == expected
    assert given_texts == [1, 1, len(words)]


def test_words_are_encoded_once_whatever_marks_follow(monkeypatch):
    """Each distinct word goes to the encoder once for all texts, and marks don't make new words of it."""
    given_words = []
    monkeypatch.setattr(packing, "letter_ids", lambda words, *rest: given_words.extend(words) or letter_ids(words, *rest))
    texts = ["fever, cough. fever! (niño)", "", "Fever; cough: niño? fever) niño"]
    expected = [word_library().encode(text, add_special_tokens=False).ids for text in texts]
    assert [array("I", ids).tolist() for ids in word_ids(texts, WORDS)] == expected
    assert sorted(given_words) == ["cough", "fever", "niño"]


def test_large_batches_are_worked_on_in_parts():
    """So a worker's memory follows the size of a part, not that of a batch."""
    batch = pa.record_batch({"text": ["x" * 1000] * 95 + [None] * 5})
    parts = parts_of(batch, 10_000)
    assert len(parts) == 10 and max(part.nbytes for part in parts) < 11_000
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
    assert parts_of(batch, 10**6) == [batch] and parts_of(batch[:0], 10) == [] and len(parts_of(batch, 1)) == 100


@given(st.lists(st.integers(1, 40), max_size=80))
def test_best_two_fit_fills_bins(lengths):
    bins, offsets = best_two_fit(np.array(lengths, np.int64), 40)
    for b in set(bins.tolist()):
        inside = sorted((o, n) for o, n, x in zip(offsets.tolist(), lengths, bins.tolist()) if x == b)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:i]) for i in range(len(inside))]
        assert sum(n for _, n in inside) <= 40


def test_tightest_pair():
    assert sorted(tightest_pair(np.bincount([3, 5, 9], minlength=21), 13)) == [3, 9]
    assert tightest_pair(np.bincount([7], minlength=21), 20) == []
    assert tightest_pair(np.bincount([7, 7], minlength=21), 14) == [7, 7]


def test_round_trip(docs):
    tokenizer = Tokenizer.from_file(BYTES)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = decoded(encoded(docs, BYTES), BYTES).collect()
    assert {r.doc_id: r.text for r in rows} == texts
    for r in rows:
        assert array("I", r.ids).tolist() == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(r.ids) // 4


@lru_cache
def library() -> Tokenizer:
    return Tokenizer.from_file(BYTES)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aab <|endoftext|>'s\n é"), st.characters(exclude_categories=["Cs", "Cn"])), max_size=60))
def test_any_text_is_encoded_like_the_library(text):
    assert array("I", codec(BYTES).encode(text)).tolist() == library().encode(text, add_special_tokens=False).ids
