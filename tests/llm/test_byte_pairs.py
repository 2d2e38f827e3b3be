"""Byte-level BPE: the same ids as the tiktoken library, and an exact round trip."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from railpulse.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding():
    with open(PATH, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def assert_same(docs, encoding):
    texts = sorted((r.doc_id or 0, r.text or "") for r in docs.collect())
    got = sorted((r.doc_id or 0, bytes(r.decoded).decode(), np.frombuffer(r.ids, "<u4").tolist()) for r in byte_pairs.encode_documents(docs, PATH).collect())
    assert got == [(key, text, encoding.encode_ordinary(text)) for key, text in texts]


def test_sample_documents(spark, sf001, encoding):
    assert_same(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text"), encoding)


def test_odd_texts(documents, encoding):
    texts = [None, "", " " * 2000 + "x", "a" * 1500, "I'll  it's\n\n\tDON'T", "<|endoftext|>", "漢字かな 🙂🙂 é ١٢٣ ½²", "a\x1cb \x1f \x85 \xa0 x\x00", "same", "same"]
    assert_same(documents([(k % 9 or None, text) for k, text in enumerate(texts)]), encoding)
    assert byte_pairs.digest_documents(documents([(1, "")]).limit(0), PATH).collect() == []


def test_digests(documents):
    row = byte_pairs.digest_documents(documents([(1, None)]), PATH).first()
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert tuple(row) == (1, 0, empty, empty)


def test_very_long_pieces(encoding):
    draw = random.Random(8)
    pairs = byte_pairs.BytePairs(PATH)
    for text in ("a" * 100_000, "".join(draw.choices("etaoinshr", k=100_000)), "".join(draw.choices("的一是不了人我在有他", k=30_000)), "=" * 5000 + "ab"):
        ((ids, decoded),) = pairs.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text) and decoded.decode() == text


def test_forgotten_words_are_encoded_again(encoding, monkeypatch):
    monkeypatch.setattr(byte_pairs.BytePairs, "LIMIT", 20)
    draw, pairs = random.Random(3), byte_pairs.BytePairs(PATH)
    for _ in range(12):
        text = " ".join(f"word{draw.randrange(60)} common" for _ in range(15))
        ((ids, decoded),) = pairs.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text) and decoded.decode() == text
