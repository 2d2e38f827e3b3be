"""Packing: gapless sequences, exact tokens, and nearly as few sequences as the tokens need."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from railpulse.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def assert_packed(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_sample_documents_keep_their_tokens(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    rows = packing.pack_documents(docs, PATH).collect()
    total = sum(r.length for r in rows)
    assert assert_packed(rows, 2048) <= -(-total // 2048) * 1.01 + 1
    tokenizer = Tokenizer.from_file(PATH)
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        got[r.doc_id].append((r.start, r.length, r.ids_crc32))
    for r in docs.collect():
        ids = np.array(tokenizer.encode(r.text, add_special_tokens=False).ids + [0], "<u4")
        want = [(k, len(ids[k : k + 2048]), zlib.crc32(ids[k : k + 2048].tobytes())) for k in range(0, len(ids), 2048)]
        assert got[r.doc_id] == want


def test_chunks_give_the_tokenizer_s_ids():
    tokenizer, chunks = Tokenizer.from_file(PATH), packing.ChunkIds(PATH)
    for text in ("Word, WORD. don't I'M. 3,5. a.b.", "ΣΑΣ İstanbul é. é, ß.", "  two  \n\tlines\x0b.\x85 x", "x́ .́", ",. .,"):
        ids = b"".join(chunks[c] for c in text.split(" "))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_ascii_text_is_split_without_the_tokenizer():
    tokenizer, chunks = Tokenizer.from_file(PATH), packing.ChunkIds(PATH)
    chunks.tokenizer = None
    # Made up for the test, as are the address and the numbers.
    for text in ("One\nTwo,\r\n\nthree", "It's 'S we'LL 'dare ''ve", "a.b-99@mail.example.com (716) 555-0176", "\x00a\x1cb\x7f\x0b~ ... |>"):
        assert np.frombuffer(chunks.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_a_letter_that_lowers_to_two_signs_keeps_its_comma():
    tokenizer, chunks = Tokenizer.from_file(PATH), packing.ChunkIds(PATH)
    assert np.frombuffer(chunks.of_text("İ, Gİ."), "<u4").tolist() == tokenizer.encode("İ, Gİ.", add_special_tokens=False).ids


def test_special_tokens_are_found_as_written():
    tokenizer, chunks = Tokenizer.from_file(PATH), packing.ChunkIds(PATH)
    text = "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>\n<|"
    assert np.frombuffer(chunks.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_odd_rows_and_small_sequences(documents, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_ROWS", 3)
    rows = [(1, None), (2, ""), (3, "word " * 50), (3, "word"), (None, "word"), (4, "word " * 7)] + [(k, "a b") for k in range(10, 30)]
    packed = packing.pack_documents(documents(rows), PATH, capacity=8).collect()
    assert assert_packed(packed, 8) <= -(-sum(r.length for r in packed) // 8) + 3
    assert sorted(r.length for r in packed if r.doc_id == 3) == [2, 3] + [8] * 6
    assert [(r.start, r.length) for r in packed if r.doc_id in (1, 2)] == [(0, 1)] * 2
    assert packing.pack_documents(documents([(1, "")]).limit(0), PATH).collect() == []


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(4)
    lengths, counts = np.unique(np.minimum(256, rng.lognormal(4, 0.9, 20_000).astype(int) + 1), return_counts=True)
    plan = packing.plan_sequences(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), 256)
    used = sum(repeats * configuration for configuration, repeats in plan)
    assert used[lengths].tolist() == counts.tolist() and used.sum() == counts.sum()
    assert all(configuration @ np.arange(257) <= 256 for configuration, _ in plan)
    assert sum(repeats for _, repeats in plan) <= 1.005 * (lengths @ counts) / 256 + 1
