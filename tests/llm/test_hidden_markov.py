"""The language model: counts by brute force, exact likelihoods, and a gain on held-out texts."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from railpulse.llm import hidden_markov as hmm


def test_sample_documents(spark, sf001, scratch_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias("held"))
    got = {r.doc_id: r for r in hmm.score_documents(docs, F.col("held"), f"{scratch_dir}/model").collect()}
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    texts = {r.doc_id: (r.held, re.findall(r"[^\x20\x09-\x0D]+", lower(r.text)) + [""]) for r in docs.collect()}
    counts = Counter(w for held, words in texts.values() if not held for w in words)
    total, kinds = sum(counts.values()), len(counts)
    for key, (held, words) in texts.items():
        row = got[key]
        assert (row.held_out, row.n_tokens, row.n_known) == (held, len(words), sum(w in counts for w in words))
        assert row.train_tokens == total
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words), rel_tol=1e-9)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    part = lambda *size: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.uniform(size=size))
    model, seen = hmm.Markov(part(2, 3), part(3, 3), part(3, 5)), np.array([4, 0, 2, 2, 1, 3])
    lengths = np.array([1, 4, 1])
    want, at = [], 0
    for n in lengths:
        total = 0.0
        for path in itertools.product(range(3), repeat=int(n)):
            p = model.start[0][path[0]] * model.emits[path[0], seen[at]]
            for t in range(1, n):
                p *= model.moves[path[t - 1], path[t]] * model.emits[path[t], seen[at + t]]
            total += p
        want.append(math.log10(total))
        at += n
    assert np.allclose(hmm.log_likelihood(model, seen, lengths), want)


def test_expected_counts_sum_over_all_paths():
    """Each path of states counts by its share of the probability; the first token of a later window isn't emitted again."""
    rng = np.random.default_rng(5)
    part = lambda *size: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.uniform(size=size))
    model, windows = hmm.Markov(part(2, 3), part(3, 3), part(3, 5)), [([4, 0, 2, 2], True), ([1, 3], False), ([2], True)]
    start, moves, emits = np.zeros((2, 3)), np.zeros((3, 3)), np.zeros((3, 5))
    for seen, first in windows:
        paths = {}
        for path in itertools.product(range(3), repeat=len(seen)):
            steps = [model.moves[a, b] for a, b in itertools.pairwise(path)]
            paths[path] = model.start[int(not first)][path[0]] * math.prod(steps) * math.prod(model.emits[s, w] for s, w in zip(path, seen))
        for path, p in paths.items():
            share = p / sum(paths.values())
            start[int(not first), path[0]] += share
            for a, b in itertools.pairwise(path):
                moves[a, b] += share
            for t, (state, word) in enumerate(zip(path, seen)):
                emits[state, word] += share if t or first else 0
    padded = np.array([seen + [5] * (4 - len(seen)) for seen, _ in windows])
    got = hmm.expected_counts(model, padded, np.array([first for _, first in windows]))
    assert np.allclose(got, np.concatenate([start.ravel(), moves.ravel(), emits.ravel()]))


def test_windows_hold_every_step_once():
    lengths, held = [1, 4, 5, 12, 7], [False, False, True, False, False]
    tokens = np.arange(sum(lengths))
    row = SimpleNamespace(classes=tokens, codes=tokens.astype(np.uint32).tobytes(), lengths=lengths, held=held)
    seen, first = hmm._windows(row, hmm.ModelShape(window=4, classes=99))
    steps = [(a, b) for window in seen.tolist() for a, b in itertools.pairwise(window) if b != 99]
    own = [t for window, begins in zip(seen.tolist(), first) for t in window[not begins :] if t != 99]
    texts = [t.tolist() for t, skip in zip(np.split(tokens, np.cumsum(lengths)[:-1]), held) if not skip]
    assert sorted(steps) == [pair for text in texts for pair in itertools.pairwise(text)]
    assert sorted(own) == sum(texts, [])


def test_odd_rows(spark, documents, scratch_dir):
    rows = [(1, None), (1, ""), (None, "a b"), (3, "A\x0bb\xa0c " * 3000), (4, "new")]
    got = hmm.score_documents(documents(rows), F.col("doc_id") == 4, f"{scratch_dir}/a").collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in got) == [(0, 3, 3), (1, 1, 1), (1, 1, 1), (3, 6001, 6001), (4, 2, 1)]
    assert all(r.score < 0 for r in got)
    untrained = hmm.score_documents(documents(rows), F.lit(True), f"{scratch_dir}/b").collect()
    assert {r.base_score for r in untrained} == {0.0}
    assert hmm.score_documents(documents(rows).limit(0), F.lit(True), f"{scratch_dir}/c").collect() == []
