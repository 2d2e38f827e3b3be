"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from railpulse.llm import periodic_runs


def brute_force(words, min_length=6):
    """(start, length, period) of all runs."""
    runs, total = [], len(words)
    for period in range(1, total // 4 + 1):
        start = 0
        while start + period < total:
            end = start
            while end + period < total and words[end] == words[end + period]:
                end += 1
            last = end + period
            smaller = any(words[start : last - p] == words[start + p : last] for p in range(1, period))
            if end > start and last - start >= max(min_length, 4 * period) and not smaller:
                runs.append((start, last - start, period))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repetitive_words(draw):
    words = []
    while len(words) < draw.randint(0, 150):
        words += [draw.choice("abcd"[: draw.randint(1, 4)]).encode() for _ in range(draw.randint(1, 12))] * draw.randint(1, 9)
        if draw.random() < 0.4:
            del words[-draw.randint(1, 3) :]
    return words


def test_runs_match_brute_force():
    draw = random.Random(5)
    for _ in range(300):
        texts = [repetitive_words(draw) for _ in range(draw.randint(1, 4))]
        for words, (runs, _) in zip(texts, periodic_runs.search_texts(texts, 6), strict=True):
            assert runs == brute_force(words)


def test_squared_differences_are_exact():
    draw = np.random.default_rng(2)
    for n in (1, 2, 8, 64):
        blocks, windows = draw.integers(0, 3000, (5, n)), draw.integers(0, 3000, (5, 2 * n))
        want = [[((b - w[k : k + n]) ** 2).sum() for k in range(n)] for b, w in zip(blocks, windows, strict=True)]
        assert (periodic_runs.squared_differences(blocks.astype(np.uint64), windows.astype(np.uint64)) == want).all()


def test_very_long_texts():
    for words, run in (([b"a"] * 200_000, (0, 200_000, 1)), ([b"%d" % (k % 7777) for k in range(100_000)], (0, 100_000, 7777))):
        ((runs, collapsed),) = periodic_runs.search_texts([words], 6)
        assert runs == [run] and len(collapsed.split()) == run[2]


def test_odd_rows_and_digests(documents):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "x " + "go on " * 4 + "y"), (4, "go go go go go"), (None, "la\x0bla la\x1cla " + "é " * 7), (5, "no no no no no no yes yes yes yes yes yes")]
    docs = documents(rows).withColumns({"runs": F.lit(1), "collapsed": F.lit(2)})
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()]
    assert got == [
        (1, [], ""),
        (2, [], ""),
        (3, [], ""),
        (4, [(1, 8, 2)], "x go on y"),
        (4, [], "go go go go go"),
        (None, [(3, 7, 1)], "la la la\x1cla é"),
        (5, [(0, 6, 1), (6, 6, 1)], "no yes"),
    ]
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs.where("doc_id <> 4")).collect()}
    assert digests[5][1:6] == (2, 0, 6, 1, 6000) and digests[1][1:6] == (0, None, None, None, None)
    assert periodic_runs.run_digests(docs.limit(0)).collect() == []
