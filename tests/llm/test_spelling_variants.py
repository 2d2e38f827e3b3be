"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from railpulse.llm import spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes one word of the other."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def brute_force(counts):
    found = {}
    for word, n in counts.items():
        nears = [other for other in counts if near(word, other)]
        best = min(nears, key=lambda other: (-counts[other], other), default=None)
        found[word] = (best if best and counts[best] >= 10 * n else None, n, len(nears))
    return found


@pytest.mark.parametrize("indexed", [8_000, 5])
def test_variants_match_brute_force(documents, monkeypatch, indexed):
    monkeypatch.setattr(spelling_variants, "INDEXED_WORDS", indexed)  # 5: crowded halves are cut into blocks
    draw = random.Random(3)
    words = ["".join(draw.choices("abé", k=draw.randint(3, 6))) for _ in range(250)]
    texts = [" ".join([word] * draw.choice([1, 2, 3, 40, 500])) for word in words]
    counts = {word: n for word, n in Counter(" ".join(texts).split()).items() if n >= 2}
    rows = spelling_variants.group_variants(documents(enumerate(texts)), min_length=3).collect()
    assert {r.word: (r.form, r.n, r.n_near) for r in rows} == brute_force(counts) and len(rows) == len(counts)
    forms = {r.word: r.form for r in rows}
    for r in rows:
        root = r.word
        while forms[root]:
            root = forms[root]
        assert r.root == root and r.form_n == counts.get(r.form)


def test_chains_of_forms_and_odd_rows(documents):
    # Made-up words; each is ten times as frequent as the one before.
    text = "abcdefghi " * 2 + "abcdefghX " * 20 + "abcdefgXX, " * 200 + "abcdeGHXX2" * 2000
    docs = documents([(1, text), (1, None), (None, ""), (2, "short ones"), (3, "ÀBCDEFGH àbcdefgh ÀBCDEFGH"), (4, "z" * 50_000), (4, "z" * 50_000)])
    rows = {r.word: r for r in spelling_variants.group_variants(docs.withColumns({"word": F.lit(1), "n": F.lit(2)})).collect()}
    assert rows.keys() == {"abcdefghi", "abcdefghx", "abcdefgxx", "abcdeghxx", "Àbcdefgh", "z" * 50_000}
    assert rows["abcdefghi"][1:] == ("abcdefghx", "abcdefgxx", 2, 1, 20)
    assert rows["abcdefgxx"][1:] == (None, "abcdefgxx", 200, 1, None)
    assert spelling_variants.group_variants(docs.limit(0)).collect() == []
