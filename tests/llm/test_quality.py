"""Line-first cleaning against a plain Python count, and its verdicts on odd rows."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from railpulse.llm.quality import judge_documents

PROSE = " ".join(f"word{i} follows word{i + 1} here." for i in range(20))

# Made up for the test: blanks of every kind, repeats, symbols and characters beyond the basic plane.
ODD = [
    "",
    "   \n\t\n",
    "one",
    "a b c a b c",
    "a a a a a a a",
    "x\x0by\x0cz\r\nx y z\n\nx y z\n",
    "café \U0001f600 #1 <b> $5 100% a|b &c *",
    "no break   space",
    PROSE,
    PROSE + "\n" + PROSE,
]


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(covered),
    )


def judged(df):
    return {r.doc_id: r.quality for r in judge_documents(df).collect()}


def test_measures_match_plain_count(documents):
    rows = [*enumerate(ODD), (len(ODD), None)]
    got = judged(documents(rows))
    for key, text in rows:
        assert tuple(got[key])[:5] == brute_force(text), text


def test_measures_match_on_sample_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    for key, q in judged(docs.select("doc_id", "text")).items():
        assert tuple(q)[:5] == brute_force(texts[key])


def test_failing_lines_go_and_documents_losing_too_much_are_rejected(documents):
    menu = "Home | News | Sport | Contact"
    shouting = " ".join(["BUY!!!"] * 3 + [f"NOW{i}!!!" for i in range(60)])
    got = judged(documents([(1, f"{menu}\n{PROSE}"), (2, PROSE), (3, shouting), (4, None), (5, "short")]))
    assert got[1].kept and got[1].cleaned_text == PROSE and got[1].lost_chars == 23
    assert got[2].kept and got[2].cleaned_text == PROSE and got[2].lost_chars == 0
    assert not got[3].kept and not got[3].base_failed
    assert not got[4].kept and got[4].base_failed and got[4].cleaned_text is None
    assert not got[5].kept and got[5].base_failed


def test_lines_that_mention_a_phrase_stay(documents):
    prose = ["She had to sign in at the front desk before the meeting started.", "At home, the privacy policy was read by all of us.", "Home is where we were."]
    frame = ["Sign in", "© 2023 All rights reserved.", "Home", " About us ", "We use cookies. Accept cookies!", "Privacy Policy - Terms of Use"]
    lines = [PROSE, *prose, *frame]
    assert judged(documents([(1, "\n".join(lines))]))[1].cleaned_text == "\n".join([PROSE, *prose])


def test_clashing_columns_empty_table_and_repeated_rows(documents):
    rows = documents([(1, PROSE), (1, PROSE), (None, PROSE)])
    crowded = rows.select("*", *(F.lit(0).alias(c) for c in ("quality", "words", "_text", "hash", "a.b")))
    out = judge_documents(crowded)
    assert out.columns == ["doc_id", "text", "words", "_text", "hash", "a.b", "quality"]
    assert [r.quality.kept for r in out.collect()] == [True] * 3
    assert judge_documents(rows.limit(0)).count() == 0


def test_one_scan_without_shuffle_or_python(spark, sf001):
    plan = judge_documents(spark.read.parquet(f"{sf001}/documents.parquet"))._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Python" not in plan
