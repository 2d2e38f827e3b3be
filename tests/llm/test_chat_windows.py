"""Windows of conversations: an exact round trip, targets learnt once, and budgets kept. All chat turns are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from railpulse.llm import chat_windows
from railpulse.llm.chat_windows import Budget, unescape

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TYPES = "conv_id long, turn long, role string, text string"


def windows_of(conversations, budget):
    found = {}
    for w in chat_windows.format_conversations(conversations, PATH, budget).orderBy("segment", "window").collect():
        found.setdefault(w.conv_id, []).append(w)
    return found


@pytest.mark.parametrize("per_segment", [2, 64])
def test_every_turn_is_new_once(spark, per_segment):
    draw = random.Random(4)
    said = lambda: " ".join(draw.choices(["yes", "no", "<|end|>", "<\\|", "perhaps"], k=draw.choice([1, 9, 40, 150])))
    rows = [(c, 7 * t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], said()) for c in range(6) for t in range(10 ** (c % 3))]
    budget = Budget(window=400, history=100, windows_per_segment=per_segment, summed_turns=16)
    found = windows_of(spark.createDataFrame(draw.sample(rows, len(rows)), TYPES), budget)
    repeats = 0
    for c in range(6):
        own = [row[2:] for row in rows if row[0] == c]
        new, targets = [], []
        for number, w in enumerate(found[c]):
            turns = list(chat_windows.read_turns(w.text))
            new += turns[w.n_repeated :]
            targets += [unescape(w.text[m.start : m.start + m.length]) for m in w.loss]
            assert w.n_tokens <= budget.window or len(turns) - w.n_repeated == 1
            history = turns[: w.n_repeated]
            if number and own[0][0] == "system":
                assert history[0] == own[0]
                history = history[1:]
            before = new[: len(new) - len(turns) + w.n_repeated]
            assert history == before[len(before) - len(history) :]
            repeats += len(history)
        assert new == own and targets == [text for role, text in own if role == "assistant"]
    assert repeats


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "assistant", None), (1, 1, "user", "<|role|>\\"), (None, 1, "user", "a"), (2, 1, "assistant", "b"), (2, 1, "assistant", "b"), (3, 0, "system", "x" * 30_000), (3, 1, "assistant", "c")]
    conversations = spark.createDataFrame(rows, TYPES).withColumns({"tokens": F.lit(1), "offset": F.lit(2), "s": F.lit(3), "segment": F.lit(4)})
    found = windows_of(conversations, Budget())
    assert {c: [turn for w in ws for turn in list(chat_windows.read_turns(w.text))[w.n_repeated :]] for c, ws in found.items()} == {
        1: [("", ""), ("user", "<|role|>\\"), ("assistant", "")],
        None: [("user", "a")],
        2: [("assistant", "b")] * 2,
        3: [("system", "x" * 30_000), ("assistant", "c")],
    }
    read = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_windows.conversation_digests(conversations).collect()}
    assert read == {1: (3, 0), None: (1, 0), 2: (2, 2), 3: (2, 1)}
    assert chat_windows.conversation_digests(conversations.limit(0)).collect() == []


def test_escapes_are_reversible():
    draw = random.Random(1)
    for _ in range(2000):
        text = "".join(draw.choices("<\\|x", k=draw.randint(0, 9)))
        assert "<|" not in chat_windows.escape(text) and unescape(chat_windows.escape(text)) == text
