"""Conversations formatted for training, in windows of a token budget.

A window holds whole turns. It begins with the conversation's system turn, if it has one, repeats
some of the latest turns before it as history, and then goes on with new turns as far as the
budget allows. Every turn is new in exactly one window, and only the texts of new assistant turns
are under the loss mask, so no target is learnt twice.

Running totals of the turns' tokens say where windows begin and end. For a conversation of any
length, the totals come from stretches of turn numbers that are summed apart, and its turns are
dealt into segments of many windows, each with the turns that may serve it as history.
A task reads the turns in order and holds one window at a time.

The template marks turns with control strings that begin with ``<|``. Where a role or text
holds such a beginning, a backslash comes between the two characters, and one more where there are backslashes already, so that
reading a window back gives the very same turns.

Nulls and odd rows: a null text or role is empty. Turns are ordered by number, nulls first, then by role and text;
repeated rows are turns of their own, and rows without a conv_id form one conversation. A turn that
is longer than the budget leaves gets a window of its own, which then exceeds the budget. Only conv_id, turn, role and text are read.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.config import checkpoint_root, prepare_session
from railpulse.llm.byte_pairs import PATTERN
from railpulse.llm.tables import text_batches

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"


@dataclass(frozen=True)
class Budget:
    """Tokens of a window, and how many of them may repeat earlier turns."""

    window: int = 2048
    history: int = 512
    #: Tokens that the template adds to a turn.
    markup: int = 12
    #: A segment's new turns begin within so many windows' tokens.
    windows_per_segment: int = 64
    #: Turn numbers whose tokens are summed together.
    summed_turns: int = 1024


def escape(text: str) -> str:
    """``text`` without the beginnings of control strings."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn in a window."""
    at = 0
    while at < len(formatted):
        role_end = formatted.index(TEXT, at)
        start = role_end + len(TEXT)
        end = formatted.index(END, start)
        yield unescape(formatted[at + len(ROLE) : role_end]), unescape(formatted[start:end])
        at = end + len(END)


@lru_cache(1)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, kept for the later tasks of a Python worker."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("turns", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _token_counter(ranks_path: str):
    """A pandas UDF for the number of a text's tokens."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: len(encoding(ranks_path).encode_ordinary(text)))

    return count


def _with_offsets(turns: DataFrame, budget: Budget) -> DataFrame:
    """``turns`` with ``offset``, the tokens of the conversation before each turn.

    Stretches of turn numbers are summed apart and then shifted by the stretches before them.
    """
    stretch = F.floor(F.col("turn") / budget.summed_turns)
    turns = turns.withColumn("stretch", stretch)
    sums = turns.groupBy("conv_id", "stretch").agg(F.sum("tokens").alias("total"))
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(*(F.asc_nulls_first(c) for c in order)).rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("total").over(earlier(["conv_id"], ["stretch"])), F.lit(0))
    shifts = sums.select(F.col("conv_id").alias("c"), F.col("stretch").alias("s"), shift.alias("shift"))
    inside = F.coalesce(F.sum("tokens").over(earlier(["conv_id", "stretch"], ["turn", "role", "text"])), F.lit(0))
    joined = turns.withColumn("inside", inside).join(shifts, turns["conv_id"].eqNullSafe(F.col("c")) & turns["stretch"].eqNullSafe(F.col("s")))
    return joined.withColumn("offset", F.col("shift") + F.col("inside")).drop("c", "s", "shift", "inside", "stretch")


def _segments(turns: DataFrame, budget: Budget) -> DataFrame:
    """Turns by conv_id and segment, with ``part``: 0 for the system turn, 1 for history, 2 for a new turn.

    The system turn and the turns that may serve as history are repeated in the segments that need them.
    """
    width = budget.window * budget.windows_per_segment
    segment = F.floor(F.col("offset") / width)
    system = (F.col("offset") == 0) & (F.col("role") == "system")
    new = turns.withColumn("segment", segment)
    # A turn that the next segment may repeat begins at most the history's length before it.
    late = (F.col("offset") >= (F.col("segment") + 1) * width - budget.history) & ~system
    history = new.where(late).withColumn("segment", F.col("segment") + 1)
    first = turns.where(system).select("conv_id", *(F.col(c).alias(f"s_{c}") for c in ("turn", "role", "text", "tokens", "offset")))
    later = new.where("segment > 0").select(F.col("conv_id").alias("c"), "segment").distinct()
    repeated = later.join(first, F.col("c").eqNullSafe(F.col("conv_id")))
    repeated = repeated.select("conv_id", "segment", *(F.col(f"s_{c}").alias(c) for c in ("turn", "role", "text", "tokens", "offset")))
    columns = ["conv_id", "segment", "turn", "role", "text", "tokens", "offset"]
    parts = [repeated.select(*columns, F.lit(0).alias("part")), history.select(*columns, F.lit(1).alias("part"))]
    return new.select(*columns, F.lit(2).alias("part")).unionByName(parts[0]).unionByName(parts[1])


def choose_windows(turns: Iterable[tuple[int, str, str, int]], budget: Budget) -> Iterator[tuple[list[tuple[int, str, str, int]], int]]:
    """The turns of every window of one segment, and how many of them are repeated.

    ``turns`` are (part, role, text, tokens) in order.
    """
    system: list[tuple[int, str, str, int]] = []
    past: list[tuple[int, str, str, int]] = []
    held: list[tuple[int, str, str, int]] = []
    repeated = used = 0
    for number, turn in enumerate(turns):
        part, role, _, tokens = turn
        if part == 0:
            system = [turn]
        elif part == 1:
            past.append(turn)
        else:
            if held and used + tokens > budget.window:
                yield held, repeated
                past, held = [t for t in held if not system or t is not system[0]], []
            if not held:
                used = sum(t[3] for t in system)
                room = min(budget.history, budget.window - used - tokens)
                latest = len(past)
                while latest and past[latest - 1][3] <= room:
                    latest -= 1
                    room -= past[latest][3]
                held = system + past[latest:]
                used = sum(t[3] for t in held)
                repeated = len(held)
            held.append(turn)
            used += tokens
            if number == 0 and role == "system":
                system = [turn]
    if held:
        yield held, repeated


def format_window(turns: list[tuple[int, str, str, int]], repeated: int) -> tuple[str, list[dict[str, int]]]:
    """A window's text and its loss mask: the places of the new assistant turns' texts."""
    written, mask, at = [], [], 0
    for number, (_, role, text, _) in enumerate(turns):
        head, body = ROLE + escape(role) + TEXT, escape(text)
        if role == "assistant" and number >= repeated:
            mask.append({"start": at + len(head), "length": len(body)})
        written += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(written), mask


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches in turn."""
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "window": pa.int32(),
        "text": pa.string(),
        "n_repeated": pa.int32(),
        "n_tokens": pa.int64(),
        "loss": pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()})),
    }
)
WINDOW_TYPES = "conv_id long, segment long, window int, text string, n_repeated int, n_tokens long, loss array<struct<start:long,length:long>>"


def format_conversations(conversations: DataFrame, ranks_path: str, budget: Budget = Budget()) -> DataFrame:
    """Training windows of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, segment and window (their order), text, n_repeated (turns at the window's start that an
    earlier window had as new), n_tokens, and loss, the places in the text that count as targets.
    """
    checkpoint_root(conversations.sparkSession)
    plain = conversations.select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turns = plain.withColumn("tokens", _token_counter(ranks_path)("text") + budget.markup)
    dealt = _segments(_with_offsets(turns, budget).checkpoint(), budget)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for (conversation, segment), own in groupby(_rows(batches), lambda row: row[:2]):
            for number, (held, repeated) in enumerate(choose_windows((row[2:] for row in own), budget)):
                text, mask = format_window(held, repeated)
                rows.append((conversation, segment, number, text, repeated, sum(t[3] for t in held), mask))
                if len(rows) == 500:
                    yield _batch(rows, WINDOW_SCHEMA)
                    rows = []
        yield _batch(rows, WINDOW_SCHEMA)

    ordered = dealt.repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment", "part", "offset")
    return ordered.select("conv_id", "segment", "part", "role", "text", "tokens").mapInArrow(write, WINDOW_TYPES)


READ_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
READ_TYPES = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of every conversation hold: its turns, each once, and the texts under the loss mask, as counts and digests."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conversation, own in groupby(_rows(batches), lambda row: row[0]):
            turns, targets = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, repeated, mask in own:
                formatted_chars += len(text)
                for role, said in list(read_turns(text))[repeated:]:
                    turns.update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                    n_turns += 1
                for place in mask:
                    target = unescape(text[place["start"] : place["start"] + place["length"]])
                    targets.update(target.encode("utf-8", "replace"))
                    loss_chars += len(target)
            found.append((conversation, n_turns, turns.hexdigest(), loss_chars, targets.hexdigest(), formatted_chars))
        yield _batch(found, READ_SCHEMA)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "window")
    return ordered.select("conv_id", "text", "n_repeated", "loss").mapInArrow(read, READ_TYPES)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read them back."""
    prepare_session(conversations.sparkSession)
    text_batches(conversations.sparkSession)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return read_back(format_conversations(conversations, path))
