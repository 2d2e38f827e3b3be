"""Packing tokenised documents into training sequences of a fixed length.

Only documents longer than a sequence are cut. How the pieces combine depends
on their lengths alone, so the packing is planned on the histogram of lengths,
which has at most as many rows as a sequence has tokens, whatever the corpus.

The plan solves the configuration linear program: a configuration is a multiset
of lengths that fits one sequence, and the program asks for the fewest
configurations that cover the histogram. It is solved by multiplicative
weights: every length has a price, a knapsack dynamic program finds the most
valuable configuration at these prices, and lengths that get covered become
cheaper. The fractional solution is rounded down to whole, full sequences, and what it leaves
over is solved again; the last remainder is packed largest length first, each with
what fills its gap best. Spark then deals every piece its place in the planned sequences.

Nulls and odd rows: a null text is empty and becomes a piece with the end token
alone. Rows that repeat a doc_id, or have none, are packed as documents of their
own.
"""

from __future__ import annotations

import codecs
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railpulse.config import checkpoint_root, prepare_session
from railpulse.llm.tables import read_table

CAPACITY = 2048

#: Rows of one length that a single task numbers.
NUMBERED_ROWS = 50_000


#: The tokenizer writes bytes as letters: those that print in Latin-1 as they are, the others from U+0100 on.
HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = "".join(chr(256 + HIDDEN_BYTES.index(byte) if byte in HIDDEN_BYTES else byte) for byte in range(256))

#: How the tokenizer splits lower-case ASCII text before it merges bytes.
ASCII_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-z]+|[0-9]|[^a-z0-9\x20\x09-\x0D]+")


class ChunkIds(dict):
    """Token ids of the chunks between spaces or line ends, as bytes, remembered for the chunks seen lately.

    The tokenizer drops white space and never joins across it, so a text's ids are those of its
    chunks in a row. It also ignores case and splits letters from a closing comma or full stop.
    """

    LIMIT = 600_000

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.id_bytes = [k.to_bytes(4, "little") for k in range(self.tokenizer.get_vocab_size())]

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def of_word(self, word: str) -> bytes:
        """The ids of a word that the tokenizer neither changes nor splits before it merges its bytes."""
        letters, _ = codecs.charmap_decode(word.encode(), "strict", BYTE_LETTERS)
        return b"".join([self.id_bytes[token.id] for token in self.merge(letters)])

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        word = chunk.lower()
        if chunk.isascii() and "<|" not in chunk:  # which may begin a special token
            if word.isalpha() or (words := ASCII_WORDS.findall(word)) == [word]:
                ids = self.of_word(word)
            else:
                ids = b"".join([self[part] for part in words])
        elif len(chunk) > 1 and chunk[-1] in ",." and word[:-1].isalpha():
            ids = self[chunk[:-1]] + self[chunk[-1]]
        elif word.isalpha() and "ς" not in word and is_normalized("NFC", word):
            ids = self.of_word(word)
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        self[chunk] = ids
        return ids


#: One memory of chunks for each tokenizer file; Spark's Python workers outlive a task.
_CHUNK_IDS: dict[str, ChunkIds] = {}


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of ``docs`` (doc_id, text)."""

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk_ids = _CHUNK_IDS.setdefault(tokenizer_path, None) or ChunkIds(tokenizer_path)
        _CHUNK_IDS[tokenizer_path] = chunk_ids
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = chunk_ids.of_text(text or "") + bytes(4)
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((key, k, at // 4, len(own) // 4, zlib.crc32(own)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_configuration(prices: np.ndarray) -> np.ndarray:
    """Counts of each length in the most valuable configuration; ``prices[l]`` is the price of length l."""
    capacity = len(prices) - 1
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        worth = value[room - 1 :: -1][:room] + prices[1 : room + 1]
        last[room] = worth.argmax() + 1
        value[room] = worth[last[room] - 1]
    counts, room = np.zeros(capacity + 1, int), capacity
    while room > 0:  # lengths without a price stand for space left free
        counts[last[room]] += prices[last[room]] > 0
        room -= last[room]
    return counts


def solve_configurations(demand: np.ndarray, rounds: int = 150, rate: float = 0.05, bias: float = 1.1) -> list[tuple[np.ndarray, float]]:
    """(configuration, how often) that cover about ``demand``, by multiplicative weights."""
    capacity = len(demand) - 1
    # A long piece is worth more than short ones of the same size in all: short ones still fit anywhere later.
    size = (np.arange(capacity + 1) / capacity) ** bias
    wanted = np.maximum(demand, 1)
    covered, solution = np.zeros(capacity + 1), []
    for _ in range(rounds):
        open_lengths = (demand > 0) & (covered < demand)
        if not open_lengths.any():
            break
        counts = best_configuration(np.where(open_lengths, size * np.exp(-rate * covered / wanted), 0.0))
        held = counts > 0
        often = ((demand - covered)[held] / counts[held]).min()
        covered += often * counts
        solution.append((counts, often))
    return solution


def fill_largest_first(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """(configuration, repeats) that use up ``demand``: the largest length left, then what fills its gap best."""
    capacity, left, plan = len(demand) - 1, demand.copy(), []
    while left.any():
        counts = np.zeros_like(left)
        room = capacity
        largest = int(np.flatnonzero(left).max())
        counts[largest], room = 1, room - largest
        # reach[r]: the length that first made a filling of exactly r tokens possible
        reach = np.zeros(room + 1, int)
        reach[0] = -1
        for length in np.flatnonzero(left[: room + 1])[::-1]:
            for _ in range(min(int(left[length] - counts[length]), room // length)):
                new = np.flatnonzero((reach[length:] == 0) & (reach[: room + 1 - length] != 0))
                if not len(new):
                    break
                reach[new + length] = length
            if reach[room]:
                break
        at = int(np.flatnonzero(reach).max())
        while at > 0:
            if counts[reach[at]] >= left[reach[at]]:
                break
            counts[reach[at]] += 1
            at -= reach[at]
        held = counts > 0
        repeats = int((left[held] // counts[held]).min())
        left -= repeats * counts
        plan.append((counts, repeats))
    return plan


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[np.ndarray, int]]:
    """(configuration, repeats) that hold exactly the pieces of a histogram length -> count."""
    demand = np.zeros(capacity + 1, int)
    for length, count in histogram.items():
        demand[length] = count
    plan = [(np.eye(capacity + 1, dtype=int)[capacity], int(demand[capacity]))] if demand[capacity] else []
    demand[capacity] = 0
    lengths = np.arange(capacity + 1)
    while demand.sum() > 2 * capacity:
        solution = solve_configurations(demand)
        rounded = [(counts, int(often)) for counts, often in solution if often >= 1 and counts @ lengths == capacity]
        if not rounded:
            break
        for counts, repeats in rounded:
            demand -= repeats * counts
        plan += rounded
    return plan + fill_largest_first(demand)


def _slots(plan: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Columns length, first rank, first sequence, offset: piece number r of a length goes to its last slot with first rank <= r."""
    ranks, slots, sequence = {}, [], 0
    for counts, repeats in plan:
        offset = 0
        for length in np.repeat(np.arange(len(counts)), counts).tolist():
            slots.append((length, ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + repeats
            offset += length
        sequence += repeats
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def _numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, counting the pieces of each length from 0.

    A frequent length is split into buckets that are numbered apart and then shifted by the
    sizes of the buckets before them.
    """
    total = pieces.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / NUMBERED_ROWS).alias("buckets"))
    bucket = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("buckets"))
    dealt = pieces.join(F.broadcast(total), "length").withColumn("bucket", bucket).drop("buckets")
    sizes = dealt.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32"))
    shifts = sizes.select("length", "bucket", before.alias("shift"))
    return dealt.withColumn("inside", inside).join(shifts, ["length", "bucket"]).withColumn("rank", F.col("inside") - 1 + F.col("shift"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Place of every piece of ``docs`` (doc_id long, text string) in the packed sequences.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    checkpoint_root(docs.sparkSession)
    pieces = document_pieces(docs, tokenizer_path, capacity).checkpoint()
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = _slots(plan_sequences(histogram, capacity))
    keys = slots[:, 0] << 44 | slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy(np.int64) << 44 | rank.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": slots[at, 2] + rank.to_numpy(np.int64) - slots[at, 1], "offset": slots[at, 3]})

    placed = _numbered(pieces).withColumn("place", place("length", "rank"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus packed into sequences of 2048 tokens."""
    prepare_session(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), path)
