"""Byte-level BPE encoding and decoding by recursive DuckDB queries inside Spark's tasks.

A text is split by the tokenizer's pattern. The pieces a task hasn't met lately
become rows of (word, position, token), one per byte, which join the merge table;
each step of the recursion merges every word's leftmost pair of the least rank,
until no pair is left to merge. That takes as many steps as a word has merges, so the few
very long pieces keep their pairs in a heap instead. Decoding joins the tokens with the vocabulary and
aggregates their bytes in order.

Every task encodes its own documents, so there is no shuffle. Memory holds one
batch of documents and a bounded number of known words.

Nulls and odd rows: a null text is empty and has no tokens. Rows that repeat a
doc_id, or have none, are encoded each on their own.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.config import prepare_session
from railpulse.llm.tables import read_table, text_batches

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The least pair is found by rank, then place: both are packed into one number.
ENCODE_SQL = """
WITH RECURSIVE token AS (
    SELECT word, place, id, false AS done FROM bytes_of_words
    UNION ALL (
        WITH pair AS MATERIALIZED (
            SELECT word, place, id, lead(id) OVER w AS after, lag(place) OVER w AS before
            FROM token WHERE NOT done WINDOW w AS (PARTITION BY word ORDER BY place)
        ), least AS (
            SELECT word, min((merged::BIGINT << 32) | place) AS best
            FROM pair JOIN merges ON merges.first = id AND merges.second = after GROUP BY word
        )
        SELECT word, place, CASE WHEN place = best & 4294967295 THEN (best >> 32)::INT ELSE id END, best IS NULL
        FROM pair LEFT JOIN least USING (word)
        WHERE best IS NULL OR before IS DISTINCT FROM (best & 4294967295)
    )
)
SELECT word, place, id FROM token WHERE done ORDER BY word, place
"""

DECODE_SQL = """
SELECT unhex(string_agg(hex(vocabulary.bytes), '' ORDER BY place)) AS bytes
FROM tokens JOIN vocabulary USING (id) GROUP BY word ORDER BY word
"""

ENCODED_TYPES = "doc_id long, ids binary, decoded binary"


class BytePairs:
    """The encoder of one rank file, with the words it has met lately."""

    #: So many words are kept, and as many older ones until that number is reached again.
    LIMIT = 500_000
    #: Longest piece, in bytes, that is encoded by the recursive query.
    LONGEST = 200

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.older: dict[str, tuple[bytes, bytes]] = {}
        pairs = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        self.pairs = {(first, second): merged for first, second, merged in pairs}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        merges = pd.DataFrame(pairs, columns=["first", "second", "merged"], dtype="int32")
        vocabulary = pd.DataFrame({"id": list(ranks.values()), "bytes": list(ranks)}).astype({"id": "int32"})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")

    def merge_long(self, raw: bytes) -> list[int]:
        """The ids of a long piece: the leftmost pair of the least rank merges, until none is left."""
        ids = self.of_byte[np.frombuffer(raw, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(place: int) -> None:
            if place >= 0 and after[place] < len(ids):
                pair = ids[place], ids[after[place]]
                if pair in self.pairs:
                    heapq.heappush(heap, (self.pairs[pair], place, *pair))

        for place in range(len(ids)):
            offer(place)
        while heap:
            merged, place, *pair = heapq.heappop(heap)
            gone = after[place]
            if gone == len(ids) or [ids[place], ids[gone]] != pair:
                continue
            ids[place], ids[gone], after[place] = merged, -1, after[gone]
            if after[place] < len(ids):
                before[after[place]] = place
            offer(before[place])
            offer(place)
        return [token for token in ids if token >= 0]

    def decode(self, tokens: pd.DataFrame) -> list[bytes]:
        """The bytes of every word of ``tokens`` (word, place, id), in the order of word."""
        self.db.register("tokens", tokens)
        return [row[0] for row in self.db.execute(DECODE_SQL).fetchall()]

    def learn(self, words: list[str]) -> None:
        """Encode words and decode them again."""
        raw = [word.encode("utf-8", "replace") for word in words]
        long = {k: self.merge_long(b) for k, b in enumerate(raw) if len(b) > self.LONGEST}
        raw = [b"" if k in long else b for k, b in enumerate(raw)]
        lengths = np.array([len(b) for b in raw])
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        table = {"word": np.repeat(np.arange(len(raw)), lengths), "place": place, "id": self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]}
        self.db.register("bytes_of_words", pd.DataFrame(table).astype("int32"))
        tokens = self.db.execute(ENCODE_SQL).df()
        if long:
            merged = [pd.DataFrame({"word": k, "place": range(len(found)), "id": found}) for k, found in long.items()]
            tokens = pd.concat([tokens, *merged]).sort_values(["word", "place"]).astype("int32")
        ids = tokens["id"].to_numpy().astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(tokens["word"], minlength=len(raw)))
        start = 0
        for word, end, decoded in zip(words, ends.tolist(), self.decode(tokens), strict=True):
            self.known[word] = (ids[start:end], decoded)
            start = end

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """(ids as little-endian unsigned 32-bit integers, decoded bytes) of each text."""
        if len(self.known) > self.LIMIT:
            self.older, self.known = self.known, {}
        pieces = [self.split(text) for text in texts]
        new = set().union(*pieces) - self.known.keys()
        again = new & self.older.keys()
        self.known.update((word, self.older[word]) for word in again)
        new -= again
        if new:
            self.learn(sorted(new))
        for words in pieces:
            found = [self.known[word] for word in words]
            yield b"".join([ids for ids, _ in found]), b"".join([decoded for _, decoded in found])


#: One encoder for each rank file; Spark's Python workers outlive a task.
_ENCODERS: dict[str, BytePairs] = {}


def _encoded(batches: Iterable[pd.DataFrame], path: str) -> Iterator[tuple[pd.Series, list[tuple[bytes, bytes]]]]:
    if path not in _ENCODERS:
        _ENCODERS[path] = BytePairs(path)
    for batch in batches:
        for at in range(0, len(batch), 250):
            part = batch.iloc[at : at + 250]
            yield part["doc_id"].astype("Int64"), list(_ENCODERS[path].encode([text or "" for text in part["text"]]))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit integers) and decoded bytes of ``docs`` (doc_id, text)."""

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, found in _encoded(batches, ranks_path):
            yield pd.DataFrame({"doc_id": keys.array, "ids": [i for i, _ in found], "decoded": [d for _, d in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, ENCODED_TYPES)


def digest_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the ids and of the decoded bytes; keeps texts inside the tasks."""

    def digest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for keys, found in _encoded(batches, ranks_path):
            rows = [(len(ids) // 4, sha(ids), sha(decoded)) for ids, decoded in found]
            table = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield table.assign(doc_id=keys.array)

    types = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(digest, types)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document of the corpus."""
    prepare_session(spark)
    text_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return digest_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), path)
