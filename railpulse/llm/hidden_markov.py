"""A hidden Markov language model of the corpus and the likelihood of every document under it.

Latent states emit word classes (by a word's ending), and a class emits its words
by their smoothed frequency. Both halves are learnt from all training documents:
word counts by a distributed aggregation, the states by Baum-Welch, whose
expected counts every partition adds up over its own documents. The likelihood
of a text is exact: the scaled forward recursion runs over its whole length.

Documents travel in blocks of about a million tokens. A block lists each of its
words once, so a frequent word costs one row per block in the shuffles. A block
holds at least one whole document.

Nulls and odd rows: a null text is empty and consists of its end alone. Rows that
repeat a doc_id, or have none, are documents of their own.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.config import prepare_session, work_dir
from railpulse.llm.tables import read_table, text_batches

#: The end of a text as a token; no word is empty.
END = b""

BLOCK_TYPES = (
    "block long, doc_ids array<long>, held array<boolean>, lengths array<int>, "
    "codes binary, words array<binary>, counts array<long>, classes array<int>"
)
SCORE_TYPES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class ModelShape:
    states: int = 8
    classes: int = 512
    iterations: int = 8
    #: Training reads a document in windows of so many tokens; scoring reads it whole.
    window: int = 64
    #: Added to every expected count.
    smoothing: float = 0.1
    block_tokens: int = 1_000_000


@dataclass
class Markov:
    """start[0] begins documents, start[1] later windows; moves[i, j]; emits[state, class]."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, shape: ModelShape) -> Markov:
        k = shape.states
        parts = np.split(counts + shape.smoothing, [2 * k, 2 * k + k * k])
        return cls(*(p / p.sum(axis=1, keepdims=True) for p in (parts[0].reshape(2, k), parts[1].reshape(k, k), parts[2].reshape(k, -1))))


class WordCodes(dict):
    """Numbers words in the order they first occur."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def word_class(word: bytes, classes: int) -> int:
    return 0 if word == END else 1 + zlib.crc32(word[-2:]) % (classes - 1)


def _blocks(shape: ModelShape):
    def close(ids: WordCodes, docs: list[tuple], codes: list[np.ndarray]) -> pd.DataFrame:
        joined = np.concatenate(codes)
        trained = np.repeat([not held for _, held, _ in docs], [n for _, _, n in docs])
        row = {
            "block": uuid.uuid4().int >> 65,
            "doc_ids": [d[0] for d in docs],
            "held": [d[1] for d in docs],
            "lengths": [d[2] for d in docs],
            "codes": joined.tobytes(),
            "words": list(ids),
            "counts": np.bincount(joined[trained], minlength=len(ids)),
            "classes": [word_class(w, shape.classes) for w in ids],
        }
        return pd.DataFrame([row])

    def build(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, docs, codes, held = WordCodes(), [], [], 0
        for batch in batches:
            keys = [None if pd.isna(key) else int(key) for key in batch["doc_id"]]
            for key, held_out, text in zip(keys, batch["held_out"], batch["text"], strict=True):
                # Bytes are split at ASCII blanks and lower-cased in A-Z only.
                words = (text or "").encode("utf-8", "replace").lower().split()
                words.append(END)
                codes.append(np.fromiter(map(ids.__getitem__, words), np.uint32, len(words)))
                docs.append((key, bool(held_out), len(words)))
                held += len(words)
                if held >= shape.block_tokens:
                    yield close(ids, docs, codes)
                    ids, docs, codes, held = WordCodes(), [], [], 0
        if docs:
            yield close(ids, docs, codes)

    return build


def expected_counts(model: Markov, seen: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of windows ``seen`` (row: classes, padded with the number of classes).

    ``first`` tells which windows begin a document. The counts are those of start, moves and emits in a row.
    """
    k, classes = model.emits.shape
    emits = np.hstack([model.emits, np.ones((k, 1))])
    # States come first and windows second, so that every step works on contiguous rows.
    columns = np.ascontiguousarray(seen.T)
    forward, ahead = np.empty((len(columns), k, len(seen))), np.empty((len(columns), k, len(seen)))
    state = model.start[np.where(first, 0, 1)].T
    for t, column in enumerate(columns):
        likely = np.take(emits, column, axis=1)
        state = (model.moves.T @ state if t else state) * likely
        scale = state.sum(axis=0)
        forward[t] = state = state / scale
        ahead[t] = likely / scale
    moves, emitted = np.zeros((k, k)), np.zeros((k, classes + 1))
    backward = np.ones((k, len(seen)))
    for t in range(len(columns) - 1, -1, -1):
        share = forward[t] * backward
        # A later window begins with the last token of the one before it, which has counted that token.
        own = np.where(t or first, columns[t], classes)
        for s in range(k):
            emitted[s] += np.bincount(own, share[s], classes + 1)
        if t:
            coming = ahead[t] * backward
            backward = model.moves @ coming
            moves += forward[t - 1] @ (coming * (columns[t] < classes)).T
    start = np.stack([share[:, first].sum(axis=1), share[:, ~first].sum(axis=1)])
    return np.concatenate([start.ravel(), (moves * model.moves).ravel(), emitted[:, :-1].ravel()])


def _windows(row, shape: ModelShape) -> tuple[np.ndarray, np.ndarray]:
    """The training documents of a block as windows of classes, and which begin a document.

    Windows of one document overlap by a token, so that each step from token to token lies in one of them.
    """
    classes = np.asarray(row.classes)[np.frombuffer(row.codes, np.uint32)]
    lengths = np.asarray(row.lengths)
    starts, train = np.cumsum(lengths) - lengths, ~np.asarray(row.held, bool)
    starts, lengths = starts[train], lengths[train]
    stride = shape.window - 1
    pieces = np.maximum(-(-(lengths - 1) // stride), 1)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = (np.repeat(starts, pieces) + number * stride)[:, None] + np.arange(shape.window)
    inside = at < np.repeat(starts + lengths, pieces)[:, None]
    return np.where(inside, classes[np.minimum(at, len(classes) - 1)], shape.classes), number == 0


def train_states(blocks: DataFrame, class_tokens: np.ndarray, shape: ModelShape) -> Markov:
    """Baum-Welch over all training documents; a pass is one job whose result has a fixed size."""
    k = shape.states
    rng = np.random.default_rng(3)
    share = (class_tokens + 1) / (class_tokens + 1).sum()
    emits = share * rng.uniform(0.5, 1.5, (k, shape.classes))
    moves = np.eye(k) * 2 + rng.uniform(0.5, 1.5, (k, k)) / k
    model = Markov(np.full((2, k), 1 / k), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))
    for _ in range(shape.iterations):

        def count(batches: Iterable[pd.DataFrame], model: Markov = model) -> Iterator[pd.DataFrame]:
            total = np.zeros(2 * k + k * k + k * shape.classes)
            for batch in batches:
                for row in batch.itertuples(index=False):
                    seen, first = _windows(row, shape)
                    for at in range(0, len(seen), 2048):
                        total += expected_counts(model, seen[at : at + 2048], first[at : at + 2048])
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

        sums = blocks.select("held", "lengths", "codes", "classes").mapInPandas(count, "place int, value double")
        counts = np.zeros(2 * k + k * k + k * shape.classes)
        for row in sums.groupBy("place").agg(F.sum("value").alias("value")).collect():
            counts[row["place"]] = row["value"]
        model = Markov.from_counts(counts, shape)
    return model


def log_likelihood(model: Markov, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 probability of each class sequence; ``classes`` holds them in a row."""
    order = np.argsort(-lengths, kind="stable")
    starts, ordered = (np.cumsum(lengths) - lengths)[order], lengths[order]
    emits, found = np.ascontiguousarray(model.emits.T), np.zeros(len(lengths))
    state = np.repeat(model.start[:1], len(lengths), axis=0)
    active = len(lengths) - np.searchsorted(ordered[::-1], np.arange(ordered[0]), side="right")
    for t, n in enumerate(active.tolist()):  # the n longest texts have a token t
        state = (state[:n] @ model.moves if t else state) * emits[classes[starts[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        found[:n] += np.log10(scale)
    result = np.empty(len(lengths))
    result[order] = found
    return result


def score_documents(docs: DataFrame, held_out: Column, root: str, shape: ModelShape = ModelShape()) -> DataFrame:
    """Likelihood of every document of ``docs`` (doc_id long, text string).

    The model learns from those for which ``held_out`` isn't true. ``root`` is a new
    folder that all executors reach. Returns doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score (word frequencies alone) and score, both log10.
    """
    spark = docs.sparkSession
    columns = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    columns.mapInPandas(_blocks(shape), BLOCK_TYPES).write.option("compression", "zstd").parquet(f"{root}/blocks")
    blocks = spark.read.parquet(f"{root}/blocks")

    entries = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts", "classes")).alias("place", "w"))
    entries = entries.select("block", "place", "w.words", "w.counts", "w.classes")
    totals = entries.where("counts > 0").groupBy("words").agg(F.sum("counts").alias("total"), F.max("classes").alias("class"))
    totals.write.option("compression", "zstd").parquet(f"{root}/words")
    totals = spark.read.parquet(f"{root}/words")
    tokens, kinds = np.zeros(shape.classes), np.zeros(shape.classes)
    for row in totals.groupBy("class").agg(F.sum("total").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        tokens[row["class"]], kinds[row["class"]] = row["n"], row["v"]
    model = train_states(blocks, tokens, shape)

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                codes, lengths = np.frombuffer(row.codes, np.uint32), np.asarray(row.lengths)
                classes, counts = np.asarray(row.classes), np.zeros(len(row.classes))
                if row.places is not None:
                    counts[np.asarray(row.places)] = row.totals
                starts = np.cumsum(lengths) - lengths
                add = lambda per_word: np.add.reduceat(per_word[codes], starts)
                in_class = np.log10((counts + 1) / (tokens + kinds + 1)[classes])
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], "Int64"),
                        "held_out": row.held,
                        "n_tokens": lengths,
                        "n_known": add((counts > 0).astype(np.int64)),
                        "train_tokens": int(tokens.sum()),
                        "base_score": add(np.log10((counts + 1) / (tokens.sum() + kinds.sum() + 1))),
                        "score": add(in_class) + log_likelihood(model, classes[codes], lengths),
                    }
                )

    known = entries.select("block", "place", "words").join(totals.select("words", "total"), "words")
    known = known.groupBy("block").agg(F.collect_list(F.struct("place", "total")).alias("known"))
    known = known.select("block", F.col("known.place").alias("places"), F.col("known.total").alias("totals"))
    return blocks.drop("words", "counts").join(known, "block", "left").drop("block").mapInPandas(score, SCORE_TYPES)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document, learnt from six sevenths of the corpus."""
    prepare_session(spark)
    text_batches(spark)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return score_documents(docs, held_out, work_dir(spark, "hidden_markov"))
