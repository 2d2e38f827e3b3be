"""Periodic runs: stretches of a text that say the same words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are identical,
for its smallest period, of at least ``min_length`` words and four periods, that no
neighbouring word extends.

Runs are searched for at dyadic scales. At the scale of n words, a run with a period of n to
2n - 1 words holds a whole block of n words that comes again one period later, inside the
window of 2n - 1 words after the block. Where a block occurs in its window, the sum of
squared differences of their words' numbers is zero. These sums come from a
convolution, computed by a number-theoretic transform: integers modulo a prime,
without rounding. Each distance found is the seed of an extension to both
sides that compares the words themselves, so a sum that is zero modulo the prime by
chance does no harm.

A word of a run comes again within one period. Blocks with a word that
doesn't can be left out before the transform, which in ordinary text leaves hardly any.

Every task works on its own documents, so there is no shuffle. Memory holds one batch of documents.

Nulls and odd rows: a null, empty or blank text has no words and no runs. Rows
that repeat a doc_id, or have none, are treated each on their own. Only doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.config import prepare_session
from railpulse.llm.tables import text_batches

#: A prime below 2**31 with a transform of every length up to 2**27, and a generator of its residues.
PRIME = 15 * 2**27 + 1
GENERATOR = 31

#: Words searched together, and numbers transformed together.
SEARCHED_WORDS = 1 << 18
TRANSFORMED = 1 << 19

PERIODS = 4

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN_TYPES = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def transform(rows: np.ndarray, root: int) -> np.ndarray:
    """Number-theoretic transform of every row; ``root`` has the order of the rows' length, a power of two."""
    many, size = rows.shape
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate((powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME))
    rows = rows.reshape(many, size, 1)
    while rows.shape[1] > 1:
        half, stride = rows.shape[1] // 2, rows.shape[2]
        low, high = rows[:, :half], rows[:, half:]
        turned = (low + (PRIME - high)) % PRIME * powers[::stride, None] % PRIME
        rows = np.stack(((low + high) % PRIME, turned), axis=2).reshape(many, half, 2 * stride)
    return rows.reshape(many, size)


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of squared differences, modulo the prime, of each block of n numbers and the n places of its window of 2n."""
    many, n = blocks.shape
    root = pow(GENERATOR, (PRIME - 1) // (2 * n), PRIME)
    reverse = np.zeros_like(windows)
    reverse[:, :n] = blocks[:, ::-1]
    product = transform(reverse, root) * transform(windows, root) % PRIME
    scale = np.uint64(2 * pow(2 * n, -1, PRIME) % PRIME)
    crossed = transform(product, pow(root, -1, PRIME))[:, n - 1 : -1] * scale % PRIME
    sums = np.zeros((many, 2 * n + 1), np.uint64)
    np.cumsum(windows * windows % PRIME, axis=1, out=sums[:, 1:])
    own = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    return (own + sums[:, n:-1] - sums[:, :n] + (PRIME - crossed)) % PRIME


def stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest range around ``at`` whose words equal those one period later; both ends of ``words`` are unique."""
    end, step = at, 64
    while True:
        later = words[end + period : end + period + step]
        differ = np.flatnonzero(words[end : end + len(later)] != later)
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + step, 2 * step
    start, step = at, 64
    while True:
        low = max(start - step, 0)
        differ = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1, end
        start, step = low, 2 * step


def find_runs(words: np.ndarray, min_length: int) -> list[tuple[int, int, int]]:
    """Sorted (start, period, length) of all runs in ``words``, numbers of which the first and last are unique."""
    total = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(total, total)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    runs: dict[tuple[int, int], int] = {}
    # Of the run that reaches furthest at each place: its end and period.
    reach, period_at = np.zeros(total, np.int64), np.ones(total, np.int64)
    n = 1
    while PERIODS * n <= total:
        # A run of this scale holds its first whole block and the next, each with words that all come again soon.
        soon = again < 2 * n
        starts = n * np.flatnonzero(soon[:-1] & soon[1:])
        starts = starts[reach[starts] < starts + 3 * n]  # inside a run, all distances are multiples of its period
        many = max(1, TRANSFORMED // (2 * n))
        for part in np.split(starts, range(many, len(starts), many)):
            places = part[:, None] + np.arange(3 * n)
            numbers = np.where(places < total, words[np.minimum(places, total - 1)], total).astype(np.uint64)
            found, distance = np.nonzero(squared_differences(numbers[:, :n], numbers[:, n:]) == 0)
            for at, period in zip(part[found].tolist(), (distance + n).tolist(), strict=True):
                if at + period >= total or (at + period + n <= reach[at] and period % period_at[at] == 0):
                    continue
                start, end = stretch(words, at, period)
                end += period
                if end - start >= max(min_length, PERIODS * period):
                    runs[start, end] = min(period, runs.get((start, end), period))
                    further = start + np.flatnonzero(reach[start:end] < end)
                    reach[further], period_at[further] = end, period
        again = again[: len(again) // 2 * 2].reshape(-1, 2).max(axis=1)  # of each block of the next scale
        n *= 2
    return sorted((start, period, end - start) for (start, end), period in runs.items())


class WordNumbers(dict):
    """Numbers of words, in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def search_texts(texts: list[list[bytes]], min_length: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """(start, length, period) of the runs of every text, and its words without repeats; texts are lists of words."""
    numbers = WordNumbers()
    ends = np.cumsum([len(words) + 1 for words in texts])
    codes = np.empty(int(ends[-1]) + 1, np.int64)
    codes[0] = -1
    at = 1
    for words in texts:
        codes[at : at + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        at += len(words) + 1
    # What stands between two texts is unique, so that no run crosses it.
    codes[np.concatenate(([0], ends))] = len(numbers) + np.arange(len(texts) + 1)
    runs = find_runs(codes, min_length)
    owner = np.searchsorted(ends, [run[0] for run in runs]).tolist()
    own: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for k, (start, period, length) in zip(owner, runs, strict=True):
        own[k].append((start - int(ends[k]) + len(texts[k]), length, period))
    for words, found in zip(texts, own, strict=True):
        if found:
            kept = np.ones(len(words), bool)
            for start, length, period in found:
                kept[start + period : start + length] = False
            words = [words[k] for k in np.flatnonzero(kept).tolist()]
        yield found, b" ".join(words)


def _portions(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in lists of texts with a bounded number of words, or one text."""
    portion, held = [], 0
    for text in texts:
        words = (text or "").encode("utf-8", "replace").split()  # bytes are split at ASCII blanks alone
        if portion and held + len(words) > SEARCHED_WORDS:
            yield portion
            portion, held = [], 0
        portion.append(words)
        held += len(words)
    if portion:
        yield portion


def collapse_runs(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """doc_id, runs and collapsed text of every row of ``docs`` (doc_id, text).

    ``runs`` has start (the word's number, from 0), length and period of each run, by start, then
    period. ``collapsed`` has the text's words joined by single spaces, without those that any run holds after its first period.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for portion in _portions(batch.column("text").to_pylist()):
                for found, text in search_texts(portion, min_length):
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                    collapsed.append(text.decode())
            columns = [batch.column("doc_id"), pa.array(runs, pa.list_(RUN_TYPE)), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, RUN_TYPES)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the run with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods, the one that starts first counts, then that of the smallest period.
    """
    prepare_session(docs.sparkSession)
    text_batches(docs.sparkSession)
    order = lambda run: F.struct((run["length"] / run["period"]).alias("periods"), -run["start"], -run["period"], run.alias("run"))
    best = F.array_max(F.transform("runs", order))["run"]
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
