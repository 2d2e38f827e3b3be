"""Words of a corpus that differ by one letter, grouped under their most frequent spelling.

Two words are near if one becomes the other by inserting, deleting or replacing a
single letter. One half of the shorter word is then free of the difference. So every
near word is found by matching a half exactly and letting the search go on
across the other half with one error.

The search runs on an index of the vocabulary's suffixes: the words, each after a delimiter,
and the ranks of all suffixes. Words that continue a match lie in one interval of ranks, and
one more letter on the left narrows the interval with two look-ups. Matches of a
first half have to grow to the right, so those words are indexed and searched in reverse.

The vocabulary is dealt by exact halves, so that every task indexes and searches a bounded part of it.
A half that very many words share is cut into blocks, and its words search
each block. Pairs are counted where they are found and never written out.

Nulls and odd rows: a null text has no words. Rows that repeat a text count each time. Only text is read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.config import checkpoint_root, prepare_session
from railpulse.llm.tables import text_batches

LETTERS = r"A-Za-zÀ-ÿ"

#: Words indexed together. Of a half that more words share, each block is indexed apart.
INDEXED_WORDS = 8_000

#: A form is at least so many times as frequent as the word.
DOMINANCE = 10

FOUND_TYPES = "word string, n_near long, form string, form_n long"


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n) of the letter runs of all texts, A to Z in lower case, that are long and frequent enough."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = re.compile(f"[{LETTERS}]{{{min_length},}}").findall
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch["text"]:
                # As bytes, only ASCII letters change case.
                found.update(find((text or "").encode("utf-8", "replace").lower().decode()))
            yield pd.DataFrame(list(found.items()), columns=["word", "n"])

    counted = docs.select("text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class SuffixIndex:
    """Suffixes of distinct words, sorted, with the letters before them counted up to every rank.

    ``codes`` are the letters of all words, numbered from 1 to below ``letters``, with a 0 before each word and after the last.
    """

    def __init__(self, codes: np.ndarray, letters: int):
        size = len(codes)
        rank, width = codes.astype(np.int64), 1
        while True:
            later = np.zeros(size, np.int64)
            later[:-width] = rank[width:] + 1
            key = rank * (size + letters + 1) + later
            suffixes = np.argsort(key, kind="stable")
            rank = np.empty(size, np.int64)
            rank[suffixes] = np.concatenate(([0], np.cumsum(np.diff(key[suffixes]) != 0)))
            if rank.max() == size - 1:
                break
            width *= 2
        self.first = np.concatenate(([0], np.cumsum(np.bincount(codes, minlength=letters))))[:-1].astype(np.int32)
        self.before = np.zeros((size + 1, letters), np.int32)
        self.before[np.arange(1, size + 1), codes[suffixes - 1]] = 1
        np.cumsum(self.before, axis=0, out=self.before)
        #: Number of the word that begins after the delimiter, for the ranks of delimiters.
        self.word = (np.cumsum(codes == 0) - 1)[suffixes[: int((codes == 0).sum())]]

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that start with ``letter`` and go on as those in the given intervals."""
        return self.first[letter] + self.before[low, letter], self.first[letter] + self.before[high, letter]

    def search(self, words: np.ndarray, exact: int, replace: bool, drop_first: bool) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``words``, number of the indexed word) of all matches with one error.

        ``words`` are rows of letters of equal length. The last ``exact`` letters match as they are; before
        them one letter is replaced, or else dropped. Of equal letters in a row, either the first or the last is dropped,
        so that no match is found twice.
        """
        many, length = words.shape
        owner = np.arange(many)
        low, high = np.zeros(many, np.int32), np.full(many, self.first[1], np.int32)
        # Matches that have had their error already.
        e_owner, e_low, e_high = np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
        for at in range(length - 1, -1, -1):
            e_low, e_high = self.extend(e_low, e_high, words[e_owner, at])
            alive = e_low < e_high
            e_owner, e_low, e_high = e_owner[alive], e_low[alive], e_high[alive]
            if at < length - exact:
                if replace:
                    lows, highs = self.first + self.before[low], self.first + self.before[high]
                    other = lows < highs
                    other[:, 0] = False
                    other[np.arange(len(owner)), words[owner, at]] = False
                    row, letter = np.nonzero(other)
                    new = owner[row], lows[row, letter], highs[row, letter]
                else:
                    beside = at - 1 if drop_first else at + 1
                    free = words[owner, at] != words[owner, beside] if 0 <= beside < length else np.ones(len(owner), bool)
                    new = owner[free], low[free], high[free]
                e_owner, e_low, e_high = (np.concatenate(pair) for pair in zip((e_owner, e_low, e_high), new, strict=True))
            low, high = self.extend(low, high, words[owner, at])
            alive = low < high
            owner, low, high = owner[alive], low[alive], high[alive]
        e_low, e_high = self.extend(e_low, e_high, 0)
        whole = e_low < e_high
        return e_owner[whole], self.word[e_low[whole]]


def _letters(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4")


def near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Each word's number of near words in one part of the vocabulary, and the most frequent of these.

    ``rows`` has word, n, shortest (the length of the shorter word of the pairs looked for), reverse, block and indexed.
    """
    reverse = bool(rows["reverse"].iloc[0])
    words = [word[::-1] for word in rows["word"]] if reverse else rows["word"].tolist()
    indexed = np.flatnonzero(rows["indexed"])
    if not len(indexed):
        return pd.DataFrame(columns=["word", "n_near", "form", "form_n"])
    alphabet = np.unique(_letters(["\0", *words]))
    text = ["\0", *("\0".join(words[k] for k in indexed)), "\0"]
    index = SuffixIndex(np.searchsorted(alphabet, _letters(text)), len(alphabet))
    size, shortest, block = np.array([len(word) for word in words]), rows["shortest"].to_numpy(), rows["block"].to_numpy()
    pairs = []
    for length, short in set(zip(size.tolist(), shortest.tolist(), strict=True)):
        own = np.flatnonzero((size == length) & (shortest == short))
        replace = length == short
        half = short // 2
        exact = half if reverse else short - half + (not replace)
        codes = np.searchsorted(alphabet, _letters([words[k] for k in own])).reshape(len(own), length)
        row, found = index.search(codes, exact, replace, drop_first=not reverse)
        row, found = own[row], indexed[found]
        same = block[row] == block[found]
        pairs.append((row[same], found[same]))
        if not replace:  # only the longer word looks for the shorter one
            pairs.append((found[same], row[same]))
    word, near = (np.concatenate(side) for side in zip(*pairs, strict=True))
    names, number = np.unique(rows["word"].to_numpy(object), return_inverse=True)
    n = np.zeros(len(names), np.int64)
    n[number] = rows["n"]
    word, near = number[word], number[near]
    best = np.lexsort((near, -n[near], word))
    word, first, count = np.unique(word[best], return_index=True, return_counts=True)
    form = near[best][first]
    return pd.DataFrame({"word": names[word], "n_near": count, "form": names[form], "form_n": n[form]})


def _dealt(words: DataFrame, min_length: int) -> DataFrame:
    """``words`` (word, n) with a row for each exact half that a near word can share, dealt into parts of bounded size."""
    length = F.length("word")

    def half(shortest, reverse: bool):
        exact = F.floor(shortest / 2).cast("int")
        text = F.substring(F.col("word"), F.lit(1), exact) if reverse else F.right("word", shortest - exact)
        return F.struct(shortest.alias("shortest"), F.lit(reverse).alias("reverse"), text.alias("half"))

    halves = F.array(*(half(shortest, reverse) for shortest in (length, length - 1) for reverse in (False, True)))
    rows = words.select("word", "n", F.explode(halves).alias("at")).select("word", "n", "at.*").where(F.col("shortest") >= min_length)
    own = F.length("word") == F.col("shortest")
    key = ["shortest", "reverse", "half"]
    # There are at most two halves in this table for every INDEXED_WORDS words.
    crowded = rows.where(own).groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / INDEXED_WORDS).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    rows = rows.join(F.broadcast(crowded), key, "left").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.withColumn("indexed", own & (F.pmod(F.xxhash64("word"), blocks) == F.col("block")))
    parts = max(1, 2 * words.count() // INDEXED_WORDS)
    return rows.withColumn("part", F.pmod(F.xxhash64(*key, "block"), F.lit(parts))).drop("half", "blocks")


def group_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Spelling variants among the words of ``docs`` (text).

    Words are the maximal runs of Latin letters with at least ``min_length`` letters, A to Z in lower case, that occur
    ``min_count`` times or more. A word's form is its most frequent near word (ties: the first in code-point order), if that is
    ``DOMINANCE`` times as frequent as the word. Returns word, form, root (the last word in the chain of forms), n, n_near (near words) and form_n.
    """
    checkpoint_root(docs.sparkSession)
    words = count_words(docs, min_length, min_count).checkpoint()
    found = _dealt(words, min_length).groupBy("part", "reverse").applyInPandas(near_words, FOUND_TYPES)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    found = found.groupBy(F.col("word").alias("near_to")).agg(F.sum("n_near").alias("n_near"), best)
    joined = words.join(found, words["word"] == found["near_to"], "left")
    form_n = -F.col("best.less")
    rare = form_n >= DOMINANCE * F.col("n")
    named = joined.select(
        "word", F.when(rare, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(rare, form_n).alias("form_n")
    ).checkpoint()
    # Every form is ten times as frequent as the one before, so four doublings, which reach 16 forms on, reach the last.
    links = named.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(4):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return named.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants of the whole corpus ``docs``."""
    prepare_session(docs.sparkSession)
    text_batches(docs.sparkSession)
    return group_variants(docs)
