"""N-gram Jaccard join of documents over bands of MinHash values.

A document is the set of its five-word shingles (words lower-cased). Documents
with equal sets are copies and are represented by their least doc_id. Every
representative has one run of MinHash values for each tree, and two sets that
agree on a whole run share a node of that tree. Shorter runs find more pairs; all
have the greatest length at which the chance to meet a pair at the similarity
threshold in some tree reaches the target recall. All pairs that share a node are then verified with
their exact shingle sets.

Only narrow rows are shuffled for all documents. Shingle sets travel only for
documents that share a node, and a crowded node is cut into blocks whose pairs
of blocks are compared in separate tasks, so memory stays bounded whatever a
group's size. Pairs are counted where they are compared and never written out.
Comparing the different texts of one node still takes work in the square of
their number; exact copies don't count there.

Nulls and odd rows: a document without words (null, empty or blank text) links
to nothing. One of fewer than five words is a single shingle. Rows with a null
doc_id are left out; rows that repeat a doc_id are copies if their texts agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.config import checkpoint_root, prepare_session
from railpulse.llm.components import connected_components
from railpulse.llm.tables import read_table


@dataclass(frozen=True)
class Forest:
    """Shape of the forest and what counts as a link."""

    ngram: int = 5
    threshold: float = 0.8
    trees: int = 20
    depth: int = 8
    target_recall: float = 0.999
    #: A block of a crowded node holds about so many shingles and sets.
    block_shingles: int = 500_000
    block_sets: int = 700

    def prefix(self) -> int:
        """The longest prefix whose matches reach the target recall at the threshold."""
        for length in range(self.depth, 0, -1):
            if 1 - (1 - self.threshold**length) ** self.trees >= self.target_recall:
                return length
        raise ValueError("the forest has too few trees for its target recall")


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words seen lately."""

    LIMIT = 400_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def shingles(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's n-word shingles; one for a shorter text."""
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ codes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _node_keys(hashed: np.ndarray, forest: Forest, factors: np.ndarray) -> np.ndarray:
    """The set's node in every tree: a hash of the tree's number and its MinHash prefix."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(hashed), 8192):
        part = hashed[start : start + 8192] * factors[:, None]
        least = np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=1))
    prefixes = least.reshape(forest.trees, -1)
    return np.array([xxhash.xxh64_intdigest(row.tobytes(), seed=t) for t, row in enumerate(prefixes)], np.uint64).view(np.int64)


def _signer(forest: Forest):
    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factors = np.random.default_rng(11).integers(0, 2**63, forest.trees * forest.prefix(), np.uint64) * np.uint64(2) + np.uint64(1)
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                hashed = shingles(text, forest.ngram, hashes)
                if len(hashed):
                    rows.append((key, xxhash.xxh3_128_digest(hashed.tobytes()), len(hashed), _node_keys(hashed, forest, factors)))
            yield pd.DataFrame(rows, columns=["doc_id", "shingle_set", "size", "nodes"])

    return sign


def _block_of(rep: int, blocks: int) -> int:
    """A set's block in a crowded node; hashed, as ids may come in steps."""
    return xxhash.xxh64_intdigest(int(rep).to_bytes(8, "little", signed=True)) % blocks


def _shingler(forest: Forest):
    """One row per block pair that a set belongs to, with its shingles."""

    def spread(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                body = shingles(row.text, forest.ngram, hashes).tobytes()
                nodes = np.asarray(row.nodes, np.int64).tobytes()
                for place in row.places:
                    own = _block_of(row.rep, place["blocks"])
                    for other in range(place["blocks"]):
                        pair = (min(own, other), max(own, other))
                        rows.append((place["node"], *pair, own, place["tree"], row.rep, row.copies, nodes, body))
                    if len(rows) >= 2000:
                        yield pd.DataFrame(rows, columns=_PLACED)
                        rows = []
            yield pd.DataFrame(rows, columns=_PLACED)

    return spread


_PLACED = ["node", "low", "high", "own", "tree", "rep", "copies", "nodes", "body"]
_PLACED_TYPES = "node long, low int, high int, own int, tree int, rep long, copies long, nodes binary, body binary"


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of which sets have a Jaccard similarity of at least the threshold."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
        common = np.maximum(common, common[::-1, ::-1])
    else:
        _, codes, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.flatnonzero(held > 1)
        place = np.full(len(held), -1)
        place[shared] = np.arange(len(shared))
        columns, owners = place[codes], np.repeat(np.arange(len(sets)), sizes)
        owners, columns = owners[columns >= 0], columns[columns >= 0]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, len(shared), 4096):
            inside = (columns >= start) & (columns < start + 4096)
            held_here = np.zeros((len(sets), min(4096, len(shared) - start)), np.float32)
            held_here[owners[inside], columns[inside] - start] = 1
            common += held_here @ held_here.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6


def _links(group: list[tuple], threshold: float) -> list[tuple[int, int, int]]:
    """(set, least set it hangs together with here, documents linked here) of a block pair."""
    tree, low, high = group[0][4], group[0][1], group[0][2]
    nodes = np.stack([np.frombuffer(row[7], np.int64) for row in group])
    own, reps = np.array([row[3] for row in group]), np.array([row[5] for row in group])
    linked = _similar([np.frombuffer(row[8], np.uint64) for row in group], threshold)
    np.fill_diagonal(linked, False)
    if low != high:  # pairs inside one block are compared where low == high
        linked &= own[:, None] != own[None, :]
    for earlier in range(tree):  # a pair that shares several nodes counts in the first
        linked &= nodes[:, None, earlier] != nodes[None, :, earlier]
    counts = linked @ np.array([row[6] for row in group])
    root = reps.copy()
    for _ in range(len(group)):
        least = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == root).all():
            break
        root = least
    return [(int(a), int(b), int(n)) for a, b, n in zip(reps, root, counts, strict=True) if n]


def _verifier(threshold: float):
    def verify(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, found = [], []
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if group and group[0][:3] != row[:3]:
                    if len(group) > 1:
                        found += _links(group, threshold)
                    group = []
                group.append(row)
            yield pd.DataFrame(found, columns=["src", "dst", "n_links"])
            found = []
        if len(group) > 1:
            yield pd.DataFrame(_links(group, threshold), columns=["src", "dst", "n_links"])

    return verify


def jaccard_join(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Class and links of every document of ``docs`` (doc_id long, text string).

    Returns doc_id, class_id (the least doc_id among the documents that hang
    together through links), copy_of (the least doc_id with the same shingles)
    and n_links (other documents with a similarity of at least the threshold).
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = docs.mapInPandas(
        _signer(forest), "doc_id long, shingle_set binary, size int, nodes array<long>"
    ).checkpoint()
    sets = signed.groupBy("shingle_set").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    copies = signed.select("doc_id", "shingle_set").join(sets, "shingle_set").drop("shingle_set").checkpoint()
    reps = signed.join(copies.where("doc_id = rep").dropDuplicates(["rep"]), "doc_id").dropDuplicates(["rep"])
    placed = reps.select("rep", "size", F.posexplode("nodes").alias("tree", "node"))
    blocks = F.ceil(F.greatest(F.sum("size") / forest.block_shingles, F.count(F.lit(1)) / forest.block_sets))
    shared = placed.groupBy("node").agg(F.count(F.lit(1)).alias("n"), blocks.cast("int").alias("blocks")).where("n > 1")
    places = (
        placed.join(shared, "node").groupBy("rep").agg(F.collect_list(F.struct("node", "tree", "blocks")).alias("places"))
    )
    candidates = reps.select("rep", "copies", "nodes").join(places, "rep")
    bodies = docs.join(candidates, docs["doc_id"] == candidates["rep"]).drop("doc_id")
    spread = bodies.mapInPandas(_shingler(forest), _PLACED_TYPES)
    links = (
        spread.repartition("node", "low", "high")
        .sortWithinPartitions("node", "low", "high")
        .mapInPandas(_verifier(forest.threshold), "src long, dst long, n_links long")
        .checkpoint()
    )
    classes = connected_components(links).withColumnRenamed("node", "rep")
    counted = links.groupBy(F.col("src").alias("rep")).agg(F.sum("n_links").alias("n_links"))
    found = copies.join(classes.join(counted, "rep", "left"), "rep", "left")
    named = found.select(
        "doc_id",
        F.coalesce("component", "rep").alias("class_id"),
        F.col("rep").alias("copy_of"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    alone = docs.where(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"(?U)[\s\x1c-\x1f]+", "")) == "")
    own = F.col("doc_id")
    return named.unionByName(alone.select("doc_id", own.alias("class_id"), own.alias("copy_of"), F.lit(0).cast("long").alias("n_links")))


def keep_one_per_class(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each class, the document with the least doc_id.

    Rows that repeat a doc_id with the same text are one document, of which one row stays. If a
    doc_id has several texts, they go only if each is a near-duplicate. Rows without a doc_id stay as they are.
    """
    columns = [F.col(f"`{name}`") for name in docs.columns]
    stays = F.max(F.col("doc_id") == F.col("class_id")).alias("stays")
    judged = jaccard_join(docs, forest).groupBy("doc_id").agg(stays, F.count(F.lit(1)).alias("n")).checkpoint()
    kept = docs.join(judged.where("NOT stays").select("doc_id"), "doc_id", "left_anti").select(*columns)
    repeated = judged.where("stays AND n > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*columns)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document of the corpus."""
    prepare_session(spark)
    return jaccard_join(read_table(spark, tables_dir, "documents", "doc_id", "text"))
