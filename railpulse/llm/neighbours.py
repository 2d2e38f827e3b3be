"""Nearest neighbours by inner product over an inverted multi-index.

Both halves of a vector are quantised on their own; a pair of centroids is a
cell. A query visits cells by the summed distance of their centroids to its own
halves, taken from a heap, until they hold the wanted share of all vectors. The
vectors found are ranked again by their exact inner product.

Neighbouring cells lie together in blocks of a bounded size, and a crowded cell
is spread over several blocks. Queries travel in chunks to the blocks that hold
their cells, so a task compares one chunk with one block at a time. Of
equal vectors, only those with the smallest vec_id can be among the nearest (ties
go to them), so only so many enter the index. Equal queries are searched for once,
and each then takes the vectors found without itself.

Nulls and odd rows: rows without a vec_id, and vectors that are null, zero, or hold
null or non-finite components take no part. Exact repeats of a row count once. A
vec_id with several vectors is searched for with each of them. All other vectors must
have equal lengths.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.config import prepare_session, work_dir
from railpulse.llm.tables import read_table

NEAREST_TYPES = "search long, vec_id long, score double"
PACKED_TYPES = "part int, ids binary, vectors binary"


@dataclass(frozen=True)
class IndexShape:
    #: Centroids of each half; cells are their pairs.
    centroids: int = 32
    #: Centroids are fitted on so many vectors, those with the least hash of their vec_id.
    sample: int = 20_000
    #: A query reads cells until they hold this share of all vectors.
    probe_share: float = 0.6
    block_rows: int = 8192
    #: About so many queries of neighbouring cells form one chunk.
    chunk_rows: int = 2048


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of ``vectors``; at most as many as there are different vectors."""
    different = np.unique(vectors, axis=0)
    centres = different[np.random.default_rng(5).permutation(len(different))[:count]]
    for _ in range(rounds):
        nearest = nearest_centroid(vectors, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest_centroid(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def visited_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells by summed distance until they hold ``wanted`` vectors; left and right are a query's distances to the centroids."""
    rows, columns = np.argsort(left, kind="stable").tolist(), np.argsort(right, kind="stable").tolist()
    heap, found, held = [(left[rows[0]] + right[columns[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = rows[i] * len(right) + columns[j]
        if sizes[cell]:
            found.append(cell)
            held += sizes[cell]
        if j + 1 < len(columns):
            heapq.heappush(heap, (left[rows[i]] + right[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (left[rows[i + 1]] + right[columns[0]], i + 1, 0))
    return found


def lay_out_blocks(sizes: np.ndarray, block_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of every cell: small cells share one, crowded cells have several."""
    first, spread, block, held = np.zeros(len(sizes), int), np.ones(len(sizes), int), 0, 0
    for cell, size in enumerate(sizes.tolist()):
        if held and held + size > block_rows:
            block, held = block + 1, 0
        first[cell], spread[cell] = block, max(1, -(-size // block_rows))
        if spread[cell] > 1:
            block, held = block + spread[cell], 0
        else:
            held += size
    return first, spread


def rank_block(queries: np.ndarray, searches: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest vectors of a block for each query, by exact inner products."""
    rough, found = queries @ vectors.T, []
    for search, query, scores in zip(searches, queries, rough, strict=True):
        least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least))) if np.isfinite(least) else np.isfinite(scores))
        # Summed row by row, so that equal vectors have equal scores wherever they lie.
        exact = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -exact))[:k]
        found.append(pd.DataFrame({"search": search, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found)


def _matrix(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_list()).astype(np.float64)


def _pack(rows: DataFrame) -> DataFrame:
    """One row for each ``part`` of ``rows`` (part, vec_id, embedding), with its vectors as one matrix."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        ids, vectors = group["vec_id"].to_numpy(np.int64), _matrix(group["embedding"])
        return pd.DataFrame({"part": [group["part"].iloc[0]], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})

    return rows.groupBy("part").applyInPandas(pack, PACKED_TYPES)


def nearest_neighbours(vectors: DataFrame, is_query, root: str, k: int = 20, shape: IndexShape = IndexShape()) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest found for every row of ``vectors`` where ``is_query``.

    ``vectors`` has vec_id and embedding (array of float or double); ``root`` is a new folder that all executors reach.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usable = usable.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query"))
    usable.dropDuplicates(["vec_id", "embedding"]).write.parquet(f"{root}/vectors")
    usable = spark.read.parquet(f"{root}/vectors")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(shape.sample).select("embedding").toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = _matrix(sample["embedding"])
    half = fitted.shape[1] // 2
    left, right = (fit_centroids(part, shape.centroids) for part in (fitted[:, :half], fitted[:, half:]))

    @F.pandas_udf("int")
    def cell_of(embedding: pd.Series) -> pd.Series:
        rows = _matrix(embedding)
        return pd.Series(nearest_centroid(rows[:, :half], left) * len(right) + nearest_centroid(rows[:, half:], right))

    # One more than asked for: a query itself may be among its copies.
    first_copies = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    entries = usable.select("vec_id", "embedding").withColumn("copy", first_copies).where(F.col("copy") <= k + 1).drop("copy")
    entries.withColumn("cell", cell_of("embedding")).write.parquet(f"{root}/cells")
    entries = spark.read.parquet(f"{root}/cells")
    # Every different query vector once, under a number of its own.
    searches = usable.where("is_query").select("embedding").distinct().withColumn("vec_id", F.monotonically_increasing_id())
    searches.withColumn("cell", cell_of("embedding")).write.parquet(f"{root}/searches")
    searches = spark.read.parquet(f"{root}/searches")

    def cell_sizes(rows: DataFrame) -> np.ndarray:
        sizes = np.zeros(len(left) * len(right), int)
        for row in rows.groupBy("cell").count().collect():
            sizes[row["cell"]] = row["count"]
        return sizes

    def pack_cells(rows: DataFrame, first: np.ndarray, spread: np.ndarray) -> DataFrame:
        @F.pandas_udf("int")
        def part_of(cell: pd.Series, salt: pd.Series) -> pd.Series:
            return pd.Series(first[cell] + salt.to_numpy() % spread[cell])

        return _pack(rows.withColumn("part", part_of("cell", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)))))

    sizes = cell_sizes(entries)
    first, spread = lay_out_blocks(sizes, shape.block_rows)
    blocks = pack_cells(entries, first, spread)
    chunks = pack_cells(searches, *lay_out_blocks(cell_sizes(searches), shape.chunk_rows))

    def visit(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(row.ids, np.int64)
                queries = np.frombuffer(row.vectors).reshape(len(ids), -1)
                visits: dict[int, list[int]] = {}
                for number, (a, b) in enumerate(zip(-queries[:, :half] @ left.T, -queries[:, half:] @ right.T, strict=True)):
                    cells = visited_cells(a, b, sizes, shape.probe_share * sizes.sum())
                    for block in {first[c] + s for c in cells for s in range(spread[c])}:
                        visits.setdefault(int(block), []).append(number)
                for block, own in visits.items():
                    yield pd.DataFrame({"part": [block], "searches": [ids[own].tobytes()], "queries": [queries[own].tobytes()]})

    def rank(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, numbers = np.frombuffer(row.ids, np.int64), np.frombuffer(row.searches, np.int64)
                block, queries = (np.frombuffer(m).reshape(len(n), -1) for m, n in ((row.vectors, ids), (row.queries, numbers)))
                for at in range(0, len(queries), 512):
                    yield rank_block(queries[at : at + 512], numbers[at : at + 512], block, ids, k + 1)

    visits = chunks.mapInPandas(visit, "part int, searches binary, queries binary")
    found = blocks.join(visits, "part").mapInPandas(rank, NEAREST_TYPES)
    by_score = lambda key: F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "vec_id"))
    nearest = found.withColumn("rank", by_score("search")).where(F.col("rank") <= k + 1)
    nearest = nearest.groupBy("search").agg(F.collect_list(F.struct("vec_id", "score")).alias("nearest"))
    nearest = searches.select("embedding", F.col("vec_id").alias("search")).join(nearest, "search").drop("search")
    asked = usable.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding").join(nearest, "embedding")
    others = asked.select("query_id", F.inline("nearest")).where("vec_id <> query_id")
    return others.withColumn("rank", by_score("query_id")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    prepare_session(spark)
    # A row can be a whole block of vectors.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    table = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(table, F.col("vec_id") % 20 == 0, work_dir(spark, "neighbours"))
