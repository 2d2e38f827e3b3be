"""Nearest neighbours: recall against brute force, exact scores, ties and odd vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from railpulse.llm.neighbours import IndexShape, lay_out_blocks, nearest_neighbours, visited_cells

TYPES = "vec_id long, embedding array<float>"


def test_recall_on_sample_embeddings(spark, sf001, scratch_dir):
    table = spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/embeddings.parquet").select("vec_id", "embedding")
    got = {}
    shape = IndexShape(block_rows=300)
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, f"{scratch_dir}/index", shape=shape).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    rows = [r for r in table.collect() if r.embedding and any(r.embedding)]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    hits = total = 0
    for query in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[query]
        others = np.flatnonzero(ids != ids[query])
        want = ids[others[np.lexsort((ids[others], -scores[others]))[:20]]]
        found = got[ids[query]]
        assert sorted(found) == list(range(1, 21))
        assert all(abs(s - scores[np.flatnonzero(ids == v)[0]]) < 1e-12 for v, s in found.values())
        hits, total = hits + len(set(want) & {v for v, _ in found.values()}), total + 20
    assert hits / total >= 0.9


def test_copies_and_odd_vectors(spark, scratch_dir):
    rows = [(k, [1.0, 2.0, 0.0, 1.0]) for k in range(1, 100)] + [(200, [2.0, 4.0, 0.0, 2.0]), (200, [2.0, 4.0, 0.0, 2.0])]
    rows += [(300, None), (301, [0.0] * 4), (302, [1.0, None, 1.0, 1.0]), (303, [float("nan"), 1.0, 1.0, 1.0]), (None, [1.0] * 4), (304, [])]
    table = spark.createDataFrame(rows, TYPES)
    got = nearest_neighbours(table, F.col("vec_id").isin(2, 99, 301), f"{scratch_dir}/a", k=5, shape=IndexShape(block_rows=7)).collect()
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in (2, 99)}
    assert found == {2: [200, 1, 3, 4, 5], 99: [200, 1, 2, 3, 4]} and len(got) == 10
    assert nearest_neighbours(table.limit(0), F.lit(True), f"{scratch_dir}/b").collect() == []


def test_equal_queries_are_searched_for_once(spark, scratch_dir):
    rng = np.random.default_rng(4)
    rows = [(k, [1.0, 2.0, 0.5, 1.0]) for k in range(2000)] + [(5000 + k, rng.normal(size=4).tolist()) for k in range(500)]
    shape = IndexShape(block_rows=100, chunk_rows=50)
    got = nearest_neighbours(spark.createDataFrame(rows, TYPES), F.lit(True), f"{scratch_dir}/a", k=3, shape=shape).collect()
    assert len(got) == 3 * len(rows) and all(r.vec_id != r.query_id for r in got)
    searches = spark.read.parquet(f"{scratch_dir}/a/searches")
    assert searches.count() == 501
    found = {}
    for r in sorted(got, key=lambda r: r.rank):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert len({tuple(found[k]) for k in range(4, 2000)}) == 1


def test_cells_come_by_summed_distance():
    rng = np.random.default_rng(2)
    left, right = rng.normal(size=6), rng.normal(size=5)
    order = np.argsort((left[:, None] + right[None, :]).ravel()).tolist()
    assert visited_cells(left, right, np.ones(30, int), 30) == order


def test_crowded_cells_get_blocks_of_their_own():
    first, spread = lay_out_blocks(np.array([3, 4, 25, 2, 9]), 10)
    assert first.tolist() == [0, 0, 1, 4, 5] and spread.tolist() == [1, 1, 3, 1, 1]
