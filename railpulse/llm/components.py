"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.config import checkpoint_root


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst) that has a neighbour.

    A component is named by its least node. Each round links every node's
    neighbours to the least of them, first the larger ones, then the smaller
    ones, until nothing changes; long chains shrink by half or more each time.
    A round only takes minima (combined before the shuffle) and joins them
    back, so a node with very many neighbours is a skewed join key that
    adaptive execution splits. Each round is checkpointed in the shared folder.
    Edges with a null end and loops are ignored.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select("src", "dst", F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    current = ends.where("src IS NOT NULL AND dst IS NOT NULL AND src <> dst").select("u", "v").distinct().checkpoint()
    before, now = None, _fingerprint(current)
    while now != before and now[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lower, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        current = small.unionByName(lower.withColumnRenamed("m", "v")).distinct().checkpoint()
        before, now = now, _fingerprint(current)
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
