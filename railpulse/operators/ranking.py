"""Ranking and top-k over aggregated groups.

``top_with_ties`` finds the maximum with a global aggregate and keeps the
groups equal to it through a broadcast join of that one-row result, so even a
tie among millions of groups never lands in a single task. ``top_k_with_ties``
uses a rank window with a rank filter, which Spark runs as a per-partition
group limit before the single final window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, metric: str, name: str = "rank", partition_by: list[str] | None = None) -> DataFrame:
    """Add ``name``: 1 plus the number of groups with a strictly higher ``metric``."""
    w = Window.orderBy(F.desc(metric))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.desc(metric))
    return df.withColumn(name, F.rank().over(w))


def row_number_desc(df: DataFrame, metric: str, tiebreak: list[Column], name: str = "rn") -> DataFrame:
    """Add ``name``: position of the group by ``metric`` highest first, ties ordered by ``tiebreak``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(F.desc(metric), *tiebreak)))


def top_with_ties(df: DataFrame, metric: str) -> DataFrame:
    """Every group whose ``metric`` equals the highest; no rows for empty input."""
    best = df.agg(F.max(metric).alias("__best"))
    return df.join(F.broadcast(best), F.col(metric) == F.col("__best"), "inner").drop("__best")


def top_with_ties_per(df: DataFrame, metric: str, partition_by: list[str]) -> DataFrame:
    """Per partition key, every group whose ``metric`` equals that key's highest."""
    best = df.groupBy(*partition_by).agg(F.max(metric).alias("__best"))
    cond = [df[c].eqNullSafe(best[c]) for c in partition_by] + [df[metric] == best["__best"]]
    return df.join(best, cond, "inner").select(df["*"])


def top_k_with_ties(
    df: DataFrame, metric: str, k: int, rank_name: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Groups ranked ``k`` or better by ``metric`` (ties share a rank and all stay)."""
    ranked = rank_desc(df, metric, rank_name, partition_by)
    return ranked.where(F.col(rank_name) <= k)


def top_single(df: DataFrame, order: list[Column]) -> DataFrame:
    """The single first group in ``order``; ties are broken by the later sort keys."""
    return df.orderBy(*order).limit(1)
