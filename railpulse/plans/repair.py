"""Repair the stored movements table by content, and rebuild it as it stood at an earlier moment."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.schema import MOVEMENT_COLUMNS
from railpulse.sources import day_table, landed
from railpulse.sources.day_table import DAY_COLUMN


def _fingerprint() -> list[Column]:
    """Aggregates that agree for two days only if these hold the same rows equally often.

    They are the number of rows and the sums of both halves of a 64-bit hash of every row. The hash skips nulls, so
    their places are hashed too.
    """
    nulls = reduce(lambda a, b: a + b, (F.when(F.col(c).isNull(), 1 << k).otherwise(0) for k, c in enumerate(MOVEMENT_COLUMNS)))
    hashed = F.xxhash64(*MOVEMENT_COLUMNS, nulls.cast("long"))
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.shiftright(hashed, 32)).alias("high"),
        F.sum(hashed.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
    ]


def resync_days(spark: SparkSession, source: DataFrame, target: str) -> DataFrame:
    """Bring the stored table at ``target`` into line with ``source``, rewriting only days whose rows differ.

    Rows are compared as a multiset of all 29 columns. A fingerprint per day finds the days that differ, and only
    those are compared row by row. Returns, per UTC day on either side: ds, source_rows, missing_rows
    (rows the copy lacked), surplus_rows (rows the source lacks) and action (kept or replaced).
    """
    wanted = day_table.with_day(source.select(*MOVEMENT_COLUMNS).where("actual_timestamp IS NOT NULL"))
    stored = day_table.read_day_table(spark, target).where(F.col(DAY_COLUMN).isNotNull())
    ours, theirs = (rows.groupBy(DAY_COLUMN).agg(F.struct(*_fingerprint()).alias(name)) for rows, name in ((wanted, "s"), (stored, "t")))
    days = ours.join(theirs, DAY_COLUMN, "full_outer").checkpoint(eager=True)
    changed = days.where("NOT (s <=> t)").select(DAY_COLUMN, F.col("s").isNull().alias("gone")).collect()
    # Days are few, and as literals they prune partitions.
    differs = F.col(DAY_COLUMN).isin([row[DAY_COLUMN] for row in changed])
    sides = wanted.where(differs).withColumn("side", F.lit(1)).unionByName(stored.where(differs).withColumn("side", F.lit(-1)))
    surplus = sides.groupBy(DAY_COLUMN, *MOVEMENT_COLUMNS).agg(F.sum("side").alias("side"))
    per_day = surplus.groupBy(DAY_COLUMN).agg(
        F.sum(F.greatest(F.col("side"), F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("side"), F.lit(0))).alias("surplus_rows")
    )
    count = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    report = days.join(per_day, DAY_COLUMN, "left").select(
        DAY_COLUMN,
        count("s.n").alias("source_rows"),
        count("missing_rows").alias("missing_rows"),
        count("surplus_rows").alias("surplus_rows"),
        F.when(F.col("missing_rows") + F.col("surplus_rows") > 0, "replaced").otherwise("kept").alias("action"),
    )
    # The report compares with the old copy, so it is fixed before that is replaced.
    report = report.checkpoint(eager=True)
    if len(changed) > sum(row["gone"] for row in changed):
        day_table.overwrite_days(wanted.where(differs), target)
    day_table.clear_days(spark, target, [row[DAY_COLUMN] for row in changed if row["gone"]])
    return report


def loads_in_force(landed_files: DataFrame, load_runs: DataFrame, moment: datetime) -> DataFrame:
    """(ds, object_key, run_id) of the load that decided each day at ``moment``: the last one that had ended well.

    Files without a record after the header replaced nothing and don't count.
    """
    ended = load_runs.where((F.col("status") == "loaded") & (F.col("finished_at") <= F.lit(moment)))
    files = landed_files.where(landed.has_records(F.col("body"))).select("object_key", DAY_COLUMN)
    last = F.max(F.struct("finished_at", "run_id", "object_key")).alias("last")
    loads = ended.select("object_key", "finished_at", "run_id").join(files, "object_key")
    return loads.groupBy(DAY_COLUMN).agg(last).select(DAY_COLUMN, "last.object_key", "last.run_id")


def restore_table_as_of(
    spark: SparkSession, landed_files: DataFrame, load_runs: DataFrame, moment: datetime, target: str, quarantine: str
) -> DataFrame:
    """Rebuild the day-partitioned table at ``target`` as it stood at ``moment``, from landed files and the load log.

    Each day comes from the file whose load decided it: good records go to the day's partition, bad ones with their
    reason to ``quarantine``. Other days that ``target`` may hold are emptied. Returns ds, object_key, run_id,
    restored_rows and bad_records per restored day.
    """
    winners = loads_in_force(landed_files, load_runs, moment).checkpoint(eager=True)
    files = landed_files.join(winners.select("object_key"), "object_key", "left_semi")
    parsed = landed.parse_records(files).checkpoint(eager=True)
    good = F.col("reason").isNull()
    counts = parsed.groupBy("object_key").agg(F.count_if(good).alias("restored_rows"), F.count_if(~good).alias("bad_records"))
    report = winners.join(counts, "object_key").select(DAY_COLUMN, "object_key", "run_id", "restored_rows", "bad_records").checkpoint(eager=True)
    parsed.where(~good).select("object_key", DAY_COLUMN, "record_no", "reason", F.col("text").alias("raw_text")).write.mode("overwrite").parquet(quarantine)
    before = {row[DAY_COLUMN] for row in day_table.stored_days(spark, target).collect()}
    day_table.overwrite_days(parsed.where(good).select(*MOVEMENT_COLUMNS, DAY_COLUMN), target)
    filled = {row[DAY_COLUMN] for row in report.where("restored_rows > 0").collect()}
    day_table.clear_days(spark, target, list(before - filled))
    return report


# DuckDB statement for the loads in force on 2023-10-15 and how many records their files hold.
LOADS_IN_FORCE_SQL = """
SELECT ds, arg_max(object_key, (finished_at, run_id)) AS object_key, arg_max(run_id, (finished_at, run_id)) AS run_id
FROM (SELECT l.object_key, l.finished_at, l.run_id, f.ds FROM load_runs l JOIN landed_files f USING (object_key)
  WHERE l.status = 'loaded' AND l.finished_at <= TIMESTAMPTZ '2023-10-15 00:00:00+00'
  AND strpos(f.body, chr(10)) BETWEEN 1 AND length(f.body) - 1) GROUP BY ds
"""
