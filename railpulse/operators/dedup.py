"""Exact repeats and corrections of movement reports.

Re-sent reports are exact repeats of all 29 columns (nulls equal). A
correction report supersedes the other reports of the same identity
(train, location, event type, planned time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.time import utc_day
from railpulse.operators.models import broadcast_if_small
from railpulse.schema import MOVEMENT_COLUMNS, MOVEMENT_SELECT_UTC

IDENTITY = ("train_id", "loc_stanox", "event_type", "planned_timestamp")

#: Tasks that at most share the rows of one day after ``dedup_movements``.
PARTS_PER_DAY = 32

#: Corrected identities sent whole to every task, some 100 bytes each; more of them join by shuffle.
BROADCAST_MAX_CORRECTIONS = 1_000_000


def dedup_movements(movements: DataFrame) -> DataFrame:
    """Each distinct row once; rows differing in any column (corrections too) all stay.

    Rows are shuffled once, by UTC day and part of the day, so that they can be written by day as they are.
    """
    part = F.pmod(F.xxhash64(*MOVEMENT_COLUMNS), F.lit(PARTS_PER_DAY))
    dealt = movements.withColumn("__day", utc_day("actual_timestamp")).withColumn("__part", part).repartition("__day", "__part")
    return dealt.dropDuplicates([*MOVEMENT_COLUMNS, "__day", "__part"]).drop("__day", "__part")


def duplicate_reports_by_day(movements: DataFrame) -> DataFrame:
    """Per UTC day (null time as one group): rows, distinct rows and repeated rows."""
    per_row = movements.groupBy(*MOVEMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy(utc_day("actual_timestamp").alias("day"))
        .agg(F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
    )


def apply_corrections(movements: DataFrame, already_distinct: bool = False) -> DataFrame:
    """One current version of each report: corrections replace what they correct.

    Repeats count once. In an identity group holding a correction, only the
    corrections with the greatest event time (nulls lowest) stay; groups
    without one keep all rows. The latest correction per identity is a
    max over the correction rows alone, combined inside each task; it is then
    joined back null-safely, where the reports lie unless there are very many
    corrections, and never gathers an identity's group in one task. Repeats are
    removed last, in the only shuffle of whole rows. Idempotent.
    ``already_distinct`` skips the deduplication for input known to hold no
    exact repeats, such as a stored deduplicated table, and for results that
    repeats don't change.
    """
    latest = (
        movements.where(F.col("correction_ind"))
        .groupBy(*IDENTITY)
        .agg(F.max("actual_timestamp").alias("__latest"), F.lit(True).alias("__has_corr"))
    )
    latest = broadcast_if_small(latest, BROADCAST_MAX_CORRECTIONS)
    cond = [movements[c].eqNullSafe(latest[c]) for c in IDENTITY]
    joined = movements.join(latest, cond, "left").select(movements["*"], "__latest", "__has_corr")
    is_corr = F.coalesce(F.col("correction_ind"), F.lit(False))
    keep = F.col("__has_corr").isNull() | (is_corr & F.col("actual_timestamp").eqNullSafe(F.col("__latest")))
    current = joined.where(keep).select(*MOVEMENT_COLUMNS)
    return current if already_distinct else dedup_movements(current)


def corrected_days(movements: DataFrame) -> DataFrame:
    """UTC days holding a row of an identity group with a correction: the days a correction rewrites."""
    corr_ids = movements.where(F.col("correction_ind")).select(*IDENTITY).distinct()
    cond = [movements[c].eqNullSafe(corr_ids[c]) for c in IDENTITY]
    return movements.join(corr_ids, cond, "left_semi").select(utc_day("actual_timestamp").alias("ds")).distinct()


_COLS = MOVEMENT_SELECT_UTC

# DuckDB statements over the stored tables that state what these return.
DEDUP_MOVEMENTS_SQL = f"SELECT DISTINCT {MOVEMENT_SELECT_UTC} FROM movements"

DUPLICATE_REPORTS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', actual_timestamp) AS DATE) AS day, sum(copies) AS rows, count(*) AS distinct_rows,
  sum(copies) - count(*) AS repeated_rows
FROM (SELECT *, count(*) AS copies FROM movements GROUP BY ALL) GROUP BY 1
"""

APPLY_CORRECTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM movements),
g AS (SELECT *,
  max(CAST(coalesce(correction_ind, false) AS INTEGER)) OVER w AS has_corr,
  max(CASE WHEN correction_ind THEN actual_timestamp END) OVER w AS latest
  FROM d WINDOW w AS (PARTITION BY train_id, loc_stanox, event_type, planned_timestamp))
SELECT {_COLS} FROM g
WHERE has_corr = 0 OR (coalesce(correction_ind, false) AND actual_timestamp IS NOT DISTINCT FROM latest)
"""
