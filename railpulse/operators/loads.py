"""The load log: attempts per landed file, their outcomes and what needs resuming.

Log rows written twice are exact copies and count once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.schema import LOAD_RUN_COLUMNS

# Statuses after which a file needs loading again.
UNFINISHED = ("failed", "mismatch", "running")


def distinct_runs(load_runs: DataFrame) -> DataFrame:
    return load_runs.dropDuplicates(LOAD_RUN_COLUMNS)


def latest_attempts(load_runs: DataFrame) -> DataFrame:
    """Per object_key: attempts (distinct run ids) and the latest attempt by (attempt, run_id)."""
    runs = distinct_runs(load_runs)
    return runs.groupBy("object_key").agg(
        F.count_distinct("run_id").alias("attempts"),
        F.max(F.struct("attempt", "run_id", "status", "finished_at", "ds")).alias("last"),
    )


def latest_load_status_per_file(load_runs: DataFrame) -> DataFrame:
    """Per file in the log: attempts, and status and finish time of the latest attempt."""
    return latest_attempts(load_runs).select(
        "object_key",
        F.col("last.ds").alias("ds"),
        "attempts",
        F.col("last.status").alias("last_status"),
        F.col("last.finished_at").alias("last_finished_at"),
    )


def load_attempt_stats(load_runs: DataFrame) -> DataFrame:
    """Per status: attempts, files, and mean duration in seconds of finished attempts."""
    runs = distinct_runs(load_runs)
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return runs.groupBy("status").agg(
        F.count_distinct("run_id").alias("attempts"),
        F.count_distinct("object_key").alias("files"),
        F.avg(seconds).alias("mean_seconds"),
    )


def files_to_resume(landed: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Landed files whose latest attempt failed, mismatched or never finished, or that were never tried."""
    latest = latest_attempts(load_runs).select(
        "object_key", F.col("last.status").alias("last_status"), F.col("last.attempt").alias("last_attempt")
    )
    joined = landed.select("object_key", "ds").join(latest, "object_key", "left")
    pending = joined.where(F.col("last_status").isNull() | F.col("last_status").isin(*UNFINISHED))
    return pending.select(
        "object_key",
        "ds",
        "last_status",
        F.col("last_attempt").cast("int").alias("last_attempt"),
        (F.coalesce(F.col("last_attempt"), F.lit(0)) + 1).cast("int").alias("next_attempt"),
    )


def missing_landed_days(landed_counts: DataFrame, start: date, end: date) -> DataFrame:
    """Days in [start, end] with no landed file ('no_file') or only header-only files ('only_empty_files').

    ``landed_counts`` has one row per landed file with ``ds`` and ``records``.
    """
    spark = landed_counts.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("ds"))
    per_day = landed_counts.groupBy("ds").agg(F.max("records").alias("most_records"))
    joined = days.join(per_day, "ds", "left")
    reason = F.when(F.col("most_records").isNull(), "no_file").when(F.col("most_records") == 0, "only_empty_files")
    return joined.select("ds", reason.alias("reason")).where(F.col("reason").isNotNull())


# DuckDB statements over the stored tables that state what these return.
LATEST_LOAD_STATUS_PER_FILE_SQL = """
WITH r AS (SELECT DISTINCT * FROM load_runs)
SELECT object_key, arg_max(ds, (attempt, run_id)) AS ds, count(DISTINCT run_id) AS attempts,
  arg_max(status, (attempt, run_id)) AS last_status,
  timezone('UTC', arg_max(finished_at, (attempt, run_id))) AS last_finished_at
FROM r GROUP BY object_key
"""

LOAD_ATTEMPT_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM load_runs)
SELECT status, count(DISTINCT run_id) AS attempts, count(DISTINCT object_key) AS files,
  avg((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0) AS mean_seconds
FROM r GROUP BY status
"""

RESUME_INTERRUPTED_LOADS_SQL = """
WITH r AS (SELECT DISTINCT * FROM load_runs),
l AS (SELECT object_key, arg_max(status, (attempt, run_id)) AS last_status, max(attempt) AS last_attempt
  FROM r GROUP BY object_key)
SELECT f.object_key, f.ds, l.last_status, l.last_attempt, CAST(coalesce(l.last_attempt, 0) + 1 AS INTEGER) AS next_attempt
FROM landed_files f LEFT JOIN l USING (object_key)
WHERE l.last_status IS NULL OR l.last_status IN ('failed', 'mismatch', 'running')
"""
