"""Structured Streaming over movement files arriving in a landing folder.

Each job reads the files as a stream, keeps its progress and state in a
checkpoint folder, and runs until it has caught up with the files present
(``availableNow``), so a scheduler can start it periodically; a stopped job
restarts from its checkpoint without losing or repeating rows.

Sinks are idempotent per micro-batch: the file sink commits through its own
log, and ``foreachBatch`` sinks replace partitions, so a batch replayed after a
failure leaves the same rows. Running results are kept as tables with one current row per key.

Large state (seen rows, per-train latest reports) lives in the RocksDB state
store, which keeps it on local disk and checkpoints it incrementally.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.functions.status import LATE
from railpulse.functions.time import utc_day
from railpulse.operators import models
from railpulse.operators.quality import ROW_CHECKS, stream_row_check_counts
from railpulse.schema import MOVEMENT_COLUMNS, MOVEMENT_SCHEMA, MOVEMENT_SELECT_UTC
from railpulse.sources.tables import read_in_small_tasks, read_written

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def movement_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Movement rows from Parquet files matching ``source`` (a folder or glob), as they arrive."""
    read_in_small_tasks(spark)
    reader = spark.readStream.schema(MOVEMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source).select(*MOVEMENT_COLUMNS)


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


#: Tasks that share the writing of one part of a table that ``keep_current`` keeps.
FILES_PER_PART = 4


def keep_current(table: str, keys: list[str], part: Column):
    """A foreachBatch function that keeps ``table`` at one row per key: the latest that the stream has given.

    The table is partitioned by ``part``, which follows from the keys. A batch rewrites only the parts that it has
    keys of, so a part should hold keys that change together. A batch replayed after a failure leaves the same rows.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        replace_current(table, keys, batch.withColumn("part", part).checkpoint(eager=True))

    return merge


def replace_current(table: str, keys: list[str], new: DataFrame) -> DataFrame:
    """Let the rows of ``new``, which are fixed and name their part, replace those of equal keys in ``table``.

    Returns all rows that the parts of ``new`` then hold.
    """
    parts = [row["part"] for row in new.select("part").distinct().collect()]
    if not parts:
        return new
    current = new
    stored = read_written(new.sparkSession, table, new.schema).where(F.col("part").isin(parts))
    if not stored.isEmpty():
        changed = new.select(*[F.col(key).alias(f"new_{key}") for key in keys])
        same = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"new_{key}")) for key in keys])
        # Fixed before the parts it was read from are replaced.
        current = stored.join(changed, same, "left_anti").unionByName(new).checkpoint(eager=True)
    # Brought together first, or every task would write a small file for every part.
    together = current.repartition("part", F.pmod(F.xxhash64(*keys), F.lit(FILES_PER_PART)))
    together.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table)
    return current


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table that ``keep_current`` keeps."""
    return spark.read.parquet(table).drop("part")


# --- the streaming jobs ---------------------------------------------------------


def _write_batch(target: str):
    """A foreachBatch function that writes each batch to its own partitions, which a replayed batch replaces."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ds", "batch_id").parquet(target)

    return write


def ingest_to_day_partitions(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append every row with an event time to the partition of its UTC day, exactly once.

    The table at ``target`` belongs to the stream: batch loads replace whole days and keep a table of their own.
    """
    rows = stream.where(F.col("actual_timestamp").isNotNull()).withColumn("ds", utc_day("actual_timestamp"))
    _run(rows.writeStream.foreachBatch(_write_batch(target)), checkpoint)


def late_counts_hourly(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Reports and LATE reports per company in one-hour event-time windows, however late a row arrives.

    No window is ever closed, so the state has one small row for every company and hour of the history.
    """
    _use_rocksdb(stream.sparkSession)
    counts = (
        stream.where(F.col("actual_timestamp").isNotNull())
        .groupBy(F.window("actual_timestamp", "1 hour").alias("w"), "toc_id")
        .agg(F.count(F.lit(1)).alias("reports"), F.count_if(F.col("variation_status") == LATE).alias("late_reports"))
        .select(F.col("w.start").alias("window_start"), "toc_id", "reports", "late_reports")
    )
    day = F.date_format("window_start", "yyyy-MM-dd")
    _run(counts.writeStream.outputMode("update").foreachBatch(keep_current(table, ["window_start", "toc_id"], day)), checkpoint)


def train_latest_status(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Per train, its latest report by event time; an older report arriving late never replaces it."""
    spark = stream.sparkSession
    _use_rocksdb(spark)
    latest = (
        stream.where(F.col("train_id").isNotNull() & F.col("actual_timestamp").isNotNull())
        .groupBy("train_id")
        .agg(
            F.max(
                F.struct("actual_timestamp", "event_type", "loc_stanox", "variation_status", "timetable_variation")
            ).alias("r")
        )
        .select(
            "train_id",
            F.col("r.actual_timestamp").alias("last_seen"),
            F.col("r.loc_stanox").alias("loc_stanox"),
            F.col("r.event_type").alias("event_type"),
            F.col("r.variation_status").alias("variation_status"),
            F.col("r.timetable_variation").alias("timetable_variation"),
        )
    )
    # The last two characters are the day of month on which the run started.
    started = F.concat(F.lit("day "), F.right("train_id", F.lit(2)))
    _run(latest.writeStream.outputMode("update").foreachBatch(keep_current(table, ["train_id"], started)), checkpoint)


RUN = ("train_service_code", "train_id")


def overdue_reports(hours: DataFrame, grace_minutes: int = 5) -> DataFrame:
    """Each run's hours with the reports in them whose announced next report is overdue.

    ``hours`` has one row per run and hour, with the hour's distinct reports. The next report may lie in any later hour, so
    each hour first learns when the next one with reports begins.
    """
    following = F.lead(F.array_min("reports.last_seen")).over(Window.partitionBy(*RUN).orderBy("hour"))
    reports = hours.withColumn("following", following).select(*RUN, "hour", "following", F.inline("reports"))
    # From the latest report to the earliest, over those strictly later.
    later = Window.partitionBy(*RUN, "hour").orderBy(F.desc(F.unix_micros("last_seen"))).rangeBetween(Window.unboundedPreceding, -1)
    heard = reports.withColumn("heard_at", F.coalesce(F.min("last_seen").over(later), "following"))
    in_time = F.col("heard_at") <= F.col("due_at") + F.make_dt_interval(mins=F.lit(grace_minutes))
    overdue = F.col("due_at").isNotNull() & ~F.coalesce(in_time, F.lit(False))
    alarm = F.struct("last_seen", "loc_stanox", "next_report_stanox", "due_at", "heard_at")
    return heard.groupBy(*RUN, "hour").agg(F.collect_list(F.when(overdue, alarm)).alias("alarms"))


def overdue_trains(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Keep the alarms for trains that were not heard from when their last report said they would be.

    Every batch judges the runs it has reports of anew, so an alarm stands as soon as the report that announced the next
    one is read, and goes or changes when a later file brings a report that was made in time. The state holds
    the distinct reports of each run and hour, so even a run with very many reports is spread.
    """
    _use_rocksdb(stream.sparkSession)
    minutes = F.when(F.col("next_report_run_time").rlike(r"^[0-9]{1,4}\z"), F.col("next_report_run_time").cast("int"))
    due = F.when(F.col("next_report_stanox").isNotNull(), F.col("actual_timestamp") + F.make_dt_interval(mins=minutes))
    report = F.struct(F.col("actual_timestamp").alias("last_seen"), "loc_stanox", "next_report_stanox", due.alias("due_at"))
    known = stream.where(" AND ".join(f"{c} IS NOT NULL" for c in (*RUN, "actual_timestamp")))
    hours = known.groupBy(*RUN, F.date_trunc("hour", "actual_timestamp").alias("hour")).agg(F.collect_set(report).alias("reports"))

    keys, started = [*RUN, "hour"], F.concat(F.lit("day "), F.right("train_id", F.lit(2)))
    keep_alarms = keep_current(f"{folder}/alarms", keys, started)

    def judge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("part", started).checkpoint(eager=True)
        known_hours = replace_current(f"{folder}/reports", keys, batch)
        runs = batch.select("part", *RUN).distinct()
        keep_alarms(overdue_reports(known_hours.join(runs, ["part", *RUN], "left_semi").drop("part")), batch_id)

    _run(hours.writeStream.outputMode("update").foreachBatch(judge), checkpoint)


def overdue_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The alarms that ``overdue_trains`` keeps in ``folder``, one row each."""
    schema = (
        "train_service_code string, train_id string, hour timestamp, alarms array<struct<last_seen: timestamp, "
        "loc_stanox: string, next_report_stanox: string, due_at: timestamp, heard_at: timestamp>>"
    )
    return read_written(spark, f"{folder}/alarms", T.StructType.fromDDL(schema)).select(*RUN, F.inline("alarms"))


def dedup_reports(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Emit each distinct row once, however far apart its copies arrive; seen rows are kept as state."""
    _use_rocksdb(stream.sparkSession)
    _run(stream.dropDuplicates(MOVEMENT_COLUMNS).writeStream.format("parquet").option("path", target), checkpoint)


def quality_counts(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Running failures of the not-null and accepted-values checks on staged rows."""
    counts = stream_row_check_counts(models.staged_movements(stream))
    merge = keep_current(table, ["check_name", "column_name"], F.lit("all"))
    _run(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def quality_counts_result(spark: SparkSession, table: str) -> DataFrame:
    """The nine row checks with their final failure counts (0 for checks that never failed)."""
    checks = spark.createDataFrame([(c.check_name, c.column_name) for c in ROW_CHECKS], "check_name string, column_name string")
    final = read_written(spark, table, T.StructType.fromDDL("check_name string, column_name string, failures long"))
    return checks.join(final, ["check_name", "column_name"], "left").select(
        "check_name", "column_name", F.coalesce("failures", F.lit(0)).cast("long").alias("failures")
    )


# DuckDB statements over the stored tables that state the results once the whole table has streamed.
STREAM_INGEST_TO_DAY_PARTITIONS_SQL = """
SELECT CAST(timezone('UTC', actual_timestamp) AS DATE) AS ds, count(*) AS rows
FROM movements WHERE actual_timestamp IS NOT NULL GROUP BY 1
"""

STREAM_LATE_COUNTS_HOURLY_SQL = """
SELECT date_trunc('hour', timezone('UTC', actual_timestamp)) AS window_start, toc_id,
  count(*) AS reports, count(*) FILTER (WHERE variation_status = 'LATE') AS late_reports
FROM movements WHERE actual_timestamp IS NOT NULL GROUP BY 1, 2
"""

STREAM_TRAIN_LATEST_STATUS_SQL = """
SELECT train_id, timezone('UTC', actual_timestamp) AS last_seen, loc_stanox, event_type, variation_status, timetable_variation FROM (
  SELECT *, row_number() OVER (PARTITION BY train_id ORDER BY actual_timestamp DESC, event_type DESC NULLS LAST,
    loc_stanox DESC NULLS LAST, variation_status DESC NULLS LAST, timetable_variation DESC NULLS LAST) AS rn
  FROM movements WHERE train_id IS NOT NULL AND actual_timestamp IS NOT NULL
) WHERE rn = 1
"""

STREAM_OVERDUE_TRAINS_SQL = r"""
WITH r AS (SELECT DISTINCT train_service_code, train_id, timezone('UTC', actual_timestamp) AS seen, loc_stanox, next_report_stanox,
    CASE WHEN regexp_full_match(next_report_run_time, '[0-9]{1,4}') THEN CAST(next_report_run_time AS INTEGER) END AS minutes
  FROM movements WHERE train_service_code IS NOT NULL AND train_id IS NOT NULL AND actual_timestamp IS NOT NULL),
t AS (SELECT *, lead(seen) OVER (PARTITION BY train_service_code, train_id ORDER BY seen) AS heard_at
  FROM (SELECT DISTINCT train_service_code, train_id, seen FROM r)),
d AS (SELECT *, seen + to_minutes(minutes) AS due_at FROM r JOIN t USING (train_service_code, train_id, seen)
  WHERE next_report_stanox IS NOT NULL AND minutes IS NOT NULL)
SELECT train_service_code, train_id, seen AS last_seen, loc_stanox, next_report_stanox, due_at, heard_at
FROM d WHERE heard_at IS NULL OR heard_at > due_at + INTERVAL 5 MINUTE
"""

STREAM_DEDUP_REPORTS_SQL = f"SELECT DISTINCT {MOVEMENT_SELECT_UTC} FROM movements"

STREAM_QUALITY_COUNTS_SQL = """
SELECT 'not_null' AS check_name, 'event_type' AS column_name, count(*) FILTER (WHERE event_type IS NULL) AS failures
FROM movements
UNION ALL SELECT 'not_null', 'actual_timestamp_utc', count(*) FILTER (WHERE actual_timestamp IS NULL) FROM movements
UNION ALL SELECT 'not_null', 'event_source', count(*) FILTER (WHERE event_source IS NULL) FROM movements
UNION ALL SELECT 'not_null', 'train_id', count(*) FILTER (WHERE train_id IS NULL) FROM movements
UNION ALL SELECT 'not_null', 'variation_status', count(*) FILTER (WHERE variation_status IS NULL) FROM movements
UNION ALL SELECT 'not_null', 'toc_id', count(*) FILTER (WHERE toc_id IS NULL) FROM movements
UNION ALL SELECT 'accepted_values', 'event_type',
  count(*) FILTER (WHERE event_type NOT IN ('ARRIVAL', 'DEPARTURE')) FROM movements
UNION ALL SELECT 'accepted_values', 'event_source',
  count(*) FILTER (WHERE event_source NOT IN ('AUTOMATIC', 'MANUAL')) FROM movements
UNION ALL SELECT 'accepted_values', 'variation_status',
  count(*) FILTER (WHERE variation_status NOT IN ('ON TIME', 'EARLY', 'LATE', 'OFF ROUTE')) FROM movements
"""
