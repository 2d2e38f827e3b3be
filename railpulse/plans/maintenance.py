"""Keep stored tables in shape: merge small files, and bring a stored summary up to date."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.config import LONDON
from railpulse.functions.time import london_day
from railpulse.operators.punctuality import company_day_punctuality
from railpulse.schema import MOVEMENT_COLUMNS
from railpulse.sources import day_table
from railpulse.sources.day_table import DAY_COLUMN, STORED_SCHEMA
from railpulse.sources.tables import read_written


def day_files(spark: SparkSession, table: str) -> DataFrame:
    """(ds, rows, files, largest) of every stored day; ``largest`` is the most rows in one of its files."""
    rows = day_table.read_day_table(spark, table).select(DAY_COLUMN, F.col("_metadata.file_path").alias("file"))
    per_file = rows.groupBy(DAY_COLUMN, "file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(DAY_COLUMN).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.max("n").alias("largest"))


def listed_files(spark: SparkSession, table: str, days: list[date]) -> DataFrame:
    """(ds, listed) of the given days: their data files, counted from the folders without reading any."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table)
    return files.where(F.col(DAY_COLUMN).isin(days)).groupBy(DAY_COLUMN).agg(F.count(F.lit(1)).alias("listed"))


def _replace_from(spark: SparkSession, copy: str, table: str, max_rows: int) -> None:
    """Replace the days that ``copy`` holds; a day's chunks become its files. Each row tells how many ``chunks`` there are in all."""
    told = [T.StructField("chunk", T.LongType()), T.StructField("chunks", T.LongType())]
    rows = read_written(spark, copy, T.StructType([*STORED_SCHEMA.fields, *told]))
    # Copies that an earlier version left don't tell it.
    parts = rows.select("chunks").first()["chunks"] or rows.select(DAY_COLUMN, "chunk").distinct().count()
    dealt = rows.repartition(parts, DAY_COLUMN, "chunk").select(*MOVEMENT_COLUMNS, DAY_COLUMN)
    writer = dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", max_rows)
    writer.partitionBy(DAY_COLUMN).parquet(table)


def compact_day_partitions(spark: SparkSession, table: str, max_rows: int = 1_000_000) -> DataFrame:
    """Merge the small files of each stored day, without changing a row; returns ds, rows, files_before and files_after.

    A day of up to ``max_rows`` rows ends with one file, a larger one with files of at most so many rows, and at most twice
    as many files as that needs. Days stored like this already keep their files.

    The days to merge are first copied beside the table, to ``<table>_compacting``. A run that stops while it replaces days
    leaves that copy, and the next run first replaces them again from it, so no row is lost or stored twice.
    """
    copy = f"{table.rstrip('/')}_compacting"
    left = read_written(spark, copy, STORED_SCHEMA)
    finished = spark._jvm.org.apache.hadoop.fs.Path(copy, "_SUCCESS")
    if finished.getFileSystem(spark._jsc.hadoopConfiguration()).exists(finished) and not left.isEmpty():
        _replace_from(spark, copy, table, max_rows)
    before = day_files(spark, table).checkpoint(eager=True)
    needed = F.ceil(F.col("rows") / max_rows)
    fits = F.when(F.col("rows") <= max_rows, F.col("files") == 1).otherwise((F.col("largest") <= max_rows) & (F.col("files") <= 2 * needed))
    scattered = before.where(~fits).select(DAY_COLUMN, F.when(needed > 1, F.ceil(1.25 * F.col("rows") / max_rows)).otherwise(1).alias("chunks"))
    chunks = {row[DAY_COLUMN]: row["chunks"] for row in scattered.where(F.col(DAY_COLUMN).isNotNull()).collect()}
    days = list(chunks)
    found = before.where(F.col(DAY_COLUMN).isNotNull()).withColumnRenamed("files", "files_before")
    if not days:
        return found.select(DAY_COLUMN, "rows", "files_before", F.col("files_before").alias("files_after"))
    stored = day_table.read_day_table(spark, table).where(F.col(DAY_COLUMN).isin(days)).join(F.broadcast(scattered), DAY_COLUMN)
    chunk = F.pmod(F.monotonically_increasing_id(), F.col("chunks")).alias("chunk")
    copied = stored.select(*MOVEMENT_COLUMNS, DAY_COLUMN, chunk, F.lit(sum(chunks.values())).cast("long").alias("chunks"))
    copied.write.mode("overwrite").parquet(copy)
    _replace_from(spark, copy, table, max_rows)
    # Nothing is left to recover.
    copied.limit(0).write.mode("overwrite").parquet(copy)
    # Only the merged days have other files than before.
    after = found.join(listed_files(spark, table, days), DAY_COLUMN, "left")
    return after.select(DAY_COLUMN, "rows", "files_before", F.coalesce("listed", "files_before").alias("files_after"))


SUMMARY_TYPES = "toc_id string, reports long, on_time long, early long, late long, off_route long, other long, day date"


def london_days_of(days: list[date]) -> list[date]:
    """The London calendar days that UTC days reach into; in summer, each reaches into two."""
    ends = (datetime(d.year, d.month, d.day, hour, tzinfo=timezone.utc) for d in days for hour in (0, 23))
    return sorted({end.astimezone(ZoneInfo(LONDON)).date() for end in ends})


def refresh_daily_summary(spark: SparkSession, table: str, summary: str, reloaded: list[date] | None = None) -> DataFrame:
    """Bring the stored ``company_day_punctuality`` of a day-partitioned table up to date after UTC days were reloaded.

    Only the London days that the reloaded days reach into are computed again, from the stored days around them,
    and replaced in ``summary``. Without ``reloaded``, the whole summary is written. Returns the summary with ``refreshed``,
    which tells the days computed in this run.
    """
    stored = day_table.read_day_table(spark, table)
    schema = T.StructType.fromDDL(SUMMARY_TYPES)
    refreshed = F.lit(True)
    if reloaded is not None:
        days = london_days_of(reloaded)
        around = {day - timedelta(days=back) for day in days for back in (0, 1)}
        refreshed = F.col("day").isin(days)
        stored = stored.where(F.col(DAY_COLUMN).isin(sorted(around)) & london_day("actual_timestamp").isin(days))
        held = read_written(spark, summary, schema).where(refreshed).select("day").distinct().collect()
    current = company_day_punctuality(stored.where("actual_timestamp IS NOT NULL")).select(*schema.names).checkpoint(eager=True)
    current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(summary)
    if reloaded is not None:
        filled = {row["day"] for row in current.select("day").distinct().collect()}
        nothing = spark.createDataFrame([], T.StructType(schema.fields[:-1]))
        for day in {row["day"] for row in held} - filled:
            nothing.write.mode("overwrite").parquet(f"{summary}/day={day.isoformat()}")
    return read_written(spark, summary, schema).select("toc_id", "day", *schema.names[1:-1], refreshed.alias("refreshed"))
