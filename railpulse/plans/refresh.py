"""The daily workflow on one lasting table: load, reconcile, check, publish and answer.

Under the table's root folder lie ``movements``, partitioned by UTC day, a copy of the
company lookup, and two records that grow with every run: ``load_counts`` (source and loaded rows per
loaded day) and ``quality_checks`` (the column contract).
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.time import utc_day
from railpulse.operators import models, quality
from railpulse.operators.questions import (
    MOST_LATE_COMPANY_SQL,
    MOST_OFF_ROUTE_TRAIN_SQL,
    MOST_ON_TIME_COMPANY_SQL,
    NEVER_LATE_OR_OFF_ROUTE_SQL,
    PEAK_LATE_HOUR_SQL,
)
from railpulse.plans import views
from railpulse.schema import MOVEMENT_COLUMNS
from railpulse.sources import day_table
from railpulse.sources.day_table import DAY_COLUMN
from railpulse.sources.extract import filter_event_range

# The questions' views, each with the column that answers it and the one that counts.
QUESTIONS = {
    "most_late_company": ("toc_id", "train_late"),
    "most_on_time_company": ("toc_id", "train_ontime"),
    "most_off_route_train": ("train_id", "train_off_route_number"),
    "peak_late_hour": ("hour_each_day", "number_of_late_train"),
    "never_late_or_off_route": ("train_id", None),
}


def load_missing_days(spark: SparkSession, source: DataFrame, target: str, ds: date) -> DataFrame:
    """Load ``ds`` anew, and every earlier UTC day that the table lacks; returns source_rows and loaded_rows per loaded day.

    Which days to load follows from the event times alone, so a daily run reads whole rows only of the
    days it loads. Days without source rows stay as they are.
    """
    present = source.select(utc_day("actual_timestamp").alias(DAY_COLUMN)).where(F.col(DAY_COLUMN) <= F.lit(ds))
    per_day = present.groupBy(DAY_COLUMN).agg(F.count(F.lit(1)).alias("source_rows"))
    stored = day_table.stored_days(spark, target).where(F.col(DAY_COLUMN) != F.lit(ds))
    to_load = per_day.join(stored, DAY_COLUMN, "left_anti").checkpoint(eager=True)
    # Days are few, and as literals they prune the scan.
    days = sorted(row[DAY_COLUMN] for row in to_load.collect())
    loaded = F.col(DAY_COLUMN).isin(days)
    if days:
        rows = day_table.with_day(filter_event_range(source.select(*MOVEMENT_COLUMNS), days[0], days[-1]))
        day_table.overwrite_days(rows.where(loaded), target)
    counts = day_table.stored_day_counts(spark, target).where(loaded).withColumnRenamed("rows", "loaded_rows")
    joined = to_load.join(counts, DAY_COLUMN, "left")
    return joined.select(DAY_COLUMN, "source_rows", F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"))


def daily_warehouse_refresh(spark: SparkSession, source: DataFrame, companies: DataFrame, root: str, ds: date) -> DataFrame:
    """Run the daily workflow for ``ds`` on the lasting table under ``root``; returns the answers to the five questions.

    A day whose loaded rows differ in number from the source's stops the run before anything is published. Returns
    question, answer (a company, a train or an hour, as text) and n (its count; null for trains that were never late).
    Running a day twice changes neither the table nor the answers.
    """
    target, lookup = f"{root}/movements", f"{root}/operating_companies"
    run = [F.lit(ds).alias("run_ds"), F.lit(datetime.now(timezone.utc)).alias("run_at")]
    counts = load_missing_days(spark, source, target, ds).checkpoint(eager=True)
    counts.select(*run, "*").write.mode("append").parquet(f"{root}/load_counts")
    wrong = [row[DAY_COLUMN].isoformat() for row in counts.where("source_rows <> loaded_rows").collect()]
    if wrong:
        raise RuntimeError(f"loaded rows differ from the source's on {', '.join(wrong)}")
    companies.select("toc_id", "company_name").write.mode("overwrite").parquet(lookup)
    stored = day_table.read_day_table(spark, target).select(*MOVEMENT_COLUMNS)
    quality.quality_report(models.staged_movements(stored)).select(*run, "*").write.mode("append").parquet(f"{root}/quality_checks")
    views.publish_model_views(spark, views.stored_files(target), views.stored_files(lookup), ds)
    answers = None
    for question, (answer, n) in QUESTIONS.items():
        count = F.col(n) if n else F.lit(None).cast("long")
        found = spark.table(question).select(F.lit(question).alias("question"), F.col(answer).cast("string").alias("answer"), count.alias("n"))
        answers = answers.unionByName(found) if answers else found
    return answers


def _over_stored(statement: str) -> str:
    return statement.replace("FROM movements", "FROM stored")


# DuckDB statement for the answers when the table is filled up to 2023-11-08; the other reports don't count.
DAILY_WAREHOUSE_REFRESH_SQL = f"""
WITH stored AS (SELECT * FROM movements WHERE actual_timestamp < TIMESTAMPTZ '2023-11-09 00:00:00+00')
SELECT 'most_late_company', toc_id, train_late FROM ({_over_stored(MOST_LATE_COMPANY_SQL)})
UNION ALL SELECT 'most_on_time_company', toc_id, train_ontime FROM ({_over_stored(MOST_ON_TIME_COMPANY_SQL)})
UNION ALL SELECT 'most_off_route_train', train_id, train_off_route_number FROM ({_over_stored(MOST_OFF_ROUTE_TRAIN_SQL)})
UNION ALL SELECT 'peak_late_hour', CAST(hour_each_day AS VARCHAR), number_of_late_train FROM ({_over_stored(PEAK_LATE_HOUR_SQL)})
UNION ALL SELECT 'never_late_or_off_route', train_id, NULL FROM ({_over_stored(NEVER_LATE_OR_OFF_ROUTE_SQL)})
"""
