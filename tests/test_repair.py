"""Repairing, restoring and refreshing the stored table. All reports, files and log rows are made up for the tests."""

from __future__ import annotations

import os
from datetime import date, datetime

from oracle import rows_of_spark, rows_of_sql
from pyspark.sql import functions as F

from railpulse.plans import jobs, repair
from railpulse.schema import MOVEMENT_COLUMNS, MOVEMENT_SCHEMA
from railpulse.sources import landed
from railpulse.sources.tables import read_landed_files, read_load_runs


def reports(spark, *rows):
    """Reports from (day of September, train, platform)."""
    named = [dict(actual_timestamp=datetime(2023, 9, day, 12), train_id=train, platform=platform) for day, train, platform in rows]
    return spark.createDataFrame([tuple(row.get(c) for c in MOVEMENT_COLUMNS) for row in named], MOVEMENT_SCHEMA)


def files_of(table):
    return {
        day: sorted((name, os.stat(f"{table}/{day}/{name}").st_mtime_ns) for name in os.listdir(f"{table}/{day}"))
        for day in os.listdir(table)
        if day.startswith("ds=")
    }


def test_has_records(spark):
    bodies = ["", "a,b", "a,b\n", "a,b\r\n", "a,b\n\n", "a,b\n1,2", '"a\nb",c\n', '"a\nb",c\n1,2\n', '"a\n1,2\n']
    files = spark.createDataFrame([(str(k), date(2023, 9, 1), body) for k, body in enumerate(bodies)], "object_key string, ds date, body string")
    want = {r.object_key: r.records > 0 for r in landed.record_counts(files).collect()}
    assert {r.object_key: r.has for r in files.select("object_key", landed.has_records(F.col("body")).alias("has")).collect()} == want


def test_loads_in_force_on_sample_tables(spark, sf001):
    moment = datetime.fromisoformat(jobs.DEFAULT_RESTORE_MOMENT)
    got = repair.loads_in_force(read_landed_files(spark, sf001), read_load_runs(spark, sf001), moment)
    assert rows_of_spark(got) == rows_of_sql(sf001, repair.LOADS_IN_FORCE_SQL)
