"""Loads, streams and reloads share one lasting table. All reports and file bodies here are made up for the tests."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from railpulse.functions.time import to_local_time
from railpulse.plans import jobs
from railpulse.schema import MOVEMENT_COLUMNS, MOVEMENT_SCHEMA
from railpulse.sources import landed
from railpulse.streaming import movement_streams as streams

FILES = "object_key string, ds date, landed_at timestamp, body string"
DAY = date(2023, 9, 10)


def reports(spark, *days, train="T1"):
    rows = [{"train_id": train, "actual_timestamp": datetime(2023, 9, day, 12)} for day in days]
    return spark.createDataFrame([tuple(row.get(c) for c in MOVEMENT_COLUMNS) for row in rows], MOVEMENT_SCHEMA)


def body(*records):
    lines = [",".join(MOVEMENT_COLUMNS)]
    lines += [",".join(record.get(c, "") for c in MOVEMENT_COLUMNS) for record in records]
    return "\n".join(lines) + "\n"


def file(key, hour, *records):
    return (key, DAY, datetime(2023, 9, 11, hour), body(*records))


def record(train, when="2023-09-10 08:00:00+00:00", **fields):
    return {"train_id": train, "actual_timestamp": when, **fields}


@pytest.fixture
def table_root(spark, scratch_dir):
    spark.conf.set("railpulse.table_root", scratch_dir)
    yield scratch_dir
    spark.conf.unset("railpulse.table_root")
    spark.conf.unset("railpulse.ds")


def test_corrections_rewrite_only_changed_days(spark, table_root, scratch_dir):
    source = f"{scratch_dir}/source"
    first = reports(spark, 1, 2, 3)
    first.write.parquet(f"{source}/movements.parquet")
    assert jobs.apply_corrections(spark, source).count() == 3
    table = f"{table_root}/current_movements"
    before = {day: sorted(os.listdir(f"{table}/{day}")) for day in os.listdir(table) if day.startswith("ds=")}
    # A correction moves the second day's report to the fourth.
    correction = reports(spark, 4).withColumn("correction_ind", F.lit(True)).withColumn("planned_timestamp", F.lit(datetime(2023, 9, 2)))
    corrected = first.withColumn("planned_timestamp", F.date_trunc("day", "actual_timestamp"))
    corrected.where("day(actual_timestamp) = 2").unionByName(correction).write.mode("append").parquet(f"{source}/movements.parquet")
    current = jobs.apply_corrections(spark, source)
    assert sorted(r.actual_timestamp.day for r in current.collect()) == [1, 2, 3, 4]
    after = {day: sorted(os.listdir(f"{table}/{day}")) for day in before}
    assert after == before


def test_impossible_dates_and_oversized_integers_are_bad(spark):
    rows = [
        record("a", planned_timestamp="2023-09-31 07:10:00+00:00"),
        record("b", planned_timestamp="2023-09-30 25:10:00+00:00"),
        record("c", timetable_variation="12345678901234567890"),
        record("d", timetable_variation="12"),
    ]
    parsed = landed.parse_records(spark.createDataFrame([file("k", 1, *rows)], FILES))
    assert [r.reason for r in parsed.orderBy("record_no").collect()] == ["bad_timestamp", "bad_timestamp", "bad_integer", None]


def test_london_time_in_a_repeated_new_york_hour(spark):
    instants = spark.sql("SELECT explode(array(timestamp_seconds(1699162200), timestamp_seconds(1699165800))) AS t")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.t for r in instants.select(to_local_time("t").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime(2023, 11, 5, 5, 30), datetime(2023, 11, 5, 6, 30)]
