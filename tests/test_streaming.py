"""Streaming jobs: results after a stop and restart equal the batch answers."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from oracle import assert_same, rows_of_spark

from railpulse.operators import dedup
from railpulse.schema import MOVEMENT_COLUMNS, MOVEMENT_SCHEMA
from railpulse.streaming import movement_streams as streams
from railpulse.sources.tables import read_movements
from railpulse.functions.time import utc_day


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The sf0.01 movements split, in stored (arrival) order, into six files landed in two rounds."""
    from pyspark.sql import Window

    root = str(tmp_path_factory.mktemp("landing"))
    movements = read_movements(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    arrival = movements.withColumn("__id", F.monotonically_increasing_id())
    parts = arrival.withColumn("__p", F.ntile(6).over(Window.orderBy("__id")) - 1).drop("__id")
    staging = f"{root}/staging"
    parts.write.partitionBy("__p").parquet(staging)
    return root, staging, movements


def _land(spark, staging, folder, parts):
    for p in parts:
        spark.read.parquet(f"{staging}/__p={p}").write.mode("append").parquet(folder)


def _run_twice(spark, landing, job, name):
    root, staging, movements = landing
    folder = f"{root}/{name}/in"
    _land(spark, staging, folder, [0, 1, 2])
    stream = streams.movement_stream(spark, folder, max_files_per_trigger=2)
    job(stream, f"{root}/{name}/out", f"{root}/{name}/ckpt")
    _land(spark, staging, folder, [3, 4, 5])
    stream = streams.movement_stream(spark, folder, max_files_per_trigger=2)
    job(stream, f"{root}/{name}/out", f"{root}/{name}/ckpt")
    return f"{root}/{name}/out", movements


def test_stream_ingest_survives_restart(spark, landing):
    out, movements = _run_twice(spark, landing, streams.ingest_to_day_partitions, "ingest")
    got = spark.read.parquet(out).groupBy("ds").count()
    want = movements.where("actual_timestamp is not null").groupBy(utc_day("actual_timestamp").alias("ds")).count()
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_dedup_survives_restart(spark, landing):
    out, movements = _run_twice(spark, landing, streams.dedup_reports, "dedup")
    got = spark.read.parquet(out).select(*movements.columns)
    assert rows_of_spark(got) == rows_of_spark(dedup.dedup_movements(movements))


def test_stream_late_counts(spark, landing):
    out, movements = _run_twice(spark, landing, streams.late_counts_hourly, "late")
    got = streams.current_rows(spark, out)
    want = (
        movements.where("actual_timestamp is not null")
        .groupBy(F.date_trunc("hour", "actual_timestamp").alias("window_start"), "toc_id")
        .agg(F.count(F.lit(1)).alias("reports"), F.count_if(F.col("variation_status") == "LATE").alias("late_reports"))
    )
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_stream_latest_status(spark, landing):
    out, movements = _run_twice(spark, landing, streams.train_latest_status, "latest")
    got = streams.current_rows(spark, out)
    want = (
        movements.where("train_id is not null and actual_timestamp is not null")
        .groupBy("train_id")
        .agg(F.max(F.struct("actual_timestamp", "event_type", "loc_stanox", "variation_status", "timetable_variation")).alias("r"))
        .select("train_id", "r.actual_timestamp", "r.loc_stanox", "r.event_type", "r.variation_status", "r.timetable_variation")
    )
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_quality_counts(spark, landing):
    from railpulse.operators import models, quality

    out, movements = _run_twice(spark, landing, streams.quality_counts, "quality")
    got = streams.quality_counts_result(spark, out)
    want = quality.row_check_counts(models.staged_movements(movements))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_hourly_counts_hold_every_late_row(spark, tmp_path):
    from datetime import datetime

    from railpulse.schema import MOVEMENT_COLUMNS, MOVEMENT_SCHEMA

    def rows(*times):
        # made-up reports for the test: one company, LATE, at the given event times
        out = []
        for t in times:
            row = {c: None for c in MOVEMENT_COLUMNS}
            row.update(actual_timestamp=t, toc_id="06", variation_status="LATE", train_id="T1")
            out.append(tuple(row[c] for c in MOVEMENT_COLUMNS))
        return spark.createDataFrame(out, MOVEMENT_SCHEMA)

    folder = str(tmp_path / "in")
    rows(datetime(2023, 9, 10, 8, 15)).write.mode("append").parquet(folder)
    stream = streams.movement_stream(spark, folder, max_files_per_trigger=1)
    streams.late_counts_hourly(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    # four and nine days behind the newest event, after a restart
    rows(datetime(2023, 9, 6, 8, 20), datetime(2023, 9, 1, 8, 30), datetime(2023, 9, 10, 8, 59)).write.mode("append").parquet(folder)
    stream = streams.movement_stream(spark, folder, max_files_per_trigger=1)
    streams.late_counts_hourly(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = {r.window_start: r.reports for r in streams.current_rows(spark, str(tmp_path / "out")).collect()}
    assert got == {datetime(2023, 9, 10, 8, 0): 2, datetime(2023, 9, 6, 8, 0): 1, datetime(2023, 9, 1, 8, 0): 1}


def test_files_read_newest_first_give_the_same_counts(spark, landing, tmp_path):
    _, staging, movements = landing
    for part in (5, 3, 1, 4, 2, 0):
        _land(spark, staging, str(tmp_path / "in"), [part])
        streams.late_counts_hourly(streams.movement_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = streams.current_rows(spark, str(tmp_path / "out"))
    timed = movements.where("actual_timestamp is not null")
    assert got.agg(F.sum("reports")).first()[0] == timed.count()
    assert got.count() == timed.select(F.date_trunc("hour", "actual_timestamp"), "toc_id").distinct().count()


def test_a_batch_rewrites_only_its_own_parts(spark, tmp_path):
    table = str(tmp_path / "current")
    merge = streams.keep_current(table, ["k"], F.substring("k", 1, 1))
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, v int")
    merge(rows(("a1", 1), ("a2", 1), ("b1", 1)), 0)
    untouched = sorted(os.listdir(f"{table}/part=b"))
    for _ in range(2):  # the second time is a replay
        merge(rows(("a2", 2), ("c1", 2)), 1)
    assert sorted(os.listdir(f"{table}/part=b")) == untouched
    assert sorted(map(tuple, streams.current_rows(spark, table).collect())) == [("a1", 1), ("a2", 2), ("b1", 1), ("c1", 2)]


def test_older_report_arriving_late_does_not_replace_newer(spark, tmp_path):
    from datetime import datetime

    from railpulse.schema import MOVEMENT_COLUMNS, MOVEMENT_SCHEMA

    def report(t, loc):
        # a made-up report for the test
        row = {c: None for c in MOVEMENT_COLUMNS}
        row.update(actual_timestamp=t, train_id="T1", loc_stanox=loc, event_type="ARRIVAL", variation_status="ON TIME")
        return spark.createDataFrame([tuple(row[c] for c in MOVEMENT_COLUMNS)], MOVEMENT_SCHEMA)

    folder = str(tmp_path / "in")
    report(datetime(2023, 9, 10, 9, 0), "00002").write.mode("append").parquet(folder)
    streams.train_latest_status(streams.movement_stream(spark, folder), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    report(datetime(2023, 9, 10, 8, 0), "00001").write.mode("append").parquet(folder)
    streams.train_latest_status(streams.movement_stream(spark, folder), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    rows = streams.current_rows(spark, str(tmp_path / "out")).collect()
    assert [(r.train_id, r.loc_stanox, r.last_seen) for r in rows] == [("T1", "00002", datetime(2023, 9, 10, 9, 0))]


def test_overdue_trains_after_restart(spark, landing):
    out, _ = _run_twice(spark, landing, streams.overdue_trains, "overdue")
    assert_same(streams.overdue_alarms(spark, out), os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), streams.STREAM_OVERDUE_TRAINS_SQL)


def test_late_report_withdraws_an_alarm(spark, scratch_dir):
    """Reports made up for the test: (train, minute, minutes to the next report)."""
    start = datetime(2023, 9, 10, 8, 50)
    at = lambda minute: start + timedelta(minutes=minute)

    def alarms(*rows):
        named = [
            dict(train_service_code="S", train_id=t, actual_timestamp=at(m), loc_stanox="1", next_report_stanox="2", next_report_run_time=n)
            for t, m, n in rows
        ]
        landed = spark.createDataFrame([tuple(row.get(c) for c in MOVEMENT_COLUMNS) for row in named], MOVEMENT_SCHEMA)
        landed.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        streams.overdue_trains(streams.movement_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
        return {(r.train_id, r.last_seen, r.due_at, r.heard_at) for r in streams.overdue_alarms(spark, f"{scratch_dir}/out").collect()}

    other = ("B", at(0), at(3), None)
    assert alarms(("A", 0, "9"), ("B", 0, "3"), ("C", 0, "12345"), ("C", 1, "x"), ("C", 2, None)) == {("A", at(0), at(9), None), other}
    assert alarms(("A", 15, None)) == {("A", at(0), at(9), at(15)), other}  # heard from, but too late and in the next hour
    assert alarms(("A", 14, "1")) == {other}  # arrives last, disproves the alarm
    assert alarms(("A", 0, "9"), ("B", -1, None)) == {other}
