"""Jobs over all reports neither spill nor shuffle them more often than needed, and write few files."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from railpulse.config import prepare_session
from railpulse.operators.dedup import apply_corrections, dedup_movements
from railpulse.operators.travel_times import journey_times_between_locations
from railpulse.plans import jobs
from railpulse.schema import MOVEMENT_SCHEMA
from railpulse.sources.tables import read_movements
from railpulse.streaming.movement_streams import current_rows, keep_current, movement_stream


@pytest.fixture(scope="module")
def large_file(spark, tmp_path_factory) -> str:
    """A folder whose movements file has about 40 MB; its routes are made up for the test."""
    folder = str(tmp_path_factory.mktemp("large"))
    route = F.sha2(F.col("id").cast("string"), 512)
    columns = [(route if f.name == "route" else F.lit(None)).cast(f.dataType).alias(f.name) for f in MOVEMENT_SCHEMA]
    spark.range(0, 400_000, 1, 1).select(*columns).write.parquet(f"{folder}/movements.parquet")
    return folder


@pytest.mark.parametrize(
    "read", [read_movements, lambda spark, folder: movement_stream(spark, f"{folder}/movements.parquet")], ids=["table", "stream"]
)
def test_a_task_reads_few_reports(spark, large_file, read):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        read(spark, large_file)
        assert spark.read.parquet(f"{large_file}/movements.parquet").rdd.getNumPartitions() >= 2
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_journeys_are_shuffled_once(spark):
    at = lambda minute: datetime(2023, 9, 1, 8, minute)
    calls = spark.createDataFrame(
        [("t", 1, "A", None, None, at(0), at(1)), ("t", 2, "B", at(10), at(12), None, None)],
        "train_id string, call_no long, loc_stanox string, planned_arrival timestamp, actual_arrival timestamp, "
        "planned_departure timestamp, actual_departure timestamp",
    )
    times = journey_times_between_locations(calls)
    assert times._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(from_stanox") == 1
    assert [tuple(row) for row in times.collect()] == [("A", "B", 1, 600.0, 660.0, 1, 660.0)]


def test_a_batch_writes_few_files_per_part(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    merge = keep_current(table, ["id"], F.lit("all"))
    merge(spark.range(0, 800, 1, 8).withColumn("batch", F.lit(0)), 0)
    assert len(spark.read.parquet(table).inputFiles()) <= 4
    merge(spark.range(700, 900, 1, 8).withColumn("batch", F.lit(1)), 1)
    assert {(r["batch"], r["count"]) for r in current_rows(spark, table).groupBy("batch").count().collect()} == {(0, 700), (1, 200)}


def reports(spark):
    """A report sent twice, one on the next day, and one without a time."""
    times = [datetime(2023, 9, 1, 8), datetime(2023, 9, 1, 8), datetime(2023, 9, 2, 8), None]
    rows = [tuple({"train_id": "t", "actual_timestamp": at}.get(name) for name in MOVEMENT_SCHEMA.names) for at in times]
    return spark.createDataFrame(rows, MOVEMENT_SCHEMA)


@pytest.mark.parametrize("operator", [dedup_movements, apply_corrections])
def test_distinct_reports_are_shuffled_once_by_day(spark, operator):
    distinct = operator(reports(spark))
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(__day") == plan.count("REPARTITION_BY_COL") == 1
    assert "SortMergeJoin" not in plan
    assert sorted(str(row.actual_timestamp) for row in distinct.collect()) == ["2023-09-01 08:00:00", "2023-09-02 08:00:00", "None"]


@pytest.mark.parametrize("job", [jobs.train_call_sheet, jobs.peak_trains_running, jobs.delay_recovered_trains])
def test_only_the_columns_used_are_read(spark, sf001, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    assert "platform" not in job(spark, sf001)._jdf.queryExecution().executedPlan().toString()


def test_rows_are_written_by_folder_without_a_sort(spark):
    prepare_session(spark)
    spark.sql("CREATE TABLE by_folder (id LONG, part STRING) USING parquet PARTITIONED BY (part)")
    try:
        plan = spark.sql("EXPLAIN INSERT OVERWRITE by_folder SELECT id, CAST(id % 3 AS STRING) FROM range(9)").first()[0]
        assert "WriteFiles" in plan and "Sort" not in plan
    finally:
        spark.sql("DROP TABLE by_folder")
