"""Plan properties: broadcast company join, pushed day filters, pruned columns, no Python in plans."""

from __future__ import annotations

from railpulse.plans import jobs


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_company_join_is_broadcast(spark, sf001):
    plan = _plan(jobs.wide_fact(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_day_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.day_extract(spark, sf001))
    assert "GreaterThanOrEqual(actual_timestamp,2023-09-10 00:00:00.0)" in plan
    assert "LessThan(actual_timestamp,2023-09-11 00:00:00.0)" in plan


def test_trailing_window_bounds_the_raw_scan(spark, sf001):
    plan = _plan(jobs.most_late_company(spark, sf001))
    assert "GreaterThanOrEqual(actual_timestamp,2023-10-08 00:00:00.0)" in plan
    assert "ReadSchema: struct<actual_timestamp:timestamp,variation_status:string,toc_id:string>" in plan


def test_train_jobs_shuffle_the_table_once(spark, sf001):
    # The rows are repartitioned by (train, hour) once; other exchanges carry per-bucket summaries.
    plan = _plan(jobs.train_delay_change(spark, sf001))
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "hashpartitioning(train_id#" in plan and "__bucket" in plan


def test_no_python_in_plans(spark, sf001):
    for job in (jobs.most_late_company, jobs.quality_report, jobs.train_delay_change, jobs.landed_file_record_counts):
        plan = _plan(job(spark, sf001))
        for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
            assert marker not in plan
