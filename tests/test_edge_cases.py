"""Hand-written edge cases: clock changes, the cutoff, ties, nulls and a repeated company code."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from railpulse.operators import models, questions
from railpulse.operators.quality import check_accepted_values, check_column_exists, check_column_type, check_not_null
from railpulse.schema import MOVEMENT_COLUMNS, MOVEMENT_SCHEMA

AS_OF = date(2023, 9, 30)

# made-up reports for the test: (train, company, UTC time, status)
REPORTS = [
    ("A", "06", datetime(2023, 8, 30, 22, 59, 59), "LATE"),  # one second before the London cutoff
    ("A", "06", datetime(2023, 8, 30, 23, 0, 0), "LATE"),  # on the cutoff, previous UTC day
    ("A", "06", datetime(2023, 9, 10, 7, 10, 0), "LATE"),  # reports are counted, not trains
    ("B", "88", datetime(2023, 9, 11, 7, 20, 0), "LATE"),  # code listed twice: counted twice
    ("C", "20", datetime(2023, 9, 12, 12, 0, 0), "ON TIME"),
    ("C", "20", datetime(2023, 10, 29, 0, 30, 0), "ON TIME"),  # after as_of, still counted
    ("D", "99", datetime(2023, 10, 29, 1, 30, 0), "ON TIME"),  # repeated autumn hour; unmatched code
    ("E", "20", datetime(2023, 3, 26, 1, 0, 0), "OFF ROUTE"),  # spring gap; no date filter for it
    ("F", "20", datetime(2023, 9, 13, 9, 0, 0), "EARLY"),
    ("F", "20", datetime(2023, 9, 13, 9, 30, 0), None),  # a null status removes F from Q5
]
COMPANIES = [("06", "Alpha"), ("20", "Delta"), ("88", "Beta"), ("88", "Gamma")]


def _movements(spark, reports):
    rows = []
    for train, toc, ts, status in reports:
        row = {c: None for c in MOVEMENT_COLUMNS}
        row.update(train_id=train, toc_id=toc, actual_timestamp=ts, variation_status=status, event_type="ARRIVAL")
        rows.append(tuple(row[c] for c in MOVEMENT_COLUMNS))
    return spark.createDataFrame(rows, MOVEMENT_SCHEMA)


@pytest.fixture
def fact(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    companies = spark.createDataFrame(COMPANIES, "toc_id string, company_name string")
    return models.build_curated(_movements(spark, REPORTS), companies)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_join_fans_out_the_repeated_code(fact):
    assert fact.count() == 11


def test_london_time_across_clock_changes(spark, fact):
    times = {(r.train_id, r.variation_status): r.actual_timestamp_utc for r in fact.collect()}
    assert times[("E", "OFF ROUTE")] == datetime(2023, 3, 26, 2, 0, 0)
    assert times[("D", "ON TIME")] == datetime(2023, 10, 29, 1, 30, 0)
    assert fact.schema["actual_timestamp_utc"].dataType.simpleString() == "timestamp_ntz"


def test_london_time_ignores_session_zone(spark):
    companies = spark.createDataFrame(COMPANIES, "toc_id string, company_name string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = {r.train_id: r.actual_timestamp_utc for r in models.build_curated(_movements(spark, REPORTS[6:8]), companies).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows == {"D": datetime(2023, 10, 29, 1, 30, 0), "E": datetime(2023, 3, 26, 2, 0, 0)}


def test_five_questions(fact):
    assert _rows(questions.most_late_company(fact, AS_OF)) == [("06", 2), ("88", 2)]
    assert _rows(questions.most_on_time_company(fact, AS_OF)) == [("20", 2)]
    assert _rows(questions.most_off_route_train(fact)) == [("E", 1)]
    assert _rows(questions.peak_late_hour(fact)) == [(8, 3)]
    assert _rows(questions.never_late_or_off_route(fact)) == [("C",), ("D",)]


def test_zero_wins_when_no_row_has_the_status(spark):
    companies = spark.createDataFrame(COMPANIES, "toc_id string, company_name string")
    without_e = [r for r in REPORTS if r[0] != "E"]
    fact = models.build_curated(_movements(spark, without_e), companies)
    assert _rows(questions.most_off_route_train(fact)) == [(t, 0) for t in "ABCDF"]


def test_empty_input_gives_no_rows(spark):
    companies = spark.createDataFrame(COMPANIES, "toc_id string, company_name string")
    fact = models.build_curated(_movements(spark, []), companies)
    for df in (
        questions.most_late_company(fact, AS_OF),
        questions.most_on_time_company(fact, AS_OF),
        questions.most_off_route_train(fact),
        questions.peak_late_hour(fact),
        questions.never_late_or_off_route(fact),
    ):
        assert df.count() == 0


def test_status_lists_filtered_equal_question_five(fact):
    lists = questions.train_status_lists(fact)
    kept = questions.filter_array_excludes(lists, "statuses", ("LATE", "OFF ROUTE")).select("train_id")
    assert _rows(kept) == _rows(questions.never_late_or_off_route(fact))
    assert {r.train_id: r.statuses for r in lists.collect()}["F"] == [None, "EARLY"]


def test_single_checks(spark):
    staged = models.staged_movements(_movements(spark, REPORTS))
    assert check_not_null(staged, "variation_status").count() == 1
    assert check_accepted_values(staged, "variation_status", ("ON TIME", "EARLY", "LATE", "OFF ROUTE")).count() == 0
    assert check_column_exists(staged, "toc_id") and not check_column_exists(staged, "nope")
    assert check_column_type(staged, "actual_timestamp_utc", "timestamp_ntz")
    assert not check_column_type(staged, "toc_id", "timestamp_ntz")


def test_inventory_helpers(spark, fact):
    from pyspark.sql import functions as F

    from railpulse.functions.status import status_flag
    from railpulse.functions.time import day_key
    from railpulse.operators.quality import quarantine_invalid
    from railpulse.operators.ranking import row_number_desc

    raw = _movements(spark, REPORTS)
    day, label = day_key(F.col("actual_timestamp"))
    first = raw.where("train_id = 'A'").select(day.alias("d"), label.alias("l")).orderBy("l").first()
    assert (first.d, first.l) == (date(2023, 8, 30), "20230830")
    flags = raw.where("train_id = 'F'").select(status_flag("variation_status", "EARLY").alias("f"))
    assert sorted(r.f for r in flags.collect()) == [0, 1]  # EARLY gives 1, the null status 0
    by_hour = questions.late_count_by_hour(fact)
    ranked = row_number_desc(by_hour, "number_of_late_train", [F.asc_nulls_last("hour_each_day")])
    assert [tuple(r) for r in ranked.where("rn = 1").select("hour_each_day", "number_of_late_train").collect()] == [(8, 3)]
    rows = quarantine_invalid(models.staged_movements(raw)).collect()
    # the made-up rows have no event_source, so every row breaks that rule
    assert len(rows) == len(REPORTS)
    bad = {(r.train_id, r.variation_status): r.failed_checks for r in rows}
    assert bad[("F", None)] == ["not_null:event_source", "not_null:variation_status"]
    assert bad[("C", "ON TIME")] == ["not_null:event_source"]
