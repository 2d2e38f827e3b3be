"""Ingest, backfill, overwrite and CSV round-trip scenarios."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from railpulse.schema import MOVEMENT_COLUMNS, MOVEMENT_SCHEMA
from railpulse.sources import csv_lake


def _sorted(rows):
    return sorted(rows, key=repr)


def _row(**values):
    row = {c: None for c in MOVEMENT_COLUMNS}
    row.update(values)
    return tuple(row[c] for c in MOVEMENT_COLUMNS)


@pytest.fixture
def tricky(spark):
    # made-up reports for the test: padding, quotes, commas, a newline inside a field, microseconds
    rows = [
        _row(event_type="ARRIVAL", actual_timestamp=datetime(2023, 9, 10, 7, 10, 0, 123456), platform=" 1",
             train_file_address='say "hi", then\nleave', train_id="1A23BC4510", delay_monitoring_point=True,
             timetable_variation=3, variation_status="LATE", toc_id="06"),
        _row(event_type="DEPARTURE ", actual_timestamp=datetime(2023, 9, 10, 23, 59, 59, 999999), platform="  ",
             train_id="1A23BC4510", toc_id="6 ", variation_status=" LATE"),
        _row(event_type="ARRIVAL", actual_timestamp=datetime(2023, 9, 11, 0, 0, 0), platform="12", toc_id="88"),
        _row(event_type="ARRIVAL", actual_timestamp=datetime(2023, 9, 10, 12, 0, 0), platform="", line_ind="",
             correction_ind=False, train_id="2B00XY0010"),
    ]
    return spark.createDataFrame(rows, MOVEMENT_SCHEMA)


def test_csv_load_binds_by_position_with_crlf_and_other_header_names(spark, scratch_dir):
    import os

    # made-up landed file for the test: other header names, CRLF line ends, True/False text
    header = ",".join(c + "_utc" if c.endswith("timestamp") else c for c in MOVEMENT_COLUMNS)
    fields = [""] * 29
    fields[MOVEMENT_COLUMNS.index("event_type")] = "DEPARTURE"
    fields[MOVEMENT_COLUMNS.index("actual_timestamp")] = "2023-09-10 07:10:00+00:00"
    fields[MOVEMENT_COLUMNS.index("correction_ind")] = "False"
    fields[MOVEMENT_COLUMNS.index("train_terminated")] = "True"
    fields[MOVEMENT_COLUMNS.index("platform")] = " 1"
    fields[MOVEMENT_COLUMNS.index("timetable_variation")] = "4"
    folder = f"{scratch_dir}/landed"
    os.makedirs(folder)
    with open(f"{folder}/part-0.csv", "w", newline="") as fh:
        fh.write(header + "\r\n" + ",".join(fields) + "\r\n")
    row = csv_lake.read_day_csv(spark, folder).collect()[0]
    assert row.event_type == "DEPARTURE" and row.platform == " 1" and row.timetable_variation == 4
    assert row.correction_ind is False and row.train_terminated is True
    assert row.actual_timestamp == datetime(2023, 9, 10, 7, 10, 0)
