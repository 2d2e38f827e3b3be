"""Landed CSV parsing against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import io
import os
import re
from datetime import date, datetime, timezone

import pytest

from railpulse.schema import MOVEMENT_SCHEMA
from railpulse.sources import landed
from railpulse.sources.tables import read_landed_files

TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{6})?\+00:00$")
INTEGER = re.compile(r"^[+-]?\d+$")
BOOLS = [i for i, f in enumerate(MOVEMENT_SCHEMA.fields) if f.dataType.simpleString() == "boolean"]
TIMES = [i for i, f in enumerate(MOVEMENT_SCHEMA.fields) if f.dataType.simpleString() == "timestamp"]
VARIATION = [f.name for f in MOVEMENT_SCHEMA.fields].index("timetable_variation")
ACTUAL = [f.name for f in MOVEMENT_SCHEMA.fields].index("actual_timestamp")


def brute_force_reason(fields: list[str], ds) -> str | None:
    if len(fields) != 29:
        return "field_count"
    if any(fields[i] != "" and fields[i].lower() not in ("true", "false") for i in BOOLS):
        return "bad_boolean"
    if fields[VARIATION] != "" and not INTEGER.match(fields[VARIATION]):
        return "bad_integer"
    if any(fields[i] != "" and not TIME.match(fields[i]) for i in TIMES):
        return "bad_timestamp"
    if fields[ACTUAL] != "":
        when = datetime.fromisoformat(fields[ACTUAL]).astimezone(timezone.utc)
        if when.date() != ds:
            return "wrong_day"
    return None


def brute_force_parse(rows):
    counts, bad = {}, {}
    for r in rows:
        records = list(csv.reader(io.StringIO(r.body, newline="")))[1:]
        body = r.body
        lines = 0 if body == "" else body.count("\n") + (0 if body.endswith("\n") else 1)
        counts[r.object_key] = (r.ds, len(records), lines)
        for no, fields in enumerate(records, start=1):
            reason = brute_force_reason(fields, r.ds)
            if reason:
                bad[(r.object_key, no)] = reason
    return counts, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_records_and_reasons_match_brute_force(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    files = read_landed_files(spark, tables)
    counts, bad = brute_force_parse(files.collect())
    got_counts = {r.object_key: (r.ds, r.records, r.lines) for r in landed.record_counts(files).collect()}
    assert got_counts == counts
    _, quarantined = landed.quarantine_split(files)
    got_bad = {(r.object_key, r.record_no): r.reason for r in quarantined.collect()}
    assert got_bad == bad


def test_tricky_fields_survive(spark):
    # made-up file body for the test: quotes, commas, a newline inside a field, CRLF ends, padding
    header = ",".join(f.name for f in MOVEMENT_SCHEMA.fields)
    fields = [""] * 29
    fields[0] = "ARRIVAL"
    fields[10] = "2023-09-10 07:10:00.123456+00:00"
    fields[13] = '"say ""hi"", then\r\nleave"'
    fields[14] = " 1"
    fields[7] = "TRUE"
    body = header + "\r\n" + ",".join(fields) + "\r\n"
    df = spark.createDataFrame([("k", datetime(2023, 9, 10).date(), datetime(2023, 9, 11), body)], "object_key string, ds date, landed_at timestamp, body string")
    good, bad = landed.quarantine_split(df)
    assert bad.count() == 0
    row = good.collect()[0]
    assert row.train_file_address == 'say "hi", then\r\nleave'
    assert row.platform == " 1"
    assert row.delay_monitoring_point is True
    assert row.actual_timestamp == datetime(2023, 9, 10, 7, 10, 0, 123456)


def test_small_chunks_give_the_same_records(spark, sf001):
    files = read_landed_files(spark, sf001)
    whole = {(r.object_key, r.record_no): r.text for r in landed.records(files).collect()}
    chunked = {(r.object_key, r.record_no): r.text for r in landed.records(files, chunk_lines=7).collect()}
    assert chunked == whole


def test_multi_line_record_across_chunks(spark):
    # made-up body for the test: a quoted field spanning several short chunks
    body = "h\r\n" + "a,\"x\n\ny\nz\",b\r\n" + "c,d\r\n"
    df = spark.createDataFrame([("k", date(2023, 9, 10), body)], "object_key string, ds date, body string")
    got = sorted((r.record_no, r.text) for r in landed.records(df, chunk_lines=2).collect())
    assert got == [(1, 'a,"x\n\ny\nz",b'), (2, "c,d")]


def _typed(fields):
    from railpulse.schema import MOVEMENT_SCHEMA

    out = []
    for f, text in zip(MOVEMENT_SCHEMA.fields, fields):
        kind = f.dataType.simpleString()
        if text == "":
            out.append(None)
        elif kind == "boolean":
            out.append(text.lower() == "true")
        elif kind == "bigint":
            out.append(int(text))
        elif kind == "timestamp":
            out.append(datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None))
        else:
            out.append(text)
    return tuple(out)


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_strict_load_types_accepted_files(spark, scale):
    from collections import Counter

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    files = read_landed_files(spark, tables)
    rows = files.collect()
    _, bad = brute_force_parse(rows)
    rejected = {k for k, _ in bad}
    want = Counter()
    for r in rows:
        if r.object_key in rejected:
            continue
        for fields in list(csv.reader(io.StringIO(r.body, newline="")))[1:]:
            want[(r.object_key, r.ds) + _typed(fields)] += 1
    accepted, rejected_df = landed.strict_load(files)
    got = Counter(tuple(x) for x in accepted.collect())
    assert {r.object_key for r in rejected_df.collect()} == rejected
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missing_landed_days_match_brute_force(spark, scale):
    from datetime import timedelta

    from railpulse.plans import jobs

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    counts, _ = brute_force_parse(read_landed_files(spark, tables).collect())
    per_day = {}
    for ds, records, _ in counts.values():
        per_day[ds] = max(per_day.get(ds, 0), records)
    want = {}
    day = date(2023, 8, 1)
    while day <= date(2023, 11, 8):
        if day not in per_day:
            want[day] = "no_file"
        elif per_day[day] == 0:
            want[day] = "only_empty_files"
        day += timedelta(days=1)
    got = {r.ds: r.reason for r in jobs.missing_landed_days(spark, tables).collect()}
    assert got == want
