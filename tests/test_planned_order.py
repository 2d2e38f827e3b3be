"""Journeys in planned order and under final identities, against hand-worked rows. All reports are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from railpulse.operators import journeys
from railpulse.schema import MOVEMENT_COLUMNS, MOVEMENT_SCHEMA

START = datetime(2023, 9, 10, 8)


def at(minute):
    return None if minute is None else START + timedelta(minutes=minute)


def reports(spark, rows):
    return spark.createDataFrame([tuple(row.get(c) for c in MOVEMENT_COLUMNS) for row in rows], MOVEMENT_SCHEMA)


def call(place, kind, planned, actual, train="A"):
    return dict(train_id=train, loc_stanox=place, event_type=kind, planned_timestamp=at(planned), actual_timestamp=at(actual))


def test_call_sheet(spark):
    rows = [
        call("1", "DEPARTURE", 0, 5),
        call("2", "ARRIVAL", 50, 61),
        call("2", "DEPARTURE", 70, 60),  # over the border of an hour, and out of order by actual time
        call("3", "ARRIVAL", 200, None),
        call("3", "ARRIVAL", 201, 210),
        call("3", "arrival", 202, 199),
        call("2", "ARRIVAL", 300, 301),  # back at 2: another call
        call("9", "ARRIVAL", 300, 302),
        call("9", "ARRIVAL", 300, 303),
        call("9", "ARRIVAL", None, 303),
        call(None, "ARRIVAL", 250, 250),
        call("1", "ARRIVAL", 10, 10, train="B"),
    ]
    got = sorted(tuple(r) for r in journeys.train_call_sheet(reports(spark, rows)).collect())
    want = [
        ("A", 1, "1", None, None, 0, 5),
        ("A", 2, "2", 50, 61, 70, 60),
        ("A", 3, "3", 200, 210, None, None),
        ("A", 4, "2", 300, 301, None, None),
        ("A", 5, "9", 300, 302, None, None),
        ("B", 1, "1", 10, 10, None, None),
    ]
    assert got == [(*row[:3], *map(at, row[3:])) for row in want]


def test_late_minutes_by_section(spark):
    def passed(place, planned, status, minutes, train="A"):
        return call(place, "ARRIVAL", planned, 1000 - planned, train) | dict(variation_status=status, timetable_variation=minutes)

    rows = [
        passed("1", 0, "ON TIME", 0),
        passed("2", 100, "LATE", 4),  # 4 lost
        passed("2", 100, "LATE", 4),  # a repeat
        passed("3", 200, "LATE", 4),  # carried along
        passed("1", 300, "EARLY", 1),  # 5 made up
        passed("2", 400, "OFF ROUTE", 0),
        passed("3", 500, "LATE", 9),
        passed("3", 600, "LATE", 12),  # no other location
        passed("1", 0, "LATE", 1, "B"),
        passed("2", 10, "LATE", 3, "B"),
    ]
    got = {(r.from_stanox, r.to_stanox): tuple(r)[2:] for r in journeys.late_minutes_by_route_section(reports(spark, rows)).collect()}
    assert got == {("1", "2"): (2, 6, 3.0), ("2", "3"): (1, 0, 0.0), ("3", "1"): (1, -5, -5.0)}


def test_renamed_journeys_are_merged(spark):
    def seen(train, minute, new=None, late=None, ended=None):
        status = dict(variation_status="LATE", timetable_variation=late) if late else {}
        return dict(train_id=train, current_train_id=new, actual_timestamp=at(minute), train_terminated=ended) | status

    rows = [
        seen("A", 0, new="B", late=3),
        seen("A", 0, new="B", late=3),  # a repeat
        seen("B", 10, new="C", late=7),
        seen("C", 20, ended=True),
        seen("X", 5, new="Y"),
        seen("Y", None, new="X"),  # a cycle ends at its smallest identity
        seen("Z", 30, new="never seen"),
        seen(None, 40),
    ]
    got = {r.final_train_id: tuple(r)[1:] for r in journeys.rename_merged_journeys(reports(spark, rows)).collect()}
    assert got == {
        "C": (3, 3, at(0), at(20), 2, 7, True),
        "X": (2, 2, at(5), at(5), 0, None, False),
        "never seen": (1, 1, at(30), at(30), 0, None, False),
    }
