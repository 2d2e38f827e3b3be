"""Departures held up by earlier trains, and travel times without a change. All reports are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from oracle import assert_same

from railpulse.operators import knock_on, travel_times
from railpulse.plans import jobs

START = datetime(2023, 9, 10, 8)


def at(minute):
    return None if minute is None else START + timedelta(minutes=minute)


def held_up(spark, rows):
    """Location -> (departures, late, late minutes, held up, held minutes) from (train, location, planned, actual minute)."""
    named = [(train, place, "DEPARTURE", at(planned), at(left)) for train, place, planned, left in rows]
    schema = "train_id string, loc_stanox string, event_type string, planned_timestamp timestamp, actual_timestamp timestamp"
    found = knock_on.held_up_departures_by_location(spark.createDataFrame(named, schema)).collect()
    return {r.loc_stanox: (r.departures, r.late_departures, r.late_seconds / 60, r.held_up, r.held_seconds / 60) for r in found}


def test_hand_worked_waits(spark):
    rows = [
        ("A", "1", 0, 12),
        ("B", "1", 5, 14),  # behind A, until 12
        ("C", "1", 10, 13),  # behind A, until 12; B leaves after it
        ("D", "2", 0, 10),
        ("E", "2", 10, 15),  # D leaves as E is due: free
        ("F", "2", 12, 15),  # E leaves at the same moment: free
        ("G", "3", 0, 20),
        ("G", "3", 5, 30),  # no train is in its own way
        ("H", "4", 3, 1),
        ("I", None, 0, 9),
        ("J", "4", None, 9),
    ]
    assert held_up(spark, rows) == {
        "1": (3, 3, 24, 2, 9),
        "2": (3, 3, 18, 0, 0),
        "3": (2, 2, 45, 0, 0),
        "4": (1, 0, 0, 0, 0),
    }
    assert held_up(spark, []) == {}


def test_waits_at_busy_locations_match_all_pairs(spark):
    draw = random.Random(4)
    for trains, minutes, longest in ((2, 200, 60), (9, 300, 90), (50, 60, 2000)):
        rows = []
        for _ in range(300):
            planned = draw.randrange(minutes)
            rows.append((f"T{draw.randrange(trains)}", draw.choice("112"), planned, planned + draw.randrange(-5, longest)))
        want = defaultdict(lambda: [0, 0, 0, 0, 0])
        for train, place, planned, left in rows:
            waits = [b for t, p, a, b in rows if p == place and t != train and a < planned < b < left]
            late = max(left - planned, 0)
            for k, value in enumerate((1, late > 0, late, bool(waits), max(waits) - planned if waits else 0)):
                want[place][k] += value
        assert held_up(spark, rows) == {place: tuple(counts) for place, counts in want.items()}


CALLS = (
    "train_id string, call_no long, loc_stanox string, planned_arrival timestamp, actual_arrival timestamp, "
    "planned_departure timestamp, actual_departure timestamp"
)


def test_hand_worked_journeys(spark):
    rows = [
        ("A", 1, "1", None, None, at(0), at(2)),
        ("A", 2, "2", at(10), at(11), at(12), at(12)),
        ("A", 3, "1", at(20), at(25), None, None),  # back again: no journey from 1 to 1
        ("B", 1, "1", None, None, at(0), at(0)),
        ("B", 2, "2", at(10), at(14), at(15), None),  # ends a journey, but starts none
        ("B", 3, "3", at(30), at(30), None, None),
    ]
    found = travel_times.journey_times_between_locations(spark.createDataFrame(rows, CALLS)).collect()
    assert {(r.from_stanox, r.to_stanox): tuple(r)[2:] for r in found} == {
        ("1", "2"): (2, 600, 690, 1, 840),
        ("2", "1"): (1, 480, 780, 1, 780),
        ("1", "3"): (1, 1800, 1800, 0, 1800),
    }


def test_time_to_allow_and_long_runs(spark):
    """One train with more calls than a block holds, between two locations in turn."""
    n = travel_times.BLOCK + 40
    times = [2 * k for k in range(n)]
    rows = [("A", k + 1, "12"[k % 2], at(t), at(t + k % 7), at(t + 1), at(t + 1)) for k, t in enumerate(times)]
    want = defaultdict(list)
    for i in range(n):
        for j in range(i + 1, n):
            if (j - i) % 2:
                want["12"[i % 2]].append(60 * (times[j] + j % 7 - times[i] - 1))
    found = travel_times.journey_times_between_locations(spark.createDataFrame(rows, CALLS)).collect()
    assert len(found) == 2
    for row in found:
        seconds = sorted(want[row.from_stanox])
        assert row.journeys == len(seconds)
        assert row.allow_seconds == seconds[-(-95 * len(seconds) // 100) - 1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(jobs.held_up_departures_by_location(spark, tables), tables, knock_on.HELD_UP_DEPARTURES_BY_LOCATION_SQL)
    assert_same(jobs.journey_times_between_locations(spark, tables), tables, travel_times.JOURNEY_TIMES_BETWEEN_LOCATIONS_SQL)
