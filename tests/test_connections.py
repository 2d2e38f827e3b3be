"""Connections and announced calls, against hand-worked rows and all pairs. All reports are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from railpulse.operators import connections
from railpulse.schema import MOVEMENT_COLUMNS, MOVEMENT_SCHEMA

START = datetime(2023, 9, 10, 8)


def reports(spark, rows):
    """Reports from (train, location, type, public minute, actual minute)."""
    at = lambda minute: None if minute is None else START + timedelta(minutes=minute)
    named = [dict(train_id=t, loc_stanox=place, event_type=kind, gbtt_timestamp=at(due), actual_timestamp=at(seen)) for t, place, kind, due, seen in rows]
    return spark.createDataFrame([tuple(row.get(c) for c in MOVEMENT_COLUMNS) for row in named], MOVEMENT_SCHEMA)


def missed(spark, rows):
    return {r.loc_stanox: (r.connections, r.missed) for r in connections.missed_connections_by_location(reports(spark, rows)).collect()}


def test_hand_worked_connections(spark):
    rows = [
        ("A", "1", "ARRIVAL", 0, 9),
        ("A", "1", "DEPARTURE", 5, 10),  # the same train is no connection
        ("B", "1", "DEPARTURE", 6, 8),  # left before A came: missed
        ("C", "1", "DEPARTURE", 7, 99),
        ("D", "2", "ARRIVAL", 0, 9),
        ("E", "2", "DEPARTURE", 5, 8),
        ("F", "2", "DEPARTURE", 5, 9),  # leaves as D comes: reached
        ("G", "3", "ARRIVAL", 0, 0),
        ("H", "3", "DEPARTURE", 4, 9),  # too soon
        ("H", "3", "DEPARTURE", 61, 70),  # too late
        ("I", "4", "ARRIVAL", 0, 61),
        ("J", "4", "DEPARTURE", 60, 60),
        ("K", "4", "arrival", 0, 0),
        ("L", None, "ARRIVAL", 0, 0),
    ]
    assert missed(spark, rows) == {"1": (1, 1), "2": (1, 0), "4": (1, 1)}


def all_pairs(rows):
    found = defaultdict(lambda: [0, 0])
    for train, place, kind, due, seen in rows:
        if kind == "ARRIVAL":
            left = defaultdict(list)
            for other, there, kind2, due2, seen2 in rows:
                if kind2 == "DEPARTURE" and there == place and other != train and 5 <= due2 - due <= 60:
                    left[due2].append(seen2)
            if left:
                found[place][0] += 1
                found[place][1] += max(left[min(left)]) < seen
    return {place: tuple(counts) for place, counts in found.items()}


def test_busy_locations_match_all_pairs(spark):
    draw = random.Random(6)
    for trains, minutes in ((3, 300), (12, 400), (40, 90)):
        rows = []
        for _ in range(500):
            due = draw.randrange(minutes)
            rows.append((f"T{draw.randrange(trains)}", draw.choice("112"), draw.choice(["ARRIVAL", "DEPARTURE"]), due, due + draw.randrange(-3, 40)))
        assert missed(spark, rows) == all_pairs(rows)


def test_a_busy_location_is_spread_over_tasks(spark):
    rows = reports(spark, [(f"T{k}", "1", ("ARRIVAL", "DEPARTURE")[k % 2], 10 * k, 10 * k) for k in range(600)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plan = connections.missed_connections_by_location(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert "hashpartitioning(loc_stanox" in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert all("stretch" in line or "time" in line for line in plan.splitlines() if "Window " in line)


def test_unreported_calls(spark):
    columns = ["train_service_code", "train_id", "loc_stanox", "next_report_stanox"]
    rows = [
        ("S", "A", "1", "2"),
        ("S", "A", "1", "2"),  # announced twice, one call
        ("S", "A", "2", "3"),  # 3 is never reported
        ("S", "B", "1", "2"),  # another run; 2 is never reported by it
        ("S", "B", "4", "4"),  # announces nothing
        ("S", None, "1", "9"),
        ("S", "B", None, "8"),
        ("T", "B", "2", None),
    ]
    got = connections.unreported_calls_by_location(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)))
    assert {r.stanox: tuple(r)[1:] for r in got.collect()} == {"2": (2, 1, 0.5), "3": (1, 1, 1.0)}
    assert connections.unreported_calls_by_location(spark.createDataFrame([], got.sparkSession.createDataFrame(rows, columns).schema)).collect() == []
