"""Per-train sequence analytics: delay changes, streaks, dwells and section times.

Exact repeat rows count once. Sequences come from ``railpulse.operators.sequences``:
rows are partitioned by (train, hour of event time), so even a train holding a
large share of all reports is spread over many tasks, and the neighbours and
positions that cross hour borders are stitched through a small per-bucket
table. Per-train totals are partial/final aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions.status import EARLY, LATE, ON_TIME, signed_variation
from railpulse.functions.time import london_day
from railpulse.operators.dedup import APPLY_CORRECTIONS_SQL
from railpulse.operators.network import resolve_train_renames
from railpulse.operators.sequences import (
    KEYS,
    ORDER_KEYS,
    PLAN_ORDER_KEYS,
    bucketed_rows,
    distinct_reports,
    with_neighbours,
    with_positions,
)
from railpulse.schema import MOVEMENT_COLUMNS


def distinct_train_rows(movements: DataFrame) -> DataFrame:
    """Distinct rows with a train, times optional; for per-train totals, which need no order.

    Repeats are removed by a partial/final aggregation on all columns, which
    collapses copies inside each task before the shuffle.
    """
    return movements.where(F.col("train_id").isNotNull()).dropDuplicates(MOVEMENT_COLUMNS)


def train_delay_change(movements: DataFrame) -> DataFrame:
    """Every report with its signed delay, the previous report's signed delay and the change."""
    rows = bucketed_rows(movements).withColumn("signed_variation", signed_variation())
    paired = with_neighbours(rows, ["signed_variation"], "prev")
    return paired.select(
        "train_id",
        "actual_timestamp",
        "loc_stanox",
        "event_type",
        "signed_variation",
        "prev_signed_variation",
        (F.col("signed_variation") - F.col("prev_signed_variation")).alias("change"),
    )


def longest_late_streak_per_train(movements: DataFrame) -> DataFrame:
    """Per train, the longest run of consecutive LATE reports and when it began (earliest on ties).

    Gaps and islands: along a run of LATE reports, a report's position in its
    train minus its position among the train's LATE reports is constant.
    """
    rows = bucketed_rows(movements)
    reports = distinct_reports(rows)
    is_late = F.coalesce(F.col("variation_status") == LATE, F.lit(False))
    positioned = with_positions(reports, flag=is_late)
    streaks = (
        positioned.where(is_late)
        .withColumn("island", F.col("__pos") - F.col("__flag_pos"))
        .groupBy("train_id", "island")
        .agg(F.count(F.lit(1)).alias("length"), F.min(F.struct("__pos", "actual_timestamp")).alias("first"))
    )
    best = streaks.groupBy("train_id").agg(
        F.max(F.struct(F.col("length"), -F.col("first.__pos"), F.col("first.actual_timestamp"))).alias("b")
    )
    # Every train, from the rows before the shuffle: the distinct is combined inside each task.
    trains = rows.select("train_id").distinct()
    return trains.join(best, "train_id", "left").select(
        "train_id",
        F.coalesce(F.col("b.length"), F.lit(0)).cast("long").alias("longest_streak"),
        F.col("b.actual_timestamp").alias("streak_start"),
    )


def delay_recovered_trains(movements: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Trains once at least ``min_minutes`` LATE whose last report is ON TIME or EARLY.

    Repeated rows change neither, so they are summed up with the others inside each task.
    """
    reports = movements.where("train_id IS NOT NULL AND actual_timestamp IS NOT NULL")
    is_late = F.col("variation_status") == LATE
    per_train = reports.groupBy("train_id").agg(
        F.max(F.when(is_late, F.col("timetable_variation"))).alias("max_late_minutes"),
        F.count_if(is_late & (F.col("timetable_variation") >= min_minutes)).alias("__big"),
        F.max(F.struct(*[F.col(c) for c in ORDER_KEYS])).alias("__last"),
    )
    last_status = F.col("__last.variation_status")
    return per_train.where((F.col("__big") > 0) & last_status.isin(ON_TIME, EARLY)).select(
        "train_id", "max_late_minutes", last_status.alias("last_status")
    )


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def _with_next_report(movements: DataFrame) -> DataFrame:
    """Each distinct report with the type, location and time of the train's next report."""
    nxt = with_neighbours(bucketed_rows(movements), ["event_type", "loc_stanox", "actual_timestamp"], "next")
    return nxt.select(
        "event_type",
        "loc_stanox",
        "actual_timestamp",
        F.col("next_event_type").alias("next_type"),
        F.col("next_loc_stanox").alias("next_loc"),
        F.col("next_actual_timestamp").alias("next_time"),
    )


def dwell_times_by_location(movements: DataFrame) -> DataFrame:
    """Time between an ARRIVAL and the directly following DEPARTURE at the same location."""
    paired = _with_next_report(movements)
    dwells = paired.where(
        (F.col("event_type") == "ARRIVAL")
        & (F.col("next_type") == "DEPARTURE")
        & F.col("loc_stanox").isNotNull()
        & (F.col("next_loc") == F.col("loc_stanox"))
    ).withColumn("seconds", _seconds_between(F.col("next_time"), F.col("actual_timestamp")))
    return dwells.groupBy("loc_stanox").agg(
        F.count(F.lit(1)).alias("dwells"), F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds")
    )


def section_running_times(movements: DataFrame) -> DataFrame:
    """Time from a DEPARTURE to the directly following ARRIVAL at another location, per location pair."""
    paired = _with_next_report(movements)
    runs = paired.where(
        (F.col("event_type") == "DEPARTURE")
        & (F.col("next_type") == "ARRIVAL")
        & F.col("loc_stanox").isNotNull()
        & F.col("next_loc").isNotNull()
        & (F.col("next_loc") != F.col("loc_stanox"))
    ).withColumn("seconds", _seconds_between(F.col("next_time"), F.col("actual_timestamp")))
    return runs.groupBy(F.col("loc_stanox").alias("from_stanox"), F.col("next_loc").alias("to_stanox")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("seconds").alias("mean_seconds"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def train_journey_summary(movements: DataFrame) -> DataFrame:
    """One row per train: reports, first and last time, LATE reports, worst lateness, terminated."""
    reports = distinct_train_rows(movements)
    is_late = F.col("variation_status") == LATE
    return reports.groupBy("train_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("actual_timestamp").alias("first_seen"),
        F.max("actual_timestamp").alias("last_seen"),
        F.count_if(is_late).alias("late_reports"),
        F.max(F.when(is_late, F.col("timetable_variation"))).alias("max_late_minutes"),
        F.coalesce(F.bool_or(F.col("train_terminated")), F.lit(False)).alias("terminated"),
    )


def rename_merged_journeys(movements: DataFrame) -> DataFrame:
    """One summary row per real train: all identities that lead to one final identity count as one train.

    Reports are summed up per identity first, so a final identity that gathers
    very many trains only combines their short summaries.
    """
    per_identity = train_journey_summary(movements)
    renamed = resolve_train_renames(movements).where("hops > 0").select("train_id", "final_train_id")
    final = F.coalesce("final_train_id", "train_id").alias("final_train_id")
    return per_identity.join(renamed, "train_id", "left").groupBy(final).agg(
        F.count(F.lit(1)).alias("identities"),
        F.sum("reports").alias("reports"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("late_reports").alias("late_reports"),
        F.max("max_late_minutes").alias("max_late_minutes"),
        F.bool_or("terminated").alias("terminated"),
    )


def late_minutes_by_route_section(movements: DataFrame) -> DataFrame:
    """Minutes of delay gained or lost between consecutive locations in planned order, per location pair.

    A delay that a train only carries along adds nothing, so the sections that make trains late stand out.
    """
    rows = bucketed_rows(movements, PLAN_ORDER_KEYS).withColumn("delay", signed_variation())
    paired = with_neighbours(rows, ["loc_stanox", "delay"], "prev", PLAN_ORDER_KEYS)
    passages = paired.where("loc_stanox <> prev_loc_stanox").withColumn("change", F.col("delay") - F.col("prev_delay"))
    return (
        passages.where("change IS NOT NULL")
        .groupBy(F.col("prev_loc_stanox").alias("from_stanox"), F.col("loc_stanox").alias("to_stanox"))
        .agg(
            F.count(F.lit(1)).alias("passages"),
            F.sum("change").alias("total_change"),
            (F.sum("change") / F.count(F.lit(1))).alias("mean_change"),
        )
    )


# What a call is ordered by: reports that agree in all of it are at one location.
CALL_ORDER_KEYS = PLAN_ORDER_KEYS[:3]


def train_call_sheet(reports: DataFrame) -> DataFrame:
    """One row per stop of every train, with planned and actual arrival and departure.

    ``reports`` holds one current version of each report (see ``dedup.apply_corrections``). A call is an unbroken
    series of a train's reports at one location, in planned order; a train that comes back calls again. Reports at one
    planned time are combined before they are ordered, so ties can't split a call.
    """
    known = bucketed_rows(reports.where("loc_stanox IS NOT NULL"), CALL_ORDER_KEYS)
    actual = "actual_timestamp"
    points = known.repartition(*KEYS).groupBy(*KEYS, *CALL_ORDER_KEYS).agg(F.min(actual).alias("first"), F.max(actual).alias("last"))
    placed = with_neighbours(points, ["loc_stanox"], "prev", CALL_ORDER_KEYS, already_distinct=True)
    arrives = ~F.col("loc_stanox").eqNullSafe(F.col("prev_loc_stanox"))
    numbered = with_positions(placed, arrives, CALL_ORDER_KEYS)
    of_type = lambda event_type, column: F.when(F.col("event_type") == event_type, F.col(column))
    return (
        numbered.groupBy("train_id", F.col("__flag_pos").alias("call_no"), "loc_stanox")
        .agg(
            F.min(of_type("ARRIVAL", "planned_timestamp")).alias("planned_arrival"),
            F.min(of_type("ARRIVAL", "first")).alias("actual_arrival"),
            F.max(of_type("DEPARTURE", "planned_timestamp")).alias("planned_departure"),
            F.max(of_type("DEPARTURE", "last")).alias("actual_departure"),
        )
    )


def service_destination_punctuality(movements: DataFrame) -> DataFrame:
    """Per timetabled service, runs and runs whose destination report was LATE.

    A run is a (service, train) pair with a terminating report; its
    destination is the latest terminating report, ties to the greatest status.
    """
    reports = distinct_train_rows(movements).where(
        F.col("actual_timestamp").isNotNull() & F.col("train_service_code").isNotNull()
    )
    dest = (
        reports.where(F.col("train_terminated"))
        .groupBy("train_service_code", "train_id")
        .agg(F.max(F.struct("actual_timestamp", "variation_status")).alias("d"))
    )
    return (
        dest.groupBy("train_service_code")
        .agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("d.variation_status") == LATE).alias("late_runs"))
        .withColumn("late_share", F.col("late_runs") / F.col("runs"))
    )


def company_ppm_by_day(movements: DataFrame, threshold_minutes: int = 5) -> DataFrame:
    """Share of runs reaching their destination within ``threshold_minutes`` of plan, per company and day.

    Runs and destination reports are as in ``service_destination_punctuality``
    (the destination is the latest terminating report). A run counts as on
    time when its destination report is ON TIME or EARLY, or LATE by fewer than
    ``threshold_minutes`` whole minutes; OFF ROUTE and other statuses do not.
    The day is the London date of the destination report; the company is that
    report's toc_id (null is a group).
    """
    reports = distinct_train_rows(movements).where(
        F.col("actual_timestamp").isNotNull() & F.col("train_service_code").isNotNull()
    )
    dest = (
        reports.where(F.col("train_terminated"))
        .groupBy("train_service_code", "train_id")
        .agg(F.max(F.struct("actual_timestamp", "variation_status", "timetable_variation", "toc_id")).alias("d"))
    )
    status, minutes = F.col("d.variation_status"), F.col("d.timetable_variation")
    on_time = status.isin(ON_TIME, EARLY) | ((status == LATE) & (minutes < threshold_minutes))
    day = london_day(F.col("d.actual_timestamp"))
    return (
        dest.groupBy(F.col("d.toc_id").alias("toc_id"), day.alias("day"))
        .agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.coalesce(on_time, F.lit(False))).alias("ppm_runs"))
        .withColumn("ppm_share", F.col("ppm_runs") / F.col("runs"))
    )


_DISTINCT = """
d AS (SELECT DISTINCT * FROM movements WHERE train_id IS NOT NULL AND actual_timestamp IS NOT NULL)"""
_ORDER = (
    "PARTITION BY train_id ORDER BY actual_timestamp NULLS FIRST, event_type NULLS FIRST, "
    "loc_stanox NULLS FIRST, timetable_variation NULLS FIRST, variation_status NULLS FIRST"
)

# DuckDB statements over the stored tables that state what these return.
TRAIN_DELAY_CHANGE_SQL = f"""
WITH {_DISTINCT},
s AS (SELECT *, CASE variation_status WHEN 'LATE' THEN timetable_variation WHEN 'EARLY' THEN -timetable_variation
  WHEN 'ON TIME' THEN 0 END AS signed_variation FROM d)
SELECT train_id, timezone('UTC', actual_timestamp) AS actual_timestamp, loc_stanox, event_type, signed_variation,
  lag(signed_variation) OVER ({_ORDER}) AS prev_signed_variation,
  signed_variation - lag(signed_variation) OVER ({_ORDER}) AS change
FROM s
"""

LONGEST_LATE_STREAK_PER_TRAIN_SQL = f"""
WITH {_DISTINCT},
n AS (SELECT train_id, actual_timestamp, coalesce(variation_status = 'LATE', false) AS late,
  row_number() OVER ({_ORDER}) AS pos FROM d),
i AS (SELECT *, pos - row_number() OVER (PARTITION BY train_id, late ORDER BY pos) AS island FROM n),
s AS (SELECT train_id, island, count(*) AS len, min(pos) AS first_pos, arg_min(actual_timestamp, pos) AS start
  FROM i WHERE late GROUP BY train_id, island),
b AS (SELECT train_id, arg_max(len, len * 1000000 - first_pos) AS len,
  arg_max(start, len * 1000000 - first_pos) AS start FROM s GROUP BY train_id)
SELECT t.train_id, coalesce(b.len, 0) AS longest_streak, timezone('UTC', b.start) AS streak_start
FROM (SELECT DISTINCT train_id FROM d) t LEFT JOIN b USING (train_id)
"""

DELAY_RECOVERED_TRAINS_SQL = f"""
WITH {_DISTINCT},
o AS (SELECT *, row_number() OVER ({_ORDER.replace('NULLS FIRST', 'DESC NULLS LAST')}) AS rdesc FROM d),
g AS (SELECT train_id, max(timetable_variation) FILTER (WHERE variation_status = 'LATE') AS max_late_minutes,
  count(*) FILTER (WHERE variation_status = 'LATE' AND timetable_variation >= 5) AS big,
  max(variation_status) FILTER (WHERE rdesc = 1) AS last_status FROM o GROUP BY train_id)
SELECT train_id, max_late_minutes, last_status FROM g WHERE big > 0 AND last_status IN ('ON TIME', 'EARLY')
"""

_PAIRS = f"""
p AS (SELECT event_type, loc_stanox, actual_timestamp,
  lead(event_type) OVER ({_ORDER}) AS next_type, lead(loc_stanox) OVER ({_ORDER}) AS next_loc,
  lead(actual_timestamp) OVER ({_ORDER}) AS next_time FROM d)"""

DWELL_TIMES_BY_LOCATION_SQL = f"""
WITH {_DISTINCT}, {_PAIRS},
w AS (SELECT loc_stanox, (epoch_us(next_time) - epoch_us(actual_timestamp)) / 1000000.0 AS seconds FROM p
  WHERE event_type = 'ARRIVAL' AND next_type = 'DEPARTURE' AND loc_stanox IS NOT NULL AND next_loc = loc_stanox)
SELECT loc_stanox, count(*) AS dwells, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds FROM w GROUP BY 1
"""

SECTION_RUNNING_TIMES_SQL = f"""
WITH {_DISTINCT}, {_PAIRS},
r AS (SELECT loc_stanox AS from_stanox, next_loc AS to_stanox,
  (epoch_us(next_time) - epoch_us(actual_timestamp)) / 1000000.0 AS seconds FROM p
  WHERE event_type = 'DEPARTURE' AND next_type = 'ARRIVAL' AND loc_stanox IS NOT NULL AND next_loc IS NOT NULL
    AND next_loc <> loc_stanox)
SELECT from_stanox, to_stanox, count(*) AS runs, avg(seconds) AS mean_seconds, min(seconds) AS min_seconds,
  max(seconds) AS max_seconds FROM r GROUP BY 1, 2
"""

TRAIN_JOURNEY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM movements WHERE train_id IS NOT NULL)
SELECT train_id, count(*) AS reports, timezone('UTC', min(actual_timestamp)) AS first_seen,
  timezone('UTC', max(actual_timestamp)) AS last_seen,
  count(*) FILTER (WHERE variation_status = 'LATE') AS late_reports,
  max(timetable_variation) FILTER (WHERE variation_status = 'LATE') AS max_late_minutes,
  coalesce(bool_or(train_terminated), false) AS terminated
FROM d GROUP BY train_id
"""

SERVICE_DESTINATION_PUNCTUALITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM movements
  WHERE train_id IS NOT NULL AND train_service_code IS NOT NULL AND actual_timestamp IS NOT NULL),
r AS (SELECT train_service_code, train_id, variation_status,
  row_number() OVER (PARTITION BY train_service_code, train_id
    ORDER BY actual_timestamp DESC, variation_status DESC NULLS LAST) AS rn
  FROM d WHERE train_terminated)
SELECT train_service_code, count(*) AS runs, count(*) FILTER (WHERE variation_status = 'LATE') AS late_runs,
  count(*) FILTER (WHERE variation_status = 'LATE') / count(*) AS late_share
FROM r WHERE rn = 1 GROUP BY 1
"""

COMPANY_PPM_BY_DAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM movements
  WHERE train_id IS NOT NULL AND train_service_code IS NOT NULL AND actual_timestamp IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY train_service_code, train_id
    ORDER BY actual_timestamp DESC, variation_status DESC NULLS LAST, timetable_variation DESC NULLS LAST,
      toc_id DESC NULLS LAST) AS rn
  FROM d WHERE train_terminated)
SELECT toc_id, CAST(timezone('Europe/London', actual_timestamp) AS DATE) AS day, count(*) AS runs,
  count(*) FILTER (WHERE variation_status IN ('ON TIME', 'EARLY')
    OR (variation_status = 'LATE' AND timetable_variation < 5)) AS ppm_runs,
  count(*) FILTER (WHERE variation_status IN ('ON TIME', 'EARLY')
    OR (variation_status = 'LATE' AND timetable_variation < 5)) / count(*) AS ppm_share
FROM r WHERE rn = 1 GROUP BY 1, 2
"""

LATE_MINUTES_BY_ROUTE_SECTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM movements WHERE train_id IS NOT NULL AND planned_timestamp IS NOT NULL),
v AS (SELECT *, CASE variation_status WHEN 'LATE' THEN timetable_variation WHEN 'EARLY' THEN -timetable_variation
  WHEN 'ON TIME' THEN 0 END AS delay FROM d),
p AS (SELECT loc_stanox AS to_stanox, delay, lag(loc_stanox) OVER w AS from_stanox, lag(delay) OVER w AS before FROM v
  WINDOW w AS (PARTITION BY train_id ORDER BY planned_timestamp, event_type NULLS FIRST, loc_stanox NULLS FIRST,
    timetable_variation NULLS FIRST, variation_status NULLS FIRST))
SELECT from_stanox, to_stanox, count(*) AS passages, CAST(sum(delay - before) AS BIGINT) AS total_change,
  sum(delay - before) / count(*) AS mean_change
FROM p WHERE from_stanox <> to_stanox AND delay - before IS NOT NULL GROUP BY 1, 2
"""

TRAIN_CALL_SHEET_SQL = f"""
WITH c AS ({APPLY_CORRECTIONS_SQL}),
r AS (SELECT train_id, loc_stanox, event_type, planned_timestamp AS planned, min(actual_timestamp) AS first, max(actual_timestamp) AS last
  FROM c WHERE train_id IS NOT NULL AND loc_stanox IS NOT NULL AND planned_timestamp IS NOT NULL GROUP BY ALL),
s AS (SELECT *, loc_stanox IS DISTINCT FROM lag(loc_stanox) OVER w AS arrives FROM r
  WINDOW w AS (PARTITION BY train_id ORDER BY planned, event_type NULLS FIRST, loc_stanox)),
n AS (SELECT *, sum(CAST(arrives AS BIGINT)) OVER (PARTITION BY train_id ORDER BY planned, event_type NULLS FIRST, loc_stanox) AS call_no FROM s)
SELECT train_id, CAST(call_no AS BIGINT), loc_stanox,
  min(planned) FILTER (WHERE event_type = 'ARRIVAL'), min(first) FILTER (WHERE event_type = 'ARRIVAL'),
  max(planned) FILTER (WHERE event_type = 'DEPARTURE'), max(last) FILTER (WHERE event_type = 'DEPARTURE')
FROM n GROUP BY train_id, call_no, loc_stanox
"""
