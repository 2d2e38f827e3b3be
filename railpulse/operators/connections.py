"""Connections between trains, and calls that trains announced but never reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.operators.dedup import APPLY_CORRECTIONS_SQL

MINUTE = 60_000_000


def departure_slots(departures: DataFrame) -> DataFrame:
    """(loc_stanox, time, slot) for every location and public departure time.

    A slot tells when the last train left (``last``, ``last_train``), when the last of the other trains left
    (``other``, null if there is none), and the train's id if it is the only one (``only``).
    Two trains are enough for that, so Spark drops the others before it shuffles.
    """
    place = ["loc_stanox", "time"]
    trains = departures.groupBy(*place, "train_id").agg(F.max("actual_timestamp").alias("left"))
    latest = Window.partitionBy(*place).orderBy(F.desc("left"), F.desc("train_id"))
    two = trains.withColumn("rank", F.row_number().over(latest)).where("rank <= 2")
    train = F.struct("left", "train_id")
    slots = two.groupBy(*place).agg(F.max(train).alias("a"), F.min(train).alias("b"), F.count(F.lit(1)).alias("n"))
    slot = F.struct(
        "time",
        F.when(F.col("n") == 1, F.col("a.train_id")).alias("only"),
        F.col("a.train_id").alias("last_train"),
        F.col("a.left").alias("last"),
        F.when(F.col("n") == 2, F.col("b.left")).alias("other"),
    )
    return slots.select(*place, slot.alias("slot"))


def missed_connections_by_location(reports: DataFrame, shortest: int = 5, longest: int = 60) -> DataFrame:
    """Per location, arrivals with a connection and how many of them missed it.

    ``reports`` holds one current version of each report (see ``dedup.apply_corrections``). An arrival's connection
    is the earliest public departure time of another train at the location, ``shortest`` to ``longest`` minutes after
    its own public time. It is missed if all other trains of that time had left before the arrival.

    Arrivals are dealt into stretches of time per location, and departures into the stretches
    they can serve, so a busy location is spread over many tasks. Inside a stretch, ordered by time, the
    next departure is carried along to each arrival; pairs are never written out.
    """
    known = reports.where(" AND ".join(f"{c} IS NOT NULL" for c in ("train_id", "loc_stanox", "gbtt_timestamp", "actual_timestamp")))
    timed = known.select("event_type", "train_id", "loc_stanox", "actual_timestamp", F.unix_micros("gbtt_timestamp").alias("time"))
    width = max(longest - shortest, 1) * MINUTE
    stretch = F.floor(F.col("time") / width)
    slots = departure_slots(timed.where("event_type = 'DEPARTURE'"))
    slots = slots.withColumn("stretch", F.explode(F.array(stretch, stretch - 1)))
    arrivals = timed.where("event_type = 'ARRIVAL'").withColumn("time", F.col("time") + shortest * MINUTE)
    rows = arrivals.withColumn("stretch", stretch).unionByName(slots, allowMissingColumns=True)

    # From the latest time to the earliest; an arrival comes after the departures of its own time.
    back = Window.partitionBy("loc_stanox", "stretch").orderBy(F.desc("time"), F.col("slot").isNull())
    before = back.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("next", F.last("slot", ignorenulls=True).over(before))
    # An arriving train is no connection to itself: where only it departs, the next time of another train counts.
    same = F.coalesce(F.col("slot.only") == F.col("next.only"), F.lit(False))
    rows = rows.withColumn("change", F.when(F.col("slot").isNotNull() & ~same, F.col("next")))
    rows = rows.withColumn("other_next", F.last("change", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)))
    own = F.col("next.only") == F.col("train_id")
    met = rows.where("slot IS NULL").withColumn("met", F.when(own, F.col("other_next")).otherwise(F.col("next")))
    met = met.where(F.col("met.time") <= F.col("time") + (longest - shortest) * MINUTE)
    left = F.when(F.col("met.last_train") == F.col("train_id"), F.col("met.other")).otherwise(F.col("met.last"))
    connections, missed = F.count(F.lit(1)), F.count_if(left < F.col("actual_timestamp"))
    return met.groupBy("loc_stanox").agg(
        connections.alias("connections"), missed.alias("missed"), (missed / connections).alias("missed_share")
    )


def unreported_calls_by_location(movements: DataFrame) -> DataFrame:
    """Per location, calls that a run's reports announced as next, and how many of them the run never reported.

    A run is a (service, train) pair. Announcements and reports are brought together per run and location in one
    aggregation, which needs one scan and combines repeats inside each task.
    """
    runs = movements.where("train_service_code IS NOT NULL AND train_id IS NOT NULL")
    announced = F.struct(F.when(F.col("next_report_stanox") != F.col("loc_stanox"), F.col("next_report_stanox")).alias("stanox"), F.lit(False).alias("reported"))
    reported = F.struct(F.col("loc_stanox").alias("stanox"), F.lit(True).alias("reported"))
    calls = runs.select("train_service_code", "train_id", F.explode(F.array(announced, reported)).alias("call")).where("call.stanox IS NOT NULL")
    per_call = calls.groupBy("train_service_code", "train_id", "call.stanox").agg(
        F.bool_or(~F.col("call.reported")).alias("announced"), F.bool_or("call.reported").alias("reported")
    )
    total, missing = F.count(F.lit(1)), F.count_if(~F.col("reported"))
    return per_call.where("announced").groupBy("stanox").agg(
        total.alias("announced_calls"), missing.alias("unreported_calls"), (missing / total).alias("unreported_share")
    )


# DuckDB statements over the stored tables that state what these return; the first writes out all pairs.
MISSED_CONNECTIONS_BY_LOCATION_SQL = f"""
WITH c AS ({APPLY_CORRECTIONS_SQL}),
r AS (SELECT row_number() OVER () AS id, train_id, loc_stanox, event_type, gbtt_timestamp AS due, actual_timestamp AS seen FROM c
  WHERE train_id IS NOT NULL AND loc_stanox IS NOT NULL AND gbtt_timestamp IS NOT NULL AND actual_timestamp IS NOT NULL),
p AS (SELECT a.id, a.loc_stanox, a.seen, d.due, max(d.seen) AS left_at FROM r a JOIN r d ON a.loc_stanox = d.loc_stanox
  AND a.train_id <> d.train_id AND d.due BETWEEN a.due + INTERVAL 5 MINUTE AND a.due + INTERVAL 60 MINUTE
  WHERE a.event_type = 'ARRIVAL' AND d.event_type = 'DEPARTURE' GROUP BY ALL),
f AS (SELECT id, loc_stanox, seen, arg_min(left_at, due) AS left_at FROM p GROUP BY ALL)
SELECT loc_stanox, count(*) AS connections, count(*) FILTER (WHERE left_at < seen) AS missed,
  count(*) FILTER (WHERE left_at < seen) / count(*) AS missed_share
FROM f GROUP BY loc_stanox
"""

UNREPORTED_CALLS_BY_LOCATION_SQL = """
WITH a AS (SELECT DISTINCT train_service_code, train_id, next_report_stanox AS stanox FROM movements
  WHERE train_service_code IS NOT NULL AND train_id IS NOT NULL AND next_report_stanox <> loc_stanox),
m AS (SELECT * FROM a ANTI JOIN movements r ON r.train_service_code = a.train_service_code AND r.train_id = a.train_id
  AND r.loc_stanox = a.stanox)
SELECT stanox, count(*) AS announced_calls, count(m.stanox) AS unreported_calls, count(m.stanox) / count(*) AS unreported_share
FROM a LEFT JOIN m USING (train_service_code, train_id, stanox) GROUP BY stanox
"""
