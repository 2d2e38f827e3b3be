"""Departures that had to wait for an earlier train."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.config import checkpoint_root
from railpulse.operators.dedup import APPLY_CORRECTIONS_SQL

SECOND = 1_000_000
#: Time is cut into slots of this length, so that trains meet by location and slot.
SLOT = 900 * SECOND


def held_up_departures_by_location(reports: DataFrame) -> DataFrame:
    """Per location, its departures, their delay, and the part of the delay with an earlier train still in the way.

    ``reports`` holds one current version of each report (see ``dedup.apply_corrections``). A departure is held up when
    another train planned before it leaves after its planned time and before its actual one; it is held until the
    last such leaving.

    Each late train is noted at the planned times that it blocks: those of late departures between its own planned and
    actual time. At a location and planned time, ordered by leaving, the last train before each departure
    is carried along, so departures are never paired with each other, and a busy location is spread over
    its planned times.
    """
    checkpoint_root(reports.sparkSession)
    columns = ["train_id", "loc_stanox", "planned_timestamp", "actual_timestamp"]
    known = reports.where(" AND ".join(["event_type = 'DEPARTURE'", *(f"{c} IS NOT NULL" for c in columns)]))
    departures = known.select(
        "loc_stanox", "train_id", F.unix_micros("planned_timestamp").alias("planned"), F.unix_micros("actual_timestamp").alias("left")
    ).checkpoint()
    late = departures.where("left > planned")

    slot = lambda time: F.floor(F.col(time) / SLOT)
    times = late.select("loc_stanox", "planned").distinct().withColumn("slot", slot("planned"))
    delayed = late.select("loc_stanox", "train_id", "left", F.col("planned").alias("due")).distinct()
    delayed = delayed.withColumn("slot", F.explode(F.sequence(slot("due"), slot("left"))))
    blocked = delayed.join(times, ["loc_stanox", "slot"]).where("due < planned AND planned < left")
    train = F.struct("left", "train_id").alias("blocks")
    rows = late.unionByName(blocked.select("loc_stanox", "planned", "train_id", "left", train), allowMissingColumns=True)

    # A departure comes before the trains that leave at the same moment.
    before = Window.partitionBy("loc_stanox", "planned").orderBy("left", F.col("blocks").isNotNull(), "train_id")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("last", F.last("blocks", ignorenulls=True).over(before))
    # No train is in its own way: where the last one is the same train, the last of another train counts.
    rows = rows.withColumn("change", F.when(F.col("blocks.train_id") != F.col("last.train_id"), F.col("last")))
    rows = rows.withColumn("other", F.last("change", ignorenulls=True).over(before))
    free = F.when(F.col("last.train_id") == F.col("train_id"), F.col("other.left")).otherwise(F.col("last.left"))
    held = rows.where("blocks IS NULL").withColumn("held", free - F.col("planned")).where("held IS NOT NULL")

    none = F.lit(0)
    totals = departures.groupBy("loc_stanox").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(F.col("left") > F.col("planned")).alias("late_departures"),
        (F.sum(F.greatest(F.col("left") - F.col("planned"), none)) / SECOND).alias("late_seconds"),
    )
    waits = held.groupBy("loc_stanox").agg(F.count(F.lit(1)).alias("held_up"), (F.sum("held") / SECOND).alias("held_seconds"))
    return totals.join(waits, "loc_stanox", "left").select(
        *totals.columns, F.coalesce("held_up", none.cast("long")).alias("held_up"), F.coalesce("held_seconds", none.cast("double")).alias("held_seconds")
    )


# DuckDB statement over the stored tables that states the result; it writes out all pairs.
HELD_UP_DEPARTURES_BY_LOCATION_SQL = f"""
WITH c AS ({APPLY_CORRECTIONS_SQL}),
d AS (SELECT row_number() OVER () AS id, train_id, loc_stanox, epoch_us(planned_timestamp) AS p, epoch_us(actual_timestamp) AS a FROM c
  WHERE event_type = 'DEPARTURE' AND train_id IS NOT NULL AND loc_stanox IS NOT NULL AND planned_timestamp IS NOT NULL
  AND actual_timestamp IS NOT NULL),
h AS (SELECT x.id, max(y.a) - x.p AS held FROM d x JOIN d y ON x.loc_stanox = y.loc_stanox AND x.train_id <> y.train_id
  AND y.p < x.p AND y.a > x.p AND y.a < x.a GROUP BY x.id, x.p)
SELECT loc_stanox, count(*) AS departures, count(*) FILTER (WHERE a > p) AS late_departures,
  coalesce(sum(a - p) FILTER (WHERE a > p), 0) / 1e6 AS late_seconds, count(held) AS held_up, coalesce(sum(held), 0) / 1e6 AS held_seconds
FROM d LEFT JOIN h USING (id) GROUP BY loc_stanox
"""
