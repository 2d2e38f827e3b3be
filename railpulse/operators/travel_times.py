"""Travel times between all locations that a train connects without a change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.config import checkpoint_root
from railpulse.operators.journeys import TRAIN_CALL_SHEET_SQL

SECOND = 1_000_000
#: Journeys from so many consecutive calls of a train are found together.
BLOCK = 128


def journey_times_between_locations(calls: DataFrame, allow_percent: int = 95) -> DataFrame:
    """Per ordered pair of locations, its journeys, their mean times, and the time that enough of them keep to.

    ``calls`` is a call sheet (see ``journeys.train_call_sheet``). A journey leads from one call of a train to any later
    one elsewhere. ``allow_seconds`` is the least actual time that ``allow_percent`` % of the pair's journeys don't exceed.

    A train with very many calls is cut into blocks of them, each joined with the later calls in a task of its own.
    Few journeys between two locations take equally long to the microsecond, so they are shuffled once, by pair, without
    being combined before. Those of equal time are then counted together, and the times to allow for are read off these counts.
    """
    checkpoint_root(calls.sparkSession)
    micros = lambda column: F.unix_micros(column)
    places = calls.select(
        "train_id",
        "call_no",
        "loc_stanox",
        F.floor(F.col("call_no") / BLOCK).alias("block"),
        *[micros(c).alias(c) for c in ("planned_arrival", "actual_arrival", "planned_departure", "actual_departure")],
    ).checkpoint()
    starts = places.where("planned_departure IS NOT NULL AND actual_departure IS NOT NULL").select(
        "train_id", "block", F.col("call_no").alias("start_no"), F.col("loc_stanox").alias("from_stanox"), "planned_departure", "actual_departure"
    )
    ends = places.where("planned_arrival IS NOT NULL AND actual_arrival IS NOT NULL").select(
        "train_id",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("block"))).alias("block"),
        "call_no",
        F.col("loc_stanox").alias("to_stanox"),
        "planned_arrival",
        "actual_arrival",
    )
    journeys = starts.join(ends, ["train_id", "block"]).where("start_no < call_no AND from_stanox <> to_stanox")
    planned = F.col("planned_arrival") - F.col("planned_departure")
    pair = ["from_stanox", "to_stanox"]
    timed = journeys.select(*pair, planned.alias("planned"), (F.col("actual_arrival") - F.col("actual_departure")).alias("actual"))
    times = timed.repartition(*pair).groupBy(*pair, "actual").agg(
        F.count(F.lit(1)).alias("n"), F.sum("planned").alias("planned"), F.count_if(F.col("actual") > F.col("planned")).alias("slower")
    )
    of_pair = Window.partitionBy(*pair)
    within = F.sum("n").over(of_pair.orderBy("actual").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    enough = within * 100 >= F.sum("n").over(of_pair) * allow_percent
    n = F.sum("n")
    return times.withColumn("enough", enough).groupBy(*pair).agg(
        n.alias("journeys"),
        (F.sum("planned") / n / SECOND).alias("mean_planned_seconds"),
        (F.sum(F.col("actual") * F.col("n")) / n / SECOND).alias("mean_actual_seconds"),
        F.sum("slower").alias("slower"),
        (F.min(F.when(F.col("enough"), F.col("actual"))) / SECOND).alias("allow_seconds"),
    )


# DuckDB statement over the stored tables that states the result.
JOURNEY_TIMES_BETWEEN_LOCATIONS_SQL = f"""
WITH calls(train_id, call_no, place, planned_arr, actual_arr, planned_dep, actual_dep) AS ({TRAIN_CALL_SHEET_SQL}),
j AS (SELECT a.place AS from_stanox, b.place AS to_stanox, epoch_us(b.planned_arr) - epoch_us(a.planned_dep) AS planned,
  epoch_us(b.actual_arr) - epoch_us(a.actual_dep) AS actual FROM calls a JOIN calls b ON a.train_id = b.train_id AND a.call_no < b.call_no
  AND a.place <> b.place WHERE planned IS NOT NULL AND actual IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY from_stanox, to_stanox ORDER BY actual) AS place,
  count(*) OVER (PARTITION BY from_stanox, to_stanox) AS n FROM j)
SELECT from_stanox, to_stanox, count(*) AS journeys, sum(planned) / count(*) / 1e6 AS mean_planned_seconds,
  sum(actual) / count(*) / 1e6 AS mean_actual_seconds, count(*) FILTER (WHERE actual > planned) AS slower,
  min(actual) FILTER (WHERE 100 * place >= 95 * n) / 1e6 AS allow_seconds
FROM r GROUP BY 1, 2
"""
