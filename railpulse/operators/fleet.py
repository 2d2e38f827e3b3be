"""How many trains an operating company has under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.time import london_day
from railpulse.operators.dedup import APPLY_CORRECTIONS_SQL

HOUR = 3_600_000_000


def peak_trains_running(reports: DataFrame) -> DataFrame:
    """Per company and London day, the runs under way, the most at one moment, and the first moment with that many.

    ``reports`` holds one current version of each report (see ``dedup.apply_corrections``). A run is under way from its first to
    its last report, both included. Runs are cut at full hours, and each company's hours are swept apart: the most
    of a day is the most of its hours, so a company with very many trains is spread over many tasks.
    """
    run = ["toc_id", "train_service_code", "train_id"]
    known = reports.where(" AND ".join(f"{c} IS NOT NULL" for c in (*run, "actual_timestamp")))
    at = F.unix_micros("actual_timestamp")
    runs = known.groupBy(*run).agg(F.min(at).alias("start"), F.max(at).alias("end"))
    day = lambda micros: london_day(F.timestamp_micros(micros))
    days = runs.select("toc_id", F.explode(F.sequence(day(F.col("start")), day(F.col("end")))).alias("day"))
    trains = days.groupBy("toc_id", "day").agg(F.count(F.lit(1)).alias("trains"))

    hours = runs.select("toc_id", "start", "end", F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor(F.col("end") / HOUR))).alias("hour"))
    begins = F.struct(F.greatest("start", F.col("hour") * HOUR).alias("time"), F.lit(1).alias("change"))
    ends = F.struct(F.col("end").alias("time"), F.lit(-1).alias("change"))
    changes = hours.select("toc_id", "hour", F.explode(F.array(begins, ends)).alias("at")).select("toc_id", "hour", "at.*")
    changes = changes.where(F.col("time") < (F.col("hour") + 1) * HOUR)
    # Trains that start at an instant join those that end at it.
    changes = changes.groupBy("toc_id", "hour", "time", (F.col("change") > 0).alias("begins")).agg(F.sum("change").alias("change"))
    sweep = Window.partitionBy("toc_id", "hour").orderBy("time", F.desc("begins")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.withColumn("running", F.sum("change").over(sweep)).withColumn("day", day(F.col("hour") * HOUR))
    peak = F.max(F.struct("running", (-F.col("time")).alias("early"))).alias("peak")
    peaks = running.groupBy("toc_id", "day").agg(peak)
    return trains.join(peaks, ["toc_id", "day"]).select(
        "toc_id", "day", "trains", F.col("peak.running").alias("peak_trains"), F.timestamp_micros(-F.col("peak.early")).alias("peak_at")
    )


# DuckDB statement over the stored tables that states the result. The most trains at one moment are under way at a day's midnight
# or when some train starts.
PEAK_TRAINS_RUNNING_SQL = f"""
WITH c AS ({APPLY_CORRECTIONS_SQL}),
r AS (SELECT toc_id, min(actual_timestamp) AS s, max(actual_timestamp) AS e FROM c
  WHERE toc_id IS NOT NULL AND train_service_code IS NOT NULL AND train_id IS NOT NULL AND actual_timestamp IS NOT NULL
  GROUP BY toc_id, train_service_code, train_id),
london AS (SELECT *, CAST(timezone('Europe/London', timezone('UTC', s)) AS DATE) AS first_day,
  CAST(timezone('Europe/London', timezone('UTC', e)) AS DATE) AS last_day FROM r),
d AS (SELECT toc_id, s, e, CAST(day AS DATE) AS day, timezone('UTC', timezone('Europe/London', day)) AS midnight
  FROM london, unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) g(day)),
m AS (SELECT DISTINCT toc_id, day, greatest(s, midnight) AS at_time FROM d),
n AS (SELECT m.toc_id, m.day, m.at_time, count(*) AS running FROM m JOIN d ON d.toc_id = m.toc_id AND d.day = m.day
  AND d.s <= m.at_time AND d.e >= m.at_time GROUP BY ALL)
SELECT toc_id, day, (SELECT count(*) FROM d WHERE d.toc_id = n.toc_id AND d.day = n.day) AS trains, max(running) AS peak_trains,
  arg_min(at_time, (-running, at_time)) AS peak_at
FROM n GROUP BY toc_id, day
"""
