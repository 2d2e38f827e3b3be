"""Punctuality analytics per company, London day, hour and location.

These read movement rows as stored (repeats counted) without the company
join. London day and hour come from the event time converted to Europe/London
wall-clock time; rows without an event time are left out where a day or hour
is needed. Every aggregate is a partial/final hash aggregation, so a company
holding a large share of all reports is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.status import EARLY, LATE, OFF_ROUTE, ON_TIME, TIMED_STATUSES, count_status
from railpulse.functions.time import hour_of_day, to_local_time
from railpulse.operators.ranking import top_k_with_ties, top_with_ties_per


def with_london_time(movements: DataFrame) -> DataFrame:
    """Rows with an event time, plus ``london`` (wall clock), ``day`` and ``hour``."""
    london = to_local_time("actual_timestamp")
    return (
        movements.where(F.col("actual_timestamp").isNotNull())
        .withColumn("london", london)
        .withColumn("day", F.to_date("london"))
        .withColumn("hour", hour_of_day("london"))
    )


def _late() -> F.Column:
    return count_status("variation_status", LATE)


def company_day_punctuality(movements: DataFrame) -> DataFrame:
    """Reports of each status per company and London day; ``other`` is null or unexpected status."""
    s = F.col("variation_status")
    return (
        with_london_time(movements)
        .groupBy("toc_id", "day")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            count_status("variation_status", ON_TIME).alias("on_time"),
            count_status("variation_status", EARLY).alias("early"),
            _late().alias("late"),
            count_status("variation_status", OFF_ROUTE).alias("off_route"),
            F.count_if(s.isNull() | ~s.isin(ON_TIME, EARLY, LATE, OFF_ROUTE)).alias("other"),
        )
    )


def company_late_share(movements: DataFrame) -> DataFrame:
    """LATE share of timed reports per company; rank 1 is the lowest share, ties share a rank."""
    timed = with_london_time(movements).where(F.col("variation_status").isin(*TIMED_STATUSES))
    shares = (
        timed.groupBy("toc_id")
        .agg(F.count(F.lit(1)).alias("timed_reports"), _late().alias("late_reports"))
        .withColumn("late_share", F.col("late_reports") / F.col("timed_reports"))
    )
    return shares.withColumn("share_rank", F.rank().over(Window.orderBy(F.asc("late_share"))))


def peak_late_hour_per_day(movements: DataFrame) -> DataFrame:
    """Per London day, the hour with the most LATE reports among hours with reports; ties to the earliest."""
    hourly = with_london_time(movements).groupBy("day", "hour").agg(_late().alias("late_reports"))
    best = hourly.groupBy("day").agg(F.max(F.struct(F.col("late_reports"), -F.col("hour"))).alias("b"))
    return best.select("day", (-F.col("b.col2")).alias("hour_of_day"), F.col("b.late_reports").alias("late_reports"))


def most_late_company_per_day(movements: DataFrame) -> DataFrame:
    """Per London day, the companies with the most LATE reports, ties kept."""
    daily = with_london_time(movements).groupBy("day", "toc_id").agg(_late().alias("late_reports"))
    return top_with_ties_per(daily, "late_reports", ["day"])


def late_by_location_top20(movements: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` locations with the most LATE reports, ties at the boundary kept."""
    per_loc = (
        with_london_time(movements)
        .where(F.col("loc_stanox").isNotNull())
        .groupBy("loc_stanox")
        .agg(_late().alias("late_reports"))
    )
    return top_k_with_ties(per_loc, "late_reports", k, "late_rank")


def off_route_hotspots(movements: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with the most OFF ROUTE reports (at least one), ties at the boundary kept.

    Locations without an off-route report rank below every location with
    one, so dropping them first leaves the ranks of the rest unchanged.
    """
    per_loc = (
        movements.where(F.col("loc_stanox").isNotNull() & (F.col("variation_status") == OFF_ROUTE))
        .groupBy("loc_stanox")
        .agg(F.count(F.lit(1)).alias("off_route_reports"))
    )
    return top_k_with_ties(per_loc, "off_route_reports", k, "off_route_rank")


def mean_lateness_by_company(movements: DataFrame) -> DataFrame:
    """Count, total, mean and largest minutes late per company over its LATE reports."""
    late = with_london_time(movements).where(
        (F.col("variation_status") == LATE) & F.col("timetable_variation").isNotNull()
    )
    return late.groupBy("toc_id").agg(
        F.count(F.lit(1)).alias("late_reports"),
        F.sum("timetable_variation").alias("total_minutes"),
        (F.sum("timetable_variation") / F.count(F.lit(1))).alias("mean_minutes"),
        F.max("timetable_variation").alias("max_minutes"),
    )


def distinct_trains_per_company_day(movements: DataFrame) -> DataFrame:
    """Exact distinct non-null trains and all reports per company and London day.

    Reports are first counted per (company, day, train), so each train
    reaches the final aggregate once per day however many reports it has.
    """
    per_train = with_london_time(movements).groupBy("toc_id", "day", "train_id").agg(F.count(F.lit(1)).alias("n"))
    return per_train.groupBy("toc_id", "day").agg(
        F.count("train_id").alias("trains"), F.sum("n").cast("long").alias("reports")
    )


def daily_company_counts(movements: DataFrame) -> DataFrame:
    """(toc_id, day, day_num, late_reports, reports) per company and London day with reports."""
    return (
        with_london_time(movements)
        .groupBy("toc_id", "day")
        .agg(_late().alias("late_reports"), F.count(F.lit(1)).alias("reports"))
        .withColumn("day_num", F.unix_date("day"))
    )


def late_rate_rolling_7day(movements: DataFrame) -> DataFrame:
    """Per company and London day, LATE and all reports over the seven days ending that day.

    The range window runs over the daily aggregate (one row per company and
    day), so a company's window partition is small however many reports it has.
    """
    daily = daily_company_counts(movements)
    w = Window.partitionBy("toc_id").orderBy("day_num").rangeBetween(-6, 0)
    return daily.select(
        "toc_id",
        "day",
        F.sum("late_reports").over(w).alias("late_7d"),
        F.sum("reports").over(w).alias("reports_7d"),
    ).withColumn("late_share_7d", F.col("late_7d") / F.col("reports_7d"))


def late_day_over_day(movements: DataFrame) -> DataFrame:
    """Per company and London day, LATE reports against the previous calendar day (0 when absent)."""
    daily = daily_company_counts(movements)
    w = Window.partitionBy("toc_id").orderBy("day_num")
    prev = F.when(F.lag("day_num").over(w) == F.col("day_num") - 1, F.lag("late_reports").over(w)).otherwise(0)
    return daily.select("toc_id", "day", "late_reports", prev.cast("long").alias("prev_late_reports")).withColumn(
        "change", F.col("late_reports") - F.col("prev_late_reports")
    )


def late_spike_days(movements: DataFrame, window_days: int = 14, sigmas: float = 3.0) -> DataFrame:
    """Company days whose LATE count exceeds the previous ``window_days`` mean by ``sigmas`` deviations.

    Days without reports count 0. Sums of L and L squared over the trailing
    range window give the mean and sample deviation without filling in the
    missing days. Only days at least ``window_days`` after the first day of
    the whole data are judged.
    """
    daily = daily_company_counts(movements)
    first = daily.agg(F.min("day_num").alias("d0"))
    w = Window.partitionBy("toc_id").orderBy("day_num").rangeBetween(-window_days, -1)
    n = float(window_days)
    s1 = F.coalesce(F.sum("late_reports").over(w), F.lit(0)).cast("double")
    s2 = F.coalesce(F.sum(F.col("late_reports") * F.col("late_reports")).over(w), F.lit(0)).cast("double")
    stats = daily.select(
        "toc_id", "day", "day_num", "late_reports", (s1 / n).alias("baseline_mean"), s2.alias("s2")
    ).withColumn(
        "baseline_std",
        F.sqrt(F.greatest(F.lit(0.0), (F.col("s2") - n * F.col("baseline_mean") * F.col("baseline_mean")) / (n - 1))),
    )
    # Attach the one-row first day through an equi-join on a constant key.
    judged = stats.withColumn("__k", F.lit(1)).join(F.broadcast(first.withColumn("__k", F.lit(1))), "__k")
    judged = judged.where(F.col("day_num") - window_days >= F.col("d0"))
    return judged.where(
        (F.col("baseline_std") > 0)
        & (F.col("late_reports") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
    ).select("toc_id", "day", "late_reports", "baseline_mean", "baseline_std")


def company_delay_minutes_by_day(movements: DataFrame) -> DataFrame:
    """Minutes late and minutes early per company and London day, and the net delay.

    ``late_minutes`` sums timetable_variation over LATE reports,
    ``early_minutes`` over EARLY reports; ``net_minutes`` is their difference.
    Reports with no minutes count 0.
    """
    minutes = F.coalesce(F.col("timetable_variation"), F.lit(0))
    status = F.col("variation_status")
    return (
        with_london_time(movements)
        .groupBy("toc_id", "day")
        .agg(
            _late().alias("late_reports"),
            F.sum(F.when(status == LATE, minutes).otherwise(0)).cast("long").alias("late_minutes"),
            F.sum(F.when(status == EARLY, minutes).otherwise(0)).cast("long").alias("early_minutes"),
        )
        .withColumn("net_minutes", F.col("late_minutes") - F.col("early_minutes"))
    )


def hourly_late_profile_by_company(movements: DataFrame) -> DataFrame:
    """LATE and all reports per company and London hour of day."""
    return (
        with_london_time(movements)
        .groupBy("toc_id", F.col("hour").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("reports"), _late().alias("late_reports"))
    )


def status_rollup_by_company(movements: DataFrame) -> DataFrame:
    """Counts per (company, status) at level 0, per company at level 1 and in total at level 2."""
    rolled = movements.rollup("toc_id", "variation_status").agg(
        F.count(F.lit(1)).alias("reports"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select("toc_id", "variation_status", level.cast("int").alias("level"), "reports")


def company_month_late_ranking(movements: DataFrame, k: int = 3) -> DataFrame:
    """Per London calendar month, the ``k`` companies with the most LATE reports, ties kept."""
    monthly = (
        with_london_time(movements)
        .withColumn("month", F.trunc("day", "month"))
        .groupBy("month", "toc_id")
        .agg(_late().alias("late_reports"))
    )
    return top_k_with_ties(monthly, "late_reports", k, "late_rank", ["month"])


_L = "timezone('Europe/London', actual_timestamp)"
_LD = f"CAST({_L} AS DATE)"

# DuckDB statements over the stored tables that state what these return.
COMPANY_DAY_PUNCTUALITY_SQL = f"""
SELECT toc_id, {_LD} AS day, count(*) AS reports,
  count(*) FILTER (WHERE variation_status = 'ON TIME') AS on_time,
  count(*) FILTER (WHERE variation_status = 'EARLY') AS early,
  count(*) FILTER (WHERE variation_status = 'LATE') AS late,
  count(*) FILTER (WHERE variation_status = 'OFF ROUTE') AS off_route,
  count(*) FILTER (WHERE variation_status IS NULL
                   OR variation_status NOT IN ('ON TIME', 'EARLY', 'LATE', 'OFF ROUTE')) AS other
FROM movements WHERE actual_timestamp IS NOT NULL GROUP BY 1, 2
"""

COMPANY_LATE_SHARE_SQL = """
WITH g AS (
  SELECT toc_id, count(*) AS timed_reports, count(*) FILTER (WHERE variation_status = 'LATE') AS late_reports
  FROM movements WHERE actual_timestamp IS NOT NULL AND variation_status IN ('ON TIME', 'EARLY', 'LATE')
  GROUP BY toc_id
)
SELECT toc_id, timed_reports, late_reports, late_reports / timed_reports AS late_share,
  CAST(rank() OVER (ORDER BY late_reports / timed_reports) AS INTEGER) AS share_rank
FROM g
"""

PEAK_LATE_HOUR_PER_DAY_SQL = f"""
WITH h AS (
  SELECT {_LD} AS day, CAST(hour({_L}) AS BIGINT) AS hour_of_day,
    count(*) FILTER (WHERE variation_status = 'LATE') AS late_reports
  FROM movements WHERE actual_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT day, hour_of_day, late_reports FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY late_reports DESC, hour_of_day) AS rn FROM h
) WHERE rn = 1
"""

MOST_LATE_COMPANY_PER_DAY_SQL = f"""
WITH g AS (
  SELECT {_LD} AS day, toc_id, count(*) FILTER (WHERE variation_status = 'LATE') AS late_reports
  FROM movements WHERE actual_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT day, toc_id, late_reports FROM g
WHERE late_reports = (SELECT max(late_reports) FROM g g2 WHERE g2.day = g.day)
"""

LATE_BY_LOCATION_TOP20_SQL = """
WITH g AS (
  SELECT loc_stanox, count(*) FILTER (WHERE variation_status = 'LATE') AS late_reports
  FROM movements WHERE actual_timestamp IS NOT NULL AND loc_stanox IS NOT NULL GROUP BY 1
)
SELECT * FROM (SELECT loc_stanox, late_reports,
  CAST(rank() OVER (ORDER BY late_reports DESC) AS INTEGER) AS late_rank FROM g) WHERE late_rank <= 20
"""

OFF_ROUTE_HOTSPOTS_SQL = """
WITH g AS (
  SELECT loc_stanox, count(*) FILTER (WHERE variation_status = 'OFF ROUTE') AS off_route_reports
  FROM movements WHERE loc_stanox IS NOT NULL GROUP BY 1
)
SELECT * FROM (SELECT loc_stanox, off_route_reports,
  CAST(rank() OVER (ORDER BY off_route_reports DESC) AS INTEGER) AS off_route_rank FROM g)
WHERE off_route_rank <= 10 AND off_route_reports > 0
"""

MEAN_LATENESS_BY_COMPANY_SQL = """
SELECT toc_id, count(*) AS late_reports, CAST(sum(timetable_variation) AS BIGINT) AS total_minutes,
  sum(timetable_variation) / count(*) AS mean_minutes, max(timetable_variation) AS max_minutes
FROM movements
WHERE actual_timestamp IS NOT NULL AND variation_status = 'LATE' AND timetable_variation IS NOT NULL
GROUP BY toc_id
"""

DISTINCT_TRAINS_PER_COMPANY_DAY_SQL = f"""
SELECT toc_id, {_LD} AS day, count(DISTINCT train_id) AS trains, count(*) AS reports
FROM movements WHERE actual_timestamp IS NOT NULL GROUP BY 1, 2
"""

_DAILY = f"""
daily AS (
  SELECT toc_id, {_LD} AS day, count(*) FILTER (WHERE variation_status = 'LATE') AS late_reports,
    count(*) AS reports
  FROM movements WHERE actual_timestamp IS NOT NULL GROUP BY 1, 2
)"""

LATE_RATE_ROLLING_7DAY_SQL = f"""
WITH {_DAILY}
SELECT a.toc_id, a.day, CAST(sum(b.late_reports) AS BIGINT) AS late_7d, CAST(sum(b.reports) AS BIGINT) AS reports_7d,
  sum(b.late_reports) / sum(b.reports) AS late_share_7d
FROM daily a JOIN daily b ON a.toc_id IS NOT DISTINCT FROM b.toc_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.toc_id, a.day
"""

LATE_DAY_OVER_DAY_SQL = f"""
WITH {_DAILY}
SELECT a.toc_id, a.day, a.late_reports, coalesce(b.late_reports, 0) AS prev_late_reports,
  a.late_reports - coalesce(b.late_reports, 0) AS change
FROM daily a LEFT JOIN daily b ON a.toc_id IS NOT DISTINCT FROM b.toc_id AND b.day = a.day - 1
"""

LATE_SPIKE_DAYS_SQL = f"""
WITH {_DAILY},
d0 AS (SELECT min(day) AS d0 FROM daily),
companies AS (SELECT DISTINCT toc_id FROM daily),
cal AS (SELECT c.toc_id, CAST(g.d AS DATE) AS day FROM companies c,
  (SELECT unnest(generate_series((SELECT min(day) FROM daily), (SELECT max(day) FROM daily), INTERVAL 1 DAY)) AS d) g),
dense AS (
  SELECT cal.toc_id, cal.day, coalesce(daily.late_reports, 0) AS l
  FROM cal LEFT JOIN daily ON cal.toc_id IS NOT DISTINCT FROM daily.toc_id AND cal.day = daily.day
),
stats AS (
  SELECT a.toc_id, a.day, a.late_reports, avg(b.l) AS baseline_mean, stddev_samp(b.l) AS baseline_std
  FROM daily a JOIN dense b ON a.toc_id IS NOT DISTINCT FROM b.toc_id AND b.day BETWEEN a.day - 14 AND a.day - 1
  WHERE a.day - 14 >= (SELECT d0 FROM d0)
  GROUP BY a.toc_id, a.day, a.late_reports
)
SELECT toc_id, day, late_reports, baseline_mean, baseline_std FROM stats
WHERE baseline_std > 0 AND late_reports > baseline_mean + 3 * baseline_std
"""

HOURLY_LATE_PROFILE_BY_COMPANY_SQL = f"""
SELECT toc_id, CAST(hour({_L}) AS BIGINT) AS hour_of_day, count(*) AS reports,
  count(*) FILTER (WHERE variation_status = 'LATE') AS late_reports
FROM movements WHERE actual_timestamp IS NOT NULL GROUP BY 1, 2
"""

STATUS_ROLLUP_BY_COMPANY_SQL = """
SELECT toc_id, variation_status, 0 AS level, count(*) AS reports FROM movements GROUP BY toc_id, variation_status
UNION ALL SELECT toc_id, NULL, 1, count(*) FROM movements GROUP BY toc_id
UNION ALL SELECT NULL, NULL, 2, count(*) FROM movements
"""

COMPANY_MONTH_LATE_RANKING_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', {_LD}) AS DATE) AS month, toc_id,
    count(*) FILTER (WHERE variation_status = 'LATE') AS late_reports
  FROM movements WHERE actual_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM (SELECT month, toc_id, late_reports,
  CAST(rank() OVER (PARTITION BY month ORDER BY late_reports DESC) AS INTEGER) AS late_rank FROM g)
WHERE late_rank <= 3
"""

COMPANY_DELAY_MINUTES_BY_DAY_SQL = f"""
SELECT toc_id, {_LD} AS day, count(*) FILTER (WHERE variation_status = 'LATE') AS late_reports,
  CAST(coalesce(sum(coalesce(timetable_variation, 0)) FILTER (WHERE variation_status = 'LATE'), 0) AS BIGINT) AS late_minutes,
  CAST(coalesce(sum(coalesce(timetable_variation, 0)) FILTER (WHERE variation_status = 'EARLY'), 0) AS BIGINT) AS early_minutes,
  CAST(coalesce(sum(coalesce(timetable_variation, 0)) FILTER (WHERE variation_status = 'LATE'), 0)
    - coalesce(sum(coalesce(timetable_variation, 0)) FILTER (WHERE variation_status = 'EARLY'), 0) AS BIGINT) AS net_minutes
FROM movements WHERE actual_timestamp IS NOT NULL GROUP BY 1, 2
"""
