"""The punctuality questions over the curated fact, and their building blocks.

Counts are of report rows, not distinct trains, and they are taken after the
company join, so a company code listed twice in the lookup counts each of its
reports twice. Groups with no matching status stay with a count of 0, which
lets 0 win when no row has the status.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.status import LATE, OFF_ROUTE, ON_TIME, count_status
from railpulse.functions.time import hour_of_day, lookback_cutoff
from railpulse.operators.ranking import rank_desc, top_single, top_with_ties

TS = "actual_timestamp_utc"  # London wall-clock time, despite the name


def filter_trailing_days(fact: DataFrame, as_of: date | None, days: int = 30, ts_col: str = TS) -> DataFrame:
    """Rows at or after midnight ``days`` days before ``as_of``; no upper bound."""
    return fact.where(F.col(ts_col) >= lookback_cutoff(as_of, days))


def status_count_by_key(fact: DataFrame, key: str, status: str, name: str) -> DataFrame:
    """(key, n): rows per ``key`` with exactly ``status``; null keys form one group."""
    return fact.groupBy(key).agg(count_status("variation_status", status).alias(name))


def status_count_by_hour(fact: DataFrame, status: str, name: str, ts_col: str = TS) -> DataFrame:
    """(hour, n): rows with exactly ``status`` per hour of a wall-clock time; no time is a null hour."""
    return fact.groupBy(hour_of_day(ts_col).alias("hour")).agg(count_status("variation_status", status).alias(name))


def filter_array_excludes(df: DataFrame, array_col: str, values: tuple[str, ...]) -> DataFrame:
    """Rows whose array holds none of ``values``, with SQL NOT IN semantics.

    ``x NOT IN (array)`` is never true when the array holds a null, so a row
    whose array has a null element is dropped, as is one holding any value.
    """
    arr = F.col(array_col)
    has_null = F.exists(arr, lambda x: x.isNull())
    keep = ~has_null
    for v in values:
        keep = keep & ~F.array_contains(arr, F.lit(v))
    return df.where(keep)


def most_late_company(fact: DataFrame, as_of: date | None = None) -> DataFrame:
    """Companies with the most LATE reports since 30 days before ``as_of``, ties kept."""
    counts = status_count_by_key(filter_trailing_days(fact, as_of), "toc_id", LATE, "train_late")
    return top_with_ties(counts, "train_late")


def most_on_time_company(fact: DataFrame, as_of: date | None = None) -> DataFrame:
    """Companies with the most ON TIME reports since 30 days before ``as_of`` (EARLY is not on time)."""
    counts = status_count_by_key(filter_trailing_days(fact, as_of), "toc_id", ON_TIME, "train_ontime")
    return top_with_ties(counts, "train_ontime")


def most_off_route_train(fact: DataFrame) -> DataFrame:
    """Trains with the most OFF ROUTE reports over all history, ties kept (status, not offroute_ind)."""
    counts = status_count_by_key(fact, "train_id", OFF_ROUTE, "train_off_route_number")
    return top_with_ties(counts, "train_off_route_number")


def late_count_by_hour(fact: DataFrame) -> DataFrame:
    """LATE reports per London hour of day; rows without a time form a null-hour group."""
    return status_count_by_hour(fact, LATE, "number_of_late_train").withColumnRenamed("hour", "hour_each_day")


def peak_late_hour(fact: DataFrame) -> DataFrame:
    """The one London hour with the most LATE reports over all history.

    One row in total, not one per day. Ties go to the earliest hour and the
    null hour loses every tie.
    """
    by_hour = late_count_by_hour(fact)
    return top_single(by_hour, [F.desc("number_of_late_train"), F.asc_nulls_last("hour_each_day")])


def never_late_or_off_route(fact: DataFrame) -> DataFrame:
    """Trains with no LATE, no OFF ROUTE and no null-status report over all history.

    A null status disqualifies (a NOT IN test over a list holding null is
    never true). The company join only repeats rows, so this also gives the
    same answer on raw movements.
    """
    bad = F.col("variation_status").isNull() | F.col("variation_status").isin(LATE, OFF_ROUTE)
    return fact.groupBy("train_id").agg(F.count_if(bad).alias("__bad")).where("__bad = 0").select("train_id")


def train_status_lists(fact: DataFrame) -> DataFrame:
    """Each train's statuses, one element per row, repeats and nulls kept, sorted nulls first.

    Rows are first counted per (train, status), so the per-train gather only
    sees the distinct statuses; the list is then expanded from the counts.
    """
    per_status = fact.groupBy("train_id", "variation_status").agg(F.count(F.lit(1)).alias("n"))
    gathered = per_status.groupBy("train_id").agg(
        F.sort_array(F.collect_list(F.struct("variation_status", "n"))).alias("__s")
    )
    statuses = F.flatten(F.transform("__s", lambda x: F.array_repeat(x["variation_status"], x["n"].cast("int"))))
    return gathered.select("train_id", statuses.alias("statuses"))


def late_count_by_company(fact: DataFrame) -> DataFrame:
    """LATE reports and all reports per company over all history, every company kept."""
    return fact.groupBy("toc_id").agg(
        count_status("variation_status", LATE).alias("late_reports"),
        F.count(F.lit(1)).alias("reports"),
    )


def company_rank_by_late(fact: DataFrame) -> DataFrame:
    """Every company ranked by LATE reports, highest first; ties share a rank and the next skips."""
    counts = fact.groupBy("toc_id").agg(count_status("variation_status", LATE).alias("late_reports"))
    return rank_desc(counts, "late_reports", "late_rank")


def late_count_by_company_name(fact: DataFrame, as_of: date | None = None) -> DataFrame:
    """LATE reports since the 30-day cutoff per (toc_id, company_name), showing names behind each code."""
    kept = filter_trailing_days(fact, as_of)
    return kept.groupBy("toc_id", "company_name").agg(count_status("variation_status", LATE).alias("late_reports"))


# DuckDB statements over the stored tables (views movements, operating_companies)
# that state what the questions return, for tests. The reporting date is
# 2023-11-08, so the 30-day cutoff is 2023-10-09 00:00 London time.
_JOINED = """
joined AS (
  SELECT m.*, c.company_name, timezone('Europe/London', m.actual_timestamp) AS t_london
  FROM movements m LEFT JOIN operating_companies c ON m.toc_id = c.toc_id
)"""

MOST_LATE_COMPANY_SQL = f"""
WITH {_JOINED},
g AS (
  SELECT toc_id, count(*) FILTER (WHERE variation_status = 'LATE') AS train_late
  FROM joined WHERE t_london >= TIMESTAMP '2023-10-09 00:00:00' GROUP BY toc_id
)
SELECT toc_id, train_late FROM g WHERE train_late = (SELECT max(train_late) FROM g)
"""

MOST_ON_TIME_COMPANY_SQL = f"""
WITH {_JOINED},
g AS (
  SELECT toc_id, count(*) FILTER (WHERE variation_status = 'ON TIME') AS train_ontime
  FROM joined WHERE t_london >= TIMESTAMP '2023-10-09 00:00:00' GROUP BY toc_id
)
SELECT toc_id, train_ontime FROM g WHERE train_ontime = (SELECT max(train_ontime) FROM g)
"""

MOST_OFF_ROUTE_TRAIN_SQL = f"""
WITH {_JOINED},
g AS (
  SELECT train_id, count(*) FILTER (WHERE variation_status = 'OFF ROUTE') AS train_off_route_number
  FROM joined GROUP BY train_id
)
SELECT train_id, train_off_route_number FROM g
WHERE train_off_route_number = (SELECT max(train_off_route_number) FROM g)
"""

LATE_COUNT_BY_HOUR_SQL = f"""
WITH {_JOINED}
SELECT CAST(hour(t_london) AS BIGINT) AS hour_each_day,
       count(*) FILTER (WHERE variation_status = 'LATE') AS number_of_late_train
FROM joined GROUP BY 1
"""

PEAK_LATE_HOUR_SQL = f"""
WITH {_JOINED},
g AS (
  SELECT CAST(hour(t_london) AS BIGINT) AS hour_each_day,
         count(*) FILTER (WHERE variation_status = 'LATE') AS number_of_late_train
  FROM joined GROUP BY 1
)
SELECT hour_each_day, number_of_late_train FROM g
ORDER BY number_of_late_train DESC, hour_each_day ASC NULLS LAST LIMIT 1
"""

NEVER_LATE_OR_OFF_ROUTE_SQL = f"""
WITH {_JOINED}
SELECT train_id FROM joined GROUP BY train_id
HAVING count(*) FILTER (WHERE variation_status IS NULL OR variation_status IN ('LATE', 'OFF ROUTE')) = 0
"""

TRAIN_STATUS_LISTS_SQL = f"""
WITH {_JOINED}
SELECT train_id, list_sort(list(variation_status), 'ASC', 'NULLS FIRST') AS statuses
FROM joined GROUP BY train_id
"""

LATE_COUNT_BY_COMPANY_SQL = f"""
WITH {_JOINED}
SELECT toc_id, count(*) FILTER (WHERE variation_status = 'LATE') AS late_reports, count(*) AS reports
FROM joined GROUP BY toc_id
"""

COMPANY_RANK_BY_LATE_SQL = f"""
WITH {_JOINED},
g AS (SELECT toc_id, count(*) FILTER (WHERE variation_status = 'LATE') AS late_reports FROM joined GROUP BY toc_id)
SELECT toc_id, late_reports, CAST(rank() OVER (ORDER BY late_reports DESC) AS INTEGER) AS late_rank FROM g
"""

LATE_COUNT_BY_COMPANY_NAME_SQL = f"""
WITH {_JOINED}
SELECT toc_id, company_name, count(*) FILTER (WHERE variation_status = 'LATE') AS late_reports
FROM joined WHERE t_london >= TIMESTAMP '2023-10-09 00:00:00' GROUP BY toc_id, company_name
"""
