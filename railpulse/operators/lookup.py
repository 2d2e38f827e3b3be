"""Diagnostics of the company lookup and of the join that uses it.

The lookup is small and does not grow, but it is still broadcast only after
a size check. Counts of what the join would produce are computed from
per-code multiplicities, without materialising the joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.operators.models import broadcast_if_small


def code_multiplicity(companies: DataFrame) -> DataFrame:
    """(toc_id, lookup_rows): how many lookup rows each code has."""
    return companies.groupBy("toc_id").agg(F.count(F.lit(1)).alias("lookup_rows"))


def unmatched_company_codes(movements: DataFrame, companies: DataFrame) -> DataFrame:
    """Movement codes with no identical lookup code (null included), with report counts and time span."""
    keys = broadcast_if_small(companies.select("toc_id").where(F.col("toc_id").isNotNull()).distinct())
    unmatched = movements.join(keys, on="toc_id", how="left_anti")
    return unmatched.groupBy("toc_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("actual_timestamp").alias("first_seen"),
        F.max("actual_timestamp").alias("last_seen"),
    )


def duplicate_company_codes(companies: DataFrame) -> DataFrame:
    """Codes listed more than once, with their row count and distinct names sorted by code point."""
    return (
        companies.groupBy("toc_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("company_name")).alias("names"))
        .where(F.col("n_rows") >= 2)
    )


def join_fanout_report(movements: DataFrame, companies: DataFrame) -> DataFrame:
    """Rows in, rows out, unmatched rows and extra rows of the company left join."""
    mult = broadcast_if_small(code_multiplicity(companies))
    paired = movements.select("toc_id").join(mult, on="toc_id", how="left")
    return paired.agg(
        F.count(F.lit(1)).alias("movement_rows"),
        F.coalesce(F.sum(F.coalesce(F.col("lookup_rows"), F.lit(1))), F.lit(0)).cast("long").alias("joined_rows"),
        F.count_if(F.col("lookup_rows").isNull()).alias("unmatched_rows"),
    ).withColumn("extra_rows", F.col("joined_rows") - F.col("movement_rows"))


# DuckDB statements over the stored tables that state what these return.
UNMATCHED_COMPANY_CODES_SQL = """
SELECT toc_id, count(*) AS reports, timezone('UTC', min(actual_timestamp)) AS first_seen,
  timezone('UTC', max(actual_timestamp)) AS last_seen
FROM movements m WHERE NOT EXISTS (SELECT 1 FROM operating_companies c WHERE c.toc_id = m.toc_id)
GROUP BY toc_id
"""

DUPLICATE_COMPANY_CODES_SQL = """
SELECT toc_id, count(*) AS n_rows, list_sort(list(DISTINCT company_name)) AS names
FROM operating_companies GROUP BY toc_id HAVING count(*) >= 2
"""

JOIN_FANOUT_REPORT_SQL = """
WITH j AS (SELECT m.toc_id, c.company_name FROM movements m LEFT JOIN operating_companies c ON m.toc_id = c.toc_id)
SELECT (SELECT count(*) FROM movements) AS movement_rows, count(*) AS joined_rows,
       count(*) FILTER (WHERE company_name IS NULL) AS unmatched_rows,
       count(*) - (SELECT count(*) FROM movements) AS extra_rows
FROM j
"""
