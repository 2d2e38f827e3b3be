"""CSV day objects in the lake and the company lookup CSV.

Spark's CSV defaults would change the data (trimmed spaces, millisecond
times, backslash escapes), so the writer and reader pin options that carry
all 29 columns through unchanged: doubled-quote escaping, spaces kept,
microsecond times with an explicit UTC offset, and multi-line records.
A null is written as an empty field and an empty string as "", and the
reader keeps the two apart, so both survive the round trip.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railpulse.schema import COMPANY_SCHEMA, MOVEMENT_COLUMNS, MOVEMENT_SCHEMA, MOVEMENT_SELECT_UTC

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Text no field holds: only a bare empty field then reads as null, while a quoted "" stays "".
_NULL_SENTINEL = "\u0000null\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX",
    "nullValue": _NULL_SENTINEL,
    "emptyValue": "",
}


def day_object_path(root: str, ds: date, domain: str = "movements", table: str = "movements") -> str:
    """The fixed key of a day's object, ``<root>/<domain>/<table>-<YYYY-MM-DD>``, so a rerun lands in place."""
    return f"{root.rstrip('/')}/{domain}/{table}-{ds.isoformat()}"


def write_day_csv(day_rows: DataFrame, path: str) -> None:
    """Write rows as CSV part files under ``path`` with a 29-name header, replacing any earlier copy.

    Each part file carries the header, so part files can be read in
    parallel; records spanning lines keep a file unsplittable, so several
    part files per day keep the load parallel.
    """
    day_rows.select(*MOVEMENT_COLUMNS).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def land_day(day_rows: DataFrame, root: str, ds: date, domain: str = "movements", table: str = "movements") -> str | None:
    """Land one day's rows at its fixed key, replacing an earlier copy; an empty day lands nothing.

    Returns the key written, or None for an empty day (Spark would otherwise
    write a header-only object).
    """
    if day_rows.isEmpty():
        return None
    path = day_object_path(root, ds, domain, table)
    write_day_csv(day_rows, path)
    return path


def read_day_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load landed CSV by position into the 29 typed columns; a bad value fails the load."""
    return spark.read.schema(MOVEMENT_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def write_company_csv(companies: DataFrame, path: str) -> None:
    """Write the lookup as one CSV file with a header, quoting only where needed."""
    companies.select("toc_id", "company_name").coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def seed_load(spark: SparkSession, path: str) -> DataFrame:
    """Load the lookup CSV with declared string types, so codes like '06' keep their zero."""
    return spark.read.schema(COMPANY_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def store_seed(companies: DataFrame, table_name: str, location: str) -> DataFrame:
    """Store the lookup as a named external table at ``location`` and return the table."""
    spark = companies.sparkSession
    companies.write.mode("overwrite").option("path", location).saveAsTable(table_name)
    return spark.table(table_name)


# DuckDB statement for the rows the sample export (2023-10-29) reads back.
EXPORT_DAY_CSV_SQL = f"""
SELECT {MOVEMENT_SELECT_UTC} FROM movements
WHERE actual_timestamp >= TIMESTAMPTZ '2023-10-29 00:00:00+00' AND actual_timestamp < TIMESTAMPTZ '2023-10-30 00:00:00+00'
"""
