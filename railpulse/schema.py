"""Column layouts of the movement, lookup and load-log tables.

The order of MOVEMENT_SCHEMA is the order of the source table and of the
landed CSV header; CSV files bind fields by position, so it must not change.
"""

from __future__ import annotations

from pyspark.sql import types as T

MOVEMENT_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("gbtt_timestamp", T.TimestampType()),
        T.StructField("original_loc_stanox", T.StringType()),
        T.StructField("planned_timestamp", T.TimestampType()),
        T.StructField("timetable_variation", T.LongType()),
        T.StructField("original_loc_timestamp", T.TimestampType()),
        T.StructField("current_train_id", T.StringType()),
        T.StructField("delay_monitoring_point", T.BooleanType()),
        T.StructField("next_report_run_time", T.StringType()),
        T.StructField("reporting_stanox", T.StringType()),
        T.StructField("actual_timestamp", T.TimestampType()),
        T.StructField("correction_ind", T.BooleanType()),
        T.StructField("event_source", T.StringType()),
        T.StructField("train_file_address", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("division_code", T.StringType()),
        T.StructField("train_terminated", T.BooleanType()),
        T.StructField("train_id", T.StringType()),
        T.StructField("offroute_ind", T.BooleanType()),
        T.StructField("variation_status", T.StringType()),
        T.StructField("train_service_code", T.StringType()),
        T.StructField("toc_id", T.StringType()),
        T.StructField("loc_stanox", T.StringType()),
        T.StructField("auto_expected", T.BooleanType()),
        T.StructField("direction_ind", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("planned_event_type", T.StringType()),
        T.StructField("next_report_stanox", T.StringType()),
        T.StructField("line_ind", T.StringType()),
    ]
)

MOVEMENT_COLUMNS = [f.name for f in MOVEMENT_SCHEMA.fields]

# The four event times; staging converts them to London wall-clock time.
TIME_COLUMNS = ("gbtt_timestamp", "planned_timestamp", "original_loc_timestamp", "actual_timestamp")

BOOLEAN_COLUMNS = tuple(f.name for f in MOVEMENT_SCHEMA.fields if isinstance(f.dataType, T.BooleanType))

COMPANY_SCHEMA = T.StructType(
    [T.StructField("toc_id", T.StringType()), T.StructField("company_name", T.StringType())]
)

LANDED_FILE_COLUMNS = ["object_key", "ds", "landed_at", "body"]

LOAD_RUN_COLUMNS = ["run_id", "object_key", "ds", "attempt", "started_at", "finished_at", "status", "message"]


def staged_name(column: str) -> str:
    """Name of a movement column after staging: event times gain a _utc suffix."""
    return f"{column}_utc" if column in TIME_COLUMNS else column


STAGED_COLUMNS = [staged_name(c) for c in MOVEMENT_COLUMNS]

# The wide fact inserts the company name right after the join key.
WIDE_COLUMNS = [c for name in STAGED_COLUMNS for c in ((name, "company_name") if name == "toc_id" else (name,))]

CURATED_COLUMNS = [
    "event_type",
    "actual_timestamp_utc",
    "event_source",
    "train_id",
    "variation_status",
    "toc_id",
    "company_name",
]


# The 29 movement columns for DuckDB statements, instants as UTC wall-clock time, the form
# in which a UTC Spark session returns timestamps.
MOVEMENT_SELECT_UTC = ", ".join(
    f"timezone('UTC', {c}) AS {c}" if c in TIME_COLUMNS else c for c in MOVEMENT_COLUMNS
)
