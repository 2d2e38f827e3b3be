"""Status vocabulary and counting expressions.

Statuses compare exactly: case and surrounding spaces are significant, so
'late' or ' LATE' is not LATE. A null status matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_TIME = "ON TIME"
EARLY = "EARLY"
LATE = "LATE"
OFF_ROUTE = "OFF ROUTE"

# Accepted values of the declared column contract, per column.
EVENT_TYPES = ("ARRIVAL", "DEPARTURE")
EVENT_SOURCES = ("AUTOMATIC", "MANUAL")
VARIATION_STATUSES = (ON_TIME, EARLY, LATE, OFF_ROUTE)

TIMED_STATUSES = (ON_TIME, EARLY, LATE)


def status_flag(column: str, value: str) -> Column:
    """1 when ``column`` equals ``value`` exactly, else 0 (null gives 0)."""
    return F.when(F.col(column) == F.lit(value), 1).otherwise(0)


def count_status(column: str, value: str) -> Column:
    """Number of rows whose ``column`` equals ``value`` exactly, as bigint; 0 when none."""
    return F.count_if(F.col(column) == F.lit(value))


def signed_variation(status: str = "variation_status", minutes: str = "timetable_variation") -> Column:
    """Minutes late as a signed number: positive LATE, negative EARLY, 0 ON TIME, else null."""
    s, m = F.col(status), F.col(minutes)
    return (
        F.when(s == LATE, m)
        .when(s == EARLY, -m)
        .when(s == ON_TIME, F.lit(0).cast("long"))
        .otherwise(F.lit(None).cast("long"))
    )
