"""Time expressions: London wall-clock time, hours, day keys and cutoffs.

All are native column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from railpulse.config import LONDON


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Zulu"}


def _session_is_utc() -> bool:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone", "") in _UTC_NAMES


def to_local_time(ts, zone: str = LONDON) -> Column:
    """The instant ``ts`` as wall-clock time in ``zone`` (timestamp_ntz); null stays null.

    In a UTC session (every job pins one) the instant is shifted by the zone's
    offset at that instant and read as UTC wall-clock time, which is exact and
    about three times cheaper per row. In any other session the UTC wall-clock
    time is counted from the epoch, so the result does not depend on the session
    zone, not even in the hour that its clocks repeat.
    """
    if _session_is_utc():
        return F.from_utc_timestamp(_col(ts), zone).cast("timestamp_ntz")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def to_utc_wall(ts) -> Column:
    """The instant ``ts`` as UTC wall-clock time (timestamp_ntz)."""
    return to_local_time(ts, "UTC")


def utc_day(ts) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(to_utc_wall(ts))


def london_day(ts) -> Column:
    """The London calendar day of an instant."""
    return F.to_date(to_local_time(ts))


def hour_of_day(local_ts) -> Column:
    """The hour 0-23 of a wall-clock time, as bigint."""
    return F.hour(_col(local_ts)).cast("long")


def lookback_cutoff(as_of: date | None, days: int = 30) -> Column:
    """Midnight ``days`` days before ``as_of`` (today when None), as timestamp_ntz."""
    anchor = F.current_date() if as_of is None else F.lit(as_of)
    return F.date_sub(anchor, days).cast("timestamp_ntz")


def raw_lower_bound(as_of: date | None, days: int = 30) -> Column:
    """An instant no later than the start of the London-time lookback window.

    London is at most one hour ahead of UTC, so a report whose London time is
    on or after the cutoff happened on or after the cutoff minus one day in
    UTC. Filtering the raw table on this plain literal lets Parquet row groups
    and day partitions be skipped before the London conversion runs.
    """
    from datetime import datetime, timedelta, timezone

    if as_of is None:
        return F.date_sub(F.current_date(), days + 1).cast("timestamp")
    start = as_of - timedelta(days=days + 1)
    return F.lit(datetime(start.year, start.month, start.day, tzinfo=timezone.utc))


def day_key(ts) -> tuple[Column, Column]:
    """The UTC calendar day of an instant and its ``YYYYMMDD`` partition label."""
    return utc_day(ts), day_label(ts)


def day_label(ts) -> Column:
    """The ``YYYYMMDD`` label of an instant's UTC day, as used in partition decorators."""
    return F.date_format(to_utc_wall(ts), "yyyyMMdd")


def day_bounds(ds: date) -> tuple[Column, Column]:
    """Half-open UTC bounds [ds 00:00, ds+1 00:00) as timestamp literals.

    Plain literals keep the predicate pushable to Parquet and JDBC scans.
    """
    from datetime import datetime, timedelta, timezone

    start = datetime(ds.year, ds.month, ds.day, tzinfo=timezone.utc)
    return F.lit(start), F.lit(start + timedelta(days=1))
