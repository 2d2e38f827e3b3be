"""The declared column contract on staged movements, evaluated in one scan.

Twenty checks on six columns: not-null, accepted values (exact comparison,
nulls pass), column existence and column type. Row checks are counted in a
single aggregation; schema checks read only the schema. Nothing is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions.status import EVENT_SOURCES, EVENT_TYPES, VARIATION_STATUSES
from railpulse.operators.models import STAGED_MOVEMENTS_SQL


@dataclass(frozen=True)
class Check:
    check_name: str  # not_null, accepted_values, column_exists or column_type
    column_name: str
    values: tuple[str, ...] = ()  # accepted values
    type_name: str = ""  # expected simple type name for column_type


# The contract, in declaration order per column.
CONTRACT: tuple[Check, ...] = (
    Check("not_null", "event_type"),
    Check("accepted_values", "event_type", EVENT_TYPES),
    Check("column_exists", "event_type"),
    Check("column_type", "event_type", type_name="string"),
    Check("not_null", "actual_timestamp_utc"),
    Check("column_exists", "actual_timestamp_utc"),
    Check("column_type", "actual_timestamp_utc", type_name="timestamp_ntz"),
    Check("not_null", "event_source"),
    Check("accepted_values", "event_source", EVENT_SOURCES),
    Check("column_type", "event_source", type_name="string"),
    Check("not_null", "train_id"),
    Check("column_exists", "train_id"),
    Check("column_type", "train_id", type_name="string"),
    Check("not_null", "variation_status"),
    Check("accepted_values", "variation_status", VARIATION_STATUSES),
    Check("column_exists", "variation_status"),
    Check("column_type", "variation_status", type_name="string"),
    Check("not_null", "toc_id"),
    Check("column_exists", "toc_id"),
    Check("column_type", "toc_id", type_name="string"),
)

ROW_CHECKS = tuple(c for c in CONTRACT if c.check_name in ("not_null", "accepted_values"))
SCHEMA_CHECKS = tuple(c for c in CONTRACT if c.check_name in ("column_exists", "column_type"))

_REPORT_SCHEMA = "check_name string, column_name string, failures bigint"


def fails(check: Check) -> Column:
    """True on a row that breaks a row check."""
    c = F.col(check.column_name)
    if check.check_name == "not_null":
        return c.isNull()
    return c.isNotNull() & ~c.isin(*check.values)


def schema_failure(df: DataFrame, check: Check) -> int:
    """1 when a schema check fails (column missing or of another type), else 0."""
    field = next((f for f in df.schema.fields if f.name == check.column_name), None)
    if field is None:
        return 1
    if check.check_name == "column_type":
        return 0 if field.dataType.simpleString() == check.type_name else 1
    return 0


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows breaking not-null on ``column`` (none means the check passes)."""
    return df.where(fails(Check("not_null", column)))


def check_accepted_values(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """(value, n) for each non-null value of ``column`` outside ``values``; nulls pass."""
    return df.where(fails(Check("accepted_values", column, values))).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def check_column_exists(df: DataFrame, column: str) -> bool:
    """True when ``df`` has ``column``; reads only the schema."""
    return schema_failure(df, Check("column_exists", column)) == 0


def check_column_type(df: DataFrame, column: str, type_name: str) -> bool:
    """True when ``column`` exists with the simple type ``type_name`` (e.g. string, timestamp_ntz)."""
    return schema_failure(df, Check("column_type", column, type_name=type_name)) == 0


def _present(df: DataFrame, check: Check) -> bool:
    return check.column_name in df.columns


def row_check_counts(staged: DataFrame, checks: tuple[Check, ...] = ROW_CHECKS) -> DataFrame:
    """(check_name, column_name, failures) for row checks, from one aggregation.

    A check on a missing column reports one failure instead of raising.
    """
    present = [c for c in checks if _present(staged, c)]
    entries = []
    if present:
        counts = staged.agg(*[F.count_if(fails(c)).alias(f"c{i}") for i, c in enumerate(present)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(c.check_name).alias("check_name"),
                    F.lit(c.column_name).alias("column_name"),
                    F.col(f"c{i}").alias("failures"),
                )
                for i, c in enumerate(present)
            ]
        )
        entries.append(counts.select(F.inline(rows)))
    missing = [c for c in checks if not _present(staged, c)]
    if missing:
        entries.append(_literal_rows(staged, [(c.check_name, c.column_name, 1) for c in missing]))
    out = entries[0]
    for e in entries[1:]:
        out = out.unionByName(e)
    return out


def _literal_rows(df: DataFrame, rows: list[tuple[str, str, int]]) -> DataFrame:
    """A small DataFrame of report rows built from the schema, not from data."""
    spark = df.sparkSession
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


def quality_report(staged: DataFrame, contract: tuple[Check, ...] = CONTRACT) -> DataFrame:
    """One row per check: check_name, column_name, failures and passed (failures = 0)."""
    row_checks = tuple(c for c in contract if c.check_name in ("not_null", "accepted_values"))
    schema_checks = tuple(c for c in contract if c.check_name in ("column_exists", "column_type"))
    report = row_check_counts(staged, row_checks)
    if schema_checks:
        report = report.unionByName(
            _literal_rows(staged, [(c.check_name, c.column_name, schema_failure(staged, c)) for c in schema_checks])
        )
    return report.withColumn("passed", F.col("failures") == 0)


def failed_checks(staged: DataFrame, checks: tuple[Check, ...] = ROW_CHECKS) -> Column:
    """Sorted names 'rule:column' of the row checks a row breaks (empty when none)."""
    names = [F.when(fails(c), F.lit(f"{c.check_name}:{c.column_name}")) for c in checks if _present(staged, c)]
    return F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))


def quarantine_invalid(staged: DataFrame) -> DataFrame:
    """Staged rows breaking at least one row check, with the sorted names of the broken rules."""
    flagged = staged.withColumn("failed_checks", failed_checks(staged))
    return flagged.where(F.size("failed_checks") > 0)


def failing_checks(df: DataFrame, checks: tuple[Check, ...] = ROW_CHECKS, with_value: bool = False) -> Column:
    """Array of (check_name, column_name[, value]) structs for the row checks a row breaks."""
    entries = []
    for c in checks:
        if not _present(df, c):
            continue
        fields = [F.lit(c.check_name).alias("check_name"), F.lit(c.column_name).alias("column_name")]
        if with_value:
            fields.append(F.col(c.column_name).cast("string").alias("value"))
        entries.append(F.when(fails(c), F.struct(*fields)))
    return F.filter(F.array(*entries), lambda x: x.isNotNull())


def failures_by_day(staged: DataFrame, day_col: str = "actual_timestamp_utc") -> DataFrame:
    """Failing rows per (London day, check); days come from the staged London time, null days grouped."""
    exploded = staged.select(F.to_date(day_col).alias("day"), F.explode(failing_checks(staged)).alias("h"))
    return exploded.groupBy("day", "h.check_name", "h.column_name").agg(F.count(F.lit(1)).alias("failures"))


def accepted_value_violations(raw: DataFrame) -> DataFrame:
    """(column_name, value, n) for each non-null value outside a column's accepted list, one scan."""
    checks = tuple(c for c in ROW_CHECKS if c.check_name == "accepted_values")
    exploded = raw.select(F.explode(failing_checks(raw, checks, with_value=True)).alias("h"))
    return exploded.groupBy("h.column_name", "h.value").agg(F.count(F.lit(1)).alias("n"))


def stream_row_check_counts(staged: DataFrame) -> DataFrame:
    """(check_name, column_name, failures) as a grouped count, usable on a stream."""
    exploded = staged.select(F.explode(failing_checks(staged)).alias("h"))
    return exploded.groupBy("h.check_name", "h.column_name").agg(F.count(F.lit(1)).alias("failures"))


_STAGED_DUCK = """
staged AS (
  SELECT event_type, timezone('Europe/London', actual_timestamp) AS actual_timestamp_utc,
         event_source, train_id, variation_status, toc_id
  FROM movements
)"""

# DuckDB statements over the stored tables that state what the checks return.
QUALITY_REPORT_SQL = f"""
WITH {_STAGED_DUCK},
r AS (
  SELECT 'not_null' AS check_name, 'event_type' AS column_name, count(*) FILTER (WHERE event_type IS NULL) AS failures FROM staged
  UNION ALL SELECT 'not_null', 'actual_timestamp_utc', count(*) FILTER (WHERE actual_timestamp_utc IS NULL) FROM staged
  UNION ALL SELECT 'not_null', 'event_source', count(*) FILTER (WHERE event_source IS NULL) FROM staged
  UNION ALL SELECT 'not_null', 'train_id', count(*) FILTER (WHERE train_id IS NULL) FROM staged
  UNION ALL SELECT 'not_null', 'variation_status', count(*) FILTER (WHERE variation_status IS NULL) FROM staged
  UNION ALL SELECT 'not_null', 'toc_id', count(*) FILTER (WHERE toc_id IS NULL) FROM staged
  UNION ALL SELECT 'accepted_values', 'event_type',
    count(*) FILTER (WHERE event_type NOT IN ('ARRIVAL', 'DEPARTURE')) FROM staged
  UNION ALL SELECT 'accepted_values', 'event_source',
    count(*) FILTER (WHERE event_source NOT IN ('AUTOMATIC', 'MANUAL')) FROM staged
  UNION ALL SELECT 'accepted_values', 'variation_status',
    count(*) FILTER (WHERE variation_status NOT IN ('ON TIME', 'EARLY', 'LATE', 'OFF ROUTE')) FROM staged
  UNION ALL SELECT check_name, column_name, 0 FROM (VALUES
    ('column_exists', 'event_type'), ('column_exists', 'actual_timestamp_utc'), ('column_exists', 'train_id'),
    ('column_exists', 'variation_status'), ('column_exists', 'toc_id'), ('column_type', 'event_type'),
    ('column_type', 'actual_timestamp_utc'), ('column_type', 'event_source'), ('column_type', 'train_id'),
    ('column_type', 'variation_status'), ('column_type', 'toc_id')) v(check_name, column_name)
)
SELECT check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""

ACCEPTED_VALUE_VIOLATIONS_SQL = """
SELECT 'event_type' AS column_name, event_type AS value, count(*) AS n FROM movements
WHERE event_type NOT IN ('ARRIVAL', 'DEPARTURE') GROUP BY event_type
UNION ALL
SELECT 'event_source', event_source, count(*) FROM movements
WHERE event_source NOT IN ('AUTOMATIC', 'MANUAL') GROUP BY event_source
UNION ALL
SELECT 'variation_status', variation_status, count(*) FROM movements
WHERE variation_status NOT IN ('ON TIME', 'EARLY', 'LATE', 'OFF ROUTE') GROUP BY variation_status
"""

QUALITY_FAILURES_BY_DAY_SQL = f"""
WITH {_STAGED_DUCK},
f AS (
  SELECT CAST(actual_timestamp_utc AS DATE) AS day, c.check_name, c.column_name
  FROM staged, LATERAL (VALUES
    ('not_null', 'event_type', event_type IS NULL),
    ('not_null', 'actual_timestamp_utc', actual_timestamp_utc IS NULL),
    ('not_null', 'event_source', event_source IS NULL),
    ('not_null', 'train_id', train_id IS NULL),
    ('not_null', 'variation_status', variation_status IS NULL),
    ('not_null', 'toc_id', toc_id IS NULL),
    ('accepted_values', 'event_type', coalesce(event_type NOT IN ('ARRIVAL', 'DEPARTURE'), false)),
    ('accepted_values', 'event_source', coalesce(event_source NOT IN ('AUTOMATIC', 'MANUAL'), false)),
    ('accepted_values', 'variation_status',
      coalesce(variation_status NOT IN ('ON TIME', 'EARLY', 'LATE', 'OFF ROUTE'), false))
  ) c(check_name, column_name, failed)
  WHERE c.failed
)
SELECT day, check_name, column_name, count(*) AS failures FROM f GROUP BY ALL
"""

QUARANTINE_INVALID_MOVEMENTS_SQL = f"""
WITH s AS ({STAGED_MOVEMENTS_SQL}),
f AS (
  SELECT s.*, list_sort(list_filter([
    CASE WHEN event_type IS NULL THEN 'not_null:event_type' END,
    CASE WHEN actual_timestamp_utc IS NULL THEN 'not_null:actual_timestamp_utc' END,
    CASE WHEN event_source IS NULL THEN 'not_null:event_source' END,
    CASE WHEN train_id IS NULL THEN 'not_null:train_id' END,
    CASE WHEN variation_status IS NULL THEN 'not_null:variation_status' END,
    CASE WHEN toc_id IS NULL THEN 'not_null:toc_id' END,
    CASE WHEN event_type NOT IN ('ARRIVAL', 'DEPARTURE') THEN 'accepted_values:event_type' END,
    CASE WHEN event_source NOT IN ('AUTOMATIC', 'MANUAL') THEN 'accepted_values:event_source' END,
    CASE WHEN variation_status NOT IN ('ON TIME', 'EARLY', 'LATE', 'OFF ROUTE')
      THEN 'accepted_values:variation_status' END
  ], lambda x: x IS NOT NULL)) AS failed_checks
  FROM s
)
SELECT * FROM f WHERE len(failed_checks) > 0
"""
