"""Publish the model layers and the five questions as catalog views for SQL users.

The views are kept in the catalog as SQL over the stored files, so every session sees them, and
they read the files anew each time: a day loaded later shows up without publishing again.
Views remember the session time zone they were made in, which ``prepare_session`` sets to UTC; the
London times in them are then right in any session.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.config import LONDON, prepare_session
from railpulse.functions.status import LATE, OFF_ROUTE, ON_TIME
from railpulse.operators import questions
from railpulse.schema import CURATED_COLUMNS, MOVEMENT_COLUMNS, TIME_COLUMNS, WIDE_COLUMNS, staged_name

VIEW_NAMES = (
    "staged_movements",
    "staged_companies",
    "wide_fact",
    "curated_fact",
    "most_late_company",
    "most_on_time_company",
    "most_off_route_train",
    "peak_late_hour",
    "never_late_or_off_route",
)


def stored_files(path: str) -> str:
    """The Parquet files at ``path`` as a relation for SQL."""
    return f"parquet.`{path}`"


def _london(column: str) -> str:
    return f"CAST(from_utc_timestamp({column}, '{LONDON}') AS TIMESTAMP_NTZ)"


def _most(key: str, name: str, status: str, rows: str) -> str:
    """SQL for the keys with the most ``rows`` of a status, ties kept."""
    counts = f"SELECT {key}, count_if(variation_status = '{status}') AS {name} FROM {rows} GROUP BY {key}"
    return f"WITH counts AS ({counts}) SELECT {key}, {name} FROM counts WHERE {name} = (SELECT max({name}) FROM counts)"


def view_statements(movements: str, companies: str, as_of: date | None = None) -> dict[str, str]:
    """The SQL of the nine views over two relations: stored movements and companies.

    The trailing-window questions read the stored movements themselves, where a bound on the raw event time, a day before
    the London cutoff, skips old files.
    """
    anchor = "current_date()" if as_of is None else f"DATE '{as_of.isoformat()}'"
    recent = (
        f"(SELECT m.toc_id, m.variation_status FROM {movements} m LEFT JOIN staged_companies c ON m.toc_id = c.toc_id"
        f" WHERE m.actual_timestamp >= CAST(date_sub({anchor}, 31) AS TIMESTAMP)"
        f" AND {_london('m.actual_timestamp')} >= CAST(date_sub({anchor}, 30) AS TIMESTAMP_NTZ))"
    )
    staged = ", ".join(f"{_london(c)} AS {staged_name(c)}" if c in TIME_COLUMNS else c for c in MOVEMENT_COLUMNS)
    wide = ", ".join("c.company_name" if c == "company_name" else f"m.{c}" for c in WIDE_COLUMNS)
    never = f"variation_status IS NULL OR variation_status IN ('{LATE}', '{OFF_ROUTE}')"
    return {
        "staged_movements": f"SELECT {staged} FROM {movements}",
        "staged_companies": f"SELECT toc_id, company_name FROM {companies}",
        "wide_fact": f"SELECT {wide} FROM staged_movements m LEFT JOIN staged_companies c ON m.toc_id = c.toc_id",
        "curated_fact": f"SELECT {', '.join(CURATED_COLUMNS)} FROM wide_fact",
        "most_late_company": _most("toc_id", "train_late", LATE, recent),
        "most_on_time_company": _most("toc_id", "train_ontime", ON_TIME, recent),
        "most_off_route_train": _most("train_id", "train_off_route_number", OFF_ROUTE, "curated_fact"),
        "peak_late_hour": (
            f"SELECT CAST(hour({questions.TS}) AS BIGINT) AS hour_each_day, count_if(variation_status = '{LATE}') AS number_of_late_train"
            " FROM curated_fact GROUP BY 1 ORDER BY number_of_late_train DESC, hour_each_day ASC NULLS LAST LIMIT 1"
        ),
        "never_late_or_off_route": f"SELECT train_id FROM curated_fact GROUP BY train_id HAVING count_if({never}) = 0",
    }


def publish_model_views(spark: SparkSession, movements: str, companies: str, as_of: date | None = None) -> None:
    """Create or replace the nine views in the current database, over relations such as ``stored_files`` or table names."""
    prepare_session(spark)
    for name, statement in view_statements(movements, companies, as_of).items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")


def view_row_counts(spark: SparkSession, names: tuple[str, ...] = VIEW_NAMES) -> DataFrame:
    """(view_name, n_rows): rows a full select on each view returns now."""
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("view_name"), "n_rows") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _view_counts_sql() -> str:
    joined = "SELECT m.toc_id FROM movements m LEFT JOIN operating_companies c ON m.toc_id = c.toc_id"
    parts = [
        "SELECT 'staged_movements' AS view_name, count(*) AS n_rows FROM movements",
        "SELECT 'staged_companies', count(*) FROM operating_companies",
        f"SELECT 'wide_fact', count(*) FROM ({joined})",
        f"SELECT 'curated_fact', count(*) FROM ({joined})",
    ]
    for name in VIEW_NAMES[4:]:
        parts.append(f"SELECT '{name}', count(*) FROM ({getattr(questions, name.upper() + '_SQL')})")
    return "\nUNION ALL\n".join(parts)


# DuckDB statement for the row counts of the nine views (reporting date 2023-11-08).
PUBLISH_MODEL_VIEWS_SQL = _view_counts_sql()
