"""The model layers: staged movements and companies, the wide fact and the curated fact.

Each layer is a plain DataFrame -> DataFrame function; composed, they form one
lazy plan that Catalyst inlines and prunes like a chain of SQL views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.config import LONDON
from railpulse.functions.time import to_local_time
from railpulse.schema import CURATED_COLUMNS, MOVEMENT_COLUMNS, TIME_COLUMNS, WIDE_COLUMNS, staged_name

# Largest lookup broadcast to every task; a bigger one joins by shuffle.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unmarked, so the join falls back to a shuffle join that AQE can re-plan.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def staged_movements(raw: DataFrame, zone: str = LONDON) -> DataFrame:
    """Convert the four event times to ``zone`` wall-clock time under ``_utc`` names.

    The names keep the ``_utc`` suffix although the values are London time,
    which is what every downstream model reads. Nothing is filtered.
    """
    cols = [
        to_local_time(F.col(c), zone).alias(staged_name(c)) if c in TIME_COLUMNS else F.col(c)
        for c in MOVEMENT_COLUMNS
    ]
    return raw.select(*cols)


def staged_companies(lookup: DataFrame) -> DataFrame:
    """Project the company lookup; no deduplication, so a repeated code keeps both rows."""
    return lookup.select("toc_id", "company_name")


def wide_fact(staged: DataFrame, companies: DataFrame) -> DataFrame:
    """Left-join staged movements to companies on toc_id, company_name after toc_id.

    A code listed twice pairs each report with both rows, doubling it; an
    unmatched or null code keeps one row with a null name.
    """
    joined = staged.join(broadcast_if_small(companies), on="toc_id", how="left")
    return joined.select(*WIDE_COLUMNS)


def curated_fact(wide: DataFrame) -> DataFrame:
    """The seven columns the punctuality questions read."""
    return wide.select(*CURATED_COLUMNS)


def build_curated(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw movements and lookup through all three layers to the curated fact."""
    return curated_fact(wide_fact(staged_movements(raw), staged_companies(lookup)))


def _london(c: str) -> str:
    return f"timezone('Europe/London', {c})"


_STAGED_SELECT = ", ".join(
    f"{_london(c)} AS {staged_name(c)}" if c in TIME_COLUMNS else c for c in MOVEMENT_COLUMNS
)

# DuckDB statements over the stored tables that state what the model layers return.
STAGED_MOVEMENTS_SQL = f"SELECT {_STAGED_SELECT} FROM movements"

STAGED_COMPANIES_SQL = "SELECT toc_id, company_name FROM operating_companies"

WIDE_FACT_SQL = f"""
WITH s AS ({STAGED_MOVEMENTS_SQL})
SELECT {", ".join("c.company_name" if c == "company_name" else f"s.{c}" for c in WIDE_COLUMNS)}
FROM s LEFT JOIN operating_companies c ON s.toc_id = c.toc_id
"""

CURATED_FACT_SQL = f"""
WITH w AS ({WIDE_FACT_SQL})
SELECT {", ".join(CURATED_COLUMNS)} FROM w
"""
