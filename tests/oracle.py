"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ("movements", "operating_companies", "landed_files", "load_runs")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(tables_dir: str, sql: str) -> Counter:
    con = duck(tables_dir)
    try:
        return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def _exact_part(row):
    return tuple("<float>" if isinstance(x, float) else x for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _pair_floats(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Drop pairs of rows that differ only by float rounding."""
    missing, extra = Counter(missing), Counter(extra)
    for m in list(missing):
        for e in list(extra):
            if missing[m] and extra[e] and _exact_part(m) == _exact_part(e) and all(map(_close, m, e)):
                n = min(missing[m], extra[e])
                missing[m] -= n
                extra[e] -= n
    return +missing, +extra


def assert_same(df, tables_dir: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(tables_dir, sql)
    missing, extra = _pair_floats(want - got, got - want)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
