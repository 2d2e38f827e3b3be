"""Describe tables column by column: type, gaps, distinct values and the most frequent value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.schema import COMPANY_SCHEMA, MOVEMENT_SCHEMA

def _as_text(column: Column, kind: T.DataType) -> Column:
    """A value as text: times in UTC with all six decimals, other types as Spark writes them."""
    if isinstance(kind, T.TimestampType):
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return column.cast("string")


def _order(column: Column, kind: T.DataType) -> Column:
    """Text that sorts as the values do; null where the value's own text does."""
    if isinstance(kind, T.LongType):
        # Shifted by 2**63, no bigint is negative.
        shifted = column.cast("decimal(20,0)") + F.lit("9223372036854775808").cast("decimal(20,0)")
        return F.lpad(shifted.cast("decimal(20,0)").cast("string"), 20, "0")
    return F.lit(None).cast("string")


def describe_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: nulls, blanks, distinct values, and the value in the most rows (ties: the smallest).

    The table is read once. Every row gives one (column, value) per column, and equal ones are counted inside each task before they
    are shuffled. The session time zone is to be UTC.
    """
    cells = [
        F.struct(F.lit(k).alias("position"), _as_text(F.col(f.name), f.dataType).alias("value"), _order(F.col(f.name), f.dataType).alias("order"))
        for k, f in enumerate(table.schema.fields, start=1)
    ]
    values = table.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell.position", "cell.value", "cell.order").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    text = F.col("position").isin([k for k, f in enumerate(table.schema.fields, start=1) if isinstance(f.dataType, T.StringType)])
    blank = known & text & (F.trim("value") == "")
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("less"), F.coalesce("order", "value").alias("order"), "value"))).alias("top")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    found = values.groupBy("position").agg(total(~known).alias("nulls"), total(blank).alias("blanks"), F.count_if(known).alias("distinct_values"), top)
    columns = [(k, f.name, f.dataType.simpleString()) for k, f in enumerate(table.schema.fields, start=1)]
    named = table.sparkSession.createDataFrame(columns, "position int, column_name string, data_type string")
    number = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return named.join(found, "position", "left").select(
        F.lit(name).alias("table_name"),
        "column_name",
        "position",
        "data_type",
        *(number(F.col(c)).alias(c) for c in ("nulls", "blanks", "distinct_values")),
        F.col("top.value").alias("top_value"),
        number(-F.col("top.less")).alias("top_count"),
    )


def _column_sql(table: str, position: int, field: T.StructField) -> str:
    c, kind = field.name, field.dataType.simpleString()
    value = f"strftime(timezone('UTC', {c}), '%Y-%m-%d %H:%M:%S.%f')" if kind == "timestamp" else f"CAST({c} AS VARCHAR)"
    blank = f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if kind == "string" else "0"
    top = f"(SELECT {{}} FROM (SELECT {c}, count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY n DESC, {c} LIMIT 1))"
    return (
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {position} AS position, '{kind}' AS data_type, count(*) - count({c}) AS nulls,"
        f" {blank} AS blanks, count(DISTINCT {c}) AS distinct_values, {top.format(value)} AS top_value, coalesce({top.format('n')}, 0) AS top_count FROM {table}"
    )


# DuckDB statement for the columns of the two stored tables.
WAREHOUSE_CATALOG_SQL = "\nUNION ALL\n".join(
    _column_sql(table, k, field)
    for table, schema in (("movements", MOVEMENT_SCHEMA), ("operating_companies", COMPANY_SCHEMA))
    for k, field in enumerate(schema.fields, start=1)
)
