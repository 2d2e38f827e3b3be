"""Readers for the stored tables.

Each reader selects its columns by name in the declared order, so a file
written with another column order cannot shift values. Catalyst prunes the
columns a query does not use down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railpulse.schema import LANDED_FILE_COLUMNS, LOAD_RUN_COLUMNS, MOVEMENT_COLUMNS


#: Stored reports are small; as rows in memory they take some 15 times as much.
REPORT_SPLIT = "16m"


def read_in_small_tasks(spark: SparkSession) -> None:
    """Let a task read so few reports that it can sort or group them all in memory, without spilling them to disk."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", REPORT_SPLIT)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that a job keeps at ``path``; one not written yet has no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw movement reports, 29 columns in source order."""
    read_in_small_tasks(spark)
    return spark.read.parquet(table_path(tables_dir, "movements")).select(*MOVEMENT_COLUMNS)


def read_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operating company lookup (toc_id, company_name)."""
    return spark.read.parquet(table_path(tables_dir, "operating_companies")).select("toc_id", "company_name")


def read_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day CSV objects as landed in the lake: key, day, landing time and body text."""
    return spark.read.parquet(table_path(tables_dir, "landed_files")).select(*LANDED_FILE_COLUMNS)


def read_load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of load attempts."""
    return spark.read.parquet(table_path(tables_dir, "load_runs")).select(*LOAD_RUN_COLUMNS)
