"""Readers of the corpus tables and the word pattern the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Words are runs of anything but the ASCII blanks: space, tab, line feed, vertical tab,
#: form feed and carriage return.
BLANKS = "\x20\t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The stored table ``name``, all of its columns or those given."""
    table = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return table.select(*columns) if columns else table


def text_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers so many rows at a time, for tables whose rows hold long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
