"""Parse landed day CSV objects, stored one file body per row, entirely in Spark SQL.

A body is split into text lines; a running count of double quotes per file
tells where records end (a record ends on a line where the count is even), so
a newline inside a quoted field does not start a record. Single-line records,
almost all of them, pass straight through; only records spanning lines are
regrouped. Fields are tokenised by ``from_csv`` (doubled quotes, embedded
commas and newlines, spaces kept) and bound to the 29 movement columns by
position. Each record is then validated and typed with native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.functions.time import utc_day
from railpulse.schema import MOVEMENT_COLUMNS, MOVEMENT_SCHEMA

N_FIELDS = len(MOVEMENT_COLUMNS)

# A time field as the extract writes it: UTC with an explicit offset, optional microseconds.
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{6})?\+00:00$"
INTEGER_TEXT = r"^[+-]?\d+$"

# Reasons a record is bad, in the order they are tested.
REASONS = ("field_count", "bad_boolean", "bad_integer", "bad_timestamp", "wrong_day")

_RAW_SCHEMA = ", ".join(f"`{c}` string" for c in MOVEMENT_COLUMNS)
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def body_lines(landed: DataFrame) -> DataFrame:
    """(object_key, ds, line_no, line): the text lines of each body; a final line end adds none.

    Bodies are hash-partitioned by file first, so bodies are split in parallel
    and every later window and per-chunk aggregate keyed by file needs no
    shuffle of the (larger) exploded lines.
    """
    parts = landed.repartition("object_key").select("object_key", "ds", F.split("body", "\n").alias("__parts"))
    # The empty piece after a final line end is not a line.
    trimmed = parts.select(
        "object_key",
        "ds",
        F.when(F.element_at("__parts", -1) == "", F.slice("__parts", 1, F.size("__parts") - 1))
        .otherwise(F.col("__parts"))
        .alias("__parts"),
    )
    return trimmed.select("object_key", "ds", F.posexplode("__parts").alias("line_no", "line"))


def line_counts(landed: DataFrame) -> DataFrame:
    """(object_key, lines): text lines of each body, header included; CRLF is one break."""
    n = F.size(F.split("body", "\n")) - F.when(F.col("body").endswith("\n"), 1).otherwise(0)
    return landed.select("object_key", F.when(F.length("body") == 0, 0).otherwise(n).cast("long").alias("lines"))


def has_records(body: Column) -> Column:
    """Whether anything follows the header record, which ends at the first line end outside quotes."""
    return body.rlike(r'(?s)^(?:[^"\n]++|"[^"]*")*+\n.')


# Lines per chunk of a body for the running quote count; bounds each window group.
CHUNK_LINES = 50_000


def records(landed: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """(object_key, ds, record_no, text): CSV records after the header, line ends removed.

    ``record_no`` is 1-based after the header record. A record ends on a line
    where the file's running count of quotes is even. The running count is a
    two-level prefix sum: one window per chunk of ``chunk_lines`` lines counts
    quotes, and lines with an even and with an odd local count, up to each
    line; a small per-chunk table, broadcast back, then gives every chunk its
    quote offset and the number of record ends before it. Bodies are
    partitioned by file once, so the windows, the per-chunk totals and the
    gathering of each record's lines all run without shuffling lines.
    """
    lines = (
        body_lines(landed)
        .withColumn("q", F.length("line") - F.length(F.regexp_replace("line", '"', "")))
        .withColumn("chunk", F.floor(F.col("line_no") / chunk_lines))
    )
    w = Window.partitionBy("object_key", "chunk").orderBy("line_no")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = lines.withColumn("__lc", F.sum("q").over(upto)).withColumn("__pos", F.row_number().over(w))
    even_local = ((F.col("__lc") % 2) == 0).cast("int")
    local = local.withColumn("__even_before", F.sum(even_local).over(upto) - even_local)
    per_chunk = local.groupBy("object_key", "chunk").agg(
        F.sum("q").alias("__cq"), F.sum(even_local).alias("__ne"), F.count(F.lit(1)).alias("__nl")
    )
    before = Window.partitionBy("object_key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    with_q0 = per_chunk.withColumn("__q0", F.coalesce(F.sum("__cq").over(before), F.lit(0)))
    ends = F.when(F.col("__q0") % 2 == 0, F.col("__ne")).otherwise(F.col("__nl") - F.col("__ne"))
    offsets = with_q0.withColumn("__ends", ends).select(
        "object_key", "chunk", "__q0", F.coalesce(F.sum("__ends").over(before), F.lit(0)).alias("__e0")
    )
    marked = local.join(offsets, ["object_key", "chunk"])
    even_q0 = F.col("__q0") % 2 == 0
    ends_before = F.when(even_q0, F.col("__even_before")).otherwise(F.col("__pos") - 1 - F.col("__even_before"))
    marked = marked.select("object_key", "ds", "line_no", "line", (F.col("__e0") + ends_before).alias("record_no"))
    # Rows are already partitioned by file, so gathering each record's lines needs no shuffle.
    gathered = marked.groupBy("object_key", "ds", "record_no").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__parts")
    )
    text = F.array_join(F.transform("__parts", lambda p: p["line"]), "\n")
    out = gathered.where(F.col("record_no") >= 1).select("object_key", "ds", "record_no", text.alias("text"))
    return out.withColumn("text", F.regexp_replace("text", "\r$", "")).withColumn("record_no", F.col("record_no").cast("long"))


def field_count(text: Column) -> Column:
    """Number of comma-separated fields, commas inside quoted sections not counting."""
    unquoted = F.regexp_replace(text, '"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def _bad_boolean(c: str) -> Column:
    v = F.col(f"f.{c}")
    return v.isNotNull() & ~F.lower(v).isin("true", "false")


def _instant(v: Column) -> Column:
    """The instant a time field states; null for one that doesn't exist, such as 31 September."""
    return F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))


def _bad_time(c: str) -> Column:
    v = F.col(f"f.{c}")
    return v.isNotNull() & (~v.rlike(TIME_TEXT) | _instant(v).isNull())


def _typed(c: str, dtype: T.DataType) -> Column:
    v = F.col(f"f.{c}")
    if isinstance(dtype, T.BooleanType):
        return (F.lower(v) == "true").alias(c)
    # Bad text becomes null here; the record is rejected by its reason instead.
    if isinstance(dtype, T.LongType):
        return v.try_cast("long").alias(c)
    if isinstance(dtype, T.TimestampType):
        return _instant(v).alias(c)
    return v.alias(c)


def parse_records(landed: DataFrame) -> DataFrame:
    """Every record after the header: object_key, ds, record_no, text, reason (null when good), 29 typed columns."""
    recs = records(landed).withColumn("__n", field_count(F.col("text")))
    parsed = recs.withColumn("f", F.from_csv(F.col("text"), _RAW_SCHEMA, _CSV_OPTIONS))
    bool_cols = [f.name for f in MOVEMENT_SCHEMA.fields if isinstance(f.dataType, T.BooleanType)]
    time_cols = [f.name for f in MOVEMENT_SCHEMA.fields if isinstance(f.dataType, T.TimestampType)]
    bad_bool = F.lit(False)
    for c in bool_cols:
        bad_bool = bad_bool | _bad_boolean(c)
    bad_time = F.lit(False)
    for c in time_cols:
        bad_time = bad_time | _bad_time(c)
    tv = F.col("f.timetable_variation")
    bad_int = tv.isNotNull() & (~tv.rlike(INTEGER_TEXT) | tv.try_cast("long").isNull())
    typed = [_typed(f.name, f.dataType) for f in MOVEMENT_SCHEMA.fields]
    out = parsed.select("object_key", "ds", "record_no", "text", "__n", bad_bool.alias("__bb"), bad_int.alias("__bi"), bad_time.alias("__bt"), *typed)
    wrong_day = F.coalesce(utc_day("actual_timestamp") != F.col("ds"), F.lit(False))
    reason = (
        F.when(F.col("__n") != N_FIELDS, "field_count")
        .when(F.col("__bb"), "bad_boolean")
        .when(F.col("__bi"), "bad_integer")
        .when(F.col("__bt"), "bad_timestamp")
        .when(wrong_day, "wrong_day")
    )
    return out.withColumn("reason", reason).drop("__n", "__bb", "__bi", "__bt")


def record_counts(landed: DataFrame) -> DataFrame:
    """(object_key, ds, records, lines): records after the header and raw text lines per file."""
    recs = records(landed).groupBy("object_key").agg(F.count(F.lit(1)).alias("records"))
    return (
        landed.select("object_key", "ds", "body")
        .join(recs, "object_key", "left")
        .select("object_key", "ds", F.coalesce("records", F.lit(0)).cast("long").alias("records"), "body")
        .join(line_counts(landed), "object_key")
        .select("object_key", "ds", "records", "lines")
    )


def strict_load(landed: DataFrame, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected files): a file with any bad record is rejected whole.

    Accepted rows carry object_key, ds and the 29 typed columns; header-only
    files are accepted and give no rows. Rejected files carry object_key, ds,
    bad_records and reason, the first bad record's reason. ``parsed`` may pass
    in records already parsed from ``landed``.
    """
    parsed = parse_records(landed) if parsed is None else parsed
    bad = parsed.where(F.col("reason").isNotNull())
    rejected = bad.groupBy("object_key", "ds").agg(
        F.count(F.lit(1)).alias("bad_records"), F.min(F.struct("record_no", "reason")).alias("__first")
    ).select("object_key", "ds", "bad_records", F.col("__first.reason").alias("reason"))
    accepted = parsed.join(rejected.select("object_key"), "object_key", "left_anti")
    return accepted.select("object_key", "ds", *MOVEMENT_COLUMNS), rejected


def quarantine_split(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed rows with object_key and ds, bad records with object_key, record_no, reason and text)."""
    parsed = parse_records(landed)
    good = parsed.where(F.col("reason").isNull()).select("object_key", "ds", *MOVEMENT_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select("object_key", "record_no", "reason", F.col("text").alias("raw_text"))
    return good, bad
