"""Prepare a corpus for training: clean, deduplicate, redact and pack its documents.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result as Parquet in the cluster's shared folder and reads it again, so
a lost executor repeats at most one stage.

Nulls and odd rows: documents with a null or empty text are too short for the
quality rules and go. Rows that repeat a doc_id with the same text count as one
document; other columns may be null and pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.config import prepare_session, work_dir
from railpulse.llm import near_duplicates, packing, quality, secret_scan


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text, and n_chars where the table has it."""
    counted = {"n_chars": F.char_length(text).cast("long")} if "n_chars" in docs.columns else {}
    return docs.withColumns({"text": text, **counted})


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menu, boilerplate and noise lines; drop documents that the quality rules reject."""
    # Spark pushes a plain filter below the measures and then takes them anew for every word; one on a
    # running number stays where it is.
    number = F.when(F.col("quality.kept"), F.monotonically_increasing_id())
    judged = quality.judge_documents(docs).withColumn("quality", F.col("quality").withField("number", number))
    judged = judged.where("quality.number IS NOT NULL")
    return _with_text(judged, F.col("quality.cleaned_text")).select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of every near-duplicate class."""
    return near_duplicates.keep_one_per_class(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return _with_text(secret_scan.redact_documents(docs), F.col("text")).select(*(F.col(f"`{c}`") for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    prepare_session(spark)
    root = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
