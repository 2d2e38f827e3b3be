"""The stages on a small corpus with one case for each of them."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

TEXT = " ".join(f"Word{i} follows word{i + 1} here." for i in range(30))


def test_each_stage_takes_effect(spark, documents):
    other = TEXT.replace("follows", "precedes")
    # The credential is made up.
    rows = [(1, TEXT), (2, TEXT + " end."), (2, TEXT + " end."), (3, "too short"), (4, None), (5, f"{other}\npassword = abcdef123"), (5, f"{other}\npassword = abcdef123"), (None, TEXT)]
    docs = documents(rows).withColumns({"n_chars": F.length("text").cast("long"), "count": F.lit(1), "dropped_id": F.lit(None).cast("int")})
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.dtypes == docs.dtypes
        docs = kept.checkpoint()
        sizes.append(docs.count())
    assert sizes == [6, 3, 3]
    by_id = {r.doc_id: r for r in docs.collect()}
    assert by_id.keys() == {None, 1, 5}
    assert by_id[5].text == f"{other}\npassword = [SECRET]" and by_id[5].n_chars == len(by_id[5].text)
    places = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in places} == {None, 1, 5}


def test_run_on_sample_tables(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    assert 0 < packed.select("doc_id").distinct().count() < documents.count()
