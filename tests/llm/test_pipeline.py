"""The corpus pipeline on the smallest tables: every stage keeps what it should."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_remove_copies(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).cache()
        assert left.columns == columns and 0 < left.count() <= docs.count(), name
        docs = left
    assert docs.select("text").distinct().count() == docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
