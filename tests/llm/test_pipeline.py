"""The stages of the corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline
from batchlens.session import fresh_dir


def test_stages_keep_columns_and_shrink(spark, odd_tables):
    docs, folder = spark.read.parquet(f"{odd_tables}/documents.parquet"), fresh_dir(spark, "stages")
    columns, rows = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd_tables).write.parquet(f"{folder}/{i}")
        if i < len(corpus_pipeline.STAGES) - 1:
            docs = spark.read.parquet(f"{folder}/{i}")
            assert docs.columns == columns
            rows.append(docs.count())
    assert rows == sorted(rows, reverse=True) and rows[-1] > 0.7 * rows[0]
    packed = spark.read.parquet(f"{folder}/{len(corpus_pipeline.STAGES) - 1}")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
