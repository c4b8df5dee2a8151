"""The corpus pipeline over the smallest tables: what each stage keeps and drops."""

from __future__ import annotations

from conftest import data_folder

import corpus_pipeline


def test_stages(spark):
    folder = data_folder("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) == docs.count()
        assert name in ("toxicity", "near duplicates") or left == ids
        ids = left
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    rows = packed.collect()
    assert {r.doc_id for r in rows} == ids
    assert all(len(r.ids) == 4 * r.length for r in rows)
