"""The stages one after another on a small corpus."""

from __future__ import annotations

import corpus_pipeline
from canopy.workspace import materialize
from tests.llm.rows import corpus, edited, prose


def test_stages_take_effect(spark, tmp_path):
    base = prose(21, 300)
    texts = [base, edited(base, 1, 0.005), "too short", "spam again " * 50, prose(22, 200) + " me@home.example.org", None, prose(23, 5000)]
    corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, materialize(stage(spark, docs, str(tmp_path)), f"{tmp_path}/stage-{len(kept)}")
        if stage is not corpus_pipeline.packing:
            assert docs.columns == columns
        if stage is corpus_pipeline.personal_data:
            assert docs.where("doc_id = 4").first().text.endswith(" <EMAIL>")
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [{0, 1, 4, 6}, {0, 1, 4, 6}, {0, 4, 6}, {0, 4, 6}, {0, 4, 6}]
