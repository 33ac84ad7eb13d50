"""The corpus pipeline keeps columns and applies each stage's decision."""

from __future__ import annotations

import corpus_pipeline


def test_stages_filter_mix_and_shard(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    out = corpus_pipeline.run(spark, odd)
    assert out.columns == [*docs.columns, "shard"]
    assert out.where("text is null or not text rlike '[A-Za-z]'").count() == 0
    assert out.select("shard").distinct().count() == 8
    assert out.select("doc_id").distinct().count() < docs.select("doc_id").distinct().count()
