"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_packs_what_it_keeps(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, folder)
    ids = {i for r in packed.select("ids").collect() for i in r["ids"]}
    assert 0.5 * docs.count() < len(ids) < docs.count()
