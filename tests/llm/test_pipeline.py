"""The corpus pipeline from end to end."""

import pytest

import corpus_pipeline


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    encoded = corpus_pipeline.run(spark, sf0001)
    assert encoded.columns == ["doc_id", "ids"]
    assert 0 < encoded.select("doc_id").distinct().count() < docs.count()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_empty_input(spark, sf0001, stage):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    kept = stage(spark, docs, sf0001)
    assert kept.columns == docs.columns and kept.count() == 0
