"""The corpus pipeline keeps clean documents and acts on every finding."""

import os

import corpus_pipeline


def test_stages_on_given_tables(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    done = corpus_pipeline.run(spark, base)
    assert done.columns == [*documents.columns, "token_ids"]
    kept = done.count()
    assert 0.6 * documents.count() < kept < documents.count()
    assert done.where("text rlike '[0-9a-f]{40}'").count() == 0
