"""The pipeline's stages on the smallest tables and on a table with odd rows."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns[: len(docs.columns)] == docs.columns
    assert 0 < result.count() < docs.count()
