import os

import pytest

import corpus_pipeline
from tests.llm.samples import ODD, documents


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_columns_and_pack_what_is_left(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.count() > 0
        docs = corpus_pipeline.stored(kept, "stage")
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_filters_accept_odd_rows(spark):
    docs = documents(spark, ODD)
    for stage in (corpus_pipeline.keep_one_copy, corpus_pipeline.keep_one_version, corpus_pipeline.mix):
        assert stage(spark, docs, "").columns == docs.columns
