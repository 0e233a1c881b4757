"""The pipeline from documents to token ids, whole and stage by stage, on usual, odd and empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline

TABLES = os.environ["TEST_DATA_DIR"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_stage_works_on_what_the_one_before_kept(spark, scale, scratch_dir):
    folder = os.path.join(TABLES, scale)
    first = docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, docs, folder).write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        assert docs.join(before, "doc_id", "left_anti").where("doc_id is not null").count() == 0
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == first.columns
            sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3]
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = {r.doc_id: r.text or "" for r in before.collect()}
    assert all(r.ids == library.encode(text[r.doc_id]) for r in docs.collect())


def test_an_empty_table_stays_empty(spark, scratch_dir):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{TABLES}/sf0.001/{name}.parquet").where(F.lit(False)).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
