"""The corpus pipeline on test documents and on odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_good_documents(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    before = spark.read.parquet(f"{folder}/documents.parquet")
    after = corpus_pipeline.run(spark, folder)
    assert after.columns[:len(before.columns)] == before.columns
    left = {r[0] for r in after.select("doc_id").collect()}
    assert left <= {r[0] for r in before.select("doc_id").collect()}
    assert len(left) > before.select("doc_id").distinct().count() / 2


def test_one_of_repeated_rows_stays(spark):
    words = " ".join(f"word{i}" for i in range(40))
    rows = [(1, words), (1, words), (1, words), (2, words), (3, "something else"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, words), *rows[4:]], key=str)


def test_no_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
