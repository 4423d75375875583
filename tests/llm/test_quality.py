"""The quality model on held-out labels and odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from lendscope.llm.quality import FEATURES, document_quality, fit_additive_model, learn_quality, with_quality


def ranked_right(scores, labels):
    """Share of (1, 0) pairs in the right order, ties counting half."""
    ones, zeros = scores[labels == 1], scores[labels == 0]
    return ((ones[:, None] > zeros).mean() + (ones[:, None] >= zeros).mean()) / 2


def test_pairs_learn_what_single_features_cannot():
    draw = np.random.default_rng(1)
    features = draw.random((4000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    model = fit_additive_model(features[:3000], labels[:3000])
    assert (1, 0) in model.pairs and ranked_right(model.score(features[3000:]), labels[3000:]) > 0.97


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    got = document_quality(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert ranked_right(got["score"].to_numpy(), got["quality"].to_numpy()) > 0.95
    assert (got["predicted"] == got["quality"]).mean() > 0.95


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, score string"
    rows = spark.createDataFrame([(None, None, "a"), (1, "", "b"), (1, "", "b"), (2, "fine words " * 60_000, None), (3, "\n", "c")], schema)
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (None, 1), (3, None)], "doc_id bigint, quality int")
    got = with_quality(rows, learn_quality(rows, labels))
    assert got.columns == ["doc_id", "text", "score", "quality_score"]
    assert all(0 <= r["quality_score"] <= 1 for r in got.collect()) and got.count() == 5
    untaught = learn_quality(rows, labels.where(F.lit(False)))
    assert {r["quality_score"] for r in with_quality(rows, untaught).collect()} == {0.5}
    assert with_quality(rows.where(F.lit(False)), untaught).count() == 0 and len(untaught.edges) == len(FEATURES)
