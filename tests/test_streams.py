"""Streams over tables that are one file or a folder of files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendscope.models.booster import BoostParams, train
from lendscope.sources.tables import LENDING_FEATURES, read_table
from lendscope.streaming.jobs import stream_score_bands, stream_scores


@pytest.fixture
def folder_table(spark, small_dir, tmp_path):
    path = str(tmp_path / "applications.parquet")
    read_table(spark, small_dir, "applications").repartition(3).write.parquet(path)
    return path


def test_score_bands_of_a_table_in_several_files(spark, small_dir, folder_table, tmp_path):
    bands = stream_score_bands(spark, folder_table, str(tmp_path / "bands"), str(tmp_path / "progress"))
    single = stream_score_bands(spark, f"{small_dir}/applications.parquet", str(tmp_path / "single"), str(tmp_path / "progress1"))
    assert bands.collect() == single.collect()
    assert bands.agg(F.sum("cnt_total")).first()[0] > 0


def test_scores_of_a_table_in_several_files(spark, small_dir, folder_table, tmp_path):
    apps = read_table(spark, small_dir, "applications")
    model = train(apps, LENDING_FEATURES[:3], BoostParams(rounds=2, depth=2))
    scores = stream_scores(spark, folder_table, model, str(tmp_path / "scores"), str(tmp_path / "progress"))
    want = model.transform(apps).select("uid", "apply_date", "y_predict")
    assert sorted(scores.collect()) == sorted(want.collect())
