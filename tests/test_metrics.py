"""Metric rules on small hand-checked score sets."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lendscope.operators import metrics as M
from lendscope.operators.splits import reject_sample

T_SET = [(0.0, 0), (0.125, 0), (0.25, 1), (0.5, 0), (0.5, 1), (0.625, 0), (0.75, 1), (1.0, 1)]


@pytest.fixture()
def tset(spark):
    return spark.createDataFrame([(i, s, y) for i, (s, y) in enumerate(T_SET)], "uid long, score double, label int")


def test_ks_grid_point_and_threshold(tset):
    r = M.ks_grid(tset).collect()[0]
    assert r["ks"] == pytest.approx(0.5)
    assert r["point"] == 7
    assert r["threshold"] == pytest.approx(1 / 7, abs=1e-6)


def test_ks_grid_is_below_exact_ks(spark):
    df = spark.createDataFrame([(0.0, 0), (0.5, 0), (0.505, 1), (1.0, 1)], "score double, label int")
    r = M.ks_grid(df).collect()[0]
    assert r["ks"] == pytest.approx(0.5)
    assert r["threshold"] == pytest.approx(1 / 49)
    exact = max(abs(x["gap"]) for x in M.ks_curve(df).collect())
    assert exact == pytest.approx(1.0)


def test_ks_grid_constant_scores(spark):
    df = spark.createDataFrame([(0.3, 0), (0.3, 1), (0.3, 1)], "score double, label int")
    r = M.ks_grid(df).collect()[0]
    assert (r["ks"], r["threshold"], r["point"]) == (0.0, 0.0, 0)


def test_ks_at_threshold_strict(tset):
    assert M.ks_at_threshold(tset, 0.5).collect()[0]["ks"] == pytest.approx(0.25)


def test_auc_variants(tset):
    assert M.auc_ordinal(tset, ["uid"]).collect()[0]["auc"] == pytest.approx(0.8125)
    r = M.auc_gini(tset).collect()[0]
    assert r["auc"] == pytest.approx(0.78125)
    assert r["gini"] == pytest.approx(0.5625)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "score double, label int")
    assert M.auc_gini(df).collect()[0]["auc"] is None


def test_roc_area_equals_auc(tset):
    area = M.roc_area(tset).collect()[0]["area"]
    assert area == pytest.approx(0.78125)
    assert M.roc_curve(tset).count() == len({s for s, _ in T_SET}) + 1


def test_roc_steps_end_at_origin(tset):
    rows = sorted(M.roc_steps(tset, ["uid"]).collect(), key=lambda r: r["idx"])
    assert (rows[-1]["fpr"], rows[-1]["tpr"]) == (0.0, 0.0)


def test_classification_report(tset):
    rows = {r["class"]: r for r in M.classification_report(tset, 0.5).collect()}
    assert rows["1"]["precision"] == pytest.approx(0.6)
    assert rows["1"]["recall"] == pytest.approx(0.75)
    assert rows["weighted avg"]["support"] == 8


def test_score_distribution_drops_top_band(tset):
    rows = M.score_distribution(tset).collect()
    assert len(rows) == 99
    assert sum(r["cnt_total"] for r in rows) == 7
    assert sum(r["pos_cent"] for r in rows) == pytest.approx(0.75)
    # 0.35 and 0.70 are compared against the double edges k * 0.01
    assert rows[35]["score_arange"] == "0.35 - 0.36"


def test_binary_losses(tset):
    r = M.binary_losses(tset).collect()[0]
    p = [min(max(s, 1e-15), 1 - 1e-15) for s, _ in T_SET]
    want = sum(-(y * math.log(q) + (1 - y) * math.log(1 - q)) for q, (_, y) in zip(p, T_SET)) / len(T_SET)
    assert r["logloss"] == pytest.approx(want)


def test_reject_sampling_rule(spark):
    # Ids 1..10 with scores 1.0 down to 0.1: cut-off 0.4, low-score ids 8, 9, 10, at most 2 others.
    df = spark.createDataFrame([(i, 1.1 - i / 10.0, i) for i in range(1, 11)], "uid long, score double, o int")
    df = df.withColumn("score", F.round("score", 1))
    kept = reject_sample(df, ["o", "uid"], rows_per_bucket=3).collect()
    low = sorted(r["uid"] for r in kept if r["origin"] == "low_score")
    assert low == [8, 9, 10]
    sampled = [r for r in kept if r["origin"] == "sampled"]
    assert len(sampled) <= 2 and all(r["score"] >= 0.4 for r in sampled)


def test_population_views_fan_out(spark):
    df = spark.createDataFrame([(1, 1, 1, 0.9), (2, 1, 0, 0.2), (3, 0, 0, 0.1)],
                               "uid long, pass_status int, label int, score double")
    got = sorted((r["uid"], r["population"]) for r in M.population_views(df).collect())
    assert got == [(1, "due_overdue"), (1, "due_reject"), (1, "pass_reject"), (2, "due_overdue"),
                   (2, "pass_reject"), (3, "due_reject"), (3, "pass_reject")]
