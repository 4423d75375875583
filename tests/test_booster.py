"""Histogram boosting: tree-table law, storage, continuation, weights, penalties, categories."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from lendscope.models import booster as B
from lendscope.models.histograms import spread
from lendscope.operators import metrics as M


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows with a planted signal in x1 and the category, noise in x2, and missing values.
    rng = random.Random(5)
    rows = []
    for i in range(600):
        x1 = rng.gauss(0, 1)
        x2 = rng.gauss(0, 1) if rng.random() > 0.1 else None
        cat = rng.choice(["a", "b", "c"])
        logit = 1.5 * x1 + (1.0 if cat == "a" else -0.5) + rng.gauss(0, 0.5)
        y = 1 if logit > 0 else 0
        rows.append((i, x1 if rng.random() > 0.05 else None, x2, cat, y, 2.0 if i % 2 else 1.0))
    df = spark.createDataFrame(rows, "uid long, x1 double, x2 double, cat string, label int, w double")
    return df.persist()


PARAMS = B.BoostParams(rounds=6, depth=3, rate=0.3, bins=16, min_rows=5, l2=1.0)


def _route(rows_by_tree, x):
    total = 0.0
    for nodes in rows_by_tree.values():
        node = 0
        while nodes[node]["leaf_value"] is None:
            n = nodes[node]
            v = x.get(n["feature"])
            if v is None:
                left = n["missing_left"]
            else:
                left = v < n["split_value"]
            node = n["left"] if left else n["right"]
        total += nodes[node]["leaf_value"]
    return total


def test_tree_table_sums_to_margin(spark, planted):
    model = B.train(planted, ["x1", "x2"], PARAMS)
    table = model.tree_table(spark).collect()
    trees = {}
    for r in table:
        trees.setdefault(r["tree"], {})[r["node"]] = r.asDict()
    scored = model.transform(planted, margin_col="m").collect()
    for r in scored[:200]:
        assert _route(trees, {"x1": r["x1"], "x2": r["x2"]}) == pytest.approx(r["m"], abs=1e-9)


def test_learns_planted_signal(spark, planted):
    model = B.train(planted, ["x1", "x2"], PARAMS)
    auc = M.auc_gini(model.transform(planted), "y_predict", "label").collect()[0]["auc"]
    assert auc > 0.8


def test_save_load_identical(spark, planted, tmp_path):
    model = B.train(planted, ["x1", "x2"], PARAMS)
    model.save(spark, str(tmp_path / "m"))
    loaded = B.BoostedModel.load(spark, str(tmp_path / "m"))
    a = {r["uid"]: r["y_predict"] for r in model.transform(planted).collect()}
    b = {r["uid"]: r["y_predict"] for r in loaded.transform(planted).collect()}
    assert a == b


def test_continued_training_keeps_stored_trees(spark, planted):
    first = B.train(planted, ["x1", "x2"], B.BoostParams(rounds=3, depth=2, rate=0.3, bins=16))
    more = B.train(planted, ["x1", "x2"], B.BoostParams(rounds=3, depth=2, rate=0.3, bins=16), init_model=first)
    assert len(more.trees[0]) == 6
    assert [t.leaf for t in more.trees[0][:3]] == [t.leaf for t in first.trees[0]]
    loss = lambda m: M.binary_losses(m.transform(planted), "y_predict", "label").collect()[0]["logloss"]
    assert loss(more) <= loss(first)


def test_doubling_weights_changes_nothing(spark, planted):
    p = B.BoostParams(rounds=3, depth=2, rate=0.3, bins=16)
    a = B.train(planted, ["x1", "x2"], p, weight_col="w")
    b = B.train(planted.withColumn("w", F.col("w") * 2), ["x1", "x2"], p, weight_col="w")
    pa = {r["uid"]: r["y_predict"] for r in a.transform(planted).collect()}
    pb = {r["uid"]: r["y_predict"] for r in b.transform(planted).collect()}
    assert max(abs(pa[k] - pb[k]) for k in pa) < 1e-6


def test_huge_l2_stays_at_base_rate(spark, planted):
    model = B.train(planted, ["x1", "x2"], B.BoostParams(rounds=3, depth=2, rate=0.3, bins=16, l2=1e6))
    rate = planted.agg(F.avg("label")).collect()[0][0]
    preds = [r["y_predict"] for r in model.transform(planted).collect()]
    assert max(abs(p - rate) for p in preds) < 0.01


def test_categorical_splits(spark, planted):
    model = B.train(planted, ["cat"], B.BoostParams(rounds=2, depth=1, rate=1.0, bins=16), categorical=["cat"])
    table = model.tree_table(spark).filter(F.col("feature") == "cat").collect()
    assert table and table[0]["left_categories"] is not None


def test_tasks_train_independent_models(spark, planted):
    params = [B.BoostParams(rounds=2, depth=1, rate=0.5, bins=16), B.BoostParams(rounds=2, depth=2, rate=0.5, bins=16)]
    tagged = planted.withColumn("t", F.explode(F.array(F.lit(0), F.lit(1))))
    both = B.train(tagged, ["x1", "x2"], params, task_col="t")
    single = B.train(planted, ["x1", "x2"], params[1], binning=both.binning)
    assert [t.feature for t in both.trees[1]] == [t.feature for t in single.trees[0]]
    assert math.isclose(both.base[1], single.base[0])


def test_custom_objective_matches_builtin(spark, planted):
    def logistic(margin, label):
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
        return p - label, p * (F.lit(1.0) - p)

    p = B.BoostParams(rounds=3, depth=2, rate=0.3, bins=16)
    built_in = B.train(planted, ["x1", "x2"], p)
    custom = B.train(planted, ["x1", "x2"], B.BoostParams(rounds=3, depth=2, rate=0.3, bins=16, objective="custom"),
                     objective=logistic)
    assert custom.base[0] == pytest.approx(built_in.base[0], abs=1e-9)
    a = {r["uid"]: r["y_predict"] for r in built_in.transform(planted).collect()}
    b = {r["uid"]: 1 / (1 + math.exp(-r["y_predict"])) for r in custom.transform(planted).collect()}
    assert max(abs(a[k] - b[k]) for k in a) < 1e-6


def test_margins_follow_dropped_and_written_trees(spark, planted):
    params = B.BoostParams(rounds=9, depth=2, rate=0.5, bins=16, drop_rate=0.5, row_fraction=0.7)
    model = B.train(planted, ["x1", "x2"], params, eval_every_round=True, checkpoint_every=3)
    loss = M.binary_losses(model.transform(planted), "y_predict", "label").collect()[0]["logloss"]
    assert model.history[-1]["train_0"] == pytest.approx(loss, abs=1e-9)
    assert len({round(max(t.leaf.values()) / max(t.raw_leaf.values()), 6) for t in model.trees[0]}) > 1


def test_rows_of_one_partition_are_dealt_over_the_cores(spark):
    rows = spark.range(100_000).coalesce(1)
    assert spread(rows, 100_000, "id").rdd.getNumPartitions() == min(5, spark.sparkContext.defaultParallelism)
    assert spread(rows, 100, "id").rdd.getNumPartitions() == 1


def test_a_level_is_one_stage(spark, planted):
    def stages(rounds):
        context, group = spark.sparkContext, f"boosting-{rounds}"
        context.setJobGroup(group, "")
        B.train(planted, ["x1", "x2"], B.BoostParams(rounds=rounds, depth=2, bins=16, l2=1.0), checkpoint_every=0)
        context.setLocalProperty("spark.jobGroup.id", None)
        found = context.statusTracker()
        each = [found.getStageInfo(stage) for job in found.getJobIdsForGroup(group) for stage in found.getJobInfo(job).stageIds]
        return sum(stage is not None and stage.numCompletedTasks > 0 for stage in each)

    assert stages(5) - stages(2) == 3 * 2
