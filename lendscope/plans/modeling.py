"""Model-training jobs over the lending applications.

Every job here trains histogram boosted trees with :mod:`lendscope.models.booster`
on the lending features (``amount``, ``f001`` .. ``f016``); the decision
columns (``pass_status``, ``hard_rule``) and the logged ``score`` leak the
outcome and are never features.  Splits are in application order
(``apply_date``, ``uid``) unless stated.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import sigmoid
from lendscope.models import booster as B
from lendscope.models.selection import expand_tasks, fit_and_score
from lendscope.models.side_by_side import train_side_by_side
from lendscope.operators import features as X
from lendscope.operators import metrics as M
from lendscope.operators.ordering import ordered_split
from lendscope.operators.splits import hashed_folds
from lendscope.session import path_exists, work_path
from lendscope.sources.exports import parameter_key
from lendscope.sources.tables import LENDING_FEATURES, applications

ORDER = ["apply_date", "uid"]

# The booster settings of the classifier job: 100 rounds of depth-4 trees at rate 0.1,
# 80% row and column sampling, 64 bins and at least 20 rows per leaf.
CLASSIFIER_PARAMS = B.BoostParams(rounds=100, depth=4, rate=0.1, row_fraction=0.8, col_fraction=0.8, bins=64,
                                  min_rows=20, l2=1.0)
# Second-order regularisation of the regularised job: L1 0.1, L2 1.0, minimum hessian 1e-3, 31 leaves.
REGULARIZED_PARAMS = replace(CLASSIFIER_PARAMS, l1=0.1, l2=1.0, min_hessian=1e-3, max_leaves=31)


def approved_holdout(spark: SparkSession, folder: str, cut: float = 0.9) -> DataFrame:
    """Approved applications with ``split`` 'train' (first ``cut`` in time order) or 'test'."""
    apps = applications(spark, folder, F.col("pass_status") == 1)
    return ordered_split(apps, ORDER, (cut,), ("train", "test"))


def approved_three_way(spark: SparkSession, folder: str) -> DataFrame:
    apps = applications(spark, folder, F.col("pass_status") == 1)
    return ordered_split(apps, ORDER)


def _tail_predictions(scored: DataFrame, split: str = "test") -> DataFrame:
    return scored.filter(F.col("split") == split).select(
        "uid", F.col("label").cast("int").alias("y_true"), F.col("y_predict").cast("double"))


def gbt_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees fitted on the first 90% of approved applications; the last 10% scored."""
    frame = approved_holdout(spark, folder)
    _, scored = fit_and_score(frame, LENDING_FEATURES, CLASSIFIER_PARAMS)
    return _tail_predictions(scored)


def regularized_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Second-order boosting with L1/L2 penalties, minimum hessian and a leaf limit."""
    frame = approved_holdout(spark, folder)
    _, scored = fit_and_score(frame, LENDING_FEATURES, REGULARIZED_PARAMS)
    return _tail_predictions(scored)


def dart_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Boosting with tree dropout (rate 0.1, skip 0.5, at most 50 dropped trees per round)."""
    frame = approved_holdout(spark, folder)
    params = replace(REGULARIZED_PARAMS, drop_rate=0.1, skip_drop=0.5, max_drop=50, seed=11)
    _, scored = fit_and_score(frame, LENDING_FEATURES, params)
    return _tail_predictions(scored)


def custom_objective_training(spark: SparkSession, folder: str) -> DataFrame:
    """Boosting driven by a user objective; here the logistic gradient p - y and hessian p(1 - p)."""
    def logistic(margin, label):
        p = sigmoid(margin)
        return p - label, p * (F.lit(1.0) - p)

    frame = approved_holdout(spark, folder)
    params = replace(REGULARIZED_PARAMS, objective="custom")
    _, scored = fit_and_score(frame, LENDING_FEATURES, params, objective=logistic)
    # A user objective yields margins; the probability is their sigmoid.
    return _tail_predictions(scored.withColumn("y_predict", sigmoid(F.col("y_predict"))))


def gbt_regression(spark: SparkSession, folder: str, rounds: int = 60) -> DataFrame:
    """Squared-loss boosted regression of the label on all applications; tail L1, L2 and RMSE."""
    apps = applications(spark, folder)
    frame = ordered_split(apps, ORDER, (0.9,), ("train", "test"))
    params = replace(CLASSIFIER_PARAMS, rounds=rounds, objective="squared")
    _, scored = fit_and_score(frame, LENDING_FEATURES, params)
    return M.regression_errors(scored.filter(F.col("split") == "test"), "y_predict", "label")


def weighted_categorical_model(frame: DataFrame, features: list[str], categorical: list[str],
                               weight_col: str = "weight", rounds: int = 60) -> DataFrame:
    """Fit with row weights and native categorical splits on the first 90% (time order); score the tail.

    ``frame`` carries the weight and category columns; weights are used as
    given (normalised to mean 1 inside the booster).
    """
    split = ordered_split(frame, ORDER, (0.9,), ("train", "test"))
    params = replace(CLASSIFIER_PARAMS, rounds=rounds, row_fraction=1.0, col_fraction=1.0)
    _, scored = fit_and_score(split, features + categorical, params, weight_col=weight_col,
                              categorical=categorical)
    return _tail_predictions(scored)


def early_stopping(spark: SparkSession, folder: str, max_rounds: int = 500, patience: int = 5) -> DataFrame:
    """Per-round train and validation log loss until 5 rounds pass without a new best validation loss."""
    frame = approved_three_way(spark, folder).filter(F.col("split") != "test")
    params = replace(CLASSIFIER_PARAMS, rounds=max_rounds, depth=3, rate=0.2)
    tagged = frame.withColumn("__role", F.when(F.col("split") == "train", "train").otherwise("valid"))
    model = B.train(tagged, LENDING_FEATURES, params, role_col="__role", early_stopping=patience)
    rows = [h for h in model.history if "round" in h]
    best = next((h["best_round"] for h in model.history if "best_round" in h), None)
    out = [(int(h["round"]), float(h.get("train_0", math.nan)), float(h.get("valid_0", math.nan)),
            int(h["round"]) == best) for h in rows]
    return spark.createDataFrame(out, "round int, train_loss double, valid_loss double, best boolean")


def continue_training(spark: SparkSession, folder: str, rounds: int = 10) -> DataFrame:
    """Fit 10 rounds, store the model, add 10 more from its margins; loss and AUC per stage."""
    frame = approved_three_way(spark, folder).filter(F.col("split") != "test")
    tagged = frame.withColumn("__role", F.when(F.col("split") == "train", "train").otherwise("valid"))
    params = replace(CLASSIFIER_PARAMS, rounds=rounds)
    first = B.train(tagged, LENDING_FEATURES, params, role_col="__role")
    path = work_path(spark, "models", "continue_training", unique=True)
    first.save(spark, path)
    stored = B.BoostedModel.load(spark, path)
    second = B.train(tagged, LENDING_FEATURES, params, role_col="__role", init_model=stored)
    out = []
    for stage, model in (("initial", first), ("continued", second)):
        scored = model.transform(frame)
        loss = M.binary_losses(scored.filter(F.col("split") == "train"), "y_predict", "label").collect()[0]
        auc = M.auc_gini(scored.filter(F.col("split") == "validation"), "y_predict", "label").collect()[0]
        out.append((stage, len(model.trees[0]), float(loss["logloss"]), auc["auc"]))
    return spark.createDataFrame(out, "stage string, rounds int, train_loss double, valid_auc double")


def scheduled_boosting(spark: SparkSession, folder: str, rounds: int = 50) -> DataFrame:
    """Learning rate 0.05 * 0.99^i and row fraction 0.7 (first 25 rounds) then 0.9; validation loss per round."""
    frame = approved_three_way(spark, folder).filter(F.col("split") != "test")
    tagged = frame.withColumn("__role", F.when(F.col("split") == "train", "train").otherwise("valid"))
    rates = [0.05 * 0.99 ** i for i in range(rounds)]
    fractions = [0.7 if i < 25 else 0.9 for i in range(rounds)]
    params = replace(CLASSIFIER_PARAMS, rounds=rounds, rate_schedule=rates, fraction_schedule=fractions)
    model = B.train(tagged, LENDING_FEATURES, params, role_col="__role", eval_every_round=True)
    out = [(int(h["round"]) - 1, rates[int(h["round"]) - 1], fractions[int(h["round"]) - 1],
            float(h.get("valid_0", math.nan))) for h in model.history if "round" in h]
    return spark.createDataFrame(out, "round int, rate double, fraction double, valid_loss double")


# Grid of the KS-driven search, in its numbering order (the last parameter varies fastest).
GRID_ROUNDS = (50, 100)
GRID_DEPTHS = (3, 5)
GRID_RATES = (0.05, 0.1)
GRID_L1 = (0.0, 0.1)
GRID_L2 = (1.0, 10.0)


def grid_search_ks(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the 32-candidate grid and keep the first candidate with the largest validation grid KS.

    Candidates differing only in their round count share one fit: the 50-round candidate is the 100-round one
    after 50 rounds. So 16 models grow side by side, and their validation KS is read after 50 and 100 rounds.
    """
    frame = approved_three_way(spark, folder).withColumn("fitted", F.col("split") == "train").where(F.col("split") != "test")
    inner = [(d, r, a, b) for d in GRID_DEPTHS for r in GRID_RATES for a in GRID_L1 for b in GRID_L2]
    params = [replace(CLASSIFIER_PARAMS, rounds=max(GRID_ROUNDS), depth=d, rate=r, l1=a, l2=b) for d, r, a, b in inner]
    boards = {}

    def evaluate(n_rounds: int, margins: DataFrame) -> None:
        if n_rounds in GRID_ROUNDS:
            scored = margins.where(~F.col("fitted")).withColumn("y_predict", sigmoid(F.col("margin")))
            for r in M.ks_grid(scored, "y_predict", "label", ["model"]).collect():
                boards[(n_rounds, int(r["model"]))] = (float(r["ks"]), float(r["threshold"]))

    train_side_by_side(frame, LENDING_FEATURES, params, "fitted", on_kept=evaluate)
    rows = []
    for ri, n_rounds in enumerate(GRID_ROUNDS):
        for ti, (d, r, a, b) in enumerate(inner):
            ks, t = boards.get((n_rounds, ti), (0.0, 0.0))
            rows.append([ri * len(inner) + ti, n_rounds, d, r, a, b, ks, t])
    best = max(rows, key=lambda x: (x[6], -x[0]))
    for row in rows:
        row.append(row[0] == best[0])
    return spark.createDataFrame([tuple(r) for r in rows],
                                 "candidate int, rounds int, depth int, rate double, l1 double, l2 double, "
                                 "valid_ks double, valid_threshold double, chosen boolean")


def grid_search_cv(spark: SparkSession, folder: str, folds: int = 3, rounds: int = 50) -> DataFrame:
    """Cross-validated search over depth {3, 5} x rate {0.05, 0.1} with folds from a hash of uid.

    Every (candidate, fold) pair is one task of a single booster run: a row
    is fitted by the tasks of the other folds and scored by its own fold's.
    """
    apps = hashed_folds(applications(spark, folder, F.col("pass_status") == 1), "uid", folds)
    grid = [(d, r) for d in (3, 5) for r in (0.05, 0.1)]
    params = [replace(CLASSIFIER_PARAMS, rounds=rounds, depth=d, rate=r) for d, r in grid for _ in range(folds)]
    tagged = expand_tasks(apps, len(params)).withColumn(
        "__role", F.when(F.col("__task") % folds == F.col("fold"), "valid").otherwise("train"))
    model = B.train(tagged, LENDING_FEATURES, params, task_col="__task", role_col="__role")
    scored = model.transform(tagged.filter(F.col("__role") == "valid"), task_col="__task")
    aucs = M.auc_gini(scored, "y_predict", "label", ["__task"]).collect()
    per = {}
    for r in aucs:
        per.setdefault(int(r["__task"]) // folds, []).append(r["auc"] if r["auc"] is not None else 0.0)
    rows = [(d, r, float(sum(per.get(i, [0.0])) / max(len(per.get(i, [])), 1))) for i, (d, r) in enumerate(grid)]
    best = max(range(len(rows)), key=lambda i: (rows[i][2], -i))
    return spark.createDataFrame([(d, r, m, i == best) for i, (d, r, m) in enumerate(rows)],
                                 "depth int, rate double, mean_auc double, chosen boolean")


def fit_scaled_model(train_rows: DataFrame, params: B.BoostParams, features=LENDING_FEATURES,
                     label: str = "label") -> B.BoostedModel:
    """Standardise features with the training rows' statistics, fit, and keep the scaler with the model."""
    stats = X.standard_scale_stats(train_rows, list(features))
    scaled = X.standard_scale(train_rows, stats)
    model = B.train(scaled, list(features), params, label=label)
    model.scaler = stats
    return model


BATCH_PARAMS = replace(CLASSIFIER_PARAMS, rounds=40)


def model_reuse_scores(spark: SparkSession, folder: str, model_path: str, cutoff: str = "2017-01-01") -> DataFrame:
    """Load the stored scaler and model when present, otherwise fit on approved rows before the cut-off
    and store them; then score every application from the cut-off."""
    apps = applications(spark, folder)
    if path_exists(spark, f"{model_path}/model"):
        model = B.BoostedModel.load(spark, model_path)
    else:
        train_rows = apps.filter((F.col("pass_status") == 1) & (F.col("apply_date") < F.lit(cutoff)))
        model = fit_scaled_model(train_rows, BATCH_PARAMS)
        model.save(spark, model_path)
        model = B.BoostedModel.load(spark, model_path)
    later = apps.filter(F.col("apply_date") >= F.lit(cutoff))
    return model.transform(later).select("uid", "y_predict")


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score applications from 2017-01-01 with a stored scaler and model (features matched by name)."""
    path = work_path(spark, "models", "batch_score", unique=True)
    return model_reuse_scores(spark, folder, path)


def model_reuse(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit and store a model on the first run; later runs, also after a restart, load it and score identically.

    Without a ``model_path`` each input folder has its own place under the shared checkpoint folder.
    """
    return model_reuse_scores(spark, folder, model_path or work_path(spark, "models", "model_reuse", parameter_key(folder=folder)))


def classifier_model(spark: SparkSession, folder: str) -> B.BoostedModel:
    frame = approved_holdout(spark, folder)
    tagged = frame.withColumn("__role", F.when(F.col("split") == "train", "train").otherwise("test"))
    return B.train(tagged, LENDING_FEATURES, CLASSIFIER_PARAMS, role_col="__role")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Split count, share of splits, total gain and rank per feature of the classifier model."""
    imp = classifier_model(spark, folder).importance(spark)
    return imp.select("feature", "fscore", "share", "gain", "rank").orderBy("rank")


def model_tree_table(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier model as one row per tree node."""
    table = classifier_model(spark, folder).tree_table(spark)
    return table.select("tree", "node", "feature", "split_value", "missing_left", "left", "right", "leaf_value")
