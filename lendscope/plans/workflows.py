"""End-to-end lending and competition workflows.

Each workflow selects a model by validation grid KS among a few candidates
trained together, tests it, writes its reports and extracts, and refits for
production where the flow calls for it.  Side outputs (reports, stored
models, extracts) are written under the shared working folder named by
``spark.checkpoint.dir`` unless an output folder is given.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.models import booster as B
from lendscope.models.selection import fit_and_score, search_by_ks
from lendscope.operators import features as X
from lendscope.operators import metrics as M
from lendscope.operators.ordering import ordered_split
from lendscope.operators.splits import random_split, reject_sample
from lendscope.plans.lending_data import cutoff_begin, cutoff_rows, drift_rows, in_range, monthly_stability
from lendscope.plans.modeling import CLASSIFIER_PARAMS, fit_scaled_model
from lendscope.session import write_marker, work_path
from lendscope.sources import exports as E
from lendscope.sources.tables import LENDING_FEATURES, applications, read_table, segment_key

ORDER = ["apply_date", "uid"]
RUN_DATE = dt.date(2017, 7, 1)

# Candidates of the workflow model selection: 50 rounds of depth 3, with two learning rates and two L2 penalties.
WORKFLOW_GRID = [replace(CLASSIFIER_PARAMS, rounds=50, depth=3, rate=r, l2=b) for r in (0.05, 0.1) for b in (1.0, 10.0)]
REFIT_PARAMS = replace(CLASSIFIER_PARAMS, rounds=40, depth=4)


def _out(spark: SparkSession, output: str | None, *parts: str) -> str:
    return output.rstrip("/") + "/" + "/".join(parts) if output else work_path(spark, *parts)


def select_test_report(spark: SparkSession, frame: DataFrame, output: str | None, name: str,
                       populations=("due_overdue",), grid=WORKFLOW_GRID) -> tuple[DataFrame, dict]:
    """Select on the 80/10/10 ordered split, test, report and write importance.

    Returns the scored test rows of the chosen candidate and a summary.
    """
    split = ordered_split(frame, ORDER).persist()
    model, best, ks, threshold, board = search_by_ks(split, LENDING_FEATURES, grid)
    test = model.transform(split.filter(F.col("split") == "test")).persist()
    report = M.population_ks_report(test.withColumnRenamed("y_predict", "__p").withColumn("score", F.col("__p")),
                                    threshold, "score", populations)
    report.write.mode("overwrite").parquet(_out(spark, output, name, "ks_report"))
    model.importance(spark).write.mode("overwrite").parquet(
        _out(spark, output, name, "importance"))
    board.write.mode("overwrite").parquet(_out(spark, output, name, "leaderboard"))
    summary = {"candidate": best, "valid_ks": ks, "valid_threshold": threshold}
    return test, summary


def refit_and_export(spark: SparkSession, frame: DataFrame, output: str | None, name: str,
                     params: B.BoostParams = REFIT_PARAMS, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Refit scaler and model on the first 90% in time order, store them, score both parts,
    and export the scored rows partitioned by part and run date as the drift baseline."""
    held = ordered_split(frame, ORDER, (0.9,), ("head", "tail"), "part")
    model = fit_scaled_model(held.filter(F.col("part") == "head"), params)
    model.save(spark, _out(spark, output, name, "production_model"))
    scored = model.transform(held).select(
        "uid", "part", "pass_status", F.col("label").cast("int").alias("y_true"), "y_predict",
        F.lit(run_date).alias("run_date"))
    path = _out(spark, output, name, "baseline_scores")
    E.export_scored(scored, path, ["part", "run_date"])
    return E.read_scored(spark, path).filter(F.col("run_date") == F.lit(run_date)).drop("run_date")


def due_overdue_model(spark: SparkSession, folder: str, begin=None, end=None, output: str | None = None) -> DataFrame:
    """Repaid-versus-overdue model on approved applicants in ``[begin, end)``.

    Selects among the candidates by validation grid KS, reports KS on the test
    split at the validation threshold, writes feature importance, refits on the
    first 90% and exports both parts as the drift baseline.  Returns the test
    predictions of the selected candidate.
    """
    apps = applications(spark, folder, in_range("apply_date", begin, end) & (F.col("pass_status") == 1))
    test, summary = select_test_report(spark, apps, output, "due_overdue_model")
    refit_and_export(spark, apps, output, "due_overdue_model").count()
    return test.select("uid", F.lit("test").alias("split"), F.col("label").cast("int").alias("y_true"), "y_predict")


def pass_reject_model(spark: SparkSession, folder: str, begin=None, end=None, output: str | None = None) -> DataFrame:
    """The same flow on every applicant: declines count as label 0; all three populations reported."""
    apps = applications(spark, folder, in_range("apply_date", begin, end))
    test, _ = select_test_report(spark, apps, output, "pass_reject_model",
                                 populations=M.POPULATIONS)
    refit_and_export(spark, apps, output, "pass_reject_model").count()
    return test.select("uid", F.lit("test").alias("split"), F.col("label").cast("int").alias("y_true"), "y_predict")


def reject_inference(spark: SparkSession, folder: str, begin=None, end=None, output: str | None = None,
                     seed: int = 23) -> DataFrame:
    """Augment the approved training cohort with declines inferred to be bad.

    Stage 1 selects a model on approved applicants; it scores the declines
    (hard-rule declines excluded); every decline below the 30% score cut-off
    and a capped 23% random share of the rest join the cohort with label 0.
    The cohort is stored keyed by its parameters and reused; the model is then
    reselected and refitted on the augmented set (missing features as 0) and
    reported on all three populations.
    """
    apps = applications(spark, folder, in_range("apply_date", begin, end))
    approved = apps.filter(F.col("pass_status") == 1)
    split = ordered_split(approved, ORDER)
    stage1, best, *_ = search_by_ks(split, LENDING_FEATURES, WORKFLOW_GRID)

    def build() -> DataFrame:
        declines = apps.filter((F.col("pass_status") == 0) & (F.col("hard_rule") == 0))
        scored_declines = stage1.transform(declines).withColumn("score", F.col("y_predict"))
        kept = reject_sample(scored_declines.select("uid", "apply_date", "score"), ORDER, seed=seed)
        approved_ids = approved.select("uid", F.lit("approved").alias("origin"), F.col("label").cast("int"))
        return approved_ids.unionByName(kept.select("uid", "origin", F.lit(0).alias("label")))

    cohort, _ = E.cached_table(spark, _out(spark, output, "reject_inference", "cohorts"), build,
                               folder=folder, begin=begin, end=end, seed=seed, candidate=best)
    augmented = apps.drop("label").join(cohort.select("uid", "label"), "uid") \
        .na.fill(0.0, LENDING_FEATURES)
    test, _ = select_test_report(spark, augmented, output, "reject_inference", populations=M.POPULATIONS)
    refit_and_export(spark, augmented, output, "reject_inference").count()
    return cohort.select("uid", "origin", F.col("label").cast("int"))


def refit_production(spark: SparkSession, folder: str, population: str = "approved",
                     output: str | None = None) -> DataFrame:
    """Refit on the first 90% of applications in time order and score head and tail."""
    apps = applications(spark, folder)
    if population == "approved":
        apps = apps.filter(F.col("pass_status") == 1)
    return refit_and_export(spark, apps, output, "refit_production") \
        .select("uid", "part", "pass_status", "y_true", "y_predict")


def out_of_time_validation(spark: SparkSession, folder: str, b1=None, e1="2017-03-01", b2="2017-03-01", e2=None,
                           output: str | None = None) -> DataFrame:
    """Fit on approved applications of an earlier period and score a later one.

    Writes the grid KS and threshold of the check period, the population KS
    report, the classification report at that threshold and feature importance.
    """
    apps = applications(spark, folder)
    fit_rows = apps.filter(in_range("apply_date", b1, e1) & (F.col("pass_status") == 1))
    model = fit_scaled_model(fit_rows, REFIT_PARAMS)
    check = model.transform(apps.filter(in_range("apply_date", b2, e2))).persist()
    approved = check.filter(F.col("pass_status") == 1)
    ks = M.ks_grid(approved, "y_predict", "label").collect()
    threshold = float(ks[0]["threshold"]) if ks else 0.5
    M.ks_grid(approved, "y_predict", "label").write.mode("overwrite").parquet(
        _out(spark, output, "out_of_time_validation", "ks"))
    M.population_ks_report(check.withColumn("score", F.col("y_predict")), threshold).write.mode("overwrite") \
        .parquet(_out(spark, output, "out_of_time_validation", "ks_report"))
    M.classification_report(approved, threshold, "y_predict", "label").write.mode("overwrite").parquet(
        _out(spark, output, "out_of_time_validation", "class_report"))
    model.importance(spark).write.mode("overwrite").parquet(_out(spark, output, "out_of_time_validation",
                                                                 "importance"))
    return check.select("uid", "apply_date", "pass_status", F.col("label").cast("int").alias("y_true"),
                        "y_predict")


def holdout_diagnostics(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Grid KS, exact AUC and the test KS at the validation cut-off, for validation and test."""
    apps = applications(spark, folder, F.col("pass_status") == 1)
    split = ordered_split(apps, ORDER)
    _, scored = fit_and_score(split, LENDING_FEATURES, REFIT_PARAMS)
    scored = scored.filter(F.col("split") != "train").persist()
    ks = M.ks_grid(scored, "y_predict", "label", ["split"])
    auc = M.auc_gini(scored, "y_predict", "label", ["split"])
    valid_t = [r["threshold"] for r in ks.filter(F.col("split") == "validation").collect()]
    t = float(valid_t[0]) if valid_t else 0.5
    at_t = M.ks_at_threshold(scored, t, "y_predict", "label", ["split"]).select(
        "split", F.col("ks").alias("ks_at_valid_threshold"))
    for part in ("validation", "test"):
        rows = scored.filter(F.col("split") == part)
        M.roc_curve(rows, "y_predict", "label").write.mode("overwrite").parquet(
            _out(spark, output, "holdout_diagnostics", "roc", part))
        E.write_score_pairs(rows.select("y_predict", F.col("label").alias("y_true")),
                            _out(spark, output, "holdout_diagnostics", "pairs", part))
    return auc.select("split", "n", "auc").join(ks.select("split", "ks", "threshold"), "split") \
        .join(at_t, "split").select("split", "n", "ks", "threshold", "auc", "ks_at_valid_threshold")


def zero_fill_model(spark: SparkSession, frame: DataFrame, features: list[str], output: str | None = None) -> DataFrame:
    """The simple trainer on a feature file: nulls become 0, split 80/10/10 in file order,
    select by validation KS, store the chosen model.  ``frame`` carries a ``line`` order column."""
    filled = frame.na.fill(0.0, features)
    split = ordered_split(filled, ["line"])
    model, *_ = search_by_ks(split, features, WORKFLOW_GRID)
    model.save(spark, _out(spark, output, "zero_fill_model_train", "model"))
    return model.transform(split.filter(F.col("split") == "test")).select(
        "uid", F.col("label").cast("int").alias("y_true"), "y_predict")


def segment_models(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One model per business segment, all fitted in one distributed run.

    Each segment is a task of the booster with its own ordered 80/10/10 split;
    test KS and AUC are grouped by segment.  Every segment's model and its
    scored test rows are stored.
    """
    apps = applications(spark, folder, F.col("pass_status") == 1) \
        .withColumn("segment", segment_key("segment"))
    segments = sorted([r[0] for r in apps.select("segment").distinct().collect()],
                      key=lambda s: (s is None, s or ""))
    index = F.lit(None).cast("int")
    for i, s in reversed(list(enumerate(segments))):
        cond = F.col("segment").isNull() if s is None else (F.col("segment") == s)
        index = F.when(cond, F.lit(i)).otherwise(index)
    split = ordered_split(apps.withColumn("__task", index), ORDER, partition_by=["segment"])
    tagged = split.withColumn("__role", F.when(F.col("split") == "train", "train").otherwise(F.col("split")))
    params = [REFIT_PARAMS for _ in segments]
    model = B.train(tagged, LENDING_FEATURES, params, task_col="__task", role_col="__role")
    test = model.transform(tagged.filter(F.col("split") == "test"), task_col="__task").persist()
    for i, s in enumerate(segments):
        model.task_model(i).save(spark, _out(spark, output, "segment_models", "models", f"segment={s}"))
    E.export_scored(test.select("uid", "segment", F.col("label").alias("y_true"), "y_predict")
                    .withColumn("segment", F.coalesce("segment", F.lit("unknown"))),
                    _out(spark, output, "segment_models", "test_scores"), ["segment"])
    ks = M.ks_grid(test, "y_predict", "label", ["segment"])
    auc = M.auc_gini(test, "y_predict", "label", ["segment"])
    from lendscope.sources.tables import null_safe_join

    return null_safe_join(auc.select("segment", F.col("n").alias("n_test"), "auc"), ks.select("segment", "ks"),
                          ["segment"]).select("segment", "n_test", "ks", "auc")


def model_comparison(spark: SparkSession, folder: str, cut: str = "2017-03-01") -> DataFrame:
    """The logged score ('current') and a newly fitted model ('new') on the same later period."""
    apps = applications(spark, folder)
    model = fit_scaled_model(apps.filter((F.col("pass_status") == 1) & (F.col("apply_date") < F.lit(cut))),
                             REFIT_PARAMS)
    later = apps.filter((F.col("pass_status") == 1) & (F.col("apply_date") >= F.lit(cut))
                        & F.col("score").isNotNull())
    scored = model.transform(later)
    both = scored.select(F.lit("current").alias("model"), F.col("score").alias("s"), "label").unionByName(
        scored.select(F.lit("new").alias("model"), F.col("y_predict").alias("s"), "label"))
    ks = M.ks_grid(both, "s", "label", ["model"])
    auc = M.auc_gini(both, "s", "label", ["model"])
    return auc.join(ks, "model").select("model", "n", "ks", "threshold", "auc", "gini")


def segment_population_stability(spark: SparkSession, folder: str, b1=None, e1="2017-01-01",
                                 end=None) -> DataFrame:
    """PSI of a newly fitted model's scores per segment (and 'all'), each later month against its training period.

    The model is fitted on approved applications of ``[b1, e1)`` and scores
    every application; the training period's scores (all applicants, as the
    model would see them at the door) fix the segment's deciles, and each
    month of ``[e1, end)`` is compared with them.
    """
    apps = applications(spark, folder, in_range("apply_date", b1, end))
    model = fit_scaled_model(apps.filter((F.col("pass_status") == 1) & in_range("apply_date", b1, e1)),
                             REFIT_PARAMS)
    scored = model.transform(apps) \
        .select("apply_date", "segment", "y_predict").persist()
    return monthly_stability(scored, "y_predict", b1, e1, end)


def competition_train_score(spark: SparkSession, folder: str, output: str | None = None, seed: int = 31) -> DataFrame:
    """The competition flow: features, labelled/unlabelled split, shuffled 90/10 split,
    standardisation, KS-driven choice, probabilities for every unlabelled user.

    Stores scaler and model together, writes the predictions as
    ``userid,probability`` text and the winner's validation KS and threshold.
    """
    names = ["user_info", "loan_time", "bank_detail", "browse_history", "bill_detail", "overdue_train"]
    # Rows sent twice count once here, also those without an id of their own.
    table = X.applicant_feature_table(*[read_table(spark, folder, n).distinct() for n in names]).persist()
    features = [c for c in table.columns if c not in ("uid", "label")]
    labelled = table.filter(F.col("label").isin(0, 1))
    to_score = table.filter(~F.col("label").isin(0, 1))
    split = random_split(labelled, "uid", 0.9, seed, ("train", "validation"))
    stats = X.standard_scale_stats(split.filter(F.col("split") == "train"), features)
    scaled = X.standard_scale(split, stats).persist()
    grid = [replace(p, col_fraction=0.8) for p in WORKFLOW_GRID]
    chosen, best, ks, threshold, _ = search_by_ks(scaled, features, grid)
    chosen.scaler = stats
    chosen.save(spark, _out(spark, output, "competition_train_score", "model"))
    write_marker(spark, _out(spark, output, "competition_train_score", "winner.json"),
                 json.dumps({"candidate": best, "valid_ks": ks, "valid_threshold": threshold}))
    preds = chosen.transform(to_score).select("uid", F.col("y_predict").alias("probability"))
    path = _out(spark, output, "competition_train_score", "predictions")
    E.export_predictions(preds, path)
    return E.read_predictions(spark, path)


def drift_windows(spark: SparkSession, folder: str, begin="2017-01-01", end="2017-03-01",
                  output: str | None = None, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Scored extracts of the first 10 days and the rest of a period, written per window and run date."""
    rows = drift_rows(applications(spark, folder, in_range("apply_date", begin, end)), begin, end) \
        .withColumn("run_date", F.lit(run_date))
    path = _out(spark, output, "drift_windows", E.parameter_key(begin=begin, end=end))
    E.export_scored(rows, path, ["window", "run_date"])
    back = E.read_scored(spark, path).filter(F.col("run_date") == F.lit(run_date))
    return back.select("uid", "apply_date", "window", "y_predict", "y_true", "pass_status", "hard_rule")


def cutoff_dataset(spark: SparkSession, folder: str, end="2017-07-01", output: str | None = None,
                   run_date: dt.date = RUN_DATE) -> DataFrame:
    """The trailing 60 days before ``end``, written partitioned by purpose and run date."""
    rows = cutoff_rows(applications(spark, folder, in_range("apply_date", cutoff_begin(end), end)), end) \
        .withColumn("purpose", F.lit("split")) \
        .withColumn("run_date", F.lit(run_date))
    path = _out(spark, output, "cutoff_dataset", E.parameter_key(end=end))
    E.export_scored(rows, path, ["purpose", "run_date"])
    back = E.read_scored(spark, path).filter((F.col("run_date") == F.lit(run_date)) & (F.col("purpose") == "split"))
    return back.select("uid", "apply_date", "segment", "pass_status", "hard_rule", "y_true", "y_predict")
