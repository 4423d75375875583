"""Fitting several boosted candidates at once and choosing one by validation KS.

Candidates of a parameter grid, cross-validation folds and business segments
are all trained as *tasks* of one booster run: every example row is repeated
once per task it belongs to (a generator, not a join), so each tree level of
every candidate is one grouped aggregation over the shared scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import sigmoid
from lendscope.models.booster import BoostedModel, BoostParams, train
from lendscope.models.side_by_side import train_side_by_side
from lendscope.operators import metrics as M


def expand_tasks(df: DataFrame, n_tasks: int, task_col: str = "__task") -> DataFrame:
    """Repeat every row once per task 0..n_tasks-1."""
    if n_tasks == 1:
        return df.withColumn(task_col, F.lit(0))
    return df.withColumn(task_col, F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1))))


def roles_from_split(split_col: str = "split", fit: str = "train") -> Column:
    """Rows of the fitting part get role 'train'; others keep their split name for evaluation."""
    return F.when(F.col(split_col) == fit, F.lit("train")).otherwise(F.col(split_col))


def fit_and_score(frame: DataFrame, features: Sequence[str], params: BoostParams | list[BoostParams],
                  split_col: str = "split", key: str = "uid", label: str = "label",
                  weight_col: str | None = None, categorical: Sequence[str] = (),
                  objective: Callable | None = None, **kwargs) -> tuple[BoostedModel, DataFrame]:
    """Fit on the rows whose split is 'train' and score every row of ``frame``.

    With a list of parameters each candidate is a task; the scored frame then
    has one row per (candidate, example) with a ``candidate`` column.
    """
    plist = params if isinstance(params, list) else [params]
    tagged = expand_tasks(frame, len(plist)).withColumn("__role", roles_from_split(split_col))
    model = train(tagged, list(features), plist, label=label, key=key, task_col="__task", role_col="__role",
                  weight_col=weight_col, categorical=categorical, objective=objective, **kwargs)
    scored = model.transform(tagged, task_col="__task").withColumnRenamed("__task", "candidate").drop("__role")
    return model, scored


def choose_by_ks(scored: DataFrame, on_split: str = "validation", split_col: str = "split",
                 label: str = "label") -> tuple[int, float, float, DataFrame]:
    """The first candidate with the strictly largest validation grid KS, its KS and threshold.

    Returns ``(candidate, ks, threshold, leaderboard)``; the leaderboard has
    one row per candidate.  Only the leaderboard (one row per candidate)
    reaches the driver.
    """
    valid = scored.filter(F.col(split_col) == on_split)
    board = M.ks_grid(valid, "y_predict", label, ["candidate"]).orderBy("candidate")
    rows = board.collect()
    best, best_ks, best_t = 0, 0.0, 0.0
    for r in rows:
        if r["ks"] > best_ks:
            best, best_ks, best_t = int(r["candidate"]), float(r["ks"]), float(r["threshold"])
    if rows and best_ks == 0.0:
        best_t = float(rows[0]["threshold"])
    return best, best_ks, best_t, board


def search_by_ks(frame: DataFrame, features: Sequence[str], grid: list[BoostParams], split_col: str = "split",
                 label: str = "label", key: str = "uid") -> tuple[BoostedModel, int, float, float, DataFrame]:
    """Fit all candidates of ``grid`` on the rows of the 'train' split, side by side, and choose by validation KS.

    Returns the chosen model, its number in the grid, its KS and threshold, and the leaderboard.
    """
    rows = frame.where(F.col(split_col).isin("train", "validation")).withColumn("__fitted", F.col(split_col) == "train")
    chosen = {}

    def choose(rounds: int, margins: DataFrame) -> None:
        if rounds == grid[0].rounds:
            scored = margins.where(~F.col("fitted")).select(
                F.lit("validation").alias("split"), F.col("model").alias("candidate"), label, sigmoid("margin").alias("y_predict"))
            chosen["best"] = choose_by_ks(scored, label=label)

    model = train_side_by_side(rows, features, grid, "__fitted", label, key, choose)
    best, ks, threshold, board = chosen["best"]
    return model.task_model(best), best, ks, threshold, board
