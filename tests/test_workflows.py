"""End-to-end model flows on the lending tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendscope.operators import metrics as M
from lendscope.plans import workflows


def test_selected_model_ranks_later_applicants(spark, mid_dir, tmp_path):
    scored = workflows.due_overdue_model(spark, mid_dir, output=str(tmp_path)).persist()
    area = M.auc_gini(scored, "y_predict", "y_true").first()["auc"]
    assert scored.count() == scored.select("uid").distinct().count() > 90 and area >= 0.6
    board = spark.read.parquet(str(tmp_path / "due_overdue_model" / "leaderboard"))
    assert board.count() == len(workflows.WORKFLOW_GRID)
    baseline = spark.read.parquet(str(tmp_path / "due_overdue_model" / "baseline_scores"))
    assert {r["part"] for r in baseline.select("part").distinct().collect()} == {"head", "tail"}
    assert baseline.where(~F.col("y_predict").between(0, 1)).isEmpty()
