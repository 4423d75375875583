"""Models grown side by side against models trained one by one."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lendscope.models.booster import BoostParams, train
from lendscope.models.side_by_side import train_side_by_side
from lendscope.sources.tables import LENDING_FEATURES, applications


def test_margins_equal_separate_training(spark, mid_dir):
    frame = applications(spark, mid_dir, F.col("pass_status") == 1).withColumn("fitted", F.col("uid") % 4 != 0).persist()
    features = LENDING_FEATURES[:6]
    params = [BoostParams(rounds=12, depth=d, rate=r, l1=a, l2=b, bins=16, min_rows=5)
              for d, r, a, b in ((2, 0.3, 0.0, 1.0), (3, 0.1, 0.2, 5.0))]
    kept = {}
    model = train_side_by_side(frame, features, params, "fitted", on_kept=lambda n, df: kept.update({n: {
        (r["uid"], r["model"]): r["margin"] for r in df.collect()}}))
    assert sorted(kept) == [10, 12] and len(kept[12]) == 2 * frame.count()
    for number, p in enumerate(params):
        role = frame.withColumn("role", F.when(F.col("fitted"), "train").otherwise("other"))
        alone = train(role, features, p, role_col="role", binning=model.binning).transform(frame, margin_col="margin")
        same = model.task_model(number).transform(frame, margin_col="margin")
        want, got = ({r["uid"]: r["margin"] for r in df.select("uid", "margin").collect()} for df in (alone, same))
        assert all(got[uid] == pytest.approx(want[uid], abs=1e-6) == pytest.approx(kept[12][uid, number], abs=1e-6) for uid in want)


def test_unequal_rounds_are_refused(spark, small_dir):
    params = [BoostParams(rounds=5), replace(BoostParams(), rounds=6)]
    with pytest.raises(ValueError, match="equal rounds"):
        train_side_by_side(applications(spark, small_dir), LENDING_FEATURES, params, "fitted")
