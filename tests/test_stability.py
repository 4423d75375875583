"""Stability of score populations over time: PSI per period against one baseline."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from data_folders import data_root
from lendscope.operators import metrics as M
from lendscope.plans import evaluation, lending_data


def brute_psi_by_period(rows: list[tuple], baseline: str, floor: float = 1e-6) -> dict:
    """PSI per (group, period) with deciles at sorted positions floor(k m / 10) of the baseline."""
    frame = pd.DataFrame(rows, columns=["g", "period", "v"]).dropna(subset=["v"])
    out = {}
    for g, part in frame.groupby("g", dropna=False):
        base = sorted(part.loc[part["period"] == baseline, "v"])
        if not base:
            continue
        m = len(base)
        cuts = [base[math.floor(k * m / 10)] for k in range(1, 10)]

        def shares(values):
            bands = [sum(c <= v for c in cuts) for v in values]
            return [max(bands.count(b) / len(values), floor) for b in range(10)]

        e = shares(base)
        for period, later in part[part["period"] != baseline].groupby("period"):
            a = shares(list(later["v"]))
            out[(None if pd.isna(g) else g, period)] = sum((x - y) * math.log(x / y) for x, y in zip(a, e))
    return out


def test_psi_by_period_matches_brute_force(spark):
    # Made-up rows: a null group, a group with no baseline rows, a month with a single row,
    # tied values and a null value.
    rows = [("a", "base", float(i % 7)) for i in range(40)] + \
           [("a", "m1", float(i % 3)) for i in range(15)] + [("a", "m2", 6.0)] + \
           [(None, "base", float(i)) for i in range(12)] + [(None, "m1", float(i % 2)) for i in range(5)] + \
           [("b", "m1", 1.0), ("b", "m2", 2.0)] + [("a", "m1", None)]
    df = spark.createDataFrame(rows, "g string, period string, v double")
    cuts = M.quantile_cuts(df.filter((F.col("period") == "base") & F.col("v").isNotNull()), "v",
                           [k / 10 for k in range(1, 10)], ["g"])
    got = M.psi_by_period(df.filter(F.col("v").isNotNull()), cuts, "v", "period", "base", ["g"]).collect()
    want = brute_psi_by_period(rows, "base")
    assert {(r["g"], r["period"]) for r in got} == set(want)
    for r in got:
        assert r["psi"] == pytest.approx(want[(r["g"], r["period"])], rel=1e-9, abs=1e-12)
    counts = {(r["g"], r["period"]): (r["n_expected"], r["n_actual"]) for r in got}
    assert counts[("a", "m1")] == (40, 15)
    assert counts[("a", "m2")] == (40, 1)


def test_psi_by_period_without_groups(spark):
    rows = [("x", "base", float(i)) for i in range(20)] + [("x", "later", float(i) / 2) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, period string, v double")
    cuts = M.quantile_cuts(df.filter(F.col("period") == "base"), "v", [k / 10 for k in range(1, 10)])
    got = M.psi_by_period(df, cuts, "v", "period", "base").collect()
    want = brute_psi_by_period(rows, "base")
    assert len(got) == 1
    assert got[0]["psi"] == pytest.approx(want[("x", "later")], rel=1e-9)


def test_one_month_equals_the_period_index(spark):
    folder = os.path.join(data_root(), "sf0.01")
    monthly = lending_data.monthly_score_stability(spark, folder, "2016-01-01", "2017-01-01", "2017-02-01")
    period = lending_data.population_stability_index(spark, folder, "2016-01-01", "2017-01-01",
                                                     "2017-01-01", "2017-02-01")
    a = {r["segment"]: (r["n_expected"], r["n_actual"], r["psi"]) for r in monthly.collect()}
    b = {r["segment"]: (r["n_expected"], r["n_actual"], r["psi"]) for r in period.collect()}
    assert set(a) == set(b) and a
    for seg, (ne, na, psi) in a.items():
        assert (ne, na) == b[seg][:2]
        assert psi == pytest.approx(b[seg][2], rel=1e-9, abs=1e-12)


def test_roc_area_equals_tie_aware_auc_per_segment(spark):
    folder = os.path.join(data_root(), "sf0.01")
    area = {r["segment"]: r["area"] for r in evaluation.roc_area(spark, folder).collect()}
    auc = {r["segment"]: r["auc"] for r in evaluation.auc_gini(spark, folder).collect() if r["auc"] is not None}
    assert set(area) == set(auc) and area
    for seg, value in area.items():
        assert value == pytest.approx(auc[seg], rel=1e-9)


def test_cuts_are_at_whole_number_positions(spark):
    for n in (90, 170, 330):
        cuts = M.quantile_cuts(spark.range(n).withColumn("v", F.col("id").cast("double")), "v", [k / 10 for k in range(1, 10)])
        assert cuts.first()["cuts"] == [float(k * n // 10) for k in range(1, 10)]


def test_approximate_quantiles_take_the_same_positions(spark, mid_dir):
    exact = {r["segment"]: r["value"] for r in evaluation.order_statistic(spark, mid_dir).collect()}
    assert {r["segment"]: r["value"] for r in evaluation.approx_order_statistic(spark, mid_dir).collect()} == exact
    exact = {r["segment"]: r["psi"] for r in lending_data.population_stability_index(spark, mid_dir).collect()}
    near = {r["segment"]: r["psi"] for r in lending_data.approx_psi_deciles(spark, mid_dir).collect()}
    assert set(near) == set(exact) and all(abs(near[k] - exact[k]) <= 0.01 for k in exact)
