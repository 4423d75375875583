"""Population KS report and monthly vintages against straightforward pandas versions."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from lendscope.plans import evaluation, lending_data
from lendscope.sources.tables import applications


def grid_ks(scores, targets):
    """The 50-point grid KS, written directly from its definition."""
    pairs = [(s, t) for s, t in zip(scores, targets) if s is not None and not pd.isna(s)]
    if not pairs:
        return None
    lo, hi = min(s for s, _ in pairs), max(s for s, _ in pairs)
    P = sum(1 for _, t in pairs if t == 1)
    N = len(pairs) - P
    best, best_t = 0.0, 0.0
    for k in range(50):
        t = hi if k == 49 else lo + k * ((hi - lo) / 49.0)
        pb = sum(1 for s, y in pairs if s < t and y == 1)
        nb = sum(1 for s, y in pairs if s < t and y != 1)
        gap = abs((pb / P if P else 0.0) - (nb / N if N else 0.0))
        if gap > best:
            best, best_t = gap, t
    return best, best_t


def gap_at(scores, targets, t):
    P = sum(1 for y in targets if y == 1)
    N = len(targets) - P
    pb = sum(1 for s, y in zip(scores, targets) if s < t and y == 1)
    nb = sum(1 for s, y in zip(scores, targets) if s < t and y != 1)
    return abs((pb / P if P else 0.0) - (nb / N if N else 0.0))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_population_ks_report(spark, which, request):
    folder = request.getfixturevalue(which)
    got = {(r["population"], r["policy"]): (r["threshold"], r["ks"])
           for r in evaluation.population_ks_report(spark, folder).collect()}
    pdf = applications(spark, folder).toPandas()
    pdf = pdf[pdf["score"].notna()]
    pops = {
        "pass_reject": (pdf, "pass_status"),
        "due_reject": (pdf[pdf["pass_status"] == pdf["label"]], "label"),
        "due_overdue": (pdf[pdf["pass_status"] == 1], "label"),
    }
    overall_t = grid_ks(list(pdf["score"]), list(pdf["label"]))[1]
    own = {p: grid_ks(list(d["score"]), list(d[t]))[1] for p, (d, t) in pops.items()}
    for p, (d, t) in pops.items():
        for policy, thr in (("supplied", 0.5), ("overall", overall_t), ("own", own[p]),
                            ("due_overdue", own["due_overdue"])):
            g_thr, g_ks = got[(p, policy)]
            assert g_thr == pytest.approx(thr, abs=1e-12)
            assert g_ks == pytest.approx(gap_at(list(d["score"]), list(d[t]), thr), abs=1e-12)


def test_monthly_vintage_report(spark, odd_dir):
    got = {(r["month"], r["segment"]): r.asDict() for r in lending_data.monthly_vintage_report(spark, odd_dir).collect()}
    pdf = applications(spark, odd_dir).toPandas()
    pdf["month"] = pd.to_datetime(pdf["apply_date"]).dt.to_period("M").dt.to_timestamp().dt.date
    pdf["seg"] = pdf["segment"].str.strip(" ").str.lower()
    pdf["seg"] = pdf["seg"].where(pdf["seg"].notna(), "<null>")
    for (month, seg), g in pdf.groupby(["month", "seg"]):
        seg = None if seg == "<null>" else seg
        r = got[(month, seg)]
        assert r["applications"] == len(g)
        assert r["approved"] == int((g["pass_status"] == 1).sum())
        assert r["repaid"] == int(((g["pass_status"] == 1) & (g["label"] == 1)).sum())
        scored = g[(g["pass_status"] == 1) & g["score"].notna()]
        want = grid_ks(list(scored["score"]), list(scored["label"]))
        if want is None:
            assert r["ks"] is None
        else:
            assert r["ks"] == pytest.approx(want[0], abs=1e-12)
        P = int((scored["label"] == 1).sum())
        N = len(scored) - P
        if P and N:
            wins = sum((a > b) + 0.5 * (a == b) for a in scored[scored["label"] == 1]["score"]
                       for b in scored[scored["label"] != 1]["score"])
            assert r["auc"] == pytest.approx(wins / (P * N), abs=1e-12)
        else:
            assert r["auc"] is None or math.isnan(r["auc"])
