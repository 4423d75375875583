"""Weights, passes and budgets of mixed sources."""

from __future__ import annotations

import math

import pytest

from lendscope.llm.mixing import fit_exponent, mix_sources, passes, temperature_weights

TOKENS = {"a": 9000, "b": 900, "c": 100}


def test_exponents_meet_their_targets():
    limited = fit_exponent(TOKENS, max_passes=3)
    assert max(passes(TOKENS, limited).values()) == pytest.approx(3) and min(passes(TOKENS, limited).values()) == 1
    weights = temperature_weights(TOKENS, fit_exponent(TOKENS, entropy=0.8))
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(0.8) and sum(weights.values()) == pytest.approx(1)
    assert fit_exponent(TOKENS, max_passes=1000) == 0 and fit_exponent({"a": 5}, max_passes=2) == 0
    with pytest.raises(ValueError):
        fit_exponent(TOKENS)


def test_rows_are_repeated_to_their_budgets(spark):
    rows = [(i, "w " * (i % 7 + 1), s, "mine") for s, n in (("big", 3000), ("mid", 500), ("small", 60)) for i in range(n)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string, block string"), max_passes=2.5)
    assert mixed.columns == ["doc_id", "text", "source", "block", "mix_block", "mix_pass", "mix_position"]
    got = mixed.collect()
    tokens = {s: sum(r[0] % 7 + 1 for r in rows if r[2] == s) for s in ("big", "mid", "small")}
    for name, times in passes(tokens, fit_exponent(tokens, max_passes=2.5)).items():
        mine = [r for r in got if r["source"] == name]
        read = sum(r["doc_id"] % 7 + 1 for r in mine)
        assert times * tokens[name] - 8 <= read <= times * tokens[name] + 1
        assert {r["doc_id"] for r in mine if r["mix_pass"] == 0} == {r[0] for r in rows if r[2] == name}
        assert len(mine) == len({(r["doc_id"], r["mix_pass"]) for r in mine})
    orders = [[r["mix_position"] for r in got if r["mix_pass"] == k and r["source"] == "small"] for k in (0, 1)]
    assert orders[0] and orders[1] and not set(orders[0]) & set(orders[1])


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, source string"
    rows = [(None, None, None), (1, "", "x"), (1, "", "x"), (2, "a b", None), (3, "c", "y"), (4, "d " * 50_000, "y")]
    got = mix_sources(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r["doc_id"] or 0 for r in got if r["mix_pass"] == 0) == [0, 1, 1, 2, 3, 4]
    assert all(r["source"] is None or r["mix_pass"] == 0 for r in got)
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0


def test_columns_of_the_same_names(spark):
    df = spark.createDataFrame([(1, "a", "x y", "p", "q"), (2, "b", "z", "p", "q")],
                               "doc_id int, source string, text string, mix_block string, mix_position string")
    got = mix_sources(df)
    assert got.columns == ["doc_id", "source", "text", "mix_block", "mix_pass", "mix_position"]
    assert {r["doc_id"] for r in got.collect()} == {1, 2}
