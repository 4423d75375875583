"""Near-duplicate groups and components against brute force."""

from __future__ import annotations

from lendscope.llm import near_duplicates
from lendscope.llm.components import connected_components
from lendscope.llm.near_duplicates import near_duplicate_groups
from similar_texts import brute_force, made_up_documents, roots


def test_components_of_paths_stars_and_cycles(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(203, 201), (201, 202), (202, 203), (7, 7)]
    want = roots({x for e in edges for x in e}, edges)
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: want[i] for i in got} and set(want) - set(got) <= {7}


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_PAIRS", 20)
    documents = made_up_documents()
    sets, want = brute_force(documents, 5, 75)
    frame = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id bigint, text string, node string")
    got = near_duplicate_groups(frame).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_null_keys_repeated_rows_and_no_rows(spark):
    text = "the same six words in all"
    rows = [(None, text), (None, text), (4, text), (4, text), (9, text), (7, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r[0] or 0), r[2], r[3]) for r in got if r[0]) == [(4, 4, True), (4, 4, True), (7, 7, True), (9, 4, False)]
    assert [(r[2], r[3]) for r in got if r[0] is None] == [(None, True)] * 2
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_shares_of_equal_coordinates_that_true_links_reach():
    assert near_duplicates.least_equal(24, 75) == 9
    assert near_duplicates.least_equal(64, 100) == 64
    assert near_duplicates.least_equal(64, 50) < near_duplicates.least_equal(64, 75) < 48
