"""Groups of similar documents against brute force."""

from __future__ import annotations

import pytest

from lendscope.llm import prefix_groups
from lendscope.llm.prefix_groups import similar_groups
from similar_texts import brute_force, made_up_documents


@pytest.mark.parametrize(("length", "percent", "classes"), [(4, 85, (2, 64)), (2, 50, (2, 4, 8))])
def test_groups_equal_brute_force(spark, monkeypatch, length, percent, classes):
    monkeypatch.setattr(prefix_groups, "CLASSES", classes)
    documents = made_up_documents()
    sets, want = brute_force(documents, length, percent)
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in documents], "doc_id bigint, text string, token string, n int")
    got = similar_groups(frame, length=length, percent=percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert len(set(want.values())) < len(want) - 60
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in got)


def test_null_keys_repeated_rows_and_no_rows(spark):
    text = "the same six words in all"
    rows = [(None, text), (None, text), (4, text), (4, text), (9, text), (7, None), (8, " ")]
    got = similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r[0], r[1], r[2]) for r in got if r[0]) == [(4, 3, 4), (4, 3, 4), (7, 0, 7), (8, 0, 8), (9, 3, 4)]
    assert [r[2] for r in got if r[0] is None] == [None] * 2
    assert similar_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
