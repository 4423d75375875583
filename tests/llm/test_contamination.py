"""Benchmark items in texts against plain edit distances."""

from __future__ import annotations

import random

from lendscope.llm import contamination
from lendscope.llm.contamination import ItemSearch, find_items


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_all_items_within_budget_are_found():
    draw = random.Random(2)
    items = tuple((n, "".join(draw.choices("abcé ", k=draw.randrange(5, 60)))) for n in range(12))
    search = ItemSearch(items, 0.1)
    for _ in range(150):
        text = list("".join(draw.choices("abcé ", k=30)) + draw.choice(items)[1] + "".join(draw.choices("abcé ", k=30)))
        for _ in range(draw.randrange(6)):
            at = draw.randrange(len(text))
            text[at:at + draw.randrange(2)] = draw.choice(["", "a", "xy"])
        text = "".join(text)
        want = {n for n, (_, item) in enumerate(items) if plain_distance(item, text) <= search.budgets[n]}
        assert set(search.find(text)) == want


def test_rows_and_passes(spark, monkeypatch):
    items = [(1, "the first made-up question of all"), (2, "another question, longer than the first one was"), (3, None), (4, ""),
             (1, "the first made-up question of all")]
    long = "filler text " * 50_000
    rows = [(10, "x the first made-up question of all y"), (10, "x the first made-up question of all y"), (11, None), (12, ""),
            (None, long + "another question, lunger than the first one was" + long), (13, "the first made-up answer of all")]
    for characters in (2_000_000, 40):
        monkeypatch.setattr(contamination, "PASS_CHARACTERS", characters)
        got = find_items(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id int, text string"))
        assert sorted(map(tuple, got.collect()), key=str) == [(10, 1, 0), (10, 1, 0), (None, 2, 1)]
    assert find_items(spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_case_and_white_space_do_not_hide_items(spark):
    # Made-up items and texts.
    items = [(1, "The first made-up question of all"), (1, "the FIRST  made-up question of all"), (2, "Was heißt\tdas  hier, und wozu?"), (3, " \n")]
    rows = [(1, "x THE FIRST MADE-UP QUESTION OF ALL y"), (2, "the first\n   made-up\u00a0question \t of all"), (3, "WAS HEISST DAS HIER, UND WOZU?"),
            (4, "THE FIRST MADE-UP ANSWER OF ALL")]
    got = find_items(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 0), (2, 1, 0), (3, 2, 0)]
