"""Recurring lines in small invented documents."""

from __future__ import annotations

import random

from lendscope.llm.line_templates import drop_recurring_lines


def test_recurring_lines_go_and_others_stay(spark):
    draw = random.Random(4)

    def line():
        return " ".join(f"w{draw.randrange(100_000)}x".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(12))
    rows, want = [], {}
    for i in range(30):
        own = [line(), line(), ""]
        notices = ["All rights reserved.", f"Page {i} of {i + 7} printed", f"This page was written by {line().split()[0]} for the daily news"]
        rows.append((i, "\n".join([own[0], notices[0], own[1], notices[1], "one two", own[2], notices[2]]), "x"))
        want[i] = ("\n".join(own), 4)
    base = [line() for _ in range(20)]
    for i in range(100, 130):  # near copies of one document keep their lines
        rows.append((i, "\n".join([*base, line()]), "x"))
        want[i] = (rows[-1][1], 0)
    rows += [(200, None, "x"), (201, "", "x"), (None, "All rights reserved.\nx", "x"), (0, rows[0][1], "x")]
    got = drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string, template string"))
    assert got.columns == ["doc_id", "text", "template", "dropped_lines"]
    got = got.collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in got} == want | {200: (None, 0), 201: ("", 0), None: ("x", 1)}


def test_long_lines_in_short_texts_and_copy_groups(spark):
    draw = random.Random(5)

    def line(words):
        return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(words))
    notice, shared = line(60), line(12)
    rows = [(i, f"{line(10)}\n{notice}") for i in range(200)]
    base = [line(12) for _ in range(20)]
    for i in range(1000, 1400):  # edited copies of one document, which has a line in common with unlike ones
        words = "\n".join([*base, shared]).split(" ")
        for k in draw.sample(range(200), 6):
            words[k] = words[k][::-1] if "\n" not in words[k] else words[k]
        rows.append((i, " ".join(words)))
    rows += [(i, f"{line(30)}\n{shared}\n{line(30)}") for i in range(2000, 2030)]
    got = {r["doc_id"]: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i, text in rows:
        assert got[i]["text"] == "\n".join(x for x in text.split("\n") if x not in (notice, shared))


def test_fields_in_two_places_and_short_lines(spark):
    draw = random.Random(6)

    def word():
        return "".join(draw.choices("abcdefghij", k=7))
    rows = []
    for i in range(60):
        own = [" ".join(word() for _ in range(20)) for _ in range(3)]
        shared = [f"Posted by {word()} in the section {word()} on this site", f"Written by {word()} today", "Read more"]
        rows.append((i, "\n".join([own[0], *shared, own[1], "Well then", own[2]]), "\n".join([own[0], own[1], "Well then", own[2]]), 9))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, want string, dropped_lines int")
    got = drop_recurring_lines(df)
    assert got.columns == df.columns
    assert got.where("text = want and dropped_lines = 3").count() == 60


def test_no_rows(spark):
    assert drop_recurring_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
