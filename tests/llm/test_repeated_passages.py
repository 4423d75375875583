"""Repeated passages against brute force over all runs of words."""

from __future__ import annotations

import random

import pytest

from lendscope.llm.repeated_passages import drop_repeated_passages


def brute_force(documents, length):
    seen, out = set(), {}
    for key, text in sorted(documents):
        words = [w for w in (text or "").encode().split()]
        gone = set()
        for i in range(len(words) - length + 1):
            run = tuple(words[i:i + length])
            if run in seen:
                gone.update(range(i, i + length))
            seen.add(run)
        out[key] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


@pytest.mark.parametrize("seed, letters", [(1, 500), (2, 2)])
def test_equals_brute_force(spark, seed, letters):
    """Invented texts that share passages, copies with edits, and (for two letters) much chance repetition."""
    draw = random.Random(seed)
    vocabulary = [f"Wörd{i}" for i in range(letters)]
    passages = [draw.choices(vocabulary, k=k) for k in (19, 20, 21, 40, 90, 150, 300)]
    documents = []
    for i in range(120):
        words = []
        for _ in range(draw.randrange(4)):
            words += draw.choices(vocabulary, k=draw.randrange(30)) + draw.choice(passages)[draw.randrange(15):]
        for _ in range(draw.randrange(5)):
            if words:
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
        documents.append((i, "".join(w + draw.choice([" ", "\n", "  "]) for w in words)))
    documents += [(500, None), (501, ""), (502, " \t"), (503, "same " * 50), (504, " ".join(passages[-1] * 3))]
    frame = spark.createDataFrame([(*d, "x") for d in documents], "doc_id bigint, text string, at string").repartition(3)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in drop_repeated_passages(frame).collect()}
    assert got == brute_force(documents, 20)


def test_null_keys_repeated_rows_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(None, text), (None, text), (3, text), (3, text), (5, text), (5, text)]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (0, 0), (3, 0), (3, 0), (5, 25), (5, 25)]
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
