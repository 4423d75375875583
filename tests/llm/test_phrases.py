"""Phrases and their scores against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lendscope.llm.phrases import collocations


def plain(rows, longest, least, best):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    inside = {(p[0], *p[1:][i:j]) for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p))
              if counts[(p[0], *p[1:][i:j])] == n and j - i < len(p) - 1}
    found = {}
    for phrase, a in frequent.items():
        if phrase in inside:
            continue
        lang, n = phrase[0], totals[phrase[0]]
        score, _, l, r = min((1000 * a * n // (counts[phrase[:k]] * counts[(lang, *phrase[k:])]), k, counts[phrase[:k]], counts[(lang, *phrase[k:])])
                             for k in range(2, len(phrase)))
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase[1:]).encode(), l, r, n))
    return [(lang, rank, phrase.decode(), -a, l, r, n, -score) for lang, some in found.items()
            for rank, (score, a, phrase, l, r, n) in enumerate(sorted(some)[:best], 1)]


@pytest.mark.parametrize(("longest", "least", "best"), [(5, 12, 2000), (3, 30, 7)])
def test_phrases_equal_plain_counts(spark, longest, least, best):
    draw = random.Random(2)
    fixed = ["new york city", "at the end of the day", "É école", "United  States", "a a a a"]
    rows = []
    for _ in range(500):
        parts = [draw.choice(fixed) if draw.random() < 0.2 else f"w{draw.randrange(1, 40)}" for _ in range(draw.randrange(25))]
        rows.append((draw.choice(("en", "fr", None)), "".join(p + draw.choice((" ", " ", " ", "\t", ", ", "\n")) for p in parts)))
    rows += [("en", None), ("de", ""), ("de", " .. ,")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, id int").repartition(6)
    got = [tuple(r) for r in collocations(frame, longest=longest, least=least, best=best).collect()]
    assert sorted(got) == sorted(plain(rows, longest, least, best)) and len(got) > 15


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
