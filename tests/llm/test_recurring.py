"""Marks of recurring hashes against plain counts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from lendscope.llm.recurring import marked, recurring
from lendscope.llm.words import word_hashes


def test_every_recurring_word_is_marked_and_few_others(spark):
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{i}" for i in draw.zipf(1.3, 200) % 50_000) for _ in range(60)] + [None, "", "  "]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    twice, often = recurring(frame, lambda batch: word_hashes(batch.column(0))[0], 2, 200)
    counts = Counter(w for t in texts for w in (t or "").split())
    hashes = word_hashes(pa.array(list(counts)))[0]
    times = np.array(list(counts.values()))
    assert marked(twice, hashes)[times >= 2].all() and marked(often, hashes)[times >= 200].all()
    assert marked(twice, hashes)[times < 2].mean() < 0.01 and marked(often, hashes)[times < 200].mean() < 0.01


def test_no_texts_mark_nothing(spark):
    bitmap, = recurring(spark.createDataFrame([], "text string"), lambda batch: word_hashes(batch.column(0))[0], 2)
    assert not bitmap.any()
