"""Word hashes against splitting in Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lendscope.llm import words


def test_same_words_same_hashes():
    texts = ["The cat\tsat\x0bon the\x0cmat", None, "", " \n ", "cat", "catcat sat", "É é\u00a0x the", "x" * 5000 + " cat"]
    hashes, first = words.word_hashes(pa.array(texts), lower=True)
    split = [w for t in texts for w in (t or "").encode().lower().split()]
    assert len(hashes) == len(split) and len(set(hashes)) == len(set(split))
    seen = {}
    assert all(seen.setdefault(w, h) == h for w, h in zip(split, hashes, strict=True))
    assert np.diff(first).tolist() == [6, 0, 0, 0, 1, 2, 3, 2]


def test_long_texts_are_hashed_in_segments(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(5000))
    whole, _ = words.word_hashes(pa.array([text]))
    monkeypatch.setattr(words, "SEGMENT_BYTES", 50)
    parts, _ = words.word_hashes(pa.array([text]))
    assert (whole == parts).all()
    again = words.run_hashes(whole, 5)
    assert len(again) == 4996 and again[0] == again[97] and len(set(again)) == 97
