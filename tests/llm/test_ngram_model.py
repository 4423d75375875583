"""The backoff model: exact single-word scores, mass that sums to one, better scores on held-out texts."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from lendscope.llm import ngram_model
from lendscope.llm.ngram_model import document_log_probabilities, learn_model, log_probabilities


def test_base_scores_equal_the_formula(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "HELD", 4)
    train = ["A b\tc a", None, "", "a b c", "a b d É", "x" * 300]
    texts = [(1, "a b zz É é"), (1, "a b zz É é"), (None, None), (2, ""), (3, "d " * 60_000 + "x" * 300)]
    model = learn_model(spark.createDataFrame([(t,) for t in train], "text string"))
    got = log_probabilities(spark.createDataFrame(texts, "doc_id bigint, text string"), model).collect()
    count = Counter(w for t in train for w in [*(t or "").encode().lower().split(), b""])
    n, v = sum(count.values()), len(count)
    want = []
    for key, text in texts:
        tokens = [*(text or "").encode().lower().split(), b""]
        want.append((key, len(tokens), sum(w in count for w in tokens), n, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in tokens)))
    order = lambda r: (r[0] or 0, r[1])
    for have, wanted in zip(sorted(map(tuple, got), key=order), sorted(want, key=order), strict=True):
        assert have[:4] == wanted[:4] and have[4] == pytest.approx(wanted[4])


class PlainModel:
    """The backoff model by its definition, one probability at a time."""

    def __init__(self, texts):
        self.n, self.after = Counter(), {}
        for text in texts:
            tokens = ("<s>", *text.split(), "")
            self.n.update(tokens[i:i + k] for k in (1, 2, 3) for i in range(len(tokens) - k + 1))
        self.words = [w for (w,) in (x for x in self.n if len(x) == 1) if w != "<s>"]
        self.scale = sum(self.n[w,] for w in self.words) + len(self.words) + 1
        for gram, n in self.n.items():
            if len(gram) > 1 and n >= ngram_model.LEAST_COUNT:
                self.after.setdefault(gram[:-1], {})[gram[-1]] = (n - ngram_model.DISCOUNT) / self.n[gram[:-1]]

    def chance(self, history, word):
        if not history:
            return (self.n[word,] + 1) / self.scale
        arcs = self.after.get(history, {})
        if word in arcs:
            return arcs[word]
        left = (1 - sum(arcs.values())) / (1 - sum(self.chance(history[1:], w) for w in arcs))
        return left * self.chance(history[1:], word)

    def score(self, text):
        tokens = ("<s>", *text.split(), "")
        return sum(math.log10(self.chance(tokens[max(0, i - 2):i], tokens[i])) for i in range(1, len(tokens)))


def test_each_history_gives_all_words_one_in_sum(spark):
    texts = ["the cat sat on the mat", "the cat ran", "the dog sat on the cat"] * 5
    plain, asked = PlainModel(texts), []
    for history in ("", "the", "the cat", "sat on the", "never seen"):
        before = ("<s>", *history.split())[-2:]
        assert sum(plain.chance(before, w) for w in [*plain.words, "unheard"]) == pytest.approx(1, abs=1e-6)
        asked += [f"{history} {w}" for w in [*plain.words, "unheard"]]
    model = learn_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    got = log_probabilities(spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string"), model).collect()
    assert {r["doc_id"]: r["score"] for r in got} == pytest.approx({i: plain.score(t) for i, t in enumerate(asked)}, abs=1e-6)


def test_all_frequent_sequences_count_however_many_words_there_are(spark, monkeypatch):
    texts = [(i, f"a{i} b{i} c{i}") for i in range(12_000)]
    frame = spark.createDataFrame(texts, "doc_id bigint, text string")
    model = learn_model(frame.union(frame).union(frame))
    for held in (1 << 20, 100):
        monkeypatch.setattr(ngram_model, "HELD", held)
        got = log_probabilities(frame, model).toPandas()
        assert len(got) == len(texts)
        assert (got["score"] > got["base_score"] + 5).all()
        # The first word comes 3 times in 36,000 texts, and each word after it 3 times in 3.
        want = math.log10(2.25 / 36_000) + 3 * math.log10(2.25 / 3)
        assert got["score"].to_numpy() == pytest.approx(want)


def test_held_out_texts_score_above_single_words(spark):
    got = document_log_probabilities(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).where("held_out").toPandas()
    assert got["score"].sum() > got["base_score"].sum()


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    model = learn_model(none)
    assert log_probabilities(none, model).count() == 0
    assert log_probabilities(spark.createDataFrame([(1, "a b")], none.schema), model).first()["n_known"] == 0


def test_sequences_of_rare_words_weigh_the_same_as_those_of_ranked_ones(spark, monkeypatch):
    texts = spark.createDataFrame([("the cat sat on the mat",), ("the cat ran",), ("a dog sat on a cat",)] * 4, "text string")
    weights = lambda: sorted((r["n"], r["known"], round(r["base"], 9), round(r["added"], 9)) for r in learn_model(texts).weights.collect())
    ranked = weights()
    for held in (0, 4):
        monkeypatch.setattr(ngram_model, "HELD", held)
        assert weights() == ranked
