"""Token counts against the tokenizers library, odd texts included."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from lendscope.llm.token_counts import count_tokens

# Texts made up for this test: mixed scripts, contractions, controls, special strings, long runs.
TEXTS = [None, "", " ", "a", "It's  we'll\n\n\n x", "<|endoftext|>", "a <|endoftext|><|endoftext|> b", "\x00\x85  z",
         "naïve café 日本語テキスト 🙂🙂 مرحبا", "0123456789" * 40, "a" * 3000, "ab " * 5000, "\t\t  \r\n", "<|endoftext", "!!!???" * 50]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(spark, vocabulary):
    draw = random.Random(5)
    alphabet = "ab ehtné'\n.1漢🙂sT "
    texts = TEXTS + ["".join(draw.choice(alphabet) for _ in range(draw.randrange(60))) for _ in range(300)]
    rows = [(i % 290 if i % 50 else None, t, "x") for i, t in enumerate(texts)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string"), vocabulary)
    library = Tokenizer.from_file(vocabulary)
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    assert sorted((r[0] or -1, r[1], r[2], r[3]) for r in got.collect()) == \
        sorted((i or -1, b, n, n > 1024) for i, b, n in want)


def test_empty_table(spark, vocabulary):
    out = count_tokens(spark.createDataFrame([], "doc_id bigint, text string"), vocabulary)
    assert out.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"] and out.count() == 0
