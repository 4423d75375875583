"""Token counts of texts under a byte-level byte-pair vocabulary.

Only the number of tokens is needed, so no identifiers are looked up: a piece of text starts as
one symbol per byte, every merge takes one symbol away, and the count is what is left.
"""

from __future__ import annotations

import json
import os
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.words import map_texts, text_bytes

#: How byte-level vocabularies of this family split text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct pieces whose counts a task remembers before it starts afresh; no effect on results.
REMEMBERED = 400_000
#: Pieces longer than this many characters are counted each time and not remembered.
REMEMBERED_LENGTH = 40

#: Texts beyond this many characters are split piece by piece, to bound the memory.
LONG_TEXT = 1 << 20


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others follow from code point 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = (b for b in range(256) if b not in set(plain))
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class PairMerger:
    """Counts tokens by repeatedly merging the adjacent pair of the lowest rank."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in saved["model"]["merges"]]
        number: dict[str, int] = {}
        self.first = [number.setdefault(s, len(number)) for _, s in sorted(byte_symbols().items())]
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = tuple(number.setdefault(s, len(number)) for s in (left, right))
            self.ranks.setdefault(pair, (rank, number.setdefault(left + right, len(number))))
        specials = [t["content"] for t in saved.get("added_tokens", [])]
        self.special = regex.compile("|".join(regex.escape(s) for s in sorted(specials, key=len, reverse=True))) \
            if specials else None
        self.known: dict[str, int] = {}

    def piece(self, piece: str) -> int:
        """Tokens of one piece: its bytes less the merges, found with a heap over a linked list."""
        symbols = [self.first[b] for b in piece.encode("utf-8")]
        n, ranks = len(symbols), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(found[0], k, symbols[k], symbols[k + 1]) for k in range(n - 1)
                if (found := ranks.get((symbols[k], symbols[k + 1])))]
        heapify(heap)
        merges = 0
        while heap:
            _, k, left, right = heappop(heap)
            following = after[k]
            if symbols[k] != left or following >= n or symbols[following] != right:
                continue  # one of the two has been merged meanwhile
            symbols[k] = ranks[left, right][1]
            symbols[following] = -1
            after[k] = after[following]
            if after[k] < n:
                before[after[k]] = k
            merges += 1
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < n and (found := ranks.get((symbols[a], symbols[b]))):
                    heappush(heap, (found[0], a, symbols[a], symbols[b]))
        return n - merges

    def text(self, text: str) -> int:
        """Tokens of a text; a special token written out in it counts as one."""
        if self.special is None:
            return self._plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self._plain(part) for part in parts if part)

    def _plain(self, text: str) -> int:
        total, known = 0, self.known
        for piece in PIECES.findall(text) if len(text) <= LONG_TEXT else (m[0] for m in PIECES.finditer(text)):
            count = known.get(piece)
            if count is None:
                count = self.piece(piece)
                if len(piece) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = count
            total += count
        return total


@cache
def _merger(name: str) -> PairMerger:
    return PairMerger(SparkFiles.get(name))


def count_tokens(df: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id",
                 limit: int = 1024) -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    ``vocabulary`` is the path of a byte-level vocabulary file; Spark sends it to the executors.
    Null and empty texts have 0 tokens; rows repeat as they come, null keys included.
    """
    context = df.sparkSession.sparkContext
    context.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def work(batch: pa.RecordBatch) -> dict:
        texts = batch.column(1)
        merger = _merger(name)
        counts = np.fromiter((merger.text(t.as_py() or "") for t in texts), np.int64, len(texts))
        return {"key": batch.column(0), "n_bytes": np.diff(text_bytes(texts)[1]), "n_tokens": counts}

    kind = df.schema[key].dataType.simpleString()
    counted = map_texts(df.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                        f"key {kind}, n_bytes bigint, n_tokens bigint", work)
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document under the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
