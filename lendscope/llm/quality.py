"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table over its bins, and so have some pairs of features. Shallow
trees, boosted in turn over one feature after another, fill the tables; a score is the sum of the
table entries of a text, passed through the logistic function. Features come from the text alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.words import map_texts, small_batches, text_bytes, word_hashes, word_spans

FEATURES = ("log_bytes", "log_words", "word_length", "word_length_spread", "upper", "digits", "marks", "odd_marks", "high_bytes",
            "lines", "line_repeats", "distinct_words", "commonest_word", "short_words", "ends_in_mark", "repeated_bytes", "distinct_pairs")
#: Labelled texts that the tables are learned from at most; chosen by a hash of their key.
SAMPLE_ROWS = 40_000
BINS, ROUNDS, RATE, LEAVES = 32, 120, 0.15, 3
PAIRS, PAIR_BINS, PAIR_ROUNDS = 6, 8, 40

_KIND = np.zeros((6, 256), dtype=bool)
_KIND[0, 65:91] = True
_KIND[1, 48:58] = True
_KIND[2, [b for b in range(33, 127) if not chr(b).isalnum()]] = True
_KIND[3, [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~!"]] = True
_KIND[4, 128:] = True
_KIND[5, 10] = True


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; null and empty texts have zeros."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    hashes, _ = word_hashes(texts, lower=True)
    sizes, words = np.diff(offsets), np.diff(first)

    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.zeros(len(values) + 1)
        np.cumsum(values, out=total[1:])
        return np.diff(total[bounds])

    some_bytes, some_words = np.maximum(sizes, 1), np.maximum(words, 1)
    lengths = (ends - starts).astype(float)
    mean = per_text(lengths, first) / some_words
    spread = np.sqrt(np.maximum(per_text(lengths**2, first) / some_words - mean**2, 0))
    shares = [per_text(kind[data], offsets) / some_bytes for kind in _KIND[:5]]
    lines = per_text(_KIND[5][data], offsets)
    ends_in_mark = per_text(_KIND[2][data[ends - 1]], first) / some_words if len(ends) else np.zeros(len(sizes))
    same_next = np.zeros(len(data))
    same_next[1:] = data[1:] == data[:-1]
    distinct, common, pairs, line_repeats = (np.zeros(len(sizes)) for _ in range(4))
    for k in np.flatnonzero(words):
        own = hashes[first[k]:first[k + 1]]
        _, counts = np.unique(own, return_counts=True)
        distinct[k], common[k] = len(counts) / len(own), counts.max() / len(own)
        if len(own) > 1:
            pairs[k] = len(np.unique(own[1:] * np.uint64(3) + own[:-1])) / (len(own) - 1)
        if lines[k]:
            own_lines = data[offsets[k]:offsets[k + 1]].tobytes().split(b"\n")
            line_repeats[k] = 1 - len(set(own_lines)) / len(own_lines)
    return np.column_stack([
        np.log1p(sizes), np.log1p(words), mean, spread, *shares, lines / some_words, line_repeats, distinct, common,
        per_text(lengths <= 2, first) / some_words, ends_in_mark, per_text(same_next, offsets) / some_bytes, pairs])


@dataclass
class AdditiveModel:
    """Lookup tables of single features and of pairs, with the bin edges that they share."""

    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins = self.bins(features)
        margin = self.intercept + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        for table, (i, j) in zip(self.pair_tables, self.pairs, strict=True):
            margin += table[bins[:, i] * PAIR_BINS // BINS, bins[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _steps(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Values of a tree of ``LEAVES`` leaves over ordered bins, split where the gain is largest."""
    cuts = [0, len(gradient)]
    g, h = (np.concatenate([[0.0], np.cumsum(x)]) for x in (gradient, hessian))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0)
    for _ in range(LEAVES - 1):
        found = max(((gain(a, m) + gain(m, b) - gain(a, b), m) for a, b in zip(cuts[:-1], cuts[1:], strict=True)
                     for m in range(a + 1, b)), default=(0.0, 0))
        if found[0] <= 1e-9:
            break
        cuts = sorted([*cuts, found[1]])
    values = np.zeros(len(gradient))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        values[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return values


def fit_additive_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables of single features in turn, then those of the pairs that explain most of the rest."""
    n, width = features.shape
    edges = [np.unique(np.quantile(features[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.zeros(0) for k in range(width)]
    share = (labels.sum() + 1) / (n + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((width, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if not n or labels.min() == labels.max():
        return model
    bins = model.bins(features)
    margin = np.full(n, model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k in range(width):
            gradient, hessian = slopes()
            step = RATE * _steps(np.bincount(bins[:, k], gradient, BINS), np.bincount(bins[:, k], hessian, BINS))
            model.tables[k] += step
            margin += step[bins[:, k]]

    coarse = bins * PAIR_BINS // BINS
    cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i in range(width) for j in range(i)}

    def cell_step(cell: np.ndarray) -> tuple[np.ndarray, float]:
        gradient, hessian = (np.bincount(cell, x, PAIR_BINS**2) for x in slopes())
        return gradient / (hessian + 5.0), float((gradient**2 / (hessian + 5.0)).sum())

    model.pairs = sorted(cells, key=lambda p: -cell_step(cells[p])[1])[:PAIRS]
    tables = np.zeros((len(model.pairs), PAIR_BINS**2))
    for _ in range(PAIR_ROUNDS):
        for table, pair in zip(tables, model.pairs, strict=True):
            step = RATE * cell_step(cells[pair])[0]
            table += step
            margin += step[cells[pair]]
    model.pair_tables = tables.reshape(-1, PAIR_BINS, PAIR_BINS)
    return model


def learn_quality(df: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id",
                  sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit a model to the texts of ``df`` that ``labels`` marks 0 or 1.

    At most ``sample_rows`` labelled texts are used, those with the smallest hashes of their keys. Null
    keys and labels are left out; without any label the model gives every text the score 0.5.
    """
    marked = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
    chosen = marked.orderBy(F.xxhash64("key"), "key").limit(sample_rows)
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    def work(batch: pa.RecordBatch) -> dict:
        return {"label": batch.column(1), "features": list(text_features(batch.column(0)))}

    rows = map_texts(texts.select("text", "label"), "text", "label int, features array<double>", work).toPandas()
    features = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    order = np.lexsort(features.T)
    return fit_additive_model(features[order], rows["label"].to_numpy(dtype=float)[order])


def with_quality(df: DataFrame, model: AdditiveModel, text: str = "text", name: str = "quality_score") -> DataFrame:
    """``df`` with the model's score of each text (0 to 1) as ``name``; null texts count as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
        parts = [model.score(text_features(part.column(0))) for part in small_batches(iter([batch]), "text")]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return df.withColumn(name, score(F.col(text)))


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the keys that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents by a model learned from the labels that aren't held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_quality(documents, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    return with_quality(documents.select("doc_id", "text"), model, name="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
