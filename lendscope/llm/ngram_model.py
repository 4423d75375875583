"""Log-probabilities of texts under a backoff n-gram model held as a distributed weighted automaton.

The states are histories, the arcs the words that follow them often enough; a failure arc falls back to a
shorter history at the price of the mass that the arcs left over. An n-gram of frequent words is the number
that its words' ranks make side by side, so its parts follow by shifting; others are 63-bit hashes below zero.

A text's path through the automaton adds up to one weight for each of its n-grams: what its arc adds to
the shorter history's, and the price of falling back from the state it leads to. So all n-grams seen
often enough stay in one table, which grows with the training text, and texts are joined to it. Executors
hold the weights of the most frequent ones and a bitmap of all, both of fixed size: these only save rows
from being joined and change no score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.recurring import marked, recurring
from lendscope.llm.words import map_texts, mix, run_hashes, whole_runs, word_hashes
from lendscope.session import stored

ORDER, LEAST_COUNT, DISCOUNT = 3, 3, 0.75
#: Weights that executors hold at most, and bits of the bitmap (a power of two, 32,768 at least).
HELD, BITS = 1 << 20, 1 << 27
#: N-grams' numbers modulo this (odd and far from a power of two) are their bits.
_SPREAD = 127_000_001

_START, _END = mix(np.array([1, 2], np.uint64))
_START_ID = int(run_hashes(np.array([_START]), 1).view(np.int64)[0])
_PAGE = 1 << 15


def _runs(texts: pa.Array, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order`` the hashes of all runs of tokens, and which of them lie in one text.

    A text's tokens are a start, its words and an end.
    """
    hashes, first = word_hashes(texts, lower=True)
    tokens = np.insert(hashes, first[1:], _END)
    tokens = np.insert(tokens, (first + np.arange(len(first)))[:-1], _START)
    first = first + 2 * np.arange(len(first))
    return [(run_hashes(tokens, k).view(np.int64), whole_runs(first, len(tokens), k)) for k in range(1, order + 1)]


def _bitmap(ids: DataFrame) -> np.ndarray:
    """Bits set for every ``id``; others may share them."""
    bit = F.pmod("id", F.lit(_SPREAD))
    pages = ids.groupBy(F.shiftright(bit, 15).alias("page")).agg(
        F.bitmap_construct_agg(bit.bitwiseAND(F.lit(_PAGE - 1))).alias("bits")).toArrow()
    found = np.zeros((BITS // _PAGE, _PAGE // 8), np.uint8)
    for page, bits in zip(pages["page"].to_pylist(), pages["bits"], strict=True):
        found[page] = np.frombuffer(bits.as_py(), np.uint8)
    return found.reshape(-1)


def _maybe(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    bit = ids % _SPREAD
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _word_counts(texts: DataFrame) -> DataFrame:
    """``id`` and ``n`` of all words, ends and starts."""
    def work(batch: pa.RecordBatch) -> dict:
        ids, n = np.unique(_runs(batch.column(0), 1)[0][0], return_counts=True)
        return {"id": ids, "n": n}

    return map_texts(texts, "text", "id bigint, n bigint", work).groupBy("id").agg(F.sum("n").alias("n"))


def _most_frequent(table: DataFrame, room: int) -> tuple[DataFrame, DataFrame]:
    """``table`` in two parts, the first with the rows of greatest ``n``, ``room`` at most."""
    size, least = F.floor(F.log2("n") * 8), None
    for row in sorted(table.groupBy(size.alias("size")).agg(F.count("*").alias("rows")).collect(), reverse=True):
        room -= row["rows"]
        if room < 0:
            break
        least = row["size"]
    held = size >= least if least is not None else F.lit(False)
    return table.where(held), table.where(~held)


def _places(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``wanted`` numbers stand in the sorted ``ids``, and whether they do."""
    at = np.minimum(np.searchsorted(ids, wanted), max(0, len(ids) - 1))
    return at, ids[at] == wanted if len(ids) else np.zeros(len(wanted), bool)


@dataclass
class Ranks:
    """Ranks from 1 of frequent words, by their sorted hashes; ``bits`` of a number hold one."""

    hashes: np.ndarray
    ranks: np.ndarray
    bits: int

    def numbered(self, runs: list[np.ndarray]) -> list[np.ndarray]:
        """The numbers of runs of 1, 2 and more words, given their hashes."""
        at, hit = _places(self.hashes, runs[0])
        rank = np.where(hit, self.ranks[at], 0) if len(self.ranks) else np.zeros(len(runs[0]), np.int64)
        found, packed, ranked = [], rank, rank > 0
        for length, hashes in enumerate(runs, 1):
            if length > 1:
                last = rank[length - 1:]
                packed, ranked = packed[:len(last)] << self.bits | last, ranked[:len(last)] & (last > 0)
            found.append(np.where(ranked, packed, hashes | np.iinfo(np.int64).min))
        return found


def _ranks(words: DataFrame, order: int) -> Ranks:
    bits = 63 // order
    frequent = _most_frequent(words, min(HELD, (1 << bits) - 1))[0].select("id", "n").toArrow()
    hashes = frequent["id"].to_numpy()[np.lexsort((frequent["id"].to_numpy(), -frequent["n"].to_numpy()))]
    turn = np.argsort(hashes)
    return Ranks(hashes[turn], turn + 1, bits)


def _gram_counts(texts: DataFrame, ranks: Ranks, order: int, least: int) -> DataFrame:
    """``id``, ``length`` and ``n`` of all runs of 2 to ``order`` tokens that come ``least`` times.

    ``history`` and ``lower`` (without the last and the first token) are null where they follow from the ``id``.
    """
    bitmap, = recurring(texts, lambda batch: np.concatenate([ids[whole] for ids, whole in _runs(batch.column(0), order)[1:]]), least)
    sent = texts.sparkSession.sparkContext.broadcast((bitmap, ranks))

    def work(batch: pa.RecordBatch) -> dict:
        bitmap, ranks = sent.value
        hashes, whole = zip(*_runs(batch.column(0), order), strict=True)
        runs, found = ranks.numbered(hashes), []
        for length in range(2, order + 1):
            at = np.flatnonzero(whole[length - 1])
            at = at[marked(bitmap, hashes[length - 1][at])]
            ids, where, n = np.unique(runs[length - 1][at], return_index=True, return_counts=True)
            parts = runs[length - 2]
            found.append((ids, np.full(len(ids), length), parts[at[where]], parts[at[where] + 1], n))
        ids, length, history, lower, n = map(np.concatenate, zip(*found, strict=True))
        return {"id": ids, "length": length, "history": pa.array(history, mask=ids > 0), "lower": pa.array(lower, mask=ids > 0), "n": n}

    counted = map_texts(texts, "text", "id bigint, length int, history bigint, lower bigint, n bigint", work)
    return stored(counted.groupBy("id", "length", "history", "lower").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


@dataclass
class Model:
    """``weights`` has ``id``, ``n``, ``known`` (1 for a word), ``base`` and ``added`` of words and n-grams;
    ``tokens`` and ``distinct`` count the training text's words and ends."""

    weights: DataFrame
    ranks: Ranks
    tokens: int
    distinct: int


def learn_model(texts: DataFrame, text: str = "text", order: int = ORDER, least: int = LEAST_COUNT) -> Model:
    """The weights of all words, and of all n-grams of 2 to ``order`` tokens that come ``least`` times (2 to 255)."""
    texts = texts.select(F.col(text).alias("text"))
    is_word = F.col("id") != _START_ID
    words = stored(_word_counts(texts).withColumn("known", is_word.cast("int")))
    tokens, distinct = words.where(is_word).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ranks = _ranks(words, order)
    counted = _gram_counts(texts, ranks, order, least)
    numbered = map_texts(words.select("id", "n", "known"), None, "id bigint, n bigint, known int", lambda batch: {
        "id": ranks.numbered([batch.column(0).to_numpy()])[0], "n": batch.column(1), "known": batch.column(2)})
    level = stored(numbered.select(
        "id", "n", "known", ((F.col("n") + 1) / (tokens + distinct + 1)).alias("p"), F.lit(0.0).alias("gain")))
    levels = []
    for length in range(2, order + 1):
        history = F.coalesce("history", F.shiftright("id", ranks.bits))
        lower = F.coalesce("lower", F.col("id").bitwiseAND(F.lit((1 << ranks.bits * (length - 1)) - 1)))
        arcs = stored(counted.where(F.col("length") == length)
                      .join(level.select(F.col("id").alias("_lower"), F.col("p").alias("q")), lower == F.col("_lower"))
                      .select("id", "history", "n", "q")
                      .join(level.select(F.col("id").alias("_history"), F.col("n").alias("seen")), history == F.col("_history"))
                      .select("id", "history", "n", ((F.col("n") - DISCOUNT) / F.col("seen")).alias("p"), "q"))
        left = lambda share: F.greatest(1 - F.sum(share), F.lit(1e-6))
        failure = stored(arcs.groupBy(history.alias("state")).agg(F.log10(left("p") / left("q")).alias("cost")))
        levels.append(level.join(failure.withColumnRenamed("state", "id"), "id", "left").select(
            "id", "n", "known", (F.col("gain") + F.coalesce("cost", F.lit(0.0))).alias("added")))
        level = arcs.select("id", "history", "n", "p", F.log10(F.col("p") / F.col("q")).alias("gain")).join(
            failure, history == F.col("state")).select("id", "n", F.lit(0).alias("known"), "p", (F.col("gain") - F.col("cost")).alias("gain"))
        if length < order:
            level = stored(level)
    weights = level.select("id", "n", "known", F.col("gain").alias("added"))
    for other in levels:
        weights = weights.unionByName(other)
    base = F.when(F.col("known") == 1, F.log10(F.col("n") + 1)).otherwise(0.0)
    return Model(stored(weights).withColumn("base", base), ranks, tokens, distinct)


def log_probabilities(df: DataFrame, model: Model, text: str = "text", key: str = "doc_id", order: int = ORDER) -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    ``base_score`` is the log10 probability by single words with one added to each count, ``score`` that by
    the automaton. The end of a text is a token, so null and empty texts have one. Rows repeat as they come.
    """
    held, rest = _most_frequent(model.weights, HELD)
    table = held.select("id", "known", "base", "added").toArrow()
    turn = np.argsort(table["id"].to_numpy())
    sent = df.sparkSession.sparkContext.broadcast(
        ([table[c].to_numpy()[turn] for c in table.column_names], _bitmap(rest), model.ranks))
    kind = df.schema[key].dataType.simpleString()
    sums = ("known", "base", "added")

    def score(batch: pa.RecordBatch) -> dict:
        (ids, *values), bitmap, ranks = sent.value
        rows = batch.num_rows
        found, others, other_rows = np.zeros((3, rows)), [], []
        hashes, within = zip(*_runs(batch.column(1), order), strict=True)
        sizes = np.diff(np.append(np.flatnonzero(hashes[0] == _START_ID), len(hashes[0])))
        row_of = np.repeat(np.arange(rows), sizes)
        for runs, whole in zip(ranks.numbered(hashes), within, strict=True):
            runs, row = runs[whole], row_of[:len(runs)][whole]
            at, hit = _places(ids, runs)
            for total, value in zip(found, values, strict=True):
                total += np.bincount(row[hit], value[at[hit]], rows)
            more = ~hit
            more[more] = _maybe(bitmap, runs[more])
            others.append(runs[more])
            other_rows.append(row[more])
        row = np.concatenate(other_rows)
        others = np.concatenate(others)[np.argsort(row, kind="stable")]
        bounds = np.append(0, np.cumsum(np.bincount(row, minlength=rows)))
        return {"key": batch.column(0), "n_tokens": sizes - 1, "known": found[0], "base": found[1], "added": found[2],
                "others": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(others))}

    scored = stored(map_texts(df.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                       f"key {kind}, n_tokens bigint, known double, base double, added double, others array<bigint>",
                       score).withColumn("row", F.monotonically_increasing_id()))
    joined = (scored.select("row", F.explode("others").alias("id")).join(rest, "id")
              .groupBy("row").agg(*(F.sum(c).alias(f"more_{c}") for c in sums)))
    known, base, added = (F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0)) for c in sums)
    base = base - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.distinct + 1)))
    return scored.join(joined, "row", "left").select(
        F.col("key").alias(key), "n_tokens", known.cast("bigint").alias("n_known"), F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        base.alias("base_score"), (base + added).alias("score"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of those that aren't held out (every seventh by the checksum of its id)."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = log_probabilities(documents, learn_model(documents.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
