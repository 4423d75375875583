"""Phrases whose words stand together far more often than chance, by dynamic itemset counting.

The corpus is dealt into shards that are scanned in a cycle. Words are counted from the start. As soon as both
shorter phrases within a longer one have reached the threshold, the longer one is counted as well, from the
next shard on and until its own cycle is complete. So phrases of all lengths are counted side by side, no
phrase is counted that can't be frequent, and every count covers all shards exactly once.

Executors know from a table of fixed size when each phrase reached the threshold. Phrases that share a place
in it are at worst counted in vain.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.words import map_texts, mix, run_hashes, span_hashes, text_bytes, word_spans
from lendscope.session import stored, work_path

SHARDS, LONGEST, LEAST, BEST = 3, 5, 100, 2000
#: Places of the table that tells when a phrase reached the threshold.
PLACES = 1 << 24
_PAGE = 1 << 15

_GAPS, _STOPS = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_STOPS[[*b".,;:!?", 10, 11, 12, 13]] = True
_GAPS[[9, 32]] = True
_GAPS |= _STOPS


def _words(texts: pa.Array, salts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, different in each language; their bytes' starts and ends; the first word of each row;
    and the number of the piece that each word stands in."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, _GAPS)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    words = mix(span_hashes(data, starts, ends, lower=True) ^ salts.to_numpy().view(np.uint64)[row])
    stops = np.append(0, np.cumsum(_STOPS[data]))
    return words, starts, ends, first, stops[starts] + row


def _tokens(batch: pa.RecordBatch) -> dict:
    """Words of each row in order, with a zero between pieces."""
    words, _, _, first, piece = _words(batch.column(1), batch.column(0))
    cut = np.flatnonzero(np.diff(piece)) + 1
    bounds = first + np.searchsorted(cut, first)
    return {"words": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.insert(words, cut, 0).view(np.int64)))}


def _runs(words: np.ndarray, piece: np.ndarray, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length the ids of all runs, and which of them lie in one piece."""
    runs = []
    for length in range(1, longest + 1):
        ids = run_hashes(words, length)
        runs.append((ids, piece[:len(ids)] == piece[len(piece) - len(ids):]))
    return runs


def _count(batch: pa.RecordBatch, step: int, since: np.ndarray, shards: int, longest: int) -> pa.RecordBatch:
    """Occurrences of all phrases whose cycle includes this ``step``; ``since`` tells when a phrase's extensions begin."""
    lists = batch.column(0)
    flat = lists.flatten().to_numpy().view(np.uint64)
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    piece = (row + np.cumsum(flat == 0))[flat != 0]
    flat = flat[flat != 0]
    found = []
    for length, (ids, whole) in enumerate(_runs(flat, piece, longest), 1):
        if length == 1:
            begin = np.zeros(len(ids), np.uint8)
        else:
            begin = np.where((known[:-1] > 0) & (known[1:] > 0), np.maximum(known[:-1], known[1:]), 255)[:len(ids)]
        at = np.flatnonzero(whole & (begin <= step) & (step < begin.astype(np.int64) + shards))
        unique, where, times = np.unique(ids[at], return_index=True, return_counts=True)
        found.append((unique.view(np.int64), np.full(len(unique), length), begin[at[where]], times))
        known = since[(ids & np.uint64(PLACES - 1)).astype(np.int64)]
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64()), strict=True)],
                                      names=["id", "length", "begin", "n"])


def _places(ids: DataFrame) -> np.ndarray:
    """True at the place of every ``id``."""
    place = F.col("id").bitwiseAND(F.lit(PLACES - 1))
    pages = ids.groupBy(F.shiftright(place, 15).alias("page")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit(_PAGE - 1))).alias("bits")).toArrow()
    found = np.zeros((PLACES // _PAGE, _PAGE), bool)
    for page, bits in zip(pages["page"].to_pylist(), pages["bits"], strict=True):
        found[page] = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), bitorder="little")
    return found.reshape(-1)


def frequent_phrases(texts: DataFrame, longest: int = LONGEST, least: int = LEAST, shards: int = SHARDS) -> DataFrame:
    """``id``, ``length`` and ``n`` of all phrases up to ``longest`` words that come ``least`` times.

    ``texts`` has ``salt``, a number for the language, and ``text``. Phrases don't reach over punctuation.
    """
    spark = texts.sparkSession
    path = work_path(spark, "shards", unique=True)
    map_texts(texts.select("salt", "text"), "text", "words array<bigint>", _tokens).withColumn(
        "shard", F.monotonically_increasing_id() % shards).write.partitionBy("shard").parquet(path)
    tokens = spark.read.schema("words array<bigint>, shard int").parquet(path)

    since, last, step = np.zeros(PLACES, np.uint8), 0, 0
    open_counts, complete = None, []
    while step < last + shards:
        sent = spark.sparkContext.broadcast(since)
        count = lambda batches, step=step, sent=sent: (_count(b, step, sent.value, shards, longest) for b in batches if b.num_rows)
        counts = tokens.where(F.col("shard") == step % shards).select("words").mapInArrow(
            count, "id bigint, length int, begin int, n bigint")
        counts = counts if open_counts is None else counts.unionByName(open_counts)
        counts = stored(counts.groupBy("id").agg(F.first("length").alias("length"), F.first("begin").alias("begin"), F.sum("n").alias("n")))
        sent.unpersist()
        reached = _places(counts.where((F.col("n") >= least) & (F.col("length") < longest))) & (since == 0)
        ended = F.col("begin") + shards - 1 <= step
        complete.append(counts.where(ended & (F.col("n") >= least)).select("id", "length", "n"))
        open_counts = counts.where(~ended)
        step += 1
        if reached.any():
            since = np.where(reached, np.uint8(step), since)
            last = step
    return stored(reduce(DataFrame.unionByName, complete))


def _spelled(batch: pa.RecordBatch, places: np.ndarray, longest: int) -> dict:
    """Text and parts of each phrase at one of the ``places``: ids of its first words and of the rest, for every cut."""
    data, _ = text_bytes(batch.column(1))
    words, starts, ends, first, piece = _words(batch.column(1), batch.column(0))
    raw = data.tobytes()
    runs = _runs(words, piece, longest)
    ids, rows, phrases, parts = [], [], [], []
    for length in range(2, longest + 1):
        own, whole = runs[length - 1]
        at = np.flatnonzero(whole & places[(own & np.uint64(PLACES - 1)).astype(np.int64)])
        unique, where = np.unique(own[at], return_index=True)
        at = at[where]
        ids.append(unique)
        rows.append(np.searchsorted(first, at, side="right") - 1)
        phrases += [raw[a:b].lower() for a, b in zip(starts[at], ends[at + length - 1], strict=True)]
        cuts = [(runs[k - 1][0][at].view(np.int64), runs[length - k - 1][0][at + k].view(np.int64)) for k in range(1, length)]
        parts += np.stack([x for cut in cuts for x in cut], axis=1).tolist()
    return {"id": np.concatenate(ids).view(np.int64), "lang": batch.column(2).take(pa.array(np.concatenate(rows), pa.int64())),
            "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "parts": parts}


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST,
                 best: int = BEST) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words in each language, by how much they stick together.

    A phrase that comes ``a`` times is cut after its first words in every way; the parts come ``l`` and ``r``
    times, the language has ``n`` words. Its ``score`` is the smallest floor(1000 * a * n / (l * r)), of the
    first cut if several have it. A phrase that comes only within one longer phrase is left out. Phrases end
    at punctuation and line ends; A-Z is folded to lower case. A null language is ``und``, null texts have no
    words, repeated rows count as often as they come, other columns are ignored.
    """
    texts = df.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text")).select(
        F.xxhash64("lang").alias("salt"), "text", "lang")
    counts = frequent_phrases(texts, longest, least)
    sent = df.sparkSession.sparkContext.broadcast(_places(counts.where("length > 1")))

    def size(batch: pa.RecordBatch) -> dict:
        data, offsets = text_bytes(batch.column(1))
        return {"lang": batch.column(0), "n": np.diff(word_spans(data, offsets, _GAPS)[2])}

    totals = map_texts(texts.select("lang", "text"), "text", "lang string, n bigint", size).groupBy("lang").agg(F.sum("n").alias("n"))
    spelled = map_texts(texts, "text", "id bigint, lang string, phrase string, parts array<bigint>",
                        lambda batch: _spelled(batch, sent.value, longest))
    phrases = stored(spelled.groupBy("id").agg(*(F.first(c).alias(c) for c in ("lang", "phrase", "parts")))
                     .join(counts.withColumnRenamed("n", "a"), "id"))

    # What comes only within a longer phrase does so within one that is a single word longer.
    sides = F.array(F.element_at("parts", -2), F.element_at("parts", 2))
    within = phrases.where("length > 2").select(F.explode(sides).alias("id"), "a").groupBy("id").agg(F.max("a").alias("longer"))
    kept = phrases.join(within, "id", "left").where("longer is null or longer < a")
    cuts = kept.select("id", "a", "lang", "phrase", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"), "parts").select(
        "id", "a", "lang", "phrase", "cut", F.element_at("parts", 2 * F.col("cut") - 1).alias("left"), F.element_at("parts", 2 * F.col("cut")).alias("right"))
    part = lambda name, count: counts.select(F.col("id").alias(name), F.col("n").alias(count))
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    scored = (cuts.join(part("left", "l"), "left").join(part("right", "r"), "right").join(totals, "lang")
              .select("id", "a", "lang", "phrase", "cut", "l", "r", "n",
                      F.call_function("div", whole("a") * whole("n") * F.lit(1000).cast("decimal(4,0)"), whole("l") * whole("r")).alias("score")))
    lowest = scored.groupBy("id").agg(F.min(F.struct("score", "cut", "lang", "phrase", "a", "l", "r", "n")).alias("one")).select("one.*")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    spaced = lowest.withColumn("phrase", F.regexp_replace("phrase", "[ \\t]+", " "))
    return spaced.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that stick together most in each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
