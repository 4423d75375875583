"""Removal of passages that stand in the corpus before, by seeding and extending.

Winnowing picks short runs of words as anchors, so that any two equal passages of ``length`` words share
one. Each further occurrence of an anchor is a seed: it is laid beside the anchor's first occurrence and
extended both ways to the longest equal stretch. Passages around a seed that the first occurrence doesn't
continue alike may still repeat one in between; those few are compared with each other by their hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.linking import equal_texts
from lendscope.llm.recurring import marked, recurring
from lendscope.llm.words import beside_texts, map_texts, mix, run_hashes, text_bytes, texts_of, whole_runs, word_hashes, word_spans
from lendscope.session import stored

LENGTH, ANCHOR_WORDS = 20, 6
#: A text goes by its key and its checksum, so that texts under one key are told apart.
ID = "struct<key:bigint,check:bigint>"
#: Words of a text that are sent together to be laid beside a seed.
BLOCK_WORDS = 64


def _anchor_of(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``length`` words, the place of its anchor: its leftmost smallest short run."""
    short = run_hashes(words, ANCHOR_WORDS)
    width = length - ANCHOR_WORDS + 1
    if len(short) < width:
        return np.zeros(0, np.int64), short
    places = [np.lib.stride_tricks.sliding_window_view(short[a:a + 65536 + width - 1], width).argmin(axis=1) + a
              for a in range(0, len(short) - width + 1, 65536)]
    places = np.concatenate(places)
    return places + np.arange(len(places)) % 65536, short


def _anchors(batch: pa.RecordBatch, length: int) -> dict:
    words, first = word_hashes(batch.column(1))
    places, short = _anchor_of(words, length)
    places = np.unique(places[whole_runs(first, len(words), length)[:len(places)]])
    bounds = np.searchsorted(places, first)
    return {"id": batch.column(0), "anchors": _lists(short[places].view(np.int64), bounds),
            "places": _lists(places - np.repeat(first[:-1], np.diff(bounds)), bounds)}


def _repeated_anchors(found: DataFrame) -> DataFrame:
    """``anchor``, ``id`` and place (``at``) of the anchors that occur several times, and perhaps of a few others."""
    bitmap, = recurring(found.select("anchors"), lambda batch: batch.column(0).flatten().to_numpy(), 2, text=None)
    sent = found.sparkSession.sparkContext.broadcast(bitmap)

    def chosen(batch: pa.RecordBatch) -> dict:
        anchors = batch.column(1).flatten().to_numpy()
        stay = np.flatnonzero(marked(sent.value, anchors))
        row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(1).offsets.to_numpy()))
        return {"anchor": anchors[stay], "id": batch.column(0).take(pa.array(row[stay])), "at": batch.column(2).flatten().to_numpy()[stay]}

    return map_texts(found, None, f"anchor bigint, id {ID}, at int", chosen)


def _blocks(batch: pa.RecordBatch) -> dict:
    data, offsets = text_bytes(batch.column(1))
    starts, ends, first = word_spans(data, offsets)
    rows, numbers, texts = [], [], []
    for row, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        for number, at in enumerate(range(a, b, BLOCK_WORDS)):
            rows.append(row)
            numbers.append(number)
            texts.append(data[starts[at]:ends[min(b, at + BLOCK_WORDS) - 1]].tobytes())
    return {"other": batch.column(0).take(pa.array(rows, pa.int64())), "block": numbers,
            "words": pa.array(texts, pa.binary()).cast(pa.string())}


def _extend(words: np.ndarray, first: np.ndarray, pieces: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """For each word that begins a seed, the ends of the longest stretch around it that equals the text laid
    beside it; -1 for other words. All rows of a batch are done at once."""
    row = np.repeat(np.arange(len(pieces)), np.diff(pieces.offsets.to_numpy()))
    flat = pieces.flatten()
    other, shift, block = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
    order = np.lexsort((block, shift, other, row))
    row, other, shift, block = (x[order] for x in (row, other, shift, block))
    beside, begin = word_hashes(flat.field(4).take(pa.array(order)))
    start = block * BLOCK_WORDS + shift
    piece = np.repeat(np.arange(len(row)), np.diff(begin))
    place = np.arange(len(beside))
    at = start[piece] + place - begin[piece]
    size = np.diff(first)[row[piece]]
    here = first[row[piece]] + np.clip(at, 0, np.maximum(size - 1, 0))
    equal = (at >= 0) & (at < size) & (words[here] == beside)

    # A piece goes on where the one before it ends, unless it belongs to another text or place.
    new = np.ones(len(row), dtype=bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(other) != 0) | (np.diff(shift) != 0) | (np.diff(block) != 1)
    low = np.where(equal, 0, place + 1)
    low[begin[:-1][new]] = np.maximum(low[begin[:-1][new]], begin[:-1][new])
    low = np.maximum.accumulate(low)
    high = np.where(equal, len(place), place)
    last = np.append(begin[:-1][new][1:], len(place)) - 1
    high[last] = np.minimum(high[last], last + 1)
    high = np.minimum.accumulate(high[::-1])[::-1]

    seeds = flat.field(3).take(pa.array(order))
    owner = np.repeat(np.arange(len(row)), np.diff(seeds.offsets.to_numpy()))
    seed = seeds.flatten().to_numpy().astype(np.int64)
    spot = begin[owner] + seed - start[owner]
    inside = (spot >= begin[owner]) & (spot < begin[owner + 1])
    seed, spot, owner = first[row[owner[inside]]] + seed[inside], spot[inside], owner[inside]
    from_word, to_word = np.full(len(words) + 1, -1), np.full(len(words) + 1, -1)
    from_word[seed], to_word[seed] = seed - spot + low[spot], seed - spot + high[spot]
    return from_word, to_word


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _match(batch: pa.RecordBatch, length: int) -> dict:
    words, first = word_hashes(batch.column(1))
    low, high = _extend(words, first, batch.column(2))
    places, _ = _anchor_of(words, length)
    runs = np.arange(len(places))
    seeded = (high[places] >= 0) & whole_runs(first, len(words), length)[:len(places)]
    alike = seeded & (low[places] <= runs) & (runs + length <= high[places])
    still, runs = np.flatnonzero(seeded & ~alike), np.flatnonzero(alike)

    # Runs that overlap or touch make one stretch.
    row = np.searchsorted(first, runs, side="right") - 1
    gap = np.flatnonzero((np.diff(runs) > length) | (np.diff(row) != 0))
    starts, ends = runs[np.append(0, gap + 1)] if len(runs) else runs, runs[np.append(gap, len(runs) - 1)] if len(runs) else runs
    bounds, still_bounds = np.searchsorted(starts, first), np.searchsorted(still, first)
    begin = first[np.searchsorted(first, starts, side="right") - 1]
    hashes = [run_hashes(w, length)[still].view(np.int64) for w in (words, mix(words + np.uint64(1)))]
    return {"id": batch.column(0), "starts": _lists(starts - begin, bounds), "ends": _lists(ends + length - begin, bounds),
            "open_at": _lists(still - first[np.searchsorted(first, still, side="right") - 1], still_bounds),
            "open_a": _lists(hashes[0], still_bounds), "open_b": _lists(hashes[1], still_bounds)}


def drop_repeated_passages(df: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and the ``text`` that is left of every row.

    A word goes if it lies in a run of ``length`` words that also starts earlier: under a smaller key, or
    before it in the same text. What is left is joined by single spaces. Null texts have no words. Rows
    without a key stay whole and take no part. Repeated rows are one text and treated alike; different texts
    under one key are each compared with the other.
    """
    name = F.struct(F.col(key).cast("bigint").alias("key"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("check"))
    rows, texts = equal_texts(df.where(F.col(key).isNotNull()).select(name.alias("id"), F.col(text).alias("text")))
    # A copy of a whole text repeats all of its runs; only the first one needs a closer look.
    copies = rows.where("id <> first").select("id").distinct()
    anchors = stored(_repeated_anchors(stored(map_texts(
        texts, "text", f"id {ID}, anchors array<bigint>, places array<int>", lambda b: _anchors(b, length)))))
    here = F.struct("id", "at")
    repeated = anchors.groupBy("anchor").agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first < last")
    seeds = anchors.join(repeated.select("anchor", "first"), "anchor").where(here != F.col("first"))
    start = F.col("first.at")
    wanted = (seeds.select("id", "at", F.col("first.id").alias("other"), (F.col("at") - start).alias("shift"), F.explode(F.sequence(
        F.floor(F.greatest(start - length, F.lit(0)) / BLOCK_WORDS).cast("int"),
        F.floor((start + length) / BLOCK_WORDS).cast("int"))).alias("block"))
        .groupBy("id", "other", "shift", "block").agg(F.collect_set("at").alias("seeds")))
    wanted = stored(wanted)

    blocks = map_texts(texts_of(texts, wanted.select(F.col("other").alias("id")).distinct()), "text",
                       f"other {ID}, block int, words string", _blocks)
    pieces = wanted.join(blocks, ["other", "block"]).groupBy("id").agg(
        F.collect_list(F.struct(F.xxhash64("other").alias("other"), "shift", "block", "seeds", "words")).alias("pieces"))
    seeded = texts_of(texts, wanted.select("id").distinct()).dropDuplicates(["id"]).join(pieces, "id").select("id", "text", "pieces")
    matched = stored(map_texts(seeded, "text", f"id {ID}, starts array<int>, ends array<int>, open_at array<int>, "
                               "open_a array<bigint>, open_b array<bigint>", lambda b: _match(b, length)))

    unsettled = matched.select("id", F.explode(F.arrays_zip("open_at", "open_a", "open_b")).alias("run")).select(
        "id", F.col("run.open_at").alias("at"), F.col("run.open_a").alias("a"), F.col("run.open_b").alias("b"))
    again = unsettled.groupBy("a", "b").agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first < last").drop("last")
    later = unsettled.join(again, ["a", "b"]).where(here != F.col("first")).groupBy("id").agg(F.collect_set("at").alias("later"))
    removed = matched.select("id", "starts", "ends").join(later, "id", "left").where("size(starts) > 0 or later is not null")
    removed = stored(removed.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True))
    numbers = removed.agg(F.sum(2 + 2 * F.coalesce(F.size("starts"), F.lit(0)) + F.coalesce(F.size("later"), F.lit(0)))).first()[0] or 0

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"), name.alias("name")).join(
        beside_texts(removed, numbers), F.col("name") == F.col("id"), "left").select("key", "text", "starts", "ends", "later", "copy")

    def cut(batch: pa.RecordBatch) -> dict:
        data, offsets = text_bytes(batch.column(1))
        word_starts, word_ends, first = word_spans(data, offsets)
        raw, counts, left = data.tobytes(), np.zeros(batch.num_rows, np.int64), []
        for row in range(batch.num_rows):
            a, b = first[row], first[row + 1]
            gone = np.zeros(b - a + 1, dtype=np.int64)
            starts, ends, later = (np.array(batch.column(k)[row].as_py() or [], np.int64) for k in (2, 3, 4))
            for places, change in ((starts, 1), (later, 1), (ends, -1), (later + length, -1)):
                np.add.at(gone, np.minimum(places, b - a), change)
            stay = np.cumsum(gone)[:-1] == 0
            if batch.column(5)[row].as_py() and b - a >= length:
                stay[:] = False
            counts[row] = b - a - stay.sum()
            left.append(b" ".join([raw[s:e] for s, e in zip(word_starts[a:b][stay], word_ends[a:b][stay], strict=True)]))
        return {"key": batch.column(0), "n_words": np.diff(first), "n_removed": counts, "text": pa.array(left, pa.binary()).cast(pa.string())}

    return map_texts(rows, "text", f"key {kind}, n_words bigint, n_removed bigint, text string", cut).withColumnRenamed("key", key)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as word counts and a checksum."""
    left = drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
