"""Removal of lines that recur across documents, variable fields aside.

A line is parsed as a log message would be, down a tree of fixed depth: by its number of words, by its leading
words, which stay as they are, and by the places of its rest in which fields vary. Words with digits are fields
from the start. Lines that recur as they stand are found first. Among the others, lines that differ in up to two
places (one, if they are short) share a template in which these places are open. Templates are hashes, so that
counting them takes grouped sums only.

A template recurs if it stands in enough documents that are otherwise unlike. Each line carries minwise
values of the rest of its text, without the line itself. Of the texts with a template, one stands for all
that resemble it, until enough unlike ones are found. So a group of copies counts once, however large it is:
what is merely copied as a whole stays, for the near-duplicate stage to settle.

One or two words recur in any corpus. Such a line goes only where it recurs and stands beside a longer one that goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.recurring import marked, recurring
from lendscope.llm.words import _BASE, _powers, beside_texts, map_texts, mix, run_hashes, span_hashes, text_bytes, word_spans
from lendscope.session import stored

#: Unlike documents that make a template recurring.
LEAST_DOCUMENTS = 10
#: Minwise values of a text, and how many of them two copies have in common at least.
VALUES, ALIKE = 32, 8
#: Words of the runs that texts are compared by; a shorter line is one run.
RUN_WORDS = 5
#: Lines of fewer words go only beside others; from the next sizes on one place may be open, or two.
LEAST_WORDS, ONE_OPEN, TWO_OPEN = 3, 4, 8
#: Words that never vary, and places into which the rest of a line is cut.
LEADING_WORDS, PLACES = 2, 8

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_NONE = np.uint64(2**64 - 1)
_TURNS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def _rest_values(words: np.ndarray, low: np.ndarray, high: np.ndarray, row: np.ndarray) -> np.ndarray:
    """For each line (words ``low`` to ``high`` of text ``row``, none empty) minwise values of the text's other lines."""
    if not len(low):
        return np.zeros((0, VALUES), np.uint16)
    runs = np.append(run_hashes(words, RUN_WORDS), np.zeros(min(len(words), RUN_WORDS - 1), np.uint64))
    whole = np.arange(len(words)) + RUN_WORDS <= np.repeat(high, high - low)
    for size in range(1, RUN_WORDS):
        short = low[high - low == size]
        runs[short], whole[short] = run_hashes(words, size)[short], True
    of_line = np.append(0, np.cumsum(whole))[low]
    runs = runs[whole]
    texts = np.flatnonzero(np.diff(row, prepend=-1))
    text = np.repeat(np.arange(len(texts)), np.diff(np.append(texts, len(row))))
    values = np.empty((len(low), VALUES), np.uint16)
    for k, turn in enumerate(_TURNS):
        least = np.minimum.reduceat(runs * turn, of_line)
        first = np.minimum.reduceat(least, texts)[text]
        # A line that comes twice in a text is left out twice.
        second = np.minimum.reduceat(np.where(least == first, _NONE, least), texts)[text]
        values[:, k] = np.where(least == first, second, first) >> np.uint64(16) & np.uint64(0xFFFF)
    return values


def _unlike(values: np.ndarray, most: int) -> list[int]:
    """Rows of ``values``, at most ``most``, that stand for all rows that resemble them."""
    found, left = [], np.arange(len(values))
    while len(left) and len(found) < most:
        found.append(int(left[0]))
        left = left[(values[left] == values[left[0]]).sum(axis=1) < ALIKE]
    return found


def _as_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, VALUES)


class _Lines:
    """The lines of a batch of texts that hold words: where they lie and the hashes of their templates."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        starts, ends, _ = word_spans(data, offsets)
        self.words = span_hashes(data, starts, ends)
        digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
        fields = np.where(digits[ends] > digits[starts], np.uint64(1), self.words)

        breaks = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
        breaks = breaks[breaks < max(1, len(data))]
        row = np.searchsorted(offsets, breaks, side="right") - 1
        number = np.arange(len(breaks)) - np.searchsorted(breaks, offsets[row])
        low = np.searchsorted(starts, breaks)
        high = np.append(low[1:], len(starts))
        filled = high > low
        self.row, self.number, self.low, self.high = (x[filled] for x in (row, number, low, high))

        self.size = self.high - self.low
        total = np.zeros(len(fields) + 1, dtype=np.uint64)
        np.cumsum(fields * _powers(_BASE, len(fields)), out=total[1:])
        down = _powers(pow(_BASE, -1, 2**64), len(fields) + 1)[self.low]
        self._part = lambda a, b: (total[b] - total[a]) * down
        self._sum = self._part(self.low, self.high) + self.size.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        #: The template of each line as it stands.
        self.whole = mix(self._sum)

    def opened(self) -> tuple[np.ndarray, np.ndarray]:
        """Line and hash of every template with open places."""
        begin = np.minimum(self.low + LEADING_WORDS, self.high)
        rest = self.high - begin
        bounds = [np.minimum(begin + np.where(rest <= PLACES, np.minimum(k, rest), rest * k // PLACES), self.high) for k in range(PLACES + 1)]
        parts = [self._part(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        lines, hashes = [], []
        for i in range(PLACES):
            for j in range(i, PLACES):
                enough = self.size >= TWO_OPEN if i < j else (self.size >= ONE_OPEN) & (self.size < TWO_OPEN)
                at = np.flatnonzero(enough & (bounds[j + 1] > bounds[j]))
                left = self._sum[at] - parts[i][at] - (parts[j][at] if i < j else np.uint64(0))
                lines.append(at)
                hashes.append(mix(left + np.uint64(1 + i * PLACES + j)))
        return np.concatenate(lines), np.concatenate(hashes)


def _line_rows(batch: pa.RecordBatch, bitmap: np.ndarray) -> dict | None:
    """The lines with templates that the ``bitmap`` marks as recurring."""
    lines = _Lines(batch.column(2))
    line, opened = lines.opened()
    stay = marked(bitmap, opened)
    line, opened = line[stay], opened[stay]
    chosen = marked(bitmap, lines.whole)
    chosen[line] = True
    if not chosen.any():
        return None
    order = np.argsort(line, kind="stable")
    chosen = np.flatnonzero(chosen)
    bounds = np.append(np.searchsorted(line[order], chosen), len(line))
    rest = _rest_values(lines.words, lines.low, lines.high, lines.row)[chosen]
    row = pa.array(lines.row[chosen])
    filled = np.arange(len(lines.row)) - np.searchsorted(lines.row, lines.row)
    return {"key": batch.column(0).take(row), "text_hash": batch.column(1).take(row), "line": lines.number[chosen],
            "place": filled[chosen], "long": lines.size[chosen] >= LEAST_WORDS, "rest": [x.tobytes() for x in rest],
            "whole": lines.whole[chosen].view(np.int64),
            "opened": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(opened[order].view(np.int64)))}


def _recurring(lines: DataFrame, documents: int) -> DataFrame:
    """Every ``template`` of ``lines`` (with the ``rest`` of their texts) that stands in at least ``documents`` unlike texts."""
    frequent = lines.groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= documents).select("template").checkpoint()

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            templates, values = batch.column(0).to_numpy(), _as_values(batch.column(1))
            order = np.argsort(templates, kind="stable")
            bounds = np.flatnonzero(np.diff(templates[order])) + 1
            kept = [rows[k] for rows in np.split(order, bounds) for k in _unlike(values[rows], documents)]
            yield batch.take(pa.array(kept, pa.int64()))

    def enough(table: pa.Table) -> pa.Table:
        found = len(_unlike(_as_values(table["rest"]), documents)) >= documents
        return table.select(["template"]).slice(0, int(found))

    return (lines.join(beside_texts(frequent, frequent.count()), "template", "left_semi").select("template", "rest")
            .mapInArrow(some, "template bigint, rest binary").groupBy("template").applyInArrow(enough, "template bigint").checkpoint())


def drop_recurring_lines(df: DataFrame, text: str = "text", key: str = "doc_id", documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``df`` without the lines whose template recurs in at least ``documents`` unlike documents.

    Adds ``dropped_lines``, in place of a column of that name. Lines end with a line feed; null and empty texts and the order of what stays are
    left as they are. A text may end up empty. Equal rows are treated alike, null keys included.
    """
    keyed = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def templates(batch: pa.RecordBatch) -> np.ndarray:
        lines = _Lines(batch.column(0))
        return np.concatenate([lines.whole, lines.opened()[1]])

    bitmap, = recurring(keyed.select("text"), templates, min(documents, 255))
    sent = df.sparkSession.sparkContext.broadcast(bitmap)
    kind = df.schema[key].dataType.simpleString()
    lines = stored(map_texts(keyed, "text", f"key {kind}, text_hash bigint, line int, place int, long boolean, rest binary, "
                             "whole bigint, opened array<bigint>", lambda batch: _line_rows(batch, sent.value)))
    as_they_stand = _recurring(lines.select("rest", F.col("whole").alias("template")), documents)
    named = as_they_stand.select(F.col("template").alias("whole"))
    few = beside_texts(named, named.count())
    others = lines.join(few, "whole", "left_anti")
    with_fields = _recurring(others.select("rest", F.explode("opened").alias("template")), documents)
    place = ["key", "text_hash", "line", "place", "long"]
    found = lines.join(few, "whole", "left_semi").select(place).unionByName(
        others.select(*place, F.explode("opened").alias("template"))
        .join(beside_texts(with_fields, with_fields.count()), "template", "left_semi").select(place)).distinct()
    # Lines that follow each other make a run; a run of short lines only stays.
    run = F.col("place") - F.row_number().over(Window.partitionBy("key", "text_hash").orderBy("place"))
    dropped = (found.withColumn("run", run).groupBy("key", "text_hash", "run")
               .agg(F.max("long").alias("long"), F.collect_list("line").alias("lines")).where("long")
               .groupBy(F.col("key").alias("_line_key"), F.col("text_hash").alias("_line_text"))
               .agg(F.flatten(F.collect_list("lines")).alias("_lines")))
    rows = df.join(dropped, F.col(key).eqNullSafe(F.col("_line_key")) & (F.xxhash64(text) == F.col("_line_text")), "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("_lines", i)), "\n")
    return rows.select(*(F.when(F.col("_lines").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else F.col(c)
                         for c in df.columns if c != "dropped_lines"), F.coalesce(F.size("_lines"), F.lit(0)).alias("dropped_lines"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_recurring_lines(documents.select("doc_id", "text"))
