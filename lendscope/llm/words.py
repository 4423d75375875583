"""Words of text columns as 64-bit hashes, computed for whole Arrow batches.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Hashes depend on the bytes alone, so any task, at any time, gives a word the same one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text hashed at once; bounds the working memory whatever the length of a text.
SEGMENT_BYTES = 1 << 20

#: Numbers of a table that is broadcast to be joined to texts; a larger table is joined with a shuffle.
BROADCAST_NUMBERS = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * SEGMENT_BYTES), _powers(pow(_BASE, -1, 2**64), 2 * SEGMENT_BYTES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's first word number (one more at the end).

    ``gaps`` marks the byte values that part words.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~gaps[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column in order, and each row's first word number.

    ``lower`` folds A-Z (only) to lower case first.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends, lower), first


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the words that ``word_spans`` found."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        until = max(at + 1, int(np.searchsorted(ends, starts[at] + SEGMENT_BYTES, side="right")))
        low, high = int(starts[at]), int(ends[until - 1])
        up, down = (_UP, _DOWN) if high - low < len(_UP) else (
            _powers(_BASE, high - low + 1), _powers(pow(_BASE, -1, 2**64), high - low + 1))
        piece = data[low:high]
        total = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[_LOWER[piece] if lower else piece] * up[:high - low], out=total[1:])
        begin = starts[at:until] - low
        hashes[at:until] = mix((total[ends[at:until] - low] - total[begin]) * down[begin])
        at = until
    return hashes


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words, by its first word; order matters."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return mix(total)


def whole_runs(first: np.ndarray, n_words: int, length: int) -> np.ndarray:
    """True for each run start whose ``length`` words lie in one row."""
    n = max(0, n_words - length + 1)
    row_end = np.repeat(first[1:], np.diff(first))[:n]
    return np.arange(n) + length <= row_end


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; shorter texts have their whole sequence as one."""
    words, first = word_hashes(texts, lower=True)
    shingles = run_hashes(words, length)
    sets = []
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end - start >= length:
            sets.append(np.unique(shingles[start:end - length + 1]))
        else:
            sets.append(run_hashes(words[start:end], int(end - start)) if end > start else shingles[:0])
    return sets


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text at most (a longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            until = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, until - at)
            at = until


def map_texts(df: DataFrame, text: str | None, schema: str,
              work: Callable[[pa.RecordBatch], dict[str, object] | None]) -> DataFrame:
    """Apply ``work`` to batches of bounded text size; it returns the columns of ``schema``.

    Rows without a ``text`` column come in batches as they are.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text) if text else (b for b in batches if b.num_rows):
            columns = work(batch)
            if columns is not None:
                yield pa.RecordBatch.from_arrays(
                    [columns[f.name].cast(f.type) if isinstance(columns[f.name], pa.Array)
                     else pa.array(columns[f.name], type=f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


def beside_texts(df: DataFrame, numbers: int) -> DataFrame:
    """``df``, holding so many ``numbers``, marked for a broadcast if they are few: then the texts stay in place."""
    return F.broadcast(df) if numbers <= BROADCAST_NUMBERS else df


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose ``id`` is in ``ids``."""
    return texts.join(beside_texts(ids, ids.count()), "id", "left_semi")
