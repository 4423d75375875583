"""Which hashes of a corpus recur, as a bitmap of fixed size that every executor can hold.

Most word runs of a corpus stand in one text only. Counting them one row each costs more shuffle than the
texts themselves; here they travel as packed differences of sorted four-byte numbers, and only those marked as recurring need
rows of their own afterwards. Distinct hashes may share a place, so a mark can be wrong, a missing mark can't.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendscope.llm.words import map_texts

#: A hash's place is a region, a layer and a bit. Counts are kept for every layer (2**33 places), the
#: bitmap joins the layers (2**27 bits, 16 MB). Regions are counted independently of each other.
REGION_BITS, LAYER_BITS, BIT_BITS = 10, 6, 17
_PLACES = 1 << (LAYER_BITS + BIT_BITS)
_BUFFER = 1 << 20


def _packed(hashes: np.ndarray) -> dict:
    places = np.sort(hashes.astype(np.uint64, copy=False) >> np.uint64(64 - REGION_BITS - LAYER_BITS - BIT_BITS))
    regions = np.arange(1 << REGION_BITS)
    bounds = np.append(np.searchsorted(places, regions * _PLACES), len(places))
    regions = regions[np.diff(bounds) > 0]
    data = (places & np.uint64(_PLACES - 1)).astype(np.uint32)
    return {"region": regions, "places": pa.array([_differences(data[bounds[r]:bounds[r + 1]]) for r in regions], pa.binary())}


def _differences(places: np.ndarray) -> bytes:
    """Sorted places as steps, all lowest bytes first: the higher ones are mostly zero, which compresses well."""
    return np.diff(places, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _summed(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(steps.reshape(4, -1).T).view(np.uint32).reshape(-1), dtype=np.uint32)


def _counted(batches: Iterator[pa.RecordBatch], least: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """Marks of each region; its places are counted (up to 255) as they arrive, so memory has a fixed bound."""
    region, counts = None, np.zeros(_PLACES, np.uint8)
    waiting, seen = [], np.zeros(0, np.uint32)

    def count() -> np.ndarray:
        places, times = np.unique(np.concatenate([*waiting, seen]), return_counts=True)
        times -= np.isin(places, seen, assume_unique=True)
        counts[places] = np.minimum(counts[places] + times, 255)
        waiting.clear()
        return places

    def row() -> pa.RecordBatch:
        marks = b""
        for k in least:
            bits = np.zeros(1 << BIT_BITS, bool)
            bits[seen[counts[seen] >= k] & ((1 << BIT_BITS) - 1)] = True
            marks += np.packbits(bits, bitorder="little").tobytes()
        counts[seen] = 0
        return pa.RecordBatch.from_pydict({"region": pa.array([region], pa.int32()), "marks": pa.array([marks], pa.binary())})

    for batch in batches:
        for number, places in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if number != region:
                if region is not None:
                    seen = count()
                    yield row()
                region, seen = number, seen[:0]
            waiting.append(_summed(np.frombuffer(places.as_buffer(), np.uint8)))
            if sum(map(len, waiting)) > _BUFFER:
                seen = count()
    if region is not None:
        seen = count()
        yield row()


def recurring(rows: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], *least: int, text: str = "text") -> list[np.ndarray]:
    """For each number in ``least`` (2 to 255) a bitmap that marks all hashes that come so often.

    ``hashes`` gives those of a batch of ``rows``, repeats included.
    """
    packed = map_texts(rows, text, "region int, places binary", lambda batch: _packed(hashes(batch)))
    found = (packed.repartition("region").sortWithinPartitions("region")
             .mapInArrow(lambda batches: _counted(batches, least), "region int, marks binary").toArrow())
    bitmaps = np.zeros((len(least), 1 << REGION_BITS, (1 << BIT_BITS) // 8), np.uint8)
    for region, marks in zip(found["region"].to_pylist(), found["marks"], strict=True):
        bitmaps[:, region] = np.frombuffer(marks.as_buffer(), np.uint8).reshape(len(least), -1)
    return list(bitmaps.reshape(len(least), -1))


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for each hash that the ``bitmap`` marks."""
    hashes = hashes.astype(np.uint64, copy=False)
    bit = ((hashes >> np.uint64(64 - REGION_BITS)) << np.uint64(BIT_BITS)) | (
        (hashes >> np.uint64(64 - REGION_BITS - LAYER_BITS - BIT_BITS)) & np.uint64((1 << BIT_BITS) - 1))
    bit = bit.astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
