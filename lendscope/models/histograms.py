"""Trees and gradient histograms over arrays of binned rows.

Bins are counted from 1 here; 0 stands for a missing value.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

#: Rows that are worth a task of their own, and rows that one task gets at most.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 20_000, 1_000_000
#: Bytes of partial sums that are gathered as they are.
MOST_GATHERED = 32_000_000


def spread(df: DataFrame, rows: int, key: str) -> DataFrame:
    """``df`` dealt over as many tasks as its rows can keep busy.

    Small columns of many rows would otherwise share one task, which every pass of a training would wait for.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, min(cores, rows // LEAST_TASK_ROWS), -(-rows // MOST_TASK_ROWS)), key)


def array_blocks(rows: DataFrame, make: Callable[[pa.RecordBatch], tuple]) -> RDD:
    """Each Arrow batch of ``rows`` as the arrays that ``make`` returns."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(make(batch), protocol=5)], pa.binary())], ["block"])

    return rows.mapInArrow(pack, "block binary").rdd.map(lambda row: pickle.loads(row[0]))


def byte_rows(column: pa.Array, kind: type) -> np.ndarray:
    """The equally long byte strings of a column as rows of a matrix."""
    if not len(column):
        return np.zeros((0, 1), kind)
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]].view(kind).reshape(len(column), -1)


def next_nodes(feature: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The node that follows each node, by the bin of the node's feature.

    Children of n are 2n+1 and 2n+2; nodes without a feature (-1) lead to themselves. The last axis of ``left``
    has the bins that go left.
    """
    node = np.arange(feature.shape[-1])[:, None]
    return np.where(feature[..., None] < 0, node, 2 * node + 2 - left).astype(np.int32)


def walk(bins: np.ndarray, feature: np.ndarray, after: np.ndarray, levels: int, tree: np.ndarray | int = 0) -> np.ndarray:
    """The node that each row reaches after ``levels`` steps; ``tree`` says which of several trees a row takes.

    Fastest where ``bins`` lie in memory column by column.
    """
    nodes, slots = after.shape[-2:]
    column, after, flat = np.maximum(feature, 0).reshape(-1).astype(int) * len(bins), after.reshape(-1).astype(int), bins.reshape(-1, order="F")
    row, start, node = np.arange(len(bins)), tree * nodes, np.zeros(len(bins), int)
    for _ in range(levels):
        at = start + node
        node = after[at * slots + flat[column[at] + row]]
    return node


def add_sums(total: np.ndarray, place: np.ndarray, slots: int, bins: np.ndarray, columns: Sequence[int],
             gradient: np.ndarray, hessian: np.ndarray) -> None:
    """Add the rows to ``total``: gradient, hessian and count by column, place and bin."""
    first = place * slots
    for i, column in enumerate(columns):
        cell = first + bins[:, column]
        for k, values in enumerate((gradient, hessian, None)):
            total[k, i] += np.bincount(cell, values, total.shape[2])


def added_up(parts: RDD, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the arrays of all partitions; large ones are added up by the executors, each a share of the cells."""
    count = parts.getNumPartitions()
    if count * math.prod(shape) * 8 <= MOST_GATHERED:
        return sum(parts.collect(), np.zeros(shape))
    shares = min(count, parts.context.defaultParallelism)
    cut = parts.flatMap(lambda part: enumerate(np.array_split(part.reshape(-1), shares)))
    return np.concatenate([part for _, part in sorted(cut.reduceByKey(np.add, shares).collect(), key=lambda p: p[0])]).reshape(shape)
