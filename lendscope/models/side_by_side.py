"""Boosted models with different parameters that grow side by side over the same rows.

Every row is held once, whatever the number of models: blocks of rows carry their bins, labels and an array
of margins, one for each model. A tree level is one pass over the blocks. Each partition sums gradients and
hessians by model, node, feature and bin; these histograms are added up by model on the executors, which also
choose the splits there. Only the splits reach the driver.
"""

from __future__ import annotations

import math
import pickle
import random
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.models.booster import BoostedModel, BoostParams, Tree, fit_binning
from lendscope.models.histograms import add_sums, array_blocks, byte_rows, next_nodes, spread, walk
from lendscope.session import checkpoint_root, sql_settings

BLOCK_ROWS = 16_384
#: Rounds after which margins are written down; until then they are only held by the executors.
KEEP_EVERY = 10


@dataclass
class _Trees:
    """One tree for each model, as arrays by model and node (children of n are 2n+1 and 2n+2)."""

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    leaf: np.ndarray
    gain: np.ndarray

    @staticmethod
    def empty(models: int, depth: int) -> "_Trees":
        shape = (models, 2 ** (depth + 1) - 1)
        return _Trees(np.full(shape, -1), np.zeros(shape, int), np.zeros(shape, bool), np.zeros(shape), np.zeros(shape))

    def after(self, slots: int) -> np.ndarray:
        """The node that follows each node, by model, node and bin (0 for a missing value)."""
        bins = np.arange(slots)
        return next_nodes(self.feature, np.where(bins == 0, self.missing_left[..., None], bins - 1 <= self.threshold[..., None]))

    def values(self, bins: np.ndarray) -> np.ndarray:
        """The leaf value that each row reaches in each model's tree."""
        after, levels = self.after(256), int(math.log2(self.leaf.shape[1] + 1)) - 1
        return np.stack([leaf[walk(bins, f, a, levels)] for leaf, f, a in zip(self.leaf, self.feature, after, strict=True)], axis=1)


class _Block(NamedTuple):
    """The arrays of one block of rows; margins have a column for each model."""

    keys: np.ndarray
    bins: np.ndarray
    labels: np.ndarray
    fitted: np.ndarray
    margins: np.ndarray


def _in_sample(keys: np.ndarray, seed: int, share: float) -> np.ndarray:
    """A repeatable choice of about ``share`` of the keys."""
    x = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed * 0x632BE59BD9B4E019 % 2**64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) / 2.0**64 < share


def _score(g: np.ndarray, h: np.ndarray, p: BoostParams) -> np.ndarray:
    return np.maximum(np.abs(g) - p.l1, 0.0) ** 2 / np.maximum(h + p.l2, 1e-12)


def _weight(g: np.ndarray, h: np.ndarray, p: BoostParams) -> np.ndarray:
    return -np.sign(g) * np.maximum(np.abs(g) - p.l1, 0.0) / np.maximum(h + p.l2, 1e-12)


def _best_splits(sums: np.ndarray, columns: list[int], p: BoostParams) -> dict:
    """The best split of each node of a level; ``sums`` has node, feature, bin (missing first) and g, h, count.

    Ties go to missing values on the left, the lower feature and then the lower bin.
    """
    total = sums[:, 0].sum(axis=1)
    best = {"feature": np.full(len(sums), -1), "threshold": np.zeros(len(sums), int), "missing_left": np.zeros(len(sums), bool),
            "gain": np.zeros(len(sums)), "own": _weight(total[:, 0], total[:, 1], p), "sides": np.zeros((len(sums), 2))}
    running = np.cumsum(sums[:, :, 1:], axis=2)
    for missing_left in (True, False):
        left = running + sums[:, :, :1] * missing_left
        right = total[:, None, None] - left
        gain = (_score(left[..., 0], left[..., 1], p) + _score(right[..., 0], right[..., 1], p)
                - _score(total[:, 0], total[:, 1], p)[:, None, None])
        fits = (np.minimum(left[..., 1], right[..., 1]) >= p.min_hessian) & (np.minimum(left[..., 2], right[..., 2]) >= max(p.min_rows, 1))
        flat = np.where(fits, gain, 0.0).reshape(len(sums), -1)
        pick = flat.argmax(axis=1)
        for node in np.flatnonzero(flat[np.arange(len(sums)), pick] > best["gain"] + 1e-12):
            feature, threshold = divmod(int(pick[node]), running.shape[2])
            sides = np.stack([left[node, feature, threshold], right[node, feature, threshold]])
            best["feature"][node], best["threshold"][node] = columns[feature], threshold
            best["missing_left"][node], best["gain"][node] = missing_left, flat[node, pick[node]]
            best["sides"][node] = _weight(sides[:, 0], sides[:, 1], p)
    return best


def train_side_by_side(frame: DataFrame, features: Sequence[str], params: list[BoostParams], fitted: str, label: str = "label",
                       key: str = "uid", on_kept: Callable[[int, DataFrame], None] | None = None) -> BoostedModel:
    """Fit one logistic model for each of ``params`` on the rows where the column ``fitted`` is true.

    All have the same number of rounds, bins and sampling shares, and draw the same rows and columns. Every
    ``KEEP_EVERY`` rounds and at the end ``on_kept`` gets the number of rounds and a frame with ``key``,
    ``model``, ``label``, ``fitted`` and ``margin`` of every row and model. Features are numeric, up to 254 bins.
    """
    shared = params[0]
    if any((p.rounds, p.bins, p.row_fraction, p.col_fraction) != (shared.rounds, shared.bins, shared.row_fraction, shared.col_fraction)
           for p in params) or shared.bins > 254:
        raise ValueError("models that grow side by side need equal rounds, bins (254 at most) and sampling shares")
    checkpoint_root(frame.sparkSession)
    depth, models, width = max(p.depth for p in params), len(params), len(features)
    rows = frame.select(F.col(key).cast("bigint").alias("key"), F.col(label).cast("double").alias("label"), F.col(fitted).alias("fitted"), *features).persist()
    binning = fit_binning(rows.where("fitted"), features, shared.bins)
    count, mean = rows.agg(F.count(F.lit(1)), F.avg(F.when(F.col("fitted"), F.col("label")))).first()
    mean = min(max(mean or 0.5, 1e-6), 1 - 1e-6)
    base = math.log(mean / (1 - mean))

    def make(batch: pa.RecordBatch) -> tuple:
        keys, labels, fitted = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2, 3))
        bins = np.asfortranarray(byte_rows(batch.column(1), np.uint16).astype(np.uint8))
        return keys, bins, labels, fitted, np.full((len(keys), models), base, order="F")

    with sql_settings(frame.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BLOCK_ROWS)}):
        packed = array_blocks(spread(rows, count, "key").select("key", binning.bins_column().alias("bins"), "label", "fitted"), make)
        blocks = packed.map(lambda block: _Block(*block)).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.count()
    rows.unpersist()
    slots = max(binning.n_bins(f) for f in features) + 1
    trees: list[_Trees] = []

    def level_splits(level: int, tree: _Trees, number: int, columns: list[int]) -> dict[int, dict]:
        first, nodes = 2**level - 1, 2**level

        def sums(parts: Iterator[_Block]) -> Iterator[tuple[int, np.ndarray]]:
            total, after = np.zeros((models, 3, len(columns), nodes * slots)), tree.after(slots)
            for block in parts:
                take = np.flatnonzero(block.fitted & _in_sample(block.keys, shared.seed + number, shared.row_fraction))
                bins, labels = block.bins.T.take(take, axis=1).T, block.labels[take]
                for model in range(models):
                    p = 1 / (1 + np.exp(-block.margins[take, model]))
                    g, h, node = p - labels, p * (1 - p), walk(bins, tree.feature[model], after[model], level) - first
                    if (node >= 0).all():
                        add_sums(total[model], node, slots, bins, columns, g, h)
                    else:
                        here = np.flatnonzero(node >= 0)
                        add_sums(total[model], node[here], slots, bins.T.take(here, axis=1).T, columns, g[here], h[here])
            yield from enumerate(total)

        def choose(found: tuple[int, np.ndarray]) -> tuple[int, dict]:
            model, total = found
            return model, _best_splits(total.reshape(3, len(columns), nodes, slots).transpose(2, 1, 3, 0), columns, params[model])

        return dict(blocks.mapPartitions(sums).reduceByKey(np.add, min(models, blocks.getNumPartitions())).map(choose).collect())

    for number in range(shared.rounds):
        chosen = random.Random(shared.seed * 1_000_003 + number)
        columns = sorted(chosen.sample(range(width), max(1, math.ceil(shared.col_fraction * width))))
        tree = _Trees.empty(models, depth)
        for level in range(depth):
            for model, best in level_splits(level, tree, number, columns).items():
                p = params[model]
                if level == 0:
                    tree.leaf[model, 0] = best["own"][0] * p.rate
                if level >= p.depth:
                    continue
                split = np.flatnonzero(best["feature"] >= 0)
                at = split + 2**level - 1
                tree.feature[model, at], tree.threshold[model, at] = best["feature"][split], best["threshold"][split]
                tree.missing_left[model, at], tree.gain[model, at] = best["missing_left"][split], best["gain"][split]
                sides = best["sides"][split] * p.rate
                tree.leaf[model, 2 * at + 1], tree.leaf[model, 2 * at + 2] = sides[:, 0], sides[:, 1]
        trees.append(tree)
        advanced = blocks.map(lambda block, tree=tree: block._replace(margins=block.margins + tree.values(block.bins)))
        before, blocks = blocks, advanced.persist(StorageLevel.MEMORY_AND_DISK)
        keep, last = (number + 1) % KEEP_EVERY == 0, number + 1 == shared.rounds
        if keep and not last:
            blocks.checkpoint()
        blocks.count()
        before.unpersist()
        if on_kept and (keep or last):
            on_kept(number + 1, _margins(frame.sparkSession, blocks, models).withColumnRenamed("key", key).withColumnRenamed("label", label))
    blocks.unpersist()
    return BoostedModel(binning, params, [[_as_tree(t, m) for t in trees] for m in range(models)], [base] * models)


def _margins(spark: SparkSession, blocks: RDD, models: int) -> DataFrame:
    """One row for each example and model."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                block = pickle.loads(packed)
                each = lambda values: np.repeat(values, models)
                yield pa.RecordBatch.from_pydict({
                    "key": each(block.keys), "model": np.tile(np.arange(models, dtype=np.int32), len(block.keys)),
                    "label": each(block.labels), "fitted": each(block.fitted), "margin": block.margins.reshape(-1)})

    packed = spark.createDataFrame(blocks.map(lambda block: (pickle.dumps(block, protocol=5),)), "block binary")
    return packed.mapInArrow(unpack, "key bigint, model int, label double, fitted boolean, margin double")


def _as_tree(trees: _Trees, model: int) -> Tree:
    inner = {int(n) for n in np.flatnonzero(trees.feature[model] >= 0)}
    leaves = {c for n in inner for c in (2 * n + 1, 2 * n + 2)} - inner if inner else {0}
    pick = lambda array, kind: {n: kind(array[model, n]) for n in inner}
    values = {n: float(trees.leaf[model, n]) for n in leaves}
    return Tree(pick(trees.feature, int), pick(trees.threshold, int), pick(trees.missing_left, bool), {}, pick(trees.gain, float), values, dict(values))
