"""Second-order histogram gradient boosting as Spark DataFrame jobs.

Training follows the histogram method of Chen and Guestrin (2016): features
are binned once from approximate quantiles; each tree grows level by level;
at each level every partition sums gradient, hessian and row count
per (task, node, feature, bin), and these sums are added up.  That histogram is bounded by tasks x nodes x
features x bins whatever the number of rows (and checked against a limit), so
it is gathered and each node's best split is found from cumulative sums over
its bins, as distributed histogram boosting does after its all-reduce.  Leaf
weights are ``-soft_threshold(G, l1) / (H + l2)``.

Several models train in the same pass through a ``task`` column: a grid of
candidates, cross-validation folds or business segments are simply rows
tagged with their task, each task with its own parameters.  A row may belong
to a task for fitting ('train') or only be scored by it (any other role), so
validation margins come for free.

Rows are binned once and kept as blocks of arrays, so a level is one job of one
stage that plans no query.  They are routed through small arrays that describe
the trees, so no join is needed to apply a tree.  Gradients are held once for
each tree, so a level reads only bins, gradient and hessian of the fitting
rows.  Margins are written down every few rounds; until then they are the
written ones plus the trees that changed since.

Supported: logistic and squared loss or a user objective returning gradient
and hessian columns, row weights (normalised to mean 1 per task so that
scaling all weights changes nothing), L1/L2 penalties, minimum hessian and
rows per leaf, leaf-count limits, per-round learning-rate and row-fraction
schedules, per-tree column sampling, categorical features split by sorted
gradient ratio, DART dropout (Rashmi and Gilad-Bachrach 2015), early
stopping and continued training from a stored model.
"""

from __future__ import annotations

import hashlib
import json
import math
import pickle
import random
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.functions.columns import sigmoid
from lendscope.models.histograms import add_sums, added_up, array_blocks, byte_rows, next_nodes, spread, walk
from lendscope.session import checkpoint_root, sql_settings

MISSING_BIN = -1
# Rows of one block, which a task holds at once.
BLOCK_ROWS = 65_536
# Upper bound on histogram cells (tasks x nodes x features x bins) gathered per tree level.
MAX_HISTOGRAM_ROWS = 20_000_000
# A category vocabulary above this size is not treated as categorical.
MAX_CATEGORIES = 256


@dataclass
class BoostParams:
    """Training parameters of one model (one task)."""

    rounds: int = 100
    depth: int = 4
    rate: float = 0.1
    row_fraction: float = 1.0
    col_fraction: float = 1.0
    bins: int = 64
    min_rows: int = 1
    min_hessian: float = 1e-3
    l1: float = 0.0
    l2: float = 1.0
    max_leaves: int | None = None
    objective: str = "logistic"
    drop_rate: float = 0.0
    skip_drop: float = 0.0
    max_drop: int = 50
    seed: int = 7
    rate_schedule: list[float] | None = None
    fraction_schedule: list[float] | None = None

    def rate_at(self, r: int) -> float:
        if self.rate_schedule is not None:
            return float(self.rate_schedule[min(r, len(self.rate_schedule) - 1)])
        return float(self.rate)

    def fraction_at(self, r: int) -> float:
        if self.fraction_schedule is not None:
            return float(self.fraction_schedule[min(r, len(self.fraction_schedule) - 1)])
        return float(self.row_fraction)

    @property
    def dart(self) -> bool:
        return self.drop_rate > 0


@dataclass
class Tree:
    """One regression tree in heap numbering (children of n are 2n+1 and 2n+2)."""

    feature: dict[int, int] = field(default_factory=dict)      # inner node -> feature index
    threshold: dict[int, int] = field(default_factory=dict)    # inner node -> last bin going left
    missing_left: dict[int, bool] = field(default_factory=dict)
    categories: dict[int, list[int]] = field(default_factory=dict)  # categorical node -> bins going left
    gain: dict[int, float] = field(default_factory=dict)
    leaf: dict[int, float] = field(default_factory=dict)       # leaf node -> value (already weighted)
    raw_leaf: dict[int, float] = field(default_factory=dict)   # leaf value before tree weight

    def scaled(self, weight: float) -> "Tree":
        t = Tree(dict(self.feature), dict(self.threshold), dict(self.missing_left), dict(self.categories),
                 dict(self.gain), {k: v * weight for k, v in self.raw_leaf.items()}, dict(self.raw_leaf))
        return t


def logistic_objective(margin: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and hessian of the log loss: ``p - y`` and ``p (1 - p)``."""
    p = _probability(margin)
    return p - label, p * (1.0 - p)


def squared_objective(margin: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return margin - label, np.ones(len(margin))


#: The objectives by name; a user's own one takes and returns columns.
OBJECTIVES: dict[str, Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]] = {
    "logistic": logistic_objective,
    "squared": squared_objective,
}


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -700.0, 700.0)))


# ---- binning ------------------------------------------------------------------------------------

@dataclass
class Binning:
    """Fitted bin edges (numeric) and vocabularies (categorical) per feature."""

    features: list[str]
    edges: dict[str, list[float]]
    categories: dict[str, list]

    def is_categorical(self, f: str) -> bool:
        return f in self.categories

    def bins_column(self) -> Column:
        """The bins of every feature as one byte string, two bytes each: 0 for a missing value or an unseen
        category, else one more than the number of edges <= x or the place of the category."""
        edges = [None if self.is_categorical(f) else np.array(self.edges[f]) for f in self.features]

        def pack(values: pa.Array) -> pa.Array:
            found = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), len(edges))
            bins = np.empty(found.shape, np.uint16)
            for i, cuts in enumerate(edges):
                x = found[:, i]
                bins[:, i] = x if cuts is None else np.where(np.isnan(x), 0, np.searchsorted(cuts, x, side="right") + 1)
            return _byte_strings(bins)

        return F.arrow_udf(pack, "binary")(F.array(*[self._value(f) for f in self.features]))

    def _value(self, f: str) -> Column:
        if not self.is_categorical(f):
            return F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(math.nan))
        if not self.categories[f]:
            return F.lit(0.0)
        return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in self.categories[f]]), F.col(f)), F.lit(0)).cast("double")

    def n_bins(self, f: str) -> int:
        return len(self.categories[f]) if self.is_categorical(f) else len(self.edges[f]) + 1

    def split_value(self, f: str, threshold: int) -> float | None:
        if self.is_categorical(f):
            return None
        edges = self.edges[f]
        # The top bin as threshold separates missing values from all present ones.
        return edges[threshold] if threshold < len(edges) else math.inf

    def to_json(self) -> dict:
        return {"features": self.features, "edges": self.edges, "categories": self.categories}

    @staticmethod
    def from_json(d: dict) -> "Binning":
        return Binning(d["features"], d["edges"], d["categories"])


def fit_binning(train: DataFrame, features: Sequence[str], bins: int = 64,
                categorical: Sequence[str] = (), accuracy: int = 10000) -> Binning:
    """Quantile edges for numeric features and sorted vocabularies for categorical ones.

    One aggregation pass; only the edges (features x bins values) reach the driver.
    """
    numeric = [f for f in features if f not in categorical]
    probs = [i / bins for i in range(1, bins)]
    edges: dict[str, list[float]] = {}
    if numeric:
        row = train.agg(*[F.expr(f"percentile_approx(CAST(`{f}` AS DOUBLE), {_sql_array(probs, 'double')}, {accuracy})").alias(f)
                          for f in numeric]).collect()[0]
        for f in numeric:
            vals = sorted({float(v) for v in (row[f] or []) if v is not None and not math.isnan(v)})
            edges[f] = vals
    cats: dict[str, list] = {}
    for f in categorical:
        n = train.select(f).distinct().count()
        if n > MAX_CATEGORIES:
            raise ValueError(f"categorical feature {f} has {n} levels (limit {MAX_CATEGORIES})")
        cats[f] = sorted([r[0] for r in train.select(f).distinct().collect() if r[0] is not None],
                         key=lambda v: (str(type(v)), v))
    return Binning(list(features), edges, cats)


# ---- tree routing -------------------------------------------------------------------------------

class _Forest:
    """Trees as arrays, by place in the sequence, task and node; ``leaves`` may replace the trees' own leaf values."""

    def __init__(self, trees: list[list[Tree | None]], depth: int, binning: Binning, leaves: list[list[dict[int, float]]] | None = None):
        self.depth = depth
        self.slots = max([binning.n_bins(f) for f in binning.features] + [1]) + 1
        shape = (len(trees), len(trees[0]) if trees else 0, 2 ** (depth + 1) - 1)
        self.feature, self.leaf = np.full(shape, -1, np.int16), np.zeros(shape)
        self.left = np.zeros((*shape, self.slots), bool)
        for i, tasks in enumerate(trees):
            for t, tree in enumerate(tasks):
                if tree is None:
                    continue
                for node, f in tree.feature.items():
                    self.feature[i, t, node] = f
                    if node in tree.categories:
                        self.left[i, t, node, [b + 1 for b in tree.categories[node] if b >= 0]] = True
                    else:
                        self.left[i, t, node, :tree.threshold.get(node, 0) + 2] = True
                    self.left[i, t, node, 0] = bool(tree.missing_left.get(node, False))
                for node, value in (leaves[i][t] if leaves else tree.leaf).items():
                    self.leaf[i, t, node] = value

    def nodes(self, place: int, bins: np.ndarray, task: np.ndarray, levels: int) -> np.ndarray:
        return walk(bins, self.feature[place], next_nodes(self.feature[place], self.left[place]), levels, task)

    def margins(self, start: np.ndarray, bins: np.ndarray, task: np.ndarray) -> np.ndarray:
        """``start`` plus the leaf values that each row reaches in the trees of its task."""
        total, bins = start.copy(), np.asfortranarray(bins)
        for i in range(len(self.feature)):
            total += self.leaf[i].reshape(-1)[task * self.leaf.shape[2] + self.nodes(i, bins, task, self.depth)]
        return total

    def added(self, start: Column, bins: str = "__bins", task: str = "__task") -> Column:
        """``start`` plus the leaf values that a row reaches in the trees of its task."""
        if not len(self.feature):
            return start

        def add(start: pa.Array, bins: pa.Array, task: pa.Array) -> pa.Array:
            return pa.array(self.margins(start.to_numpy(zero_copy_only=False), byte_rows(bins, np.uint16), task.to_numpy().astype(int)))

        return F.arrow_udf(add, T.DoubleType())(start, F.col(bins), F.col(task))


def _sql_array(values: list, kind: str) -> str:
    if kind == "int":
        body = ",".join(str(int(v)) for v in values)
    elif kind == "bool":
        body = ",".join("true" if v else "false" for v in values)
    else:
        body = ",".join(f"{float(v)!r}D" for v in values)
    return f"array({body})"


# ---- the model ----------------------------------------------------------------------------------

@dataclass
class BoostedModel:
    """A fitted ensemble per task, with its binning and (optionally) a stored scaler."""

    binning: Binning
    params: list[BoostParams]
    trees: list[list[Tree]]                   # per task
    base: list[float]                         # initial margin per task
    scaler: dict[str, tuple[float, float]] | None = None
    history: list[dict] = field(default_factory=list)

    @property
    def n_tasks(self) -> int:
        return len(self.trees)

    @property
    def depth(self) -> int:
        return max(p.depth for p in self.params)

    def truncated(self, rounds: int | list[int]) -> "BoostedModel":
        per = rounds if isinstance(rounds, list) else [rounds] * self.n_tasks
        return BoostedModel(self.binning, self.params, [t[:r] for t, r in zip(self.trees, per)], self.base,
                            self.scaler, self.history)

    def task_model(self, task: int) -> "BoostedModel":
        return BoostedModel(self.binning, [self.params[task]], [self.trees[task]], [self.base[task]],
                            self.scaler, self.history)

    def _scaled_input(self, df: DataFrame) -> DataFrame:
        if not self.scaler:
            return df
        from lendscope.operators.features import standard_scale

        return standard_scale(df, self.scaler)

    def margin_column(self, bins: str = "__bins", task: str = "__task") -> Column:
        """Sum of leaf values over every tree of the row's task, plus the task's base margin."""
        places = range(max(len(t) for t in self.trees))
        forest = _Forest([[t[i] if i < len(t) else None for t in self.trees] for i in places], self.depth, self.binning)
        return forest.added(F.expr(f"element_at({_sql_array(self.base, 'double')}, {task} + 1)"), bins, task)

    def transform(self, df: DataFrame, task_col: str | None = None, output: str = "y_predict",
                  margin_col: str | None = None) -> DataFrame:
        """Score rows: features are matched by name (a missing feature column fails)."""
        missing = [f for f in self.binning.features if f not in df.columns]
        if missing:
            raise ValueError(f"missing feature columns: {missing}")
        scaled = self._scaled_input(df)
        tmp = scaled.withColumn("__bins", self.binning.bins_column()).withColumn(
            "__task_ix", F.col(task_col).cast("int") if task_col else F.lit(0))
        margin = self.margin_column("__bins", "__task_ix")
        out = tmp.withColumn("__margin", margin)
        obj = self.params[0].objective
        pred = sigmoid(F.col("__margin")) if obj == "logistic" else F.col("__margin")
        out = out.withColumn(output, pred)
        if margin_col:
            out = out.withColumnRenamed("__margin", margin_col)
        else:
            out = out.drop("__margin")
        return out.drop("__bins", "__task_ix")

    # -- inspection -------------------------------------------------------------------------------

    def tree_rows(self) -> list[tuple]:
        rows = []
        for task, task_trees in enumerate(self.trees):
            for t_idx, t in enumerate(task_trees):
                nodes = sorted(set(t.feature) | set(t.leaf))
                for node in nodes:
                    if node in t.feature:
                        f = self.binning.features[t.feature[node]]
                        cats = t.categories.get(node)
                        rows.append((task, t_idx, node, f, self.binning.split_value(f, t.threshold.get(node, 0)),
                                     bool(t.missing_left.get(node, False)), 2 * node + 1, 2 * node + 2, None,
                                     float(t.gain.get(node, 0.0)),
                                     [self.binning.categories[f][b] for b in cats if b >= 0] if cats else None))
                    else:
                        # The initial margin is folded into the first tree, so leaf values sum to the margin.
                        leaf = float(t.leaf[node]) + (float(self.base[task]) if t_idx == 0 else 0.0)
                        rows.append((task, t_idx, node, None, None, None, None, None, leaf, None, None))
        return rows

    def tree_table(self, spark: SparkSession) -> DataFrame:
        """One row per tree node: split feature and value (x < value goes left, missing values
        follow ``missing_left``) and leaf values; summing a row's leaves over all trees gives its
        margin (the initial margin is part of the first tree's leaves)."""
        return spark.createDataFrame(
            self.tree_rows(),
            "task int, tree int, node int, feature string, split_value double, missing_left boolean, "
            "left int, right int, leaf_value double, gain double, left_categories array<string>")

    def importance(self, spark: SparkSession) -> DataFrame:
        """Per feature and task: split count, share of all splits, total gain, rank by split count."""
        table = self.tree_table(spark).filter(F.col("feature").isNotNull())
        per = table.groupBy("task", "feature").agg(F.count(F.lit(1)).cast("long").alias("fscore"),
                                                   F.sum("gain").alias("gain"))
        w_all = Window.partitionBy("task")
        w_rank = Window.partitionBy("task").orderBy(F.desc("fscore"), "feature")
        return per.select("task", "feature", "fscore", (F.col("fscore") / F.sum("fscore").over(w_all)).alias("share"),
                          "gain", F.row_number().over(w_rank).cast("int").alias("rank"))

    # -- storage ----------------------------------------------------------------------------------

    def meta_json(self) -> str:
        return json.dumps({
            "binning": self.binning.to_json(),
            "params": [asdict(p) for p in self.params],
            "base": self.base,
            "scaler": {k: list(v) for k, v in (self.scaler or {}).items()},
            "trees": [[{"feature": t.feature, "threshold": t.threshold, "missing_left": t.missing_left,
                        "categories": t.categories, "gain": t.gain, "leaf": t.leaf, "raw_leaf": t.raw_leaf}
                       for t in task_trees] for task_trees in self.trees],
        })

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model (node table as Parquet, full description as JSON) under ``path``."""
        self.tree_table(spark).write.mode("overwrite").parquet(f"{path}/nodes")
        spark.createDataFrame([(self.meta_json(),)], "model string").coalesce(1) \
            .write.mode("overwrite").json(f"{path}/model")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BoostedModel":
        text = spark.read.json(f"{path}/model").collect()[0]["model"]
        return BoostedModel.from_meta(text)

    @staticmethod
    def from_meta(text: str) -> "BoostedModel":
        d = json.loads(text)

        def ints(m):
            return {int(k): v for k, v in m.items()}

        trees = [[Tree(ints(t["feature"]), ints(t["threshold"]), {int(k): bool(v) for k, v in t["missing_left"].items()},
                       ints(t["categories"]), ints(t["gain"]), ints(t["leaf"]), ints(t["raw_leaf"]))
                  for t in task_trees] for task_trees in d["trees"]]
        scaler = {k: tuple(v) for k, v in d["scaler"].items()} or None
        return BoostedModel(Binning.from_json(d["binning"]), [BoostParams(**p) for p in d["params"]], trees,
                            d["base"], scaler)


# ---- training -----------------------------------------------------------------------------------

def _leaf_weight(g: float, h: float, l1: float, l2: float) -> float:
    st = math.copysign(max(abs(g) - l1, 0.0), g) if g != 0 else 0.0
    return -st / (h + l2) if (h + l2) > 0 else 0.0


class _Rows(NamedTuple):
    """Arrays of some rows with their margins; ``names`` decide which rows a tree samples."""

    names: list[bytes]
    task: np.ndarray
    role: np.ndarray
    y: np.ndarray
    w: np.ndarray
    bins: np.ndarray
    margin: np.ndarray


class _Gradients(NamedTuple):
    """The rows that one tree is fitted on."""

    task: np.ndarray
    bins: np.ndarray
    g: np.ndarray
    h: np.ndarray


def _floats(column: pa.Array) -> np.ndarray:
    """The values of a column; NaN for null."""
    return column.to_numpy(zero_copy_only=False).astype(float)


class _Trainer:
    def __init__(self, binning: Binning, params: list[BoostParams], objective_fn: Callable | None, roles: list[str]):
        self.binning = binning
        self.params = params
        self.k = len(params)
        self.depth = max(p.depth for p in params)
        self.m = 2 ** (self.depth + 1) - 1
        self.objective = objective_fn
        self.roles = roles
        self.n_features = len(binning.features)
        self.is_cat = [binning.is_categorical(f) for f in binning.features]
        self.max_bins = max([binning.n_bins(f) for f in binning.features] + [1])
        self.dart = any(p.dart for p in params)

    def rows(self, data: DataFrame, key: str, start: Column) -> RDD:
        """The rows of ``data`` in blocks, with ``start`` as their margins."""
        sampled = any(p.fraction_at(r) < 1.0 for p in self.params for r in range(max(len(p.fraction_schedule or []), 1)))
        name = F.concat_ws(":", F.col("__task").cast("string"), F.col(key).cast("string")) if sampled else F.lit("")
        role = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in self.roles]), F.col("__role")), F.lit(0))
        kind = np.uint8 if self.max_bins < 256 else np.uint16

        def make(batch: pa.RecordBatch) -> tuple:
            names = batch.column(0).cast(pa.binary()).to_pylist() if sampled else []
            task, role = (batch.column(i).to_numpy().astype(np.int32) for i in (1, 2))
            bins = np.asfortranarray(byte_rows(batch.column(5), np.uint16).astype(kind))
            return tuple(_Rows(names, task, role, _floats(batch.column(3)), _floats(batch.column(4)), bins, _floats(batch.column(6))))

        return array_blocks(data.select(name.alias("name"), "__task", role.alias("role"), "__y", "__w", "__bins", start.alias("start")), make).map(lambda block: _Rows(*block))

    def gradients(self, spark: SparkSession, rows: RDD, r: int, added: Callable[[_Rows], np.ndarray]) -> RDD:
        """Gradient and hessian of the fitting rows that round ``r`` samples, at the margins that ``added`` gives."""
        fits = self.roles.index("train") + 1
        shares, seed = np.array([p.fraction_at(r) for p in self.params]), self.params[0].seed

        def chosen(block: _Rows) -> _Rows:
            take = block.role == fits
            if (shares < 1.0).any():
                take &= _in_bag(block.names, f"bag:{seed}:{r}:", shares[block.task])
            at = np.flatnonzero(take)
            block = _Rows([], *[a[at] for a in block[1:5]], block.bins.T.take(at, axis=1).T, block.margin[at])
            return block._replace(margin=added(block))

        if self.objective is not None:
            return self._own_gradients(spark, rows.map(chosen))
        objective = OBJECTIVES[self.params[0].objective]

        def fill(block: _Rows) -> _Gradients:
            block = chosen(block)
            return _Gradients(block.task, block.bins, *[np.nan_to_num(a * block.w) for a in objective(block.margin, block.y)])

        return rows.map(fill)

    def _own_gradients(self, spark: SparkSession, rows: RDD) -> RDD:
        """Gradients by the columns of a user's objective."""
        kind, width = (np.uint8 if self.max_bins < 256 else np.uint16), self.n_features

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed in batch.column(0).to_pylist():
                    block = pickle.loads(packed)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block.task), _byte_strings(block.bins), *[pa.array(a, from_pandas=True) for a in (block.y, block.w, block.margin)]],
                        ["__task", "__bins", "__y", "__w", "__margin"])

        def make(batch: pa.RecordBatch) -> tuple:
            bins = np.asfortranarray(byte_rows(batch.column(1), kind).reshape(-1, width))
            return tuple(_Gradients(batch.column(0).to_numpy(), bins, _floats(batch.column(2)), _floats(batch.column(3))))

        packed = spark.createDataFrame(rows.map(lambda block: (pickle.dumps(block, protocol=5),)), "block binary")
        flat = packed.mapInArrow(unpack, "__task int, __bins binary, __y double, __w double, __margin double")
        g, h = self.objective(F.col("__margin"), F.col("__y"))
        weighted = [F.coalesce(c * F.col("__w"), F.lit(0.0)).alias(n) for c, n in ((g, "g"), (h, "h"))]
        return array_blocks(flat.select("__task", "__bins", *weighted), make).map(lambda block: _Gradients(*block))

    def allowed_features(self, task: int, r: int) -> list[int]:
        p = self.params[task]
        n = self.n_features
        if p.col_fraction >= 1.0:
            return list(range(n))
        rng = random.Random(p.seed * 1_000_003 + task * 10_007 + r)
        take = max(1, int(math.ceil(p.col_fraction * n)))
        return sorted(rng.sample(range(n), take))

    def level_sums(self, rows: RDD, trees: list[Tree], level: int, active: list[tuple[int, int]],
                   allowed: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Gradient, hessian and row count by ``active`` (task, node) pair, feature and bin, and the features each pair may use."""
        forest = _Forest([trees], self.depth, self.binning)
        columns = sorted({f for t, _ in active for f in allowed[t]})
        place_of = np.full((self.k, self.m), -1)
        for i, (t, node) in enumerate(active):
            place_of[t, node] = i
        shape = (3, len(columns), len(active) * forest.slots)

        def sums(blocks: Iterator[_Gradients]) -> Iterator[np.ndarray]:
            total = np.zeros(shape)
            for task, bins, g, h in blocks:
                place = place_of[task, forest.nodes(0, bins, task, level)]
                if (place < 0).any():
                    here = np.flatnonzero(place >= 0)
                    place, bins, g, h = place[here], bins.T.take(here, axis=1).T, g[here], h[here]
                add_sums(total, place, forest.slots, bins, columns, g, h)
            yield total

        total = np.zeros((len(active), 3, self.n_features, forest.slots))
        total[:, :, columns] = added_up(rows.mapPartitions(sums), shape).reshape(3, len(columns), len(active), -1).transpose(2, 0, 1, 3)
        tried = np.array([np.isin(np.arange(self.n_features), allowed[t]) for t, _ in active])
        return total, tried

    def grow_tree(self, r: int, rows: RDD, done: set[int] = frozenset()) -> list[Tree]:
        """Grow one tree per task for round ``r`` on ``rows`` with gradients; returns raw (unweighted) trees."""
        trees: list[Tree] = [Tree() for _ in range(self.k)]
        # node totals (G, H, C) of nodes that can still split, per task
        active: list[dict[int, tuple[float, float, int]]] = [dict() for _ in range(self.k)]
        leaves_count = [1] * self.k
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        allowed = [self.allowed_features(t, r) for t in range(self.k)]
        for level in range(self.depth):
            splittable = [t for t in range(self.k) if level < self.params[t].depth and t not in done]
            if not splittable:
                break
            open_nodes = [(t, node) for t in splittable for node in ([0] if level == 0 else active[t])]
            if not open_nodes:
                break
            n_groups = len(open_nodes) * self.n_features * (self.max_bins + 1)
            if n_groups > MAX_HISTOGRAM_ROWS:
                raise ValueError(f"histogram of {n_groups} cells exceeds {MAX_HISTOGRAM_ROWS}; "
                                 "lower bins, depth or the number of tasks trained together")
            winners = find_splits(open_nodes, *self.level_sums(rows, trees, level, open_nodes, allowed), self.params, self.is_cat)
            next_active: list[dict[int, tuple[float, float, int]]] = [dict() for _ in range(self.k)]
            for t in range(self.k):
                if t not in splittable:
                    next_active[t] = active[t]
            for t in splittable:
                p = self.params[t]
                cands = sorted(((node, w) for (tt, node), w in winners.items() if tt == t),
                               key=lambda nw: (-(nw[1]["best"]["gain"] if nw[1]["best"] else -1e300), nw[0]))
                for node, w in cands:
                    G, H, C = w["G"], w["H"], w["C"]
                    best = w["best"]
                    can_split = best is not None
                    if can_split and p.max_leaves is not None and leaves_count[t] + 1 > p.max_leaves:
                        can_split = False
                    if not can_split:
                        trees[t].raw_leaf[node] = _leaf_weight(G, H, p.l1, p.l2)
                        continue
                    f = best["f"]
                    trees[t].feature[node] = f
                    trees[t].threshold[node] = best["thr"]
                    trees[t].missing_left[node] = best["mleft"]
                    trees[t].gain[node] = best["gain"]
                    if best["cats"] is not None:
                        trees[t].categories[node] = list(best["cats"])
                    leaves_count[t] += 1
                    left = (best["gl"], best["hl"], best["cl"])
                    next_active[t][2 * node + 1] = left
                    next_active[t][2 * node + 2] = (G - left[0], H - left[1], C - left[2])
                # nodes that received no rows this level keep their known totals as a leaf
                expected = [0] if level == 0 else list(active[t].keys())
                for node in expected:
                    if (t, node) not in winners:
                        G, H, _ = active[t].get(node, (0.0, 0.0, 0))
                        trees[t].raw_leaf[node] = _leaf_weight(G, H, p.l1, p.l2)
            active = next_active
        rows.unpersist()
        # remaining active nodes at the depth limit become leaves
        for t in range(self.k):
            p = self.params[t]
            for node, (G, H, _) in active[t].items():
                trees[t].raw_leaf[node] = _leaf_weight(G, H, p.l1, p.l2)
        return trees

    def losses(self, rows: RDD, added: Callable[[_Rows], np.ndarray]) -> dict[tuple[int, str], float]:
        """Mean loss by task and role at the margins that ``added`` gives."""
        logistic, roles = self.params[0].objective == "logistic", [None, *self.roles]
        shape = (2, self.k * len(roles))

        def sums(blocks: Iterator[_Rows]) -> Iterator[np.ndarray]:
            total = np.zeros(shape)
            for block in blocks:
                margin, y = added(block), block.y
                if logistic:
                    p = np.clip(_probability(margin), 1e-15, 1 - 1e-15)
                    loss = -(y * np.log(p) + (1.0 - y) * np.log(1.0 - p))
                else:
                    loss = (margin - y) ** 2
                for i, values in enumerate((loss * block.w, block.w)):
                    total[i] += np.bincount(block.task * len(roles) + block.role, np.nan_to_num(values), shape[1])
            yield total

        loss, weight = added_up(rows.mapPartitions(sums), shape)
        return {(i // len(roles), roles[i % len(roles)]): float(loss[i] / weight[i]) for i in np.flatnonzero(weight)}


def _byte_strings(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as equally long byte strings."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(rows.tobytes())])


def _in_bag(names: list[bytes], prefix: str, share: np.ndarray) -> np.ndarray:
    """A repeatable choice of each row's share: rows whose hash lies below that share of all hashes."""
    start, digests = hashlib.md5(prefix.encode(), usedforsecurity=False), []
    for name in names:
        own = start.copy()
        own.update(name)
        digests.append(own.digest())
    return np.frombuffer(b"".join(digests), ">u4")[::4] < np.ceil(share * 2**32)


def train(frame: DataFrame, features: Sequence[str], params: BoostParams | list[BoostParams], label: str = "label",
          key: str = "uid", task_col: str | None = None, role_col: str | None = None, weight_col: str | None = None,
          categorical: Sequence[str] = (), objective: Callable | None = None, binning: Binning | None = None,
          init_model: BoostedModel | None = None, early_stopping: int | None = None,
          eval_every_round: bool = False, on_round: Callable[[int, DataFrame, Column], None] | None = None,
          checkpoint_every: int = 10, scaler: dict | None = None) -> BoostedModel:
    """Fit one boosted model per task.

    ``frame`` holds one row per (task, example) when ``task_col`` is given
    (tasks numbered 0..K-1), with ``role_col`` 'train' for fitting rows; other
    roles are scored every round (for validation losses, early stopping or the
    ``on_round`` callback) but never fitted.  Returns the fitted model, after
    early stopping the one of the best round; the
    per-round losses are in ``model.history`` when requested.
    """
    plist = params if isinstance(params, list) else [params]
    spark = frame.sparkSession
    checkpoint_root(spark)
    task = F.col(task_col).cast("int") if task_col else F.lit(0)
    role = F.col(role_col) if role_col else F.lit("train")
    weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    base_frame = frame.select(F.col(key), task.alias("__task"), role.alias("__role"),
                              F.col(label).cast("double").alias("__y"), weight.alias("__w"), *features)
    # Binning, weight and base-rate statistics each scan the input: keep it rather than recompute its lineage.
    base_frame = base_frame.persist(StorageLevel.MEMORY_AND_DISK)
    if binning is None:
        binning = init_model.binning if init_model else fit_binning(
            base_frame.filter(F.col("__role") == "train"), features, max(p.bins for p in plist), categorical)
    # normalise weights to mean 1 over the fitting rows of each task
    sizes = base_frame.groupBy("__task", "__role").agg(F.avg("__w").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    wmeans = {int(r["__task"]): float(r["m"]) for r in sizes if r["__role"] == "train" and r["m"] is not None}
    k = len(plist)
    scale = [1.0 / wmeans[t] if wmeans.get(t) else 1.0 for t in range(k)]
    data = spread(base_frame, sum(r["n"] for r in sizes), key).select(
        key, "__task", "__role", "__y",
        (F.col("__w") * F.expr(f"element_at({_sql_array(scale, 'double')}, __task + 1)")).alias("__w"),
        binning.bins_column().alias("__bins")).persist(StorageLevel.MEMORY_AND_DISK)
    trainer = _Trainer(binning, plist, objective, sorted({"train"} | {r["__role"] for r in sizes} - {None}))

    if init_model is not None:
        base = list(init_model.base)
        trees = [list(t) for t in init_model.trees]
        init_margin = init_model.margin_column("__bins", "__task")
    else:
        means = {int(r["__task"]): float(r["m"]) for r in data.filter(F.col("__role") == "train")
                 .groupBy("__task").agg((F.sum(F.col("__y") * F.col("__w")) / F.sum("__w")).alias("m")).collect()}
        base = []
        for t in range(k):
            mu = means.get(t, 0.5 if plist[t].objective == "logistic" else 0.0)
            if plist[t].objective == "logistic":
                mu = min(max(mu, 1e-6), 1 - 1e-6)
                base.append(math.log(mu / (1 - mu)))
            elif plist[t].objective == "squared":
                base.append(mu)
            else:
                base.append(0.0)
        if objective is not None:
            base = _newton_base(data, objective, base)
        trees = [[] for _ in range(k)]
        init_margin = F.expr(f"element_at({_sql_array(base, 'double')}, __task + 1)")
    start_round = len(trees[0]) if trees else 0
    weights: list[list[float]] = [[1.0] * len(t) for t in trees]
    # Weights of the trees that the written margins hold.
    held = [list(w) for w in weights]
    # Equal settings for every tree, so that the queries of a user's objective are compiled once.
    growing = {"spark.sql.adaptive.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": str(BLOCK_ROWS)}
    with sql_settings(spark, growing):
        current = trainer.rows(data, key, init_margin).persist(StorageLevel.MEMORY_AND_DISK)
    current.count()
    if on_round is None:
        data.unpersist()
        base_frame.unpersist()
    history: list[dict] = []
    best_loss, best_round, since_best = math.inf, 0, 0
    total_rounds = max(p.rounds for p in plist)
    rng = random.Random(plist[0].seed)

    def margin_now(dropped: list[set[int]]) -> Callable[[_Rows], np.ndarray]:
        """The written margins, changed by each tree whose weight is another one now; dropped trees weigh nothing."""
        change = [{i: (0.0 if i in dropped[t] else w) - (held[t][i] if i < len(held[t]) else 0.0) for i, w in enumerate(weights[t])}
                  for t in range(k)]
        places = [i for i in range(len(weights[0])) if any(c[i] for c in change)]
        leaves = [[{n: v * change[t][i] for n, v in trees[t][i].raw_leaf.items()} for t in range(k)] for i in places]
        changed = _Forest([[trees[t][i] for t in range(k)] for i in places], trainer.depth, binning, leaves)
        return lambda rows: changed.margins(rows.margin, rows.bins, rows.task)

    with sql_settings(spark, growing):
        for r in range(start_round, start_round + total_rounds):
            dropped: list[set[int]] = [set() for _ in range(k)]
            for t, p in enumerate(plist):
                if trainer.dart and r > start_round and rng.random() >= p.skip_drop:
                    dropped[t] = set([i for i in range(start_round, r) if rng.random() < p.drop_rate][:p.max_drop])
            done = {t for t in range(k) if r - start_round >= plist[t].rounds}
            raw = trainer.grow_tree(r, trainer.gradients(spark, current, r, margin_now(dropped)), done)
            for t in range(k):
                p = plist[t]
                if t in done:
                    trees[t].append(Tree(leaf={0: 0.0}, raw_leaf={0: 0.0}))
                    weights[t].append(0.0)
                    continue
                weight = p.rate_at(r)
                if dropped[t]:
                    factor = len(dropped[t]) / (len(dropped[t]) + weight)
                    weight /= len(dropped[t]) + weight
                    for i in dropped[t]:
                        weights[t][i] *= factor
                        trees[t][i] = trees[t][i].scaled(weights[t][i])
                weights[t].append(weight)
                trees[t].append(raw[t].scaled(weight))
            if checkpoint_every and (r + 1 - start_round) % checkpoint_every == 0 and r + 1 < start_round + total_rounds:
                now = margin_now([set()] * k)
                before, current = current, current.map(lambda rows, now=now: rows._replace(margin=now(rows))).persist(StorageLevel.MEMORY_AND_DISK)
                current.count()
                before.unpersist()
                held = [list(w) for w in weights]
            if on_round is not None:
                so_far = BoostedModel(binning, plist, trees, base)
                on_round(r + 1, data.withColumn("__margin", so_far.margin_column()), F.col("__margin"))
            if eval_every_round or early_stopping:
                losses = trainer.losses(current, margin_now([set()] * k))
                history.append({"round": r + 1, **{f"{role}_{t}": v for (t, role), v in losses.items()}})
                if early_stopping:
                    v = min(val for (t, role), val in losses.items() if role != "train")
                    if v < best_loss - 1e-15:
                        best_loss, best_round, since_best = v, r + 1, 0
                    else:
                        since_best += 1
                        if since_best >= early_stopping:
                            break
    current.unpersist()
    data.unpersist()
    base_frame.unpersist()
    model = BoostedModel(binning, plist, trees, base, scaler, history)
    if early_stopping:
        model.history.append({"best_round": best_round})
        model = model.truncated(best_round)
    return model


def _newton_base(data: DataFrame, objective: Callable, start: list[float], steps: int = 8) -> list[float]:
    """The best constant margin per task for a user objective, by Newton steps on the training rows.

    Each step is one grouped sum of gradient and hessian per task; for the
    logistic objective it converges to the log-odds of the base rate.
    """
    base = list(start)
    rows = data.filter(F.col("__role") == "train")
    for _ in range(steps):
        margin = F.expr(f"element_at({_sql_array(base, 'double')}, __task + 1)")
        g, h = objective(margin, F.col("__y"))
        sums = rows.groupBy("__task").agg(F.sum(g * F.col("__w")).alias("g"), F.sum(h * F.col("__w")).alias("h"))
        for r in sums.collect():
            t = int(r["__task"])
            if r["h"]:
                base[t] -= float(r["g"]) / float(r["h"])
    return base


def find_splits(keys: list[tuple[int, int]], sums: np.ndarray, tried: np.ndarray, params: list[BoostParams],
                is_cat: list[bool]) -> dict[tuple[int, int], dict]:
    """Best split of every (task, node) of ``keys`` from its gradient histogram; those without rows have none.

    ``sums`` has the gradient, hessian and count of each key by feature and bin
    (missing values first), ``tried`` the features that each key may use.  Numeric
    features try every bin boundary with missing values sent left and right;
    categorical features order their categories by gradient ratio and try every
    prefix.  Ties go to the lower feature, then the lower bin, then missing-left.
    """
    out: dict[tuple[int, int], dict] = {}
    present = tried & (sums[:, 2].sum(axis=2) > 0)
    filled = np.flatnonzero(present.any(axis=1))
    if not len(filled):
        return out
    keys, present = np.array(keys)[filled], present[filled]
    g, h, c = (np.where(present[:, :, None], sums[filled, i], 0.0) for i in range(3))
    n, width = len(keys), sums.shape[3]
    max_bins = width - 1
    first = np.argmax(present, axis=1)
    G = g[np.arange(n), first].sum(axis=1)
    H = h[np.arange(n), first].sum(axis=1)
    C = c[np.arange(n), first].sum(axis=1)
    tasks = keys[:, 0].astype(int)
    l1 = np.array([params[t].l1 for t in tasks])[:, None, None]
    l2 = np.array([params[t].l2 for t in tasks])[:, None, None]
    min_h = np.array([params[t].min_hessian for t in tasks])[:, None, None]
    min_c = np.array([params[t].min_rows for t in tasks])[:, None, None]

    def score(gs, hs, a1, a2):
        st = np.sign(gs) * np.maximum(np.abs(gs) - a1, 0.0)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(hs + a2 > 0, st * st / (hs + a2), 0.0)

    parent = score(G[:, None, None], H[:, None, None], l1, l2)
    gl = np.cumsum(g[:, :, 1:], axis=2)
    hl = np.cumsum(h[:, :, 1:], axis=2)
    cl = np.cumsum(c[:, :, 1:], axis=2)
    numeric = ~np.array(is_cat, dtype=bool)
    best_gain = np.full(n, -np.inf)
    best: list[dict | None] = [None] * n
    for mleft in (True, False):
        GL = gl + (g[:, :, :1] if mleft else 0.0)
        HL = hl + (h[:, :, :1] if mleft else 0.0)
        CL = cl + (c[:, :, :1] if mleft else 0.0)
        GR, HR, CR = G[:, None, None] - GL, H[:, None, None] - HL, C[:, None, None] - CL
        gain = score(GL, HL, l1, l2) + score(GR, HR, l1, l2) - parent
        ok = (HL >= min_h) & (HR >= min_h) & (CL >= min_c) & (CR >= min_c) & (gain > 1e-12)
        ok &= present[:, :, None] & numeric[None, :, None]
        gain = np.where(ok, gain, -np.inf)
        flat = gain.reshape(n, -1)
        pick = np.argmax(flat, axis=1)
        for i in range(n):
            v = flat[i, pick[i]]
            if v > best_gain[i] and np.isfinite(v):
                f, b = divmod(int(pick[i]), max_bins)
                best_gain[i] = v
                best[i] = {"gain": float(v), "f": f, "thr": b, "mleft": mleft, "gl": float(GL[i, f, b]),
                           "hl": float(HL[i, f, b]), "cl": int(CL[i, f, b]), "cats": None}
    for f in [j for j, cat in enumerate(is_cat) if cat]:
        for i in range(n):
            if not present[i, f]:
                continue
            t = tasks[i]
            p = params[t]
            cats = [s for s in range(width) if c[i, f, s] > 0]
            cats.sort(key=lambda s: (g[i, f, s] / (h[i, f, s] + p.l2), s))
            cg = ch = cc = 0.0
            for k, s in enumerate(cats[:-1]):
                cg, ch, cc = cg + g[i, f, s], ch + h[i, f, s], cc + c[i, f, s]
                gr, hr, cr = G[i] - cg, H[i] - ch, C[i] - cc
                if ch < p.min_hessian or hr < p.min_hessian or cc < p.min_rows or cr < p.min_rows:
                    continue
                v = float(score(cg, ch, p.l1, p.l2) + score(gr, hr, p.l1, p.l2)
                          - score(G[i], H[i], p.l1, p.l2))
                if v > 1e-12 and (v > best_gain[i] or (v == best_gain[i] and best[i] and f < best[i]["f"])):
                    left = [b - 1 for b in cats[: k + 1]]
                    best_gain[i] = v
                    best[i] = {"gain": v, "f": f, "thr": 0, "mleft": MISSING_BIN in left, "gl": float(cg),
                               "hl": float(ch), "cl": int(cc), "cats": left}
    for i, (t, node) in enumerate(keys):
        out[(int(t), int(node))] = {"G": float(G[i]), "H": float(H[i]), "C": int(C[i]), "best": best[i]}
    return out
