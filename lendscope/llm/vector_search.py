"""Nearest neighbours by cosine, with inverted lists and an adaptive scan of dimensions.

Vectors are scaled to length one and dealt to lists by their nearest centre. A query looks into the lists
nearest to it first, and then into every other one that is wide and near enough to hold a vector nearer than
those found: marked clusters leave few such lists, even spread leaves most. There, vectors are rotated at random, so that a few dimensions tell how far a whole vector is
likely to be; after each block of columns, candidates that are almost certainly too far are abandoned.
Scores are computed afresh from the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors that centres are found from at most; every vector is put into a list.
SAMPLE_ROWS = 20_000
MOST_LISTS = 2048
#: Lists that a query looks into first, at least, and the share of all lists. They set how near others must be.
LEAST_PROBED, PROBED_SHARE = 8, 0.1
#: Vectors and queries that are compared in one task at most.
CHUNK_ROWS = 4000
#: Columns of a block, and how sure a test must be: larger values abandon later.
BLOCK_COLUMNS, CERTAINTY = 16, 2.1


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.array([np.asarray(v, dtype=float) for v in (column.to_pylist() if isinstance(column, pa.Array) else column)])


def find_centres(vectors: np.ndarray, lists: int) -> np.ndarray:
    """Centres of ``lists`` groups of unit vectors."""
    draw = np.random.default_rng(0)
    centres = vectors[np.sort(draw.choice(len(vectors), lists, replace=False))]
    for _ in range(8):
        nearest = (vectors @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, vectors)
        filled = np.abs(total).max(axis=1) > 1e-9
        centres[filled] = _unit(total[filled])
    return centres


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(1).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def scan(query: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows of ``vectors`` that are likely to hold the ``k`` nearest to ``query``, by blocks of columns."""
    width = len(query)
    rows = np.arange(len(vectors))
    if len(rows) <= k:
        return rows
    guess = ((vectors[:8 * k] - query) ** 2).sum(axis=1)
    limit = np.partition(guess, min(k, len(guess)) - 1)[min(k, len(guess)) - 1] if len(guess) >= k else np.inf
    far = np.zeros(len(rows))
    for start in range(0, width, BLOCK_COLUMNS):
        end = min(width, start + BLOCK_COLUMNS)
        far += ((vectors[rows, start:end] - query[start:end]) ** 2).sum(axis=1)
        slack = (1 + CERTAINTY / np.sqrt(end)) ** 2 if end < width else 1 + 1e-9
        near = far * (width / end) <= limit * slack + 1e-12
        rows, far = rows[near], far[near]
    return rows[np.argsort(far, kind="stable")[:k]] if len(rows) > k else rows


def usable(vector: str, width: int) -> Column:
    """True for vectors of ``width`` finite numbers that aren't all zero."""
    infinite = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == width) & ~infinite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(df: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score`` (cosine); equal scores go to the smaller
    key first. Null, zero and non-finite vectors, vectors of another length than most (the longer one of equally
    frequent lengths), and rows without a key take no part. Rows that repeat a key count once. Equal vectors are compared once.
    """
    rows = df.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks"))
    widths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("width")).count()
    width = widths.agg(F.max(F.struct("count", "width"))["width"]).first()[0] or 1
    rows = rows.where(usable("vector", width))
    # A query needs the k + 1 smallest keys of equal vectors at most, itself among them.
    by_vector = Window.partitionBy("vector").orderBy("id")
    held = (rows.select("id", "vector").withColumn("place", F.dense_rank().over(by_vector)).where(F.col("place") <= k + 1)
            .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")).withColumn("first", F.col("ids")[0]).checkpoint())
    total = held.count()
    spark = df.sparkSession
    schema = f"query_id bigint, rank int, {key} bigint, score double"
    if not total:
        return spark.createDataFrame([], schema)

    sample = held.select("vector").orderBy(F.xxhash64("first")).limit(SAMPLE_ROWS) if total > SAMPLE_ROWS else held.select("vector")
    sample = _unit(_matrix([r[0] for r in sample.collect()]))
    centres = find_centres(sample, int(min(MOST_LISTS, max(1, total**0.5), len(sample))))
    sent = spark.sparkContext.broadcast(centres)

    def angles(vectors: pa.Array) -> np.ndarray:
        return np.arccos(np.clip(_unit(_matrix(vectors)) @ sent.value.T, -1, 1))

    def own_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                angle = angles(batch.column(1))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(angle.argmin(axis=1).astype(np.int32)), pa.array(angle.min(axis=1))],
                                                 [*batch.schema.names, "list", "angle"])

    listed = held.select("first", "vector").mapInArrow(own_list, "first bigint, vector array<double>, list int, angle double").checkpoint()
    radius = np.full(len(centres), -np.inf)
    for row in listed.groupBy("list").agg(F.max("angle")).collect():
        radius[row[0]] = row[1]
    probes = max(LEAST_PROBED, int(PROBED_SHARE * len(centres)))

    def lists_to_ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest lists of a query without a ``limit``, else the others that may hold a vector within that angle."""
        for batch in batches:
            if batch.num_rows:
                angle, limit = angles(batch.column(1)), batch.column(2).to_numpy(zero_copy_only=False)[:, None]
                first = np.argsort(np.argsort(angle, axis=1, kind="stable"), axis=1) < probes
                ask = np.where(np.isnan(limit), first, ~first & (angle - radius <= limit + 1e-6))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([np.flatnonzero(a).astype(np.int32) for a in ask], pa.list_(pa.int32()))],
                                                 ["query", "vector", "lists"])

    def asked_lists(asking: DataFrame) -> DataFrame:
        lists = asking.select("query", "vector", "limit").mapInArrow(lists_to_ask, "query bigint, vector array<double>, lists array<int>")
        return lists.select("query", "vector", F.explode("lists").alias("list")).checkpoint()

    def compare(vectors: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(asked):
            return pd.DataFrame({"query": [], "first": [], "score": []})
        own, wanted, turn = _matrix(vectors["vector"]), _matrix(asked["vector"]), rotation(width)
        own_unit, wanted_unit = _unit(own), _unit(wanted)
        turned, wanted_turned = own_unit @ turn, wanted_unit @ turn
        found = [scan(q, turned, k + 1) for q in wanted_turned]
        which = np.repeat(np.arange(len(asked)), [len(f) for f in found])
        rows = np.concatenate(found)
        a, b = own[rows], wanted[which]
        score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        odd = ~np.isfinite(score)
        score[odd] = (own_unit[rows[odd]] * wanted_unit[which[odd]]).sum(axis=1)
        return pd.DataFrame({"query": asked["query"].to_numpy()[which], "first": vectors["first"].to_numpy()[rows], "score": score})

    def found_in(asking: DataFrame) -> DataFrame:
        # Large lists, and lists that many ask for, are cut into chunks that are compared apart.
        sizes = listed.groupBy("list").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks")).join(
            asking.groupBy("list").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("parts")), "list")
        sizes = F.broadcast(sizes)
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        left = listed.join(sizes, "list").withColumn("chunk", F.pmod(F.xxhash64("first"), "chunks").cast("int")).withColumn("part", every("parts"))
        right = asking.join(sizes, "list").withColumn("part", F.pmod(F.xxhash64("query"), "parts").cast("int")).withColumn("chunk", every("chunks"))
        # Both sides need keys of one type: equal numbers of different types are dealt to different partitions.
        at = ["list", "chunk", "part"]
        return left.select(*at, "first", "vector").groupBy(*at).cogroup(right.select(*at, "query", "vector").groupBy(*at)).applyInPandas(
            compare, "query bigint, first bigint, score double")

    asking = rows.where("asks").select("id", "vector").groupBy("vector").agg(F.min("id").alias("query"))
    near = found_in(asked_lists(asking.withColumn("limit", F.lit(None).cast("double")))).checkpoint()
    # The query's own vector is among the k + 1 nearest; with fewer found, every list may hold one.
    scores = near.groupBy("query").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
    limit = F.coalesce(F.acos(F.greatest(F.least(F.get("scores", F.lit(k)), F.lit(1.0)), F.lit(-1.0))), F.lit(4.0))
    near = near.unionByName(found_in(asked_lists(asking.join(scores, "query", "left").withColumn("limit", limit))))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    near = (near.join(held.select("first", "ids"), "first").select("query", "score", F.explode("ids").alias("id"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).drop("rank"))
    # Equal queries share what was found; each leaves itself out.
    alike = rows.where("asks").select("id", "vector").distinct().withColumn("query", F.min("id").over(Window.partitionBy("vector")))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (alike.select(F.col("id").alias("query_id"), "query").join(near, "query").where("query_id <> id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
