"""Nearest neighbours against brute force."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from lendscope.llm import vector_search
from lendscope.llm.vector_search import embedding_neighbours, nearest_neighbours
from lendscope.session import sql_settings


def brute_force(ids, vectors, queries, k=5):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for q in queries:
        score = unit @ unit[list(ids).index(q)]
        order = sorted((-round(s, 12), i) for s, i in zip(score, ids, strict=True) if i != q)
        out[q] = [i for _, i in order[:k]]
    return out


def test_recall_and_scores(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    vectors = np.array(table["embedding"].tolist(), dtype=float)
    want = brute_force(table["vec_id"].tolist(), vectors, [i for i in table["vec_id"] if i % 50 == 0])
    got = embedding_neighbours(spark, folder).toPandas().sort_values(["query_id", "rank"])
    found = got.groupby("query_id")["vec_id"].apply(list).to_dict()
    assert set(found) == set(want) and all(len(v) == 5 for v in found.values())
    assert np.mean([len(set(found[q]) & set(want[q])) / 5 for q in want]) > 0.95
    row = got.iloc[0]
    a, b = (vectors[table["vec_id"].tolist().index(i)] for i in (row["query_id"], row["vec_id"]))
    assert abs(row["score"] - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12


def test_ties_odd_vectors_and_small_tables(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CHUNK_ROWS", 3)
    draw = np.random.default_rng(0)
    good = {i: draw.standard_normal(6).tolist() for i in range(20)} | {i: [1.0, 2.0, 0.0, 0.0, 0.0, 3.0] for i in range(20, 40)}
    odd = {50: None, 60: [], 70: [0.0] * 6, 80: [None] + [1.0] * 5, 90: [float("nan")] * 6, 100: [float("inf")] + [1.0] * 5, 110: [1.0]}
    schema = "vec_id bigint, embedding array<double>, score string"
    frame = spark.createDataFrame([(i, v, "x") for i, v in (good | odd).items()] + [(0, good[0], "x"), (None, good[1], "x")], schema)
    got = nearest_neighbours(frame, F.col("vec_id") % 10 == 0).toPandas().sort_values(["query_id", "rank"])
    want = brute_force(list(good), np.array(list(good.values())), [0, 10, 20, 30])
    assert got.groupby("query_id")["vec_id"].apply(list).to_dict() == want
    few = nearest_neighbours(frame.where("vec_id in (0, 3, 7)"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert nearest_neighbours(frame.where("false"), F.col("vec_id") == 0).count() == 0


def test_one_short_vector_with_the_smallest_key(spark):
    rows = [(0, [1.0, 2.0])] + [(i, [float(i), 1.0, float(i % 7)]) for i in range(1, 60)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 50 == 0)
    assert [(r["query_id"], r["rank"]) for r in got.orderBy("rank").collect()] == [(50, k) for k in range(1, 6)]


def test_every_neighbour_of_evenly_spread_vectors(spark):
    vectors = np.random.default_rng(3).standard_normal((6000, 24))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    # Many partitions that stay apart, as with large tables.
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"}):
        got = nearest_neighbours(frame, F.col("vec_id") % 50 == 0).toPandas().sort_values(["query_id", "rank"])
    found, want = got.groupby("query_id")["vec_id"].apply(list).to_dict(), brute_force(range(6000), vectors, range(0, 6000, 50))
    assert np.mean([len(set(found[q]) & set(want[q])) / 5 for q in want]) > 0.98
