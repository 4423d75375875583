"""Bucketed prefix sums agree with a plain window, splits have exact sizes, ranks take the maximum."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendscope.operators import ordering as O
from lendscope.operators.features import rank_max
from lendscope.operators.splits import random_split


def _rows(n=400, seed=3):
    rng = random.Random(seed)
    # Made-up rows: a hot group holding about a third of them, repeated values and nulls.
    out = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else rng.choice(["a", "b", None])
        value = rng.choice([None, 1.0, 2.0, 2.0, float(rng.randint(0, 50))])
        out.append((i, group, value, rng.randint(0, 1)))
    return out


@pytest.mark.parametrize("rows_per_bucket", [None, 7, 50])
def test_prefix_sums_match_window(spark, rows_per_bucket):
    df = spark.createDataFrame(_rows(), "id long, g string, v double, w int").repartition(5)
    got = O.prefix_sums(df, ["v", "id"], ["g"], sums=["w"], pos_col="pos", rows_per_bucket=rows_per_bucket)
    w = Window.partitionBy("g").orderBy("v", "id")
    want = df.withColumn("pos", F.row_number().over(w) - 1).withColumn(
        "w_before", F.coalesce(F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    a = sorted((r["id"], r["pos"], r["w_before"]) for r in got.collect())
    b = sorted((r["id"], r["pos"], r["w_before"]) for r in want.collect())
    assert a == b


def test_ordered_split_sizes(spark):
    df = spark.range(19).withColumnRenamed("id", "k")
    counts = {r["split"]: r["count"] for r in O.ordered_split(df, ["k"]).groupBy("split").count().collect()}
    assert counts == {"train": 15, "validation": 2, "test": 2}


def test_row_index_start_drops_oldest(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    got = sorted((r["k"], r["idx"]) for r in O.row_index(df, ["k"], start=3, rows_per_bucket=2).collect())
    assert got == [(k, k - 3) for k in range(3, 10)]


def test_rank_max_example(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, None), (5, 30.0)], "seq long, x double")
    got = {r["seq"]: r["r_x"] for r in rank_max(df, "seq", ["x"], rows_per_bucket=2).collect()}
    assert got == {1: 1, 2: 3, 3: 3, 4: None, 5: 4}


def test_values_at_positions(spark):
    df = spark.createDataFrame([(i, float(10 - i)) for i in range(10)], "id long, s double")
    pos = F.array(F.floor(F.col("n") * 0.3).cast("long"))
    got = O.values_at_positions(df, "s", pos, rows_per_bucket=3).collect()
    assert [r["value"] for r in got] == [4.0]


def test_random_split_exact_and_partition_independent(spark):
    df = spark.range(1000).withColumnRenamed("id", "uid")
    a = random_split(df.repartition(3), "uid", 0.9, 31)
    b = random_split(df.repartition(11), "uid", 0.9, 31, rows_per_bucket=50)
    ra = {r["uid"]: r["split"] for r in a.collect()}
    rb = {r["uid"]: r["split"] for r in b.collect()}
    assert ra == rb
    assert sum(1 for v in ra.values() if v == "train") == 900


def test_hybrid_split_test_tail_fixed(spark):
    from lendscope.operators.splits import hybrid_split

    df = spark.createDataFrame([(i, i // 7) for i in range(200)], "uid long, day long")
    out = {r["uid"]: r["split"] for r in hybrid_split(df, ["day", "uid"], "uid", rows_per_bucket=30).collect()}
    assert {u for u, s in out.items() if s == "test"} == set(range(180, 200))
    assert sum(1 for s in out.values() if s == "train") == int(0.88 * 180)


def test_rank_max_against_reference_rows(spark):
    # Values absent from the reference, below and above all of it, ties and nulls.
    ref = spark.createDataFrame([(1, 10.0, 1.0), (2, 20.0, None), (3, 20.0, 2.0), (4, None, 2.0)],
                                "seq long, x double, y double")
    df = spark.createDataFrame([(1, 10.0, 1.0), (2, 20.0, None), (3, 20.0, 2.0), (4, None, 2.0),
                                (7, 5.0, 0.5), (8, 15.0, 1.5), (9, 99.0, 3.0), (10, 20.0, None)],
                               "seq long, x double, y double")
    got = {r["seq"]: (r["r_x"], r["r_y"]) for r in
           rank_max(df, "seq", ["x", "y"], rows_per_bucket=2, reference=ref).collect()}
    ref_rows = [(10.0, 1.0), (20.0, None), (20.0, 2.0), (None, 2.0)]

    def brute(v, i):
        if v is None:
            return None
        return sum(1 for r in ref_rows if r[i] is not None and r[i] <= v)

    want = {r["seq"]: (brute(r["x"], 0), brute(r["y"], 1)) for r in df.collect()}
    assert got == want


def test_a_million_rows_are_ordered_by_several_tasks(spark):
    rows = spark.range(1_000_000).select((F.lit(1_000_000) - F.col("id")).alias("id"))
    assert O.choose_buckets(1_000_000, None) == 4
    placed = O.row_index(rows, ["id"])
    assert placed.where("idx = id - 1").count() == 1_000_000
