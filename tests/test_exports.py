"""Exports read back exactly; partition overwrite, table versions and cohort reuse behave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lendscope.plans import workflows
from lendscope.session import read_marker, write_marker
from lendscope.sources import exports as E


def test_prediction_csv_single_header_roundtrip(spark, tmp_path):
    df = spark.createDataFrame([(1, 0.1), (2, 1 / 3), (3, 0.123456789012345678)], "uid long, probability double")
    path = str(tmp_path / "pred")
    E.export_predictions(df.repartition(3), path)
    back = sorted(tuple(r) for r in E.read_predictions(spark, path).collect())
    assert back == sorted(tuple(r) for r in df.collect())
    files = sorted(p.name for p in (tmp_path / "pred").iterdir() if p.name.endswith(".csv"))
    text = "".join((tmp_path / "pred" / f).read_text() for f in files)
    assert text.splitlines()[0] == "userid,probability"
    assert sum(1 for line in text.splitlines() if line.startswith("userid")) == 1


def test_score_pairs_keep_repeats(spark, tmp_path):
    df = spark.createDataFrame([(0.5, 1), (0.5, 1), (0.25, 0)], "y_predict double, y_true int")
    path = str(tmp_path / "pairs")
    E.write_score_pairs(df, path)
    assert sorted(tuple(r) for r in E.read_score_pairs(spark, path).collect()) == sorted(tuple(r) for r in df.collect())


def test_dynamic_partition_overwrite(spark, tmp_path):
    path = str(tmp_path / "scored")
    day1, day2 = dt.date(2017, 1, 1), dt.date(2017, 1, 2)
    rows = spark.createDataFrame([(1, day1), (2, day2)], "uid long, run_date date")
    E.export_scored(rows, path, ["run_date"])
    E.export_scored(spark.createDataFrame([(3, day2)], "uid long, run_date date"), path, ["run_date"])
    back = sorted((r["uid"], r["run_date"]) for r in E.read_scored(spark, path).collect())
    assert back == [(1, day1), (3, day2)]


def test_table_versions(spark, tmp_path):
    path = str(tmp_path / "table")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    E.write_table(a, path, "overwrite")
    E.write_table(b, path, "append")
    assert sorted(r["x"] for r in E.read_table(spark, path).collect()) == [1, 2, 3]
    E.write_table(b, path, "overwrite")
    assert sorted(r["x"] for r in E.read_table(spark, path).collect()) == [3]
    assert sorted(r["x"] for r in E.read_table(spark, path, as_of=1).collect()) == [1, 2, 3]


def test_cached_table_reuses(spark, tmp_path):
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumn("k", F.col("id") * 2)

    first, reused1 = E.cached_table(spark, str(tmp_path / "c"), build, a=1)
    second, reused2 = E.cached_table(spark, str(tmp_path / "c"), build, a=1)
    third, reused3 = E.cached_table(spark, str(tmp_path / "c"), build, a=2)
    assert (reused1, reused2, reused3) == (False, True, False)
    assert len(calls) == 2
    assert sorted(r["k"] for r in second.collect()) == [0, 2, 4, 6, 8]


def test_overwrite_without_rows_leaves_an_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "uid long, name string")
    path = str(tmp_path / "table")
    E.write_table(rows, path)
    E.write_table(rows.filter("uid > 5"), path)
    assert E.read_table(spark, path).count() == 0
    E.write_table(rows.limit(1), path, "append")
    assert E.read_table(spark, path).count() == 1 and E.read_table(spark, path, as_of=0).count() == 2


def test_blank_and_null_partition_values_stay_apart(spark, tmp_path):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, "car")], "uid long, segment string")
    E.export_scored(rows, str(tmp_path / "x"), ["segment"])
    assert {r["uid"]: r["segment"] for r in E.read_scored(spark, str(tmp_path / "x")).collect()} == {1: "", 2: None, 3: "car"}


def test_a_second_period_has_no_rows_of_the_first(spark, small_dir, tmp_path):
    workflows.drift_windows(spark, small_dir, output=str(tmp_path)).collect()
    later = workflows.drift_windows(spark, small_dir, "2017-02-01", "2017-02-04", output=str(tmp_path)).collect()
    assert all(str(r["apply_date"]) in ("2017-02-01", "2017-02-02", "2017-02-03") for r in later)


def test_a_marker_is_replaced_as_a_whole(spark, tmp_path):
    path = str(tmp_path / "marker")
    for text in ("a first, longer text", "second"):
        write_marker(spark, path, text)
        assert read_marker(spark, path) == text
    assert [p.name for p in tmp_path.iterdir() if not p.name.endswith(".crc")] == ["marker"]
