"""Reading the decision records: one row per application, filters before or after deduplication agree."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from data_folders import data_root
from lendscope.sources.tables import applications, segment_key
from oracle import duckdb_frame, rows_of


def test_applications_equal_distinct_rows(spark):
    folder = os.path.join(data_root(), "odd")
    got = applications(spark, folder).toPandas()
    want = duckdb_frame(folder, "SELECT DISTINCT * FROM applications")
    assert rows_of(got[list(want.columns)]) == rows_of(want)


def test_filter_before_deduplication_is_the_same(spark):
    folder = os.path.join(data_root(), "odd")
    cond = (F.col("pass_status") == 1) & F.col("score").isNotNull()
    early = applications(spark, folder, cond)
    late = applications(spark, folder).filter(cond)
    assert early.count() == late.count() == early.select("uid").distinct().count()
    assert rows_of(early.toPandas()) == rows_of(late.toPandas())


def test_segments_ignore_case_and_white_space(spark):
    rows = spark.createDataFrame([("\tCash_Loan \n",), (" cash_loan",), (None,)], "segment string")
    assert [r[0] for r in rows.select(segment_key("segment")).collect()] == ["cash_loan", "cash_loan", None]
