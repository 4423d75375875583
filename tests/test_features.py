"""Competition feature table and lending feature transforms."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendscope.operators import features as X
from lendscope.plans import competition
from lendscope.sources.tables import read_table


def test_feature_table_one_row_per_user(spark, small_dir):
    table = competition.applicant_feature_table(spark, small_dir).persist()
    users = competition.label_partition(spark, small_dir)
    assert table.count() == users.count() == table.select("uid").distinct().count()
    features = [c for c in table.columns if c not in ("uid", "label")]
    nulls = table.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in features]).collect()[0]
    assert all(v == 0 for v in nulls.asDict().values())
    labels = {r["label"] for r in table.select("label").distinct().collect()}
    assert labels <= {0, 1, 2}


def test_feature_table_label_only_users_get_modes(spark, small_dir):
    table = competition.applicant_feature_table(spark, small_dir)
    prof = read_table(spark, small_dir, "user_info").select("uid").distinct()
    profiled = table.join(prof, "uid", "left_semi")
    modes = X.fitted_modes(profiled, ["sex"])
    # Users without a profile row receive the mode, never the label value.
    missing = table.join(prof, "uid", "left_anti").select("sex").distinct().collect()
    assert all(r["sex"] == modes["sex"] for r in missing)


def test_standard_scale_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = X.standard_scale_stats(df, ["a", "b"])
    got = X.standard_scale(df, stats).collect()
    assert [round(r["a"], 6) for r in got] == [-1.224745, 0.0, 1.224745]
    assert [r["b"] for r in got] == [0.0, 0.0, 0.0]


def test_modes_tie_to_smaller(spark):
    df = spark.createDataFrame([(2,), (2,), (1,), (1,), (None,)], "x int")
    assert X.fitted_modes(df, ["x"]) == {"x": 1.0}


def test_last_in_file_order(spark):
    bills = spark.createDataFrame([(1, 7, 900, 7), (2, 7, 100, None)], "seq long, uid long, time long, bank_id int")
    from lendscope.sources.tables import BILL_MEAN_COLUMNS

    for c in BILL_MEAN_COLUMNS:
        bills = bills.withColumn(c, F.lit(1.0))
    r = X.bill_features(bills).collect()[0]
    assert (r["time"], r["bank_id"]) == (100, 7)


def test_feature_screen_flags(spark):
    rows = [(i, 1.0, 1.0, 0.0, 5.0, None) for i in range(50)] + [(50, 2.0, 2.0, 1.0, 5.0, 2.0)]
    df = spark.createDataFrame(rows, "uid long, a double, b double, c double, d double, e double")
    rows = {r["feature"]: r for r in X.feature_screen(df, ["a", "b", "c", "d", "e"], 0.05).collect()}
    assert rows["b"]["duplicate_of"] == "a"
    assert rows["c"]["is_rare"] is True
    assert rows["d"]["is_constant"] is True
    # e equals a only where it is present; nulls make it a different column.
    assert rows["e"]["duplicate_of"] is None and rows["a"]["duplicate_of"] is None


def test_feature_screen_matches_pandas(spark, odd_dir):
    from lendscope.plans import lending_data
    from lendscope.sources.tables import LENDING_FEATURES, applications

    got = {r["feature"]: r.asDict() for r in lending_data.feature_screen(spark, odd_dir).collect()}
    pdf = applications(spark, odd_dir).select(*LENDING_FEATURES).toPandas()
    for i, c in enumerate(LENDING_FEATURES):
        col = pdf[c]
        assert got[c]["is_constant"] == (col.dropna().nunique() <= 1)
        dup = next((b for b in LENDING_FEATURES[:i]
                    if ((pdf[b] == col) | (pdf[b].isna() & col.isna())).all()), None)
        assert got[c]["duplicate_of"] == dup
        present = col.dropna()
        binary = len(present) > 0 and present.isin([0, 1]).all() and present.nunique() == 2
        rare = bool(binary and min((present == 0).sum(), (present == 1).sum()) < 0.01 * len(present))
        assert got[c]["is_rare"] == rare


def test_train_only_fit_uses_labelled_users_only(spark, small_dir):
    table = competition.feature_table_train_only_fit(spark, small_dir).toPandas()
    users = competition.label_partition(spark, small_dir)
    assert len(table) == users.count() == table["uid"].nunique()
    labelled = table[table["label"].isin([0, 1])]
    # Ranks count the labelled users' values at or below each value.
    for c in X.RANKED_COLUMNS:
        ref = labelled[c].dropna().astype(float).sort_values().to_numpy()
        for value, rank in zip(table[c], table[f"r_{c}"]):
            want = int((ref <= float(value)).sum())
            assert rank == want, (c, value, rank, want)
    # One-hot levels come from labelled users' profiles: each level is set for some labelled user,
    # and a code seen only among users to be scored gets no column and all-zero indicators.
    prof = read_table(spark, small_dir, "user_info").distinct()
    labels = read_table(spark, small_dir, "overdue_train").select("uid")
    seen = {int(r["sex"]) for r in prof.join(labels, "uid", "left_semi").select("sex").distinct().collect()
            if r["sex"] is not None}
    levels = sorted(int(c[len("sex_"):]) for c in table.columns if c.startswith("sex_"))
    assert levels and set(levels) <= seen
    assert all(labelled[f"sex_{v}"].max() == 1 for v in levels)
    unseen = table[~table["sex"].isin(levels)]
    assert all((unseen[f"sex_{v}"] == 0).all() for v in levels)


def test_later_events_change_no_pre_loan_feature(spark, small_dir):
    names = ["loan_time", "bank_detail", "browse_history", "bill_detail", "overdue_train"]
    tables = [read_table(spark, small_dir, name) for name in names]
    late = [tables[0]]
    for table, time in zip(tables[1:4], ["tm_encode", "tm_encode_2", "time"], strict=True):
        late.append(table.unionByName(table.withColumn(time, F.col(time) + 10**12)))
    before = X.pre_loan_feature_table(*tables)
    after = X.pre_loan_feature_table(*late, tables[4])
    rounded = lambda df: {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}
    rows = rounded(before)
    assert rows == rounded(after) and any(r[-2] is not None for r in rows)
    assert all(r[-2] is None or r[-2] >= 0 for r in rows)
