"""Per-user feature building for the competition flow, and lending feature transforms.

Event tables (bank trades, browsing, card bills) are aggregated to one row per
user *before* any join, each in a single ``groupBy`` pass with map-side
combine, so the joins that follow see one row per user.  "Last" values are
taken in file order (the ``seq`` column), not by event time: ``max_by(value,
seq)`` restricted to rows where the value is present, which two columns may
satisfy on different rows.

Vocabularies and modes are fitted as small driver-side values (one entry per
column or level, a bounded amount) and applied as literals, so applying them
needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import signed_log1p
from lendscope.operators.ordering import prefix_sums
from lendscope.sources.tables import BILL_MEAN_COLUMNS, PROFILE_COLUMNS

# A one-hot vocabulary larger than this is a modelling error rather than a category code.
MAX_LEVELS_PER_COLUMN = 1000


def _last_by_seq(value: str, seq: str = "seq", cond: Column | None = None) -> Column:
    """Value of the highest-``seq`` row where ``value`` is present (and ``cond`` holds)."""
    keep = F.col(value).isNotNull()
    if cond is not None:
        keep = keep & cond
    return F.max_by(F.col(value), F.when(keep, F.col(seq)))


def bank_trade_features(bank: DataFrame) -> DataFrame:
    """Per user: mean income and spending amounts and the last time of each trade type.

    trade_type 0 is income, 1 is spending ("outcome").  One aggregation pass.
    """
    income = F.col("trade_type") == 0
    outcome = F.col("trade_type") == 1
    return bank.groupBy("uid").agg(
        F.avg(F.when(income, F.col("trade_amount"))).alias("income"),
        F.avg(F.when(outcome, F.col("trade_amount"))).alias("outcome"),
        _last_by_seq("tm_encode", cond=income).alias("income_tm"),
        _last_by_seq("tm_encode", cond=outcome).alias("outcome_tm"),
    )


def browse_volume(browse: DataFrame) -> DataFrame:
    """Per user: total browse_data over every stored row (repeats included) and the row count."""
    return browse.groupBy("uid").agg(F.sum("browse_data").cast("long").alias("browse_data"),
                                     F.count(F.lit(1)).cast("long").alias("rows"))


def bill_features(bills: DataFrame) -> DataFrame:
    """Per user: last bill time and bank in file order, and the mean of every other bill column."""
    return bills.groupBy("uid").agg(
        _last_by_seq("time").alias("time"),
        _last_by_seq("bank_id").alias("bank_id"),
        *[F.avg(c).cast("double").alias(c) for c in BILL_MEAN_COLUMNS],
    )


def loan_times(loans: DataFrame) -> DataFrame:
    """One loan time per user: repeats collapse and the largest of conflicting times wins."""
    return loans.groupBy("uid").agg(F.max("loan_time").alias("loan_time"))


def last_bill_time(bills: DataFrame) -> DataFrame:
    return bills.groupBy("uid").agg(_last_by_seq("time").alias("last_bill_time"))


def loan_bill_gap(loans: DataFrame, bills: DataFrame) -> DataFrame:
    """``tm = loan_time - last bill time`` per user of either table (may be negative)."""
    joined = loan_times(loans).join(last_bill_time(bills), "uid", "full")
    return joined.select("uid", "loan_time", "last_bill_time",
                         (F.col("loan_time") - F.col("last_bill_time")).alias("tm"))


def user_labels(overdue: DataFrame) -> DataFrame:
    """One label per labelled user; if a user has two labels the larger wins."""
    return overdue.groupBy("uid").agg(F.max("label").cast("int").alias("label"))


def all_users(*tables: DataFrame) -> DataFrame:
    """Every distinct uid of the given tables."""
    out = None
    for t in tables:
        ids = t.select("uid")
        out = ids if out is None else out.unionByName(ids)
    return out.distinct()


def label_partition(users: DataFrame, overdue: DataFrame, sentinel: int = 2) -> DataFrame:
    """Tag each user as labelled ('train') or to be scored ('score'), label 2 when unknown."""
    labelled = users.join(user_labels(overdue), "uid", "left")
    label = F.coalesce(F.col("label"), F.lit(sentinel)).cast("int")
    return labelled.select("uid", label.alias("label"),
                           F.when(label.isin(0, 1), "train").otherwise("score").alias("part"))


def profile_levels(profile: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> dict[str, list]:
    """Fitted one-hot vocabulary: the sorted distinct non-null values of each column."""
    stacked = profile.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("value")) for c in columns])).alias("s"))
    levels = stacked.select("s.*").filter(F.col("value").isNotNull()).distinct()
    per = levels.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()
    for row in per:
        if row["n"] > MAX_LEVELS_PER_COLUMN:
            raise ValueError(f"column {row['column']} has {row['n']} levels; not a category code")
    vocab: dict[str, list] = {c: [] for c in columns}
    for row in levels.collect():
        vocab[row["column"]].append(row["value"])
    return {c: sorted(v) for c, v in vocab.items()}


def one_hot_columns(vocab: dict[str, list]) -> list[Column]:
    """Indicator columns ``<col>_<level>`` (sorted levels); a null value gives all zeros."""
    out = []
    for c, levels in vocab.items():
        for v in levels:
            out.append(F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{c}_{v}"))
    return out


def one_hot_long(profile: DataFrame, vocab: dict[str, list]) -> DataFrame:
    """One row per (uid, feature) with the indicator value: the long form of ``one_hot_columns``."""
    pairs = []
    for c, levels in vocab.items():
        for v in levels:
            pairs.append(F.struct(F.lit(f"{c}_{v}").alias("feature"),
                                  F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias("value")))
    if not pairs:
        return profile.select("uid", F.lit(None).cast("string").alias("feature"),
                              F.lit(None).cast("int").alias("value")).limit(0)
    return profile.select("uid", F.inline(F.array(*pairs))).distinct()


def column_modes(df: DataFrame, columns: Sequence[str], include_zero: bool = True) -> DataFrame:
    """Most frequent non-null value of each column (ties to the smaller value).

    Returns ``column, mode, mode_count, nulls`` with one row per column; a
    column with no values has mode null.  The columns are stacked into one
    long (column, value) table so every mode comes from one aggregation.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("s")) \
        .select("s.*")
    if not include_zero:
        stacked = stacked.filter(F.col("value") != 0)
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    present = counts.filter(F.col("value").isNotNull())
    best = present.groupBy("column").agg(
        F.min_by(F.struct("value", "cnt"), F.struct(-F.col("cnt"), F.col("value"))).alias("m"))
    nulls = counts.filter(F.col("value").isNull()).select("column", F.col("cnt").alias("nulls"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, __o int")
    out = F.broadcast(names).join(best, "column", "left").join(nulls, "column", "left")
    return out.select("column", "__o", F.col("m.value").alias("mode"),
                      F.coalesce(F.col("m.cnt"), F.lit(0)).cast("long").alias("mode_count"),
                      F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls")).orderBy("__o").drop("__o")


def fitted_modes(df: DataFrame, columns: Sequence[str], fallback: float = 0.0) -> dict[str, float]:
    """Collect the modes (bounded: one value per column); an all-null column falls back to 0."""
    rows = column_modes(df, columns).collect()
    return {r["column"]: (r["mode"] if r["mode"] is not None else fallback) for r in rows}


def impute(df: DataFrame, modes: dict[str, float]) -> DataFrame:
    """Replace missing values of each column with its fitted value, keeping the column type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        F.coalesce(F.col(f), F.lit(modes[f]).cast(types[f])).alias(f) if f in modes else F.col(f)
        for f in df.columns])


def impute_sentinel(df: DataFrame, columns: Sequence[str], modes: dict[str, float], sentinel: int = 0) -> DataFrame:
    """Replace the unknown code ``sentinel`` with the column's mode; nulls stay null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        F.when(F.col(f) == sentinel, F.lit(modes[f]).cast(types[f])).otherwise(F.col(f)).alias(f)
        if f in columns else F.col(f) for f in df.columns])


def _stack(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    return df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("s")) \
        .select(key, "s.*")


def rank_max(df: DataFrame, key: str, columns: Sequence[str], prefix: str = "r_",
             rows_per_bucket: int | None = None, reference: DataFrame | None = None) -> DataFrame:
    """Max-rank of several columns at once: ``r_c`` = count of non-null values of c that are <= x.

    The columns are stacked into long (column, value) form, value counts are
    taken per column (ties collapse), a running count over each column's
    values gives the ranks, and one join on (column, value) brings them back.
    The result has ``key`` and the ``r_`` columns; nulls rank null.

    With ``reference``, values are counted in the reference rows only (a
    ranking fitted on them) and applied to ``df``: the distinct values of
    ``df`` join the counts with weight 0, so the same running count gives every
    value the number of reference values ``<= x`` even where the reference
    lacks that value -- an exact lookup without an as-of join.
    """
    stacked = _stack(df, key, columns)
    ref = stacked if reference is None else _stack(reference, key, columns)
    counts = ref.filter(F.col("value").isNotNull()).groupBy("column", "value") \
        .agg(F.count(F.lit(1)).alias("__cnt"))
    if reference is not None:
        seen = stacked.filter(F.col("value").isNotNull()).select("column", "value", F.lit(0).cast("long").alias("__cnt"))
        counts = counts.unionByName(seen).groupBy("column", "value").agg(F.sum("__cnt").alias("__cnt"))
    ranks = prefix_sums(counts, ["value"], ["column"], sums=["__cnt"], pos_col="__vpos",
                        rows_per_bucket=rows_per_bucket)
    ranks = ranks.select("column", "value", (F.col("__cnt_before") + F.col("__cnt")).cast("long").alias("rank"))
    ranked = stacked.join(ranks, ["column", "value"], "left")
    wide = ranked.groupBy(key).pivot("column", list(columns)).agg(F.first("rank"))
    return wide.select(key, *[F.col(c).cast("long").alias(f"{prefix}{c}") for c in columns])


# Columns ranked in the competition feature table: loan time, browse volume, bills and the loan-bill gap.
RANKED_COLUMNS = ["loan_time", "browse_data", "time", "bank_id", *BILL_MEAN_COLUMNS, "tm"]


def applicant_feature_table(user_info: DataFrame, loan_time: DataFrame, bank: DataFrame, browse: DataFrame,
                            bills: DataFrame, overdue: DataFrame, sentinel: int = 2,
                            rows_per_bucket: int | None = None, fit_labelled_only: bool = False) -> DataFrame:
    """The wide one-row-per-user feature table of the competition flow.

    By default the one-hot vocabulary, the modes and the ranks are fitted over
    every user, as the competition flow does.  With ``fit_labelled_only`` they
    are fitted on the labelled users (label 0 or 1) and applied to everyone, so
    nothing about the users to be scored shapes the features: levels seen only
    among them get all-zero indicators, and their ranks count the labelled
    values at or below theirs.

    1. Profiles: repeated rows collapse; a user with conflicting rows keeps one
       whole row (the largest); the five codes are one-hot encoded.
    2. Bank trades: mean amounts and last times per trade type.
    3. Browsing: summed volume.  4. Bills: last time and bank, other means.
    5. Left joins of the per-user tables onto every distinct user, then ``tm = loan_time - time``.
    6. Missing values take each column's mode over the joined users.
    7. Labels are attached (2 = to be scored); users known only from the
       label file receive the fitted modes, never the label value.
    8. Max-ranks of the imputed loan time, browse volume, bill columns and tm.
    """
    profile_cols = PROFILE_COLUMNS
    profiles = user_info.distinct().groupBy("uid").agg(
        F.max(F.struct(*profile_cols)).alias("p")).select("uid", *[F.col(f"p.{c}").alias(c) for c in profile_cols])
    labels = user_labels(overdue)
    labelled = labels.filter(F.col("label").isin(0, 1)).select("uid")

    def fitting_rows(df: DataFrame) -> DataFrame:
        return df.join(labelled, "uid", "left_semi") if fit_labelled_only else df

    vocab = profile_levels(fitting_rows(profiles))
    profiles = profiles.select("uid", *profile_cols, *one_hot_columns(vocab))
    dummy_cols = [c for c in profiles.columns if c not in ("uid", *profile_cols)]

    bank_f = bank_trade_features(bank)
    browse_f = browse_volume(browse).drop("rows")
    bill_f = bill_features(bills)
    loans = loan_times(loan_time)

    # Every per-user table is hash-partitioned by uid after its aggregation; left joins onto the
    # distinct user ids keep that partitioning, where a chain of full outer joins would re-shuffle.
    users = all_users(user_info, loan_time, bank, browse, bills, overdue)
    joined = users.join(profiles, "uid", "left").join(loans, "uid", "left").join(bank_f, "uid", "left") \
        .join(browse_f, "uid", "left").join(bill_f, "uid", "left")
    joined = joined.withColumn("tm", F.col("loan_time") - F.col("time"))
    feature_cols = [*profile_cols, *dummy_cols, "loan_time", "income", "outcome", "income_tm", "outcome_tm",
                    "browse_data", "time", "bank_id", *BILL_MEAN_COLUMNS, "tm"]
    joined = joined.select("uid", *feature_cols).persist()
    modes = fitted_modes(fitting_rows(joined), feature_cols)

    with_labels = joined.join(labels, "uid", "left")
    filled = impute(with_labels, modes).withColumn(
        "label", F.coalesce(F.col("label"), F.lit(sentinel)).cast("int"))
    filled = filled.persist()
    reference = filled.filter(F.col("label").isin(0, 1)) if fit_labelled_only else None
    ranks = rank_max(filled, "uid", RANKED_COLUMNS, rows_per_bucket=rows_per_bucket, reference=reference)
    out = filled.join(ranks, "uid", "left")
    return out.select("uid", *feature_cols, *[f"r_{c}" for c in RANKED_COLUMNS], "label")


def events_before_loan(events: DataFrame, time: str, loans: DataFrame, parts: int = 16) -> DataFrame:
    """The ``events`` whose known ``time`` isn't later than their user's ``loan_time``; 0 is unknown.

    Each loan time meets its user's events in ``parts`` places, so that an account with very many events
    doesn't end up in one task.
    """
    spread = loans.select("uid", "loan_time", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    dealt = events.where(F.col(time) != 0).withColumn("part", F.pmod(F.xxhash64(*events.columns), F.lit(parts)).cast("int"))
    return dealt.join(spread, ["uid", "part"]).where(F.col(time) <= F.col("loan_time")).select(events.columns)


def pre_loan_feature_table(loan_time: DataFrame, bank: DataFrame, browse: DataFrame, bills: DataFrame,
                           overdue: DataFrame, sentinel: int = 2) -> DataFrame:
    """One row per user with a loan time, from what was known at that time only.

    Trades, browsing and bills after the loan, or at an unknown time, take no part, so a model can't learn
    from what happened afterwards. Values are null without any event that counts.
    """
    loans = loan_times(loan_time)
    out = (loans.join(bank_trade_features(events_before_loan(bank, "tm_encode", loans)), "uid", "left")
           .join(browse_volume(events_before_loan(browse, "tm_encode_2", loans)).drop("rows"), "uid", "left")
           .join(bill_features(events_before_loan(bills, "time", loans)), "uid", "left")
           .withColumn("tm", F.col("loan_time") - F.col("time")).join(user_labels(overdue), "uid", "left"))
    return out.withColumn("label", F.coalesce("label", F.lit(sentinel)).cast("int"))


def user_activity_profile(user_info: DataFrame, bank: DataFrame, browse: DataFrame, bills: DataFrame,
                          overdue: DataFrame, sentinel: int = 2) -> DataFrame:
    """Per user: whether a profile exists, activity counts per source and the label."""
    users = all_users(user_info, bank, browse, bills, overdue)
    prof = user_info.select("uid").distinct().withColumn("has_profile", F.lit(True))
    trades = bank.groupBy("uid").agg(F.count(F.lit(1)).alias("trades"))
    views = browse.groupBy("uid").agg(F.count(F.lit(1)).alias("browse_rows"))
    bill_counts = bills.groupBy("uid").agg(F.count(F.lit(1)).alias("bills"),
                                           F.sum(F.when(F.col("time") == 0, 1).otherwise(0)).alias("zero_time_bills"))
    out = users.join(prof, "uid", "left").join(trades, "uid", "left").join(views, "uid", "left") \
        .join(bill_counts, "uid", "left").join(user_labels(overdue), "uid", "left")
    return out.select(
        "uid", F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("trades", "browse_rows", "bills", "zero_time_bills")],
        F.coalesce("label", F.lit(sentinel)).cast("int").alias("label"))


def events_after_loan(loans: DataFrame, bank: DataFrame, bills: DataFrame) -> DataFrame:
    """Per user with a loan time: trades and bills in total and after the loan time."""
    lt = loan_times(loans)
    trades = bank.join(lt, "uid").groupBy("uid").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.when(F.col("tm_encode") > F.col("loan_time"), 1).otherwise(0)).alias("trades_after"))
    bill_counts = bills.join(lt, "uid").groupBy("uid").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum(F.when(F.col("time") > F.col("loan_time"), 1).otherwise(0)).alias("bills_after"))
    out = lt.select("uid").join(trades, "uid", "left").join(bill_counts, "uid", "left")
    return out.select("uid", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ("trades", "trades_after", "bills", "bills_after")])


# ---- lending feature transforms -------------------------------------------------------------

def standard_scale_stats(train: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population standard deviation of each column (one aggregate)."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def standard_scale(df: DataFrame, stats: dict[str, tuple[float, float]], suffix: str = "") -> DataFrame:
    """``z = (x - mean) / sd``, or ``x - mean`` for a constant column; null stays null."""
    cols = []
    for c in df.columns:
        if c in stats:
            mean, sd = stats[c]
            mean = 0.0 if mean is None else float(mean)
            z = F.col(c) - F.lit(mean)
            if sd is not None and sd != 0:
                z = z / F.lit(float(sd))
            cols.append(z.cast("double").alias(f"{c}{suffix}"))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def signed_log_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sign-preserving ``log(1 + |x|)`` of the given columns, names unchanged."""
    return df.select(*[signed_log1p(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def score_to_points(score: Column, lo: float | None, hi: float | None, span: int = 620, base: int = 100) -> Column:
    """Map a score to ``round_half_even((s - lo) / (hi - lo) * span) + base``; ``hi == lo`` gives ``base``."""
    if lo is None or hi is None:
        return F.lit(None).cast("long")
    if hi == lo:
        return F.when(score.isNotNull(), F.lit(base)).cast("long")
    return (F.bround((score - F.lit(float(lo))) / F.lit(float(hi - lo)) * F.lit(float(span)), 0)
            + F.lit(base)).cast("long")


def feature_screen(df: DataFrame, columns: Sequence[str], min_share: float = 0.01, key: str = "uid") -> DataFrame:
    """Flag constant features, exact duplicates of an earlier feature, and rare 0/1 features.

    One aggregation pass computes per-feature distinct counts, 0/1 counts and
    two order-independent fingerprints of the column over the rows (an xor and
    a sum of ``xxhash64(key, value)``).  Only features whose fingerprints
    collide are compared exactly, with null-safe equality counts in a second
    pass, so the cost grows with the number of features, not its square.
    """
    aggs = []
    for c in columns:
        h = F.xxhash64(F.col(key), F.col(c))
        aggs += [F.count_distinct(F.col(c)).alias(f"d_{c}"), F.count(F.col(c)).alias(f"n_{c}"),
                 F.sum(F.when(F.col(c) == 0, 1).otherwise(0)).alias(f"z_{c}"),
                 F.sum(F.when(F.col(c) == 1, 1).otherwise(0)).alias(f"o_{c}"),
                 F.bit_xor(h).alias(f"x_{c}"), F.sum(h.cast("decimal(38,0)")).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    prints = {c: (row[f"x_{c}"], row[f"s_{c}"]) for c in columns}
    candidates = [(a, b) for i, a in enumerate(columns) for b in columns[:i] if prints[a] == prints[b]]
    differs: dict[tuple[str, str], int] = {}
    if candidates:
        checks = df.agg(*[F.sum(F.when(~F.col(a).eqNullSafe(F.col(b)), 1).otherwise(0)).alias(f"{a}__{b}")
                          for a, b in candidates]).collect()[0]
        differs = {(a, b): checks[f"{a}__{b}"] or 0 for a, b in candidates}
    out = []
    for i, c in enumerate(columns):
        n, zeros, ones = row[f"n_{c}"], row[f"z_{c}"] or 0, row[f"o_{c}"] or 0
        dup = next((b for b in columns[:i] if differs.get((c, b), 1) == 0), None)
        binary = n > 0 and zeros + ones == n and zeros > 0 and ones > 0
        rare = bool(binary and min(zeros, ones) < min_share * n)
        out.append((c, bool(row[f"d_{c}"] <= 1), dup, rare))
    return df.sparkSession.createDataFrame(out, "feature string, is_constant boolean, duplicate_of string, "
                                                "is_rare boolean")
