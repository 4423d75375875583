"""Exact-size random splits and the reject-inference sampling rule.

Shuffles are defined by a seeded hash of the key rather than ``rand(seed)``:
the assignment then depends only on the seed and the key, never on input
order, partition count or task retries.  Exact sizes come from positions in
hash order (bucketed prefix sums), not from ``randomSplit``'s approximate
fractions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import seeded_uniform
from lendscope.operators.ordering import ordered_split, prefix_sums


def random_split(df: DataFrame, key: str = "uid", fraction: float = 0.9, seed: int = 31,
                 names: Sequence[str] = ("train", "validation"), split_col: str = "split",
                 partition_by: Sequence[str] = (), rows_per_bucket: int | None = None) -> DataFrame:
    """Shuffled split with exactly ``floor(fraction * n)`` rows in the first part (per group)."""
    tagged = df.withColumn("__h", seeded_uniform(seed, key))
    out = ordered_split(tagged, ["__h", key], (fraction,), names, split_col, partition_by, rows_per_bucket)
    return out.drop("__h")


def hybrid_split(df: DataFrame, order_by: Sequence[str], key: str = "uid", cut: float = 0.9,
                 fraction: float = 0.88, seed: int = 31, split_col: str = "split",
                 rows_per_bucket: int | None = None) -> DataFrame:
    """Last ``1 - cut`` in time order is 'test'; the head is shuffled into train/validation."""
    held = ordered_split(df, order_by, (cut,), ("__head", "test"), split_col, rows_per_bucket=rows_per_bucket)
    head = held.filter(F.col(split_col) == "__head").drop(split_col)
    tail = held.filter(F.col(split_col) == "test")
    shuffled = random_split(head, key, fraction, seed, ("train", "validation"), split_col,
                            rows_per_bucket=rows_per_bucket)
    return shuffled.unionByName(tail)


def hashed_folds(df: DataFrame, key: str = "uid", folds: int = 3, seed: int = 7, fold_col: str = "fold") -> DataFrame:
    """Fold number 0..folds-1 from a seeded hash of the key."""
    return df.withColumn(fold_col, F.floor(seeded_uniform(seed, key) * folds).cast("int"))


def reject_sample(declines: DataFrame, order_by: Sequence[str], score: str = "score", key: str = "uid",
                  q: float = 0.3, p: float = 0.23, cap: float = 0.2, seed: int = 23,
                  rows_per_bucket: int | None = None) -> DataFrame:
    """Choose the declined applicants to add to training as bad outcomes.

    With ``n`` scored declines and ``t`` the score at sorted position
    ``floor(q * n)``: every decline scoring below ``t`` is kept ('low_score');
    the others are visited in ``order_by`` order and each is kept with
    probability ``p`` (a seeded hash of the key) until ``floor(cap * n)`` are
    kept ('sampled').  The cap applies to the random part only.  Score and key
    stay on one row throughout.
    """
    base = declines.filter(F.col(score).isNotNull())
    n = base.count()
    if n == 0:
        return base.select(key, score, F.lit(None).cast("string").alias("origin")).limit(0)
    from lendscope.operators.metrics import order_statistic

    cutoff = order_statistic(base, score, q, rows_per_bucket=rows_per_bucket).collect()[0]["value"]
    quota = int(n * cap)
    low = base.filter(F.col(score) < F.lit(cutoff)).select(key, score, F.lit("low_score").alias("origin"))
    rest = base.filter(F.col(score) >= F.lit(cutoff)) \
        .withColumn("__coin", (seeded_uniform(seed, key) < F.lit(float(p))).cast("int"))
    run = prefix_sums(rest, list(order_by), sums=["__coin"], pos_col="__i", rows_per_bucket=rows_per_bucket)
    sampled = run.filter((F.col("__coin") == 1) & (F.col("__coin_before") < F.lit(quota))) \
        .select(key, score, F.lit("sampled").alias("origin"))
    return low.unionByName(sampled)


def reject_funnel(apps: DataFrame, score: str = "score", q: float = 0.3, cap: float = 0.2,
                  rows_per_bucket: int | None = None) -> DataFrame:
    """One row of decline counts: hard-rule removals, unscored, the cut-off and both quotas."""
    declined = apps.filter(F.col("pass_status") == 0)
    counts = declined.agg(
        F.count(F.lit(1)).cast("long").alias("declined"),
        F.sum(F.when(F.col("hard_rule") == 1, 1).otherwise(0)).cast("long").alias("hard_rule"),
        F.sum(F.when((F.col("hard_rule") != 1) & F.col(score).isNull(), 1).otherwise(0)).cast("long")
        .alias("unscored"),
        F.sum(F.when((F.col("hard_rule") != 1) & F.col(score).isNotNull(), 1).otherwise(0)).cast("long")
        .alias("n")).collect()[0]
    n = int(counts["n"] or 0)
    scored = declined.filter((F.col("hard_rule") != 1) & F.col(score).isNotNull())
    cutoff, low = None, 0
    if n > 0:
        from lendscope.operators.metrics import order_statistic

        cutoff = order_statistic(scored, score, q, rows_per_bucket=rows_per_bucket).collect()[0]["value"]
        low = scored.filter(F.col(score) < F.lit(cutoff)).count()
    row = (int(counts["declined"] or 0), int(counts["hard_rule"] or 0), int(counts["unscored"] or 0), n,
           cutoff, int(low), int(n * cap))
    return apps.sparkSession.createDataFrame(
        [row], "declined bigint, hard_rule bigint, unscored bigint, n bigint, cutoff double, low_score bigint, "
               "random_cap bigint")
