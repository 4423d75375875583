"""Evaluation metrics of binary scores as grouped DataFrame aggregates.

Each metric takes a scored DataFrame, the score and target column names and
an optional list of grouping columns, so one job evaluates many segments,
periods, populations or candidate models at once.  Null group values form a
group of their own.  A row is positive when its target equals 1.

Shuffles are per-group aggregates with map-side combine; the only row-level
joins are against per-group summaries (one row per group), which adaptive
execution broadcasts.  Positions in score order come from the bucketed prefix
sums of :mod:`lendscope.operators.ordering`, never from a single-task window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import safe_ratio
from lendscope.operators.ordering import prefix_sums, values_at_positions
from lendscope.sources.tables import null_safe_join

GRID_POINTS = 50


def _is_pos(target: str) -> Column:
    return F.when(F.col(target) == 1, 1).otherwise(0)


def _attach(df: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join a one-row-per-group summary back onto the rows."""
    by = list(by)
    if by:
        return null_safe_join(df, summary, by)
    row = summary.collect()
    if not row:
        return df.limit(0).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in summary.schema.fields])
    values = row[0].asDict()
    return df.select("*", *[F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in summary.schema.fields])


def ks_grid(df: DataFrame, score: str = "score", target: str = "label", by: Sequence[str] = (),
            points: int = GRID_POINTS) -> DataFrame:
    """Largest class-distribution gap over ``points`` evenly spaced thresholds.

    Thresholds are ``t_k = min + k * ((max - min) / (points - 1))`` for
    ``k < points - 1`` and ``t_{points-1} = max``.  The gap at ``t_k`` is
    ``|pos(score < t_k) / P - neg(score < t_k) / N|``, an absent class
    contributing 0.  Returns ``by..., ks, threshold, point``; the first maximum
    wins and an all-zero curve gives ``(0, 0, 0)``.

    Every row finds its threshold bucket ``b`` (how many thresholds are
    ``<= score``); then ``score < t_k`` exactly when ``b <= k``, so one grouped
    count per (group, bucket) -- at most ``points + 1`` rows per group --
    carries the whole curve.
    """
    by = list(by)
    last = points - 1
    base = df.filter(F.col(score).isNotNull()).select(*by, F.col(score).cast("double").alias("__s"),
                                                      _is_pos(target).alias("__pos"))
    stats = base.groupBy(*by).agg(
        F.min("__s").alias("__mn"), F.max("__s").alias("__mx"),
        F.sum("__pos").alias("__P"), (F.count(F.lit(1)) - F.sum("__pos")).alias("__N"))
    thresholds = F.transform(
        F.sequence(F.lit(0), F.lit(last)),
        lambda k: F.when(k == last, F.col("__mx")).otherwise(
            F.col("__mn") + k * ((F.col("__mx") - F.col("__mn")) / F.lit(float(last)))))
    rows = _attach(base, stats.select(*by, "__mn", "__mx"), by)
    rows = rows.withColumn("__b", F.size(F.filter(thresholds, lambda t: t <= F.col("__s"))))
    hist = rows.groupBy(*by, "__b").agg(
        F.sum("__pos").alias("pb"), (F.count(F.lit(1)) - F.sum("__pos")).alias("nb"))
    curves = hist.groupBy(*by).agg(F.collect_list(F.struct("__b", "pb", "nb")).alias("__h"))
    curves = null_safe_join(curves, stats, by) if by else _attach(curves, stats, by)

    def below(field: str, k: Column) -> Column:
        return F.aggregate(F.filter(F.col("__h"), lambda h: h["__b"] <= k), F.lit(0).cast("long"),
                           lambda acc, h: acc + h[field])

    def share(count: Column, total: str) -> Column:
        return F.when(F.col(total) > 0, count / F.col(total)).otherwise(F.lit(0.0))

    gaps = F.transform(F.sequence(F.lit(0), F.lit(last)),
                       lambda k: F.abs(share(below("pb", k), "__P") - share(below("nb", k), "__N")))
    out = curves.withColumn("__gaps", gaps).withColumn("__thr", thresholds)
    out = out.withColumn("__ks", F.array_max("__gaps"))
    point = (F.array_position(F.col("__gaps"), F.col("__ks")) - 1).cast("int")
    out = out.select(
        *by,
        F.when(F.col("__ks") > 0, F.col("__ks")).otherwise(F.lit(0.0)).alias("ks"),
        F.when(F.col("__ks") > 0, F.element_at("__thr", point + 1)).otherwise(F.lit(0.0)).alias("threshold"),
        F.when(F.col("__ks") > 0, point).otherwise(F.lit(0)).alias("point"),
    )
    return out


def ks_at_threshold(df: DataFrame, threshold: float | str | Column, score: str = "score",
                    target: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """KS gap at one cut-off: ``|pos(score < t) / P - neg(score < t) / N|``.

    ``threshold`` may be a number or a column (per-row thresholds, for example
    after joining a table of cut-offs).  Returns ``by..., pos, neg, ks``.
    """
    t = threshold if isinstance(threshold, Column) else (
        F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold)))
    base = df.filter(F.col(score).isNotNull())
    pos = _is_pos(target)
    below = F.col(score) < t
    agg = base.groupBy(*by).agg(
        F.sum(pos).cast("long").alias("pos"),
        F.sum(1 - pos).cast("long").alias("neg"),
        F.sum(F.when(below, pos).otherwise(0)).alias("__pb"),
        F.sum(F.when(below, 1 - pos).otherwise(0)).alias("__nb"))
    ks = F.abs(F.when(F.col("pos") > 0, F.col("__pb") / F.col("pos")).otherwise(0.0)
               - F.when(F.col("neg") > 0, F.col("__nb") / F.col("neg")).otherwise(0.0))
    return agg.select(*by, "pos", "neg", ks.alias("ks"))


def auc_gini(df: DataFrame, score: str = "score", target: str = "label", by: Sequence[str] = (),
             rows_per_bucket: int | None = None) -> DataFrame:
    """AUC with half credit for ties, and Gini = 2 * AUC - 1.

    ``AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2) / (P * N)``.
    Class counts per distinct score are aggregated first (ties collapse), then a
    running sum of negatives over the scores gives "neg below".  The numerator
    is a sum of multiples of 1/2, exact in doubles, so the result does not
    depend on summation order.  Returns ``by..., n, auc, gini``; AUC and Gini
    are null when a class is absent.
    """
    by = list(by)
    base = df.filter(F.col(score).isNotNull())
    counts = base.groupBy(*by, F.col(score).alias("__s")).agg(
        F.sum(_is_pos(target)).cast("long").alias("__p"),
        F.sum(1 - _is_pos(target)).cast("long").alias("__q"))
    run = prefix_sums(counts, ["__s"], by, sums=["__q"], pos_col="__i", rows_per_bucket=rows_per_bucket)
    term = F.col("__p").cast("double") * (F.col("__q_before").cast("double") + F.col("__q").cast("double") / 2.0)
    agg = run.groupBy(*by).agg(
        F.sum(term).alias("__num"), F.sum("__p").alias("__P"), F.sum("__q").alias("__N"))
    auc = F.when((F.col("__P") > 0) & (F.col("__N") > 0),
                 F.col("__num") / (F.col("__P").cast("double") * F.col("__N").cast("double")))
    return agg.select(*by, (F.col("__P") + F.col("__N")).cast("long").alias("n"), auc.alias("auc"),
                      (F.lit(2.0) * auc - F.lit(1.0)).alias("gini"))


def auc_ordinal(df: DataFrame, order_by: Sequence[str], score: str = "score", target: str = "label",
                by: Sequence[str] = (), rows_per_bucket: int | None = None) -> DataFrame:
    """Rank-sum AUC with ties broken by ``order_by`` (after the score).

    ``(sum of the positives' zero-based positions - P(P - 1)/2) / (P * N)``;
    null when a class is absent.  Returns ``by..., auc``.
    """
    by = list(by)
    base = df.filter(F.col(score).isNotNull()).withColumn("__pos_flag", _is_pos(target))
    ranked = prefix_sums(base, [score, *order_by], by, pos_col="__i", rows_per_bucket=rows_per_bucket)
    agg = ranked.groupBy(*by).agg(
        F.sum(F.when(F.col("__pos_flag") == 1, F.col("__i").cast("double")).otherwise(0.0)).alias("__rs"),
        F.sum("__pos_flag").cast("double").alias("__P"),
        F.sum(1 - F.col("__pos_flag")).cast("double").alias("__N"))
    auc = F.when((F.col("__P") > 0) & (F.col("__N") > 0),
                 (F.col("__rs") - F.col("__P") * (F.col("__P") - 1.0) / 2.0) / (F.col("__P") * F.col("__N")))
    return agg.select(*by, auc.alias("auc"))


def roc_curve(df: DataFrame, score: str = "score", target: str = "label",
              rows_per_bucket: int | None = None) -> DataFrame:
    """ROC points at every distinct score plus the origin.

    ``fpr = neg(score >= s) / N`` and ``tpr = pos(score >= s) / P``; the origin
    row has a null threshold.  No point is dropped.
    """
    base = df.filter(F.col(score).isNotNull())
    counts = base.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(_is_pos(target)).cast("long").alias("__p"), F.sum(1 - _is_pos(target)).cast("long").alias("__q"))
    totals = counts.agg(F.sum("__p").alias("P"), F.sum("__q").alias("N")).collect()[0]
    big_p, big_n = int(totals["P"] or 0), int(totals["N"] or 0)
    run = prefix_sums(counts, ["threshold"], sums=["__p", "__q"], pos_col="__i", rows_per_bucket=rows_per_bucket)
    points = run.select(
        F.col("threshold").cast("double"),
        safe_ratio(F.lit(big_n) - F.col("__q_before"), F.lit(big_n)).alias("fpr"),
        safe_ratio(F.lit(big_p) - F.col("__p_before"), F.lit(big_p)).alias("tpr"))
    origin = df.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(origin)


def roc_area(df: DataFrame, score: str = "score", target: str = "label", by: Sequence[str] = (),
             rows_per_bucket: int | None = None) -> DataFrame:
    """Trapezoid area under the ROC points of ``roc_curve``, per group.

    Each distinct score knows its own point and the previous one (the running
    totals without its own counts), so the area is a plain aggregate of one
    trapezoid per score rather than a pass over a sorted curve.
    """
    by = list(by)
    base = df.filter(F.col(score).isNotNull())
    counts = base.groupBy(*by, F.col(score).alias("__s")).agg(
        F.sum(_is_pos(target)).cast("long").alias("__p"), F.sum(1 - _is_pos(target)).cast("long").alias("__q"))
    run = prefix_sums(counts, ["__s"], by, sums=["__p", "__q"], pos_col="__i", rows_per_bucket=rows_per_bucket)
    totals = counts.groupBy(*by).agg(F.sum("__p").alias("__tot_p"), F.sum("__q").alias("__tot_n"))
    run = null_safe_join(run, totals, by) if by else _attach(run, totals, by)
    fpr = (F.col("__tot_n") - F.col("__q_before")) / F.col("__tot_n")
    tpr = (F.col("__tot_p") - F.col("__p_before")) / F.col("__tot_p")
    fpr_prev = (F.col("__tot_n") - F.col("__q_before") - F.col("__q")) / F.col("__tot_n")
    tpr_prev = (F.col("__tot_p") - F.col("__p_before") - F.col("__p")) / F.col("__tot_p")
    area = (fpr - fpr_prev) * (tpr + tpr_prev) / 2.0
    return run.filter((F.col("__tot_p") > 0) & (F.col("__tot_n") > 0)).groupBy(*by).agg(F.sum(area).alias("area"))


def roc_steps(df: DataFrame, order_by: Sequence[str], score: str = "score", target: str = "label",
              rows_per_bucket: int | None = None) -> DataFrame:
    """Per-row ROC staircase from (1, 1) to (0, 0) in ascending (score, order_by) order.

    Each positive row lowers tpr by 1/P and each negative lowers fpr by 1/N;
    the row carries the point after its own step.
    """
    base = df.filter(F.col(score).isNotNull()).withColumn("__pf", _is_pos(target)) \
        .withColumn("__nf", 1 - F.col("__pf"))
    totals = base.agg(F.sum("__pf").alias("P"), F.sum("__nf").alias("N")).collect()[0]
    big_p, big_n = int(totals["P"] or 0), int(totals["N"] or 0)
    run = prefix_sums(base, [score, *order_by], sums=["__pf", "__nf"], pos_col="idx",
                      rows_per_bucket=rows_per_bucket, n_rows=big_p + big_n)
    return run.select(
        F.col("idx").cast("long"),
        (F.lit(1.0) - safe_ratio(F.col("__nf_before") + F.col("__nf"), F.lit(big_n))).alias("fpr"),
        (F.lit(1.0) - safe_ratio(F.col("__pf_before") + F.col("__pf"), F.lit(big_p))).alias("tpr"))


def ks_curve(df: DataFrame, score: str = "score", target: str = "label",
             rows_per_bucket: int | None = None) -> DataFrame:
    """Cumulative class rates against the point index ``i / m`` over the ROC points.

    Point 0 is the origin; then each distinct score in descending order.  The
    gap ``tpr - fpr`` reaches the exact KS at its largest magnitude.
    """
    base = df.filter(F.col(score).isNotNull())
    counts = base.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(_is_pos(target)).cast("long").alias("__p"), F.sum(1 - _is_pos(target)).cast("long").alias("__q"))
    totals = counts.agg(F.sum("__p").alias("P"), F.sum("__q").alias("N"), F.count(F.lit(1)).alias("m")).collect()[0]
    big_p, big_n, m = int(totals["P"] or 0), int(totals["N"] or 0), int(totals["m"] or 0)
    desc = counts.withColumn("__neg_t", -F.col("threshold"))
    run = prefix_sums(desc, ["__neg_t"], sums=["__p", "__q"], pos_col="__j", rows_per_bucket=rows_per_bucket,
                      n_rows=m)
    fpr = safe_ratio(F.col("__q_before") + F.col("__q"), F.lit(big_n))
    tpr = safe_ratio(F.col("__p_before") + F.col("__p"), F.lit(big_p))
    points = run.select(
        (F.col("__j") + 1).cast("long").alias("i"), F.col("threshold").cast("double"),
        safe_ratio(F.col("__j") + 1, F.lit(m)).alias("x"), fpr.alias("fpr"), tpr.alias("tpr"),
        (tpr - fpr).alias("gap"))
    origin = df.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("i"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("x"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"), F.lit(0.0).alias("gap"))
    return origin.unionByName(points)


def classification_report(df: DataFrame, threshold: float, score: str = "score", target: str = "label",
                          class_names: Sequence[str] = ("0", "1")) -> DataFrame:
    """Precision, recall, F1 and support per class at a cut-off, and their weighted mean.

    Prediction is 1 when ``score >= threshold``.  Zero denominators give 0.
    """
    base = df.filter(F.col(score).isNotNull())
    pred = (F.col(score) >= F.lit(float(threshold))).cast("int")
    truth = F.col(target)
    c = base.agg(
        F.sum(F.when((pred == 1) & (truth == 1), 1).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when((pred == 1) & (truth != 1), 1).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when((pred == 0) & (truth == 1), 1).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when((pred == 0) & (truth != 1), 1).otherwise(0)).cast("long").alias("tn"))

    def per_class(name: str, hit: str, false_pred: str, miss: str) -> DataFrame:
        precision = safe_ratio(F.col(hit), F.col(hit) + F.col(false_pred))
        recall = safe_ratio(F.col(hit), F.col(hit) + F.col(miss))
        f1 = safe_ratio(2.0 * precision * recall, precision + recall)
        return c.select(F.lit(name).alias("class"), precision.alias("precision"), recall.alias("recall"),
                        f1.alias("f1"), (F.col(hit) + F.col(miss)).cast("long").alias("support"))

    rows = per_class(class_names[0], "tn", "fn", "fp").unionByName(per_class(class_names[1], "tp", "fp", "fn"))
    total = F.sum("support")
    avg = rows.agg(
        F.lit("weighted avg").alias("class"),
        safe_ratio(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        safe_ratio(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        safe_ratio(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
        total.cast("long").alias("support"))
    return rows.unionByName(avg)


def binary_losses(df: DataFrame, score: str = "score", target: str = "label", by: Sequence[str] = (),
                  weight: str | None = None, eps: float = 1e-15) -> DataFrame:
    """Log loss of scores as probabilities (clipped to [eps, 1 - eps]) and error at 0.5.

    Sums are taken as decimals so that the result does not depend on the
    order in which partitions are combined.  Returns ``by..., n, logloss, error``.
    """
    base = df.filter(F.col(score).isNotNull())
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(target).cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    wrong = F.when((F.col(score) > 0.5) != (F.col(target) == 1), 1.0).otherwise(0.0)
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    dec = "decimal(38,18)"
    agg = base.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum((loss * w).cast(dec)).alias("__l"), F.sum((wrong * w).cast(dec)).alias("__e"),
        F.sum(w.cast(dec)).alias("__w"))
    return agg.select(*by, "n", (F.col("__l").cast("double") / F.col("__w").cast("double")).alias("logloss"),
                      (F.col("__e").cast("double") / F.col("__w").cast("double")).alias("error"))


def score_bands(step: float = 0.01, stop_index: int = 99) -> list[tuple[int, float, float, str]]:
    """Bands ``[k * step, (k + 1) * step)`` for k below ``stop_index``; edges are doubles."""
    edges = [k * step for k in range(stop_index + 1)]
    return [(k, edges[k], edges[k + 1], f"{edges[k]:.2f} - {edges[k + 1]:.2f}") for k in range(stop_index)]


def score_distribution(df: DataFrame, score: str = "score", target: str = "label", step: float = 0.01,
                       stop_index: int = 99) -> DataFrame:
    """Counts and positive shares per fixed score band, empty bands included.

    A band holds scores with ``e_k <= score < e_{k+1}``, compared against the
    double edges ``k * step`` (not ``floor(score / step)``, which disagrees at
    some edges).  Scores outside every band still count in the share of all
    positives.
    """
    bands = score_bands(step, stop_index)
    edges = [b[1] for b in bands] + [bands[-1][2]]
    base = df.filter(F.col(score).isNotNull())
    edge_arr = F.array(*[F.lit(float(e)) for e in edges])
    b = F.size(F.filter(edge_arr, lambda e: e <= F.col(score))) - 1
    tagged = base.select(F.when((b >= 0) & (b < stop_index), b).alias("__band"), _is_pos(target).alias("__p"))
    counts = tagged.groupBy("__band").agg(F.count(F.lit(1)).alias("__n"), F.sum("__p").alias("__np"))
    spark = df.sparkSession
    band_df = spark.createDataFrame([(k, label) for k, _, _, label in bands], "__band int, score_arange string")
    all_pos = counts.agg(F.sum("__np")).collect()[0][0] or 0
    joined = F.broadcast(band_df).join(counts, "__band", "left")
    out = joined.select(
        "__band", "score_arange",
        F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("cnt_total"),
        F.coalesce(F.col("__np"), F.lit(0)).cast("long").alias("cnt_pos"))
    out = out.withColumn("cnt_neg", (F.col("cnt_total") - F.col("cnt_pos")).cast("long"))
    out = out.withColumn("pos_inner_cent", safe_ratio(F.col("cnt_pos"), F.col("cnt_total")))
    out = out.withColumn("pos_cent", safe_ratio(F.col("cnt_pos"), F.lit(int(all_pos))))
    return out.orderBy("__band").drop("__band")


def population_views(df: DataFrame, score: str = "score", extra: Sequence[str] = ()) -> DataFrame:
    """The three overlapping evaluation populations of the lending report.

    ``pass_reject`` (every row, target pass_status), ``due_reject``
    (pass_status = label: repaid or declined; target label) and
    ``due_overdue`` (approved; target label).  One scan; rows fan out with
    ``inline`` over a filtered array.
    """
    views = F.array(
        F.struct(F.lit("pass_reject").alias("population"), F.col("pass_status").alias("target"),
                 F.lit(True).alias("keep")),
        F.struct(F.lit("due_reject").alias("population"), F.col("label").alias("target"),
                 (F.col("pass_status") == F.col("label")).alias("keep")),
        F.struct(F.lit("due_overdue").alias("population"), F.col("label").alias("target"),
                 (F.col("pass_status") == 1).alias("keep")),
    )
    kept = F.filter(views, lambda v: F.coalesce(v["keep"], F.lit(False)))
    out = df.select("uid", F.col(score).alias("score"), *extra, F.inline(kept))
    return out.select("uid", "population", F.col("target").cast("int"), "score", *extra)


POPULATIONS = ("pass_reject", "due_reject", "due_overdue")


def population_ks_report(df: DataFrame, supplied_threshold: float = 0.5, score: str = "score",
                         populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """KS of each population under four threshold policies.

    Policies: the supplied threshold; ``overall`` (grid threshold of score
    against label over all rows); ``own`` (the population's grid threshold
    against its target); ``due_overdue`` (that population's grid threshold).
    Only the handful of thresholds reaches the driver.
    """
    scored = df.filter(F.col(score).isNotNull())
    views = population_views(scored, score).filter(F.col("population").isin(list(populations)))
    views = views.persist()
    overall = ks_grid(scored, score, "label").collect()
    own = {r["population"]: r["threshold"] for r in ks_grid(views, "score", "target", ["population"]).collect()}
    overall_t = float(overall[0]["threshold"]) if overall else 0.0
    policies = [("supplied", lambda p: float(supplied_threshold)),
                ("overall", lambda p: overall_t),
                ("own", lambda p: float(own.get(p, 0.0) or 0.0)),
                ("due_overdue", lambda p: float(own.get("due_overdue", 0.0) or 0.0))]
    spark = df.sparkSession
    table = spark.createDataFrame(
        [(p, name, fn(p)) for p in populations for name, fn in policies],
        "population string, policy string, threshold double")
    joined = views.join(F.broadcast(table), "population")
    out = ks_at_threshold(joined, F.col("threshold"), "score", "target", ["population", "policy", "threshold"])
    result = F.broadcast(table).join(out.select("population", "policy", "ks"), ["population", "policy"], "left") \
        .select("population", "policy", "threshold", F.coalesce("ks", F.lit(0.0)).alias("ks"))
    return result


def custom_metric(df: DataFrame, name: str, fn: Callable[[Column, Column], Column], higher_is_better: bool,
                  score: str = "score", target: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Evaluate a user metric: ``fn(score, label)`` returns an aggregate Column."""
    base = df.filter(F.col(score).isNotNull())
    return base.groupBy(*by).agg(fn(F.col(score), F.col(target)).cast("double").alias("value")).select(
        *by, F.lit(name).alias("metric"), "value", F.lit(bool(higher_is_better)).alias("higher_is_better"))


def error_rate(score: Column, label: Column) -> Column:
    """Share of rows where (score > 0.5) differs from label = 1 (lower is better)."""
    return F.avg(F.when((score > 0.5) != (label == 1), 1.0).otherwise(0.0))


def _position(fraction: float) -> Column:
    """``floor(fraction * n)``; rounding first keeps products such as 0.7 * 90 from falling below their whole number."""
    return F.floor(F.round(F.col("n") * F.lit(float(fraction)), 6)).cast("long")


def order_statistic(df: DataFrame, value: str, q: float, by: Sequence[str] = (),
                    rows_per_bucket: int | None = None) -> DataFrame:
    """Per group, the value at zero-based ascending position ``floor(q * n)`` (no interpolation)."""
    pos = F.array(_position(q))
    out = values_at_positions(df, value, pos, by, rows_per_bucket=rows_per_bucket)
    return out.select(*by, "n", "value")


def quantile_cuts(df: DataFrame, value: str, fractions: Sequence[float], by: Sequence[str] = (),
                  rows_per_bucket: int | None = None) -> DataFrame:
    """Per group, the values at positions ``floor(f * n)`` for each fraction, as an ordered array."""
    pos = F.array(*map(_position, fractions))
    vals = values_at_positions(df, value, pos, by, rows_per_bucket=rows_per_bucket)
    grouped = vals.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("k", "value"))).alias("__kv"),
                                    F.first("n").alias("n"))
    return grouped.select(*by, "n", F.transform("__kv", lambda s: s["value"]).alias("cuts"))


def psi_from_cuts(rows: DataFrame, cuts: DataFrame, value: str, period: str, by: Sequence[str],
                  floor: float = 1e-6, expected: str = "expected", actual: str = "actual") -> DataFrame:
    """Population stability index given per-group baseline cut points.

    The band of a value is the number of cut points ``<= value``.  Shares per
    band of both periods are floored at ``floor``;
    ``psi = sum (a - e) * ln(a / e)``.  Groups missing a period are left out.
    """
    by = list(by)
    joined = null_safe_join(rows, cuts.select(*by, "cuts"), by) if by else _attach(rows, cuts.select("cuts"), by)
    joined = joined.withColumn("__band", F.size(F.filter("cuts", lambda c: c <= F.col(value))))
    n_bands = F.size(F.col("cuts")) + 1
    counts = joined.groupBy(*by, "__band").agg(
        F.sum(F.when(F.col(period) == expected, 1).otherwise(0)).alias("__e"),
        F.sum(F.when(F.col(period) == actual, 1).otherwise(0)).alias("__a"),
        F.first(n_bands).alias("__nb"))
    per = counts.groupBy(*by).agg(
        F.collect_list(F.struct("__band", "__e", "__a")).alias("__h"),
        F.sum("__e").cast("long").alias("n_expected"), F.sum("__a").cast("long").alias("n_actual"),
        F.first("__nb").alias("__nb"))
    per = per.filter((F.col("n_expected") > 0) & (F.col("n_actual") > 0))

    def band_count(field: str, k: Column) -> Column:
        return F.aggregate(F.filter("__h", lambda h: h["__band"] == k), F.lit(0).cast("long"),
                           lambda acc, h: acc + h[field])

    def term(k: Column) -> Column:
        e = F.greatest(band_count("__e", k) / F.col("n_expected"), F.lit(floor))
        a = F.greatest(band_count("__a", k) / F.col("n_actual"), F.lit(floor))
        return (a - e) * F.log(a / e)

    terms = F.transform(F.sequence(F.lit(0), F.col("__nb") - 1), term)
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)
    return per.select(*by, "n_expected", "n_actual", psi.alias("psi"))


def psi_by_period(rows: DataFrame, cuts: DataFrame, value: str, period: str, baseline: str,
                  by: Sequence[str] = (), floor: float = 1e-6) -> DataFrame:
    """Population stability index of every period against one baseline period, per group.

    Bands and flooring are those of :func:`psi_from_cuts`: the band of a value
    is the number of the group's baseline cut points ``<= value``.  Rows are
    reduced to counts per (group, period, band) before anything is paired, so
    the only join matches each later period's histogram (at most one entry per
    band) with its group's baseline histogram.  Groups without baseline rows
    are left out; one row per (group, later period) is returned.
    """
    by = list(by)
    if not by:
        one = F.lit(0).alias("__one")
        out = psi_by_period(rows.select("*", one), cuts.select("*", one), value, period, baseline, ["__one"], floor)
        return out.drop("__one")
    banded = null_safe_join(rows, cuts.select(*by, "cuts"), by) \
        .withColumn("__band", F.size(F.filter("cuts", lambda c: c <= F.col(value))))
    counts = banded.groupBy(*by, period, "__band").agg(
        F.count(F.lit(1)).cast("long").alias("__c"), F.first(F.size("cuts") + 1).alias("__nb"))
    hist = counts.groupBy(*by, period).agg(
        F.collect_list(F.struct("__band", "__c")).alias("__h"), F.sum("__c").cast("long").alias("__n"),
        F.first("__nb").alias("__nb"))
    base = hist.filter(F.col(period) == F.lit(baseline)).select(
        *by, F.col("__h").alias("__eh"), F.col("__n").alias("n_expected"))
    later = hist.filter(F.col(period) != F.lit(baseline))
    pairs = null_safe_join(later, base, by)

    def band_count(hist_col: str, k: Column) -> Column:
        return F.aggregate(F.filter(hist_col, lambda h: h["__band"] == k), F.lit(0).cast("long"),
                           lambda acc, h: acc + h["__c"])

    def term(k: Column) -> Column:
        e = F.greatest(band_count("__eh", k) / F.col("n_expected"), F.lit(floor))
        a = F.greatest(band_count("__h", k) / F.col("__n"), F.lit(floor))
        return (a - e) * F.log(a / e)

    terms = F.transform(F.sequence(F.lit(0), F.col("__nb") - 1), term)
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)
    return pairs.select(*by, period, "n_expected", F.col("__n").alias("n_actual"), psi.alias("psi"))


def threshold_classify(df: DataFrame, threshold: float, score: str = "score", output: str = "prediction") -> DataFrame:
    """Class 1 when ``score >= threshold``, else 0 (null scores stay null)."""
    return df.withColumn(output, (F.col(score) >= F.lit(float(threshold))).cast("int"))


def regression_errors(df: DataFrame, prediction: str = "y_predict", target: str = "label",
                      by: Sequence[str] = ()) -> DataFrame:
    """Mean absolute error (L1), mean squared error (L2) and RMSE of predictions."""
    err = F.col(prediction) - F.col(target).cast("double")
    return df.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.abs(err)).alias("l1"),
                               F.avg(err * err).alias("l2")).withColumn("rmse", F.sqrt("l2"))


def top_features(importance: DataFrame, k: int = 20, by: str = "fscore", ascending: bool = False) -> DataFrame:
    """The ``k`` most (or least) important features; ties broken by feature name.

    The importance table has one row per feature, so the ordering is over a
    bounded table; the limit is the point of the report.
    """
    order = F.col(by).asc() if ascending else F.col(by).desc()
    return importance.orderBy(order, F.col("feature")).limit(k)
