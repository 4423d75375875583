"""Evaluation jobs over the applications table.

Each job reads the lending decision records of a data folder, keeps distinct
rows (a record delivered twice counts once), and evaluates the logged score
against the outcome.  The ``*_SQL`` constants state the same results in plain
SQL over tables named as in the folder; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import metrics as M
from lendscope.operators.ordering import ordered_split
from lendscope.sources.tables import applications, segment_key

ORDER = ["apply_date", "uid"]


def approved_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct approved applications with a logged score, with the normalised segment."""
    apps = applications(spark, folder, (F.col("pass_status") == 1) & F.col("score").isNotNull())
    return apps.withColumn("segment", segment_key("segment"))


def ks_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: grid KS of the logged score over approved applications."""
    return M.ks_grid(approved_scored(spark, folder), "score", "label", ["segment"])


KS_GRID_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications),
r AS (SELECT lower(trim(segment)) AS segment, score, CASE WHEN label = 1 THEN 1 ELSE 0 END AS pos
      FROM a WHERE pass_status = 1 AND score IS NOT NULL),
g AS (SELECT segment, min(score) AS mn, max(score) AS mx, sum(pos) AS P, count(*) - sum(pos) AS N
      FROM r GROUP BY segment),
t AS (SELECT g.*, s.k, CASE WHEN s.k = 49 THEN mx ELSE mn + s.k * ((mx - mn) / CAST(49 AS DOUBLE)) END AS thr
      FROM g CROSS JOIN range(50) AS s(k)),
c AS (SELECT t.segment, t.k, t.thr, t.P, t.N,
             count(r.score) FILTER (WHERE r.pos = 1) AS pb, count(r.score) FILTER (WHERE r.pos = 0) AS nb
      FROM t LEFT JOIN r ON r.segment IS NOT DISTINCT FROM t.segment AND r.score < t.thr
      GROUP BY t.segment, t.k, t.thr, t.P, t.N),
gp AS (SELECT *, abs(CASE WHEN P > 0 THEN pb / P ELSE 0 END - CASE WHEN N > 0 THEN nb / N ELSE 0 END) AS gap
       FROM c),
best AS (SELECT segment, max(gap) AS ks FROM gp GROUP BY segment),
pick AS (SELECT gp.segment, min(gp.k) AS k FROM gp JOIN best b
           ON gp.segment IS NOT DISTINCT FROM b.segment AND gp.gap = b.ks GROUP BY gp.segment)
SELECT b.segment,
       CASE WHEN b.ks > 0 THEN b.ks ELSE 0.0 END AS ks,
       CASE WHEN b.ks > 0 THEN gp.thr ELSE 0.0 END AS threshold,
       CAST(CASE WHEN b.ks > 0 THEN gp.k ELSE 0 END AS INTEGER) AS point
FROM best b JOIN pick p ON p.segment IS NOT DISTINCT FROM b.segment
JOIN gp ON gp.segment IS NOT DISTINCT FROM b.segment AND gp.k = p.k
"""


def ks_at_threshold(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Per segment: KS gap of the logged score at a fixed cut-off."""
    return M.ks_at_threshold(approved_scored(spark, folder), threshold, "score", "label", ["segment"])


KS_AT_THRESHOLD_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications),
r AS (SELECT lower(trim(segment)) AS segment, score, CASE WHEN label = 1 THEN 1 ELSE 0 END AS pos
      FROM a WHERE pass_status = 1 AND score IS NOT NULL),
c AS (SELECT segment, sum(pos) AS P, sum(1 - pos) AS N,
             sum(CASE WHEN score < 0.5 THEN pos ELSE 0 END) AS pb,
             sum(CASE WHEN score < 0.5 THEN 1 - pos ELSE 0 END) AS nb
      FROM r GROUP BY segment)
SELECT segment, CAST(P AS BIGINT) AS pos, CAST(N AS BIGINT) AS neg,
       abs(CASE WHEN P > 0 THEN pb / P ELSE 0 END - CASE WHEN N > 0 THEN nb / N ELSE 0 END) AS ks
FROM c
"""


def auc_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: rank-sum AUC, tied scores ordered by application order."""
    return M.auc_ordinal(approved_scored(spark, folder), ORDER, "score", "label", ["segment"])


AUC_ORDINAL_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications),
r AS (SELECT lower(trim(segment)) AS segment, CASE WHEN label = 1 THEN 1 ELSE 0 END AS pos,
             row_number() OVER (PARTITION BY lower(trim(segment)) ORDER BY score, apply_date, uid) - 1 AS i
      FROM a WHERE pass_status = 1 AND score IS NOT NULL)
SELECT segment,
       CASE WHEN sum(pos) > 0 AND count(*) - sum(pos) > 0 THEN
         (sum(CASE WHEN pos = 1 THEN CAST(i AS DOUBLE) ELSE 0 END)
          - CAST(sum(pos) AS DOUBLE) * (CAST(sum(pos) AS DOUBLE) - 1) / 2)
         / (CAST(sum(pos) AS DOUBLE) * CAST(count(*) - sum(pos) AS DOUBLE)) END AS auc
FROM r GROUP BY segment
"""


def auc_gini(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: AUC with half credit for ties, and Gini."""
    return M.auc_gini(approved_scored(spark, folder), "score", "label", ["segment"])


AUC_GINI_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications),
r AS (SELECT lower(trim(segment)) AS segment, score, CASE WHEN label = 1 THEN 1 ELSE 0 END AS pos
      FROM a WHERE pass_status = 1 AND score IS NOT NULL),
c AS (SELECT segment, score, sum(pos) AS p, count(*) - sum(pos) AS q FROM r GROUP BY segment, score),
w AS (SELECT *, coalesce(sum(q) OVER (PARTITION BY segment ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS qb FROM c),
s AS (SELECT segment, sum(p) AS P, sum(q) AS N,
             sum(CAST(p AS DOUBLE) * (CAST(qb AS DOUBLE) + CAST(q AS DOUBLE) / 2)) AS num
      FROM w GROUP BY segment)
SELECT segment, CAST(P + N AS BIGINT) AS n,
       CASE WHEN P > 0 AND N > 0 THEN num / (CAST(P AS DOUBLE) * CAST(N AS DOUBLE)) END AS auc,
       CASE WHEN P > 0 AND N > 0 THEN 2 * (num / (CAST(P AS DOUBLE) * CAST(N AS DOUBLE))) - 1 END AS gini
FROM s
"""


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of the logged score over approved applications, origin included."""
    return M.roc_curve(approved_scored(spark, folder), "score", "label")


ROC_CURVE_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications),
r AS (SELECT score, CASE WHEN label = 1 THEN 1 ELSE 0 END AS pos
      FROM a WHERE pass_status = 1 AND score IS NOT NULL),
t AS (SELECT sum(pos) AS P, count(*) - sum(pos) AS N FROM r),
c AS (SELECT score, sum(pos) AS p, count(*) - sum(pos) AS q FROM r GROUP BY score),
w AS (SELECT score, sum(p) OVER (ORDER BY score DESC) AS pa, sum(q) OVER (ORDER BY score DESC) AS qa FROM c)
SELECT CAST(score AS DOUBLE) AS threshold, qa / t.N AS fpr, pa / t.P AS tpr FROM w, t
UNION ALL SELECT CAST(NULL AS DOUBLE), 0.0, 0.0
"""


def roc_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: trapezoid area under the ROC points of the logged score over approved applications.

    The staircase through every distinct score, with ties as diagonal steps,
    has the same area as the AUC that gives ties half credit, so this is a
    second, independent route to auc_gini's auc.
    """
    return M.roc_area(approved_scored(spark, folder), "score", "label", ["segment"])


ROC_AREA_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications),
r AS (SELECT lower(trim(segment)) AS segment, score, CASE WHEN label = 1 THEN 1 ELSE 0 END AS pos
      FROM a WHERE pass_status = 1 AND score IS NOT NULL),
c AS (SELECT segment, score, sum(pos) AS p, count(*) - sum(pos) AS q FROM r GROUP BY segment, score),
w AS (SELECT *, sum(p) OVER (PARTITION BY segment ORDER BY score DESC) AS pa,
                sum(p) OVER (PARTITION BY segment) AS tot_p, sum(q) OVER (PARTITION BY segment) AS tot_n FROM c)
SELECT segment, sum((CAST(q AS DOUBLE) / tot_n) * (CAST(2 * pa - p AS DOUBLE) / tot_p) / 2) AS area
FROM w WHERE tot_p > 0 AND tot_n > 0 GROUP BY segment
"""


def roc_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Per-row ROC staircase of the logged score in ascending application order."""
    return M.roc_steps(approved_scored(spark, folder), ORDER, "score", "label")


ROC_STEPS_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications),
r AS (SELECT score, apply_date, uid, CASE WHEN label = 1 THEN 1 ELSE 0 END AS pos
      FROM a WHERE pass_status = 1 AND score IS NOT NULL),
t AS (SELECT sum(pos) AS P, count(*) - sum(pos) AS N FROM r),
w AS (SELECT row_number() OVER (ORDER BY score, apply_date, uid) - 1 AS idx,
             sum(pos) OVER (ORDER BY score, apply_date, uid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pc,
             sum(1 - pos) OVER (ORDER BY score, apply_date, uid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nc
      FROM r)
SELECT CAST(idx AS BIGINT) AS idx, 1.0 - nc / t.N AS fpr, 1.0 - pc / t.P AS tpr FROM w, t
"""


def ks_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative class rates against point index for the logged score."""
    return M.ks_curve(approved_scored(spark, folder), "score", "label")


KS_CURVE_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications),
r AS (SELECT score, CASE WHEN label = 1 THEN 1 ELSE 0 END AS pos
      FROM a WHERE pass_status = 1 AND score IS NOT NULL),
t AS (SELECT sum(pos) AS P, count(*) - sum(pos) AS N, count(DISTINCT score) AS m FROM r),
c AS (SELECT score, sum(pos) AS p, count(*) - sum(pos) AS q FROM r GROUP BY score),
w AS (SELECT score, row_number() OVER (ORDER BY score DESC) AS i,
             sum(p) OVER (ORDER BY score DESC) AS pa, sum(q) OVER (ORDER BY score DESC) AS qa FROM c)
SELECT CAST(i AS BIGINT) AS i, CAST(score AS DOUBLE) AS threshold, i / t.m AS x, qa / t.N AS fpr,
       pa / t.P AS tpr, pa / t.P - qa / t.N AS gap FROM w, t
UNION ALL SELECT CAST(0 AS BIGINT), CAST(NULL AS DOUBLE), 0.0, 0.0, 0.0, 0.0
"""


def classification_report(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support of the logged score at a cut-off."""
    apps = applications(spark, folder, F.col("score").isNotNull())
    return M.classification_report(apps, threshold, "score", "label")


CLASSIFICATION_REPORT_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications WHERE score IS NOT NULL),
c AS (SELECT sum(CASE WHEN score >= 0.5 AND label = 1 THEN 1 ELSE 0 END) AS tp,
             sum(CASE WHEN score >= 0.5 AND label <> 1 THEN 1 ELSE 0 END) AS fp,
             sum(CASE WHEN score < 0.5 AND label = 1 THEN 1 ELSE 0 END) AS fn,
             sum(CASE WHEN score < 0.5 AND label <> 1 THEN 1 ELSE 0 END) AS tn FROM a),
k AS (SELECT '0' AS class, tn AS hit, fn AS fpred, fp AS miss FROM c
      UNION ALL SELECT '1', tp, fp, fn FROM c),
m AS (SELECT class,
             CASE WHEN hit + fpred > 0 THEN hit / (hit + fpred) ELSE 0 END AS precision,
             CASE WHEN hit + miss > 0 THEN hit / (hit + miss) ELSE 0 END AS recall,
             CAST(hit + miss AS BIGINT) AS support FROM k),
f AS (SELECT class, precision, recall,
             CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
             support FROM m)
SELECT class, precision, recall, f1, support FROM f
UNION ALL
SELECT 'weighted avg',
       CASE WHEN sum(support) > 0 THEN sum(precision * support) / sum(support) ELSE 0 END,
       CASE WHEN sum(support) > 0 THEN sum(recall * support) / sum(support) ELSE 0 END,
       CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) ELSE 0 END,
       CAST(sum(support) AS BIGINT) FROM f
"""


def population_views(spark: SparkSession, folder: str) -> DataFrame:
    """Each application tagged with the evaluation populations it belongs to."""
    return M.population_views(applications(spark, folder))


POPULATION_VIEWS_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications)
SELECT uid, 'pass_reject' AS population, pass_status AS target, score FROM a
UNION ALL SELECT uid, 'due_reject', label, score FROM a WHERE pass_status = label
UNION ALL SELECT uid, 'due_overdue', label, score FROM a WHERE pass_status = 1
"""


def population_ks_report(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """KS of the three lending populations under the four threshold policies."""
    return M.population_ks_report(applications(spark, folder), threshold)


def binary_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: log loss and error rate of the logged score as a probability."""
    return M.binary_losses(approved_scored(spark, folder), "score", "label", ["segment"])


BINARY_LOSSES_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications),
r AS (SELECT lower(trim(segment)) AS segment, score, label,
             least(greatest(score, 1e-15), 1 - 1e-15) AS p
      FROM a WHERE pass_status = 1 AND score IS NOT NULL)
SELECT segment, count(*) AS n,
       CAST(sum(CAST(-(label * ln(p) + (1 - label) * ln(1 - p)) AS DECIMAL(38, 18))) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS logloss,
       CAST(sum(CASE WHEN (score > 0.5) <> (label = 1) THEN 1 ELSE 0 END) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS error
FROM r GROUP BY segment
"""


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positive shares of the logged score in bands of width 0.01."""
    apps = applications(spark, folder, F.col("score").isNotNull())
    return M.score_distribution(apps, "score", "label")


SCORE_DISTRIBUTION_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications WHERE score IS NOT NULL),
e AS (SELECT k, k * CAST(0.01 AS DOUBLE) AS lo, (k + 1) * CAST(0.01 AS DOUBLE) AS hi FROM range(99) AS t(k)),
tp AS (SELECT sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS allpos FROM a),
c AS (SELECT e.k, e.lo, e.hi, count(a.score) AS n, coalesce(sum(CASE WHEN a.label = 1 THEN 1 ELSE 0 END), 0) AS np
      FROM e LEFT JOIN a ON a.score >= e.lo AND a.score < e.hi GROUP BY e.k, e.lo, e.hi)
SELECT printf('%.2f - %.2f', lo, hi) AS score_arange, CAST(n AS BIGINT) AS cnt_total, CAST(np AS BIGINT) AS cnt_pos,
       CAST(n - np AS BIGINT) AS cnt_neg, CASE WHEN n > 0 THEN np / n ELSE 0 END AS pos_inner_cent,
       CASE WHEN tp.allpos > 0 THEN np / tp.allpos ELSE 0 END AS pos_cent
FROM c, tp ORDER BY k
"""


def label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, positives and positive rate of the ordered 80/10/10 split of approved applications."""
    apps = applications(spark, folder, F.col("pass_status") == 1)
    split = ordered_split(apps, ORDER)
    names = spark.createDataFrame([("train", 0), ("validation", 1), ("test", 2)], "split string, __o int")
    agg = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                     F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("positives"))
    out = F.broadcast(names).join(agg, "split", "left").select(
        "split", "__o", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"))
    rate = F.when(F.col("rows") > 0, F.bround(F.col("positives") / F.col("rows"), 3)).otherwise(F.lit(0.0))
    return out.withColumn("rate", rate).orderBy("__o").drop("__o")


LABEL_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications WHERE pass_status = 1),
o AS (SELECT *, row_number() OVER (ORDER BY apply_date, uid) - 1 AS i, count(*) OVER () AS n FROM a),
s AS (SELECT CASE WHEN i < floor(0.8 * n) THEN 'train' WHEN i < floor(0.9 * n) THEN 'validation'
                  ELSE 'test' END AS split, label FROM o),
names AS (SELECT * FROM (VALUES ('train', 0), ('validation', 1), ('test', 2)) AS v(split, o)),
g AS (SELECT names.split, names.o, count(s.label) AS rows,
             coalesce(sum(CASE WHEN s.label = 1 THEN 1 ELSE 0 END), 0) AS positives
      FROM names LEFT JOIN s ON s.split = names.split GROUP BY names.split, names.o)
SELECT split, CAST(rows AS BIGINT) AS rows, CAST(positives AS BIGINT) AS positives,
       CASE WHEN rows > 0 THEN round_even(positives / rows, 3) ELSE 0 END AS rate
FROM g ORDER BY o
"""


def order_statistic(spark: SparkSession, folder: str, q: float = 0.3) -> DataFrame:
    """Per segment: the logged score at zero-based sorted position floor(q * n)."""
    apps = applications(spark, folder, F.col("score").isNotNull()) \
        .withColumn("segment", segment_key("segment"))
    return M.order_statistic(apps, "score", q, ["segment"])


ORDER_STATISTIC_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications WHERE score IS NOT NULL),
r AS (SELECT lower(trim(segment)) AS segment, score,
             row_number() OVER (PARTITION BY lower(trim(segment)) ORDER BY score) - 1 AS i,
             count(*) OVER (PARTITION BY lower(trim(segment))) AS n FROM a)
SELECT segment, CAST(n AS BIGINT) AS n, score AS value FROM r WHERE i = floor(0.3 * n)
"""


# percentile_approx returns the value of rank ceil(q n); the value at zero-based position floor(q n) has the rank
# floor(q n) + 1, which differs when q n is a whole number. This step makes the two agree.
QUANTILE_STEP = 1e-9


def approx_order_statistic(spark: SparkSession, folder: str, q: float = 0.3,
                           accuracy: int = 10000) -> DataFrame:
    """Per segment: an approximate quantile of the logged score from a mergeable summary.

    ``percentile_approx`` keeps a Greenwald-Khanna style summary per group and
    merges partial summaries, so no sort or shuffle of the rows is needed; the
    rank error is at most ``n / accuracy``.
    """
    apps = applications(spark, folder, F.col("score").isNotNull()) \
        .withColumn("segment", segment_key("segment"))
    return apps.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("score", min(q + QUANTILE_STEP, 1.0), accuracy).alias("value"))


def approx_auc_binned(spark: SparkSession, folder: str, bins: int = 1000) -> DataFrame:
    """Per segment: AUC from scores binned into equal-width bins over [0, 1].

    Rows in one bin count as tied; the class counts per (segment, bin) are a
    bounded table (at most ``bins + 1`` rows per segment), so the curve is
    summed from a tiny aggregate.
    """
    apps = approved_scored(spark, folder)
    binned = apps.withColumn("__bin", F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)),
                                              F.lit(bins - 1)).cast("double"))
    auc = M.auc_gini(binned, "__bin", "label", ["segment"]).select("segment", "n", "auc")
    return auc


def custom_metric_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: a user-named metric ('error', lower is better) of the logged score."""
    return M.custom_metric(approved_scored(spark, folder), "error", M.error_rate, False, "score", "label",
                           ["segment"])


CUSTOM_METRIC_EVALUATION_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications),
r AS (SELECT lower(trim(segment)) AS segment, score, label FROM a WHERE pass_status = 1 AND score IS NOT NULL)
SELECT segment, 'error' AS metric,
       avg(CASE WHEN (score > 0.5) <> (label = 1) THEN 1.0 ELSE 0.0 END) AS value,
       false AS higher_is_better
FROM r GROUP BY segment
"""
