"""Data-preparation and monitoring jobs of the lending flow.

Splits in application order, feature transforms fitted on the training part,
the reject-inference sampling rule, and the stability and vintage reports a
credit team runs on the logged score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import features as X
from lendscope.operators import metrics as M
from lendscope.operators import splits as S
from lendscope.operators.ordering import ordered_holdout as _holdout
from lendscope.operators.ordering import ordered_split as _split
from lendscope.operators.ordering import row_index
from lendscope.sources.tables import LENDING_FEATURES, applications, null_safe_join, segment_key

ORDER = ["apply_date", "uid"]


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_range(col: str, begin: str | dt.date | None, end: str | dt.date | None):
    """Half-open date range ``[begin, end)``; a missing bound is open."""
    cond = F.lit(True)
    if begin is not None:
        cond = cond & (F.col(col) >= F.lit(_date(begin)))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(_date(end)))
    return cond


def application_row_index(spark: SparkSession, folder: str, start: int = 0) -> DataFrame:
    """Zero-based application number in (apply_date, uid) order, dropping the first ``start``."""
    return row_index(applications(spark, folder), ORDER, start).select("uid", "idx")


APPLICATION_ROW_INDEX_SQL = """
SELECT uid, CAST(row_number() OVER (ORDER BY apply_date, uid) - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT * FROM applications)
"""


def ordered_split(spark: SparkSession, folder: str, population: str = "approved") -> DataFrame:
    """Train / validation / test cut at 80% and 90% of the population in time order."""
    apps = applications(spark, folder)
    if population == "approved":
        apps = apps.filter(F.col("pass_status") == 1)
    return _split(apps, ORDER).select("uid", "split")


ORDERED_SPLIT_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications WHERE pass_status = 1),
o AS (SELECT uid, row_number() OVER (ORDER BY apply_date, uid) - 1 AS i, count(*) OVER () AS n FROM a)
SELECT uid, CASE WHEN i < floor(0.8 * n) THEN 'train' WHEN i < floor(0.9 * n) THEN 'validation'
                 ELSE 'test' END AS split FROM o
"""


def ordered_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Head (first 90% of approved applications in time order) and tail."""
    apps = applications(spark, folder, F.col("pass_status") == 1)
    return _holdout(apps, ORDER).select("uid", "part")


ORDERED_HOLDOUT_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications WHERE pass_status = 1),
o AS (SELECT uid, row_number() OVER (ORDER BY apply_date, uid) - 1 AS i, count(*) OVER () AS n FROM a)
SELECT uid, CASE WHEN i < floor(0.9 * n) THEN 'head' ELSE 'tail' END AS part FROM o
"""


def random_split(spark: SparkSession, folder: str, fraction: float = 0.9, seed: int = 31) -> DataFrame:
    """Seeded shuffled split of all applications with exactly floor(0.9 n) train rows."""
    return S.random_split(applications(spark, folder), "uid", fraction, seed).select("uid", "split")


def hybrid_split(spark: SparkSession, folder: str, seed: int = 31) -> DataFrame:
    """Time-ordered 10% test tail; the head shuffled into train/validation 88/12."""
    apps = applications(spark, folder, F.col("pass_status") == 1)
    return S.hybrid_split(apps, ORDER, "uid", 0.9, 0.88, seed).select("uid", "split")


def _train_rows(apps: DataFrame) -> DataFrame:
    return _split(apps, ORDER, (0.8,), ("train", "rest")).filter(F.col("split") == "train").drop("split")


def feature_standardize(spark: SparkSession, folder: str, columns=("amount", "f001", "f004")) -> DataFrame:
    """Features centred and scaled by the first 80% (time order) of applications."""
    apps = applications(spark, folder)
    stats = X.standard_scale_stats(_train_rows(apps), list(columns))
    scaled = X.standard_scale(apps.select("uid", *columns), stats, suffix="_z")
    return scaled.select("uid", *[f"{c}_z" for c in columns])


FEATURE_STANDARDIZE_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications),
o AS (SELECT *, row_number() OVER (ORDER BY apply_date, uid) - 1 AS i, count(*) OVER () AS n FROM a),
s AS (SELECT avg(amount) AS ma, stddev_pop(amount) AS sa, avg(f001) AS m1, stddev_pop(f001) AS s1,
             avg(f004) AS m4, stddev_pop(f004) AS s4 FROM o WHERE i < floor(0.8 * n))
SELECT uid,
       CASE WHEN sa = 0 OR sa IS NULL THEN amount - coalesce(ma, 0) ELSE (amount - ma) / sa END AS amount_z,
       CASE WHEN s1 = 0 OR s1 IS NULL THEN f001 - coalesce(m1, 0) ELSE (f001 - m1) / s1 END AS f001_z,
       CASE WHEN s4 = 0 OR s4 IS NULL THEN f004 - coalesce(m4, 0) ELSE (f004 - m4) / s4 END AS f004_z
FROM a, s
"""


def signed_log_amounts(spark: SparkSession, folder: str,
                       columns=("amount", "f004", "f008", "f012", "f016")) -> DataFrame:
    """Amount-like features under a sign-preserving log(1 + |x|)."""
    apps = applications(spark, folder).select("uid", *columns)
    return X.signed_log_columns(apps, list(columns))


SIGNED_LOG_AMOUNTS_SQL = """
SELECT uid, sign(amount) * ln(1 + abs(amount)) AS amount, sign(f004) * ln(1 + abs(f004)) AS f004,
       sign(f008) * ln(1 + abs(f008)) AS f008, sign(f012) * ln(1 + abs(f012)) AS f012,
       sign(f016) * ln(1 + abs(f016)) AS f016
FROM (SELECT DISTINCT * FROM applications)
"""


def score_to_points(spark: SparkSession, folder: str) -> DataFrame:
    """Logged score on a 100..720 points scale fixed by the training range of scores."""
    apps = applications(spark, folder)
    row = _train_rows(apps).agg(F.min("score").alias("lo"), F.max("score").alias("hi")).collect()[0]
    return apps.select("uid", "score", X.score_to_points(F.col("score"), row["lo"], row["hi"]).alias("points"))


SCORE_TO_POINTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications),
o AS (SELECT *, row_number() OVER (ORDER BY apply_date, uid) - 1 AS i, count(*) OVER () AS n FROM a),
r AS (SELECT min(score) AS lo, max(score) AS hi FROM o WHERE i < floor(0.8 * n))
SELECT uid, score, CAST(CASE WHEN hi = lo THEN CASE WHEN score IS NOT NULL THEN 100 END
                        ELSE round_even((score - lo) / (hi - lo) * 620, 0) + 100 END AS BIGINT) AS points
FROM a, r
"""


def feature_index_map(spark: SparkSession, folder: str) -> DataFrame:
    """Position-to-name map of the lending design matrix (key, labels and decisions excluded)."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/applications.parquet").schema
    numeric = [f.name for f in schema.fields
               if f.dataType.typeName() in ("double", "float", "integer", "long", "short", "decimal")
               and f.name not in ("uid", "label", "pass_status", "hard_rule", "score")]
    return spark.createDataFrame([(i, name, "q") for i, name in enumerate(numeric)],
                                 "idx int, feature string, kind string")


FEATURE_INDEX_MAP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY column_index) - 1 AS INTEGER) AS idx, column_name AS feature, 'q' AS kind
FROM (SELECT column_name, row_number() OVER () AS column_index
      FROM (DESCRIBE SELECT * FROM applications)
      WHERE column_type IN ('DOUBLE', 'FLOAT', 'INTEGER', 'BIGINT', 'SMALLINT')
        AND column_name NOT IN ('uid', 'label', 'pass_status', 'hard_rule', 'score'))
"""


def feature_screen(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Constant, duplicate and rare-binary lending features."""
    return X.feature_screen(applications(spark, folder), LENDING_FEATURES, min_share)


def reject_sampling(spark: SparkSession, folder: str, seed: int = 23) -> DataFrame:
    """Declines to add as bad: all below the 30% score cut-off plus a capped 23% random sample."""
    apps = applications(spark, folder)
    declines = apps.filter((F.col("pass_status") == 0) & (F.col("hard_rule") == 0))
    return S.reject_sample(declines, ORDER, "score", "uid", seed=seed)


def reject_funnel(spark: SparkSession, folder: str, begin=None, end=None) -> DataFrame:
    """Counts of declines, hard-rule removals, unscored rows, the cut-off and the quotas."""
    apps = applications(spark, folder, in_range("apply_date", begin, end))
    return S.reject_funnel(apps)


REJECT_FUNNEL_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications WHERE pass_status = 0),
s AS (SELECT score, row_number() OVER (ORDER BY score) - 1 AS i, count(*) OVER () AS n
      FROM a WHERE hard_rule <> 1 AND score IS NOT NULL),
c AS (SELECT max(score) AS cutoff FROM s WHERE i = floor(0.3 * n))
SELECT CAST(count(*) AS BIGINT) AS declined,
       CAST(sum(CASE WHEN hard_rule = 1 THEN 1 ELSE 0 END) AS BIGINT) AS hard_rule,
       CAST(sum(CASE WHEN hard_rule <> 1 AND score IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unscored,
       CAST(sum(CASE WHEN hard_rule <> 1 AND score IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS n,
       (SELECT cutoff FROM c) AS cutoff,
       CAST(sum(CASE WHEN hard_rule <> 1 AND score < (SELECT cutoff FROM c) THEN 1 ELSE 0 END) AS BIGINT)
         AS low_score,
       CAST(floor(0.2 * sum(CASE WHEN hard_rule <> 1 AND score IS NOT NULL THEN 1 ELSE 0 END)) AS BIGINT)
         AS random_cap
FROM a
"""


def _periods(apps: DataFrame, b1, e1, b2, e2) -> DataFrame:
    period = F.when(in_range("apply_date", b1, e1), "expected").when(in_range("apply_date", b2, e2), "actual")
    tagged = apps.filter(F.col("score").isNotNull()).withColumn("__period", period) \
        .filter(F.col("__period").isNotNull())
    # Every row also counts towards the 'all' group.
    return tagged.select("score", "__period",
                         F.explode(F.array(segment_key("segment"), F.lit("all"))).alias("segment"))


def _period_records(spark: SparkSession, folder: str, b1, e1, b2, e2) -> DataFrame:
    """Scored records of either period; the ranges reach the scan (and prune date partitions)."""
    return applications(spark, folder, F.col("score").isNotNull()
                        & (in_range("apply_date", b1, e1) | in_range("apply_date", b2, e2)))


def population_stability_index(spark: SparkSession, folder: str, b1="2016-01-01", e1="2017-01-01",
                               b2="2017-01-01", e2="2017-07-01") -> DataFrame:
    """PSI of the logged score per segment (and 'all') between a baseline and a later period.

    Baseline deciles are exact order statistics at positions floor(k m / 10).
    """
    rows = _periods(_period_records(spark, folder, b1, e1, b2, e2), b1, e1, b2, e2)
    cuts = M.quantile_cuts(rows.filter(F.col("__period") == "expected"), "score",
                           [k / 10 for k in range(1, 10)], ["segment"])
    return M.psi_from_cuts(rows, cuts, "score", "__period", ["segment"])


POPULATION_STABILITY_INDEX_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications WHERE score IS NOT NULL),
t AS (SELECT score, CASE WHEN apply_date >= DATE '2016-01-01' AND apply_date < DATE '2017-01-01' THEN 'e'
                         WHEN apply_date >= DATE '2017-01-01' AND apply_date < DATE '2017-07-01' THEN 'a' END AS p,
             lower(trim(segment)) AS seg FROM a),
r AS (SELECT score, p, seg AS segment FROM t WHERE p IS NOT NULL
      UNION ALL SELECT score, p, 'all' FROM t WHERE p IS NOT NULL),
b AS (SELECT segment, score, row_number() OVER (PARTITION BY segment ORDER BY score) - 1 AS i,
             count(*) OVER (PARTITION BY segment) AS m FROM r WHERE p = 'e'),
k AS (SELECT range AS k FROM range(1, 10)),
cuts AS (SELECT b.segment, k.k, b.score AS cut FROM b JOIN k ON b.i = floor(k.k * b.m / 10)),
banded AS (SELECT r.segment, r.p, (SELECT count(*) FROM cuts c WHERE c.segment IS NOT DISTINCT FROM r.segment
                                   AND c.cut <= r.score) AS band FROM r),
tot AS (SELECT segment, sum(CASE WHEN p = 'e' THEN 1 ELSE 0 END) AS ne, sum(CASE WHEN p = 'a' THEN 1 ELSE 0 END) AS na
        FROM banded GROUP BY segment HAVING ne > 0 AND na > 0),
bands AS (SELECT tot.segment, s.range AS band, tot.ne, tot.na FROM tot CROSS JOIN range(10) AS s),
cnt AS (SELECT segment, band, sum(CASE WHEN p = 'e' THEN 1 ELSE 0 END) AS ce,
               sum(CASE WHEN p = 'a' THEN 1 ELSE 0 END) AS ca FROM banded GROUP BY segment, band),
sh AS (SELECT bands.segment, bands.ne, bands.na,
              greatest(coalesce(cnt.ce, 0) / bands.ne, 1e-6) AS e, greatest(coalesce(cnt.ca, 0) / bands.na, 1e-6) AS x
       FROM bands LEFT JOIN cnt ON cnt.segment IS NOT DISTINCT FROM bands.segment AND cnt.band = bands.band)
SELECT segment, CAST(max(ne) AS BIGINT) AS n_expected, CAST(max(na) AS BIGINT) AS n_actual,
       sum((x - e) * ln(x / e)) AS psi
FROM sh GROUP BY segment
"""


def approx_psi_deciles(spark: SparkSession, folder: str, b1="2016-01-01", e1="2017-01-01",
                       b2="2017-01-01", e2="2017-07-01", accuracy: int = 10000) -> DataFrame:
    """PSI with baseline deciles from a mergeable approximate quantile summary (no sort).

    The small step above each decile picks the value at position floor(k n / 10) where that product is whole.
    """
    rows = _periods(_period_records(spark, folder, b1, e1, b2, e2), b1, e1, b2, e2)
    cuts = rows.filter(F.col("__period") == "expected").groupBy("segment").agg(
        F.percentile_approx("score", [k / 10 + 1e-9 for k in range(1, 10)], accuracy).alias("cuts"))
    return M.psi_from_cuts(rows, cuts, "score", "__period", ["segment"])


def monthly_stability(scored: DataFrame, value: str, b1, e1, end=None) -> DataFrame:
    """PSI per segment (and 'all') of every month of ``[e1, end)`` against the baseline period ``[b1, e1)``.

    ``scored`` carries ``apply_date``, ``segment`` and the ``value`` column.
    Baseline deciles are exact order statistics at positions floor(k m / 10)
    of the segment's baseline values; rows with a null value are not counted.
    """
    period = F.when(in_range("apply_date", b1, e1), F.lit("baseline")) \
        .when(in_range("apply_date", e1, end), F.date_format("apply_date", "yyyy-MM"))
    tagged = scored.filter(F.col(value).isNotNull()).withColumn("__period", period) \
        .filter(F.col("__period").isNotNull())
    rows = tagged.select(value, "__period", F.explode(F.array(segment_key("segment"), F.lit("all"))).alias("segment"))
    cuts = M.quantile_cuts(rows.filter(F.col("__period") == "baseline"), value,
                           [k / 10 for k in range(1, 10)], ["segment"])
    out = M.psi_by_period(rows, cuts, value, "__period", "baseline", ["segment"])
    return out.select("segment", F.to_date(F.concat(F.col("__period"), F.lit("-01"))).alias("month"),
                      "n_expected", "n_actual", "psi")


def monthly_score_stability(spark: SparkSession, folder: str, b1="2016-01-01", e1="2017-01-01",
                            end=None) -> DataFrame:
    """PSI of the logged score per segment (and 'all') of each month from ``e1`` against ``[b1, e1)``.

    A month-by-month view of the drift that population_stability_index sums
    over one later period: a shift that starts mid-period shows in its month.
    """
    return monthly_stability(applications(spark, folder, in_range("apply_date", b1, end)), "score", b1, e1, end)


MONTHLY_SCORE_STABILITY_SQL = """
WITH a AS (SELECT DISTINCT * FROM applications WHERE score IS NOT NULL),
t AS (SELECT score, CASE WHEN apply_date >= DATE '2016-01-01' AND apply_date < DATE '2017-01-01' THEN 'baseline'
                         WHEN apply_date >= DATE '2017-01-01' THEN strftime(apply_date, '%Y-%m') END AS p,
             lower(trim(segment)) AS seg FROM a),
r AS (SELECT score, p, seg AS segment FROM t WHERE p IS NOT NULL
      UNION ALL SELECT score, p, 'all' FROM t WHERE p IS NOT NULL),
b AS (SELECT segment, score, row_number() OVER (PARTITION BY segment ORDER BY score) - 1 AS i,
             count(*) OVER (PARTITION BY segment) AS m FROM r WHERE p = 'baseline'),
k AS (SELECT range AS k FROM range(1, 10)),
cuts AS (SELECT b.segment, k.k, b.score AS cut FROM b JOIN k ON b.i = floor(k.k * b.m / 10)),
banded AS (SELECT r.segment, r.p, (SELECT count(*) FROM cuts c WHERE c.segment IS NOT DISTINCT FROM r.segment
                                   AND c.cut <= r.score) AS band FROM r),
ne AS (SELECT segment, count(*) AS ne FROM banded WHERE p = 'baseline' GROUP BY segment),
na AS (SELECT segment, p, count(*) AS na FROM banded WHERE p <> 'baseline' GROUP BY segment, p),
bands AS (SELECT na.segment, na.p, ne.ne, na.na, s.range AS band
          FROM na JOIN ne ON na.segment IS NOT DISTINCT FROM ne.segment CROSS JOIN range(10) AS s),
ce AS (SELECT segment, band, count(*) AS c FROM banded WHERE p = 'baseline' GROUP BY segment, band),
ca AS (SELECT segment, p, band, count(*) AS c FROM banded WHERE p <> 'baseline' GROUP BY segment, p, band),
sh AS (SELECT bands.segment, bands.p, bands.ne, bands.na,
              greatest(coalesce(ce.c, 0) / bands.ne, 1e-6) AS e, greatest(coalesce(ca.c, 0) / bands.na, 1e-6) AS x
       FROM bands
       LEFT JOIN ce ON ce.segment IS NOT DISTINCT FROM bands.segment AND ce.band = bands.band
       LEFT JOIN ca ON ca.segment IS NOT DISTINCT FROM bands.segment AND ca.p = bands.p AND ca.band = bands.band)
SELECT segment, CAST(p || '-01' AS DATE) AS month, CAST(max(ne) AS BIGINT) AS n_expected,
       CAST(max(na) AS BIGINT) AS n_actual, sum((x - e) * ln(x / e)) AS psi
FROM sh GROUP BY segment, p
"""


def monthly_vintage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per application month and segment: volumes, approval rate, and KS/AUC of the logged score."""
    apps = applications(spark, folder).withColumn("month", F.trunc("apply_date", "month")) \
        .withColumn("segment", segment_key("segment"))
    by = ["month", "segment"]
    counts = apps.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("applications"),
        F.sum(F.when(F.col("pass_status") == 1, 1).otherwise(0)).cast("long").alias("approved"),
        F.sum(F.when(F.col("hard_rule") == 1, 1).otherwise(0)).cast("long").alias("hard_rule"),
        F.sum(F.when((F.col("pass_status") == 1) & (F.col("label") == 1), 1).otherwise(0)).cast("long")
        .alias("repaid"))
    scored = apps.filter((F.col("pass_status") == 1) & F.col("score").isNotNull())
    ks = M.ks_grid(scored, "score", "label", by).select(*by, "ks")
    auc = M.auc_gini(scored, "score", "label", by).select(*by, "auc")
    out = null_safe_join(null_safe_join(counts, ks, by, "left"), auc, by, "left")
    return out.select(F.col("month").cast("date"), "segment", "applications", "approved", "hard_rule", "repaid",
                      (F.col("approved") / F.col("applications")).alias("approval_rate"), "ks", "auc")


def drift_rows(apps: DataFrame, begin, end, first_days: int = 10) -> DataFrame:
    """Rows of ``[begin, end)`` tagged 'first10' (first ``first_days`` days) or 'rest'."""
    cut = _date(begin) + dt.timedelta(days=first_days)
    rows = apps.filter(in_range("apply_date", begin, end))
    return rows.select("uid", "apply_date",
                       F.when(F.col("apply_date") < F.lit(cut), "first10").otherwise("rest").alias("window"),
                       F.col("score").alias("y_predict"), F.col("label").alias("y_true"), "pass_status", "hard_rule")


DRIFT_WINDOWS_ROWS_SQL = """
SELECT uid, apply_date, CASE WHEN apply_date < DATE '2017-01-11' THEN 'first10' ELSE 'rest' END AS "window",
       score AS y_predict, label AS y_true, pass_status, hard_rule
FROM (SELECT DISTINCT * FROM applications)
WHERE apply_date >= DATE '2017-01-01' AND apply_date < DATE '2017-03-01'
"""


def cutoff_begin(end, days: int = 60) -> dt.date:
    """First day of the trailing ``days`` days before ``end``."""
    return _date(end) - dt.timedelta(days=days)


def cutoff_rows(apps: DataFrame, end, days: int = 60) -> DataFrame:
    """Rows of the trailing ``days`` days before ``end``, scored by the logged score."""
    begin = cutoff_begin(end, days)
    rows = apps.filter(in_range("apply_date", begin, end))
    return rows.select("uid", "apply_date", "segment", "pass_status", "hard_rule",
                       F.col("label").alias("y_true"), F.col("score").alias("y_predict"))


CUTOFF_DATASET_ROWS_SQL = """
SELECT uid, apply_date, segment, pass_status, hard_rule, label AS y_true, score AS y_predict
FROM (SELECT DISTINCT * FROM applications)
WHERE apply_date >= DATE '2017-07-01' - INTERVAL 60 DAY AND apply_date < DATE '2017-07-01'
"""


def decision_records(source: DataFrame, begin=None, end=None) -> DataFrame:
    """Decision columns of every record in ``[begin, end)``, as stored (repeats kept)."""
    return source.filter(in_range("apply_date", begin, end)).select(
        "uid", "apply_date", "segment", "pass_status", "hard_rule", "label")


def drift_windows_rows(spark: SparkSession, folder: str, begin="2017-01-01", end="2017-03-01") -> DataFrame:
    """Applications of the monitoring period tagged by window, logged score as the model output."""
    return drift_rows(applications(spark, folder, in_range("apply_date", begin, end)), begin, end)


def cutoff_dataset_rows(spark: SparkSession, folder: str, end="2017-07-01") -> DataFrame:
    """The trailing 60 days before ``end``, with decisions from the same range."""
    return cutoff_rows(applications(spark, folder, in_range("apply_date", cutoff_begin(end), end)), end)


def enrich_decisions(scored: DataFrame, decisions: DataFrame, begin=None, end=None,
                     columns=("pass_status", "hard_rule", "label")) -> DataFrame:
    """Left-join scored rows to the decision records of ``[begin, end)`` by uid.

    The decision side is filtered first (the range reaches the Parquet scan or
    the database query) and reduced to one row per uid before the join.
    """
    dec = decisions.filter(in_range("apply_date", begin, end)).select("uid", *columns).dropDuplicates(["uid"])
    keep = [c for c in scored.columns if c not in columns]
    return scored.select(*keep).join(dec, "uid", "left")
