"""Import and export jobs: scored files, cohorts, table versions and documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.plans.lending_data import decision_records, in_range
from lendscope.session import stored, work_path
from lendscope.sources import documents as D
from lendscope.sources import exports as E
from lendscope.sources.tables import SCHEMAS, applications, read_table, segment_key


def _out(spark: SparkSession, output: str | None, name: str, unique: bool = True) -> str:
    return output if output else work_path(spark, name, unique=unique)


def prediction_csv_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write ``userid,probability`` text (logged score as the probability) and read it back."""
    apps = applications(spark, folder, F.col("score").isNotNull())
    path = _out(spark, output, "prediction_csv_export")
    E.export_predictions(apps.select("uid", F.col("score").alias("probability")).distinct(), path)
    return E.read_predictions(spark, path)


PREDICTION_CSV_EXPORT_SQL = """
SELECT DISTINCT uid AS userid, score AS probability FROM (SELECT DISTINCT * FROM applications)
WHERE score IS NOT NULL
"""

SCORED_DETAIL_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("label", T.IntegerType()),
    T.StructField("pass_status", T.IntegerType()), T.StructField("y_predict", T.DoubleType()),
    T.StructField("y_true", T.IntegerType()), T.StructField("segment", T.StringType()),
    T.StructField("population", T.StringType()), T.StructField("purpose", T.StringType()),
    T.StructField("run_date", T.DateType())])


def scored_detail_rows(apps: DataFrame, purpose: str, run_date: dt.date) -> DataFrame:
    return apps.select(
        "uid", "label", "pass_status", F.col("score").alias("y_predict"), F.col("label").alias("y_true"),
        F.coalesce(segment_key("segment"), F.lit("unknown")).alias("segment"),
        F.when(F.col("pass_status") == 1, "due_overdue").otherwise("reject").alias("population"),
        F.lit(purpose).alias("purpose"), F.lit(run_date).alias("run_date"))


def scored_detail_export(spark: SparkSession, folder: str, purpose: str = "ks",
                         run_date: dt.date = dt.date(2017, 7, 1), output: str | None = None) -> DataFrame:
    """Scored detail rows partitioned by segment, population, purpose and run date (dynamic overwrite)."""
    path = _out(spark, output, "scored_detail_export")
    rows = scored_detail_rows(applications(spark, folder), purpose, run_date)
    E.export_scored(rows, path, ["segment", "population", "purpose", "run_date"])
    back = E.read_scored(spark, path, SCORED_DETAIL_SCHEMA)
    return back.filter((F.col("purpose") == purpose) & (F.col("run_date") == F.lit(run_date))) \
        .select(*SCORED_DETAIL_SCHEMA.fieldNames())


SCORED_DETAIL_EXPORT_SQL = """
SELECT uid, label, pass_status, score AS y_predict, label AS y_true,
       coalesce(lower(trim(segment)), 'unknown') AS segment,
       CASE WHEN pass_status = 1 THEN 'due_overdue' ELSE 'reject' END AS population,
       'ks' AS purpose, DATE '2017-07-01' AS run_date
FROM (SELECT DISTINCT * FROM applications)
"""


def score_pairs_roundtrip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Headerless (y_predict, y_true) text of approved applications, read back by declared schema."""
    apps = applications(spark, folder, (F.col("pass_status") == 1) & F.col("score").isNotNull())
    path = _out(spark, output, "score_pairs_roundtrip")
    E.write_score_pairs(apps.select(F.col("score").alias("y_predict"), F.col("label").alias("y_true")), path)
    return E.read_score_pairs(spark, path)


SCORE_PAIRS_ROUNDTRIP_SQL = """
SELECT score AS y_predict, label AS y_true FROM (SELECT DISTINCT * FROM applications)
WHERE pass_status = 1 AND score IS NOT NULL
"""


def score_database_export(spark: SparkSession, folder: str, mode: str = "overwrite",
                          output: str | None = None) -> DataFrame:
    """Bulk write of scored applications as a new table version; returns the table's contents after it."""
    path = _out(spark, output, "score_database_export")
    rows = applications(spark, folder).select("uid", "apply_date", F.col("score").alias("y_predict"),
                                              F.col("label").alias("y_true"))
    E.write_table(rows, path, mode)
    return E.read_table(spark, path)


SCORE_DATABASE_EXPORT_SQL = """
SELECT uid, apply_date, score AS y_predict, label AS y_true FROM (SELECT DISTINCT * FROM applications)
"""


def cohort_cache(spark: SparkSession, folder: str, begin=None, end=None, store: str | None = None) -> DataFrame:
    """Declined, non-hard-rule applicants of ``[begin, end)``, stored keyed by the parameters and reused."""
    root = store or work_path(spark, "cohort_cache")

    def build() -> DataFrame:
        apps = applications(spark, folder)
        return apps.filter((F.col("pass_status") == 0) & (F.col("hard_rule") == 0)
                           & in_range("apply_date", begin, end)).select("uid", "apply_date").distinct()

    cohort, _ = E.cached_table(spark, root, build, folder=folder, begin=begin, end=end)
    return cohort


COHORT_CACHE_SQL = """
SELECT DISTINCT uid, apply_date FROM applications WHERE pass_status = 0 AND hard_rule = 0
"""


def decision_record_import(spark: SparkSession, folder: str, begin=None, end=None) -> DataFrame:
    """Decision records of ``[begin, end)`` as stored.

    The applications table stands for the operational database; against a real
    database the same rows come from :func:`lendscope.sources.exports.jdbc_read`, in parallel
    ranges of uid with the date filter pushed into each range query.
    """
    return decision_records(read_table(spark, folder, "applications"), begin, end)


DECISION_RECORD_IMPORT_SQL = """
SELECT uid, apply_date, segment, pass_status, hard_rule, label FROM applications
"""

# The default condition of the document search: active documents of one city.
DEFAULT_DOCUMENT_CONDITION = {"status": "active", "contact.city": "Carvale"}


def document_find(spark: SparkSession, folder: str, condition: dict | None = None, one: bool = False) -> DataFrame:
    """Applicant documents whose fields equal every pair of the condition."""
    return D.document_find(read_table(spark, folder, "applicant_docs"), condition or DEFAULT_DOCUMENT_CONDITION, one)


DOCUMENT_FIND_SQL = """
SELECT _id, uid, status, contact.city AS city FROM applicant_docs
WHERE status = 'active' AND contact IS NOT NULL AND contact.city = 'Carvale'
"""


def document_apply_changes(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Apply the change batch to the document snapshot; the result is written as a new table version."""
    snapshot = read_table(spark, folder, "applicant_docs")
    changes = read_table(spark, folder, "doc_changes")
    new = D.apply_changes(snapshot, changes)
    path = _out(spark, output, "document_snapshots")
    E.write_table(snapshot, path, "overwrite")
    E.write_table(new, path, "overwrite")
    return E.read_table(spark, path, SCHEMAS["applicant_docs"]).select(*SCHEMAS["applicant_docs"].fieldNames())


def streaming_batch_score(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Score the applications stream with the stored batch model; returns the appended output table."""
    from lendscope.plans.modeling import model_reuse_scores
    from lendscope.models.booster import BoostedModel
    from lendscope.streaming.jobs import stream_scores

    root = _out(spark, output, "streaming_batch_score")
    model_reuse_scores(spark, folder, f"{root}/model").count()
    model = BoostedModel.load(spark, f"{root}/model")
    return stream_scores(spark, f"{folder.rstrip('/')}/applications.parquet", model, f"{root}/scores",
                         f"{root}/checkpoint")


def streaming_score_bands(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Score-band counts kept up to date over the applications stream."""
    from lendscope.streaming.jobs import stream_score_bands

    root = _out(spark, output, "streaming_score_bands")
    return stream_score_bands(spark, f"{folder.rstrip('/')}/applications.parquet", f"{root}/bands",
                              f"{root}/checkpoint")


def streaming_change_apply(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Document changes applied from a stream into the snapshot table."""
    from lendscope.streaming.jobs import stream_document_changes

    root = _out(spark, output, "streaming_change_apply")
    base = folder.rstrip("/")
    return stream_document_changes(spark, f"{base}/applicant_docs.parquet", f"{base}/doc_changes.parquet",
                                   f"{root}/snapshot", f"{root}/checkpoint")


def document_change_audit(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """What each change of the batch does to the documents; those without effect are also written to ``quarantine``."""
    audit = stored(D.audit_changes(read_table(spark, folder, "applicant_docs"), read_table(spark, folder, "doc_changes")))
    audit.where("outcome <> 'applied'").write.parquet(_out(spark, quarantine, "changes_without_effect"))
    return audit


DOCUMENT_CHANGE_AUDIT_SQL = """
WITH c AS (
  SELECT *, last_value(CASE op WHEN 'insert' THEN true WHEN 'delete' THEN false END IGNORE NULLS)
              OVER (PARTITION BY _id ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS left_as
  FROM doc_changes),
p AS (SELECT c.*, coalesce(left_as, c._id IN (SELECT _id FROM applicant_docs)) AS present FROM c)
SELECT change_id, _id, op,
       CASE WHEN coalesce(_id, '') = '' THEN 'blank_id' WHEN op NOT IN ('insert', 'set', 'delete') THEN 'unknown_op'
            WHEN op = 'insert' AND present THEN 'exists' WHEN op <> 'insert' AND NOT present THEN 'missing'
            ELSE 'applied' END AS outcome
FROM p
"""
