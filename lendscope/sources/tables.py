"""Declared schemas of the lending tables and their readers.

Every job reads its inputs through ``read_table`` so that the schema is
declared rather than inferred, and so that column pruning and predicate
pushdown reach the Parquet scan.  ``applications`` is the decision-record and
feature table of the lending flow; the six competition tables are per-user or
per-event sources keyed by ``uid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Feature columns of the lending design matrix, in table order.
LENDING_FEATURES = ["amount"] + [f"f{i:03d}" for i in range(1, 17)]

# Columns that describe the decision itself; they leak the label and are never features.
DECISION_COLUMNS = ["uid", "label", "pass_status", "hard_rule", "score"]

# Profile category columns of the competition flow.
PROFILE_COLUMNS = ["sex", "occupation", "education", "marry", "place"]

# Bill columns averaged per user (every bill column except time and bank_id).
BILL_MEAN_COLUMNS = [
    "prior_account", "prior_repay", "credit_limit", "account_balance", "minimum_repay",
    "consume_count", "account", "adjust_account", "circulated_interest",
    "available_balance", "cash_limit", "repay_state",
]

_CONTACT = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("credit_limit", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "user_info": T.StructType([
        T.StructField("uid", T.LongType()),
        *[T.StructField(c, T.IntegerType()) for c in PROFILE_COLUMNS],
    ]),
    "loan_time": T.StructType([
        T.StructField("uid", T.LongType()),
        T.StructField("loan_time", T.LongType()),
    ]),
    "overdue_train": T.StructType([
        T.StructField("uid", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]),
    "bank_detail": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("tm_encode", T.LongType()),
        T.StructField("trade_type", T.IntegerType()),
        T.StructField("trade_amount", T.DoubleType()),
        T.StructField("salary_tag", T.IntegerType()),
    ]),
    "browse_history": T.StructType([
        T.StructField("uid", T.LongType()),
        T.StructField("tm_encode_2", T.LongType()),
        T.StructField("browse_data", T.LongType()),
        T.StructField("browse_tag", T.IntegerType()),
    ]),
    "bill_detail": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("bank_id", T.IntegerType()),
        T.StructField("prior_account", T.DoubleType()),
        T.StructField("prior_repay", T.DoubleType()),
        T.StructField("credit_limit", T.DoubleType()),
        T.StructField("account_balance", T.DoubleType()),
        T.StructField("minimum_repay", T.DoubleType()),
        T.StructField("consume_count", T.IntegerType()),
        T.StructField("account", T.DoubleType()),
        T.StructField("adjust_account", T.DoubleType()),
        T.StructField("circulated_interest", T.DoubleType()),
        T.StructField("available_balance", T.DoubleType()),
        T.StructField("cash_limit", T.DoubleType()),
        T.StructField("repay_state", T.IntegerType()),
    ]),
    "applications": T.StructType([
        T.StructField("uid", T.LongType()),
        T.StructField("apply_date", T.DateType()),
        T.StructField("segment", T.StringType()),
        T.StructField("channel", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in LENDING_FEATURES],
        T.StructField("score", T.DoubleType()),
        T.StructField("pass_status", T.IntegerType()),
        T.StructField("hard_rule", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
    ]),
    "applicant_docs": T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("uid", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("contact", _CONTACT),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "doc_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("uid", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("contact", _CONTACT),
    ]),
}

CONTACT_TYPE = _CONTACT


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` as Parquet.

    The physical file types are kept (so timestamp flavours stay as written)
    and then cast to the declared schema, which also fixes the column order.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def applications(spark: SparkSession, folder: str, where: Column | None = None) -> DataFrame:
    """Distinct application records (repeated deliveries count once).

    Records that share a uid are copies of one record, so one row per uid is
    kept.  Keying the deduplication on uid, not on the whole row, lets a job
    that uses four columns read only those four (and uid) from the files.
    ``where`` filters the records before deduplication -- the same rows, since
    copies agree on every column -- so the filter also reaches the Parquet scan.
    """
    records = read_table(spark, folder, "applications")
    if where is not None:
        records = records.filter(where)
    return records.dropDuplicates(["uid"])


def segment_key(col: str | Column = "segment") -> Column:
    """Business line normalised for grouping: case and surrounding white space ignored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (null groups are real groups)."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])
