"""Readers of the delimited text inputs of the lending flows.

* headerless comma files named by position, delivered as train/test pairs;
* wide headered feature files (``uid`` first, optional ``label``);
* label-first tab-separated training files with a line-aligned weight file.

File order matters for "last value" features and for pairing lines of two
files, so every reader keeps an explicit order key: the source ordinal, the
file path, the byte offset of the file split and the row id within the split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.operators.ordering import prefix_sums

CORRUPT = "_corrupt_record"


def with_file_order(df: DataFrame) -> DataFrame:
    return df.withColumn("__file", F.col("_metadata.file_path")) \
        .withColumn("__block", F.col("_metadata.file_block_start")) \
        .withColumn("__rid", F.monotonically_increasing_id())


def read_positional_csv(spark: SparkSession, paths: Sequence[str], schema: T.StructType,
                        sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Read headerless delimited files, naming columns by position.

    Returns ``(rows, rejected)``: well-formed rows with ``source_ordinal``
    (the index of their path in ``paths``) and a file-order key, and the
    malformed lines (wrong field count or type) with the file they came from.
    Empty fields read as null.
    """
    read_schema = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    parts = []
    for ordinal, path in enumerate(paths):
        df = spark.read.schema(read_schema).option("header", "false").option("sep", sep) \
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT) \
            .option("enforceSchema", "true").csv(path)
        df = with_file_order(df).withColumn("source_ordinal", F.lit(ordinal))
        parts.append(df)
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    allrows = allrows.persist()
    rejected = allrows.filter(F.col(CORRUPT).isNotNull()).select(
        F.col("__file").alias("file"), F.col(CORRUPT).alias("line"))
    good = allrows.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    return good, rejected


def with_line_numbers(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Zero-based line number in file order (source ordinal, path, split offset, row id)."""
    order = [c for c in ("source_ordinal", "__file", "__block", "__rid") if c in df.columns]
    out = prefix_sums(df, order, pos_col=line_col)
    return out.drop("__file", "__block", "__rid")


def read_feature_file(spark: SparkSession, path: str, features: Sequence[str], label: str = "label",
                      key: str = "uid") -> tuple[DataFrame, list[tuple[int, str]]]:
    """Read a headered wide file with ``key`` first, numeric features and an optional label.

    The header decides which of the declared columns are present; a missing
    label column reads as 0.  Returns the frame (key, label, features) and
    the feature index-to-name map.
    """
    header = spark.read.option("header", "true").csv(path).columns
    has_label = label in header
    fields = [T.StructField(key, T.LongType())]
    for c in header[1:]:
        fields.append(T.StructField(c, T.IntegerType() if c == label else T.DoubleType()))
    df = spark.read.schema(T.StructType(fields)).option("header", "true").option("mode", "FAILFAST").csv(path)
    missing = [f for f in features if f not in header]
    if missing:
        raise ValueError(f"feature file lacks columns {missing}")
    lab = F.col(label).cast("int") if has_label else F.lit(0)
    out = df.select(F.col(key), lab.alias(label), *[F.col(f).cast("double") for f in features])
    return out, list(enumerate(features))


def read_weighted_tsv(spark: SparkSession, data_path: str, weight_path: str, n_features: int) -> DataFrame:
    """Read a label-first TSV (features named feature_0..) and pair line i with weight line i.

    Both files are numbered in file order; a different line count fails the job.
    """
    fields = [T.StructField("label", T.DoubleType())] + \
        [T.StructField(f"feature_{i}", T.DoubleType()) for i in range(n_features)]
    data = spark.read.schema(T.StructType(fields)).option("sep", "\t").option("header", "false") \
        .option("mode", "FAILFAST").csv(data_path)
    weights = spark.read.schema(T.StructType([T.StructField("weight", T.DoubleType())])) \
        .option("header", "false").option("mode", "FAILFAST").csv(weight_path)
    data = with_line_numbers(with_file_order(data))
    weights = with_line_numbers(with_file_order(weights))
    n_data, n_weights = data.count(), weights.count()
    if n_data != n_weights:
        raise ValueError(f"{n_data} data lines but {n_weights} weight lines")
    return data.join(weights, "line")


# Column order of the competition's headerless files (the files carry no file-order column).
POSITIONAL_COLUMNS = {
    "user_info": ["uid", "sex", "occupation", "education", "marry", "place"],
    "bank_detail": ["uid", "tm_encode", "trade_type", "trade_amount", "salary_tag"],
    "browse_history": ["uid", "tm_encode_2", "browse_data", "browse_tag"],
    "loan_time": ["uid", "loan_time"],
    "bill_detail": ["uid", "time", "bank_id", "prior_account", "prior_repay", "credit_limit", "account_balance",
                    "minimum_repay", "consume_count", "account", "adjust_account", "circulated_interest",
                    "available_balance", "cash_limit", "repay_state"],
    "overdue_train": ["uid", "label"],
}


def positional_schema(name: str) -> T.StructType:
    from lendscope.sources.tables import SCHEMAS

    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    return T.StructType([T.StructField(c, declared[c]) for c in POSITIONAL_COLUMNS[name]])


def ingest_competition_files(spark: SparkSession, pairs: dict[str, tuple[str, str]], out: str) -> DataFrame:
    """Read every train/test pair by declared schema and position, validate and union them.

    Train rows come before test rows (``source_ordinal`` 0 and 1) and keep a
    ``seq`` file-order number.  Malformed lines are quarantined with their
    file name under ``out/_rejected/<source>``; typed tables are written under
    ``out/<source>``.  ``bank_detail`` must hold exactly two trade types.
    Returns rows read, rows rejected and distinct uids per source.
    """
    stats = []
    for name, (train_path, test_path) in pairs.items():
        rows, rejected = read_positional_csv(spark, [train_path, test_path], positional_schema(name))
        rows = with_line_numbers(rows, "seq")
        if name == "bank_detail":
            types = [r[0] for r in rows.select("trade_type").distinct().limit(3).collect()]
            if len([t for t in types if t is not None]) != 2:
                raise ValueError(f"bank_detail must hold exactly two trade types, found {types}")
        rejected.write.mode("overwrite").parquet(f"{out}/_rejected/{name}")
        rows.drop("source_ordinal").write.mode("overwrite").parquet(f"{out}/{name}")
        typed = spark.read.parquet(f"{out}/{name}")
        agg = typed.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("uid").alias("u")).collect()[0]
        stats.append((name, int(agg["n"]), spark.read.parquet(f"{out}/_rejected/{name}").count(), int(agg["u"])))
    return spark.createDataFrame(stats, "source string, rows_read bigint, rows_rejected bigint, distinct_uids bigint")
