"""Writers and readers for scored outputs, cohorts and table versions.

All writes are plain Spark writes (parallel, committed at job end, so a
failed job leaves the previous contents in place).  Nothing is gathered on
the driver: the single-header CSV export writes its header as a separate
hidden file that sorts before the part files.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.session import path_exists, read_marker, write_marker


# ---- comma-separated exports --------------------------------------------------------------------

def write_csv_with_header(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headerless part files plus one ``_header.csv`` line.

    Concatenating the folder's files in name order yields one CSV with a
    single header line; Spark readers skip the hidden header file, so the
    parts read back with a declared schema.  Doubles are printed with their
    shortest round-trip representation.
    """
    df.write.mode(mode).option("header", "false").csv(path)
    write_marker(spark_of(df), f"{path}/_header.csv", ",".join(df.columns) + "\n")


def read_csv_with_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv_with_header``, checking its header line."""
    header = (read_marker(spark, f"{path}/_header.csv") or "").strip()
    if header.split(",") != schema.fieldNames():
        raise ValueError(f"header {header!r} does not match {schema.fieldNames()}")
    return spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


PREDICTION_SCHEMA = T.StructType([T.StructField("userid", T.LongType()),
                                  T.StructField("probability", T.DoubleType())])


def export_predictions(scored: DataFrame, path: str, key: str = "uid", prob: str = "probability") -> None:
    """Write ``userid,probability`` with a single header line."""
    write_csv_with_header(scored.select(F.col(key).cast("long").alias("userid"),
                                        F.col(prob).cast("double").alias("probability")), path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_with_header(spark, path, PREDICTION_SCHEMA)


PAIR_SCHEMA = T.StructType([T.StructField("y_predict", T.DoubleType()), T.StructField("y_true", T.IntegerType())])


def write_score_pairs(pairs: DataFrame, path: str) -> None:
    """Headerless ``y_predict,y_true`` lines."""
    pairs.select(F.col("y_predict").cast("double"), F.col("y_true").cast("int")) \
        .write.mode("overwrite").option("header", "false").csv(path)


def read_score_pairs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAIR_SCHEMA).option("header", "false").option("mode", "FAILFAST").csv(path)


# ---- partitioned scored extracts ----------------------------------------------------------------

# Stands for an empty text in partition folders, which would read back as null.
BLANK = "__blank__"


def export_scored(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write scored detail rows partitioned by ``partition_cols``.

    Dynamic partition overwrite replaces only the partitions present in
    ``df``; other run dates, segments or purposes stay untouched, and a rerun
    after a stop rewrites its own partitions.
    """
    text = [c for c, kind in df.dtypes if kind == "string" and c in partition_cols]
    df = df.withColumns({c: F.when(F.col(c) == "", BLANK).otherwise(F.col(c)) for c in text})
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_cols).parquet(path)


def read_scored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.withColumns({c: F.when(F.col(c) == BLANK, "").otherwise(F.col(c)) for c, kind in df.dtypes if kind == "string"})


# ---- cached cohorts -----------------------------------------------------------------------------

def parameter_key(**params) -> str:
    """A stable hash of the parameters that define a stored result."""
    text = json.dumps({k: str(v) for k, v in sorted(params.items())}, sort_keys=True)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def cached_table(spark: SparkSession, root: str, build, **params) -> tuple[DataFrame, bool]:
    """Reuse the table stored under ``root`` for these parameters, or build and store it.

    The entry counts as stored only once its ``_SUCCESS`` marker exists, so a
    run stopped half-way rebuilds it.  Returns ``(table, reused)``.
    """
    path = f"{root.rstrip('/')}/{parameter_key(**params)}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path), True
    build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), False


# ---- versioned tables (stand-in for a database table) ------------------------------------------

def _versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    out = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            version = int(name.split("=", 1)[1])
            for sub in fs.listStatus(status.getPath()):
                sub_name = sub.getPath().getName()
                # A write that stopped half-way has no marker and is no version.
                if sub.isDirectory() and sub_name.startswith("kind=") and fs.exists(
                        jvm.org.apache.hadoop.fs.Path(sub.getPath(), "_SUCCESS")):
                    out.append((version, sub_name.split("=", 1)[1]))
    return sorted(out)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Bulk write ``df`` as a new version of a file-backed table; returns the version number.

    ``overwrite`` versions replace everything before them, ``append`` versions
    add to the current contents.  Every write only adds files, so a failed
    write leaves the previous contents readable and old versions stay
    available for audit.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    spark = df.sparkSession
    versions = _versions(spark, path)
    version = (max(v for v, _ in versions) + 1) if versions else 0
    while path_exists(spark, f"{path}/version={version}"):
        version += 1
    # Written to its own folder, so that a version without rows exists too.
    df.write.parquet(f"{path}/version={version}/kind={mode}")
    return version


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               as_of: int | None = None) -> DataFrame:
    """Current contents of a table written by ``write_table`` (or as of an older version)."""
    versions = [(v, k) for v, k in _versions(spark, path) if as_of is None or v <= as_of]
    if not versions:
        raise ValueError(f"no table at {path}")
    base = max([v for v, k in versions if k == "overwrite"] or [min(v for v, _ in versions)])
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("version", T.IntegerType()),
                                                             T.StructField("kind", T.StringType())]))
    parts = [f"{path}/version={v}/kind={k}" for v, k in versions if v >= base]
    return reader.option("basePath", path).parquet(*parts).drop("version", "kind")


# ---- JDBC ---------------------------------------------------------------------------------------

def jdbc_read(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Parallel JDBC read split into ``partitions`` ranges of ``partition_column``.

    Filters applied to the result (for example a date range) are pushed into
    each range query by Spark's JDBC source.
    """
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
               batch_size: int = 10000) -> None:
    """Bulk JDBC write (batched inserts per partition) in ``overwrite`` or ``append`` mode."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties or {})
