"""Preparation of a text corpus for training: each stage works on what the one before it kept.

``run(spark, folder)`` applies ``STAGES`` to the documents of a folder. Every stage is written to the
shared checkpoint folder and read again, so a lost executor repeats one stage at most. Empty tables and
null texts pass through; documents without a ``doc_id`` are judged on their own text and never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.contamination import find_items
from lendscope.llm.line_templates import drop_recurring_lines
from lendscope.llm.mixing import mix_sources
from lendscope.llm.near_duplicates import near_duplicate_groups
from lendscope.llm.quality import learn_quality, with_quality
from lendscope.session import work_path

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labels finds good enough."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_quality(docs, model, name="_quality").where(F.col("_quality") >= LEAST_QUALITY).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across them; ``n_chars`` follows the text."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest ``doc_id``; of repeated rows one stays."""
    gone = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    rows, name = docs.withColumn("_check", F.xxhash64("text")), ["doc_id", "_check"]
    repeated = rows.where("doc_id is not null").groupBy(name).count().where("count > 1").select(name)
    once = rows.join(repeated, name, "left_anti").unionByName(rows.join(repeated, name, "left_semi").dropDuplicates(name))
    return once.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = find_items(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key="_row").select("_row").distinct()
    return keyed.join(found, "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: small sources are read up to twice, in permuted blocks."""
    return mix_sources(docs)


STAGES = [
    ("quality", reject_low_quality),
    ("recurring lines", drop_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark items", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = work_path(spark, "corpus", unique=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
