"""Documents linked by the Jaccard similarity of their word shingles, found by a grouped prefix join.

All shingles stand in one global order, rare ones first. Two similar sets then share a shingle within their
first few ones, their prefixes. Documents of equal size and with identical prefixes form one group, so
that a shingle's list holds groups instead of documents. Pairs of groups are ruled out by size and by how
many shingles are left from the common one on; those that stay are expanded and their members verified.

Only connections are wanted, not all pairs: each list is first compared with its most typical group, then
documents that are still apart from the list's largest connected part with a few members of it, and only those
that stay apart even then meet all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.components import connected_components
from lendscope.llm.linking import compared, equal_texts, linked, meetings, ordered_pairs, still_apart, with_typical
from lendscope.llm.recurring import marked, recurring
from lendscope.llm.words import map_texts, mix, shingle_sets
from lendscope.session import stored

SHINGLE_WORDS, PERCENT = 4, 85
#: Documents that must hold a shingle for each next class of frequency; shingles are ordered by class.
CLASSES = (2, 64)
#: Members of a connected part that a document outside it meets in each list, before it has to meet all.
SAMPLE = 16


def _prefixes(batch: pa.RecordBatch, bitmaps: list[np.ndarray], length: int, percent: int) -> dict:
    """Size and checksums of each set, and those of its prefix that recur, in order (null if it can't be linked)."""
    sets = shingle_sets(batch.column(1), length)
    flat = np.concatenate(sets)
    kind = sum(marked(bitmap, flat).astype(np.uint64) for bitmap in bitmaps)
    ordered = (kind << np.uint64(62)) | (flat >> np.uint64(2))
    bounds, prefixes = np.append(0, np.cumsum([len(s) for s in sets])), []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        n, recur = int(end - start), int(np.count_nonzero(kind[start:end]))
        if not n or recur * 100 < n * percent:
            prefixes.append(None)
            continue
        prefix = np.sort(ordered[start:end])[:n - (n * percent + 99) // 100 + 1]
        prefixes.append(prefix[n - recur:].view(np.int64))
    return {"id": batch.column(0), "n": np.diff(bounds),
            "set_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "set_b": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64), "prefix": prefixes}


def _lists(groups: DataFrame, percent: int) -> DataFrame:
    """``token``, ``head``, ``n`` and ``rest`` (shingles from this one on) of every group and token of its prefix."""
    length = F.col("n") - F.floor((F.col("n") * percent + 99) / 100) + 1
    rows = groups.select("head", "n", (length - F.size("prefix")).alias("alone"), F.posexplode("prefix").alias("at", "token"))
    return rows.select("token", "head", "n", (F.col("n") - F.col("alone") - F.col("at")).alias("rest"))


def similar_groups(df: DataFrame, text: str = "text", key: str = "doc_id", length: int = SHINGLE_WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links, of every row.

    Two documents are linked if ``percent`` of all their distinct shingles of ``length`` words are common to
    both; a shorter text has its whole sequence as one shingle, a null or blank one has none and is linked
    with nothing. Rows with a null key take no part, their ``component_id`` is null. Repeated rows come out as
    often as they went in; different texts whose smallest key is the same are linked. Other columns are ignored.
    """
    documents = df.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    rows, texts = equal_texts(documents)
    shingles = lambda batch: np.concatenate(shingle_sets(batch.column(1), length))
    bitmaps = recurring(texts, shingles, *CLASSES)
    sent = df.sparkSession.sparkContext.broadcast(bitmaps)
    sets = stored(map_texts(texts, "text", "id bigint, n bigint, set_a bigint, set_b bigint, prefix array<bigint>",
                            lambda batch: _prefixes(batch, sent.value, length, percent)))
    sent.unpersist()

    # Equal sets are one document from here on, under their smallest id.
    distinct = stored(sets.where("prefix is not null").groupBy("n", "set_a", "set_b").agg(
        F.min("id").alias("id"), F.first("prefix").alias("prefix")))
    groups = stored(distinct.groupBy("n", "prefix").agg(F.min("id").alias("head")))
    members = stored(distinct.join(groups, ["n", "prefix"]).select("id", "head"))

    lists = _lists(groups, percent)
    lists = stored(with_typical(lists.withColumnRenamed("head", "id"), percent))
    inside = members.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b"))
    tested = stored(ordered_pairs(lists, "id", "pivot").unionByName(inside).distinct())
    links = linked(compared(tested, texts, length), percent)
    # Members that are not linked to the head of their group meet each other in a list of their own.
    expanded = lists.drop("pivot").withColumnRenamed("id", "head").unionByName(_within(members, groups)).join(members, "head")
    expanded = stored(expanded.select("token", "id", "n", "rest", F.col("rest").alias("near"), F.lit(0).alias("extra")))
    for sample in (SAMPLE, None):
        more = stored(meetings(still_apart(expanded, links), percent, sample).join(tested, ["a", "b"], "left_anti"))
        tested, links = tested.unionByName(more), links.unionByName(linked(compared(more, texts, length), percent))
    found = connected_components(links)

    known = distinct.select("n", "set_a", "set_b", F.col("id").alias("one")).join(
        found.withColumnRenamed("id", "one"), "one", "left")
    results = sets.join(known, ["n", "set_a", "set_b"], "left").groupBy(F.col("id").alias("first")).agg(
        F.max("n").alias("n"), F.min(F.coalesce("component", "one", "id")).alias("component"))
    keyed = rows.where("id is not null").join(results, "first").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
    unkeyed = map_texts(documents.where("id is null"), "text", "id bigint, n bigint",
                        lambda batch: {"id": batch.column(0), "n": [len(s) for s in shingle_sets(batch.column(1), length)]})
    return keyed.unionByName(unkeyed.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.lit(None).cast("bigint").alias("component_id")))


def _within(members: DataFrame, groups: DataFrame) -> DataFrame:
    """A list of its own for each group of several documents, so that they are compared with each other too."""
    several = members.where("id <> head").select("head").distinct()
    return groups.join(several, "head").select(
        F.xxhash64("head").alias("token"), "head", "n", F.col("n").alias("rest"))


def document_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share 85% of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
