"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Each distinct shingle set gets a vector of minwise hashes. Independent trees branch the documents
by the values at a few chosen coordinates; a pair of similar documents stays together on some path
with a probability that hardly falls with depth, while unlike documents part. Small nodes are
compared exhaustively, large ones against one member and then branched further. Vectors only propose
pairs: every link is confirmed on the full shingle sets.

Two bounds keep large groups cheap without losing a link. Linked sets have most of their shingles in
common, so a document whose shingles mostly occur nowhere else has no partner, and a pair is only formed
if the shared shingles of both could suffice. Only connections are wanted: the first comparison of a node is
with its most typical member, the next with a few of the part that this connects. What is still apart then
meets all other members of small nodes and of those with few such documents; only the rest branch on.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.components import connected_components
from lendscope.llm.linking import compared, equal_texts, linked, meetings, ordered_pairs, still_apart, with_typical
from lendscope.llm.recurring import marked, recurring
from lendscope.llm.words import map_texts, mix, shingle_sets
from lendscope.session import stored

SHINGLE_WORDS = 5
#: Coordinates of a minwise vector.
COORDINATES = 64
#: Independent trees; each root parts the documents by a coordinate of its own.
TREES = 24
#: Greatest chance to miss a pair right at the threshold because too few of its coordinates are equal.
LOSS = 5e-5
#: Members of the connected part of a node that a document outside it meets first.
SAMPLE = 16
#: Pairs up to which a node is compared exhaustively instead of branching.
NODE_PAIRS = 2_000
#: Levels after which what is left of larger nodes is compared exhaustively too.
LEVELS = 2

_FACTORS = (mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (mix(np.arange(1001, COORDINATES + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def minwise(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each coordinate's hash."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(COORDINATES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(values), 4096):
        block = values[None, at:at + 4096] * _FACTORS[:, None] + _OFFSETS[:, None]
        np.minimum(least, block.min(axis=1), out=least)
    return least


def _sketch(batch: pa.RecordBatch, bitmap: np.ndarray, percent: int) -> dict:
    """Size and checksums of each set, how many shingles other texts share, and minwise values if it can be linked."""
    sets = shingle_sets(batch.column(1), SHINGLE_WORDS)
    n = np.array([len(s) for s in sets])
    total = np.append(0, np.cumsum(marked(bitmap, np.concatenate(sets))))
    ends = np.cumsum(n)
    shared = total[ends] - total[ends - n]
    return {
        "id": batch.column(0), "n": n, "shared": shared,
        "set_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
        "set_b": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
        "least": [minwise(s).view(np.int32) if k and m * 100 >= k * percent else None for s, k, m in zip(sets, n, shared, strict=True)],
    }


def least_equal(draws: int, percent: int) -> int:
    """Equal coordinates, of ``draws``, that all but ``LOSS`` of the pairs at ``percent`` similarity reach."""
    share, missed = percent / 100, 0.0
    for equal in range(draws):
        missed += comb(draws, equal) * share**equal * (1 - share)**(draws - equal)
        if missed > LOSS:
            return equal
    return draws


def _likely(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` with enough equal coordinates to reach ``percent`` similarity."""
    left, right = (documents.select(F.col("id").alias(k), F.col("least").alias(f"least_{k}")) for k in "ab")
    equal = F.aggregate(F.zip_with("least_a", "least_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    return stored(pairs.join(left, "a").join(right, "b").where(equal >= least_equal(COORDINATES, percent)).select("a", "b").distinct())


def _roots(documents: DataFrame) -> DataFrame:
    """One row for each document and tree: documents with an equal value at the tree's coordinate meet."""
    nodes = [F.xxhash64(F.lit(tree), F.get("least", F.lit(tree))) for tree in range(TREES)]
    return documents.select(F.explode(F.array(*nodes)).alias("token"), "id", "n", F.col("shared").alias("rest"))


def _branched(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Children of the nodes: members with an equal value at a chosen coordinate go on together.

    One node in three has two children, the others one: a pair at the threshold, which parts at one
    coordinate in four, then meets about as often on every level, and less similar ones ever more rarely.
    """
    children = []
    for salt in range(2):
        coordinate = F.pmod(F.xxhash64("token", F.lit(salt)), F.lit(COORDINATES)).cast("int")
        children.append(F.xxhash64("token", F.lit(salt), F.get("least", coordinate)))
    children[1] = F.when(F.pmod(F.xxhash64("token", F.lit(2)), F.lit(3)) == 0, children[1])
    return (members.join(documents.select("id", "least"), "id")
            .select(F.explode(F.array(*children)).alias("token"), "id", "n", "rest", "near", "extra").where("token is not null"))


def near_duplicate_groups(df: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 75) -> DataFrame:
    """Group documents that are linked by ``percent`` Jaccard similarity of their word shingles.

    Returns one row per input row: ``key``, ``n_shingles``, ``component_id`` (the smallest key in the
    group) and ``kept`` (the row is its group's representative). Texts without words are linked with
    nothing. Rows with a null key form no groups: their ``component_id`` is null and they are kept.
    Repeated rows come out as often as they went in; different texts whose smallest key is the same are linked.
    """
    every = df.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    rows, texts = equal_texts(every)
    bitmap, = recurring(texts, lambda batch: np.concatenate(shingle_sets(batch.column(1), SHINGLE_WORDS)), 2)
    sent = df.sparkSession.sparkContext.broadcast(bitmap)
    sketches = stored(map_texts(texts, "text", "id bigint, n bigint, shared bigint, set_a bigint, set_b bigint, least array<int>",
                                lambda batch: _sketch(batch, sent.value, percent)))
    sent.unpersist()
    # Equal sets are one document from here on, under their smallest id.
    documents = stored(sketches.where("least is not null").groupBy("n", "set_a", "set_b").agg(
        F.min("id").alias("id"), F.max("shared").alias("shared"), F.first("least").alias("least")))

    nodes = stored(with_typical(_roots(documents), percent))
    tested = _likely(ordered_pairs(nodes, "id", "pivot"), documents, percent)
    counts = compared(tested, texts, SHINGLE_WORDS)
    links = linked(counts, percent)
    # What two members of a node share lies in its most typical one, or else both have it beyond that.
    counts = counts.groupBy("a", "b").agg(F.max("same").alias("near"))
    nodes = stored(nodes.withColumn("a", F.least("id", "pivot")).withColumn("b", F.greatest("id", "pivot"))
                   .join(counts, ["a", "b"], "left").select(
                       "token", "id", "n", "rest", F.coalesce("near", "rest").alias("near"),
                       F.coalesce(F.greatest(F.col("rest") - F.col("near"), F.lit(0)), "rest").alias("extra")))
    for level in range(LEVELS + 1):
        apart = still_apart(nodes, links)
        if apart.isEmpty():
            break
        pairs = (F.col("total") - F.col("largest")) * F.col("total")
        if not level:
            met = meetings(apart, percent, SAMPLE)
        elif level < LEVELS:
            met = meetings(apart.where(pairs <= NODE_PAIRS), percent)
            nodes = stored(_branched(apart.where(pairs > NODE_PAIRS), documents))
        else:
            met = meetings(apart, percent)
        more = _likely(met.join(tested, ["a", "b"], "left_anti"), documents, percent)
        tested, links = tested.unionByName(more), links.unionByName(linked(compared(more, texts, SHINGLE_WORDS), percent))

    known = documents.select("n", "set_a", "set_b", F.col("id").alias("one")).join(
        connected_components(links).withColumnRenamed("id", "one"), "one", "left")
    groups = sketches.join(known, ["n", "set_a", "set_b"], "left").groupBy(F.col("id").alias("first")).agg(
        F.max("n").alias("n"), F.min(F.coalesce("component", "one", "id")).alias("component"))
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    keyed = rows.where("id is not null").join(groups, "first").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
    unkeyed = map_texts(every.where("id is null"), "text", "id bigint, n bigint",
                        lambda batch: {"id": batch.column(0), "n": [len(s) for s in shingle_sets(batch.column(1), SHINGLE_WORDS)]})
    return keyed.unionByName(unkeyed.select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                                            F.lit(None).cast("bigint").alias("component_id"), F.lit(True).alias("kept")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
