"""Steps that joins of similar documents share: setting equal texts aside, and confirming candidate pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.components import connected_components
from lendscope.llm.words import map_texts, shingle_sets, texts_of
from lendscope.session import stored


def equal_texts(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every row of ``texts`` (``id``, ``text``) with the ``first`` id of its text, and the texts of those ids alone.

    A null text equals an empty one. Rows without an id stand for no text: where all rows of a text are
    such, ``first`` is null.
    """
    content = F.coalesce("text", F.lit(""))
    rows = texts.select("id", F.xxhash64(content).alias("text_a"), F.xxhash64(F.lit(1), content).alias("text_b"))
    firsts = stored(rows.groupBy("text_a", "text_b").agg(F.min("id").alias("first")))
    return rows.join(firsts, ["text_a", "text_b"]).select("id", "first"), texts_of(texts, firsts.select(F.col("first").alias("id")).distinct())


def still_apart(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The ``rows`` of lists whose members ``links`` don't connect all.

    A row has ``token``, ``id``, the set's size ``n`` and bounds for what it can have in common with others:
    ``rest`` at all, ``near`` among the members of one set, the same for the whole list, and ``extra`` beyond it.

    Adds each member's ``component``, whether it lies ``outside`` the largest connected part of its list, and
    the sizes of that part (``largest``) and of the whole list (``total``).
    """
    placed = rows.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    lists = (placed.groupBy("token", "component").agg(F.count("*").alias("size")).groupBy("token")
             .agg(F.count("*").alias("parts"), F.sum("size").alias("total"), F.max(F.struct("size", "component")).alias("most")).where("parts > 1"))
    return stored(placed.join(lists, "token").select(
        "token", "id", "n", "rest", "near", "extra", "component", (F.col("component") != F.col("most.component")).alias("outside"),
        F.col("most.size").alias("largest"), "total"))


def meetings(apart: DataFrame, percent: int, sample: int | None = None) -> DataFrame:
    """Pairs (``a``, ``b``) of a list that may be linked but aren't connected, as ``still_apart`` tells.

    One of them always lies outside the largest part. It meets all other members, or only about ``sample``
    members of that part; as these differ from list to list, it most likely finds a link if it has any.
    """
    parts = F.lit(0) if sample is None else F.pmod(F.xxhash64("token", "id"), F.ceil(F.col("largest") / sample))
    rows = apart.withColumn("part", parts)
    other = rows if sample is None else rows.where("not outside")
    other = other.select("token", "part", *(F.col(c).alias(f"{c}_b") for c in ("id", "n", "rest", "near", "extra", "component")))
    common = F.least(F.col("rest"), F.col("rest_b"), F.least("near", "near_b") + F.least("extra", "extra_b"))
    return (rows.where("outside").join(other, ["token", "part"]).where("component <> component_b")
            .where(can_link(common, F.col("n"), F.col("n_b"), percent))
            .select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct())


def with_typical(rows: DataFrame, percent: int) -> DataFrame:
    """The ``rows`` of lists with several members, each with the ``pivot`` of its list: the id that has the least
    share of its own. It is null where the two can't be linked, and for the pivot itself."""
    typical = rows.groupBy("token").agg(
        F.count("*").alias("size"), F.min(F.struct((-F.col("rest") / F.col("n")).alias("order"), "id", "n", "rest")).alias("one"))
    possible = (F.col("id") != F.col("one.id")) & can_link(F.least("rest", "one.rest"), F.col("n"), F.col("one.n"), percent)
    return rows.join(typical.where("size > 1"), "token").select(rows.columns + [F.when(possible, F.col("one.id")).alias("pivot")])


def ordered_pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) of two id columns, without nulls."""
    return rows.where(F.col(one).isNotNull() & F.col(other).isNotNull()).select(
        F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def can_link(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether sets of these sizes with at most ``common`` members in common can reach ``percent`` similarity."""
    return common * (100 + percent) >= (n_a + n_b) * percent


def compared(pairs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) with the sizes of the intersection (``same``) and union (``total``) of their
    shingle sets.

    ``texts`` has ``id`` and ``text``; an id with several texts has a row for each.
    """
    def compare(batch: pa.RecordBatch) -> dict:
        left, right = (shingle_sets(batch.column(k), length) for k in (2, 3))
        same = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)])
        total = np.array([len(x) + len(y) for x, y in zip(left, right, strict=True)]) - same
        return {"a": batch.column(0), "b": batch.column(1), "same": same, "total": total}

    needed = texts_of(texts, pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "id"))
    beside = (pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
              .select("a", "b", "text_a", "text_b"))
    return stored(map_texts(beside, "text_a", "a bigint, b bigint, same bigint, total bigint", compare))


def linked(pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``compared`` pairs that reach ``percent`` similarity."""
    return pairs.where(F.col("same") * 100 >= F.col("total") * percent).select("a", "b")
