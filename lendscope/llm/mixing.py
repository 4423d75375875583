"""Mixing of sources by temperature, with DataFrame functions only.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the natural shares, 0 makes
all sources equal. The exponent is bisected until the mix reaches a target entropy, or is as even as a
limit on repetition allows. Weights become whole passes over a source and a part of one more; each pass
is a permutation of the source's blocks, so the same mix can be read again from any point.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Documents of a block, on average.
BLOCK_ROWS = 1000
WORD = r"[^\x20\x09-\x0D]+"
#: Places in a source's permutation, and places summed up together when the end of a budget is sought.
ORDERS, SLOT = 1 << 40, 1 << 26


def temperature_weights(tokens: dict, exponent: float) -> dict:
    """Normalised weights: shares of ``tokens`` to the power ``exponent``."""
    most = max(tokens.values())
    powers = {k: (n / most) ** exponent for k, n in tokens.items()}
    total = sum(powers.values())
    return {k: p / total for k, p in powers.items()}


def passes(tokens: dict, exponent: float) -> dict:
    """How often each source is read when the least repeated one is read exactly once."""
    rates = {k: w / tokens[k] for k, w in temperature_weights(tokens, exponent).items()}
    least = min(rates.values())
    return {k: r / least for k, r in rates.items()}


def fit_exponent(tokens: dict, max_passes: float | None = None, entropy: float | None = None) -> float:
    """The smallest exponent in [0, 1], so the most even mix, that reads no source more than ``max_passes``
    times, or whose weights have no more than ``entropy`` (in nats)."""
    if (max_passes is None) == (entropy is None):
        raise ValueError("give either max_passes or entropy")

    def too_even(exponent: float) -> bool:
        if entropy is not None:
            return -sum(w * math.log(w) for w in temperature_weights(tokens, exponent).values() if w > 0) > entropy
        return max(passes(tokens, exponent).values()) > max_passes

    if not too_even(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def mix_sources(df: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
                max_passes: float | None = 2.0, entropy: float | None = None, seed: int = 0) -> DataFrame:
    """All rows of ``df``, repeated to the fitted weights, with ``mix_pass`` (from 0), ``mix_block`` and
    ``mix_position``, which replace columns of these names.

    Every row comes at least once. A source is read in whole passes and then, up to its token budget, in
    the blocks that its permutation puts first. Sorting a pass by ``mix_position`` gives its permutation
    of blocks. Tokens are words. A null source is a source of its own; one without words is read once.
    Equal rows are repeated alike. Sources are few: one row for each is held by the caller and broadcast.
    """
    names = {c: f"_mix_{c}" for c in ("source", "order", "words", "block", "whole", "cut", "blocks")}
    rows = df.select("*", F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(ORDERS)).alias(names["order"]))
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = rows.select(F.col(source).alias("source"), F.col(names["order"]).alias("order"), words.alias("words")).withColumn(
        "slot", F.floor(F.col("order") / SLOT))
    slots = sized.groupBy("source", "slot").agg(F.sum("words").alias("words"), F.count("*").alias("n")).checkpoint()
    about = slots.groupBy("source").agg(F.sum("words").alias("words"), F.sum("n").alias("n")).collect()

    tokens = {r["source"]: r["words"] for r in about if r["words"]}
    planned = passes(tokens, fit_exponent(tokens, max_passes, entropy)) if tokens else {}
    times = {r["source"]: planned.get(r["source"], 1.0) + 1e-9 for r in about}
    kind = df.schema[source].dataType.simpleString()
    spark = df.sparkSession
    budgets = spark.createDataFrame([(k, int((t - int(t)) * tokens.get(k, 0))) for k, t in times.items()],
                                    f"source {kind}, budget bigint").withColumnRenamed("source", "owner")
    # The slot of the permutation in which a source's budget for its last pass ends, and the row there.
    owned = F.col("source").eqNullSafe(F.col("owner"))
    by_slot = Window.partitionBy("source").orderBy("slot")
    ends = (slots.withColumn("until", F.sum("words").over(by_slot)).join(F.broadcast(budgets), owned)
            .where("until > budget and until - words <= budget")
            .select("owner", F.col("slot").alias("last"), (F.col("budget") - F.col("until") + F.col("words")).alias("left")))
    by_order = Window.partitionBy("source").orderBy("order")
    cuts = (sized.join(F.broadcast(ends), owned & (F.col("slot") == F.col("last")))
            .withColumn("until", F.sum("words").over(by_order)).where("until <= left").groupBy("source").agg(F.max("order")))
    last = dict(map(tuple, cuts.collect()))
    starts = {r["owner"]: r["last"] * SLOT - 1 for r in ends.collect()}
    plan = spark.createDataFrame(
        [(r["source"], int(times[r["source"]]), int(last.get(r["source"], starts.get(r["source"], -1))),
          -(-r["n"] // BLOCK_ROWS)) for r in about],
        f"{names['source']} {kind}, {names['whole']} int, {names['cut']} bigint, {names['blocks']} bigint")

    planned_rows = rows.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col(names["source"])))
    number = F.col(names["whole"]) + (F.col(names["order"]) <= F.col(names["cut"])).cast("int")
    block = F.floor(F.col(names["order"]) * F.col(names["blocks"]) / ORDERS)
    return planned_rows.select(
        *(F.col(c) for c in df.columns if c not in ("mix_pass", "mix_block", "mix_position")), block.alias("mix_block"),
        F.explode(F.sequence(F.lit(0), number - 1)).alias("mix_pass")).withColumn(
        "mix_position", F.xxhash64(F.lit(seed), "mix_pass", F.col(source), "mix_block"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mix of all sources reads, how often and where; texts stay in their table."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "source", "mix_pass", "mix_block", "mix_position")
