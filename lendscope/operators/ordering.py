"""Exact global orderings without a single-partition window.

Several jobs need a row's position in a total order (ordered train/test
splits, rank-sum AUC, order statistics, running class counts for ROC and KS
curves).  ``Window.orderBy`` without ``partitionBy`` would pull every row into
one task, so instead:

1. sample the ordering key and fix bucket edges once (they only affect balance,
   never the result);
2. tag each row with its bucket (a binary search over the edges, JVM-side);
3. total each (group, bucket): a small table of at most groups x buckets rows;
4. turn those totals into offsets with a window over the small table;
5. add a running total inside each (group, bucket) window partition.

A hot group (one segment holding a third of the rows) is spread over all the
buckets of its key range, so no task receives more than about one bucket.
Results are exact and independent of partitioning; recomputation after an
executor loss gives the same answer because the edges are literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.sources.tables import null_safe_join

# Rows per bucket above which the key range is cut into several buckets; one task sorts and holds a bucket.
DEFAULT_ROWS_PER_BUCKET = 250_000
# Upper bound on the bucket count: it bounds the offsets table and the search depth.
MAX_BUCKETS = 4096
# Sampled keys per bucket edge; more gives better balance.
SAMPLES_PER_BUCKET = 64


def _key_struct(order_by: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order_by)])


def _edge_struct(edge: tuple, types: Sequence) -> Column:
    return F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(edge, types))])


def _search(key: Column, edges: list[tuple], types: Sequence, lo: int, hi: int) -> Column:
    """Bucket index in [lo, hi]: the number of edges that are <= key."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key < _edge_struct(edges[mid], types), _search(key, edges, types, lo, mid)) \
        .otherwise(_search(key, edges, types, mid + 1, hi))


def _sort_key(row: tuple):
    # Nulls first, matching ascending Spark ordering.
    return tuple((v is not None, v) if v is not None else (False, 0) for v in row)


def bucket_edges(df: DataFrame, order_by: Sequence[str], n_rows: int, n_buckets: int,
                 seed: int = 17) -> list[tuple]:
    """Approximately equi-depth edges of the ordering key, from a bounded sample."""
    if n_buckets <= 1 or n_rows == 0:
        return []
    target = n_buckets * SAMPLES_PER_BUCKET
    fraction = min(1.0, target / n_rows)
    sample = df.select(*order_by)
    if fraction < 1.0:
        sample = sample.sample(withReplacement=False, fraction=fraction, seed=seed)
    keys = sorted((tuple(r) for r in sample.collect()), key=_sort_key)
    if not keys:
        return []
    edges: list[tuple] = []
    for b in range(1, n_buckets):
        edge = keys[min(len(keys) - 1, (b * len(keys)) // n_buckets)]
        if not edges or _sort_key(edge) > _sort_key(edges[-1]):
            edges.append(edge)
    return edges


def bucket_column(df: DataFrame, order_by: Sequence[str], edges: list[tuple]) -> Column:
    """Column holding the bucket of each row for the given edges."""
    if not edges:
        return F.lit(0)
    types = [df.schema[c].dataType for c in order_by]
    return _search(_key_struct(order_by), edges, types, 0, len(edges))


def choose_buckets(n_rows: int, rows_per_bucket: int | None) -> int:
    per = rows_per_bucket or DEFAULT_ROWS_PER_BUCKET
    return max(1, min(MAX_BUCKETS, math.ceil(n_rows / per)))


def prefix_sums(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (),
                sums: Sequence[str] = (), pos_col: str = "pos", rows_per_bucket: int | None = None,
                n_rows: int | None = None) -> DataFrame:
    """Add the zero-based position of each row within its group and exclusive running sums.

    ``order_by`` must define a total order within each group (break ties with a
    key) for the positions to be deterministic.  For every column ``c`` of
    ``sums`` a column ``c + "_before"`` holds the sum of ``c`` over the rows
    that come earlier in the group; add ``c`` itself for the inclusive total.
    """
    part = list(partition_by)
    order = list(order_by)
    if n_rows is None:
        n_rows = df.count()
    n_buckets = choose_buckets(n_rows, rows_per_bucket)
    edges = bucket_edges(df, order, n_rows, n_buckets)
    tagged = df.withColumn("__bucket", bucket_column(df, order, edges))

    w_in = Window.partitionBy(*part, "__bucket").orderBy(*order)
    w_run = w_in.rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("__local_pos", F.row_number().over(w_in) - 1)
    for c in sums:
        local = local.withColumn(f"__local_{c}", F.coalesce(F.sum(c).over(w_run), F.lit(0)))

    if not edges:
        out = local.withColumnRenamed("__local_pos", pos_col)
        for c in sums:
            out = out.withColumnRenamed(f"__local_{c}", f"{c}_before")
        return out.drop("__bucket")

    # Totals per (group, bucket) and their exclusive running totals over buckets.
    totals = tagged.groupBy(*part, "__bucket").agg(
        F.count(F.lit(1)).alias("__cnt"), *[F.sum(c).alias(f"__tot_{c}") for c in sums])
    w_off = Window.partitionBy(*part).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, "__bucket",
        F.coalesce(F.sum("__cnt").over(w_off), F.lit(0)).alias("__off_pos"),
        *[F.coalesce(F.sum(f"__tot_{c}").over(w_off), F.lit(0)).alias(f"__off_{c}") for c in sums],
    )
    if part:
        joined = null_safe_join(local, offsets, part + ["__bucket"])
    else:
        # At most one row per bucket: a proven bound, so broadcasting is safe.
        joined = local.join(F.broadcast(offsets), "__bucket")
    out = joined.withColumn(pos_col, F.col("__off_pos") + F.col("__local_pos"))
    for c in sums:
        out = out.withColumn(f"{c}_before", F.col(f"__off_{c}") + F.col(f"__local_{c}"))
    drop = ["__bucket", "__local_pos", "__off_pos"] + [f"__local_{c}" for c in sums] + [f"__off_{c}" for c in sums]
    return out.drop(*drop)


def with_group_sizes(df: DataFrame, partition_by: Sequence[str], n_col: str = "n") -> DataFrame:
    """Attach the row count of each row's group (a grouped count joined back)."""
    part = list(partition_by)
    if not part:
        return df.withColumn(n_col, F.lit(df.count()).cast("long"))
    sizes = df.groupBy(*part).agg(F.count(F.lit(1)).alias(n_col))
    return null_safe_join(df, sizes, part)


def row_index(df: DataFrame, order_by: Sequence[str], start: int = 0, idx_col: str = "idx",
              partition_by: Sequence[str] = (), rows_per_bucket: int | None = None) -> DataFrame:
    """Zero-based position in ``order_by`` order; positions below ``start`` are dropped.

    The remaining positions are renumbered from 0 without gaps.
    """
    out = prefix_sums(df, order_by, partition_by, pos_col="__pos", rows_per_bucket=rows_per_bucket)
    out = out.filter(F.col("__pos") >= start).withColumn(idx_col, F.col("__pos") - F.lit(start))
    return out.drop("__pos")


def ordered_split(df: DataFrame, order_by: Sequence[str], cuts: Sequence[float] = (0.8, 0.9),
                  names: Sequence[str] = ("train", "validation", "test"), split_col: str = "split",
                  partition_by: Sequence[str] = (), rows_per_bucket: int | None = None) -> DataFrame:
    """Cut each group in ``order_by`` order at ``floor(cut * n)`` positions.

    With cuts (0.8, 0.9) and 19 rows the parts hold 15, 2 and 2 rows.
    """
    if len(names) != len(cuts) + 1:
        raise ValueError("need one name more than cuts")
    part = list(partition_by)
    indexed = prefix_sums(df, order_by, part, pos_col="__pos", rows_per_bucket=rows_per_bucket)
    indexed = with_group_sizes(indexed, part, "__n")
    expr = F.lit(names[-1])
    for cut, name in reversed(list(zip(cuts, names[:-1]))):
        expr = F.when(F.col("__pos") < F.floor(F.col("__n") * F.lit(float(cut))), F.lit(name)).otherwise(expr)
    return indexed.withColumn(split_col, expr).drop("__pos", "__n")


def ordered_holdout(df: DataFrame, order_by: Sequence[str], cut: float = 0.9, part_col: str = "part",
                    partition_by: Sequence[str] = (), rows_per_bucket: int | None = None) -> DataFrame:
    """Head (first ``floor(cut * n)`` rows in order) for refitting, tail for testing."""
    return ordered_split(df, order_by, (cut,), ("head", "tail"), part_col, partition_by, rows_per_bucket)


def values_at_positions(df: DataFrame, value_col: str, positions: Column, partition_by: Sequence[str] = (),
                        tie_breakers: Sequence[str] = (), rows_per_bucket: int | None = None) -> DataFrame:
    """Per group, the ascending-sorted value at each requested zero-based position.

    ``positions`` is an expression over the group size column ``n`` giving an
    array of positions (for instance ``array(floor(n * 0.3))``).  Returns one
    row per (group, k) with columns ``k`` (index into the array), ``position``,
    ``n`` and ``value``.  Repeated values each occupy their own position.
    """
    part = list(partition_by)
    base = df.filter(F.col(value_col).isNotNull())
    order = [value_col, *tie_breakers]
    indexed = prefix_sums(base, order, part, pos_col="__pos", rows_per_bucket=rows_per_bucket)
    if part:
        sizes = base.groupBy(*part).agg(F.count(F.lit(1)).alias("n"))
        wanted = sizes.select(*part, "n", F.posexplode(positions).alias("k", "position"))
        hit = null_safe_join(indexed, wanted, part)
    else:
        # One group: its size is a scalar, so the wanted positions are literals.
        n = base.count()
        hit = indexed.withColumn("n", F.lit(n).cast("long")).select(
            "*", F.posexplode(positions).alias("k", "position"))
    hit = hit.filter(F.col("__pos") == F.col("position"))
    return hit.select(*part, "k", "position", "n", F.col(value_col).alias("value"))


def rank_max(df: DataFrame, columns: Sequence[str], prefix: str = "r_", key: str | None = None,
             rows_per_bucket: int | None = None) -> DataFrame:
    """Ascending rank where ties take the highest rank: the count of non-null values <= x.

    Ranks come from value counts, so a value shared by many rows (after
    imputation, say) is one row of the count table; the ranks are joined back
    on the value, which AQE splits when one value is hot.  Null stays null.
    """
    out = df
    for c in columns:
        counts = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("__cnt"))
        ranked = prefix_sums(counts, [c], sums=["__cnt"], pos_col="__vpos", rows_per_bucket=rows_per_bucket)
        ranked = ranked.select(c, (F.col("__cnt_before") + F.col("__cnt")).alias(f"{prefix}{c}"))
        out = out.join(ranked, on=c, how="left")
    return out
