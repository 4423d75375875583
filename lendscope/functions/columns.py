"""Small column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den`` as a double, ``default`` when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(default))


def signed_log1p(c: str | Column) -> Column:
    """Sign-preserving ``sign(x) * ln(1 + |x|)``; null stays null and 0 stays 0."""
    x = col(c)
    return F.signum(x) * F.log1p(F.abs(x))


def sigmoid(c: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(c)))


def soft_threshold(g: Column, alpha: float) -> Column:
    """L1 shrinkage of a gradient sum: sign(g) * max(|g| - alpha, 0)."""
    if alpha == 0:
        return g
    return F.signum(g) * F.greatest(F.abs(g) - F.lit(float(alpha)), F.lit(0.0))


def seeded_uniform(seed: int | str, *keys: str | Column) -> Column:
    """A number in [0, 1) fixed by the seed and the key values.

    It is a hash of the keys, so it does not depend on partitioning or on the
    order of the input, unlike ``rand(seed)``: the first eight hex digits of
    ``md5("seed:key...")`` divided by 2^32.
    """
    parts = [F.lit(str(seed))] + [col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
