"""Exact arithmetic helpers kept inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as doubles; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def int_div(a: Column, b: Column) -> Column:
    """Integral division of two non-negative longs."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def half_up_units(numerator, denominator, scale: int) -> Column:
    """round(scale * numerator / denominator) half up, as an exact long.

    Both inputs must be non-negative longs and the denominator positive; the
    result is the number of 1/scale units, so ``units / scale`` is the value
    rounded to log10(scale) decimals.
    """
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    return int_div(num * F.lit(2 * scale) + den, den * F.lit(2))


def md5_bucket(key, seed: int = 42, buckets: int = 100) -> Column:
    """(first 8 hex digits of md5('<seed>:' || key), as unsigned int) mod buckets."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(buckets)).cast("long")


def largest_remainder_round(values: list[float], decimals: int = 6) -> list[float]:
    """Round non-negative shares summing to 1 so the rounded shares still sum to 1.

    Each value becomes its floor or ceiling at ``decimals`` places; the missing
    units go to the largest remainders.  All-zero input stays all zero.
    """
    unit = 10 ** decimals
    total = sum(values)
    if total <= 0:
        return [0.0 for _ in values]
    scaled = [v / total * unit for v in values]
    floors = [int(s) for s in scaled]
    missing = unit - sum(floors)
    order = sorted(range(len(values)), key=lambda i: (-(scaled[i] - floors[i]), i))
    for i in order[:missing]:
        floors[i] += 1
    return [f / unit for f in floors]
