"""Spread rows over consecutive ranges of a key, known before the rows are computed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bounds(df: DataFrame, key: str, ranges: int) -> list[int]:
    """Keys that cut ``df`` into about equal ranges; reads only the key column."""
    shares = [i / ranges for i in range(1, ranges)]
    if not shares:
        return []
    found = df.agg(F.percentile_approx(key, shares, 10 * ranges + 1000).alias("b")).first()["b"]
    return sorted(set(found or []))


def range_number(key: str, bounds: list[int]) -> Column:
    """0 for keys up to the first bound (and null), 1 up to the second, and so on."""
    if not bounds:
        return F.lit(0)
    below = F.filter(F.lit(bounds), lambda b: b < F.col(key))
    return F.when(F.col(key).isNull(), 0).otherwise(F.size(below))
