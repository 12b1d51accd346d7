"""Exact interpolated percentiles by distributed selection.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, and a global percentile is one group: at scale the whole column
would meet in a single task.  Selection by bucket refinement keeps the work
distributed: each round counts values per equal-width bucket with a normal
aggregation (map-side combined), brings only the bucket histogram to the
driver, and narrows the search to the bucket that holds the wanted rank.
Rounds stop when all values left are equal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def _bucket(lo: float, hi: float) -> Column:
    width = (hi - lo) / BUCKETS
    raw = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("long")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(BUCKETS - 1))


def _select_rank(finite: DataFrame, k: int) -> float:
    """Value of rank ``k`` (0-based, ascending) among the finite values ``v``."""
    scope = finite
    while True:
        stats = scope.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        lo, hi = stats["lo"], stats["hi"]
        if lo == hi:
            return lo
        bucket = _bucket(lo, hi)
        histogram = sorted(tuple(r) for r in scope.groupBy(bucket.alias("b")).count().collect())
        below = 0
        for b, count in histogram:
            if k < below + count:
                break
            below += count
        k -= below
        scope = scope.where(_bucket(lo, hi) == F.lit(b)).select("v")


def exact_percentile(values: DataFrame, column: str, q: float) -> float | None:
    """Percentile ``q`` of the non-NULL, non-NaN values by linear interpolation.

    The value at position ``q * (n - 1)`` of the ascending values, as
    ``percentile`` / ``quantile_cont`` define it.  Infinite values take part
    as numbers.  ``None`` when there are no values.
    """
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = v.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("v") == float("-inf"), 1).otherwise(0)).alias("neg"),
        F.sum(F.when(F.col("v") == float("inf"), 1).otherwise(0)).alias("pos"),
    ).first()
    n = counts["n"]
    if not n:
        return None
    neg, pos = counts["neg"] or 0, counts["pos"] or 0
    finite = v.where(F.abs(F.col("v")) != float("inf"))

    def at(rank: int) -> float:
        if rank < neg:
            return float("-inf")
        if rank >= n - pos:
            return float("inf")
        return _select_rank(finite, rank - neg)

    position = q * (n - 1)
    low_rank, high_rank = math.floor(position), math.ceil(position)
    low = at(low_rank)
    if high_rank == low_rank:
        return low
    high = at(high_rank)
    if low == high:
        return low
    return low + (position - low_rank) * (high - low)


def approx_percentile(values: DataFrame, column: str, q: float, accuracy: int = 10_000) -> float | None:
    """Percentile with rank error at most ``1 / accuracy``, in one pass.

    ``percentile_approx`` merges bounded quantile summaries, so its memory
    does not grow with the table.
    """
    v = values.where(F.col(column).isNotNull() & ~F.isnan(column))
    return v.agg(F.percentile_approx(column, q, accuracy)).first()[0]
