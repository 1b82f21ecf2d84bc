"""Exact order statistics without sorting a whole column in one task.

The k-th smallest value is found by narrowing a value interval: each round counts the
rows of the current interval in ``BUCKETS`` equal-width sub-ranges (one grouped
aggregate, with partial aggregation) and keeps the sub-range holding rank k, until it
holds one distinct value or few enough rows to number them. All groups and ranks share
each round. Only the bounded bucket counts reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024
SORT_LIMIT = 50_000


@dataclass
class _Interval:
    """Where some order statistics of a group lie: ``count`` of its rows, after ``below`` smaller ones."""

    group: object
    lo: float
    hi: float
    below: int
    count: int
    ranks: set[int]


def _tagged(x: DataFrame, intervals: list[_Interval]) -> DataFrame:
    """The rows within the (disjoint) intervals, with the index ``_i`` of theirs."""
    tag = F.lit(None).cast("int")
    for i, t in enumerate(intervals):
        tag = F.when(F.col("_g").eqNullSafe(F.lit(t.group)) & F.col("_x").between(t.lo, t.hi), i).otherwise(tag)
    return x.withColumn("_i", tag).where("_i is not null")


def _numbered(x: DataFrame, intervals: list[_Interval]) -> dict:
    """The wanted values of small intervals, by (group, rank)."""
    wanted = F.lit(False)
    for i, t in enumerate(intervals):
        wanted = wanted | (F.col("_i") == i) & F.col("_rank").isin([k - t.below for k in t.ranks])
    rank = F.row_number().over(Window.partitionBy("_i").orderBy("_x")) - 1
    rows = _tagged(x, intervals).withColumn("_rank", rank).where(wanted).collect()
    return {(r["_g"], r["_rank"] + intervals[r["_i"]].below): r["_x"] for r in rows}


def _narrowed(x: DataFrame, intervals: list[_Interval]) -> list[_Interval]:
    """For each interval the sub-ranges that hold its ranks."""
    bucket = F.lit(None).cast("int")
    for i, t in enumerate(intervals):
        scale = 1.0 if math.isfinite(t.hi - t.lo) else 0.25
        part = (F.col("_x") * scale - t.lo * scale) / (t.hi * scale - t.lo * scale)
        bucket = F.when(F.col("_i") == i, F.least(F.floor(part * BUCKETS), F.lit(BUCKETS - 1)).cast("int")).otherwise(bucket)
    counts = _tagged(x, intervals).groupBy("_i", bucket.alias("_b")).agg(
        F.count(F.lit(1)).alias("n"), F.min("_x").alias("lo"), F.max("_x").alias("hi")).collect()
    below = [t.below for t in intervals]
    out = []
    for r in sorted(counts, key=lambda r: (r["_i"], r["_b"])):
        t, start = intervals[r["_i"]], below[r["_i"]]
        below[r["_i"]] += r["n"]
        ranks = {k for k in t.ranks if start <= k < start + r["n"]}
        if ranks:
            out.append(_Interval(t.group, r["lo"], r["hi"], start, r["n"], ranks))
    return out


def quantile_ranks(n: int, q: float) -> tuple[int, int, float]:
    """Ranks and weight for the linearly interpolated quantile at position (n - 1) q."""
    pos = (n - 1) * q
    lower = math.floor(pos)
    return lower, math.ceil(pos), pos - lower


def quantiles_from_counts(counts: list[tuple[float, int]], qs: list[float]) -> dict:
    """Interpolated quantiles from (value, count) pairs of one group."""
    pairs = sorted((v, n) for v, n in counts if v is not None)
    total = sum(n for _, n in pairs)
    if total == 0:
        return {q: None for q in qs}

    def at(rank: int) -> float:
        cum = 0
        for v, n in pairs:
            cum += n
            if rank < cum:
                return v
        return pairs[-1][0]

    out = {}
    for q in qs:
        lo, hi, w = quantile_ranks(total, q)
        a, b = at(lo), at(hi)
        out[q] = a if lo == hi else a + (b - a) * w
    return out


def value_counts(df: DataFrame, value: str, group: str | None = None) -> dict:
    """``{group: [(value, count), ...]}`` of a column with few distinct values, such as star ratings.

    The counts are gathered on the driver; use :func:`exact_quantiles` for other columns."""
    keys = [F.lit(None).alias("_g") if group is None else F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")]
    out: dict = {}
    for r in df.where(F.col(value).isNotNull()).groupBy(*keys).count().collect():
        out.setdefault(r["_g"], []).append((r["_v"], r["count"]))
    return out


def exact_quantiles(df: DataFrame, value: str | Column, qs: list[float],
                    group: str | Column | None = None, groups: list | None = None) -> dict:
    """Linearly interpolated quantiles, ``{(group, q): value}`` (group ``None`` when ungrouped).

    Null and NaN values are left out. ``groups`` names groups that get a null when they
    have no values; there should be few groups."""
    vcol = F.col(value) if isinstance(value, str) else value
    gcol = F.lit(None).cast("string") if group is None else F.col(group) if isinstance(group, str) else group
    x = df.select(vcol.cast("double").alias("_x"), gcol.alias("_g")).where("_x is not null and not isnan(_x)")
    sizes = x.groupBy("_g").agg(F.count(F.lit(1)).alias("n"), F.min("_x").alias("lo"), F.max("_x").alias("hi")).collect()
    open_ = [_Interval(r["_g"], r["lo"], r["hi"], 0, r["n"], {k for q in qs for k in quantile_ranks(r["n"], q)[:2]})
             for r in sizes]
    values: dict = {}
    while open_:
        values.update({(t.group, k): t.lo for t in open_ if t.lo == t.hi for k in t.ranks})
        small = [t for t in open_ if t.lo < t.hi and t.count <= SORT_LIMIT]
        large = [t for t in open_ if t.lo < t.hi and t.count > SORT_LIMIT]
        values.update(_numbered(x, small) if small else {})
        open_ = _narrowed(x, large) if large else []
    out = {(g, q): None for g in groups or ([None] if group is None else []) for q in qs}
    for r in sizes:
        for q in qs:
            lo, hi, w = quantile_ranks(r["n"], q)
            a, b = values[r["_g"], lo], values[r["_g"], hi]
            out[r["_g"], q] = a if lo == hi else a + (b - a) * w
    return out
