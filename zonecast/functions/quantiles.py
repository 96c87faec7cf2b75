"""Rank statistics over a numeric column: exact nearest-rank values and sketches.

NULLs are left out.  Infinities and NaN sort as in Spark's own ordering: minus infinity
first, NaN above everything.  The exact selection never gathers the column in one place:
each pass is a distributed histogram of at most ``HISTOGRAM_BUCKETS`` groups over the
finite values, and only the bucket holding the wanted rank is refined, until it holds
one distinct value.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTOGRAM_BUCKETS = 4096


def nearest_rank(q: float, n: int) -> int:
    """Rank ceil(q * n) (1-based), with q read as the decimal it is written as."""
    return max(1, math.ceil(Fraction(repr(float(q))) * n))


def _is_float(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def _is_finite(c: Column, is_float: bool) -> Column:
    return ~F.isnan(c) & (F.abs(c) < F.lit(math.inf)) if is_float else F.lit(True)


@dataclass(frozen=True)
class ColumnProfile:
    """Non-NULL values, how many are -infinity, +infinity and NaN, and the finite range."""

    n: int
    below: int
    above: int
    nan: int
    lo: object
    hi: object


def column_profile(df: DataFrame, col: str) -> ColumnProfile:
    """Count and range of a column in one pass."""
    is_float = _is_float(df, col)
    c = F.col(col)
    finite = F.when(_is_finite(c, is_float), c)

    def count(cond: Column) -> Column:
        return F.count_if(cond) if is_float else F.lit(0)

    row = df.agg(
        F.count(c).alias("n"),
        count(c == F.lit(-math.inf)).alias("below"),
        count(c == F.lit(math.inf)).alias("above"),
        count(F.isnan(c)).alias("nan"),
        F.min(finite).alias("lo"),
        F.max(finite).alias("hi"),
    ).first()
    return ColumnProfile(row["n"], row["below"], row["above"], row["nan"], row["lo"], row["hi"])


def _histogram(values: DataFrame, col: str, lo, hi, is_float: bool) -> list:
    """Counts, smallest and largest value of equal-width buckets over [lo, hi], in order."""
    c = F.col(col)
    in_range = values.where(_is_finite(c, is_float) & (c >= F.lit(lo)) & (c <= F.lit(hi)))
    # Halves, so that the width of the widest range is still a number.
    half = c.cast("double") / 2 - F.lit(float(lo) / 2)
    share = half / F.lit(float(hi) / 2 - float(lo) / 2) if float(hi) / 2 > float(lo) / 2 else F.lit(0.0)
    bucket = F.when(c == F.lit(hi), HISTOGRAM_BUCKETS).otherwise(F.least(F.floor(share * HISTOGRAM_BUCKETS), F.lit(HISTOGRAM_BUCKETS - 1)))
    return sorted(
        in_range.groupBy(bucket.cast("int").alias("b"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi"))
        .collect(),
        key=lambda r: r["b"],
    )


def _select_rank(values: DataFrame, col: str, rank: int, lo, hi, is_float: bool, first_hist: list):
    """Value at 1-based ``rank`` among the finite values of ``col``, given their histogram.

    The largest value of a range has a bucket of its own, so every pass narrows the range."""
    hist = first_hist
    while lo != hi:
        for row in hist:
            if rank <= row["n"]:
                break
            rank -= row["n"]
        lo, hi = row["lo"], row["hi"]
        if lo != hi:
            hist = _histogram(values, col, lo, hi, is_float)
    return lo


def _rank_values(df: DataFrame, col: str, ranks_of_n) -> tuple[list, int]:
    """Values at the ranks ``ranks_of_n(n)`` of the non-NULL values of ``col``, and n.

    The single projected column is persisted for the few passes; the first pass gives
    the counts and the finite range."""
    is_float = _is_float(df, col)
    values = df.select(col).where(F.col(col).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        p = column_profile(values, col)
        ranks = ranks_of_n(p.n)
        if p.n == 0:
            return [None for _ in ranks], 0
        hist = _histogram(values, col, p.lo, p.hi, is_float) if p.lo != p.hi else []
        out = []
        for r in ranks:
            if r <= p.below:
                out.append(-math.inf)
            elif r > p.n - p.nan:
                out.append(math.nan)
            elif r > p.n - p.nan - p.above:
                out.append(math.inf)
            else:
                out.append(_select_rank(values, col, r - p.below, p.lo, p.hi, is_float, hist))
        return out, p.n
    finally:
        values.unpersist()


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> tuple[list, int]:
    """Nearest-rank quantiles (value at rank ceil(p·n)) and n, the non-NULL count."""
    return _rank_values(df, col, lambda n: [nearest_rank(p, n) for p in probs])


def approx_quantiles(df: DataFrame, col: str, probs: list[float], rank_error: float) -> tuple[list, int]:
    """Quantiles whose rank is within ``rank_error`` · n of p · n, from a one-pass sketch.

    NaN values are counted and set aside, so that the sketch sees numbers only; a
    quantile that falls among the NaNs is NaN.  Each result is one of the input values.
    """
    is_float = _is_float(df, col)
    profile = column_profile(df, col)
    n, nan_n = profile.n, profile.nan
    if n == 0:
        return [None for _ in probs], 0
    k = n - nan_n
    accuracy = max(1, math.ceil(1.0 / rank_error))
    out: list = [None] * len(probs)
    wanted = {}
    for i, p in enumerate(probs):
        target = p * n
        if target > k:
            out[i] = float("nan")
        else:
            wanted[i] = min(1.0, max(0.0, target / k))
    if wanted:
        c = F.col(col)
        keys = sorted(wanted)
        row = (
            df.where(c.isNotNull() & (~F.isnan(c) if is_float else F.lit(True)))
            .agg(F.percentile_approx(c, [wanted[i] for i in keys], accuracy).alias("q"))
            .first()
        )
        for i, v in zip(keys, row["q"]):
            out[i] = v
    return out, n
