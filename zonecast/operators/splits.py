"""Chronological train / validation / test splits of the feature table.

Cut points are computed by Spark jobs and returned as scalars; the labelling itself
is a single ``CASE`` over the feature rows, so each split is a filter on one column
rather than a separate plan.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.config import SPLITS, FeatureSpec, SplitSpec
from zonecast.functions.quantiles import approx_quantiles, exact_quantiles
from zonecast.functions.timecols import epoch_micros, from_epoch_micros

SPEC = FeatureSpec()
SPLIT = SplitSpec()


class EmptySplit(ValueError):
    """Raised when a chronological split leaves validation or test without rows."""


def time_bounds(features: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """One row: lo, hi (first and last hour) and rows."""
    return features.agg(
        F.min(spec.hour_col).alias("lo"),
        F.max(spec.hour_col).alias("hi"),
        F.count(F.lit(1)).alias("rows"),
    )


def _hour_micros(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    return features.select(epoch_micros(F.col(spec.hour_col)).alias("us"))


def cut_points_exact(features: DataFrame, split: SplitSpec = SPLIT, spec: FeatureSpec = SPEC):
    """Hours at ranks ceil(0.70 n) and ceil(0.85 n) of the feature rows' hours, and n."""
    (c1, c2), n = exact_quantiles(_hour_micros(features, spec), "us", [split.train_frac, split.val_frac])
    return c1, c2, n


def cut_points_approx(features: DataFrame, split: SplitSpec = SPLIT, spec: FeatureSpec = SPEC):
    """Sketch cut points within ``approx_error`` · n in rank, and n."""
    (c1, c2), n = approx_quantiles(
        _hour_micros(features, spec), "us", [split.train_frac, split.val_frac], split.approx_error
    )
    return c1, c2, n


def cut_frame(spark: SparkSession, c1, c2, n: int) -> DataFrame:
    """One row (cut_1, cut_2, n) with the cuts as timestamps."""
    df = spark.createDataFrame([(c1, c2, int(n))], "c1 long, c2 long, n long")
    return df.select(
        from_epoch_micros(F.col("c1")).alias("cut_1"), from_epoch_micros(F.col("c2")).alias("cut_2"), "n"
    )


def label_by_cuts(features: DataFrame, c1_us: int, c2_us: int, spec: FeatureSpec = SPEC) -> DataFrame:
    """split = train before cut 1, validation before cut 2, test from cut 2 on."""
    us = epoch_micros(F.col(spec.hour_col))
    label = (
        F.when(us < F.lit(c1_us), "train").when(us < F.lit(c2_us), "validation").otherwise("test")
    )
    return features.withColumn("split", label)


def split_by_row_quantile(
    features: DataFrame, split: SplitSpec = SPLIT, spec: FeatureSpec = SPEC, check: bool = True
) -> tuple[DataFrame, tuple[int, int, int]]:
    """Label rows by the exact row-quantile cuts; fail if validation or test is empty."""
    c1, c2, n = cut_points_exact(features, split, spec)
    if n == 0:
        raise EmptySplit("the feature table has no rows")
    labelled = label_by_cuts(features, c1, c2, spec)
    if check:
        us = epoch_micros(F.col(spec.hour_col))
        row = features.agg(
            F.count_if((us >= c1) & (us < c2)).alias("val"), F.count_if(us >= c2).alias("test")
        ).first()
        if row["val"] == 0 or row["test"] == 0:
            raise EmptySplit(f"empty split: validation={row['val']} test={row['test']}")
    return labelled, (c1, c2, n)


def split_by_time_span(features: DataFrame, split: SplitSpec = SPLIT, spec: FeatureSpec = SPEC) -> DataFrame:
    """Label rows at 70 % and 85 % of the elapsed span between first and last hour.

    The comparison h < lo + f·(hi − lo) is evaluated exactly in integer microseconds
    as (h − lo)·den < num·(hi − lo), with f = num/den."""
    row = features.agg(
        F.min(epoch_micros(F.col(spec.hour_col))).alias("lo"), F.max(epoch_micros(F.col(spec.hour_col))).alias("hi")
    ).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return features.withColumn("split", F.lit(None).cast("string"))
    span = hi - lo
    us = epoch_micros(F.col(spec.hour_col)) - F.lit(lo)

    def before(frac: float):
        f = Fraction(repr(float(frac)))
        return us * F.lit(f.denominator) < F.lit(f.numerator * span)

    label = F.when(before(split.train_frac), "train").when(before(split.val_frac), "validation").otherwise("test")
    return features.withColumn("split", label)


def split_row_counts(spark: SparkSession, labelled: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """Per split (always three rows): rows, first and last hour, distinct zones."""
    stats = labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(spec.hour_col).alias("first_hour"),
        F.max(spec.hour_col).alias("last_hour"),
        F.count_distinct(spec.zone).alias("zones"),
    )
    names = spark.createDataFrame([(s, i) for i, s in enumerate(SPLITS)], "split string, ord int")
    return (
        F.broadcast(names)
        .join(stats, "split", "left")
        .select(
            "split",
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            "first_hour",
            "last_hour",
            F.coalesce(F.col("zones"), F.lit(0)).cast("long").alias("zones"),
        )
    )


def trailing_day(features: DataFrame, spec: FeatureSpec = SPEC, hours: int = 24) -> DataFrame:
    """Rows with hour >= latest hour − ``hours`` (inclusive bound)."""
    hi = features.agg(F.max(epoch_micros(F.col(spec.hour_col))).alias("hi")).first()["hi"]
    if hi is None:
        return features.limit(0)
    bound = hi - hours * 3_600_000_000
    return features.where(F.col(spec.hour_col) >= from_epoch_micros(F.lit(bound)))
