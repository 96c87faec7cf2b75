"""Demand reports: daily and weekly profiles, busiest zones, where taxis gather or run short."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import FeatureSpec, TripColumns
from zonecast.functions.timecols import hour_floor, weekday_name

SPEC = FeatureSpec()
C = TripColumns()


def demand_by_hour(features: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """Mean pickups per observed zone-hour row for each hour of day."""
    return features.groupBy("hour").agg(
        F.avg(spec.target).alias("avg_pickups"), F.count(F.lit(1)).alias("rows")
    )


def demand_by_dow(features: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """Mean pickups per observed zone-hour row for each day of week, Sun..Sat."""
    return features.groupBy("dow").agg(
        F.avg(spec.target).alias("avg_pickups"), F.count(F.lit(1)).alias("rows")
    ).select("dow", weekday_name(F.col("dow")).alias("day_name"), "avg_pickups", "rows")


def zone_totals(features: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """Total pickups and observed hours per zone (NULL is one zone)."""
    return features.groupBy(spec.zone).agg(
        F.sum(spec.target).cast("long").alias("total_pickups"), F.count(F.lit(1)).alias("hours")
    )


def top_zones(totals: DataFrame, k: int = 15, spec: FeatureSpec = SPEC) -> DataFrame:
    """The k busiest zones, ties by zone ascending with NULL last, ranked 1..k.

    Spark plans order-then-limit as a per-task top-k and one bounded merge."""
    top = totals.orderBy(F.col("total_pickups").desc(), F.col(spec.zone).asc_nulls_last()).limit(k)
    ranked = top.select(
        F.row_number()
        .over(Window.orderBy(F.col("total_pickups").desc(), F.col(spec.zone).asc_nulls_last()))
        .cast("int")
        .alias("rank"),
        spec.zone,
        "total_pickups",
    )
    return ranked


def taxi_balance(clean: DataFrame, c: TripColumns = C) -> DataFrame:
    """Per zone and clock hour: trips that start and end there, the difference, and its sum since midnight.

    Each trip counts twice, in its pickup zone and hour and in its drop-off zone and hour; both are
    summed within tasks before one shuffle.  A NULL zone is one zone."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def event(zone: str, at: str, pickups: Column, dropoffs: Column) -> Column:
        return F.struct(F.col(zone).alias("LocationID"), hour_floor(F.col(at)).alias("hour_start"), pickups.alias("pickups"), dropoffs.alias("dropoffs"))

    events = clean.select(F.inline(F.array(event(c.zone, c.pickup, one, none), event(c.dropoff_zone, c.dropoff, none, one))))
    hours = events.groupBy("LocationID", "hour_start").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    today = Window.partitionBy("LocationID", F.to_date("hour_start")).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("net", F.col("dropoffs") - F.col("pickups")).withColumn("net_today", F.sum("net").over(today))
