"""Hourly zone demand panel and its calendar, lag and rolling-mean features.

The panel is sparse: a (zone, hour) without trips has no row, and the history
features count observed rows, not clock hours.  All history columns share one window
specification, so Spark sorts each zone's rows once for all of them.  A zone's panel
holds at most one row per hour of the covered span, so no zone can overload a task
however many trips it has: the trip-level skew is absorbed by the partial aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import FeatureSpec, TripColumns
from zonecast.functions.timecols import calendar_columns, hour_floor

SPEC = FeatureSpec()
C = TripColumns()

# Panel rows for one task.  Models go over the feature rows hundreds of times, so that with
# too few rows each, starting the tasks would take longer than their work.
TASK_ROWS = 30_000


def tasks_for(rows: int) -> int:
    """How many tasks are to share so many panel or feature rows."""
    return max(1, -(-rows // TASK_ROWS))


def by_zone(rows: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """The rows dealt out by zone, as history features need them, to as many tasks as their number calls for."""
    return rows.repartition(tasks_for(rows.count()), spec.zone)


def hourly_panel(clean: DataFrame, spec: FeatureSpec = SPEC, c: TripColumns = C) -> DataFrame:
    """Trips per (zone, clock hour) with mean distance, fare and duration."""
    return clean.groupBy(
        F.col(c.zone).alias(spec.zone), hour_floor(F.col(c.pickup)).alias(spec.hour_col)
    ).agg(
        F.count(F.lit(1)).alias(spec.target),
        F.avg(c.distance).alias("avg_distance"),
        F.avg(c.fare).alias("avg_fare"),
        F.avg(c.duration).alias("avg_duration"),
    )


def add_calendar(panel: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    return panel.withColumns(calendar_columns(F.col(spec.hour_col)))


def zone_window(spec: FeatureSpec = SPEC) -> Window:
    return Window.partitionBy(spec.zone).orderBy(spec.hour_col)


def add_lags(df: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """Target value 1, 24 and 168 observed rows earlier in the zone; NULL if absent."""
    w = zone_window(spec)
    return df.withColumns({f"lag_{n}h": F.lag(spec.target, n).over(w) for n in spec.lags})


def add_rolling_mean(df: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """Mean of up to ``rolling_rows`` preceding rows, current row excluded."""
    w = zone_window(spec).rowsBetween(-spec.rolling_rows, -1)
    return df.withColumn(spec.rolling_col, F.avg(spec.target).over(w))


def drop_warmup(df: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """Remove rows whose history is incomplete (each zone's first 168 observed hours)."""
    return df.dropna(subset=spec.history_cols)


def warmup_coverage(panel: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """Per zone: panel hours, hours surviving the warm-up drop, first and last hour and
    total pickups."""
    warm = max(spec.lags)
    return panel.groupBy(spec.zone).agg(
        F.count(F.lit(1)).alias("panel_hours"),
        F.greatest(F.count(F.lit(1)) - F.lit(warm), F.lit(0)).cast("long").alias("feature_hours"),
        F.min(spec.hour_col).alias("first_hour"),
        F.max(spec.hour_col).alias("last_hour"),
        F.sum(spec.target).cast("long").alias("total_pickups"),
    )


def clock_gaps(panel: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """Per zone: feature rows, and those whose previous observed row isn't the clock hour before."""
    previous = F.lag(spec.hour_col).over(zone_window(spec))
    rows = add_rolling_mean(add_lags(panel.withColumn("previous", previous), spec), spec).transform(lambda d: drop_warmup(d, spec))
    gap = F.unix_seconds(spec.hour_col) - F.unix_seconds("previous") > 3600
    out = rows.groupBy(spec.zone).agg(F.count("*").alias("feature_rows"), F.count_if(gap).alias("gap_rows"))
    return out.withColumn("gap_share", F.col("gap_rows") / F.col("feature_rows"))


def with_quiet_hours(counts: DataFrame, start: dt.datetime, end: dt.datetime, spec: FeatureSpec = SPEC) -> DataFrame:
    """The pickup counts of every zone for every clock hour from ``start`` to before ``end``, 0 where no
    trip starts.  Lags over these rows are lags by the clock.  A NULL zone is one zone."""
    hours = F.sequence(F.lit(start).cast("timestamp"), F.lit(end - dt.timedelta(hours=1)).cast("timestamp"), F.expr("INTERVAL 1 HOUR"))
    hour = F.col(spec.hour_col)
    seen = counts.where((hour >= F.lit(start).cast("timestamp")) & (hour < F.lit(end).cast("timestamp"))).select(spec.zone, hour, spec.target)
    quiet = seen.select(spec.zone).distinct().select(spec.zone, F.explode(hours).alias(spec.hour_col), F.lit(0).cast("long").alias(spec.target))
    return seen.unionByName(quiet).groupBy(spec.zone, spec.hour_col).agg(F.sum(spec.target).alias(spec.target))


def latest_rows(panel: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """Each zone's newest panel rows, as many as the longest lag needs, with their count.

    This is all that a forecast needs of the past, and it can be kept up to date: see
    ``merge_latest``.  Spark drops older rows in every task before it shuffles them."""
    newest = F.row_number().over(Window.partitionBy(spec.zone).orderBy(F.desc(spec.hour_col)))
    rows = panel.select(spec.zone, spec.hour_col, spec.target).withColumn("rows_back", newest)
    return rows.where(F.col("rows_back") <= max(spec.lags))


def merge_latest(kept: DataFrame, added: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """``latest_rows`` of a panel to which the counts of further trips have been added."""
    rows = kept.drop("rows_back").unionByName(added.select(spec.zone, spec.hour_col, spec.target))
    return latest_rows(rows.groupBy(spec.zone, spec.hour_col).agg(F.sum(spec.target).alias(spec.target)), spec)


def next_rows(latest: DataFrame, hour: dt.datetime, spec: FeatureSpec = SPEC) -> DataFrame:
    """One row per zone for an hour without trips yet: calendar and history, the count NULL.

    Zones with a shorter history than the longest lag have none."""
    back = {f"lag_{n}h": F.max(F.when(F.col("rows_back") == n, F.col(spec.target))) for n in spec.lags}
    mean = F.avg(F.when(F.col("rows_back") <= spec.rolling_rows, F.col(spec.target)))
    history = latest.groupBy(spec.zone).agg(*[c.alias(n) for n, c in back.items()], mean.alias(spec.rolling_col))
    rows = history.where(F.col(f"lag_{max(spec.lags)}h").isNotNull()).withColumn(spec.hour_col, F.lit(hour).cast("timestamp"))
    return add_calendar(rows, spec).withColumn(spec.target, F.lit(None).cast("long"))
