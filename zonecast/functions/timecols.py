"""Time and calendar expressions used by the panel, split and stream steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short weekday names in Spark's dayofweek order (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch (fractions dropped)."""
    return F.unix_seconds(ts)


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def from_epoch_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def hour_floor(ts: Column) -> Column:
    """The timestamp truncated to the clock hour."""
    return F.date_trunc("hour", ts)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """hour, dow (1 = Sunday), is_weekend, month and day of month of a timestamp."""
    dow = F.dayofweek(ts)
    return {
        "hour": F.hour(ts),
        "dow": dow,
        "is_weekend": dow.isin(1, 7).cast("int"),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
    }


def weekday_name(dow: Column) -> Column:
    """Sun..Sat for dow 1..7."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), dow)
