"""Stored tables: the date-partitioned clean trip table, report files and predictions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.config import TRIP_SCHEMA, TripColumns

C = TripColumns()

CLEAN_SCHEMA = T.StructType(
    list(TRIP_SCHEMA.fields)
    + [T.StructField(C.duration, T.DoubleType()), T.StructField(C.date, T.DateType())]
)

# Rows per output file of the clean table; keeps files a comfortable size on a
# cluster no matter how many trips one day holds.
MAX_ROWS_PER_FILE = 5_000_000


def write_clean_table(clean: DataFrame, path: str, c: TripColumns = C) -> None:
    """Replace the table at ``path`` with ``clean``, one storage partition per date.

    The ``REBALANCE`` hint shuffles rows by date so each date lands in few files,
    while adaptive execution splits an oversized date over several tasks instead of
    sending it to one.  The whole table is replaced, dates no longer present included.
    """
    (
        clean.hint("rebalance", c.date)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy(c.date)
        .parquet(path)
    )


def read_clean_table(
    spark: SparkSession,
    path: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    c: TripColumns = C,
) -> DataFrame:
    """Read the clean table back with its declared schema (``pickup_date`` as a date).

    With ``start`` / ``end`` (inclusive) only the partitions of those dates are listed
    and read: the date predicate is a partition filter, not a row filter.
    """
    df = spark.read.schema(CLEAN_SCHEMA).parquet(path)
    if start is not None:
        df = df.where(F.col(c.date) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(c.date) <= F.lit(end).cast("date"))
    return df.select(*[f.name for f in CLEAN_SCHEMA.fields])


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a small report table as one CSV file with a header, replacing old output."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_json_report(df: DataFrame, path: str) -> None:
    """Write a small report as one JSON document (one line per row, NULL fields included), replacing old output."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_predictions(df: DataFrame, path: str) -> None:
    """Replace the predictions table at ``path`` (Parquet)."""
    df.write.mode("overwrite").parquet(path)
