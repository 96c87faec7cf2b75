"""A trip table that grows file by file, without repeats, and tables derived from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.config import TRIP_COLUMNS, TRIP_SCHEMA, TripColumns
from zonecast.session import fresh_folder, path_exists
from zonecast.sources.landing import conform_trips

C = TripColumns()
STORE_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, T.StructField(C.date, T.DateType())])


def on_dates(dates: list[dt.date | None], c: TripColumns = C) -> Column:
    """Whether a row belongs to one of the dates; None stands for trips without a pickup time."""
    return F.col(c.date).isin([d for d in dates if d]) | (F.col(c.date).isNull() if None in dates else F.lit(False))


def read_trip_store(spark: SparkSession, path: str, dates: list[dt.date | None] | None = None) -> DataFrame:
    """The stored trips; with dates, only the partitions of those are read."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORE_SCHEMA)
    trips = spark.read.schema(STORE_SCHEMA).parquet(path)
    return trips if dates is None else trips.where(on_dates(dates))


def touched_dates(rows: DataFrame, c: TripColumns = C) -> list[dt.date | None]:
    """The pickup dates of landed trips, of which a file has a few hundred at most."""
    return [r[0] for r in rows.select(F.to_date(c.pickup)).distinct().collect()]


def add_new_trips(rows: DataFrame, path: str, c: TripColumns = C) -> DataFrame:
    """Add the landed trips that the table at ``path`` doesn't hold yet; returns those.

    Trips are equal if all 18 columns are.  Only the dates of the landed trips are read, and only
    those that gain trips get a new file.  A load that broke off can be run again: it adds what
    is missing."""
    spark = rows.sparkSession
    landed = conform_trips(rows).withColumn(c.date, F.to_date(c.pickup))
    stored = read_trip_store(spark, path, touched_dates(landed, c))
    both = landed.withColumn("is_new", F.lit(True)).unionByName(stored.withColumn("is_new", F.lit(False)))
    new = both.groupBy(*TRIP_COLUMNS, c.date).agg(F.min("is_new").alias("is_new")).where("is_new").drop("is_new")
    # Written down before the table changes, as the table is part of what they follow from.
    batch = fresh_folder(spark, "new-trips")
    new.write.parquet(batch)
    found = spark.read.schema(STORE_SCHEMA).parquet(batch)
    found.hint("rebalance", c.date).write.mode("append").partitionBy(c.date).parquet(path)
    return found


def replace_parts(rows: DataFrame, path: str, part: str, columns: list[str] | None = None) -> DataFrame:
    """Replace the partitions of the table at ``path`` that occur in rows; all others stay as they are.

    The rows may come from the table itself.  Returns them as a table of their own, also with what
    isn't among the ``columns`` to keep."""
    spark = rows.sparkSession
    batch = fresh_folder(spark, "parts")
    rows.write.parquet(batch)
    found = spark.read.schema(rows.schema).parquet(batch)
    kept = found.select(columns or found.columns).repartition(part)
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
    return found
