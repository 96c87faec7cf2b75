"""Reports on a landing history of the trip stream, under the stream's watermark rules.

``pickup_arrivals`` records every arrival with the landing file that carried it; each
landing file is one micro-batch of the stream.  These jobs say which arrivals the
watermark dropped, which windows the stream closed, and which it left open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.plans.batch import ARRIVALS_TABLE, table_path
from zonecast.session import use_wall_clock
from zonecast.streaming import hourly


def read_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    use_wall_clock(spark)
    df = spark.read.parquet(table_path(folder, ARRIVALS_TABLE))
    return df.withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime").cast("timestamp"))


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals the two-hour watermark discards, with the rejecting watermark."""
    return hourly.late_rows(read_arrivals(spark, folder))


def stream_closed_windows_batch(spark: SparkSession, folder: str) -> DataFrame:
    """All arrivals at once: hourly zone windows closed by the final watermark."""
    return hourly.closed_windows_batch(read_arrivals(spark, folder))


def stream_open_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows with accepted rows that the final watermark has not closed."""
    return hourly.open_windows(read_arrivals(spark, folder))


def stream_expected_output(spark: SparkSession, folder: str) -> DataFrame:
    """What the stream over the landing history writes, stated as one batch job."""
    return hourly.expected_stream_output(read_arrivals(spark, folder))
