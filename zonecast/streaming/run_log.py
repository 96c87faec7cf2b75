"""A log of the hourly zone stream: what each landed file brought, what came late, what closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.session import path_exists, use_wall_clock
from zonecast.streaming import hourly

LOG_SCHEMA = "file_name string, input_rows long, latest_us long, late_rows long, batch long"


def start_arrival_log(
    spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str, fmt: str = "csv", processing_time: str = "3 seconds", spec: hourly.StreamSpec = hourly.SPEC
) -> StreamingQuery:
    """Start a stream that notes every file as it is taken in, one file per micro-batch.

    A row is late if its window had ended by the watermark in force, which follows from the files
    noted before.  Each batch has a folder of its own, so one that runs again after a failure
    replaces its note."""
    use_wall_clock(spark)
    us = F.unix_micros(F.col(spec.event_time))
    window_end = us - F.pmod(us, F.lit(spec.window_us)) + spec.window_us

    def note(rows: DataFrame, batch: int) -> None:
        session = rows.sparkSession
        before = session.read.schema(LOG_SCHEMA).parquet(log_dir).where(F.col("batch") < batch) if path_exists(session, log_dir) else None
        latest = before.agg(F.max("latest_us")).first()[0] if before else None
        late = F.lit(0) if latest is None else F.count_if(window_end <= latest - spec.lateness_us)
        found = rows.groupBy("file_name").agg(F.count("*").alias("input_rows"), F.max(us).alias("latest_us"), late.cast("long").alias("late_rows"))
        found.coalesce(1).write.mode("overwrite").parquet(f"{log_dir}/batch={batch}")

    trips = hourly.read_trip_stream(spark, source_dir, fmt, max_files_per_trigger=1).select("*", "_metadata.file_name")
    writer = trips.writeStream.foreachBatch(note).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(processingTime=processing_time).start()


def run_with_log(spark: SparkSession, source_dir: str, root: str, fmt: str = "csv", processing_time: str = "3 seconds") -> DataFrame:
    """Run the hourly stream and its log on a timed trigger until all files are taken in.

    The stream's output goes to ``root``/hourly and the log to ``root``/log.  Returns a row per file:
    its rows, the watermark after it, the rows that came late, and the windows that it closed."""
    log = start_arrival_log(spark, source_dir, f"{root}/log", f"{root}/log-checkpoint", fmt, processing_time)
    counts = hourly.start_hourly_stream(
        spark, source_dir, f"{root}/hourly", f"{root}/hourly-checkpoint", fmt, available_now=False, processing_time=processing_time
    )
    for query in (counts, log):
        hourly.run_until_drained(query)
    return file_report(spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log"), hourly.read_stream_output(spark, f"{root}/hourly"))


def file_report(log: DataFrame, output: DataFrame, spec: hourly.StreamSpec = hourly.SPEC) -> DataFrame:
    """The log with each file's watermark, and the written windows that this watermark closed."""
    so_far = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    files = log.withColumn("watermark_us", F.max("latest_us").over(so_far) - spec.lateness_us)
    files = files.withColumn("before_us", F.lag("watermark_us").over(Window.orderBy("batch")))
    # Few distinct hours are written, so the windows are counted by end before they meet the files.
    ends = output.groupBy(F.unix_micros("window_end").alias("end_us")).agg(F.count("*").alias("n"))
    closes = (F.col("end_us") <= F.col("watermark_us")) & (F.col("before_us").isNull() | (F.col("end_us") > F.col("before_us")))
    closed = F.broadcast(files).join(ends, closes).groupBy("batch").agg(F.sum("n").alias("windows_closed"))
    return files.join(closed, "batch", "left").select(
        "file_name", "input_rows", F.timestamp_micros("watermark_us").alias("watermark"), "late_rows", F.coalesce("windows_closed", F.lit(0)).cast("long").alias("windows_closed")
    )
