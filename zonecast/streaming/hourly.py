"""Watermarked hourly pickup counts per zone over arriving trip files.

The stream job is plain Structured Streaming: a file source with a declared schema,
an event-time watermark, a one-hour tumbling window per zone, and an append-mode
Parquet sink with a checkpoint, so each window is written exactly once, when the
watermark passes its end, and a restart resumes from the committed offsets.

The batch functions below restate the same rules for a table of arrivals whose
landing file gives the micro-batch: they list the rows the watermark drops, the
windows that close, and the windows still open at the end.  They are used to report
on a landing history and to check the stream against it.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.config import STREAM_SCHEMA
from zonecast.session import use_wall_clock
from zonecast.sources.landing import CSV_TIMESTAMP_FORMAT

OUTPUT_SCHEMA = (
    "window_start timestamp, window_end timestamp, PULocationID int, pickup_count long, avg_fare double"
)


@dataclass(frozen=True)
class StreamSpec:
    """Event-time column, grouping key, window length and allowed lateness."""

    event_time: str = "tpep_pickup_datetime"
    zone: str = "PULocationID"
    fare: str = "fare_amount"
    window: str = "1 hour"
    lateness: str = "2 hours"
    window_us: int = 3_600_000_000
    lateness_us: int = 7_200_000_000


SPEC = StreamSpec()

# Tasks that keep the stream's open windows.  Trips are counted per zone and hour before they get there,
# so the windows are few however many trips arrive, while each task writes its state in every batch.
STATE_TASKS = 8


def read_trip_stream(
    spark: SparkSession, source_dir: str, fmt: str = "csv", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the 4 trip columns from files arriving in ``source_dir``.

    CSV files carry a header; the schema is always the declared one, never inferred.
    ``max_files_per_trigger`` bounds the files per micro-batch (1 = one batch per file,
    in arrival order)."""
    reader = spark.readStream.schema(STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(source_dir)
    if fmt == "parquet":
        return reader.parquet(source_dir)
    raise ValueError(f"unknown stream format {fmt!r}")


def hourly_zone_counts(trips: DataFrame, spec: StreamSpec = SPEC) -> DataFrame:
    """Count and mean fare per (one-hour window, zone) under the watermark, flattened."""
    agg = (
        trips.withWatermark(spec.event_time, spec.lateness)
        .groupBy(F.window(spec.event_time, spec.window).alias("window"), F.col(spec.zone))
        .agg(F.count(F.lit(1)).alias("pickup_count"), F.avg(spec.fare).alias("avg_fare"))
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        spec.zone,
        "pickup_count",
        "avg_fare",
    )


def start_hourly_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    spec: StreamSpec = SPEC,
) -> StreamingQuery:
    """Start the stream: append closed windows to Parquet at ``output_dir``.

    Progress and aggregation state live in ``checkpoint_dir``; starting again with the
    same folders resumes after the last committed batch.  With ``available_now`` the
    query processes what has arrived and stops; otherwise it triggers every
    ``processing_time``."""
    use_wall_clock(spark)
    # With a single stateful operator, late rows must be judged against the watermark in
    # force for this batch, the same one that closes windows.  Spark's default judges
    # them against the previous batch's watermark (to allow chained stateful operators),
    # which lets a late row reopen a window that was already written.
    # The query keeps a copy of the session settings taken when it starts, so the
    # caller's own values are restored right after.
    tasks = min(STATE_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    own = {"spark.sql.streaming.statefulOperator.allowMultiple": "false", "spark.sql.shuffle.partitions": str(tasks)}
    previous = {key: spark.conf.get(key, None) for key in own}
    for key, value in own.items():
        spark.conf.set(key, value)
    counts = hourly_zone_counts(read_trip_stream(spark, source_dir, fmt, max_files_per_trigger), spec)
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_until_drained(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Process all that has arrived, stop the query, and re-raise its error.

    Works for either trigger: an available-now query ends by itself, and a timed one is
    stopped once a trigger has found nothing new.  After ``timeout_s`` seconds the query
    is stopped with what it has committed."""
    end = math.inf if timeout_s is None else time.monotonic() + timeout_s
    while query.isActive and not query.awaitTermination(0.5):
        idle = query.lastProgress is not None and not query.status["isDataAvailable"] and not query.status["isTriggerActive"]
        if idle or time.monotonic() > end:
            query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream failed: {err}")


def read_stream_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The committed stream output as a table (only files the sink log committed)."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(output_dir)


def ordered_preview(output: DataFrame, n: int = 20, spec: StreamSpec = SPEC) -> DataFrame:
    """First ``n`` output rows by window start, then zone (NULL first), numbered 1..n."""
    order = [F.col("window_start").asc(), F.col(spec.zone).asc_nulls_first()]
    top = output.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("ordinal"),
        "window_start",
        "window_end",
        spec.zone,
        "pickup_count",
        "avg_fare",
    )


def compare_with_panel(output: DataFrame, panel: DataFrame, watermark_us: int | None, spec: StreamSpec = SPEC) -> DataFrame:
    """Streamed against batch pickups per zone and hour, for hours that end by the final watermark.

    Hours that the stream hasn't closed yet take no part, so that they don't pass for missing trips.
    A NULL zone is one zone on both sides."""
    none = F.lit(0).cast("long")
    streamed = output.select(spec.zone, F.col("window_start").alias("pickup_hour"), F.col("pickup_count").alias("stream_pickups"), none.alias("batch_pickups"))
    batch = panel.select(spec.zone, "pickup_hour", none.alias("stream_pickups"), F.col("pickup_count").alias("batch_pickups"))
    over = F.unix_micros("pickup_hour") + F.lit(spec.window_us) <= F.lit(watermark_us).cast("long")
    both = streamed.unionByName(batch).where(over).groupBy(spec.zone, "pickup_hour")
    sums = both.agg(*[F.sum(c).alias(c) for c in ("stream_pickups", "batch_pickups")])
    return sums.withColumn("difference", F.col("stream_pickups") - F.col("batch_pickups"))


# -- the watermark rules over a landing history -----------------------------------


def _window_start_us(spec: StreamSpec) -> F.Column:
    us = F.unix_micros(F.col(spec.event_time))
    return us - F.pmod(us, F.lit(spec.window_us))


def batch_watermarks(arrivals: DataFrame, batch_col: str = "landing_file", spec: StreamSpec = SPEC) -> DataFrame:
    """Watermark in force for each batch: latest event time of all earlier batches minus
    the lateness, NULL for the first batch.  One row per batch, so the running maximum
    runs over a table whose size is the number of landed files."""
    per_batch = arrivals.groupBy(batch_col).agg(F.max(F.unix_micros(F.col(spec.event_time))).alias("__max_us"))
    w = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        batch_col, (F.max("__max_us").over(w) - F.lit(spec.lateness_us)).alias("watermark_us")
    )


def mark_late(arrivals: DataFrame, batch_col: str = "landing_file", spec: StreamSpec = SPEC) -> DataFrame:
    """Arrivals with ``window_start_us``, ``watermark_us`` and ``late`` (window end at or
    before the watermark of the row's batch)."""
    marks = batch_watermarks(arrivals, batch_col, spec)
    start = _window_start_us(spec)
    return (
        arrivals.join(marks, batch_col, "left")
        .withColumn("window_start_us", start)
        .withColumn(
            "late",
            F.coalesce(F.col("window_start_us") + F.lit(spec.window_us) <= F.col("watermark_us"), F.lit(False)),
        )
    )


def late_rows(arrivals: DataFrame, id_col: str = "arrival_id", batch_col: str = "landing_file", spec: StreamSpec = SPEC) -> DataFrame:
    """Rows the watermark discards, with the watermark that rejected each."""
    marked = mark_late(arrivals, batch_col, spec).where("late")
    return marked.select(
        id_col, batch_col, spec.event_time, spec.zone, F.timestamp_micros(F.col("watermark_us")).alias("watermark")
    )


def final_watermark_us(arrivals: DataFrame, spec: StreamSpec = SPEC):
    mx = arrivals.agg(F.max(F.unix_micros(F.col(spec.event_time))).alias("m")).first()["m"]
    return None if mx is None else mx - spec.lateness_us


def _window_counts(rows: DataFrame, spec: StreamSpec, with_fare: bool = True) -> DataFrame:
    start = _window_start_us(spec)
    aggs = [F.count(F.lit(1)).alias("pickup_count")]
    if with_fare:
        aggs.append(F.avg(spec.fare).alias("avg_fare"))
    g = rows.groupBy(start.alias("__ws"), F.col(spec.zone)).agg(*aggs)
    return g.select(
        F.timestamp_micros(F.col("__ws")).alias("window_start"),
        F.timestamp_micros(F.col("__ws") + F.lit(spec.window_us)).alias("window_end"),
        spec.zone,
        *[a for a in ["pickup_count", "avg_fare"] if with_fare or a == "pickup_count"],
    )


def closed_windows_batch(arrivals: DataFrame, spec: StreamSpec = SPEC) -> DataFrame:
    """All arrivals as one batch: windows whose end is at or before the final watermark."""
    wm = final_watermark_us(arrivals, spec)
    out = _window_counts(arrivals, spec)
    if wm is None:
        return out.limit(0)
    return out.where(F.unix_micros(F.col("window_end")) <= F.lit(wm))


def expected_stream_output(arrivals: DataFrame, batch_col: str = "landing_file", spec: StreamSpec = SPEC) -> DataFrame:
    """What the stream writes: non-late rows, windows closed by the final watermark."""
    wm = final_watermark_us(arrivals, spec)
    kept = mark_late(arrivals, batch_col, spec).where(~F.col("late"))
    out = _window_counts(kept, spec)
    if wm is None:
        return out.limit(0)
    return out.where(F.unix_micros(F.col("window_end")) <= F.lit(wm))


def open_windows(arrivals: DataFrame, batch_col: str = "landing_file", spec: StreamSpec = SPEC) -> DataFrame:
    """Windows with accepted rows whose end lies after the final watermark (never written)."""
    wm = final_watermark_us(arrivals, spec)
    kept = mark_late(arrivals, batch_col, spec).where(~F.col("late"))
    out = _window_counts(kept, spec, with_fare=False)
    if wm is None:
        return out
    return out.where(F.unix_micros(F.col("window_end")) > F.lit(wm))
