import datetime as dt
import os

from zonecast.streaming import hourly

DAY = "2025-03-04"


def _land(folder, name, times, zone=5):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("tpep_pickup_datetime,PULocationID,fare_amount,trip_distance\n")
        for t in times:
            fh.write(f"{DAY} {t}:00,{zone},10.0,1.5\n")


def _rows(spark, out):
    df = hourly.read_stream_output(spark, out)
    return sorted((r["window_start"].strftime("%H:%M"), r["pickup_count"]) for r in df.collect())


def test_watermark_drops_late_rows_and_restart_adds_nothing(spark, tmp_dir):
    src, out, ckpt = (os.path.join(tmp_dir, n) for n in ("src", "out", "ckpt"))
    os.makedirs(src)
    _land(src, "a.csv", ["10:05", "10:50", "13:10"])
    hourly.run_until_drained(hourly.start_hourly_stream(spark, src, out, ckpt, fmt="csv"))
    _land(src, "b.csv", ["10:30", "11:05", "15:00"])
    hourly.run_until_drained(hourly.start_hourly_stream(spark, src, out, ckpt, fmt="csv"))
    assert _rows(spark, out) == [("10:00", 2), ("11:00", 1)]
    hourly.run_until_drained(hourly.start_hourly_stream(spark, src, out, ckpt, fmt="csv"))
    assert _rows(spark, out) == [("10:00", 2), ("11:00", 1)]


def test_batch_rules_match_the_worked_case(spark):
    rows = [(1, 0, "10:05"), (2, 0, "10:50"), (3, 0, "13:10"), (4, 1, "10:30"), (5, 1, "11:05"), (6, 1, "15:00")]
    df = spark.createDataFrame(
        [(i, f, dt.datetime.fromisoformat(f"{DAY} {t}:00"), 5, 10.0, 1.5) for i, f, t in rows],
        "arrival_id long, landing_file int, tpep_pickup_datetime timestamp, PULocationID int, fare_amount double, trip_distance double",
    )
    late = hourly.late_rows(df).collect()
    assert [r["arrival_id"] for r in late] == [4]
    assert late[0]["watermark"] == dt.datetime.fromisoformat(f"{DAY} 11:10:00")
    written = sorted((r["window_start"].hour, r["pickup_count"]) for r in hourly.expected_stream_output(df).collect())
    assert written == [(10, 2), (11, 1)]
    still_open = sorted((r["window_start"].hour, r["pickup_count"]) for r in hourly.open_windows(df).collect())
    assert still_open == [(13, 1), (15, 1)]
    closed = sorted((r["window_start"].hour, r["pickup_count"]) for r in hourly.closed_windows_batch(df).collect())
    assert closed == [(10, 3), (11, 1)]


def test_few_tasks_keep_the_open_windows(spark, tmp_dir):
    src, out, ckpt = (os.path.join(tmp_dir, n) for n in ("src", "out", "ckpt"))
    os.makedirs(src)
    _land(src, "a.csv", ["10:05", "10:50", "13:10"])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        query = hourly.start_hourly_stream(spark, src, out, ckpt, fmt="csv")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
        hourly.run_until_drained(query)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == hourly.STATE_TASKS
    assert _rows(spark, out) == [("10:00", 2)]
