import datetime as dt

from helpers import panel_df, trip, trips_df
from zonecast.operators import panel
from zonecast.plans.batch import TRIPS_TABLE, batch_run, table_path, zone_taxi_balance
from zonecast.session import path_exists

H0 = dt.datetime(2024, 1, 1, 0)


def test_calendar_fields(spark):
    rows = [(1, dt.datetime(2024, 1, d, 5), 1) for d in (6, 7, 8)]
    out = panel.add_calendar(panel_df(spark, rows)).orderBy("pickup_hour").collect()
    assert [r["dow"] for r in out] == [7, 1, 2]
    assert [r["is_weekend"] for r in out] == [1, 1, 0]
    assert [(r["hour"], r["month"], r["day"]) for r in out] == [(5, 1, 6), (5, 1, 7), (5, 1, 8)]


def test_lags_and_rolling_count_rows_not_hours(spark):
    rows = [(1, H0 + dt.timedelta(hours=h), c) for h, c in ((0, 2), (1, 4), (4, 6), (5, 8))]
    out = panel.add_rolling_mean(panel.add_lags(panel_df(spark, rows))).orderBy("pickup_hour").collect()
    assert [r["lag_1h"] for r in out] == [None, 2, 4, 6]
    assert [r["roll_mean_24h"] for r in out] == [None, 2.0, 3.0, 4.0]


def test_null_zone_is_one_series(spark):
    rows = [(None, H0 + dt.timedelta(hours=h), h + 1) for h in range(3)]
    out = panel.add_lags(panel_df(spark, rows)).orderBy("pickup_hour").collect()
    assert [r["lag_1h"] for r in out] == [None, 1, 2]


def test_warmup_drop(spark):
    rows = [(1, H0 + dt.timedelta(hours=h), 1) for h in range(168)]
    rows += [(2, H0 + dt.timedelta(hours=h), 1) for h in range(169)]
    p = panel_df(spark, rows)
    feats = panel.drop_warmup(panel.add_rolling_mean(panel.add_lags(panel.add_calendar(p))))
    got = {r[0]: r[1] for r in feats.groupBy("PULocationID").count().collect()}
    assert got == {2: 1}
    cov = {r["PULocationID"]: (r["panel_hours"], r["feature_hours"]) for r in panel.warmup_coverage(p).collect()}
    assert cov == {1: (168, 0), 2: (169, 1)}


def test_panel_means_and_nan(spark):
    from helpers import trip, trips_df
    from zonecast.operators import quality

    base = dt.datetime(2025, 3, 4, 10, 5)
    later = base + dt.timedelta(hours=1)
    ten = dt.timedelta(minutes=10)
    rows = [
        trip(tpep_pickup_datetime=base, tpep_dropoff_datetime=base + ten, fare_amount=10.0),
        trip(tpep_pickup_datetime=base, tpep_dropoff_datetime=base + ten, fare_amount=20.0, VendorID=2),
        trip(tpep_pickup_datetime=later, tpep_dropoff_datetime=later + ten, fare_amount=float("nan")),
    ]
    clean = quality.clean_trips(trips_df(spark, rows), cap=100.0)
    out = panel.hourly_panel(clean).orderBy("pickup_hour").collect()
    assert [r["pickup_count"] for r in out] == [2, 1]
    assert out[0]["avg_fare"] == 15.0
    assert out[1]["avg_fare"] != out[1]["avg_fare"]


def test_history_of_few_rows_takes_few_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        rows = [(zone, H0 + dt.timedelta(hours=h), h + 1) for zone in (1, 2) for h in range(3)]
        out = panel.add_lags(panel.by_zone(panel_df(spark, rows))).cache()
        assert sorted((r["PULocationID"], r["lag_1h"] or 0) for r in out.collect()) == [(1, 0), (1, 1), (1, 2), (2, 0), (2, 1), (2, 2)]
        assert out.rdd.getNumPartitions() == 1
        out.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [panel.tasks_for(n) for n in (0, panel.TASK_ROWS, panel.TASK_ROWS + 1)] == [1, 1, 2]


def test_one_pass_over_clean_trips_stores_no_table(spark, tmp_dir):
    trips_df(spark, [trip(), trip(), trip(fare_amount=-1.0)]).write.parquet(table_path(tmp_dir, TRIPS_TABLE))
    assert [(r["LocationID"], r["pickups"], r["dropoffs"]) for r in zone_taxi_balance(spark, tmp_dir).orderBy("LocationID").collect()] == [(5, 1, 0), (6, 0, 1)]
    run = batch_run(spark, tmp_dir)
    assert not path_exists(spark, run.clean_table_path)
    run.write_clean_table()
    assert run.clean_once().inputFiles()[0].startswith(f"file://{run.clean_table_path}")
