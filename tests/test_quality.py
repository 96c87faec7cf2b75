import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import BASE, trip, trips_df
from zonecast.config import TRIP_SCHEMA
from zonecast.operators import quality, reports


def test_fare_rule_keeps_only_positive(spark):
    df = trips_df(spark, [trip(fare_amount=v) for v in (0.01, 0.0, -5.0, None)])
    out = quality.keep_positive_fare_distance(df).select("fare_amount").collect()
    assert [r[0] for r in out] == [0.01]


def test_distance_cap_drops_not_clips(spark):
    df = trips_df(spark, [trip(trip_distance=v) for v in (10.0, 10.01, 0.0, None)])
    out = quality.keep_distance_at_most(quality.keep_positive_fare_distance(df), 10.0)
    assert [r[0] for r in out.select("trip_distance").collect()] == [10.0]


def test_nan_fare_passes_nan_distance_fails_cap(spark):
    df = trips_df(spark, [trip(fare_amount=float("nan")), trip(trip_distance=float("nan"))])
    step = quality.keep_positive_fare_distance(df)
    assert step.count() == 2
    assert quality.keep_distance_at_most(step, 100.0).count() == 1


def test_duration_bounds_inclusive(spark):
    secs = [-1, 0, 59, 60, 10_800, 10_801]
    rows = [trip(tpep_dropoff_datetime=BASE + dt.timedelta(seconds=s)) for s in secs]
    out = quality.clean_trips(trips_df(spark, rows), cap=100.0)
    got = sorted(r[0] for r in out.select("trip_duration_min").collect())
    assert got == [1.0, 180.0]


def test_year_range_inclusive(spark):
    rows = [
        trip(tpep_pickup_datetime=dt.datetime(y, 6, 1, 12), tpep_dropoff_datetime=dt.datetime(y, 6, 1, 12, 10))
        for y in (2008, 2009, 2030, 2031)
    ]
    out = quality.clean_trips(trips_df(spark, rows), cap=100.0)
    assert sorted(r[0].year for r in out.select("tpep_pickup_datetime").collect()) == [2009, 2030]


def test_dedup_happens_before_imputation(spark):
    rows = [trip(passenger_count=None), trip(passenger_count=1.0), trip(passenger_count=1.0)]
    out = quality.clean_trips(trips_df(spark, rows), cap=100.0)
    assert [r[0] for r in out.select("passenger_count").collect()] == [1.0, 1.0]


def test_dedup_treats_nan_and_null_as_equal_to_themselves(spark):
    rows = [trip(fare_amount=float("nan")), trip(fare_amount=float("nan")), trip(extra=None), trip(extra=None),
            trip(store_and_fwd_flag="n"), trip(store_and_fwd_flag=" N")]
    assert quality.dedup_trips(trips_df(spark, rows)).count() == 4


def test_audit_counts_and_percentages(spark):
    rows = [
        trip(passenger_count=None),
        trip(fare_amount=None),
        trip(fare_amount=float("nan")),
        trip(fare_amount=0.0, trip_distance=-1.0),
        trip(tpep_dropoff_datetime=BASE),
        trip(tpep_dropoff_datetime=None),
        trip(),
        trip(),
    ]
    out = {r["check"]: (r["count"], r["pct"]) for r in quality.quality_audit(trips_df(spark, rows)).collect()}
    assert out == {
        "null_passenger": (1, 12.5),
        "null_distance": (0, 0.0),
        "null_fare": (1, 12.5),
        "nonpositive_fare": (1, 12.5),
        "nonpositive_distance": (1, 12.5),
        "bad_timestamps": (1, 12.5),
    }


def test_exact_cap_uses_raw_rows_and_nan_on_top(spark):
    vals = [1.0] * 5 + [2.0] * 3 + [float("nan")] * 2 + [None]
    df = trips_df(spark, [trip(trip_distance=v) for v in vals])
    cap, n = quality.distance_cap_exact(df)
    assert n == 10
    # rank ceil(0.995 * 10) = 10 lies among the NaNs
    assert cap != cap
    cap2, _ = quality.distance_cap_exact(df.where(~F.isnan("trip_distance")))
    assert cap2 == 2.0


def test_funnel_matches_chain(spark):
    rows = [trip(), trip(), trip(fare_amount=0.0), trip(trip_distance=500.0), trip(tpep_dropoff_datetime=BASE),
            trip(tpep_pickup_datetime=dt.datetime(2031, 1, 1), tpep_dropoff_datetime=dt.datetime(2031, 1, 1, 0, 10)),
            trip(tpep_dropoff_datetime=BASE + dt.timedelta(seconds=30))]
    df = trips_df(spark, rows)
    f = quality.cleaning_funnel(spark, df, cap=100.0).orderBy("step_no").collect()
    assert [r["rows_left"] for r in f] == [7, 6, 5, 4, 3, 2, 1]
    assert [r["rows_removed"] for r in f] == [0, 1, 1, 1, 1, 1, 1]
    assert f[-1]["rows_left"] == quality.clean_trips(df, 100.0).count()


def test_rejected_trips_name_every_failed_rule(spark):
    late = BASE.replace(year=2035)
    rows = [
        ("b", trip()), ("b", trip(fare_amount=-1.0)), ("a", trip(fare_amount=-1.0)), ("b", trip(tpep_dropoff_datetime=None)),
        ("b", trip(tpep_pickup_datetime=None, passenger_count=None)), ("b", trip(trip_distance=float("nan"))), ("b", trip(trip_distance=None)),
        ("b", trip(tpep_pickup_datetime=late, tpep_dropoff_datetime=late)),
    ]
    raw = spark.createDataFrame([(*t, f) for f, t in rows], T.StructType([*TRIP_SCHEMA.fields, T.StructField("file", T.StringType())]))
    found = quality.rejected_trips(raw, 100.0, "file").collect()
    fare, cap, order, year, minutes = [s.step for s in quality.FUNNEL_STEPS[2:]]
    assert sorted((r["failed_rules"], r["first_file"]) for r in found) == sorted([
        ([fare], "a"), ([order, minutes], "b"), ([order, year, minutes], "b"), ([cap], "b"), ([fare, cap], "b"), ([order, year, minutes], "b"),
    ])
    assert [r["passenger_count"] for r in found if r["tpep_pickup_datetime"] is None] == [None]
    assert quality.rejected_trips(raw.limit(0), None, "file").count() == 0


def test_taxi_balance_follows_trips_over_midnight(spark):
    night = BASE.replace(hour=23, minute=50)
    rows = [
        trip(PULocationID=1, DOLocationID=2, tpep_pickup_datetime=night, tpep_dropoff_datetime=night + dt.timedelta(minutes=20)),
        trip(PULocationID=None, DOLocationID=None), trip(PULocationID=2, DOLocationID=1), trip(PULocationID=2, DOLocationID=1),
    ]
    found = {(r[0], r[1].day, r[1].hour): tuple(r)[2:] for r in reports.taxi_balance(quality.clean_distinct_trips(trips_df(spark, rows), 100.0)).collect()}
    assert found == {
        (1, 4, 10): (0, 2, 2, 2), (1, 4, 23): (1, 0, -1, 1), (2, 4, 10): (2, 0, -2, -2), (2, 5, 0): (0, 1, 1, 1), (None, 4, 10): (1, 1, 0, 0),
    }
