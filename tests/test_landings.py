"""Jobs that follow landed files, against a rebuild from all files at once."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import BASE, trip, trips_df
from zonecast.functions.quantiles import exact_quantiles
from zonecast.operators import panel, quality
from zonecast.plans import landings
from zonecast.sources.incremental import add_new_trips, read_trip_store


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_a_second_load_adds_nothing_and_other_dates_keep_their_files(spark, tmp_dir):
    path = f"{tmp_dir}/store"
    later = {"tpep_pickup_datetime": BASE + dt.timedelta(days=1), "tpep_dropoff_datetime": None}
    first = trips_df(spark, [trip(), trip(), trip(trip_distance=float("nan")), trip(**later), trip(tpep_pickup_datetime=None)])
    assert add_new_trips(first, path).count() == 4
    before = _files(path)
    assert add_new_trips(first, path).count() == 0 and _files(path) == before
    assert add_new_trips(trips_df(spark, [trip(), trip(**later), trip(fare_amount=None, **later)]), path).count() == 1
    added = set(_files(path)) - set(before)
    assert all(before[f] == t for f, t in _files(path).items() if f in before)
    assert added and all("pickup_date=2025-03-05" in f for f in added)
    assert read_trip_store(spark, path).count() == 5
    assert read_trip_store(spark, path, [None]).count() == 1


def _months(spark):
    """Made-up trips of two zones in three files; the later files bring late trips too."""
    draw = random.Random(5)
    files = []
    for i in range(3):
        hours = [i * 150 + draw.randrange(150) for _ in range(220)] + [draw.randrange(i * 150 + 1) for _ in range(6)]
        rows = [trip(PULocationID=draw.choice([7, 7, None]), tpep_pickup_datetime=BASE + dt.timedelta(hours=h), tpep_dropoff_datetime=BASE + dt.timedelta(hours=h, minutes=9 + k % 5)) for k, h in enumerate(hours)]
        files.append(trips_df(spark, rows))
    return files


def test_refreshed_features_equal_a_rebuild(spark, tmp_dir):
    files, store = _months(spark), landings.FeatureStore(spark, tmp_dir)
    so_far, old = files[0].limit(0), set()
    for rows in [*files, files[1]]:
        so_far = so_far.union(rows)
        add_new_trips(rows, f"{tmp_dir}/trips")
        stored = read_trip_store(spark, f"{tmp_dir}/trips", landings.touched_dates(rows))
        n_panel, n_features = store.refresh(quality.clean_distinct_trips(stored, 100.0))
        built = panel.hourly_panel(quality.clean_trips(so_far, 100.0))
        features = panel.drop_warmup(panel.add_rolling_mean(panel.add_lags(panel.add_calendar(built))))
        for got, want in ((store.read_panel, built), (store.read_features, features)):
            want = {str(r) for r in want.select(sorted(want.columns)).collect()}
            have = [str(r) for r in got().select(sorted(got().columns)).collect()]
            assert len(have) == len(want) and set(have) == want
        history = {tuple(r) for r in features.select("PULocationID", "pickup_hour", "pickup_count", *panel.SPEC.history_cols).collect()}
        assert n_features == len(history - old)
        old = history
    assert (n_panel, n_features) == (0, 0) and len(old) > 50




@pytest.mark.parametrize("nans", [0, 30])
def test_caps_from_summaries_are_within_their_bound(spark, tmp_dir, nans):
    draw = random.Random(nans)
    rows = [(draw.choice("abc"), draw.choice([None, *[round(draw.expovariate(0.2), 2)] * 30])) for _ in range(5_000)] + [("b", float("nan"))] * nans + [("d", None)]
    trips = spark.createDataFrame(rows, "source_file string, trip_distance double")
    for some in ("a", "b", "abcd"):
        landings.sketch_new_files(trips.where(F.col("source_file").isin(*some)), f"{tmp_dir}/sketches")
    found = {r["source_file"]: r for r in landings.caps_by_file(spark, f"{tmp_dir}/sketches").collect()}
    assert sorted(found) == list("abcd") and found["d"]["file_cap"] is None

    def within(cap, values):
        ranked = sorted(values, key=lambda v: (v != v, v))
        places = [i + 1 for i, v in enumerate(ranked) if v == cap or (v != v and cap != cap)]
        return any(abs(p - 0.995 * len(ranked)) <= 0.01 * len(ranked) for p in places)

    for name, row in found.items():
        both = [v for f, v in rows if f <= name and v is not None]
        assert row["total_values"] == len(both) and within(row["distance_cap"], both)
        own = [v for f, v in rows if f == name and v is not None]
        assert not own or within(row["file_cap"], own)


def test_last_cap_is_near_the_exact_one(spark):
    folder = f"{data_dir()}/sf0.001"
    trips = spark.read.parquet(f"{folder}/trip_records.parquet").select("trip_distance")
    (low, high), n = exact_quantiles(trips, "trip_distance", [0.985, 1.0])
    last = max(landings.running_distance_cap(spark, folder).collect(), key=lambda r: r["source_file"])
    assert last["total_values"] == n and low <= last["distance_cap"]
