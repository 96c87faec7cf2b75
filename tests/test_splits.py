import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import panel_df
from zonecast.operators import splits

H0 = dt.datetime(2024, 1, 1, 0)


def _features(spark, hours):
    return panel_df(spark, [(1, H0 + dt.timedelta(hours=h), 1) for h in hours])


def _counts(df):
    got = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    return tuple(got.get(s, 0) for s in ("train", "validation", "test"))


def test_quantile_and_span_splits(spark):
    feats = _features(spark, list(range(9)) + [100])
    labelled, (c1, c2, n) = splits.split_by_row_quantile(feats)
    assert n == 10
    assert _counts(labelled) == (6, 2, 2)
    cut = splits.cut_frame(spark, c1, c2, n).first()
    assert cut["cut_1"] == H0 + dt.timedelta(hours=6)
    assert cut["cut_2"] == H0 + dt.timedelta(hours=8)
    assert _counts(splits.split_by_time_span(feats)) == (9, 0, 1)


def test_rows_of_one_hour_share_a_split(spark):
    rows = [(z, H0 + dt.timedelta(hours=h), 1) for h in range(10) for z in (1, 2, 3)]
    labelled, _ = splits.split_by_row_quantile(panel_df(spark, rows))
    per_hour = labelled.groupBy("pickup_hour").agg(F.count_distinct("split").alias("k"))
    assert per_hour.where("k > 1").count() == 0


def test_empty_validation_fails(spark):
    feats = _features(spark, [0, 0, 0, 1])
    with pytest.raises(splits.EmptySplit):
        splits.split_by_row_quantile(feats.dropDuplicates(["pickup_hour"]).union(feats.limit(0)))


def test_split_row_counts_always_three_rows(spark):
    feats = _features(spark, list(range(9)) + [100])
    labelled = splits.split_by_time_span(feats)
    out = {r["split"]: (r["rows"], r["zones"]) for r in splits.split_row_counts(spark, labelled).collect()}
    assert out == {"train": (9, 1), "validation": (0, 0), "test": (1, 1)}


def test_trailing_day_is_inclusive(spark):
    feats = _features(spark, range(48))
    assert splits.trailing_day(feats).count() == 25
