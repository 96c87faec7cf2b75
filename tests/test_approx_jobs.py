"""Sketch-based jobs on the smallest given tables, checked against their rank bounds."""

import math

from conftest import data_dir
from zonecast.plans import batch


def _ranks(values, v):
    same = (lambda x: math.isnan(x)) if isinstance(v, float) and math.isnan(v) else (lambda x: x == v)
    return [i + 1 for i, x in enumerate(values) if same(x)]


def test_distance_cap_approx_within_rank_bound(spark):
    folder = f"{data_dir()}/sf0.001"
    vals = [r[0] for r in batch.conform_schema(spark, folder).select("trip_distance").collect() if r[0] is not None]
    vals.sort(key=lambda x: (math.isnan(x), x))
    row = batch.distance_cap_approx(spark, folder).first()
    assert row["n"] == len(vals)
    ranks = _ranks(vals, row["distance_cap"])
    assert ranks and min(abs(r - 0.995 * len(vals)) for r in ranks) <= 0.01 * len(vals)


def test_split_cut_points_approx_within_rank_bound(spark):
    folder = f"{data_dir()}/sf0.001"
    hours = sorted(r[0] for r in batch.demand_feature_table(spark, folder).select("pickup_hour").collect())
    row = batch.split_cut_points_approx(spark, folder).first()
    assert row["n"] == len(hours)
    n = len(hours)
    for cut, q in ((row["cut_1"], 0.70), (row["cut_2"], 0.85)):
        ranks = _ranks(hours, cut)
        # With 0.001 * n below 1 the band around q * n may hold no whole rank at all; the
        # nearest rank ceil(q * n) is then the only sensible answer.
        bound = 0.001 * n if 0.001 * n >= 1 else math.ceil(q * n) - q * n
        assert ranks and min(abs(r - q * n) for r in ranks) <= bound + 1e-9
