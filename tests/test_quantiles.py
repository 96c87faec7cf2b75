import math

import numpy as np
import pytest

from zonecast.functions import quantiles


def _brute(values, q):
    vals = sorted((v for v in values if v is not None), key=lambda v: (math.isnan(v), v))
    r = quantiles.nearest_rank(q, len(vals))
    return vals[r - 1], len(vals)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    vals = list(np.round(rng.lognormal(1.0, 1.5, 3000), 2))
    vals += [float("nan")] * 7 + [None] * 5 + [0.0] * 40 + [1e6, -3.0]
    vals = [None if v is None else float(v) for v in vals]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    for q in (0.0001, 0.5, 0.7, 0.995, 1.0):
        got, n = quantiles.exact_quantiles(df, "x", [q])
        exp, m = _brute(vals, q)
        assert n == m
        assert (got[0] == exp) or (math.isnan(got[0]) and math.isnan(exp))


def test_exact_on_heavy_ties_and_longs(spark):
    vals = [7] * 5000 + [3] * 10 + [9] * 2
    df = spark.createDataFrame([(v,) for v in vals], "x long")
    got, n = quantiles.exact_quantiles(df, "x", [0.001, 0.5, 0.9999, 1.0])
    assert n == 5012
    assert got == [3, 7, 9, 9]


def test_exact_with_infinities_and_no_values(spark):
    inf = math.inf
    vals = [float(v) for v in range(30_000)] + [inf, inf, -inf, 1.7e308, -1.7e308, 5e-324]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    n = len(vals)
    got, m = quantiles.exact_quantiles(df, "x", [1 / n, 2 / n, 0.5, 0.995, (n - 2) / n, 1.0])
    assert m == n and got == [sorted(vals)[quantiles.nearest_rank(q, n) - 1] for q in (1 / n, 2 / n, 0.5, 0.995, (n - 2) / n, 1.0)]
    assert quantiles.exact_quantiles(df.where("x is null"), "x", [0.5]) == ([None], 0)
    assert quantiles.exact_quantiles(df.where("x = double('infinity')"), "x", [0.5]) == ([inf], 2)


def test_approx_within_rank_bound(spark):
    rng = np.random.default_rng(9)
    vals = [float(v) for v in rng.normal(0, 1, 20000)] + [float("nan")] * 30
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    finite = sorted(v for v in vals if not math.isnan(v))
    n = len(vals)
    for q, err in ((0.995, 0.01), (0.7, 0.001), (0.85, 0.001)):
        (got,), m = quantiles.approx_quantiles(df, "x", [q], err)
        assert m == n
        ranks = [i + 1 for i, v in enumerate(finite) if v == got]
        assert ranks and min(abs(r - q * n) for r in ranks) <= err * n
