import math

from pyspark.sql import functions as F

from zonecast.functions import sampling


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _plain(row):
    """The row as a tuple with NaN spelled out, so equal rows compare equal."""
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)


def _rows(spark, n, copies=1):
    data = [(i % 37, float(i % 11), f"r{i % 1000}") for i in range(n)] * copies
    return spark.createDataFrame(data, "zone int, v double, s string")


def test_bernoulli_repeatable_across_partitioning(spark):
    df = _rows(spark, 5000, copies=2)
    a = sampling.bernoulli_rows(df.repartition(3), 0.1, seed=42)
    b = sampling.bernoulli_rows(df.repartition(11, "s"), 0.1, seed=42)
    assert sorted(a.collect()) == sorted(b.collect())
    c = sampling.bernoulli_rows(df, 0.1, seed=43)
    assert sorted(a.collect()) != sorted(c.collect())


def test_bernoulli_size_and_subset(spark):
    df = _rows(spark, 20000)
    n, p = df.count(), 0.1
    s = sampling.bernoulli_rows(df, p, seed=42)
    k = s.count()
    assert abs(k - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    assert s.exceptAll(df).count() == 0


def test_repeats_are_drawn_independently(spark):
    # one row repeated many times: about p of its copies survive, not all or none
    df = spark.createDataFrame([(1, 1.0, "x")] * 4000, "zone int, v double, s string")
    k = sampling.bernoulli_rows(df, 0.25, seed=42, chunk=700).count()
    assert abs(k - 1000) <= 4 * math.sqrt(4000 * 0.25 * 0.75) + 1


def test_fixed_size_exact_and_repeatable(spark):
    df = spark.range(0, 12345).select(F.col("id").alias("k"), (F.col("id") % 7).alias("z"))
    a = sampling.fixed_size_by_key(df.repartition(4), ["k"], 5000, seed=42)
    b = sampling.fixed_size_by_key(df.repartition(9), ["k"], 5000, seed=42)
    assert a.count() == 5000
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    assert sampling.fixed_size_by_key(df.limit(10), ["k"], 5000, seed=42).count() == 10


def test_bernoulli_with_nulls_nan_and_repeats(spark):
    # odd rows: NULL key, NaN value, and a row repeated many times
    rows = [(None, float("nan"), None)] * 300 + [(1, None, "a")] * 300 + [(i, float(i), "b") for i in range(3000)]
    df = spark.createDataFrame(rows, "zone int, v double, s string")
    a = sampling.bernoulli_rows(df.repartition(2), 0.2, seed=7)
    b = sampling.bernoulli_rows(df.repartition(6), 0.2, seed=7)
    assert sorted(map(_plain, a.collect()), key=_key) == sorted(map(_plain, b.collect()), key=_key)
    nan_rows = a.where(F.isnan("v") & F.col("zone").isNull()).count()
    assert 0 < nan_rows < 300
    assert a.exceptAll(df).count() == 0


def test_only_rows_that_the_sample_may_hold_are_brought_together(spark):
    single = spark.range(20000).selectExpr("id", "cast(id AS double) AS v")
    twice = spark.range(500).selectExpr("-1 - id AS id", "if(id % 2 = 0, double('NaN'), null) AS v")
    held = sampling._eligible(single.union(twice).union(twice), "__h", 0.1, 42)
    assert held.where("id < 0").count() == 1000
    assert 1800 < held.where("id >= 0").count() < 2200
