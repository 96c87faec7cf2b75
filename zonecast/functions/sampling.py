"""Repeatable random sampling driven by column hashes instead of task-local generators.

Spark's ``sample`` draws from a generator per task, so its result changes when the
input is partitioned differently.  Here every decision is a function of the row's
values, a copy number and the seed, so the same input gives the same sample on any
cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)

# Copies of one row are numbered in chunks of this many, so that a row repeated
# billions of times is spread over many tasks instead of one.
COPY_CHUNK = 100_000


def hash_uniform(*cols: Column, seed: int) -> Column:
    """A value in [0, 1) that is a fixed function of ``cols`` and ``seed``."""
    h = F.xxhash64(F.lit(seed).cast("long"), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def bernoulli_by_key(df: DataFrame, key_cols: list[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by the hash of its key."""
    if fraction >= 1.0:
        return df
    return df.where(hash_uniform(*[F.col(c) for c in key_cols], seed=seed) < F.lit(fraction))


def bernoulli_rows(df: DataFrame, fraction: float, seed: int, chunk: int = COPY_CHUNK) -> DataFrame:
    """Bernoulli sample of all rows, repeats drawn independently of each other.

    Identical rows are first counted (a partial-then-final aggregate, so a row with a
    huge number of copies collapses before the shuffle).  Copy i of a row is kept when
    the hash of (row, i, seed) falls below ``fraction``.  Copies are handled in chunks
    of ``chunk`` spread over tasks, and the kept copies are expanded back into rows.
    """
    cols = df.columns
    row_hash = "__row_hash"
    counted = _eligible(df, row_hash, fraction, seed).groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    counted = counted.withColumn(row_hash, F.xxhash64(*[F.col(c) for c in cols]))
    # Only rows with many copies are dealt out anew; the others stay where they are.
    many = counted.where(F.col("__copies") > chunk)
    chunked = _chunks(counted.where(F.col("__copies") <= chunk), chunk).union(_chunks(many, chunk).repartition(F.col(row_hash), F.col("__chunk")))
    first_copy = F.col("__chunk") * chunk
    kept = chunked.withColumn(
        "__kept",
        F.aggregate(
            F.sequence(F.lit(1).cast("long"), F.col("__chunk_n")),
            F.lit(0).cast("long"),
            lambda acc, i: acc
            + F.when(
                hash_uniform(F.col(row_hash), first_copy + i, seed=seed) < F.lit(fraction), 1
            ).otherwise(0).cast("long"),
        ),
    ).where(F.col("__kept") > 0)
    return kept.select(
        F.explode(F.array_repeat(F.struct(*[F.col(c) for c in cols]), F.col("__kept").cast("int"))).alias("__r")
    ).select("__r.*")


def _eligible(df: DataFrame, row_hash: str, fraction: float, seed: int) -> DataFrame:
    """All copies of the rows that the sample may hold: the first copy is kept, or there are more.

    Repeats are looked for by hash alone, so most of the other rows are never shuffled whole."""
    # As an exploded column the hash is computed once; otherwise Spark spells out each condition
    # on it over all columns, which takes minutes to plan for a wide table.
    hashed = df.withColumn(row_hash, F.explode(F.array(F.xxhash64(*[F.col(c) for c in df.columns]))))
    first_kept = hash_uniform(F.col(row_hash), F.lit(1).cast("long"), seed=seed) < F.lit(fraction)
    others = hashed.where(~first_kept)
    repeated = others.groupBy(row_hash).count().where("count > 1").select(row_hash)
    return hashed.where(first_kept).union(others.join(repeated, row_hash, "left_semi").select(hashed.columns))


def _chunks(counted: DataFrame, chunk: int) -> DataFrame:
    """A row for each ``chunk`` copies: which chunk it is, and its number of copies."""
    last = F.floor((F.col("__copies") - 1) / F.lit(chunk)).cast("long")
    out = counted.withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return out.withColumn("__chunk_n", F.least(F.lit(chunk).cast("long"), F.col("__copies") - F.col("__chunk") * chunk))


def random_ranks(df: DataFrame, key_cols: list[str], seed: int, buckets: int = 256) -> DataFrame:
    """Add ``rank``, a random order of the rows from 0 on, without sorting them in one task.

    The order goes by a hash of the key.  It is cut into buckets, each ranked on its own;
    a bucket's ranks go on from the sizes of those before it."""
    u = hash_uniform(*[F.col(c) for c in key_cols], seed=seed)
    dealt = df.withColumn("__u", u).withColumn("__bucket", F.floor(F.col("__u") * buckets).cast("int"))
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(F.col("__bucket").alias("__b")).count()
    sizes = sizes.select("__b", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    own = F.row_number().over(Window.partitionBy("__bucket").orderBy("__u", *key_cols)) - 1
    ranked = dealt.withColumn("__own", own).join(sizes, F.col("__bucket") == F.col("__b"))
    return ranked.withColumn("rank", F.col("__before") + F.col("__own")).drop("__u", "__bucket", "__b", "__before", "__own")


def fixed_size_by_key(df: DataFrame, key_cols: list[str], n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, each equally likely.

    Rows are ranked by the hash of their key and the first ``n`` are taken; Spark runs
    this as a per-task top-n followed by one bounded merge.
    """
    order = hash_uniform(*[F.col(c) for c in key_cols], seed=seed)
    return (
        df.withColumn("__u", order)
        .orderBy(F.col("__u"), *[F.col(c).asc_nulls_first() for c in key_cols])
        .limit(n)
        .drop("__u")
    )
