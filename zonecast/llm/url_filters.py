"""URL filters: path rules for whole domains, and exact block lists as cascades of Bloom filters.

The first filter of a cascade holds the listed keys. The second holds the keys of the corpus
that the first wrongly lets through, the third the listed keys that the second wrongly takes
back, and so on, until nothing is wrong. As all keys of the corpus are known when it is
built, the cascade answers exactly for each of them, in about two bytes a listed key, and
pages are judged without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.batches import add_columns
from zonecast.llm.storage import stored
from zonecast.llm.textblocks import mix

ALLOW, BLOCK = "allow", "block"
SHARD_KEYS = 200_000
#: Most filter bytes that are sent to the executors as one piece.
PIECE_BYTES = 32 << 20


@dataclass(frozen=True)
class PathRule:
    """A verdict on the urls of a host and its subdomains whose path starts with path."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a url; both empty for a null or a url without ://."""
    after = F.regexp_extract(url, r"(?s)://(.*)", 1)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[PathRule]) -> Column:
    """The longest rule that fits, as a struct of rule (host and path) and verdict, or null.

    Of equally long ones, that with the longer host wins.
    """
    best = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        best = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(best)
    return best


def _bits(hashes: np.ndarray, level: int, size: int, functions: int) -> np.ndarray:
    """The bits (key x hash function) of keys in a filter of size bits."""
    one = mix(hashes[:, 0] + np.uint64(level))
    two = mix(hashes[:, 1] ^ np.uint64(level)) | np.uint64(1)
    return (one[:, None] + np.arange(functions, dtype=np.uint64) * two[:, None]) % np.uint64(size)


def _holds(bloom: np.ndarray, hashes: np.ndarray, level: int) -> np.ndarray:
    functions, bloom = int(bloom[0]), bloom[1:]
    at = _bits(hashes, level, len(bloom) * 8, functions)
    return ((bloom[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def build_cascade(listed: np.ndarray, others: np.ndarray) -> list[bytes]:
    """Filters that tell listed keys from all others; keys are rows of two 64-bit hashes.

    A filter lets through about as many wrong keys as it has right ones, or half of them. Its
    first byte is the number of its hash functions.
    """
    levels: list[bytes] = []
    inside, outside = listed, others
    while len(inside):
        if len(levels) > 200:
            raise ValueError("a listed key and another one have the same hashes")
        functions = max(1, int(np.ceil(np.log2(max(1, len(outside)) / len(inside)))))
        bits = np.zeros(-(-int(1.45 * functions * len(inside)) // 8) * 8 + 8, bool)
        bits[_bits(inside, len(levels), len(bits), functions).ravel()] = True
        bloom = np.append(np.uint8(functions), np.packbits(bits, bitorder="little"))
        inside, outside = outside[_holds(bloom, outside, len(levels))], inside
        levels.append(bloom.tobytes())
    return levels


def in_cascade(levels: list[bytes], hashes: np.ndarray) -> np.ndarray:
    """Which keys are listed: those that pass an odd number of filters before one turns them away."""
    passed, left = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
    for level, bloom in enumerate(levels):
        left = left[_holds(np.frombuffer(bloom, np.uint8), hashes[left], level)]
        passed[left] += 1
    return passed % 2 == 1


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("_one"), F.xxhash64(key, F.lit(1)).alias("_two")]


def _pairs(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([batch[c].to_numpy().view(np.uint64) for c in ("_one", "_two")], axis=1)


@dataclass
class ListedKeys:
    """A cascade for each of n shards of the keys, in pieces of bounded size."""

    shards: int
    pieces: list[Broadcast]


def fit_listed_keys(universe: DataFrame, listed: DataFrame, key: str) -> ListedKeys:
    """Encode which keys of the universe are listed. Repeated and null keys are no matter."""
    marked = universe.select(F.col(key).alias("_key")).distinct().join(listed.select(F.col(key).alias("_key")).distinct().withColumn("_listed", F.lit(True)), "_key", "left")
    keys = stored(marked.select(*_hashes(F.col("_key")), F.coalesce("_listed", F.lit(False)).alias("_listed")), "url-keys")
    shards = max(1, -(-keys.count() // SHARD_KEYS))

    def build(table: pa.Table) -> pa.Table:
        rows, inside = _pairs(table), table["_listed"].to_numpy()
        return pa.table({"shard": table["_shard"].slice(0, 1), "levels": pa.array([build_cascade(rows[inside], rows[~inside])], pa.list_(pa.binary()))})

    cascades = keys.withColumn("_shard", F.pmod("_one", F.lit(shards))).groupBy("_shard").applyInArrow(build, "shard bigint, levels array<binary>")
    cascades = stored(cascades, "url-cascades")
    size = cascades.agg(F.sum(F.aggregate("levels", F.lit(0).cast("bigint"), lambda n, b: n + F.octet_length(b)))).first()[0] or 0
    pieces = -(-size // PIECE_BYTES) or 1
    spark = universe.sparkSession
    return ListedKeys(
        shards, [spark.sparkContext.broadcast({r.shard: list(r.levels) for r in cascades.where(F.col("shard") % pieces == i).collect()}) for i in range(pieces)]
    )


def mark_listed(rows: DataFrame, keys: ListedKeys, key: str, name: str = "listed") -> DataFrame:
    """Add whether each row's key is listed; keys from outside the universe may be wrong."""
    kept = rows.drop(name)
    shards, pieces = keys.shards, keys.pieces

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _pairs(batch)
            shard = np.mod(hashes[:, 0].view(np.int64), shards)
            listed = np.zeros(len(hashes), bool)
            for piece in pieces:
                for s in np.intersect1d(shard, list(piece.value)).tolist():
                    own = np.flatnonzero(shard == s)
                    listed[own] = in_cascade(piece.value[s], hashes[own])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(listed)], [*batch.schema.names, name])

    return add_columns(kept.select("*", *_hashes(F.col(key))), look_up, f"`{name}` boolean").drop("_one", "_two")
