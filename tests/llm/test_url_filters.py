"""Urls against a plain reading of the rules, and cascades against the lists they encode."""

import re

import numpy as np
from pyspark.sql import functions as F

from zonecast.llm import url_filters as uf

RULES = [uf.PathRule("allow", "org"), uf.PathRule("block", "a.org", "/x/"), uf.PathRule("allow", "a.org", "/x/y"), uf.PathRule("block", "com", "/de/")]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path


def test_hosts_paths_and_rules(spark):
    urls = [
        None, "", "a.org/x/", "http://A.org/x/1?q#f", "https://b.a.org/x/y/z", "http://xa.org/x/", "http://org", "http://org/", "x://É.COM/de/?a://b/c",
        "http://a.com?x=http://b.org/", "http://a.com#/de/", "://a.org/", "http:///x/", "http://u:p@a.org:80/x/", "http://a.com/de", "a\nb://c.org/\n/d?", "http://a://b/", "http://a\0b.org/x/\0", "\0://a.org/x/",
    ]
    frame = spark.createDataFrame(list(enumerate(urls)), "i int, url string")
    host, path = uf.host_and_path(F.col("url"))
    rows = frame.select("i", host.alias("host"), path.alias("path")).withColumn("rule", uf.longest_rule(F.col("host"), F.col("path"), RULES)["rule"])
    assert {r.i: (r.host, r.path, r.rule) for r in rows.collect()} == {i: plain(u) for i, u in enumerate(urls)}


def test_cascade_is_exact_and_small():
    rng = np.random.default_rng(6)
    keys = rng.integers(0, 2**63, (100_000, 2)).astype(np.uint64)
    for n in (0, 1, 1000, 50_000, 100_000):
        levels = uf.build_cascade(keys[:n], keys[n:])
        assert np.array_equal(uf.in_cascade(levels, keys), np.arange(len(keys)) < n)
        assert sum(map(len, levels)) <= 2 * n + 500


def test_listed_keys_in_shards_and_pieces(spark, monkeypatch):
    monkeypatch.setattr(uf, "SHARD_KEYS", 100)
    monkeypatch.setattr(uf, "PIECE_BYTES", 50)
    pages = spark.range(3000).select((F.col("id") % 1000).cast("string").alias("host"), F.lit(1).alias("listed")).union(spark.sql("select null, 1"))
    keys = uf.fit_listed_keys(pages, pages.where("host like '%7'"), "host")
    assert len(keys.pieces) > 1
    rows = uf.mark_listed(pages, keys, "host").collect()
    assert len(rows) == 3001 and all(r.listed == str(r.host).endswith("7") for r in rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "host string")
    assert uf.mark_listed(none, uf.fit_listed_keys(none, none, "host"), "host").count() == 0
