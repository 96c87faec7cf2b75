import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from zonecast.llm import lexical_search, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_one_by_one(documents, items, top=50):
    """Every item against every document: (item, rank, key, score)."""
    counted = [(key, Counter(terms(text))) for key, text in documents]
    n_documents, n_words = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for t, n in held.items()}
    out = []
    for name in {n for n, _ in items}:
        asked = {t for n, text in items if n == name for t in terms(text)}
        scores = []
        for key, c in counted:
            length = 50 + (50 * sum(c.values()) * n_documents) // n_words if n_words else 0
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in asked if c[t])
            if score > 0:
                scores.append((-score, key is None, key))
        out += [(name, i + 1, key, -score) for i, (score, _, key) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:top])]
    return sorted(out, key=str)


def test_equals_a_search_item_by_item(spark):
    folder = f"{data_dir()}/sf0.001"
    documents, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    want = ranked_one_by_one([tuple(r) for r in documents.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert sorted((tuple(r) for r in queries.benchmark_search(spark, folder).collect()), key=str) == want


def test_odd_rows_ties_and_several_passes(spark, monkeypatch):
    documents = [(1, "red fox"), (2, "Red FOX"), (2, "Red FOX"), (None, "red fox"), (3, None), (4, ""), (5, "fox " * 50_000), (6, "été rouge"), (7, "blue")]
    items = [("a", "fox! red?"), ("b", None), ("c", "ROUGE"), ("c", "blue"), ("d", "unheard"), (None, "red"), ("e", "red fox été")]
    rows = spark.createDataFrame(documents, "doc_id int, text string").withColumn("score", F.lit("kept out"))
    asked = spark.createDataFrame(items, "item_id string, text string")
    monkeypatch.setattr(lexical_search, "HELD_ROWS", 1)
    for size in (1 << 20, 8):
        monkeypatch.setattr(lexical_search, "ITEM_BYTES", size)
        for top in (2, 50):
            found = lexical_search.rank_documents(rows, asked, top=top)
            assert sorted((tuple(r) for r in found.collect()), key=str) == ranked_one_by_one(documents, items, top)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    some = spark.createDataFrame([(1, "red")], "item_id int, text string")
    assert lexical_search.rank_documents(none, some).count() == 0
    assert lexical_search.rank_documents(some.withColumnRenamed("item_id", "doc_id"), some.limit(0)).count() == 0


def test_shared_terms_are_summed_once():
    everywhere, pair = np.arange(20, dtype=np.uint64), np.arange(30, 40, dtype=np.uint64)
    items = [(0, everywhere), (1, np.concatenate([everywhere, pair])), (2, np.concatenate([everywhere, pair])), (3, pair)]
    plan = lexical_search.share_sums(items)
    covers = [{i} for i in range(len(plan.terms))]
    for pairs in plan.levels:
        covers += [covers[a] | covers[b] for a, b in pairs]
    for i, (_, own) in enumerate(items):
        parts = [covers[p] for p in plan.parts[plan.first[i] : plan.first[i + 1]]]
        assert sorted(x for p in parts for x in p) == np.searchsorted(plan.terms, own).tolist()
    assert len(plan.parts) <= 20
