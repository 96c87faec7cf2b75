"""Text statistics against a plain count, and the outlier rule on planted groups."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonecast.llm import quality
from zonecast.llm.textblocks import blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "é#", "Bc", "\n", " ", "\x0b", "\x85", "|"]), max_size=40).map(" ".join) | st.text() | st.none(), max_size=6))
def test_statistics_equal_plain_counts(texts):
    for block in blocks(pa.array(texts, pa.string())):
        found = quality._block_statistics(block)
        for i in range(len(block)):
            assert tuple(found[s][i] for s in quality.STATISTICS) == plain_counts(texts[block.first + i])


def tightest_rows(rows):
    """The rows that the robust fit rests on, found for one group in memory."""
    scale, keep = np.array(list(quality.FEATURES.values())), int(np.ceil(quality.KEPT_SHARE * len(rows)))
    middle = np.sort(rows, axis=0)[(len(rows) - 1) // 2]
    off = np.abs(rows - middle)
    distance = ((off / (np.sort(off, axis=0)[(len(rows) - 1) // 2] + 0.1 * scale)) ** 2).sum(axis=1)
    for _ in range(quality.STEPS):
        chosen = rows[distance <= np.sort(distance)[keep - 1]]
        off = rows - chosen.mean(axis=0)
        distance = (off @ np.linalg.inv(np.cov(chosen.T, bias=True) + np.diag(1e-4 * scale**2)) * off).sum(axis=1)
    return chosen


def test_fit_equals_one_in_memory_whatever_the_size(spark):
    """Made-up groups, a fifth of each far off; one has no name."""
    rng, scale = np.random.default_rng(1), np.array(list(quality.FEATURES.values()))
    groups = {"a": 40, None: 1_000, "b": 5_001}
    rows = {}
    for name, n in groups.items():
        rows[name] = rng.normal(size=(n, 5)) * scale
        rows[name][: n // 5] += 8
    frame = spark.createDataFrame([(name, x.tolist()) for name, own in rows.items() for x in own], "g string, _x array<double>")
    found = {r["g"]: r for r in quality._estimates(frame, ["g"]).collect()}
    assert found.keys() == groups.keys()
    for name, own in rows.items():
        best = tightest_rows(own)
        assert len(best) < 0.8 * len(own) and best.max() < 7
        assert np.allclose(found[name]["_centre"], best.mean(axis=0), atol=1e-6)
        weight = len(best) / (len(best) + quality.PRIOR_ROWS)
        spread = weight * 2 * np.cov(best.T, bias=True) + (1 - weight + 0.15) * np.diag(scale**2)
        assert np.allclose(np.reshape(found[name]["_inverse"], (5, 5)) @ spread, np.eye(5), atol=1e-6)


def _statistics(spark, rows):
    names = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, kept string"
    return spark.createDataFrame(rows, names)


def test_outliers_go_and_small_or_unnamed_groups_stay(spark):
    rng = np.random.default_rng(2)
    clean = [(i, "en", "a", int(n), int(n * 5.2), int(n % 3), 0, 0, "x") for i, n in enumerate(rng.lognormal(6, 0.6, 500) + 50)]
    junk = [(1000 + i, "en", "a", 400, 2000, 1500, 30, 100, "x") for i in range(20)]
    other = [(2000, None, None, 300, 1500, 2, 0, 0, "x"), (2001, "de", "b", 10, 50, 0, 0, 0, "x"), (2002, "de", "b", 0, 0, 0, 0, 0, None)]
    out = {r.doc_id: r for r in quality.judge_quality(_statistics(spark, clean + junk + other)).collect()}
    assert all(out[i].kept for i in range(500)) and not any(out[1000 + i].kept for i in range(20))
    assert out[2000].kept and out[2001].base_failed and not out[2001].kept and not out[2002].kept


def test_labelled_junk_goes_and_clean_texts_stay(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    judged = quality.judge_quality(quality.text_statistics(documents)).where("not base_failed").join(labels, "doc_id")
    kept = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert kept.keys() == {(0, False), (1, True)}


def test_odd_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, None, 3), (1, "a b", None)], "doc_id long, text string, n_words int")
    assert quality.text_statistics(documents.withColumn("a`.b", F.lit(1))).columns[:2] == ["doc_id", "a`.b"]
    rows = quality.text_statistics(documents).orderBy("n_words").collect()
    assert [(r.doc_id, r.n_words) for r in rows] == [(1, 0), (1, 2)]
    none = quality.text_statistics(documents.withColumns({"lang": F.lit("x"), "source": F.lit("y")}).where("false"))
    assert quality.judge_quality(none).count() == 0
