"""Benchmark matches against a search that compares every window with every position."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import pyarrow as pa

from zonecast.llm import decontamination
from zonecast.llm.textblocks import blocks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def brute_force(text, items, window=10):
    words, hit, names = _words(text), set(), set()
    for name, item in items:
        own = _words(item)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit |= set(range(j, j + size))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


# Few distinct words, so that made-up texts and items often share passages.
sentence = st.lists(st.sampled_from(["a", "B", "é", "c.", "-", "d\n", "e"]), max_size=40).map(" ".join)


@settings(max_examples=200, deadline=None)
@given(st.lists(sentence | st.none(), max_size=6), st.lists(sentence | st.none(), max_size=4), st.integers(1, 5))
def test_matches_equal_brute_force(texts, item_texts, window):
    items = list(enumerate(item_texts))
    index = decontamination.index_items(items, window)
    for block in blocks(pa.array(texts, pa.string())):
        first, hit, doc, item = decontamination._matches(block, index)
        for i in range(len(block)):
            names = sorted(index.items[k] for k in item[doc == i])
            found = (first[i + 1] - first[i], hit[first[i] : first[i + 1]].sum(), names)
            assert found == brute_force(texts[block.first + i], items, window)


def test_odd_rows(spark):
    passage = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, f"Zero {passage.upper()}, eleven " * 2, None), (3, passage[4:], "x"), (4, "... --", "x"), (5, "short item", "x")],
        "doc_id long, text string, n_hit string",
    )
    items = [(7, f"{passage} eleven"), (7, passage), (10, passage), (8, None), (9, "?"), (None, "Short, item")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = sorted(decontamination.find_contamination(documents, benchmark).collect(), key=lambda r: (r.doc_id, -r.n_words))
    assert [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows] == [
        (1, 0, 0, []), (2, 0, 0, []), (3, 24, 22, ["10", "7"]), (3, 9, 0, []), (4, 0, 0, []), (5, 2, 2, ["None"]),
    ]
    assert [tuple(s) for s in rows[2].spans] == [(1, 11), (13, 23)]


def test_items_in_several_rounds(spark, monkeypatch):
    passage = [f"w{i}" for i in range(40)]
    documents = spark.createDataFrame([(1, " ".join(passage))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(passage[i : i + 12])) for i in range(0, 28, 4)], "item_id long, text string")
    whole = decontamination.find_contamination(documents, benchmark).first()
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 100)
    assert decontamination.find_contamination(documents, benchmark).first() == whole
    assert whole.n_hit == 36 and len(whole["items"]) == 7


@pytest.mark.parametrize("empty", ["documents", "benchmark"])
def test_empty_tables(spark, empty):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string").where(f"'{empty}' != 'documents'")
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string").where(f"'{empty}' != 'benchmark'")
    assert [r.n_hit for r in decontamination.find_contamination(documents, benchmark).collect()] == [0] * (empty == "benchmark")
