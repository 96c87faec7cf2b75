"""Near-duplicate components against a comparison of all pairs."""

import re

import numpy as np
import pytest

from zonecast.llm import components, gram_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(rows, percent=85):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                label[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[root(i)] = min(key, least.get(root(i), key))
    return sorted((key, len(sets[i]), least[root(i)]) for i, (key, _) in enumerate(rows))


def _copies(rng, n):
    """Made-up texts in families of copies that differ in a few words, some near the threshold."""
    vocabulary = np.array([f"w{i}" for i in range(300)])
    passage = " ".join(rng.choice(vocabulary, 12))
    rows = []
    while len(rows) < n:
        base = rng.choice(vocabulary, rng.integers(1, 150))
        for _ in range(rng.integers(1, 12)):
            words = base.copy()
            changed = rng.random(len(words)) < rng.choice([0, 0.01, 0.02, 0.04])
            words[changed] = rng.choice(vocabulary, changed.sum())
            text = " ".join(words[rng.integers(0, 3) :])
            rows.append((int(rng.integers(0, 10**6)), text.upper() if rng.random() < 0.2 else f"{text} {passage}" if rng.random() < 0.2 else text))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_equal_all_pairs(spark, seed):
    rows = _copies(np.random.default_rng(seed), 300) + [(-1, None), (-2, ""), (-3, " \n"), (-4, "a b"), (-5, "A  b"), (-5, "a b"), (-6, "a"), (-7, "a b c d")]
    out = gram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(tuple(r) for r in out.collect()) == smallest_reachable(rows)


def test_empty_table_and_clashing_columns(spark):
    documents = spark.createDataFrame([(1, "x", "a b c d e"), (2, "y", "a b c d e")], "doc_id long, set_id string, text string")
    assert sorted(tuple(r) for r in gram_join.near_duplicates(documents).collect()) == [(1, 2, 1), (2, 2, 1)]
    assert gram_join.near_duplicates(documents.where("false")).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(1000, i) for i in range(900, 950)] + [(7, 7)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 900 for i in [*range(900, 950), 1000]}
