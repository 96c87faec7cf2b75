import hashlib
import zlib

import pytest

from tests.conftest import data_dir
from zonecast.llm import manifest, queries


def joined(*digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def path(levels, i):
    for level in levels[:-1]:
        yield i & 1, level[i ^ 1] if i ^ 1 < len(level) else None
        i >>= 1


def digest(*values):
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def manifest_by_hand(documents):
    """The rows of the manifest query, from whole levels held in memory."""
    groups = {}
    for row in documents:
        groups.setdefault(row[2], []).append((row[0], digest(*row), row))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda x: x[:2])
        trees.append(levels_of([x[1] for x in groups[name]]))
    last = levels_of([t[-1][0] for t in trees])
    for g, name in enumerate(names):
        for i, (key, leaf, row) in enumerate(groups[name]):
            proof = [*path(trees[g], i), *path(last, g)]
            node = leaf
            if zlib.crc32(str(key).encode()) % 7 == 0 and row[3] is not None:
                node = digest(*row[:3], row[3] + 1, row[4])
            for left, other in proof:
                node = joined(node) if other is None else joined(other, node) if left else joined(node, other)
            yield key, leaf, trees[g][-1][0], last[-1][0], joined(*[d for _, d in proof if d]), node, node == last[-1][0]


@pytest.mark.parametrize("levels", [2, 10])
def test_equals_trees_in_memory(spark, levels, monkeypatch):
    monkeypatch.setitem(manifest.append_manifest.__kwdefaults__, "levels", levels)
    folder = f"{data_dir()}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text")
    got = queries.document_manifest(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted(manifest_by_hand([tuple(r) for r in documents.collect()]))


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 13, 64, 100])
def test_positions_in_the_log(n):
    leaves = [digest(i) for i in range(n)]
    levels = levels_of(leaves)
    log = manifest.append_nodes(leaves, len(levels) - 1)
    assert len(log) == sum(map(len, levels)) and log[-1] == levels[-1][0]
    for level, nodes in enumerate(levels):
        assert [log[manifest.node_position(level, i, n)] for i in range(len(nodes))] == nodes


def test_odd_rows(spark):
    rows = [(None, None, "x"), (1, None, "x"), (1, None, "x"), (2, "é", None), (2, "", "long " * 100_000)]
    frame = spark.createDataFrame(rows, "id int, kind string, `a``b` string").selectExpr("*", "'old' AS proof")
    leaves = frame.withColumn("leaf", manifest.row_digest(*[frame[f"`{c.replace('`', '``')}`"] for c in ("id", "kind", "a`b")]))
    found = manifest.append_manifest(leaves, group="kind", order=["id"], digest="leaf")
    assert found.columns == ["id", "kind", "a`b", "leaf", "place", "proof", "subroot", "root"]
    checked = found.select("id", "kind", "place", "leaf", (manifest.fold(found["leaf"], found["proof"]) == found["root"]).alias("ok")).collect()
    assert len(checked) == 5 and all(r["ok"] for r in checked)
    assert sorted(r["place"] for r in checked if r["kind"] is None) == [0, 1, 2]
    assert {r["leaf"] for r in checked} == {digest(*r) for r in rows}
    assert manifest.append_manifest(leaves.limit(0), group="kind", order=["id"], digest="leaf").count() == 0
