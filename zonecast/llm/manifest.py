"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Every group of rows has a tree over its rows' digests; the groups' roots are the leaves of a last
tree. Trees are built in aligned segments, each by a task of its own that appends its nodes to a
log in the order in which they are complete. A node's place in the log follows from the sizes of
the subtrees before it, so a proof reads its siblings straight from there.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.llm.storage import stored

#: A segment of the log covers up to two to the power of this many nodes.
SEGMENT_LEVELS = 10
#: Hexadecimal digits of a digest.
WIDTH = 64

PROOF = "array<struct<left: boolean, digest: string>>"
_ADDED = ("place", "proof", "subroot", "root")


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row in hexadecimal: each value as its length in bytes, a colon and its text; null as "-"."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]).cast("binary"), 256)


def _joined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def append_nodes(leaves: list[str], height: int) -> list[str]:
    """The nodes of a tree in the order in which they are complete; the root comes last.

    Two neighbours make a node of the next level; the last node of a level may stand alone.
    """
    log, waiting = [], [""] * (height + 1)
    for i, node in enumerate(leaves):
        log.append(node)
        level = 0
        while i >> level & 1:
            node = _joined(waiting[level], node)
            log.append(node)
            level += 1
        waiting[level] = node
    edge = None
    for level in range(height):
        complete = [waiting[level]] if len(leaves) >> level & 1 else []
        if complete or edge:
            edge = _joined(*complete, *([edge] if edge else []))
            log.append(edge)
    return log


def node_position(level: int, index: int, n_leaves: int) -> int:
    """Where the log of a tree has the node that is number index of its level.

    The leaves before it carry 2 * before - bit_count(before) complete nodes; then comes its own
    subtree, of which it is the last.
    """
    before = index << level
    own = min(1 << level, n_leaves - before)
    size = 2 * own - 1 if own == 1 << level else sum(-(-own >> j) for j in range(level + 1))
    return 2 * before - before.bit_count() + size - 1


def siblings(log: str, place: int, n_leaves: int, height: int) -> list[dict]:
    """The sibling of a leaf and of each node above it but the root; a digest of None where there is none."""
    out = []
    for level in range(height):
        index = place >> level
        other = index ^ 1
        there = other << level < n_leaves
        at = node_position(level, other, n_leaves) * WIDTH if there else 0
        out.append({"left": bool(index & 1), "digest": log[at : at + WIDTH] if there else None})
    return out


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""

    def up(node: Column, other: Column) -> Column:
        digest = other["digest"]
        both = F.when(digest.isNull(), node).when(other["left"], F.concat(digest, node)).otherwise(F.concat(node, digest))
        return F.sha2(both.cast("binary"), 256)

    return F.aggregate(proof, leaf, up)


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Rows with _place, their number within _tree in the given order from 0, and _n, the rows of that tree.

    Rows are dealt out by ranges of tree and order, so that a large tree is shared by many tasks.
    """
    by = ["_tree", *order, "_digest"]
    dealt = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    dealt = stored(dealt.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "manifest-rows")
    sizes = dealt.groupBy("_tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    tree = Window.partitionBy("_tree")
    before = F.coalesce(F.sum("_size").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("_tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_size").over(tree).alias("_n"))
    return dealt.join(sizes, ["_tree", "_part"]).withColumn("_place", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _grow(nodes: DataFrame, levels: int) -> list[tuple[DataFrame, DataFrame]]:
    """Build trees in tiers of segments: (nodes, segments) from the leaves up, until each tree has one segment."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("_place")
        n, first = table["_n"][0].as_py(), table["_place"][0].as_py()
        height = min(levels, (n - 1).bit_length())
        log = append_nodes(table["_digest"].to_pylist(), height)
        return pa.table({
            "_tree": table["_tree"][:1], "_segment": pa.array([first >> levels]), "_segments": pa.array([-(-n >> levels)]),
            "_leaves": pa.array([len(table)]), "_height": pa.array([height]), "_log": pa.array(["".join(log)]), "_top": pa.array([log[-1]]),
        })

    schema = "_tree string, _segment bigint, _segments bigint, _leaves bigint, _height bigint, _log string, _top string"
    tiers = []
    while True:
        own = nodes.select("_tree", "_place", "_n", "_digest", F.shiftright("_place", levels).alias("_segment"))
        segments = stored(own.groupBy("_tree", "_segment").applyInArrow(build, schema), "manifest-log")
        tiers.append((nodes, segments))
        if (segments.agg(F.max("_segments")).first()[0] or 0) <= 1:
            return tiers
        nodes = segments.select("_tree", F.col("_segment").alias("_place"), F.col("_segments").alias("_n"), F.col("_top").alias("_digest"))


def _prove(tiers: list[tuple[DataFrame, DataFrame]], above: DataFrame, levels: int) -> DataFrame:
    """The leaves of the trees with _proof and _roots; above has _tree and the proof and roots of each tree's own root."""
    (_, top), rest = tiers[-1], tiers[:-1]
    own = F.array(F.col("_top"))
    paths = top.join(above, "_tree").withColumn("_roots", F.concat(own, "_roots"))
    for nodes, segments in [tiers[-1], *reversed(rest)]:
        if segments is not top:
            paths = segments.join(paths.select("_tree", F.col("_place").alias("_segment"), "_proof", "_roots"), ["_tree", "_segment"])
        kind = T._parse_datatype_string(f"_proof {PROOF}, _roots array<string>")

        def extract(leaves: pa.Table, segment: pa.Table) -> pa.Table:
            (s,) = segment.to_pylist()
            inside = (1 << levels) - 1
            proofs = [siblings(s["_log"], p & inside, s["_leaves"], s["_height"]) + s["_proof"] for p in leaves["_place"].to_pylist()]
            steps = pa.list_(pa.struct([("left", pa.bool_()), ("digest", pa.string())]))
            leaves = leaves.drop_columns(["_segment"]).append_column("_proof", pa.array(proofs, steps))
            return leaves.append_column("_roots", pa.array([s["_roots"]] * len(leaves), pa.list_(pa.string())))

        dealt = nodes.withColumn("_segment", F.shiftright("_place", levels)).groupBy("_tree", "_segment")
        logs = paths.select("_tree", "_segment", "_leaves", "_height", "_log", "_proof", "_roots").groupBy("_tree", "_segment")
        paths = dealt.cogroup(logs).applyInArrow(extract, T.StructType([*nodes.schema.fields, *kind.fields]))
    return paths


def append_manifest(rows: DataFrame, *, group: str, order: list[str], digest: str, levels: int = SEGMENT_LEVELS) -> DataFrame:
    """Add to each row its place in its group's tree, its proof, the group's root and the root of all.

    Leaves are the rows' digests in the given order, nulls first, equal ones by digest; groups go by
    the bytes of their name, null first, as a group of its own. Every repeated row is a leaf. The
    proof lists the siblings from the leaf up to the root, with a null digest where a node stands
    alone. An empty table gives an empty result. Columns with the added names are replaced.
    """
    spark = rows.sparkSession
    kept = rows.drop(*_ADDED)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # The rows' own columns travel in one, whatever their names are.
    own = F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in kept.columns]).alias("_kept")
    leaves = kept.select(tree.alias("_tree"), F.col(digest).alias("_digest"), own)
    groups = _grow(_placed(leaves, [F.col("_kept")[c] for c in order]), levels)
    tops = groups[-1][1].select(F.lit("").alias("_tree"), F.col("_tree").alias("_name"), F.col("_top").alias("_digest"))
    last = _grow(_placed(tops, [F.col("_name")]), levels)
    start = spark.createDataFrame([("", [], [])], f"_tree string, _proof {PROOF}, _roots array<string>")
    above = stored(_prove(last, start, levels).select(F.col("_name").alias("_tree"), "_proof", "_roots"), "manifest-roots")
    proved = _prove(groups, above, levels)
    return proved.select("_kept.*", F.col("_place").alias("place"), F.col("_proof").alias("proof"), F.col("_roots")[0].alias("subroot"), F.col("_roots")[1].alias("root"))
