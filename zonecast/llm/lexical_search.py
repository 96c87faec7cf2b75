"""Ranked lexical search for many items at once, sharing the work on the terms they share.

A document's score for an item is a sum over the item's terms. Terms that stand in the same
items, and runs of terms that several items have in common, are summed once for each document;
these partial sums form a graph in which each item adds up the few nodes that cover its terms.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.storage import stored
from zonecast.llm.textblocks import ALNUM, Block, blocks, slices, words

#: Most text of items that is searched for at once; further items take further passes.
ITEM_BYTES = 1 << 20
#: Partial sums held at once, which sets how many documents are scored together.
CELLS = 2_000_000
#: Candidates that a task gathers before it drops those that can't be among the best.
HELD_ROWS = 200_000
#: Ways in which an item's candidates are merged before the last merge.
MERGE_GROUPS = 256


@dataclass
class SharedSums:
    """How the items' scores are put together.

    Nodes 0 to len(terms) - 1 are the terms. levels[i] holds the nodes made from earlier ones, as
    (first node, second node) pairs, numbered on from those before. Item i is the sum of the nodes
    parts[first[i]:first[i + 1]].
    """

    names: list[object]
    terms: np.ndarray
    levels: list[np.ndarray]
    parts: np.ndarray
    first: np.ndarray

    @property
    def n_nodes(self) -> int:
        return len(self.terms) + sum(map(len, self.levels))


def share_sums(items: list[tuple[object, np.ndarray]]) -> SharedSums:
    """Plan the sums of items, each an id and its term hashes.

    Terms are put in one order for all items: frequent first, those of the same items together.
    Neighbours that several items have in common become a node, again and again until no two
    neighbours are shared.
    """
    terms, which = np.unique(np.concatenate([h for _, h in items]) if items else np.zeros(0, np.uint64), return_inverse=True)
    edges = np.cumsum([0, *(len(h) for _, h in items)])
    owners: list[list[int]] = [[] for _ in terms]
    for i in range(len(items)):
        for t in set(which[edges[i] : edges[i + 1]].tolist()):
            owners[t].append(i)
    place = sorted(range(len(terms)), key=lambda t: (-len(owners[t]), owners[t], t))
    rows: list[list[int]] = [[] for _ in items]
    for t in place:
        for i in owners[t]:
            rows[i].append(t)
    levels, n = [], len(terms)
    while True:
        counts = Counter(pair for row in rows for pair in zip(row, row[1:]))
        new: dict[tuple[int, int], int] = {}
        for i, row in enumerate(rows):
            out, j = [], 0
            while j < len(row):
                pair = tuple(row[j : j + 2])
                after = tuple(row[j + 1 : j + 3])
                if counts.get(pair, 0) > 1 and counts[pair] >= counts.get(after, 0):
                    out.append(new.setdefault(pair, n + len(new)))
                    j += 2
                else:
                    out.append(row[j])
                    j += 1
            rows[i] = out
        if not new:
            break
        levels.append(np.array(list(new), np.int64))
        n += len(new)
    return SharedSums([name for name, _ in items], terms, levels, np.array([p for r in rows for p in r], np.int64), np.cumsum([0, *map(len, rows)]))


def _item_terms(items: list[tuple[object, str | None]]) -> list[tuple[object, np.ndarray]]:
    """Each id with the distinct hashes of the terms of all its texts; ids without a term are left out."""
    found: dict[object, list[np.ndarray]] = {}
    for block in blocks(pa.array([t for _, t in items], pa.string())):
        own = words(block, ALNUM, lower=True)
        for i in range(len(block)):
            found.setdefault(items[block.first + i][0], []).append(own.hashes[own.first[i] : own.first[i + 1]])
    distinct = ((name, np.unique(np.concatenate(h))) for name, h in found.items())
    return [(name, h) for name, h in distinct if len(h)]


def _frequencies(block: Block, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and the (text, term number, occurrences) of the terms given."""
    found = words(block, ALNUM, lower=True)
    near = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
    known = terms[near] == found.hashes
    pairs, occurs = np.unique(found.doc[known] * len(terms) + near[known], return_counts=True)
    return found.per_doc, pairs // len(terms), pairs % len(terms), occurs


def _term_weights(documents: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Weight of each term by the number of documents that hold it; documents with a term, and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in slices(batches):
            for block in blocks(batch["text"]):
                n, _, term, _ = _frequencies(block, terms)
                total[:-2] += np.bincount(term, minlength=len(terms))
                total[-2:] += (n > 0).sum(), n.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "n"])

    total = np.zeros(len(terms) + 2, np.int64)
    sums = documents.select("text").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total[sums["at"].to_numpy()] = sums["n"].to_numpy()
    n_documents, n_words = int(total[-2]), int(total[-1])
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held + 1))) for held in total[:-2].tolist()]
    return np.array(weights, np.int64), n_documents, n_words


def _best(found: pa.Table, top: int) -> pa.Table:
    """The highest scores of each item, ties by ascending key."""
    found = found.take(pc.sort_indices(found, [("item", "ascending"), ("score", "descending"), ("key", "ascending")]))
    item = found["item"].to_numpy()
    start = np.flatnonzero(np.diff(item, prepend=-1))
    rank = np.arange(len(item)) - np.repeat(start, np.diff(np.append(start, len(item))))
    return found.filter(pa.array(rank < top)).combine_chunks()


def _search(documents: DataFrame, plan: SharedSums, top: int) -> DataFrame:
    """The best documents of each task for every item of the plan: item (its number), key, score."""
    weights, n_documents, n_words = _term_weights(documents, plan.terms)
    shared = documents.sparkSession.sparkContext.broadcast((plan, weights))
    at_once = max(1, CELLS // (plan.n_nodes + len(plan.parts) + len(plan.names)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights = shared.value
        sums = np.zeros((plan.n_nodes, at_once), np.int64)
        least, held, n_held = np.ones(len(plan.names), np.int64), [], 0
        for batch in slices(batches, at_once):
            for block in blocks(batch["text"]):
                n, doc, term, occurs = _frequencies(block, plan.terms)
                if not len(doc):
                    continue
                sums[: len(plan.terms)] = 0
                length = 50 + (50 * n * n_documents) // n_words
                sums[term, doc] = weights[term] * ((1_000_000_000 * occurs) // (1000 * occurs + 20 * length[doc]))
                done = len(plan.terms)
                for pairs in plan.levels:
                    np.add(sums[pairs[:, 0]], sums[pairs[:, 1]], out=sums[done : done + len(pairs)])
                    done += len(pairs)
                scores = np.add.reduceat(sums[plan.parts, : len(block)], plan.first[:-1], axis=0)
                item, doc = np.nonzero(scores >= least[:, None])
                keys = batch["key"].take(pa.array(block.first + doc))
                held.append(pa.table({"item": pa.array(item.astype(np.int32)), "key": keys, "score": pa.array(scores[item, doc])}))
                n_held += len(item)
                if n_held > HELD_ROWS + top * len(plan.names):
                    held = [_best(pa.concat_tables(held), top)]
                    n_held = len(held[0])
                    full, size = np.unique(held[0]["item"].to_numpy(), return_counts=True)
                    last = held[0]["score"].to_numpy()[np.cumsum(size) - 1]
                    least[full[size == top]] = last[size == top]
        if held:
            yield from _best(pa.concat_tables(held), top).to_batches()

    key_type = documents.schema["key"].dataType.simpleString()
    return documents.mapInArrow(score, f"item int, key {key_type}, score bigint")


def rank_documents(
    documents: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", top: int = 50
) -> DataFrame:
    """The top documents of every item: the item's id, rank (from 1), the document's key, and score.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z as a-z. A term counts by
    how few documents hold it and how often it stands in the document, less so in a longer one;
    whole numbers throughout. Only scores above 0 count. Equal scores go by ascending key, null
    last; each repeated row takes a rank of its own. Texts of one item id count as one item. Items
    without a term, and null texts, find nothing.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    asked = items.select(F.col(item).alias("item_id"), F.col(item_text).alias("text"))
    passes = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    empty = spark.createDataFrame([], f"item_id {asked.schema['item_id'].dataType.simpleString()}, key {rows.schema['key'].dataType.simpleString()}, score bigint, part int")
    found = []
    for i in range(passes):
        plan = share_sums(_item_terms(sorted(((r[0], r[1]) for r in asked.where(part == i).collect()), key=repr)))
        if plan.names:
            names = spark.createDataFrame(list(enumerate(plan.names)), f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}")
            best = _search(rows, plan, top).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
            # Stored, so that only one pass's items are in the executors' memory at a time.
            found.append(stored(best, "ranked").join(F.broadcast(names), "item").select(empty.columns))
    candidates = empty
    for best in found:
        candidates = candidates.union(best)
    order = [F.desc("score"), F.asc_nulls_last("key")]
    for within in (["item_id", "part"], ["item_id"]):
        candidates = candidates.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order))).where(F.col("rank") <= top)
    return candidates.select(F.col("item_id").alias(item), F.col("rank").cast("int").alias("rank"), F.col("key").alias(key), "score")
