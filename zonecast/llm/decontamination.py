"""Removal of benchmark passages from a training corpus, by suffix arrays over the corpus.

The corpus is cut into shards of whole texts. Each shard sorts its suffixes (the texts from
each word on), and every suffix of every test item is looked up by binary search: the corpus
suffixes that begin with the same words lie side by side. Suffixes that begin with words no
test item has can't match and are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.batches import add_columns
from zonecast.llm.textblocks import ALNUM, Block, blocks, slices, words

WINDOW_WORDS = 10
#: Most text of test items that is held at once; further items are searched in further rounds.
ITEM_BYTES = 64 << 20


@dataclass
class TestSuffixes:
    """The distinct windows of the test items, as rows of word numbers from 1.

    A row shorter than the window is filled with 0, which is also the number of all words that
    no item has. items[owner_from[i]:owner_from[i + 1]] are the items that hold window i.
    """

    vocabulary: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    owner_from: np.ndarray
    items: list[str]


def index_items(items: list[tuple[object, str | None]], window: int = WINDOW_WORDS) -> TestSuffixes:
    """Index (id, text) pairs; ids are compared and sorted as strings, texts without words left out."""
    names = sorted({str(i) for i, _ in items})
    place = {n: i for i, n in enumerate(names)}
    rows, lengths, owners, hashes = [], [], [], []
    for block in blocks(pa.array([t for _, t in items], pa.string())):
        found = words(block, ALNUM, lower=True)
        for i in range(len(block)):
            own = found.hashes[found.first[i] : found.first[i + 1]]
            if len(own):
                size = min(window, len(own))
                cut = np.zeros((len(own) - size + 1, window), np.uint64)
                cut[:, :size] = np.lib.stride_tricks.sliding_window_view(own, size)
                rows.append(cut)
                lengths.append(np.full(len(cut), size))
                owners.append(np.full(len(cut), place[str(items[block.first + i][0])]))
                hashes.append(own)
    if not rows:
        none = np.zeros(0, np.int64)
        return TestSuffixes(np.zeros(0, np.uint64), np.zeros((0, window), ">u4"), none, none, np.zeros(1, np.int64), names)
    vocabulary = np.unique(np.concatenate(hashes))
    length, owner, cut = np.concatenate(lengths), np.concatenate(owners), np.concatenate(rows)
    numbers = (np.searchsorted(vocabulary, cut) + 1) * (np.arange(window) < length[:, None])
    distinct, which = np.unique(numbers, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), owner], axis=1), axis=0)
    return TestSuffixes(
        vocabulary, distinct.astype(">u4"), (distinct > 0).sum(axis=1), pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), names
    )


def _as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort as the rows do."""
    rows = np.ascontiguousarray(rows)
    return rows.view(f"S{rows.shape[1] * 4}").ravel() if len(rows) else np.zeros(0, f"S{rows.shape[1] * 4}")


def _matches(block: Block, index: TestSuffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For a shard: words per text, which of its words are hit, and (text, item) pairs."""
    found = words(block, ALNUM, lower=True)
    n = len(found.hashes)
    hit = np.zeros(n, bool)
    nothing = (found.first, hit, np.zeros(0, np.int64), np.zeros(0, np.int64))
    if not n or not len(index.rows):
        return nothing
    window = index.rows.shape[1]
    near = np.minimum(np.searchsorted(index.vocabulary, found.hashes), len(index.vocabulary) - 1)
    number = np.where(index.vocabulary[near] == found.hashes, near + 1, 0)
    # Words from here on that the items know, within this text.
    stop = np.where(number == 0, np.arange(n), n)
    stop = np.minimum(np.minimum.accumulate(stop[::-1])[::-1], found.first[found.doc + 1])
    known = stop - np.arange(n)
    start = np.flatnonzero(known >= index.lengths.min())
    if not len(start):
        return nothing
    padded = np.append(number, np.zeros(window, number.dtype))
    suffixes = padded[start[:, None] + np.arange(window)] * (np.arange(window) < known[start][:, None])
    keys = _as_keys(suffixes.astype(">u4"))
    order = np.argsort(keys, kind="stable")
    array = keys[order]

    beyond = np.where(np.arange(window) < index.lengths[:, None], index.rows, 0xFFFFFFFF).astype(">u4")
    low, high = np.searchsorted(array, _as_keys(index.rows)), np.searchsorted(array, _as_keys(beyond), side="right")
    count = high - low
    which = np.repeat(np.arange(len(count)), count)
    if not len(which):
        return nothing
    at = start[order[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]]
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + index.lengths[which], -1)
    hit = np.cumsum(edges[:-1]) > 0

    seen = np.unique(found.doc[at] * len(index.rows) + which)
    text, which = seen // len(index.rows), seen % len(index.rows)
    owners = index.owner_from[which + 1] - index.owner_from[which]
    item = index.owners[np.arange(owners.sum()) - np.repeat(np.cumsum(owners) - owners, owners) + np.repeat(index.owner_from[which], owners)]
    pairs = np.unique(np.repeat(text, owners) * len(index.items) + item)
    return found.first, hit, pairs // len(index.items), pairs % len(index.items)


def _share_items(benchmark: DataFrame, item: str, text: str, window: int) -> list[Broadcast]:
    """Indexes over all items, each of at most about ITEM_BYTES of text."""
    spark = benchmark.sparkSession
    total = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    rounds = -(-total // ITEM_BYTES) or 1
    part = F.pmod(F.xxhash64(F.col(item).cast("string")), F.lit(rounds))
    return [
        spark.sparkContext.broadcast(index_items([(r[0], r[1]) for r in benchmark.where(part == i).select(item, text).collect()], window))
        for i in range(rounds)
    ]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Add n_words, n_hit, items and spans to documents; the text column stays.

    An item matches where window of its words stand in a row in the document, or all of them
    if it has fewer. n_hit counts the document's words inside any match, spans has the longest
    runs of such words as (first, last) word numbers from 0, and items the ids of the matching
    items as sorted strings. A-Z count as a-z. Null and wordless texts match nothing; an item
    without an id counts under the id "None". Columns with the added names are replaced.
    """
    added = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<first: bigint, last: bigint>>"
    kept = documents.drop("n_words", "n_hit", "items", "spans")
    indexes = _share_items(benchmark, item, item_text, window)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_hit, names, spans = [], [], [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
            for block in blocks(batch[text]):
                hit = None
                for shared in indexes:
                    first, more, texts, items = _matches(block, shared.value)
                    hit = more if hit is None else hit | more
                    for t, i in zip(texts.tolist(), items.tolist(), strict=True):
                        names[block.first + t].append(shared.value.items[i])
                total = np.concatenate([[0], np.cumsum(hit)])[first]
                n_words.append(np.diff(first))
                n_hit.append(np.diff(total))
                for t in np.flatnonzero(n_hit[-1]).tolist():
                    edges = np.flatnonzero(np.diff(hit[first[t] : first[t + 1]].astype(np.int8), prepend=0, append=0))
                    spans[block.first + t] = [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]
            if batch.num_rows:
                columns = [
                    pa.array(np.concatenate(n_words), pa.int64()),
                    pa.array(np.concatenate(n_hit), pa.int64()),
                    pa.array([sorted(x) for x in names], pa.list_(pa.string())),
                    pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "n_words", "n_hit", "items", "spans"])

    return add_columns(kept, search, added)
