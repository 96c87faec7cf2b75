"""Packing of tokenised documents into few training sequences, by linear grouping.

Only the counts of documents by length matter for the plan, and those are at most as many as a
sequence has tokens. Large lengths are put into groups of equal cardinality and rounded up to
the group's longest; sequences are composed of few rounded sizes; the actual documents take
their places; small documents go best-fit into what is left. The plan is a short list of
layouts, each repeated for many sequences, in which documents find their place by rank.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.tokens import default_tokenizer, shared_tokenizer

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
#: Documents up to this share of a sequence count as small.
SMALL_SHARE = 0.125
GROUPS = 4096
BUCKET_ROWS = 100_000
#: Up to this many documents are also packed one by one, as grouping wastes room in short plans.
FEW_DOCUMENTS = 5_000

def tokenize_pieces(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, keep_ids: bool = False
) -> DataFrame:
    """One row per piece of at most size tokens: key, piece, start, length, ids_crc32, and ids if asked for.

    A document is its token ids and the end-of-text id; a null text has the latter only. Only
    longer documents are cut, and just their first piece may be shorter than size. tokenizer
    is the path of a tokenizers file, by default in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or default_tokenizer()
    kind = dict(documents.dtypes)[key]
    schema = f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    last = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                row, piece, start, length, crc, ids = [], [], [], [], [], []
                for i, encoded in enumerate(encoder.ids([t or "" for t in part["text"].to_pylist()])):
                    encoded += last
                    total = len(encoded) // 4
                    cuts = [0, *range((total - 1) % size + 1, total + 1, size)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        own = encoded[4 * a : 4 * b]
                        row.append(i), piece.append(k), start.append(a), length.append(b - a), crc.append(zlib.crc32(own))
                        if keep_ids:
                            ids.append(np.frombuffer(own, "<i4"))
                columns = [part["key"].take(pa.array(row)), pa.array(piece, pa.int32()), *[pa.array(x, pa.int64()) for x in (start, length, crc)]]
                names = [key, "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
        encoder.forget_rare_words()

    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(cut, schema)


@dataclass
class Layout:
    """n sequences alike: each part (length, rank) is the documents of that length from that rank on."""

    n: int
    free: int
    parts: list[tuple[int, int]] = field(default_factory=list)

    def split(self, n: int) -> Layout:
        """Keep n sequences and return the others."""
        rest = Layout(self.n - n, self.free, [(length, rank + n) for length, rank in self.parts])
        self.n = n
        return rest


def _fullest(sizes: np.ndarray, left: np.ndarray, capacity: int) -> dict[int, int]:
    """Groups, with repeats, that fill a sequence best together with the largest group left."""
    top = int(np.flatnonzero(left)[0])
    room = capacity - int(sizes[top])
    chosen = {top: 1}
    # from_group[s]: the group added last on the way to total s, -1 where s can't be reached.
    from_group = np.full(room + 1, -1)
    from_group[0] = top
    for g in range(top, len(sizes)):
        size = int(sizes[g])
        for _ in range(min(int(left[g]) - (g == top), room // size)):
            reached = np.flatnonzero(from_group[: room + 1 - size] >= 0) + size
            reached = reached[from_group[reached] < 0]
            if not len(reached):
                break
            from_group[reached] = g
        if from_group[room] >= 0:
            break
    total = int(np.flatnonzero(from_group >= 0)[-1])
    while total:
        g = int(from_group[total])
        chosen[g] = chosen.get(g, 0) + 1
        total -= int(sizes[g])
    return chosen


def _best_fit(counts: dict[int, int], capacity: int) -> list[Layout]:
    """A layout for each sequence: documents by falling length, each put where least room is left."""
    by_room: dict[int, list[Layout]] = defaultdict(list)
    for length in sorted((x for x in counts if x > 0), reverse=True):
        for rank in range(counts[length]):
            room = min((r for r, own in by_room.items() if r >= length and own), default=None)
            layout = Layout(1, capacity) if room is None else by_room[room].pop()
            layout.parts.append((length, rank))
            layout.free -= length
            by_room[layout.free].append(layout)
    return [layout for own in by_room.values() for layout in own]


def plan_layouts(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> list[Layout]:
    """Layouts that hold every document once, given the number of documents of each length."""
    small = int(capacity * SMALL_SHARE)
    large = sorted((x for x in counts if x > small and counts[x]), reverse=True)
    n_large = sum(counts[x] for x in large)
    layouts: list[Layout] = []

    # Large documents by falling length, cut into groups of equal cardinality.
    edges = np.cumsum([0, *[counts[x] for x in large]])
    cuts = np.unique(np.linspace(0, n_large, groups + 1).astype(np.int64))
    sizes = np.array([large[i] for i in np.searchsorted(edges, cuts[:-1], side="right") - 1], np.int64)
    # Groups that are rounded to the same size count as one.
    new = np.flatnonzero(np.diff(sizes, prepend=0))
    sizes, cuts = sizes[new], np.append(cuts[new], n_large)
    left, taken = np.diff(cuts), np.zeros(len(sizes), np.int64)

    def take(group: int, n: int) -> list[tuple[int, int, int]]:
        """The next n documents of a group as runs (length, first rank within the length, n)."""
        at, runs = int(cuts[group] + taken[group]), []
        taken[group] += n
        left[group] -= n
        while n:
            i = int(np.searchsorted(edges, at, side="right")) - 1
            run = min(n, int(edges[i + 1]) - at)
            runs.append((large[i], at - int(edges[i]), run))
            at, n = at + run, n - run
        return runs

    while left.any():
        chosen = _fullest(sizes, left, capacity)
        times = min(int(left[g]) // k for g, k in chosen.items())
        columns = [take(g, times) for g, k in chosen.items() for _ in range(k)]
        stops = sorted({s for runs in columns for s in np.cumsum([r[2] for r in runs]).tolist()})
        for a, b in zip([0, *stops], stops, strict=False):
            parts = []
            for runs in columns:
                begin = 0
                for length, rank, run in runs:
                    if begin <= a < begin + run:
                        parts.append((length, rank + a - begin))
                    begin += run
            layouts.append(Layout(b - a, capacity - sum(p[0] for p in parts), parts))

    by_room: dict[int, list[Layout]] = defaultdict(list)
    for layout in layouts:
        by_room[layout.free].append(layout)
    for length in sorted((x for x in counts if 0 < x <= small), reverse=True):
        rank, rest = 0, counts[length]
        while rest:
            room = min((r for r, own in by_room.items() if r >= length and own), default=None)
            if room is None:
                # As many to a new sequence as fit; the last one may get fewer.
                each = min(capacity // length, rest)
                layout = Layout(rest // each, capacity)
                for _ in range(each):
                    layout.parts.append((length, rank))
                    rank += layout.n
                rest -= each * layout.n
                layout.free -= each * length
                layouts.append(layout)
                by_room[layout.free].append(layout)
                continue
            layout = by_room[room].pop()
            if layout.n > rest:
                other = layout.split(rest)
                layouts.append(other)
                by_room[room].append(other)
            layout.parts.append((length, rank))
            layout.free -= length
            by_room[layout.free].append(layout)
            rank, rest = rank + layout.n, rest - layout.n
    if sum(counts.values()) <= FEW_DOCUMENTS:
        return min(layouts, _best_fit(counts, capacity), key=lambda plan: sum(layout.n for layout in plan))
    return layouts


def _ranked(pieces: DataFrame, key: str) -> DataFrame:
    """Number the pieces of each length from 0, without one task for a frequent length.

    Pieces are dealt into buckets by a hash; a bucket's numbers go on from the sizes of those
    before it.
    """
    buckets = F.lit(max(1, -(-pieces.count() // BUCKET_ROWS)) * 4)
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), buckets))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "_bucket").count()
    offsets = sizes.select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_bucket").orderBy(key, "piece", "start", "ids_crc32")
    numbered = dealt.withColumn("_place", F.row_number().over(order) - 1)
    return numbered.join(offsets, ["length", "_bucket"]).withColumn("_rank", F.col("_before") + F.col("_place")).drop("_before", "_place", "_bucket")


def pack_pieces(pieces: DataFrame, *, key: str = "doc_id", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to a frame of pieces (see tokenize_pieces).

    Repeated pieces are placed once each. Ask for a stored frame: it is read several times.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most size rows
    first_rank, sequence, offset = [], [], []
    width = max(counts.values(), default=0) + 1
    done = 0
    for layout in plan_layouts(counts, size):
        at = 0
        for length, rank in layout.parts:
            first_rank.append(length * width + rank)
            sequence.append(done)
            offset.append(at)
            at += length
        done += layout.n
    order = np.argsort(np.array(first_rank, np.int64))
    starts, sequences, offsets = (np.array(x, np.int64)[order] for x in (first_rank, sequence, offset))
    ranked = _ranked(pieces, key)
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = ", ".join(f"`{c}` {dict(pieces.dtypes)[c]}" for c in names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["length"].to_numpy() * width + batch["_rank"].to_numpy()
            at = np.searchsorted(starts, rank, side="right") - 1
            columns = [pa.array(sequences[at] + rank - starts[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], *columns], [*names, "sequence_id", "offset"])

    return ranked.select(*[f"`{c}`" for c in names], "_rank").mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of a packed frame with ids: sequence_id, and its token ids in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
