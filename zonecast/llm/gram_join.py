"""Near-duplicate documents: an exact Jaccard join over word shingles, by vertical partitioning.

The shingles of the corpus have a global order, from the rarest to the most frequent. The join
runs in these steps:

1. Shingles are dealt by hash to tasks that count in how many distinct sets each occurs. What
   a set shares with no other can't overlap, so sets with too many such shingles are done.
2. Two linked sets share one of their rarest shingles. The sets that hold such a shingle form a
   star: all are compared with the one nearest to the others, not each with each.
3. The order is cut into fragments. Each pair's overlap is counted in every fragment on its
   own, and the counts are summed.
4. Pairs that no star has, in different components, follow if the counts of step 1 leave any
   chance of a link.

Equal sets count as one throughout, so exact copies cost nothing after step 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.components import connected_components
from zonecast.llm.storage import stored
from zonecast.llm.textblocks import NON_SPACE, Block, blocks, keyed, mix, slices, windows, words

SHINGLE_WORDS = 4
MIN_PERCENT = 85

_PACKED = "part int, sets binary, sizes binary, counts binary, grams binary, seen binary"


def _gram_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash of each text's distinct shingles, by text; then size and id of each text's set."""
    found = words(block, NON_SPACE, lower=True)
    at, grams = windows(found, size)
    doc = found.doc[at]
    for short in range(1, size):
        at, more = windows(found, short)
        own = found.doc[at]
        whole = found.per_doc[own] == short
        doc, grams = np.append(doc, own[whole]), np.append(grams, more[whole])
    keys = keyed(doc, grams)
    order = np.argsort(keys)
    first = np.ones(len(order), bool)
    first[1:] = keys[order][1:] != keys[order][:-1]
    order = order[first]
    order = order[np.argsort(doc[order], kind="stable")]
    doc, grams = doc[order], grams[order]
    sizes = np.bincount(doc, minlength=len(block))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    ends = np.cumsum(sizes)
    return doc, grams, sizes, mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64))


def shingle_sets(documents: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: key, n_shingles, and set_id, equal for equal sets.

    A text of fewer words than a shingle has one shingle, the whole. Texts without words have
    none, and a set_id made from the key, as they equal no other.
    """
    kind = dict(documents.dtypes)[key]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = [_gram_sets(b, size)[2:] for b in blocks(batch["text"])]
            if parts:
                sizes, sets = (np.concatenate(x) for x in zip(*parts, strict=True))
                yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), pa.array(sets.view(np.int64))], [key, "n_shingles", "set_id"])

    frame = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return frame.mapInArrow(measure, f"`{key}` {kind}, n_shingles bigint, set_id bigint").withColumn(
        "set_id", F.when(F.col("n_shingles") == 0, F.xxhash64(key)).otherwise(F.col("set_id"))
    )


def _deal(part: np.ndarray, sets: np.ndarray, sizes: np.ndarray, grams: np.ndarray, seen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack shingles, given with their sets, into one row for each part that they go to.

    A set's shingles must be neighbours. In a packed row each set stands once, with the number
    of its shingles there.
    """
    order = np.argsort(part, kind="stable")
    part, sets, sizes, grams, seen = part[order], sets[order], sizes[order], grams[order], seen[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    rows = []
    for a, b in zip(cuts, cuts[1:], strict=False):
        new = np.flatnonzero(np.diff(sets[a:b], prepend=~sets[a]))
        counts = np.diff(np.append(new, b - a)).astype(np.uint32)
        rows.append((int(part[a]), sets[a:b][new].tobytes(), sizes[a:b][new].tobytes(), counts.tobytes(), grams[a:b].tobytes(), seen[a:b].tobytes()))
    if rows:
        columns = list(zip(*rows, strict=True))
        names = ["part", "sets", "sizes", "counts", "grams", "seen"]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]], names)


def _gather(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """Unpack all rows of a task: sets, sizes and counts by set, then shingles and how often seen."""
    found: list[list[bytes]] = [[], [], [], [], []]
    for batch in batches:
        for column, own in zip(batch.columns[1:], found, strict=True):
            own.extend(column.to_pylist())
    kinds = (np.int64, np.uint32, np.uint32, np.uint64, np.uint32)
    return [np.frombuffer(b"".join(own), kind) for own, kind in zip(found, kinds, strict=True)]


def shared_shingles(documents: DataFrame, *, text: str = "text", size: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The sets that may have a link: set_id, n (its size), alone (shingles in no other set), and
    grams, the others, from the rarest on, each with the number of sets that hold it."""
    parts = 4 * max(1, documents.rdd.getNumPartitions())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                doc, grams, sizes, sets = _gram_sets(block, size)
                once = np.zeros(len(block), bool)
                once[np.unique(sets, return_index=True)[1]] = True
                doc, grams = doc[once[doc]], grams[once[doc]]
                to = ((grams >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
                yield from _deal(to, sets.view(np.int64)[doc], sizes.astype(np.uint32)[doc], grams, np.zeros(len(doc), np.uint32))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, sizes, counts, grams, _ = _gather(batches)
        # Copies of a set arrive from several tasks, each with the same shingles.
        of = np.repeat(np.arange(len(sets)), counts)
        keys = grams ^ mix(sets.view(np.uint64))[of]
        order = np.argsort(keys)
        again = order[1:][keys[order][1:] == keys[order][:-1]]
        single = np.ones(len(grams), bool)
        single[again] = False
        of, grams = of[single], grams[single]
        order = np.argsort(grams)
        edges = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[:1]]))
        runs = np.diff(np.append(edges, len(grams)))
        seen = np.empty(len(grams), np.uint32)
        seen[order] = np.repeat(runs, runs)
        of, grams, seen = (x[seen > 1] for x in (of, grams, seen))
        yield from _deal((sets[of] % parts).astype(np.int32), sets[of], sizes[of], grams, seen)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, sizes, counts, grams, seen = _gather(batches)
        names, which = np.unique(sets, return_inverse=True)
        of = np.repeat(which, counts)
        n = np.zeros(len(names), np.int64)
        n[which] = sizes
        common = np.bincount(of, minlength=len(names))
        left = 100 * common >= min_percent * n
        of, grams, seen = (x[left[of]] for x in (of, grams, seen))
        order = np.lexsort((grams, seen, of))
        offsets = np.concatenate([[0], np.cumsum(common[left])]).astype(np.int32)
        pair = pa.StructArray.from_arrays([pa.array(seen[order].astype(np.int32)), pa.array(grams[order].view(np.int64))], ["seen", "gram"])
        columns = [pa.array(names[left]), pa.array(n[left]), pa.array((n - common)[left]), pa.ListArray.from_arrays(pa.array(offsets), pair)]
        yield pa.RecordBatch.from_arrays(columns, ["set_id", "n", "alone", "grams"])

    dealt = documents.select(F.col(text).alias("text")).mapInArrow(deal, _PACKED)
    counted = dealt.repartition(parts, "part").mapInArrow(count, _PACKED)
    schema = "set_id bigint, n bigint, alone bigint, grams array<struct<seen: int, gram: bigint>>"
    return counted.repartition(parts, "part").mapInArrow(collect, schema)


def _may_link(a: str, b: str, min_percent: int) -> Column:
    """Whether two sets with a shingle in common can be similar enough, if it is their rarest common one.

    They have no more in common than the shared shingles of either, nor than what stands from
    this shingle on in either. at is its place in the set, rarest first.
    """
    common_a, common_b = F.col(f"{a}.n") - F.col(f"{a}.alone"), F.col(f"{b}.n") - F.col(f"{b}.alone")
    union = F.col(f"{a}.alone") + F.col(f"{b}.alone") + F.greatest(common_a, common_b)
    from_here = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
    enough = (100 + min_percent) * from_here >= min_percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))
    return enough & (100 * F.least(common_a, common_b) >= min_percent * union)


def _links(pairs: DataFrame, fragments: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough: overlaps by fragment, summed per pair."""
    pairs = pairs.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"), (F.col("a.n") + F.col("b.n")).alias("sizes")).distinct()
    left = fragments.select(F.col("set_id").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = fragments.select(F.col("set_id").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "sizes", F.size(F.array_intersect("grams_a", "grams_b")).alias("common"))
    overlap = partial.groupBy("a", "b", "sizes").agg(F.sum("common").alias("common"))
    return overlap.where(100 * F.col("common") >= min_percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def similar_sets(shared: DataFrame, *, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Components of the linked sets of a stored shared_shingles frame: node, component.

    Sets without links are left out.
    """
    grams = F.explode("grams")
    fragments = shared.select("set_id", grams.alias("g")).groupBy("set_id", F.floor(F.log2("g.seen")).alias("fragment"))
    fragments = stored(fragments.agg(F.collect_list("g.gram").alias("grams")), "gram-fragments")

    required = F.floor((min_percent * F.col("n") + 99) / 100)
    rarest = F.slice("grams", 1, (F.col("n") - required + 1 - F.col("alone")).cast("int"))
    member = F.struct("alone", "n", "set_id", (F.col("alone") + F.col("i")).alias("at")).alias("b")
    postings = stored(shared.select("*", F.posexplode(rarest).alias("i", "g")).select("g.gram", member), "rare-shingles")

    hubs = postings.groupBy("gram").agg(F.min("b").alias("a"), F.count("*").alias("held")).where("held > 1")
    stars = postings.join(hubs, "gram").where((F.col("a.set_id") != F.col("b.set_id")) & _may_link("a", "b", min_percent))
    links = stored(_links(stars, fragments, min_percent), "star-links")
    found = connected_components(links)

    # Who has a rival of another component that is near enough by the bound?
    component = F.coalesce("component", "b.set_id").alias("component")
    placed = postings.join(found, F.col("b.set_id") == F.col("node"), "left").select("gram", "b", component)
    placed = stored(placed, "placed-shingles")
    nearest = placed.groupBy("gram").agg(F.min(F.struct("b.alone", "component")).alias("near"))
    others = placed.join(nearest, "gram").where(F.col("component") != F.col("near.component"))
    second = others.groupBy("gram", "near").agg(F.min("b.alone").alias("next"))
    common = F.col("b.n") - F.col("b.alone")
    rival = F.when(F.col("component") == F.col("near.component"), F.col("next")).otherwise(F.col("near.alone"))
    open_ = placed.join(second, "gram").where(100 * common >= min_percent * (common + F.col("b.alone") + rival)).select("gram", "b", "component")
    open_ = stored(open_, "open-shingles")
    rivals = open_.select("gram", F.col("b").alias("a"), F.col("component").alias("other"))
    rest = open_.join(rivals, "gram").where((F.col("a.set_id") < F.col("b.set_id")) & (F.col("other") != F.col("component")) & _may_link("a", "b", min_percent))
    more = stored(_links(rest, fragments, min_percent), "other-links")
    return connected_components(links.union(more)) if more.take(1) else found


def near_duplicates(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """key, n_shingles and component_id, the smallest key that a document reaches by links.

    Documents link when their shingle sets have a Jaccard similarity of min_percent or more.
    A-Z count as a-z. Texts without words link with nothing. Repeated rows stay, and link.
    """
    rows = stored(shingle_sets(documents, key=key, text=text, size=size), "shingle-sets")
    shared = stored(shared_shingles(documents, text=text, size=size, min_percent=min_percent), "shared-shingles")
    components = similar_sets(shared, min_percent=min_percent)
    sets = rows.groupBy("set_id").agg(F.min(key).alias("first"))
    # An unlinked set is a component of its own, so that joins have no key that most sets share.
    sets = sets.join(components, F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id"))
    linked = sets.where("node is not null").groupBy("component").agg(F.min("first").alias("component_id"))
    named = sets.join(linked, "component", "left").select("set_id", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(named, "set_id").select(key, "n_shingles", "component_id")
