"""Text quality learned from labelled documents: naive Bayes support vectors.

A text is the set of its tokens, its token pairs and the ways in which a token follows itself
three times. Each of these features is scaled by its
log-count ratio between good and bad texts, counted over all labelled rows. On the scaled
features a linear model with hinge loss is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.batches import add_columns
from zonecast.llm.textblocks import ALNUM, NON_SPACE, Block, Words, blocks, mix, slices, span_hashes, spans, windows

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
#: A token that stands three times in a row, or every second time, is a feature of the text
#: whatever the token is.
REPEAT_STEPS = (1, 2)


@dataclass
class QualityModel:
    """Log-count ratio and weight of each feature bucket, and the constant term."""

    ratio: np.ndarray
    weight: np.ndarray
    constant: float


def _tokens(block: Block) -> Words:
    """Runs of letters and digits, and runs of other signs, in text order; A-Z count as a-z."""
    kinds = [spans(block.data, block.offsets, inside) for inside in (ALNUM, NON_SPACE & ~ALNUM)]
    starts, ends = (np.concatenate(x) for x in zip(*kinds, strict=True))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    first = np.searchsorted(starts, block.offsets)
    doc = np.repeat(np.arange(len(block)), np.diff(first))
    return Words(starts, ends, span_hashes(block.data, starts, ends, lower=True), doc, first)


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, bucket) pairs of a block, by text."""
    found = _tokens(block)
    at, pairs = windows(found, 2)
    docs, hashes = [found.doc, found.doc[at]], [found.hashes, pairs]
    for step in REPEAT_STEPS:
        last = found.hashes[2 * step :]
        same = (found.hashes[: len(last)] == last) & (found.hashes[step : step + len(last)] == last) & (found.doc[: len(last)] == found.doc[2 * step :])
        docs.append(np.unique(found.doc[: len(last)][same]))
        hashes.append(np.full(len(docs[-1]), mix(np.array([step], np.uint64))[0]))
    doc, hashes = np.concatenate(docs), np.concatenate(hashes)
    seen = np.unique((doc.astype(np.uint64) << np.uint64(BUCKET_BITS)) | (hashes >> np.uint64(64 - BUCKET_BITS)))
    return (seen >> np.uint64(BUCKET_BITS)).astype(np.int64), (seen & np.uint64(BUCKETS - 1)).astype(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of how many good and bad texts of this task each bucket is a feature."""
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in slices(batches):
        good = batch["good"].to_numpy(zero_copy_only=False).astype(np.int64)
        for block in blocks(batch["text"]):
            doc, bucket = _features(block)
            total += np.bincount(good[block.first + doc] * BUCKETS + bucket, minlength=2 * BUCKETS).reshape(2, BUCKETS)
    seen = np.flatnonzero(total.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[0][seen]), pa.array(total[1][seen])], ["bucket", "bad", "good"])


def _list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        for block in blocks(batch["text"]):
            doc, bucket = _features(block)
            edges = np.searchsorted(doc, np.arange(len(block) + 1))
            lists = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(bucket.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["good"].slice(block.first, len(block)), lists], ["good", "buckets"])


def descend_dual(rows: list[np.ndarray], good: np.ndarray, ratio: np.ndarray, cost: float = 1.0, rounds: int = 20, seed: int = 42) -> tuple[np.ndarray, float]:
    """Weights and constant of the linear model with the least hinge loss.

    Each row is a set of buckets, scaled by their ratios to a vector of length 1. One dual
    variable is settled at a time; both classes have the same total cost.
    """
    weight, constant = np.zeros(len(ratio)), 0.0
    sign = np.where(good, 1.0, -1.0)
    limit = cost * len(rows) / (2 * np.where(good, good.sum(), (~good).sum()))
    scaled = [ratio[r] / max(np.linalg.norm(ratio[r]), 1e-12) for r in rows]
    size = np.array([1.0 + x @ x for x in scaled])
    dual = np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        largest = 0.0
        for i in order.permutation(len(rows)):
            slack = sign[i] * (weight[rows[i]] @ scaled[i] + constant) - 1
            settled = min(max(dual[i] - slack / size[i], 0.0), limit[i])
            if step := (settled - dual[i]) * sign[i]:
                weight[rows[i]] += step * scaled[i]
                constant += step
                dual[i] = settled
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return weight, constant


def fit_quality(labelled: DataFrame, *, text: str = "text", label: str = "quality", key: str = "doc_id", rows_per_class: int = 4_000) -> QualityModel:
    """Learn from texts labelled 1 (good) or 0 (bad); rows with another label, or none, are left out.

    The log-count ratios cover all labelled rows. The linear model is fitted on at most about
    rows_per_class rows of either class, drawn by a hash of key. Null texts count as empty.
    Without rows of both classes the model can't tell texts apart and gives each the score 0.5.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"), (F.col(label) == 1).alias("good"))
    sizes = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0)
    counts = rows.select("text", "good").mapInArrow(_count_features, "bucket int, bad bigint, good bigint")
    counts = counts.groupBy("bucket").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    bad, good = np.ones(BUCKETS), np.ones(BUCKETS)
    bad[counts["bucket"].to_numpy()] += counts["bad"].to_numpy()
    good[counts["bucket"].to_numpy()] += counts["good"].to_numpy()
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())

    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = F.when(F.col("good"), min(1.0, rows_per_class / sizes[True])).otherwise(min(1.0, rows_per_class / sizes[False]))
    sample = rows.where(draw < rate).select("text", "good").mapInArrow(_list_features, "good boolean, buckets array<int>").toArrow()
    features = [r.values.to_numpy() for r in sample["buckets"]]
    is_good = sample["good"].to_numpy()
    if is_good.all() or not is_good.any():
        return QualityModel(ratio, np.zeros(BUCKETS), 0.0)
    # A fixed order, whatever order the tasks ended in.
    order = sorted(range(len(features)), key=lambda i: (is_good[i], features[i].tobytes()))
    weight, constant = descend_dual([features[i] for i in order], is_good[order], ratio)
    return QualityModel(ratio, weight, constant)


def score_quality(documents: DataFrame, model: QualityModel, *, text: str = "text", score: str = "quality_score") -> DataFrame:
    """Add the score of each text, from 0 (bad) to 1 (good); a null text counts as empty.

    A column of that name is replaced; all others stay.
    """
    kept = documents.drop(score)
    shared = documents.sparkSession.sparkContext.broadcast((model.ratio**2, model.ratio * model.weight, model.constant))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares, products, constant = shared.value
        for batch in slices(batches):
            margin = np.zeros(batch.num_rows)
            for block in blocks(batch[text]):
                doc, bucket = _features(block)
                length = np.sqrt(np.bincount(doc, squares[bucket], len(block)))
                margin[block.first : block.first + len(block)] = np.bincount(doc, products[bucket], len(block)) / np.maximum(length, 1e-12)
            scores = 1 / (1 + np.exp(-2 * (margin + constant)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score])

    return add_columns(kept, judge, f"`{score.replace('`', '``')}` double")
