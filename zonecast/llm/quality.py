"""Quality rules: fixed limits on text statistics, and robust multivariate outliers.

Every (language, source) pair has its own usual values. Their centre and covariance come
from the minimum-covariance-determinant estimate, which fits the tightest part of the rows
and so isn't pulled by the junk that it is meant to find. Texts far from the centre, by
Mahalanobis distance over the transformed statistics, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.batches import add_columns
from zonecast.llm.storage import stored
from zonecast.llm.textblocks import NON_SPACE, Block, blocks, keyed, slices, span_hashes, spans, windows, words

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: The transformed statistics, each with the standard deviation that it is taken to have in
#: a source of which little is known. It also bounds the fitted spread from below in part,
#: so a source without any symbols doesn't reject the first text that has one.
FEATURES = {"log_words": 1.0, "word_length": 0.25, "symbol_share": 0.07, "dup_line_share": 0.25, "repeat_share": 0.25}
PRIOR_ROWS = 50
#: Share of a group's rows that the robust fit rests on, and the number of its steps.
KEPT_SHARE = 0.75
STEPS = 6
#: Squared Mahalanobis distance above which a text is rejected: the 0.999 quantile of the
#: chi-square distribution with a degree of freedom for each of the five features.
MAX_DISTANCE = 20.515

_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_LINE = np.arange(256) != 0x0A
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def _per_text(counted: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(counted)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _block_statistics(block: Block) -> dict[str, np.ndarray]:
    found = words(block, NON_SPACE)
    at, triples = windows(found, 3)
    keys = keyed(found.doc[at], triples)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    inside = np.zeros(len(found.doc) + 3, bool)
    for j in range(3):
        inside[at[again] + j] = True

    starts, ends = spans(block.data, block.offsets, _LINE)
    has_word = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    line_doc = np.searchsorted(block.offsets, starts, side="right") - 1
    lines = keyed(line_doc, span_hashes(block.data, starts, ends))
    order = np.argsort(lines)
    repeats = order[1:][lines[order][1:] == lines[order][:-1]]
    return {
        "n_words": found.per_doc,
        "word_chars": _per_text((NON_SPACE & _FIRST_BYTE)[block.data], block.offsets),
        "n_symbols": _per_text(_SYMBOL[block.data], block.offsets),
        "n_dup_lines": np.bincount(line_doc[repeats], minlength=len(block)),
        "n_repeat_words": _per_text(inside[: len(found.doc)], found.first),
    }


def text_statistics(documents: DataFrame, *, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Replace the text by its statistics, or add them; a null text has none of anything.

    Words are runs without ASCII white space. n_dup_lines counts lines with a word that equal
    an earlier line of the text, n_repeat_words the words that lie in a three-word window
    found twice or more in the text. Lines and windows are compared by 64-bit hashes. Columns
    named like a statistic are replaced; all others stay.
    """
    frame = documents.drop(*[s for s in STATISTICS if s != text])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = [_block_statistics(b) for b in blocks(batch[text])]
            if parts:
                rest = [c for c in batch.schema.names if keep_text or c != text]
                columns = [pa.array(np.concatenate([p[s] for p in parts]), pa.int64()) for s in STATISTICS]
                yield pa.RecordBatch.from_arrays([*[batch[c] for c in rest], *columns], [*rest, *STATISTICS])

    return add_columns(frame, measure, ", ".join(f"{s} bigint" for s in STATISTICS), without=None if keep_text else text)


def fails_limits(min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def _features() -> list[Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log1p(F.col("n_words")),
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
        F.sqrt(F.least(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)), F.lit(1.0))),
        F.sqrt(F.least(F.col("n_dup_lines") / n, F.lit(1.0))),
        F.sqrt(F.col("n_repeat_words") / n),
    ]


def _distance(centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance of _x."""
    k = len(FEATURES)
    off = [F.col("_x")[i] - centre[i] for i in range(k)]
    return sum((inverse[i * k + j] * off[i] * off[j] for i in range(k) for j in range(k)), F.lit(0.0))


def _with_groups(rows: DataFrame, table: DataFrame, groups: list[str]) -> DataFrame:
    """Rows with the columns that the table has for their group; a null is a group of its own."""
    named = table.select(*[F.col(g).alias(f"{g}_of") for g in groups], *[c for c in table.columns if c not in groups])
    return rows.join(named, [F.col(g).eqNullSafe(F.col(f"{g}_of")) for g in groups], "left").drop(*[f"{g}_of" for g in groups])


def _ellipsoids(sums: DataFrame, groups: list[str], last: bool) -> DataFrame:
    """Centre and inverse covariance of each group from its sums; the last ones lean on the usual spread."""
    k = len(FEATURES)
    kinds = ", ".join(f"`{g}` {dict(sums.dtypes)[g]}" for g in groups)

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = np.diag(np.array(list(FEATURES.values())) ** 2)
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch["n"].to_numpy().astype(float)[:, None]
            centre = batch["total"].flatten().to_numpy().reshape(-1, k) / n
            products = batch["products"].flatten().to_numpy().reshape(-1, k, k) / n[:, :, None]
            covariance = products - centre[:, :, None] * centre[:, None, :]
            if last:
                weight = (n / (n + PRIOR_ROWS))[:, :, None]
                # The tightest three quarters understate the spread of a normal source by about a half.
                covariance = weight * 2 * covariance + (1 - weight) * usual + 0.15 * usual
            else:
                covariance = covariance + 1e-4 * usual
            columns = [pa.array(list(centre)), pa.array(list(np.linalg.inv(covariance).reshape(-1, k * k)))]
            yield pa.RecordBatch.from_arrays([*[batch[g] for g in groups], *columns], [*groups, "_centre", "_inverse"])

    return sums.mapInArrow(invert, f"{kinds}, _centre array<double>, _inverse array<double>")


def _estimates(features: DataFrame, groups: list[str]) -> DataFrame:
    """The minimum-covariance-determinant fit of each group: its centre and inverse covariance.

    Starts from the rows nearest to the medians, then repeats: fit centre and covariance, keep the
    share of rows nearest by Mahalanobis distance. No step can raise the determinant. Each step
    adds up all rows of all groups where they are, so a group of any size is treated alike.
    """
    k, scale = len(FEATURES), list(FEATURES.values())
    rows = stored(features, "quality-features")
    x = [F.col("_x")[i] for i in range(k)]

    def middle(values: list[Column]) -> Column:
        return F.array(*[F.percentile_approx(v, 0.5, 10_000) for v in values])

    medians = stored(rows.groupBy(*groups).agg(middle(x).alias("_median")), "quality-medians")
    off = [F.abs(x[i] - F.col("_median")[i]) for i in range(k)]
    spreads = stored(_with_groups(rows, medians, groups).groupBy(*groups).agg(F.first("_median").alias("_median"), middle(off).alias("_spread")), "quality-spreads")
    table, distance = spreads, sum(((off[i] / (F.col("_spread")[i] + 0.1 * scale[i])) ** 2 for i in range(k)), F.lit(0.0))
    for step in range(STEPS):
        near = _with_groups(rows, table, groups).select(*groups, "_x", distance.alias("_distance"))
        limits = stored(near.groupBy(*groups).agg(F.percentile_approx("_distance", KEPT_SHARE, 10_000).alias("_limit")), "quality-limits")
        kept = _with_groups(near, limits, groups).where("_distance <= _limit")
        sums = kept.groupBy(*groups).agg(
            F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("total"), F.array(*[F.sum(a * b) for a in x for b in x]).alias("products")
        )
        table = stored(_ellipsoids(sums, groups, last=step == STEPS - 1), "quality-estimates")
        distance = _distance(F.col("_centre"), F.col("_inverse"))
    return table


def judge_quality(
    statistics: DataFrame,
    *,
    fit_on: DataFrame | None = None,
    groups: tuple[str, ...] = ("lang", "source"),
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Add base_failed (the fixed limits), distance and kept to a frame of text statistics.

    Only texts within the limits take part in the fit. Null languages and sources make groups
    of their own. Small groups lean on the usual spread, so a source with a single text
    keeps it. distance is null for texts that fail the limits. The fit reads its frame twice;
    fit_on can give it a stored one of the same texts without other columns.
    """
    names = [f"_group{i}" for i in range(len(groups))]
    added = {"base_failed": fails_limits(), "_x": F.array(*_features()), **{n: F.col(f"`{g}`") for n, g in zip(names, groups, strict=True)}}
    frame, rows = (x.drop("base_failed", "distance", "kept").withColumns(added) for x in (statistics, statistics if fit_on is None else fit_on))
    fitted = _estimates(rows.where(~F.col("base_failed")).select(*names, "_x"), names)
    joined = _with_groups(frame, fitted, names)
    return (
        joined.withColumn("distance", F.when(~F.col("base_failed"), _distance(F.col("_centre"), F.col("_inverse"))))
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True)))
        .drop("_x", "_centre", "_inverse", *names)
    )
