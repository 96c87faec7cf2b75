"""Language identification by a mixture of languages per document.

Each language has byte 4-gram frequencies, learned from labelled documents. A text is cut
into runs of a few words. Expectation-maximisation finds the language proportions under
which those runs are most likely; further languages stay only if they raise the
log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.batches import add_columns
from zonecast.llm.textblocks import blocks, slices, spans

UNDETERMINED = "und"

_BUCKET_BITS = 16
_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_LETTER_OR_SPACE = np.where(_LETTER, _BYTES, 0x20).astype(np.uint32)


@dataclass
class LanguageModel:
    """names[k] is the language of column k of log_likelihood (4-gram bucket x language)."""

    names: list[str]
    log_likelihood: np.ndarray


def _padded(texts: pa.Array) -> pa.Array:
    """Lower-cased texts, each with a closing space, so that no 4-gram spans two texts."""
    return pc.binary_join_element_wise(pc.utf8_lower(texts.fill_null("")), "", " ")


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the 4-gram that starts at each byte but the last three."""
    b = _LETTER_OR_SPACE[data]
    code = (b[:-3] << np.uint32(24)) | (b[1:-2] << np.uint32(16)) | (b[2:-1] << np.uint32(8)) | b[3:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - _BUCKET_BITS)


def fit_languages(
    documents: DataFrame, *, text: str = "text", language: str = "lang", key: str = "doc_id",
    rows_per_language: int = 4000,
) -> LanguageModel:
    """Learn 4-gram frequencies from at most rows_per_language labelled texts a language.

    The sample is drawn by a hash of key, so it is the same on every run. Rows without text
    or language are left out. Every label is learned; a language takes 256 KB of the model. No
    labelled rows give a model without languages.
    """
    labelled = documents.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes = labelled.groupBy(F.col(language).alias("name")).count().collect()
    names = sorted(r["name"] for r in sizes)
    if not names:
        return LanguageModel([], np.zeros((1 << _BUCKET_BITS, 0), np.float32))
    rate = F.create_map(*[F.lit(x) for r in sizes for x in (r["name"], min(1.0, rows_per_language / r["count"]))])
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.where(draw < F.coalesce(rate[F.col(language)], F.lit(0.0)))
    sample = sample.select(F.col(language).alias("name"), F.col(text).alias("text")).repartition(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for name in pc.unique(batch["name"]).to_pylist():
                total = found.setdefault(name, np.zeros(1 << _BUCKET_BITS, np.int64))
                for block in blocks(_padded(batch["text"].filter(pc.equal(batch["name"], name)))):
                    total += np.bincount(_grams(np.append(block.data, [32, 32, 32])), minlength=len(total))
        yield pa.RecordBatch.from_pydict(
            {"name": pa.array(found, pa.string()), "counts": pa.array([c.tobytes() for c in found.values()], pa.binary())}
        )

    counts = np.zeros((1 << _BUCKET_BITS, len(names)))
    for row in sample.mapInArrow(count, "name string, counts binary").toLocalIterator():
        counts[:, names.index(row["name"])] += np.frombuffer(row["counts"], np.int64)
    smoothed = counts + 0.5
    return LanguageModel(names, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32))


def _mixture(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions (text x language) over the allowed languages, and log-likelihood per text.

    likelihood holds a row for each run of words; those of text i start at first[i].
    """
    runs = np.diff(np.append(first, len(likelihood)))
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = likelihood * np.repeat(share, runs, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, first, axis=0) / runs[:, None]
    joint = likelihood * np.repeat(share, runs, axis=0)
    return share, np.add.reduceat(np.log(joint.sum(axis=1)), first)


def identify(
    texts: pa.Array, model: LanguageModel, words_per_run: int = 8, rounds: int = 8,
    penalty: float = 4.0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of each text's main language (-1: none), its proportion, and the number of languages."""
    best, score, kinds = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    if not model.names:
        return best, score, kinds
    for block in blocks(_padded(texts)):
        data = np.concatenate([[32], block.data, [32, 32]]).astype(np.uint8)
        starts, ends = spans(data, np.array([0, len(data)]), _LETTER)
        doc = np.searchsorted(block.offsets, starts - 1, side="right") - 1
        if not len(starts):
            continue
        new_doc = np.flatnonzero(np.diff(doc, prepend=-1))
        place = np.arange(len(starts)) - np.repeat(new_doc, np.diff(np.append(new_doc, len(starts))))
        run = np.flatnonzero(place % words_per_run == 0)
        left, right = starts[run], ends[np.append(run[1:], len(starts)) - 1]
        grams = _grams(data)
        logs = np.empty((len(run), len(model.names)))
        for k in range(len(model.names)):
            total = np.concatenate([[0.0], np.cumsum(model.log_likelihood[:, k][grams], dtype=np.float64)])
            logs[:, k] = total[right - 2] - total[left - 1]
        # Neighbouring 4-grams overlap in three bytes, so together they tell less than their sum.
        logs = (logs - logs.max(axis=1, keepdims=True)) / 3
        likelihood = np.exp(np.maximum(logs, -60))
        first = np.flatnonzero(np.diff(doc[run], prepend=-1))
        runs = np.diff(np.append(first, len(run)))
        share, _ = _mixture(likelihood, first, np.ones((len(first), len(model.names))), rounds)
        rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
        value, chosen, count = np.full(len(first), -np.inf), np.zeros_like(share), np.ones(len(first), np.int64)
        for size in range(1, len(model.names) + 1):
            # No likelihood is above 1, so from here on the penalty alone outweighs any fit.
            if not (value < -penalty * (size - 1) * np.log(1 + runs)).any():
                break
            fitted, fit = _mixture(likelihood, first, (rank < size).astype(float), rounds if size > 1 else 0)
            fit = fit - penalty * (size - 1) * np.log(1 + runs)
            better = fit > value
            value[better], chosen[better], count[better] = fit[better], fitted[better], size
        at = block.first + doc[run][first]
        best[at], score[at], kinds[at] = chosen.argmax(axis=1), chosen.max(axis=1), count
    return best, np.clip(score, 0, 1), kinds


def _has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


def predict_languages(documents: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """Add lang_pred, score (the main language's share of the text) and n_languages.

    Texts that are null or hold no letter, and all texts if no language was learned, get
    "und" with score 0. Columns of these names are replaced; all others stay.
    """
    added = ("lang_pred", "score", "n_languages")
    kept = documents.drop(*added)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.names, UNDETERMINED], dtype=object)
        for batch in slices(batches):
            texts = batch[text]
            best, score, kinds = identify(texts, shared.value)
            ascii_letter = pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False).to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(~ascii_letter & (best >= 0)):
                if not _has_letter(texts[int(i)].as_py()):
                    best[i], score[i], kinds[i] = -1, 0.0, 0
            columns = [pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.array(kinds, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return add_columns(kept, label, "lang_pred string, score double, n_languages bigint")


def held_out(key: Column) -> Column:
    """Whether a document is set aside for testing: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))
