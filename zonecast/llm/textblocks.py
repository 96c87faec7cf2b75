"""Vectorised word work on blocks of UTF-8 texts, for use inside Arrow-batched tasks.

A block holds whole texts laid end to end. All word classes used here end at ASCII
characters only, so words can be found on the bytes without decoding them.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_BYTES = np.arange(256)
UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
#: Everything but the ASCII white space characters.
NON_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Digits, a-z (after lower-casing A-Z) and everything beyond ASCII.
ALNUM = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_table(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        _powers = _power_table(_STEP, size)
        _inverse_powers = _power_table(pow(_STEP, -1, 1 << 64), size)
    return _powers, _inverse_powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_LOWER_VALUES = _BYTE_VALUES[np.where(UPPER, _BYTES + 32, _BYTES)]


def release_memory() -> None:
    """Give back what a task no longer needs; its process goes on to others."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what a task makes of them at once stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    release_memory()


@dataclass
class Block:
    """Whole texts end to end: text i holds data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_bytes(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about block_bytes; a null is an empty text.

    A text is never cut, so a longer one makes a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a block in text order: byte spans, 64-bit hashes and the text each stands in."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    """first[i]:first[i + 1] are the words of text i."""

    @property
    def per_doc(self) -> np.ndarray:
        return np.diff(self.first)


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes whose class is inside; a run never crosses texts."""
    member = inside[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.empty_like(member)
    before[:1] = False
    before[1:] = member[:-1]
    before[edges] = False
    after = np.empty_like(member)
    after[-1:] = False
    after[:-1] = member[1:]
    after[edges - 1] = False
    return np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of each byte span, equal for equal bytes (A-Z as a-z with lower)."""
    powers, inverse = _powers_for(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * powers[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words(block: Block, inside: np.ndarray, lower: bool = False) -> Words:
    starts, ends = spans(block.data, block.offsets, inside)
    first = np.searchsorted(starts, block.offsets)
    doc = np.repeat(np.arange(len(block)), np.diff(first))
    return Words(starts, ends, span_hashes(block.data, starts, ends, lower), doc, first)


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of size words within one text."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(found.doc[:n] == found.doc[size - 1 :])
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = total * np.uint64(_STEP) + found.hashes[j : j + n]
    return at, mix(total[at])


def keyed(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hash of (text, value), to compare values within texts only."""
    return mix(hashes + mix(doc.astype(np.uint64) * np.uint64(_STEP) + np.uint64(1)))
