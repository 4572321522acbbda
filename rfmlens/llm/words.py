"""Words of whole texts as 64-bit hashes, computed over Arrow string columns with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. All of these are single ASCII bytes, so words can be found in the UTF-8 bytes
of a column without decoding it. Nulls and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD1342543DE82EF95)
_powers: dict[int, np.ndarray] = {}

#: Bytes of text whose words are hashed at once. A longer text makes a slice of its own.
SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    """The words of a column slice, in order: row, byte range and hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most `size` bytes of `text`, or one longer text."""
    offsets = _offsets(batch.column("text").cast(pa.large_string()))
    begin = 0
    while begin < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
        end = min(max(end, begin + 1), len(offsets) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def _offsets(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros(1, dtype=np.int64)
    return np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row in them; a null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = _offsets(column)
    data = column.buffers()[2] if len(column) else None
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges, given the running sums of the bytes times powers of the base."""
    return mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(sums))[starts])


def hash_words(column: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of each row; `lower` folds the letters A to Z."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACES[data]
    starts_row = np.zeros(len(data) + 2, dtype=bool)
    starts_row[offsets + 1] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | starts_row[1:]))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | starts_row[1:]))
    terms = (_TO_LOWER[data] if lower else data).astype(np.uint64)
    terms += np.uint64(1)
    terms *= _powers_of(_BASE, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(terms, out=sums[1:])
    hashes = range_hashes(sums, starts, ends)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return Words(rows, starts, ends, hashes, data, offsets, sums)


def hash_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first word, and hash, of every run of `width` words within one row."""
    n = len(words.hash) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    hashes = words.hash[:n].copy()
    for k in range(1, width):
        hashes *= _STEP
        hashes += words.hash[k : n + k]
    first = np.flatnonzero(words.row[:n] == words.row[width - 1 :])
    return first, mix(hashes[first])


def prefix_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the first `length` bytes of every longer word."""
    longer = np.flatnonzero(words.end - words.start > length)
    starts = words.start[longer]
    return words.row[longer], range_hashes(words.sums, starts, starts + length) ^ np.uint64(length)
