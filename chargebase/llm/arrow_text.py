"""Word hashes and word shingles of Arrow string columns, computed with numpy on the column's own
UTF-8 bytes, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows, one after another, and where each row begins (and the last ends).
    Nulls count as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return body, at - at[0]


def text_slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``size`` bytes of text each, or one longer text alone."""
    _, at = string_bytes(batch.column(text))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (run of anything but ASCII white space), and the index of each
    row's first word (and the end of the last row's)."""
    body, at = string_bytes(column)
    solid = ~WHITE[body]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    begins[heads] = solid[heads]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, at)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    length = np.diff(np.append(starts, len(body)))
    place = np.arange(starts[0], len(body)) - np.repeat(starts, length)
    power = np.cumprod(np.full(int(length.max()), _BASE | np.uint64(1)))
    values = np.where(solid[starts[0] :], _BYTES[body[starts[0] :]] * power[place], np.uint64(0))
    return mix(np.add.reduceat(values, starts - starts[0])), first


def word_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and 64-bit hash of every run of ``size`` words. A text with fewer words has one
    shingle of all of them, so that every text has at least one."""
    words, first = word_hashes(column)
    count = np.diff(first)
    row = np.repeat(np.arange(len(count)), count)
    end = np.repeat(first[1:], count)
    place = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        inside = place + k < end
        total[inside] = (total[inside] + words[place[inside] + k]) * (_BASE ^ np.uint64(2 * k))
    keep = (place + size <= end) | ((count[row] < size) & (place == first[row]))
    empty = np.flatnonzero(count == 0)
    return np.concatenate([row[keep], empty]), mix(np.concatenate([total[keep], np.zeros(len(empty), np.uint64)]))


def bags(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of every row, in order of row and hash, with their counts."""
    row, shingle = word_shingles(column, size)
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.flatnonzero(new)
    return row[at], shingle[at], np.diff(np.append(at, len(row)))
