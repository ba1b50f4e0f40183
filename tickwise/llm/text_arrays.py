"""Whole batches of text as flat byte arrays.

Tasks that read every character of a corpus work on the UTF-8 bytes of many
documents at once with numpy, without a Python object per word. A batch is cut
into slices of a few megabytes first, so that the working arrays stay small
whatever the number of rows in a batch; one document is never cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

#: The characters between words: space and the control characters 9 to 13.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    buffer = column.buffers()[1]
    if not len(column) or buffer is None:
        return np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(buffer, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, in slices of about ``most_bytes`` of text, one row at least."""
    for batch in batches:
        offsets = _offsets(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows end to end, and where each row begins (one entry more than rows). Null is empty."""
    if column.null_count:
        column = column.fill_null("")
    offsets = _offsets(column)
    data = column.buffers()[2]
    if data is None:
        return np.empty(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes that ``gap`` (by byte value) doesn't mark; runs end with their row."""
    if not len(data):
        return (np.empty(0, dtype=np.int64),) * 3
    inside = ~gap[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = inside[rows]
    ends = inside.copy()
    ends[:-1] &= begins[1:] | ~inside[1:]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, side="right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays' entries, and how often each occurs."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    new = np.ones(len(left), dtype=bool)
    new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    at = np.flatnonzero(new)
    return left[at], right[at], np.diff(np.append(at, len(left)))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class SpanHasher:
    """64-bit hashes of any spans of a byte array, each from two entries of one running sum."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data)).bit_length())
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_STEP, size)[:len(data)], out=self._sums[1:])
        self._back = _powers(_STEP_BACK, size)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])
