"""Vectorised text helpers for Arrow batches: words, lines and 64-bit hashes.

A word is a run of characters other than ASCII white space (space and U+0009 to
U+000D). Texts are handled as UTF-8 bytes in blocks of a few hundred kilobytes, so that
a task's memory follows the longest text and not the batch.
"""

from __future__ import annotations

import ctypes
import functools
import inspect
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 256 << 10
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def free_unused_memory() -> None:
    """Give memory that this process keeps for later use back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def tidy(function: Callable) -> Callable:
    """``function`` for ``applyInArrow``, freeing its memory after each group; see ``tidy_batches``."""
    @functools.wraps(function)
    def run(*tables):
        result = function(*tables)
        free_unused_memory()
        return result
    run.__signature__ = inspect.signature(function)  # Spark tells groups from pairs of groups by it
    return run


def tidy_batches(function: Callable) -> Callable:
    """``function`` for ``mapInArrow``, freeing its memory after each batch that it returns and at its end.

    Spark's Python workers live on after a task. What they keep would add up with the
    memory of the executor's later tasks.
    """
    @functools.wraps(function)
    def run(batches):
        for batch in function(batches):
            yield batch
            del batch
            free_unused_memory()
        free_unused_memory()
    return run


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept between calls."""
    global _powers
    if len(_powers[0]) < size:
        _powers = tuple(np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, base, np.uint64))))
                        for base in (_BASE, pow(_BASE, -1, 2**64)))
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    sums[1:] = _BYTE_VALUES[data]
    sums[1:] *= powers[:len(data)]
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def hash_text(text: str) -> int:
    """The hash that ``hash_spans`` gives these bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    return int(hash_spans(data, np.array([0]), np.array([len(data)]))[0])


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into blocks: first row, end row, bytes, row offsets. Nulls are empty texts."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def rows_of(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The row that holds each byte position."""
    return np.searchsorted(offsets, positions, "right") - 1


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each word."""
    return spans_inside(~IS_SPACE[data], offsets)


def spans_inside(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each run of marked bytes."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, rows_of(offsets, starts)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each line; a text without line breaks, even an empty one, is one line."""
    breaks = np.flatnonzero(data == 10)
    rows = np.concatenate((np.arange(len(offsets) - 1), rows_of(offsets, breaks)))
    starts = np.concatenate((offsets[:-1], breaks + 1))
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    last = np.append(rows[1:] != rows[:-1], True)
    ends = np.where(last, offsets[rows + 1], np.append(starts[1:], 0) - 1)
    return starts, ends, rows


def window_hashes(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words that lies in one row; returns the first words' indexes too."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(hashes) - width + 1
    runs = np.full(count, width, np.uint64)
    for step in range(width):
        runs = runs * np.uint64(_BASE) + hashes[step:step + count]
    first = np.flatnonzero(rows[:count] == rows[width - 1:])
    return mix(runs[first]), first


def shingles(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct word shingles by block: first row, end row, hashes and rows, sorted by row and hash.

    Words are compared with A-Z lower-cased. A text with fewer than ``width``
    words has its whole word sequence as its one shingle; one without words has none.
    """
    for first, end, data, offsets in text_blocks(column):
        data = TO_LOWER[data]
        starts, ends, rows = word_spans(data, offsets)
        words = hash_spans(data, starts, ends)
        hashes, at = window_hashes(words, rows, width)
        found, owners = [hashes], [rows[at]]
        counts = np.bincount(rows, minlength=end - first)
        begins = np.concatenate(([0], np.cumsum(counts)))[:-1]
        for size in range(1, width):
            short = np.flatnonzero(counts == size)
            runs = np.full(len(short), size, np.uint64)
            for step in range(size):
                runs = runs * np.uint64(_BASE) + words[begins[short] + step]
            found.append(mix(runs))
            owners.append(short)
        hashes, rows = np.concatenate(found), np.concatenate(owners)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        keep = np.ones(len(hashes), bool)
        keep[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        yield first, end, hashes[keep], rows[keep]
