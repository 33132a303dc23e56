"""A cuckoo filter over 64-bit keys: approximate membership with deletion."""

from __future__ import annotations

import numpy as np

from callscope.llm.text import mix

SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """16-bit fingerprints in buckets of four; no key that was added is ever missed.

    A key that isn't in the filter is reported with a chance below 1 in 8,000.
    Tables have a fixed size: ``add`` returns the keys that found no room, which
    go to a further filter. Only keys that were added may be removed.
    """

    def __init__(self, table: np.ndarray):
        self.table = table  # filled slots come first in each bucket

    @classmethod
    def for_keys(cls, count: int) -> CuckooFilter:
        """An empty filter that ``count`` keys fill by half at most."""
        return cls(np.zeros((1 << max(4, int(np.ceil(np.log2(max(1, count) / 2)))), SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = np.maximum(keys >> np.uint64(48), np.uint64(1))
        first = keys & np.uint64(len(self.table) - 1)
        return marks.astype(np.uint16), first.astype(np.int64), self._other(marks, first)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return (buckets.astype(np.uint64) ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1))).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(1)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Add distinct keys; returns those without room."""
        marks, first, second = self._places(keys)
        left = np.arange(len(keys))
        for buckets in (first, second):
            left = left[np.argsort(buckets[left], kind="stable")]
            own = buckets[left]
            rank = np.arange(len(own)) - np.searchsorted(own, own)
            slot = (self.table[own] != 0).sum(1) + rank
            fits = slot < SLOTS
            self.table[own[fits], slot[fits]] = marks[left[fits]]
            left = left[~fits]
        return keys[[i for i in left.tolist() if not self._push(marks[i], int(first[i]))]]

    def _push(self, mark: np.uint16, bucket: int) -> bool:
        """Make room by moving marks to their other buckets; undone if none is found."""
        moved = []
        for kick in range(MAX_KICKS):
            filled = int((self.table[bucket] != 0).sum())
            if filled < SLOTS:
                self.table[bucket, filled] = mark
                return True
            slot = kick % SLOTS
            moved.append((bucket, slot, self.table[bucket, slot]))
            self.table[bucket, slot], mark = mark, self.table[bucket, slot]
            bucket = int(self._other(np.array([mark]), np.array([bucket]))[0])
        for bucket, slot, old in reversed(moved):
            self.table[bucket, slot] = old
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added before."""
        marks, first, second = self._places(keys)
        for mark, *buckets in zip(marks, first, second, strict=True):
            for bucket in buckets:
                found = np.flatnonzero(self.table[bucket] == mark)
                if len(found):
                    last = int((self.table[bucket] != 0).sum()) - 1
                    self.table[bucket, found[0]] = self.table[bucket, last]
                    self.table[bucket, last] = 0
                    break
